"""Streaming ingest and running aggregates, including a stop and restart mid-stream."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from reelrank.operators import current
from reelrank.plans import streams
from reelrank.session import work_dir
from reelrank.streaming import aggregates, ingest
from reelrank.sources.changelog import EPOCH
from reelrank.tables import read_table
from tests.conftest import ODD, SF_SMALL, assert_matches_sql, normalized


def _chunks(folder: str, source: str, parts: int, start: int = 0, stop: int | None = None):
    """Write the rows of ``source`` in order as ``parts`` files; return written paths."""
    table = pq.read_table(source)
    n = table.num_rows
    size = -(-n // parts)
    paths = []
    for i in range(start, stop if stop is not None else parts):
        path = os.path.join(folder, f"ratings-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def test_ingest_resumes_after_a_stop_without_loss_or_repeats(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{ODD}/ratings.parquet"
    _chunks(folder, source, 4, 0, 2)
    base = work_dir(spark, "ingest")
    paths = ingest.IngestPaths(f"{base}/t", f"{base}/q", f"{base}/c")
    ingest.run_rating_ingest(spark, folder, paths, max_files_per_trigger=1)
    _chunks(folder, source, 4, 2, 4)
    ingest.run_rating_ingest(spark, folder, paths, max_files_per_trigger=1)
    raw = read_table(spark, ODD, "ratings")
    want = normalized(current.current_ratings(raw).collect())
    assert normalized(ingest.current_table(spark, paths.target).collect()) == want
    bad = ingest.quarantine_table(spark, paths.quarantine)
    assert normalized(bad.collect()) == normalized(current.invalid_ratings(raw).collect())
    epochs = spark.read.parquet(f"{paths.target}/log").select(EPOCH).distinct().count()
    assert epochs == 4
    assert ingest.compact_current(spark, paths.target) is not None
    assert normalized(ingest.current_table(spark, paths.target).collect()) == want


def test_rerun_batch_resolves_to_the_same_table(spark):
    base = work_dir(spark, "rerun")
    rows = spark.createDataFrame([(1, 1, 3.0, "2001-01-01 00:00:00"),
                                  (1, 1, 4.0, "2001-01-02 00:00:00")],
                                 "userid bigint, movieid bigint, rating double, ts string")
    write = ingest._upsert_batch(spark, f"{base}/t")
    write(rows, 0)
    write(rows, 0)
    out = ingest.current_table(spark, f"{base}/t").collect()
    assert [(r.rating, str(r.ts)) for r in out] == [(4.0, "2001-01-02 00:00:00")]


def test_stream_jobs_match_sql(spark):
    assert_matches_sql(streams.stream_rating_ingest(spark, SF_SMALL), SF_SMALL,
                       streams.STREAM_RATING_INGEST_SQL)
    assert_matches_sql(streams.stream_movie_stats(spark, ODD), ODD,
                       streams.STREAM_MOVIE_STATS_SQL)
    assert_matches_sql(streams.stream_daily_activity(spark, ODD), ODD,
                       streams.STREAM_DAILY_ACTIVITY_SQL)


def test_movie_stats_and_daily_activity_survive_restart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{SF_SMALL}/ratings.parquet"
    base = work_dir(spark, "running")
    _chunks(folder, source, 3, 0, 1)
    aggregates.start_movie_stats(spark, folder, f"{base}/m", f"{base}/mc").awaitTermination()
    for q in aggregates.start_daily_activity(spark, folder, f"{base}/d", f"{base}/dc"):
        q.awaitTermination()
    _chunks(folder, source, 3, 1, 3)
    aggregates.start_movie_stats(spark, folder, f"{base}/m", f"{base}/mc",
                                 max_files_per_trigger=1).awaitTermination()
    for q in aggregates.start_daily_activity(spark, folder, f"{base}/d", f"{base}/dc",
                                             max_files_per_trigger=1):
        q.awaitTermination()
    stats = aggregates.movie_stats_table(spark, f"{base}/m")
    assert_matches_sql(stats, SF_SMALL, streams.STREAM_MOVIE_STATS_SQL)
    daily = aggregates.daily_activity_table(spark, f"{base}/d")
    assert_matches_sql(daily, SF_SMALL, streams.STREAM_DAILY_ACTIVITY_SQL)
    aggregates.movie_stats_changelog(spark, f"{base}/m").compact()
    stats = aggregates.movie_stats_table(spark, f"{base}/m")
    assert_matches_sql(stats, SF_SMALL, streams.STREAM_MOVIE_STATS_SQL)


def test_changelog_reads_snapshot_plus_later_batches(spark):
    from reelrank.sources.changelog import Changelog, latest_by_epoch_resolver

    log = Changelog(spark, work_dir(spark, "log"), "k bigint, v bigint",
                    latest_by_epoch_resolver(["k"]))
    write = log.appender()
    schema = "k bigint, v bigint"
    write(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    write(spark.createDataFrame([(1, 11)], schema), 1)
    write(spark.createDataFrame([(1, 11)], schema), 1)  # the same batch applied twice
    assert log.compact() is not None
    write(spark.createDataFrame([(2, 22), (3, 30)], schema), 2)
    assert sorted(log.read().collect()) == [(1, 11), (2, 22), (3, 30)]
    assert log.latest_snapshot()[0] == 1


def test_new_checkpoint_after_compaction_loses_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{ODD}/ratings.parquet"
    _chunks(folder, source, 4, 0, 2)
    base = work_dir(spark, "fresh")
    first = ingest.IngestPaths(f"{base}/t", f"{base}/q1", f"{base}/c1")
    ingest.run_rating_ingest(spark, folder, first, max_files_per_trigger=1)
    ingest.compact_current(spark, first.target)
    _chunks(folder, source, 4, 2, 4)
    second = ingest.IngestPaths(f"{base}/t", f"{base}/q2", f"{base}/c2")
    ingest.run_rating_ingest(spark, folder, second)
    want = normalized(current.current_ratings(read_table(spark, ODD, "ratings")).collect())
    assert normalized(ingest.current_table(spark, first.target).collect()) == want
    ingest.compact_current(spark, first.target)
    assert normalized(ingest.current_table(spark, first.target).collect()) == want


def test_running_totals_refuse_a_new_checkpoint(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _chunks(folder, f"{ODD}/ratings.parquet", 4, 0, 2)
    base = work_dir(spark, "totals")
    aggregates.start_movie_stats(spark, folder, f"{base}/o", f"{base}/c1").awaitTermination()
    with pytest.raises(Exception, match="another checkpoint"):
        aggregates.start_movie_stats(spark, folder, f"{base}/o", f"{base}/c2").awaitTermination()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_watermarked_counts_drop_rows_later_than_the_limit(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    import pyarrow as pa

    def put(i, rows):
        t = pa.table({"userid": [r[0] for r in rows], "movieid": [1] * len(rows),
                      "rating": [3.0] * len(rows), "ts": [r[1] for r in rows]})
        path = os.path.join(folder, f"r{i}.parquet")
        pq.write_table(t, path)
        os.utime(path, (time.time() + i, time.time() + i))

    put(0, [(1, "2001-01-01 00:30:00"), (2, "2001-01-01 23:30:00")])
    put(1, [(3, "2001-01-20 10:00:00")])
    put(2, [(5, "2001-01-19 09:00:00")])
    # Spark filters late rows with the watermark of the batch before, so the row that is
    # too late arrives one batch after the watermark passed its day.
    put(3, [(4, "2001-01-01 12:00:00")])
    put(4, [(6, "2001-03-01 10:00:00")])
    base = work_dir(spark, "wm")
    aggregates.start_daily_counts_watermarked(spark, folder, f"{base}/o", f"{base}/c",
                                              "7 days", max_files_per_trigger=1) \
        .awaitTermination()
    got = {str(r.day): r.n_rows for r in aggregates.daily_counts_table(spark, f"{base}/o")
           .collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"2001-01-01": 2, "2001-01-19": 1, "2001-01-20": 1}
