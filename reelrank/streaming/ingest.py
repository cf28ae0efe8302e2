"""Streaming ingest of ratings into a current-ratings table, with a quarantine for invalid
rows.

Two queries read the same files. The quarantine query appends invalid rows, unchanged, through
Spark's exactly-once file sink. The upsert query reduces each micro-batch to one row per
(userid, movieid) and appends the winners to a changelog; the current table is the latest
(ts, rating) per key over the changelog, so late rows win whenever their time is latest, and a
re-run batch resolves to the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import current
from reelrank.sources.tables import LatestTable
from reelrank.streaming.sources import rating_stream

CURRENT_SCHEMA = "userid bigint, movieid bigint, rating double, ts timestamp_ntz"


@dataclass
class IngestPaths:
    target: str
    quarantine: str
    checkpoint: str


def current_changelog(spark: SparkSession, target: str) -> LatestTable:
    """The current-ratings table: per key the greatest (ts, rating) over all batches."""
    return LatestTable(spark, target, current.KEY, ("ts", "rating"), CURRENT_SCHEMA)


def _upsert_batch(spark: SparkSession, target: str):
    """Reduce a micro-batch to one winning row per key and append it to the table."""
    return current_changelog(spark, target).appender(current.valid_ratings)


def start_rating_ingest(spark: SparkSession, folder: str, paths: IngestPaths,
                        pattern: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None):
    """Start the upsert and quarantine queries; returns both StreamingQuery handles."""
    stream = rating_stream(spark, folder, pattern, max_files_per_trigger)

    def trig(w):
        if available_now:
            return w.trigger(availableNow=True)
        return w.trigger(processingTime=processing_time or "1 minute")

    upsert = trig(stream.writeStream.foreachBatch(_upsert_batch(spark, paths.target))
                  .option("checkpointLocation", f"{paths.checkpoint}/upsert")
                  ).start()
    quarantine = trig(current.invalid_ratings(stream).writeStream.format("parquet")
                      .option("path", paths.quarantine)
                      .option("checkpointLocation", f"{paths.checkpoint}/quarantine")).start()
    return upsert, quarantine


def run_rating_ingest(spark: SparkSession, folder: str, paths: IngestPaths,
                      pattern: str | None = None, max_files_per_trigger: int | None = None):
    """Process everything available now, then stop (a batch-style run of the stream)."""
    for q in start_rating_ingest(spark, folder, paths, pattern, max_files_per_trigger):
        q.awaitTermination()


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The current ratings: latest (ts, rating) per key over all applied batches."""
    return current_changelog(spark, target).read()


def compact_current(spark: SparkSession, target: str) -> str | None:
    """Snapshot the current table so later reads scan only the batches after it."""
    return current_changelog(spark, target).compact()


def quarantine_table(spark: SparkSession, quarantine: str) -> DataFrame:
    """Invalid rows exactly as received (the file sink's log hides uncommitted files)."""
    from reelrank.schemas import RAW

    return spark.read.schema(RAW["ratings"]).parquet(quarantine)
