"""Streaming jobs run to completion over the rating files of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import work_dir
from reelrank.streaming import aggregates, ingest


def ratings_path(root: str) -> str:
    """The ratings table as a pattern that matches nothing else: Spark streams a single file only
    from a pattern, and a folder from either."""
    return f"{root.rstrip('/')}/rating[s].parquet"


def stream_rating_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream_ingest")
    paths = ingest.IngestPaths(f"{base}/current", f"{base}/quarantine", f"{base}/checkpoint")
    ingest.run_rating_ingest(spark, ratings_path(root), paths)
    return ingest.current_table(spark, paths.target)


def stream_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream_movie_stats")
    aggregates.start_movie_stats(spark, ratings_path(root), f"{base}/out",
                                 f"{base}/checkpoint").awaitTermination()
    return aggregates.movie_stats_table(spark, f"{base}/out")


STREAM_MOVIE_STATS_SQL = """
SELECT movieid, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE movieid IS NOT NULL GROUP BY movieid
"""


def stream_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream_daily")
    for q in aggregates.start_daily_activity(spark, ratings_path(root), f"{base}/out",
                                             f"{base}/checkpoint"):
        q.awaitTermination()
    return aggregates.daily_activity_table(spark, f"{base}/out")


def stream_daily_activity_watermarked(spark: SparkSession, root: str,
                                      lateness: str = "7 days") -> DataFrame:
    base = work_dir(spark, "stream_daily_watermarked")
    aggregates.start_daily_counts_watermarked(spark, ratings_path(root), f"{base}/out",
                                              f"{base}/checkpoint", lateness).awaitTermination()
    return aggregates.daily_counts_table(spark, f"{base}/out")


def _strict(c="ts"):
    from reelrank.plans.reports import STRICT_TS_SQL

    return STRICT_TS_SQL.format(c=c)


STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT CAST({_strict()} AS DATE) AS day, count(*) AS n_rows, count(DISTINCT userid) AS n_users,
       avg(rating) AS avg_rating
FROM ratings WHERE ({_strict()}) IS NOT NULL GROUP BY 1
"""


def _current_sql():
    from reelrank.plans.ratings import CURRENT_RATINGS_SQL

    return CURRENT_RATINGS_SQL


STREAM_RATING_INGEST_SQL = _current_sql()
