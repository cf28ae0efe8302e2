"""Running per-movie and per-day statistics over the rating stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import strict_time
from reelrank.sources.changelog import Changelog, latest_by_epoch_resolver
from reelrank.streaming.sources import rating_stream


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def start_movie_stats(spark: SparkSession, folder: str, out: str, checkpoint: str,
                      pattern: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None):
    """Running rows, non-null ratings and mean rating per movie (state in the checkpoint).

    Update mode emits only the movies a micro-batch touched; each emission carries the full
    running totals, appended to the changelog at ``out``.
    """
    stream = rating_stream(spark, folder, pattern, max_files_per_trigger)
    stats = (stream.where(F.col("movieid").isNotNull()).groupBy("movieid")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"),
                  F.avg("rating").alias("avg_rating")))
    w = (stats.writeStream.outputMode("update")
         .foreachBatch(movie_stats_changelog(spark, out).appender())
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, processing_time).start()


MOVIE_STATS_SCHEMA = "movieid bigint, n_rows bigint, n_ratings bigint, avg_rating double"
DAILY_TOTALS_SCHEMA = "day date, n_rows bigint, avg_rating double"


def movie_stats_changelog(spark: SparkSession, out: str) -> Changelog:
    return Changelog(spark, out, MOVIE_STATS_SCHEMA, latest_by_epoch_resolver(["movieid"]),
                     one_writer=True)


def daily_totals_changelog(spark: SparkSession, out: str) -> Changelog:
    return Changelog(spark, f"{out}/totals", DAILY_TOTALS_SCHEMA,
                     latest_by_epoch_resolver(["day"]), one_writer=True)


def day_users_changelog(spark: SparkSession, out: str) -> Changelog:
    """The (day, user) pairs of all batches; a pair that several batches hold counts once."""
    return Changelog(spark, f"{out}/day_users", "day date, userid bigint",
                     lambda rows: rows.select("day", "userid").distinct())


def movie_stats_table(spark: SparkSession, out: str) -> DataFrame:
    return movie_stats_changelog(spark, out).read()


def _with_day(stream: DataFrame) -> DataFrame:
    return stream.withColumn("day", F.to_date(strict_time("ts"))).where(F.col("day").isNotNull())


def start_daily_activity(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         pattern: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None):
    """Per day of rating time: running rows and mean rating, and the distinct (day, user) pairs.

    Late rows update their own day whenever they arrive. Each batch appends its
    distinct (day, userid) pairs, and repeats between batches go when the pairs are read, so the
    stream keeps no pairs in its state.
    Returns both queries.
    """
    stream = _with_day(rating_stream(spark, folder, pattern, max_files_per_trigger))
    totals = stream.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.avg("rating").alias("avg_rating"))
    q1 = _trigger(totals.writeStream.outputMode("update")
                  .foreachBatch(daily_totals_changelog(spark, out).appender())
                  .option("checkpointLocation", f"{checkpoint}/totals"),
                  available_now, processing_time).start()
    pairs = stream.select("day", "userid").where(F.col("userid").isNotNull())
    q2 = _trigger(pairs.writeStream
                  .foreachBatch(day_users_changelog(spark, out).appender(DataFrame.distinct))
                  .option("checkpointLocation", f"{checkpoint}/day_users"),
                  available_now, processing_time).start()
    return q1, q2


def daily_activity_table(spark: SparkSession, out: str) -> DataFrame:
    totals = daily_totals_changelog(spark, out).read()
    users = (day_users_changelog(spark, out).read()
             .groupBy("day").agg(F.count(F.lit(1)).alias("n_users")))
    return totals.join(users, "day", "left").select(
        "day", "n_rows", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "avg_rating")


def start_daily_counts_watermarked(spark: SparkSession, folder: str, out: str,
                                   checkpoint: str, lateness: str = "7 days",
                                   pattern: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True,
                                   processing_time: str | None = None):
    """Daily rating counts emitted once, when the watermark passes the end of the day.

    Rows whose time is older than the watermark (latest time seen minus ``lateness``) are
    dropped, so state stays bounded; each day is appended to the file sink exactly once.
    """
    stream = rating_stream(spark, folder, pattern, max_files_per_trigger)
    # Watermarks need an instant. Read as UTC, whatever the session's zone, windows of a day start at
    # midnight of the text's own day.
    instant = F.when(strict_time("ts").isNotNull(), F.concat("ts", F.lit("+00:00")).cast("timestamp"))
    timed = stream.withColumn("event_time", instant).where(F.col("event_time").isNotNull())
    daily = (timed.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("avg_rating"))
             .select(F.date_from_unix_date((F.unix_seconds("w.start") / 86_400).cast("int"))
                     .alias("day"), "n_rows", "avg_rating"))
    w = (daily.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, processing_time).start()


def daily_counts_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("day date, n_rows bigint, avg_rating double").parquet(out)
