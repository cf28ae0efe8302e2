"""A keyed table that keeps, per key, the row with the greatest ordering value.

Merges are merge-on-read: a merge appends the batch's winning rows as a new batch of the
table's changelog (work proportional to the batch, not the table), and readers resolve the
greatest row per key over the newest snapshot plus later batches. Merging the same batch again
appends rows that resolve to the same table, so the result does not change. ``compact`` writes a
snapshot so reads do not grow with the history. Streaming jobs write the same format with their
micro-batch ids as batch numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.changelog import EPOCH, WRITER, Changelog, current_writer
from reelrank.sources.files import list_names

MERGES_SCHEMA = "batch bigint, inserted bigint, updated bigint"


class LatestTable:
    def __init__(self, spark: SparkSession, path: str, key=("userid", "movieid"),
                 order=("ts", "rating"),
                 schema: str = "userid bigint, movieid bigint, rating double, ts timestamp_ntz"):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.order, self.schema = list(key), list(order), schema
        self.columns = [c.strip().split()[0] for c in schema.split(",")]
        self.log = Changelog(spark, self.path, schema, self._resolve)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return self.winners(rows.drop(EPOCH) if EPOCH in rows.columns else rows)

    def winners(self, rows: DataFrame) -> DataFrame:
        """One row per key: the greatest ``order`` value (max is combined map-side)."""
        best = F.max(F.struct(*self.order)).alias("_best")
        return (rows.groupBy(*self.key).agg(best)
                .select(*self.key, *[F.col(f"_best.{c}").alias(c) for c in self.order])
                .select(*self.columns))

    def read(self) -> DataFrame:
        return self.log.read()

    def compact(self) -> str | None:
        return self.log.compact()

    def appender(self, prepare=None):
        """``foreachBatch`` writer: reduce each micro-batch to winners and append it."""
        def reduce(batch: DataFrame) -> DataFrame:
            rows = prepare(batch) if prepare else batch
            return self.winners(rows)
        return self.log.appender(reduce)

    def _next_batch(self) -> int:
        own = f"{self.log.log_path}/{WRITER}={current_writer(self.spark)}"
        numbers = [int(n.split("=", 1)[1]) for n in list_names(self.spark, own)
                   if n.startswith(f"{EPOCH}=")]
        return max(numbers) + 1 if numbers else 0

    def merge(self, batch: DataFrame) -> dict:
        """Merge ``batch``: new keys are inserted, keys whose batch row is greater are updated.

        The counts compare the batch's winners with the table as it was, for the batch's keys
        only; the batch itself is written once, as the next batch of the changelog. Returns
        inserted, updated and the batch number written, which :meth:`merges` lists later on.
        """
        new = self.winners(batch).persist()
        # Only the batch's keys are resolved against the table: the stored rows are first
        # reduced to those keys by a semi-join, so the aggregation is the size of the batch.
        touched = self.log.rows().join(new.select(*self.key), self.key, "left_semi")
        old = self._resolve(touched).select(*self.key, F.struct(*self.order).alias("_old"))
        cmp = new.select(*self.key, F.struct(*self.order).alias("_new")).join(
            old, self.key, "left")
        stats = cmp.agg(F.count(F.when(F.col("_old").isNull(), 1)).alias("inserted"),
                        F.count(F.when(F.col("_old").isNotNull()
                                       & (F.col("_new") > F.col("_old")), 1))
                        .alias("updated")).first()
        number = self._next_batch()
        self.log.appender()(new, number)
        new.unpersist()
        counts = {"inserted": stats["inserted"], "updated": stats["updated"], "batch": number}
        (self.spark.createDataFrame([counts], MERGES_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/merges"))
        return counts

    def merges(self) -> DataFrame:
        """One row per merge so far: batch, inserted and updated keys."""
        return self.spark.read.schema(MERGES_SCHEMA).parquet(f"{self.path}/merges")
