"""Append-only changelog tables written from ``foreachBatch`` and resolved on read.

Each micro-batch appends its rows under ``log/_writer=<query id>/_epoch=<batch id>``: a query
that starts with a new checkpoint numbers its batches from 0 again, under an id of its own. A
reader resolves the newest value per key. To keep reads from growing with the whole history,
``compact`` writes the resolved table as a snapshot with a list of the newest batch id it covers
per writer; readers then take the newest complete snapshot plus only the log partitions after it.
A batch re-run after a failure appends identical rows, which resolve to the same values; nothing
is ever deleted or rewritten in place.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.files import exists, list_names, read_text, write_text

EPOCH = "_epoch"
WRITER = "_writer"
_SNAPSHOT = re.compile(r"^e(\d{12})-[0-9a-f]+$")


def latest_by_epoch_resolver(key) -> Callable[[DataFrame], DataFrame]:
    """Per key, the values written by the newest batch (for running aggregates)."""
    key = list(key)

    def resolve(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in key and c != EPOCH]
        best = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
        return log.groupBy(*key).agg(best).select(*key, *[F.col(f"_v.{c}").alias(c)
                                                          for c in values])
    return resolve


def current_writer(spark: SparkSession) -> str:
    """The id of the streaming query whose batch is being written (it lives in the query's
    checkpoint), or ``batch`` outside a stream."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


class Changelog:
    """A changelog at ``path``. With ``one_writer``, which running totals need because only the
    query that made them can carry them on, a second writer is refused."""

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 resolve: Callable[[DataFrame], DataFrame], one_writer: bool = False):
        self.spark, self.path, self.schema, self.resolve = spark, path.rstrip("/"), schema, resolve
        self.one_writer = one_writer

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def appender(self, prepare: Callable[[DataFrame], DataFrame] | None = None):
        """A ``foreachBatch`` function appending each (prepared) micro-batch to the log."""
        def write(batch: DataFrame, epoch_id: int) -> None:
            writer = current_writer(self.spark)
            if self.one_writer and {n for n in list_names(self.spark, self.log_path)
                                    if n.startswith(f"{WRITER}=")} - {f"{WRITER}={writer}"}:
                raise ValueError(f"{self.path} holds the running totals of another checkpoint; "
                                 "resume that one or write to a new folder")
            rows = prepare(batch) if prepare else batch
            (rows.withColumn(WRITER, F.lit(writer))
             .withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
             .write.mode("append").partitionBy(WRITER, EPOCH).parquet(self.log_path))
        return write

    def latest_snapshot(self) -> tuple[int, str] | None:
        """Number and name of the newest complete snapshot. The number is that of the last batch
        covered, counted over all writers."""
        names = set(list_names(self.spark, f"{self.path}/snapshots"))
        found = [(int(m.group(1)), name) for name in names
                 if (m := _SNAPSHOT.match(name)) and f"{name}.json" in names]
        return max(found) if found else None

    def _covered(self, snapshot: tuple[int, str] | None) -> dict[str, int]:
        """Per writer, the newest batch that a snapshot covers."""
        if snapshot is None:
            return {}
        return json.loads(read_text(self.spark, f"{self.path}/snapshots/{snapshot[1]}.json"))

    def _log(self) -> DataFrame:
        schema = f"{self.schema}, {WRITER} string, {EPOCH} bigint"
        if not exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.log_path)

    def _rows(self, snapshot: tuple[int, str] | None, log: DataFrame) -> DataFrame:
        for writer, newest in self._covered(snapshot).items():
            log = log.where((F.col(WRITER) != writer) | (F.col(EPOCH) > newest))
        if snapshot is None:
            return log.drop(WRITER)
        base = (self.spark.read.schema(self.schema)
                .parquet(f"{self.path}/snapshots/{snapshot[1]}")
                .withColumn(EPOCH, F.lit(snapshot[0]).cast("bigint")))
        return base.unionByName(log.drop(WRITER))

    def rows(self) -> DataFrame:
        """Snapshot rows (tagged with their batch id) plus the log batches after it."""
        return self._rows(self.latest_snapshot(), self._log())

    def read(self) -> DataFrame:
        """The resolved table: newest snapshot plus the batches after it."""
        return self.resolve(self.rows())

    def compact(self) -> str | None:
        """Write the resolved table as a snapshot covering every batch logged so far."""
        snapshot, log = self.latest_snapshot(), self._log()
        newest = dict(log.groupBy(WRITER).agg(F.max(EPOCH)).collect())
        if not newest:
            return None
        for writer, epoch in newest.items():
            log = log.where((F.col(WRITER) != writer) | (F.col(EPOCH) <= epoch))
        log = log.where(F.col(WRITER).isin(list(newest)))
        number = sum(epoch + 1 for epoch in newest.values()) - 1
        target = f"{self.path}/snapshots/e{number:012d}-{uuid.uuid4().hex[:12]}"
        self.resolve(self._rows(snapshot, log)).write.mode("errorifexists").parquet(target)
        write_text(self.spark, f"{target}.json", json.dumps(newest))
        return target
