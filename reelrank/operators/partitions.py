"""Partitions that grow in number with the rows, so that the work of one task does not."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows that one task sorts or groups at a time, unless a key has more.
ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, with all rows of a key in one partition: as many
    partitions as the session sets for shuffles, and more if they would hold over
    ``ROWS_PER_TASK`` rows."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
