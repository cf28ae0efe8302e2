"""Reading the raw tables from a folder that holds one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import RAW, TABLE_NAMES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema (no inference, columns pruned lazily)."""
    return spark.read.schema(RAW[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
