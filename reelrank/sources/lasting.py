"""A catalog that outlives the session: table definitions kept as files beside the data.

The session's own catalog forgets its tables when the application ends, unless the cluster runs a
metastore. Here each registration writes one small table of definitions (name, place, format and
schema) to the catalog's folder, under the next number. A later session that knows only this folder
opens the newest complete one and reads the tables by name. Earlier definitions stay in place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelrank.sources.files import exists, list_names

DEFINITIONS = "table_name string, path string, format string, schema string"


def _versions(spark: SparkSession, catalog: str) -> list[int]:
    return sorted(int(n) for n in list_names(spark, catalog) if n.isdigit())


def save_tables(spark: SparkSession, catalog: str, tables: dict[str, str],
                fmt: str = "parquet") -> None:
    """Register the stored ``tables`` (name to path) in the folder ``catalog``, beside those that
    are registered already. A name that is taken now means the new table. The data stays where
    it is, and nothing is visible before all definitions are written."""
    known = {r.table_name: r for r in _definitions(spark, catalog)}
    for name, path in tables.items():
        schema = spark.read.format(fmt).load(path).schema
        known[name.lower()] = (name.lower(), path, fmt, schema.json())
    numbers = _versions(spark, catalog)
    rows = spark.createDataFrame(sorted(tuple(r) for r in known.values()), DEFINITIONS)
    rows.coalesce(1).write.parquet(f"{catalog}/{numbers[-1] + 1 if numbers else 1}")


def _definitions(spark: SparkSession, catalog: str) -> list:
    for number in reversed(_versions(spark, catalog)):
        if exists(spark, f"{catalog}/{number}/_SUCCESS"):
            return spark.read.schema(DEFINITIONS).parquet(f"{catalog}/{number}").collect()
    return []


def open_tables(spark: SparkSession, catalog: str) -> list[str]:
    """Make every table of the folder ``catalog`` readable by name in this session, for
    ``spark.table`` and SQL alike, and return the names."""
    names = []
    for r in _definitions(spark, catalog):
        schema = T.StructType.fromJson(json.loads(r.schema))
        spark.read.schema(schema).format(r.format).load(r.path).createOrReplaceTempView(r.table_name)
        names.append(r.table_name)
    return names


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of the table ``name``: table_name, column_name, position (from 1),
    data_type and non_nulls, the rows that hold a value there."""
    table = spark.table(name)
    counts = table.selectExpr(*(f"count(`{f.name}`) AS `{i}`" for i, f in enumerate(table.schema)))
    rows = ", ".join(f"'{f.name.lower()}', {i + 1}, '{f.dataType.simpleString()}', `{i}`"
                     for i, f in enumerate(table.schema))
    return counts.selectExpr(f"'{name}' AS table_name", f"stack({len(table.schema)}, {rows}) AS "
                             "(column_name, position, data_type, non_nulls)")
