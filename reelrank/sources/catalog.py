"""Catalog registration of stored table folders as external tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name.lower()}` {f.dataType.simpleString()}" for f in schema.fields)


def register_tables(spark: SparkSession, db: str, root: str, tables: dict,
                    fmt: str = "parquet", replace: bool = True,
                    options: dict | None = None) -> list[str]:
    """Register each table over ``root/<name>`` in database ``db`` without moving data.

    ``tables`` maps a table name to its declared schema; ``options`` maps a table name to
    reader options (for example an Avro reader schema). All new entries are made under passing
    names first and take the place of the old ones only when none has failed. With ``replace``, the
    database then holds these tables alone. Only catalog entries are dropped: the tables are
    external, so their files stay.
    """
    if fmt == "avro":
        from reelrank.sources.avro import avro_format

        fmt = avro_format(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    before = {r.tableName for r in spark.sql(f"SHOW TABLES IN `{db}`").collect()
              if not r.isTemporary}
    mark = f"__new_{uuid.uuid4().hex[:8]}"
    for name, schema in tables.items():
        opts = dict((options or {}).get(name, {}))
        opts["path"] = f"{root.rstrip('/')}/{name}"
        opt_sql = ", ".join(f"'{k}' '{_quote(v)}'" for k, v in opts.items())
        spark.sql(f"CREATE TABLE `{db}`.`{name}{mark}` ({_ddl(schema)}) USING {fmt} "
                  f"OPTIONS ({opt_sql})")
    for name in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.sql(f"ALTER TABLE `{db}`.`{name}{mark}` RENAME TO `{db}`.`{name}`")
    if replace:
        for name in before - {t.lower() for t in tables}:
            spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    return list(tables)


def _quote(v: str) -> str:
    return str(v).replace("\\", "\\\\").replace("'", "\\'")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)
