"""Jobs that make tables available to others: the clean part of faulty tables, and tables that
later sessions find by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cleaning import REASON, with_reasons
from reelrank.plans.reports import STRICT_TS_SQL
from reelrank.schemas import RAW, SPECS, TABLE_NAMES
from reelrank.session import ensure_checkpoint_dir, work_dir
from reelrank.sources import lasting
from reelrank.sources.jdbc import row_count_table
from reelrank.tables import read_table, table_path


def publish_clean_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the rows of the five raw tables that are fit for it, and set the others aside.

    Clean rows go to ``out/clean/<table>``, all others unchanged to ``out/quarantine/<table>`` with
    their reason (by default under a fresh folder). References are checked against published rows,
    so tables that others refer to come first. Returns one row per table: rows_read,
    rows_published and rows_quarantined, counted in the input and in the files written.
    """
    out = out or work_dir(spark, "published")
    ensure_checkpoint_dir(spark)
    clean: dict[str, DataFrame] = {}
    aside, read = {}, {}
    for name in sorted(TABLE_NAMES, key=lambda n: bool(SPECS[n].references)):
        read[name] = read_table(spark, root, name)
        # Both parts are cut from the same rows, whatever is computed again.
        judged = with_reasons(read[name], name, clean).checkpoint()
        for part, rows, found in (("clean", judged.where(F.col(REASON).isNull()).drop(REASON), clean),
                                  ("quarantine", judged.where(F.col(REASON).isNotNull()), aside)):
            path = f"{out}/{part}/{name}"
            rows.write.parquet(path)
            found[name] = spark.read.schema(rows.schema).parquet(path)
    counts = [row_count_table(spark, tables).withColumnRenamed("rows", column) for tables, column in
              ((read, "rows_read"), (clean, "rows_published"), (aside, "rows_quarantined"))]
    return reduce(lambda a, b: a.join(b, "table_name"), counts)


_TIME_OK = f"(ts IS NULL OR ({STRICT_TS_SQL.format(c='ts')}) IS NOT NULL)"

PUBLISH_CLEAN_TABLES_SQL = f"""
WITH r AS (SELECT *, movieid IS NOT NULL AND {_TIME_OK} AS good FROM ratings),
     t AS (SELECT *, movieid IS NOT NULL AND tag IS NOT NULL AND coalesce(length(tag) <= 255, true)
                     AND {_TIME_OK} AS good FROM tags),
     m AS (SELECT *, movieid IS NOT NULL AND coalesce(length(title) <= 255, true)
                     AND coalesce(length(genres) <= 255, true) AS good FROM movies),
     g AS (SELECT *, tagid IS NOT NULL AND coalesce(length(tag) <= 255, true) AS good
           FROM genome_tags),
     n AS (
  SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT userid, movieid FROM r WHERE good)) AS published
  UNION ALL SELECT 'tags', (SELECT count(*) FROM tags),
         (SELECT count(*) FROM (SELECT DISTINCT userid, movieid, tag FROM t WHERE good))
  UNION ALL SELECT 'movies', (SELECT count(*) FROM movies),
         (SELECT count(DISTINCT movieid) FROM m WHERE good)
  UNION ALL SELECT 'genome_tags', (SELECT count(*) FROM genome_tags),
         (SELECT count(DISTINCT tagid) FROM g WHERE good)
  UNION ALL SELECT 'genome_scores', (SELECT count(*) FROM genome_scores),
         (SELECT count(*) FROM genome_scores WHERE movieid IN (SELECT movieid FROM m WHERE good)
                                               AND tagid IN (SELECT tagid FROM g WHERE good)))
SELECT table_name, rows_read, published AS rows_published,
       rows_read - published AS rows_quarantined FROM n
"""


def lasting_catalog(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Register the five tables in the folder ``catalog`` (by default a fresh one) and describe
    their columns as a new session finds them, which is told this folder alone."""
    catalog = catalog or work_dir(spark, "catalog")
    lasting.save_tables(spark, catalog, {n: table_path(root, n) for n in TABLE_NAMES})
    later = spark.newSession()
    return reduce(DataFrame.unionByName, [lasting.describe_columns(later, name)
                                          for name in lasting.open_tables(later, catalog)])


LASTING_CATALOG_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, '{f.name}' AS column_name, {i} AS position,
       '{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_nulls FROM {name}"""
    for name in TABLE_NAMES for i, f in enumerate(RAW[name].fields, 1))
