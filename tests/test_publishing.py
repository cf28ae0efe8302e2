"""Clean and set-aside parts of raw tables, and the catalog that later sessions open."""

from __future__ import annotations

import subprocess
import sys


from reelrank.operators.cleaning import with_reasons
from reelrank.plans import publishing
from reelrank.schemas import RAW, TABLE_NAMES
from reelrank.session import work_dir
from reelrank.sources import lasting
from reelrank.tables import read_table, table_path
from tests.conftest import ODD, SF_SMALL, assert_matches_sql


def test_counts_match_sql(spark):
    for folder in (SF_SMALL, ODD):
        assert_matches_sql(publishing.publish_clean_tables(spark, folder), folder,
                           publishing.PUBLISH_CLEAN_TABLES_SQL)


def test_clean_and_quarantined_rows_add_up_to_the_input(spark):
    out = work_dir(spark, "split")
    publishing.publish_clean_tables(spark, ODD, out)
    for name in TABLE_NAMES:
        given = read_table(spark, ODD, name)
        clean = spark.read.parquet(f"{out}/clean/{name}")
        aside = spark.read.parquet(f"{out}/quarantine/{name}")
        assert aside.where("reason is null").count() == 0
        both = clean.union(aside.drop("reason"))
        assert both.exceptAll(given).count() == given.exceptAll(both).count() == 0


def test_the_latest_rating_of_a_key_is_published(spark):
    rows = [(1, 1, 3.0, "2001-01-01 00:00:00"), (1, 1, 4.0, "2001-01-01 00:00:00"),
            (1, 1, 5.0, None), (1, 1, 5.0, "2009-13-01 00:00:00"), (1, None, 5.0, None),
            (2, 1, None, None), (2, 1, None, None)]
    found = with_reasons(spark.createDataFrame(rows, RAW["ratings"]), "ratings")
    assert sorted((r.userid, r.rating) for r in found.where("reason is null").collect()) == [
        (1, 4.0), (2, None)]
    assert {r.reason for r in found.collect()} == {
        None, "key is taken by another row", "ts is not a valid time", "movieid is missing"}


def test_scores_need_published_parents(spark):
    scores = spark.createDataFrame([(1, 7, 0.1), (1, 7, 0.1), (2, 7, 0.2), (1, 8, 0.3),
                                    (None, 7, 0.4)], RAW["genome_scores"])
    parents = {"movies": spark.createDataFrame([(1, "a", "b")], RAW["movies"]),
               "genome_tags": spark.createDataFrame([(7, "t")], RAW["genome_tags"])}
    found = with_reasons(scores, "genome_scores", parents)
    assert [r.relevance for r in found.where("reason is null").collect()] == [0.1, 0.1]


def test_a_new_process_reads_all_tables_by_name(spark):
    catalog = work_dir(spark, "catalog").replace("file:", "")
    tables = {n: table_path(SF_SMALL, n) for n in TABLE_NAMES}
    lasting.save_tables(spark, catalog, {"ratings": table_path(SF_SMALL, "movies")})
    lasting.save_tables(spark, catalog, tables)
    code = f"""
from pyspark.sql import SparkSession
from reelrank.sources.lasting import open_tables
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
for name in open_tables(spark, {catalog!r}):
    print("found", name, spark.table(name).count(), ",".join(spark.table(name).columns))
"""
    shown = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True,
                           timeout=300, check=True).stdout
    found = [line.split()[1:] for line in shown.splitlines() if line.startswith("found")]
    assert found == [[n, str(read_table(spark, SF_SMALL, n).count()),
                      ",".join(RAW[n].fieldNames())] for n in sorted(TABLE_NAMES)]


def test_described_columns_match_sql(spark):
    catalog = work_dir(spark, "catalog")
    for _ in range(2):
        assert_matches_sql(publishing.lasting_catalog(spark, ODD, catalog), ODD,
                           publishing.LASTING_CATALOG_SQL)
