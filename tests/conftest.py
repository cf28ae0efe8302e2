"""Shared fixtures: a local session, DuckDB over the test tables, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF_SMALL = f"{DATA_DIR}/sf0.001"
SF_MID = f"{DATA_DIR}/sf0.01"
ODD = f"{DATA_DIR}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False):
    """The DataFrame equals the SQL result over the folder's tables (as a multiset, or in
    order when ``ordered``), with doubles compared to six decimals."""
    con = duck_over(folder)
    expected = con.execute(sql).fetchall()
    got = df.collect()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.description]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == \
            [tuple(_norm(x) for x in r) for r in expected]
    else:
        assert normalized(got) == normalized(expected)
