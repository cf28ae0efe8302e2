"""Delimited, Avro, JDBC and catalog round trips, row indexes, versioned merges and the
validated load."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from reelrank.schemas import RAW
from reelrank.session import work_dir
from reelrank.sources import catalog, delimited
from reelrank.sources.tables import LatestTable
from tests.conftest import  normalized


def _file(text: str, name: str = "data.csv") -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_load_null_word_empty_and_quotes(spark):
    path = _file('movieid,title,genres\n1,null,x\n2,"",x\n3,NA,x\n4,"a, ""b"" c",x\n'
                 '5, padded ,x\n')
    out = delimited.csv_load(spark, path, RAW["movies"]).orderBy("movieid").collect()
    assert [r.title for r in out] == [None, "", "NA", 'a, "b" c', " padded "]
    assert out[0].movieid == 1 and isinstance(out[0].movieid, int)


@pytest.mark.parametrize("body", ["1,a,b,c\n", "1,a,b,c,d\n", "1,a\n", "x1,a,b\n"],
                         ids=["extra-field", "two-extra-fields", "missing-field", "bad-id"])
def test_csv_load_fails_on_a_bad_row(spark, body):
    path = _file("movieid,title,genres\n2,ok,g\n" + body)
    with pytest.raises(Exception):
        delimited.csv_load(spark, path, RAW["movies"]).collect()


HARD_TEXTS = [None, "", "null", " null", "NULL", "a,null,b", ",", '"', '""', "line\nbreak", "\r\n", " x ",
              "a\n,null\n", "null,", "é e\u0301", "x" * 9000 + '"\n' * 50, "tab\t", "\\", "a\\", "'"]


def test_written_text_comes_back_unchanged(spark):
    rows = [(i if i % 5 else None, text, other) for i, (text, other) in
            enumerate(zip(HARD_TEXTS, reversed(HARD_TEXTS)))]
    df = spark.createDataFrame(rows, RAW["movies"])
    path = work_dir(spark, "texts")
    delimited.write_csv(df.repartition(3), path)
    back = delimited.csv_load(spark, path, RAW["movies"])
    assert normalized(back.collect()) == normalized(rows)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/one.csv"
    for sep in ",|":
        delimited.export_delimited(df.coalesce(1), path, sep)
        back = delimited.read_delimited(spark, path, RAW["movies"], sep)
        assert [tuple(r) for r in back.collect()] == rows
    delimited.export_delimited(df.limit(0), path)
    assert open(path, encoding="utf-8").read() == "movieid,title,genres\n"
    assert delimited.read_delimited(spark, path, RAW["movies"]).count() == 0


def test_csv_tolerant_skips_long_lines_and_pads_short_ones(spark):
    path = _file("id,t,v\n1,ok,4.0\n2,A, The,3.0\n3,short\n4,x,5,\n5,\"q\",\n")
    out = delimited.csv_load_tolerant(spark, path, "id bigint, t string, v double").collect()
    assert sorted(out) == sorted([(1, "ok", 4.0), (3, "short", None), (5, '"q"', None)])


def test_csv_tolerant_drops_a_leading_index_column(spark):
    path = _file(",id,t\n0,1,a\n1,2,b,extra\n2,3\n")
    out = delimited.csv_load_tolerant(spark, path, "id bigint, t string",
                                      index_col=True).collect()
    assert sorted(out) == [(1, "a"), (3, None)]


def test_export_delimited_is_one_ordered_file_and_replaces_earlier(spark):
    rows = [(i, f"t{i}, with comma" if i % 3 == 0 else f' "q{i}" ', i / 7) for i in range(50)]
    rows.append((99, None, None))
    df = spark.createDataFrame(rows, "id bigint, title string, x double").repartition(4)
    ordered = df.orderBy(F.desc_nulls_last("x"), "id")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/out.csv"
    delimited.export_delimited(df.limit(1), path)
    delimited.export_delimited(ordered, path, ",", ["movieId", "title", "avg"])
    visible = sorted(n for n in os.listdir(folder) if not n.startswith("."))
    assert os.path.isfile(path) and visible == ["out.csv"]
    with open(path, encoding="utf-8") as f:
        assert f.readline().strip() == "movieId,title,avg"
    back = delimited.read_delimited(spark, path, "id bigint, title string, x double").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in ordered.collect()]


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 13 % 1000).alias("v"))
    out = delimited.with_row_index(df.where("v % 3 = 0")).collect()
    assert sorted(r.row_index for r in out) == list(range(len(out)))
    assert sorted(r.v for r in out) == sorted(v for v in range(1000) if v % 3 == 0)


def test_predictions_export_reads_back(spark):
    df = spark.createDataFrame([(1, 2, 3.5, 0.1), (2, 3, None, 1e-17)],
                               "userid bigint, movieid bigint, rating double, prediction double")
    out = work_dir(spark, "preds")
    delimited.export_predictions(df.repartition(2), out)
    back = delimited.read_predictions(spark, out, "userid bigint, movieid bigint, "
                                                  "rating double, prediction double").collect()
    assert sorted(r.row_index for r in back) == [0, 1]
    assert sorted(tuple(r)[1:] for r in back) == sorted(tuple(r) for r in df.collect())


def test_catalog_takes_declared_types(spark):
    stored = work_dir(spark, "typed")
    spark.createDataFrame([(1, "a")], "id bigint, s string").write.parquet(f"{stored}/t")
    db = f"c_{uuid.uuid4().hex[:6]}"
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("ID", T.LongType()), T.StructField("S", T.StringType())])
    catalog.register_tables(spark, db, stored, {"t": schema})
    assert catalog.table_scan(spark, f"{db}.t").dtypes == [("id", "bigint"), ("s", "string")]


def _batch(spark, rows):
    return spark.createDataFrame(
        [(u, m, r, None if t is None else __import__("datetime").datetime(2001, 1, t))
         for u, m, r, t in rows], "userid bigint, movieid bigint, rating double, "
                                  "ts timestamp_ntz")


def test_merge_inserts_updates_and_is_idempotent(spark):
    table = LatestTable(spark, work_dir(spark, "merge"))
    first = table.merge(_batch(spark, [(1, 1, 3.0, 1), (1, 2, 4.0, 1), (1, 2, 2.0, 5)]))
    assert (first["inserted"], first["updated"], first["batch"]) == (2, 0, 0)
    batch = _batch(spark, [(1, 1, 5.0, 2), (1, 2, 1.0, 3), (2, 1, 1.0, 1), (1, 1, 4.0, 2)])
    second = table.merge(batch)
    assert (second["inserted"], second["updated"]) == (1, 1)
    again = table.merge(batch)
    assert (again["inserted"], again["updated"], again["batch"]) == (0, 0, 2)
    want = [(1, 1, 5.0, 2), (1, 2, 2.0, 5), (2, 1, 1.0, 1)]
    got = sorted((r.userid, r.movieid, r.rating, r.ts.day) for r in table.read().collect())
    assert got == want
    assert sorted(tuple(r) for r in table.merges().collect()) == [(0, 2, 0), (1, 1, 1), (2, 0, 0)]
    table.compact()
    assert table.merge(_batch(spark, [(3, 3, 1.0, 1)]))["batch"] == 3
    got = sorted((r.userid, r.movieid, r.rating, r.ts.day) for r in table.read().collect())
    assert got == sorted(want + [(3, 3, 1.0, 1)])
