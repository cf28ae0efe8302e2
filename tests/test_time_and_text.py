"""Edge cases of time parsing, text folding, strict CSV loads and rating streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelrank.functions.timeparse import day_of, is_strict_time
from reelrank.plans import streams
from reelrank.sources.delimited import csv_load
from tests.conftest import SF_SMALL


def test_time_text_with_a_final_line_break_is_invalid(spark):
    df = spark.createDataFrame([("2005-04-02 23:53:47",), ("2005-04-02 23:53:47\n",)], ["ts"])
    assert [r[0] for r in df.select(is_strict_time("ts")).collect()] == [True, False]


def test_day_is_midnight_in_any_session_zone(spark):
    df = spark.createDataFrame([("2005-10-16 12:00:00",)], ["ts"])
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert df.select(day_of("ts").cast("string")).first()[0] == "2005-10-16 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_tags_fold_outer_white_space_of_any_kind(spark):
    from reelrank.functions.text import fold_text  # declares a UDF, which needs the session

    df = spark.createDataFrame([("\tDark  Tale\n",)], ["tag"])
    assert df.select(fold_text("tag")).first()[0] == "dark tale"


def test_a_short_line_fails_a_count_too(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movieid,title,genres\n1,A,Drama\n2,B\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        csv_load(spark, str(tmp_path), "movieid long, title string, genres string").select(
            "movieid").agg(F.count("*")).collect()


def test_streams_read_a_ratings_folder_with_late_old_files(spark, tmp_path):
    ratings = spark.read.parquet(f"{SF_SMALL}/ratings.parquet")
    folder = tmp_path / "ratings.parquet"
    ratings.repartition(3).write.parquet(str(folder))
    parts = sorted(p for p in folder.iterdir() if p.name.startswith("part-"))
    os.utime(parts[0], (1_000_000_000, 1_000_000_000))
    found = streams.stream_movie_stats(spark, str(tmp_path)).agg(F.sum("n_rows")).first()[0]
    assert found == ratings.filter("movieid is not null").count()
