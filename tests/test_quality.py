"""Constraint checks, day parsing and current ratings."""

from __future__ import annotations

import pytest

from reelrank.functions import strict_time
from reelrank.operators import current, prepare, quality
from reelrank.plans import quality as jobs
from reelrank.plans import ratings as rating_jobs
from tests.conftest import ODD, SF_MID, SF_SMALL, assert_matches_sql

CASES = [
    (jobs.rating_key_violations, jobs.RATING_KEY_VIOLATIONS_SQL),
    (jobs.tag_key_violations, jobs.TAG_KEY_VIOLATIONS_SQL),
    (jobs.movie_key_violations, jobs.MOVIE_KEY_VIOLATIONS_SQL),
    (jobs.genome_score_fk_violations, jobs.GENOME_SCORE_FK_VIOLATIONS_SQL),
    (jobs.domain_violations, jobs.DOMAIN_VIOLATIONS_SQL),
    (jobs.required_value_violations, jobs.REQUIRED_VALUE_VIOLATIONS_SQL),
    (jobs.drop_incomplete_ratings, jobs.DROP_INCOMPLETE_RATINGS_SQL),
    (jobs.rating_days, jobs.RATING_DAYS_SQL),
    (jobs.tag_days, jobs.TAG_DAYS_SQL),
    (rating_jobs.current_ratings, rating_jobs.CURRENT_RATINGS_SQL),
    (rating_jobs.train_test_split_keyed, rating_jobs.TRAIN_TEST_SPLIT_KEYED_SQL),
]


@pytest.mark.parametrize("folder", [SF_SMALL, ODD, SF_MID])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def test_strict_time_accepts_only_the_exact_format(spark):
    texts = ["2005-04-02 23:53:47", None, "bad", "", "n/a", "1112486027", "2005-04-02T23:53:47Z",
             "2005-13-01 00:00:00", "2005-02-30 10:00:00", "0000-00-00 00:00:00",
             "2004-02-29 12:00:00", " 2005-04-02 23:53:47", "2005-4-2 23:53:47",
             "2004-02-29 24:00:00", "2004-02-28 23:59:60", "2005-04-02 23:53:47.5"]
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    got = [r.p for r in df.select(strict_time("ts").alias("p")).collect()]
    ok = [str(g) if g is not None else None for g in got]
    assert ok == ["2005-04-02 23:53:47", None, None, None, None, None, None, None, None, None,
                  "2004-02-29 12:00:00", None, None, None, None, None]


def test_parse_day_cuts_to_midnight_and_keeps_columns(spark):
    df = spark.createDataFrame([(1, "2005-04-02 23:53:47"), (2, None), (3, "bad")],
                               "id int, ts string")
    out = prepare.parse_day(df).collect()
    assert [str(r.ts) if r.ts else None for r in out] == ["2005-04-02 00:00:00", None, None]
    assert prepare.parse_day(df).dtypes == [("id", "int"), ("ts", "timestamp_ntz")]


def test_foreign_key_ignores_null_children(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    assert [r.k for r in quality.check_foreign_key(child, parent, ["k"]).collect()] == [9]


def test_domain_counts_code_points(spark):
    ok, long = "a" * 255, "b" * 256
    nfd = "e\u0301" * 128  # decomposed accents: 256 code points, 128 letters
    movies = spark.createDataFrame([(1, ok, "g"), (2, long, "g"), (3, nfd, "g"), (4, None, "g")],
                                   "movieid bigint, title string, genres string")
    out = quality.domain_violations({"movies": movies}).collect()
    assert sorted(r.value for r in out) == sorted([long, nfd])


def test_key_check_treats_nulls_as_one_value(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (None, 2), (None, 2), (3, None), (4, 4)],
                               "userid bigint, movieid bigint")
    out = {(r.userid, r.movieid): r.n_rows
           for r in quality.key_violation_rows(df, ["userid", "movieid"]).collect()}
    assert out == {(1, 1): 2, (None, 2): 2, (3, None): 1}


def test_current_rating_latest_then_larger(spark):
    rows = [(1, 1, 3.0, "2001-01-01 00:00:00"), (1, 1, 4.0, "2001-01-01 00:00:00"),
            (1, 1, 5.0, "2000-01-01 00:00:00"), (1, 1, 1.0, "2001-13-01 00:00:00"),
            (1, 2, None, "2002-01-01 00:00:00"), (1, 2, 2.0, "2001-06-01 00:00:00"),
            (2, None, 2.0, "2001-06-01 00:00:00")]
    df = spark.createDataFrame(rows, "userid bigint, movieid bigint, rating double, ts string")
    out = sorted((r.userid, r.movieid, r.rating, str(r.ts))
                 for r in current.current_ratings(df).collect())
    assert out == [(1, 1, 4.0, "2001-01-01 00:00:00"), (1, 2, 2.0, "2001-06-01 00:00:00")]


def test_rows_outside_their_domain_or_with_missing_values(spark):
    from reelrank.operators.prepare import project_rename
    from reelrank.schemas import RAW

    tags = spark.createDataFrame([(1, 1, "x" * 256, None), (2, 1, "ok", "2001-02-30 00:00:00"),
                                  (3, None, None, "2001-02-03 04:05:06")], RAW["tags"])
    assert sorted(r.userid for r in quality.check_domain(tags, "tags").collect()) == [1, 2]
    assert [r.userid for r in quality.check_not_null(tags, ["movieid", "tag"]).collect()] == [3]
    renamed = project_rename(tags, {"tag": "text", "userid": "user"})
    assert renamed.columns == ["text", "user"] and renamed.count() == 3
