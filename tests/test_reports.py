"""Reports, profile and summary statistics against SQL statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from reelrank.operators import describe, reports
from reelrank.plans import ratings
from reelrank.plans import reports as jobs
from tests.conftest import ODD, SF_MID, SF_SMALL, assert_matches_sql

CASES = [
    (jobs.table_row_counts, jobs.TABLE_ROW_COUNTS_SQL, False),
    (jobs.genre_counts, jobs.GENRE_COUNTS_SQL, True),
    (jobs.movie_avg_rating, jobs.MOVIE_AVG_RATING_SQL, True),
    (jobs.movie_rating_count, jobs.MOVIE_RATING_COUNT_SQL, True),
    (jobs.genre_avg_rating, jobs.GENRE_AVG_RATING_SQL, True),
    (jobs.top_rated_movies, jobs.TOP_RATED_MOVIES_SQL, True),
    (jobs.rating_describe, jobs.RATING_DESCRIBE_SQL, False),
    (jobs.dataset_profile, jobs.DATASET_PROFILE_SQL, False),
    (jobs.ratings_with_movies, jobs.RATINGS_WITH_MOVIES_SQL, False),
    (jobs.orphan_ratings, jobs.ORPHAN_RATINGS_SQL, False),
    (jobs.genome_top_tags_per_movie, jobs.GENOME_TOP_TAGS_PER_MOVIE_SQL, False),
    (jobs.user_activity, jobs.USER_ACTIVITY_SQL, False),
    (jobs.movie_rating_trend, jobs.MOVIE_RATING_TREND_SQL, False),
    (jobs.genre_yearly_activity, jobs.GENRE_YEARLY_ACTIVITY_SQL, False),
    (ratings.popular_movies_for_new_users, ratings.POPULAR_MOVIES_FOR_NEW_USERS_SQL, False),
    (jobs.tag_text_counts, jobs.TAG_TEXT_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder", [SF_SMALL, ODD, SF_MID])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql, ordered):
    assert_matches_sql(job(spark, folder), folder, sql, ordered)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "userid bigint, movieid bigint, rating double, ts string")


def _movies(spark, rows):
    return spark.createDataFrame(rows, "movieid bigint, title string, genres string")


def test_top_rated_threshold_is_inclusive(spark):
    rows = [(u, 1, 4.0, None) for u in range(99)] + [(u, 2, 3.0, None) for u in range(100)]
    rows += [(500, 2, None, None)]
    out = reports.top_rated_items(_ratings(spark, rows),
                                  _movies(spark, [(1, "A", "x"), (2, "B", "y")])).collect()
    assert [(r.movieid, r.rating_count) for r in out] == [(2, 100)]


def test_duplicate_movie_rows_double_counts_and_keep_titles_apart(spark):
    r = _ratings(spark, [(1, 1, 4.0, None), (2, 1, 2.0, None), (3, 1, None, None),
                         (4, 9, 5.0, None), (5, None, 5.0, None)])
    m = _movies(spark, [(1, "Same", "g"), (1, "Same", "g"), (1, None, "h")])
    counts = {(x.movieid, x.title): x.rating_count
              for x in reports.item_rating_count(r, m).collect()}
    assert counts == {(1, "Same"): 4, (1, None): 2}
    means = {x.genres: x.avg_rating for x in reports.genre_avg_rating(r, m).collect()}
    assert means == {"g": 3.0, "h": 3.0}


def test_all_null_ratings_give_null_mean_ranked_last(spark):
    r = _ratings(spark, [(1, 1, None, None), (1, 2, 1.0, None)])
    m = _movies(spark, [(1, "A", "g"), (2, "B", "g")])
    out = reports.item_avg_rating(r, m).collect()
    assert [(x.movieid, x.avg_rating) for x in out] == [(2, 1.0), (1, None)]


def test_genres_are_not_split_and_ties_sort_by_name(spark):
    m = _movies(spark, [(1, "a", "Drama"), (2, "b", "Comedy|Drama"), (3, "c", "(no genre)"),
                        (4, "d", "Drama")])
    assert reports.genre_counts(m).collect() == [
        Row(genres="Drama", genre_count=2), Row(genres="(no genre)", genre_count=1),
        Row(genres="Comedy|Drama", genre_count=1)]


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = describe.describe_numeric(df, ["x"]).first()
    assert (row.n, row.mean, round(row.stddev, 6)) == (4, 2.5, 1.290994)
    assert (row.q25, row.q50, row.q75, row.min, row.max) == (1.75, 2.5, 3.25, 1.0, 4.0)


def test_quantiles_survive_many_ranges_and_repeats(spark):
    values = [float(v % 37) for v in range(5000)] + [1000.0] * 3
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    import numpy as np

    probs = (0.1, 0.5, 0.9, 1.0, 0.0)
    want = [round(w, 9) for w in np.percentile(np.array(values), [100 * p for p in probs])]
    n = len(values)
    for limit in (0, 10**6):  # the range path and the small-distinct path
        got = describe.exact_quantiles_many(df, {"x": n}, probs, ranges=16,
                                            small_distinct=limit)["x"]
        assert [round(got[p], 9) for p in probs] == want


def test_single_value_has_null_deviation(spark):
    row = describe.describe_numeric(spark.createDataFrame([(7,)], "x bigint"), ["x"]).first()
    assert (row.n, row.stddev, row.q25, row.q75) == (1, None, 7.0, 7.0)


def test_profile_counts_only_listed_movies_and_valid_days(spark):
    r = _ratings(spark, [(1, 1, 4.0, "2001-02-03 04:05:06"), (1, 1, 4.0, "2001-02-30 00:00:00"),
                         (2, 9, 3.0, "1999-12-31 23:59:59"), (2, None, 3.0, "n/a")])
    m = _movies(spark, [(1, "A", "g")])
    t = spark.createDataFrame([(1, 1, "x", None)], "userid bigint, movieid bigint, tag string, "
                                                   "ts string")
    p = reports.dataset_profile(r, m, t).first()
    assert (p.rating_rows, p.movie_rows, p.tag_rows, p.users, p.movies_rated) == (4, 1, 1, 2, 1)
    assert (str(p.first_day), str(p.last_day), p.min_ratings_per_user) == \
        ("1999-12-31", "2001-02-03", 2)


def test_top_genome_tags_dedupes_and_breaks_ties_by_tag(spark):
    scores = spark.createDataFrame(
        [(1, 3, 0.5), (1, 2, 0.5), (1, 1, 0.9), (1, 1, 0.2), (1, 4, None), (1, 9, 0.99),
         (2, 1, 0.1)], "movieid bigint, tagid bigint, relevance double")
    tags = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")],
                                 "tagid bigint, tag string")
    out = [(r.movieid, r["rank"], r.tagid, r.relevance)
           for r in reports.top_genome_tags(scores, tags, k=2).orderBy("movieid", "rank")
           .collect()]
    assert out == [(1, 1, 1, 0.9), (1, 2, 2, 0.5), (2, 1, 1, 0.1)]


def test_tag_forms_fold_case_spacing_and_accents(spark):
    tags = spark.createDataFrame(
        [(1, 1, "Dark Tale", None), (2, 1, "DARK TALE", None), (2, 2, " dark  tale ", None),
         (3, 1, "Caf\u00e9", None), (3, 2, "Cafe\u0301", None), (4, 1, "", None),
         (4, 2, None, None)], "userid bigint, movieid bigint, tag string, ts string")
    out = {r.tag: (r.n_rows, r.n_forms, r.n_users)
           for r in reports.tag_text_counts(tags).collect()}
    assert out == {"dark tale": (3, 3, 2), "caf\u00e9": (2, 2, 1)}
    plan = reports.tag_text_counts(tags)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
