"""Similar movies, the test of recommendations on later ratings, predictions from averages, and
scoring with a kept model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.operators import baseline, ranking
from reelrank.operators.recommend import best_unrated, recommend_from_factors
from reelrank.operators.similarity import rated_together, similar_items
from reelrank.plans import modelling
from reelrank.session import work_dir
from reelrank.tables import read_table
from tests.conftest import SF_SMALL, assert_matches_sql

SCHEMA = "userid bigint, movieid bigint, rating double"


def test_similar_movies_match_sql(spark):
    assert_matches_sql(modelling.similar_movies(spark, SF_SMALL), SF_SMALL,
                       modelling.SIMILAR_MOVIES_SQL)


def test_a_very_active_user_is_cut_into_slices(spark):
    rows = [(1, m, float(m % 5 + 1)) for m in range(300)] + [(2, m, 2.0) for m in range(0, 300, 7)]
    rows += [(3, 5, 0.0), (3, 900, 0.0)]  # movie 900 has no length
    df = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(similar_items(df, 3, slice_size=1000).collect())
    assert whole == sorted(similar_items(df, 3, slice_size=10).collect())
    assert {r.movieid for r in whole} == set(range(300))
    pair = rated_together(df, 10).where("a = 0 and b = 7").first()
    assert (pair["product"], pair.common_users) == (1.0 * 3.0 + 4.0, 2)


def test_best_unrated_equals_a_full_sort():
    draw = np.random.default_rng(0)
    ids = draw.permutation(np.arange(0, 80, 2))
    items = draw.integers(-2, 3, (40, 3)).astype(float)  # many equal scores
    users = draw.integers(-2, 3, (30, 3)).astype(float)
    rated = [draw.choice(np.arange(90), draw.integers(0, 60), replace=False).tolist()
             for _ in range(30)]
    rated[4] = list(range(90))
    found = best_unrated(
        pa.table({"userid": list(range(30)), "features": users.tolist(),
                  "rated": pa.array(rated, pa.list_(pa.int64()))}),
        pa.table({"movieid": ids, "features": items.tolist()}), 5).to_pylist()
    for user in range(30):
        scores = sorted((-float(users[user] @ v), int(i)) for i, v in zip(ids, items)
                        if i not in rated[user])[:5]
        assert [(-r["score"], r["movieid"]) for r in found if r["userid"] == user] == scores


def test_movies_in_several_batches_give_the_same_lists(monkeypatch):
    from reelrank.operators import recommend

    draw = np.random.default_rng(2)
    near = draw.normal(size=(9, 3)).repeat(20, axis=0)
    items = (near + draw.normal(size=near.shape) * 1e-8).astype(np.float32)  # single ones differ
    users = draw.normal(size=(40, 3)).astype(np.float32)
    rated = [draw.choice(180, n % 178, replace=False).tolist() for n in range(0, 400, 10)]
    tables = (pa.table({"userid": list(range(40)), "features": users.tolist(),
                        "rated": pa.array(rated, pa.list_(pa.int64()))}),
              pa.table({"movieid": list(range(180)), "features": items.tolist()}))
    monkeypatch.setattr(recommend, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(recommend, "USERS_AT_ONCE", 11)
    found = best_unrated(*tables, 8).to_pylist()
    scores = (users.astype(float) @ items.astype(float).T).astype(np.float32)
    for user in range(40):
        full = sorted((-float(s), i) for i, s in enumerate(scores[user]) if i not in rated[user])
        assert [(-r["score"], r["movieid"]) for r in found if r["userid"] == user] == full[:8]


def test_blocks_of_users_and_movies_give_the_same_lists(spark, monkeypatch):
    from reelrank.operators import recommend

    draw = np.random.default_rng(1)
    users, items = (spark.createDataFrame([(i, draw.normal(size=4).tolist()) for i in range(n)],
                                          "id int, features array<float>") for n in (90, 50))
    rated = spark.createDataFrame([(u, (u * 7) % 50) for u in range(80)],
                                  "userid bigint, movieid bigint")
    whole = sorted(recommend_from_factors(users, items, rated, 6).collect())
    monkeypatch.setattr(recommend, "USERS_PER_BLOCK", 20)
    monkeypatch.setattr(recommend, "ITEMS_PER_BLOCK", 15)
    assert whole == sorted(recommend_from_factors(users, items, rated, 6).collect())
    assert len(whole) == 90 * 6


def test_later_ratings_never_change_what_is_recommended(spark):
    folders = []
    ratings = read_table(spark, SF_SMALL, "ratings")
    later = F.col("ts") >= "2012"
    changed = F.when(later, 5.5 - F.col("rating")).otherwise(F.col("rating"))
    for rows in (ratings, ratings.withColumn("rating", changed)):
        folders.append(work_dir(spark, "tables"))
        rows.coalesce(1).write.parquet(f"{folders[-1]}/ratings.parquet")
        read_table(spark, SF_SMALL, "movies").write.parquet(f"{folders[-1]}/movies.parquet")
    first, second = ({r.userid: r for r in modelling.recommendation_backtest(spark, f).collect()}
                     for f in folders)
    shared = first.keys() & second.keys()
    assert shared and first != second
    assert all(first[u].recommended == second[u].recommended for u in shared)


def test_lists_are_scored_by_place(spark):
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10), (3, 1, 10)],
                                  "userid bigint, rank int, movieid bigint")
    liked = spark.createDataFrame([(1, 12), (1, 10), (1, 99), (2, 5), (4, 1)],
                                  "userid bigint, movieid bigint")
    found = {r.userid: tuple(r)[1:] for r in ranking.list_quality(lists, liked).collect()}
    assert found == {1: ([10, 11, 12], 3, 2, pytest.approx((1 + 2 / 3) / 3)),
                     2: ([10], 1, 0, 0.0), 4: ([], 1, 0, 0.0)}


def test_baseline_matches_sql_and_drops_no_pair(spark):
    assert_matches_sql(modelling.baseline_predictions(spark, SF_SMALL).withColumn(
        "prediction", F.round("prediction", 4)), SF_SMALL,
        f"SELECT userid, movieid, rating, round(prediction, 4) AS prediction "
        f"FROM ({modelling.BASELINE_PREDICTIONS_SQL})")
    train = spark.createDataFrame([(1, 1, 4.0), (2, 1, 2.0), (1, 2, 5.0)], SCHEMA)
    test = spark.createDataFrame([(1, 1, 1.0), (9, 1, 1.0), (1, 9, 1.0), (9, 9, 1.0)], SCHEMA)
    m, movie, user = 11 / 3, 3 - 11 / 3, (1 + 0) / 2
    found = {tuple(r)[:2]: r.prediction for r in
             baseline.baseline_predictions(train, test).collect()}
    assert found == {(1, 1): pytest.approx(m + movie + user), (9, 1): pytest.approx(m + movie),
                     (1, 9): pytest.approx(m + user), (9, 9): pytest.approx(m)}
    none = baseline.baseline_predictions(train.limit(0), test).collect()
    assert [r.prediction for r in none] == [None] * 4
