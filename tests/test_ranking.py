"""Ranking metrics on a hand-sized case, edge cases and properties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators import ranking

# userid, movieid, true rating, predicted score
CASE = [(1, 10, 3.0, 4.8), (1, 11, 5.0, 4.1), (1, 12, 4.0, 3.3), (1, 13, 1.0, 2.0),
        (2, 10, 4.0, 3.9), (3, 11, 2.0, 4.4), (3, 12, 4.5, 3.0)]
SCHEMA = "userid bigint, movieid bigint, rating double, prediction double"


def _case(spark):
    return spark.createDataFrame(CASE, SCHEMA)


def _per_user(df, col):
    return {r.userid: round(r[col], 6) for r in df.collect()}


def test_average_precision_forms(spark):
    df = _case(spark)
    preds = df.drop("rating")
    self_ap = ranking.average_precision(preds, df)
    assert _per_user(self_ap, "ap_reference") == {1: 0.25, 2: 1.0, 3: 0.5}
    four = ranking.average_precision(preds, df.where(F.col("rating") >= 4))
    assert _per_user(four, "ap_reference") == {1: 0.291667, 2: 1.0, 3: 0.5}
    assert _per_user(four, "ap_standard") == {1: 0.583333, 2: 1.0, 3: 0.5}
    m = ranking.mean_average_precision(preds, df.where(F.col("rating") >= 4)).first()
    assert (round(m.map_reference, 6), round(m.map_standard, 6), m.n_users) == \
        (0.597222, 0.694444, 3)


def test_exponential_ndcg(spark):
    df = _case(spark)
    out = ranking.ndcg(df.drop("rating"), df, k=3)
    assert _per_user(out, "dcg") == {1: 34.058822, 2: 15.0, 3: 16.645381}
    assert _per_user(out, "idcg") == {1: 43.963946, 2: 15.0, 3: 23.520206}
    assert _per_user(out, "ndcg") == {1: 0.774699, 2: 1.0, 3: 0.707706}
    assert round(ranking.mean_ndcg(df.drop("rating"), df).first().ndcg_at_k, 6) == 0.827468


def test_linear_ndcg_weighs_first_two_positions_alike(spark):
    out = ranking.linear_dcg(_case(spark), k=3)
    assert _per_user(out, "dcg") == {1: 10.523719, 2: 4.0, 3: 6.5}
    assert _per_user(out, "ndcg") == {1: 0.966118, 2: 1.0, 3: 1.0}


def test_truth_user_without_predictions_scores_zero(spark):
    df = _case(spark)
    truth = df.unionByName(spark.createDataFrame([(9, 10, 5.0, 0.0)], SCHEMA))
    ap = _per_user(ranking.average_precision(df.drop("rating"), truth), "ap_standard")
    assert ap[9] == 0.0 and len(ap) == 4
    nd = _per_user(ranking.ndcg(df.drop("rating"), truth), "ndcg")
    assert nd[9] == 0.0 and len(nd) == 4


def test_all_zero_ratings_give_zero_ndcg(spark):
    df = spark.createDataFrame([(1, 1, 0.0, 2.0), (1, 2, 0.0, 1.0)], SCHEMA)
    assert _per_user(ranking.ndcg(df.drop("rating"), df), "ndcg") == {1: 0.0}


def test_ranks_break_ties_by_item(spark):
    df = spark.createDataFrame([(1, 5, 1.0, 2.0), (1, 3, 1.0, 2.0), (1, 4, 1.0, 3.0)], SCHEMA)
    out = ranking.rank_per_user(df).orderBy("rank").collect()
    assert [(r.movieid, r["rank"]) for r in out] == [(4, 1), (3, 2), (5, 3)]
    top = ranking.top_k_per_user(df, k=2).collect()
    assert sorted(r.movieid for r in top) == [3, 4]


def test_precision_recall_and_hits(spark):
    df = _case(spark)
    truth = df.where(F.col("rating") >= 4)
    pr = {(r.userid, r["rank"]): (r.hits, round(r.precision, 6), r.recall)
          for r in ranking.precision_recall_at_rank(df.drop("rating"), truth).collect()}
    assert pr[(1, 1)] == (0, 0.0, 0.0)
    assert pr[(1, 2)] == (1, 0.5, 0.5)
    assert pr[(1, 3)] == (2, 0.666667, 1.0)
    hits = ranking.join_truth(df.drop("rating"), truth).where("userid = 1").collect()
    assert sorted((r.movieid, r.hit, r.true_rating) for r in hits) == \
        [(10, False, None), (11, True, 5.0), (12, True, 4.0), (13, False, None)]


def test_ground_truth_lists_are_aligned(spark):
    out = ranking.ground_truth(_case(spark)).where("userid = 1").first()
    assert out.movieids == [10, 11, 12, 13] and out.ratings == [3.0, 5.0, 4.0, 1.0]


def test_rmse_and_empty_input(spark):
    df = _case(spark)
    row = ranking.rmse(df).first()
    import math

    want = math.sqrt(sum((r - p) ** 2 for _, _, r, p in CASE) / len(CASE))
    assert row.n_rows == 7 and abs(row.rmse - want) < 1e-12
    empty = ranking.rmse(df.where("false")).first()
    assert (empty.n_rows, empty.rmse) == (0, None)


def test_compare_models_scores_each_model_on_its_own_pairs(spark):
    df = _case(spark)
    out = {r.model: r for r in ranking.compare_models({"a": df, "b": df.where("userid < 3")})
           .collect()}
    assert out["a"].n_rows == 7 and out["b"].n_rows == 5
    assert round(out["a"].map_reference, 6) == 0.583333
    assert round(out["b"].map_reference, 6) == round((0.25 + 1.0) / 2, 6)


lists = st.lists(st.tuples(st.integers(0, 5), st.floats(0, 10, allow_nan=False)),
                 min_size=1, max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lists, min_size=1, max_size=4))
def test_ndcg_bounded_and_reference_map_is_inverse_count(spark, users):
    rows = [(u, i, float(r), float(p)) for u, items in enumerate(users)
            for i, (r, p) in enumerate(items)]
    df = spark.createDataFrame(rows, SCHEMA)
    for r in ranking.ndcg(df.drop("rating"), df).collect():
        assert -1e-9 <= r.ndcg <= 1 + 1e-9
    perfect = df.withColumn("prediction", F.col("rating") * 10 - F.col("movieid") * 1e-3)
    for r in ranking.ndcg(perfect.drop("rating"), perfect).collect():
        assert r.ndcg == 0.0 or abs(r.ndcg - 1.0) < 1e-9
    mean_ref = ranking.mean_average_precision(df.drop("rating"), df).first().map_reference
    want = sum(1 / len(items) for items in users) / len(users)
    assert abs(mean_ref - want) < 1e-9


def test_metrics_do_not_depend_on_partitioning(spark):
    df = _case(spark)
    a = sorted(ranking.ndcg(df.drop("rating"), df).collect())
    b = sorted(ranking.ndcg(df.repartition(5).drop("rating"), df.repartition(3)).collect())
    assert a == b


def test_linear_gain_by_itself_and_over_the_ideal(spark):
    df = spark.createDataFrame([(1, 1, 2.0, 9.0), (1, 2, 4.0, 8.0), (1, 3, 1.0, 7.0),
                                (2, 1, 0.0, 1.0)], SCHEMA)
    gains = dict(ranking.dcg_linear(df, k=2).collect())
    assert gains == {1: 6.0, 2: 0.0}
    assert dict(ranking.ndcg_linear(df, k=1).collect()) == {1: 0.5, 2: 0.0}


def test_models_are_compared_in_one_shuffle_by_user(spark):
    df = _case(spark)
    plan = ranking.compare_models({"a": df, "b": df})._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert physical.count("Exchange hashpartitioning(model") == 2  # by user, then by model alone
