"""Physical plans: built-in expressions only, no cartesian products, pruned scans, and
aggregation before the join for the reports."""

from __future__ import annotations

import pytest

from reelrank.operators import approx
from reelrank.plans import quality, ratings, reports
from reelrank.tables import read_table
from tests.conftest import SF_MID, SF_SMALL

JOBS = [reports.movie_avg_rating, reports.genre_avg_rating, reports.top_rated_movies,
        reports.orphan_ratings, reports.dataset_profile, quality.domain_violations,
        quality.genome_score_fk_violations, ratings.current_ratings,
        reports.approx_distinct_raters_per_genre, reports.approx_rating_quantiles_per_movie]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian_operators(spark, job):
    plan = _plan(job(spark, SF_SMALL))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_ratings_are_aggregated_before_the_join(spark):
    df = reports.movie_avg_rating(spark, SF_MID)
    plan = df._jdf.queryExecution().executedPlan().toString()
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan
    join_at = logical.find("Join Inner")
    assert join_at > 0 and "Aggregate [movieid" in logical[join_at:]


def test_scan_reads_only_needed_columns(spark):
    df = reports.genre_avg_rating(spark, SF_MID)
    plan = _plan(df)
    assert "ReadSchema: struct<movieid:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movieid:bigint,genres:string>" in plan


def test_approx_distinct_within_five_percent(spark):
    r = read_table(spark, SF_MID, "ratings")
    m = read_table(spark, SF_MID, "movies")
    est = {x.genres: x.approx_users
           for x in approx.approx_distinct_users_per_genre(r, m).collect()}
    from pyspark.sql import functions as F

    exact = {x.genres: x.n for x in r.join(m, "movieid").groupBy("genres")
             .agg(F.countDistinct("userid").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_approx_quantiles_within_rank_error(spark):
    import math

    r = read_table(spark, SF_MID, "ratings")
    got = {x.movieid: x for x in approx.approx_rating_quantiles(r).collect()}
    values = {}
    for row in r.where("movieid IS NOT NULL AND rating IS NOT NULL").collect():
        values.setdefault(row.movieid, []).append(row.rating)
    assert got.keys() == values.keys()
    for movie, vals in values.items():
        vals.sort()
        n = len(vals)
        out = got[movie]
        assert out.n_ratings == n
        for value, p in ((out.approx_median, 0.5), (out.approx_p90, 0.9)):
            positions = [i + 1 for i, v in enumerate(vals) if v == value]
            target = math.ceil(p * n)
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_per_user_metrics_never_gather_rows_in_one_partition(spark):
    from pyspark.sql import functions as F

    from reelrank.operators import ranking

    r = read_table(spark, SF_SMALL, "ratings").where("movieid IS NOT NULL AND rating IS NOT NULL")
    scored = r.groupBy("userid", "movieid").agg(F.max("rating").alias("rating")) \
        .withColumn("prediction", F.col("rating") * 0.5)
    frames = [ranking.precision_recall_at_rank(scored, scored),
              ranking.average_precision(scored, scored), ranking.ndcg(scored, scored),
              ranking.linear_dcg(scored), ranking.top_k_per_user(scored)]
    for df in frames:
        assert "SinglePartition" not in _plan(df)


def test_results_do_not_depend_on_input_partitioning(spark):
    from reelrank.operators import current
    from reelrank.operators import quality as checks
    from reelrank.operators import reports as ops
    from reelrank.tables import read_tables

    t = read_tables(spark, SF_SMALL)
    moved = {name: df.repartition(13) for name, df in t.items()}

    def runs(x):
        return [ops.item_avg_rating(x["ratings"], x["movies"]),
                ops.genre_avg_rating(x["ratings"], x["movies"]),
                ops.orphan_ratings(x["ratings"], x["movies"]),
                ops.dataset_profile(x["ratings"], x["movies"], x["tags"]),
                checks.domain_violations(x), current.current_ratings(x["ratings"])]

    for a, b in zip(runs(t), runs(moved)):
        assert sorted(a.collect()) == sorted(b.collect())
