"""Sampling, splits, genre features and the rating models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import Window

from reelrank.operators import current, features
from reelrank.plans import modelling
from reelrank.tables import read_table
from tests.conftest import SF_MID, SF_SMALL, assert_matches_sql


def test_genre_index_example(spark):
    items = spark.createDataFrame([(1, "Drama"), (2, "Drama"), (3, "Comedy|Drama"),
                                   (4, "Action"), (5, "Comedy")], "movieid bigint, genres string")
    got = {r.genres: r.genre_index for r in features.genre_index_table(items).collect()}
    assert got == {"Drama": 0.0, "Action": 1.0, "Comedy": 2.0, "Comedy|Drama": 3.0}
    encoded, _ = features.genre_features(items)
    vecs = {r.genres: r.genre_vec for r in encoded.collect()}
    assert all(v.size == 3 for v in vecs.values())
    assert vecs["Comedy|Drama"].numNonzeros() == 0 and vecs["Action"][1] == 1.0


def test_genre_index_matches_sql(spark):
    assert_matches_sql(modelling.genre_index(spark, SF_MID), SF_MID, modelling.GENRE_INDEX_SQL)


def _current(spark, folder=SF_MID):
    return current.current_ratings(read_table(spark, folder, "ratings"))


def _planted(spark):
    """The pairs of the small rating table with a learnable rank-2 signal as the rating."""
    cur = _current(spark, SF_MID).select("userid", "movieid")
    rating = (1 + (F.col("userid") % 4) * (F.col("movieid") % 4)).cast("double") / 2
    return cur.withColumn("rating", rating)


def test_forest_prediction_depends_on_genres_only(spark):
    out = modelling.genre_forest_predict(spark, SF_SMALL).persist()
    per_genre = out.groupBy("genres").agg(F.countDistinct("prediction").alias("k"))
    assert per_genre.where("k > 1").count() == 0
    cur = _current(spark, SF_SMALL)
    lo, hi = cur.agg(F.min("rating"), F.max("rating")).first()
    assert out.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_recommendations_follow_their_laws(spark):
    recs = modelling.recommend_top_movies(spark, SF_SMALL).persist()
    cur = _current(spark, SF_SMALL)
    assert recs.join(cur, ["userid", "movieid"], "left_semi").count() == 0
    assert recs.groupBy("userid", "movieid").count().where("count > 1").count() == 0
    w = Window.partitionBy("userid").orderBy("rank")
    steps = recs.withColumn("prev", F.lag("score").over(w)).where("prev < score")
    assert steps.count() == 0
    listed = read_table(spark, SF_SMALL, "movies").select("movieid")
    assert recs.join(listed, "movieid", "left_anti").count() == 0
    ranks = recs.groupBy("userid").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert ranks.where("m != n OR m > 10").count() == 0
    assert ranks.count() == cur.select("userid").distinct().count()


def test_pipeline_metrics_equal_sql_over_the_written_predictions(spark):
    import duckdb

    from reelrank.session import work_dir

    out = work_dir(spark, "pipeline")
    report = modelling.als_pipeline(_current(spark, SF_SMALL), out, target=3000, seed=42,
                                    ranks=(4,), regs=(0.1,), folds=2).first()
    con = duckdb.connect()
    path = out.replace("file:", "")
    con.execute(f"CREATE VIEW p AS SELECT * FROM read_csv('{path}/*.csv', header=true)")
    sql = """
    WITH r AS (SELECT *, row_number() OVER (PARTITION BY userid
                                            ORDER BY prediction DESC, movieid) AS i,
                         row_number() OVER (PARTITION BY userid
                                            ORDER BY rating DESC, movieid) AS j FROM p),
         h AS (SELECT userid, i, rating >= 4 AS hit,
                      sum(CASE WHEN rating >= 4 THEN 1 ELSE 0 END)
                        OVER (PARTITION BY userid ORDER BY i) AS hits FROM r),
         std AS (SELECT userid, sum(CASE WHEN hit THEN hits / i ELSE 0 END)
                                / sum(CASE WHEN hit THEN 1 ELSE 0 END) AS ap
                 FROM h GROUP BY userid HAVING sum(CASE WHEN hit THEN 1 ELSE 0 END) > 0),
         nd AS (SELECT userid,
                  sum(CASE WHEN i <= 3 THEN (power(2, rating) - 1) / log2(i + 1) ELSE 0 END) AS d,
                  sum(CASE WHEN j <= 3 THEN (power(2, rating) - 1) / log2(j + 1) ELSE 0 END) AS id
                FROM r GROUP BY userid)
    SELECT (SELECT count(*) FROM p), (SELECT sqrt(avg(power(rating - prediction, 2))) FROM p),
           (SELECT avg(1.0 / n) FROM (SELECT count(*) AS n FROM p GROUP BY userid)),
           (SELECT avg(ap) FROM std),
           (SELECT avg(CASE WHEN id > 0 THEN d / id ELSE 0 END) FROM nd)"""
    n, rmse, map_ref, map_std, ndcg = con.execute(sql).fetchone()
    assert report.test_rows == n
    for got, want in ((report.rmse, rmse), (report.map_reference, map_ref),
                      (report.map_standard, map_std), (report.ndcg_at_3, ndcg)):
        assert abs(got - want) < 1e-6
