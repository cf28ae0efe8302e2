"""Model jobs: features, ALS fitting, tuning, the genre forest, recommendations and the two
evaluation pipelines."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions import strict_time
from reelrank.operators import (baseline, current, features, models, ranking, sampling,
                                similarity)
from reelrank.operators.joins import join_reference
from reelrank.operators.reports import one_row
from reelrank.plans.ratings import CURRENT_RATINGS_SQL, KEY_BUCKET_SQL
from reelrank.session import ensure_checkpoint_dir, work_dir
from reelrank.sources import delimited
from reelrank.tables import read_table


def genre_index(spark: SparkSession, root: str) -> DataFrame:
    return features.genre_index_table(read_table(spark, root, "movies"))


GENRE_INDEX_SQL = """
SELECT genres, count(*) AS genre_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genres) - 1 AS DOUBLE) AS genre_index
FROM movies GROUP BY genres
"""


def genre_features(spark: SparkSession, root: str) -> DataFrame:
    out, _ = features.genre_features(read_table(spark, root, "movies"))
    return out.select("movieid", "genres", "genre_index", "genre_vec")


def _kept(df: DataFrame) -> DataFrame:
    """Computed once and kept in the checkpoint folder, for jobs that read it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _keyed(spark, root):
    cur = current.current_ratings(read_table(spark, root, "ratings"))
    return _kept(sampling.keyed_split(cur, 0.3, 42))


def als_train_predict(spark: SparkSession, root: str) -> DataFrame:
    split = _keyed(spark, root)
    model = models.als_fit(split.where(F.col("side") == "train"))
    test = split.where(F.col("side") == "test").select("userid", "movieid", "rating")
    return models.als_predict(model, test).select("userid", "movieid", "rating", "prediction")


def als_cross_validation(spark: SparkSession, root: str, model_path: str | None = None,
                         ranks=models.RANKS, regs=models.REG_PARAMS) -> DataFrame:
    """Mean error of each setting. The best one, fitted anew, is saved to ``model_path`` (by
    default a fresh folder under the checkpoint root), where ``ALSModel.load`` finds it."""
    train = _keyed(spark, root).where(F.col("side") == "train")
    return _tune_and_save(train, model_path or work_dir(spark, "als_model"), ranks, regs)


def _tune_and_save(train: DataFrame, path: str, ranks=models.RANKS,
                   regs=models.REG_PARAMS) -> DataFrame:
    tuned, table = models.als_tune(train, ranks, regs)
    tuned.bestModel.save(path)
    return table


def saved_model_scores(pairs: DataFrame, model_path: str) -> DataFrame:
    """Score rating pairs by the factorisation model in ``model_path``. Nothing is fitted and no
    training data is read; pairs with a user or movie that the model has not seen are dropped."""
    return models.als_predict(ALSModel.load(model_path), pairs)


def score_with_saved_model(spark: SparkSession, root: str, model_path: str | None = None,
                           ranks=models.RANKS, regs=models.REG_PARAMS) -> DataFrame:
    """Tune the factorisation on the training side, save the best model to ``model_path`` (by
    default a fresh folder under the checkpoint root), and score the test side from the files."""
    path = model_path or work_dir(spark, "als_model")
    split = _keyed(spark, root)
    _tune_and_save(split.where(F.col("side") == "train"), path, ranks, regs)
    test = split.where(F.col("side") == "test").select("userid", "movieid", "rating")
    return saved_model_scores(test, path).select("userid", "movieid", "rating", "prediction")


def baseline_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict every test rating from movie and user averages alone."""
    split = _keyed(spark, root)
    return baseline.baseline_predictions(split.where(F.col("side") == "train"),
                                         split.where(F.col("side") == "test"))


BASELINE_PREDICTIONS_SQL = f"""
WITH split AS (SELECT *, {KEY_BUCKET_SQL} < 30 AS test FROM ({CURRENT_RATINGS_SQL}) c),
     train AS (SELECT * FROM split WHERE NOT test),
     mean AS (SELECT avg(rating) AS m FROM train),
     movie AS (SELECT movieid, avg(rating - m) AS o FROM train, mean GROUP BY movieid),
     person AS (SELECT userid, avg(rating - m - o) AS o
                FROM train JOIN movie USING (movieid), mean GROUP BY userid)
SELECT s.userid, s.movieid, s.rating,
       m + coalesce(movie.o, 0) + coalesce(person.o, 0) AS prediction
FROM (SELECT * FROM split WHERE test) s CROSS JOIN mean
LEFT JOIN movie ON movie.movieid = s.movieid LEFT JOIN person ON person.userid = s.userid
"""


def similar_movies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each listed movie, the ten most similar ones by the ratings of shared users."""
    listed = read_table(spark, root, "movies").select("movieid").distinct()
    cur = current.current_ratings(read_table(spark, root, "ratings"))
    return similarity.similar_items(_kept(join_reference(cur, listed)), k)


SIMILAR_MOVIES_SQL = f"""
WITH r AS (SELECT * FROM ({CURRENT_RATINGS_SQL}) c
           WHERE movieid IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL)),
     lengths AS (SELECT movieid, sqrt(sum(rating * rating)) AS length FROM r GROUP BY movieid
                 HAVING sum(rating * rating) > 0),
     pairs AS (SELECT a.movieid, b.movieid AS similar_movieid, count(*) AS common_users,
                      sum(a.rating * b.rating) AS product
               FROM r a JOIN r b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY 1, 2),
     scored AS (SELECT p.movieid, similar_movieid, common_users,
                       round(product / (x.length * y.length), 6) AS similarity
                FROM pairs p JOIN lengths x ON p.movieid = x.movieid
                JOIN lengths y ON p.similar_movieid = y.movieid),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY movieid
                                             ORDER BY similarity DESC, similar_movieid) AS rank
                FROM scored)
SELECT movieid, CAST(rank AS INTEGER) AS rank, similar_movieid, similarity, common_users
FROM ranked WHERE rank <= 10
"""


def recommendation_backtest(spark: SparkSession, root: str,
                            cutoff: str = "2012-01-01 00:00:00", n: int = 10) -> DataFrame:
    """Recommend from the ratings before ``cutoff`` and compare with what users liked afterwards.

    The model and the lists see earlier ratings alone. One row per user with earlier ratings and
    a relevant movie: listed, rated 4 or more by now, and not rated before.
    """
    ratings = read_table(spark, root, "ratings")
    listed = read_table(spark, root, "movies").select("movieid").distinct()
    earlier = strict_time("ts") < F.lit(cutoff).cast("timestamp_ntz")
    history = _kept(current.current_ratings(ratings.where(earlier)))
    liked = current.current_ratings(ratings).where(F.col("rating") >= 4)
    relevant = _kept(join_reference(liked, listed)
                     .join(history, ["userid", "movieid"], "left_anti")
                     .join(history.select("userid"), "userid", "left_semi")
                     .select("userid", "movieid", "rating"))
    lists = models.recommend_unrated(models.als_fit(history), history, listed, n, relevant)
    return ranking.list_quality(lists, relevant)




def als_factors(spark: SparkSession, root: str) -> DataFrame:
    cur = _kept(current.current_ratings(read_table(spark, root, "ratings")))
    return models.factors(models.als_fit(cur))


def _rated_with_features(spark, root):
    movies = read_table(spark, root, "movies")
    encoded, _ = features.genre_features(movies)
    cur = current.current_ratings(read_table(spark, root, "ratings"))
    return join_reference(cur, encoded.select("movieid", "title", "genres", "genre_vec"))


def genre_forest_predict(spark: SparkSession, root: str) -> DataFrame:
    data = sampling.keyed_split(_rated_with_features(spark, root), 0.3, 42)
    model = models.content_fit(data.where(F.col("side") == "train"))
    test = data.where(F.col("side") == "test")
    return models.content_predict(model, test).select("userid", "movieid", "genres", "rating",
                                                      "prediction")


def recommend_top_movies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    cur = _kept(current.current_ratings(read_table(spark, root, "ratings")))
    return models.recommend_unrated(models.als_fit(cur), cur, read_table(spark, root, "movies"), k)


def ranking_report(scored: DataFrame, k: int = 3) -> DataFrame:
    """test_rows, rmse, map_reference, map_standard and ndcg_at_3 of scored pairs.

    map_reference and ndcg use the scored rows as their own truth; map_standard uses the
    rows rated 4 or more.
    """
    preds = scored.select("userid", "movieid", "rating",
                          F.col("prediction").cast("double").alias("prediction"))
    own = ranking.compare_models({"": preds}, k).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0).cast("bigint")).alias("test_rows"),
        *[F.first(c).alias(c) for c in ("rmse", "map_reference", f"ndcg_at_{k}")])
    liked = ranking.mean_average_precision(preds, preds.where(F.col("rating") >= 4))
    return one_row(own, liked.select("map_standard"))


def als_pipeline(ratings: DataFrame, out: str, target: int = 100_000, seed: int = 42,
                 ranks=models.RANKS, regs=models.REG_PARAMS, folds: int = 4) -> DataFrame:
    """Sample current ratings, split 70/30, tune ALS by cross-validation, score the held-out
    pairs, write them with a row index to ``out``, and report error and ranking quality of the
    written predictions (one row)."""
    spark = ratings.sparkSession
    sample = sampling.sample_to_size(ratings, target, seed).persist()
    split = sampling.random_split(sample, (0.7, 0.3), seed).persist()
    tuned, _ = models.als_tune(split.where(F.col("side") == "train"), ranks, regs, folds,
                               seed=seed)
    scored = models.als_predict(tuned.bestModel, split.where(F.col("side") == "test")
                                .select("userid", "movieid", "rating", "ts"))
    delimited.export_predictions(scored.select("userid", "movieid", "rating", "ts",
                                               "prediction"), out)
    split.unpersist()
    sample.unpersist()
    written = delimited.read_predictions(spark, out, "userid bigint, movieid bigint, "
                                         "rating double, ts timestamp_ntz, prediction float")
    return ranking_report(written).select("test_rows", "rmse", "map_reference",
                                          "map_standard", "ndcg_at_3")


def als_evaluation(spark: SparkSession, root: str, target: int = 100_000,
                   seed: int = 42) -> DataFrame:
    cur = current.current_ratings(read_table(spark, root, "ratings"))
    return als_pipeline(cur, work_dir(spark, "als_predictions"), target, seed)


def hybrid_pipeline(ratings: DataFrame, movies: DataFrame, out: str, target: int = 100_000,
                    seed: int = 42, weights=(0.5, 0.5), ranks=models.RANKS,
                    regs=models.REG_PARAMS, folds: int = 4) -> DataFrame:
    """The ALS pipeline with a genre forest blended in.

    Genre features are fitted on the whole movie table; one split of the sampled ratings feeds
    both models, so no test pair is used in training. A movie listed more than once counts by its
    first title, so that each pair is scored once. Test pairs both
    models score get ``weights[0] * ALS + weights[1] * forest``; the blended predictions (with
    title, genres and day) are written to ``out`` and evaluated, and ``dropped_rows`` counts
    the test pairs lost because ALS could not score them.
    """
    spark = ratings.sparkSession
    encoded, _ = features.genre_features(movies)
    sample = sampling.sample_to_size(ratings, target, seed)
    listed = (encoded.select("movieid", "title", "genres", "genre_vec", F.row_number().over(
        Window.partitionBy("movieid").orderBy("title", "genres")).alias("listing"))
        .where("listing = 1").drop("listing"))
    split = join_reference(sampling.random_split(sample, (0.7, 0.3), seed), listed).persist()
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    tuned, _ = models.als_tune(train, ranks, regs, folds, seed=seed)
    forest = models.content_fit(train, seed=seed)
    als_scores = models.als_predict(tuned.bestModel,
                                    test.select("userid", "movieid").distinct())
    forest_scores = models.content_predict(forest, test).select(
        "userid", "movieid", "title", "genres", "ts", "rating",
        F.col("prediction").alias("forest_prediction"))
    wa, wb = weights
    blended = (forest_scores.join(als_scores.select("userid", "movieid",
                                                    F.col("prediction").alias("als_prediction")),
                                  ["userid", "movieid"], "inner")
               .withColumn("prediction",
                           F.lit(wa) * F.col("als_prediction").cast("double")
                           + F.lit(wb) * F.col("forest_prediction"))
               .na.drop(subset=["prediction"])
               .select(F.to_date("ts").cast("timestamp_ntz").alias("ts"), "userid", "movieid",
                       "title", "genres", "rating", "prediction"))
    delimited.export_predictions(blended, out)
    n_test = test.count()
    split.unpersist()
    written = delimited.read_predictions(
        spark, out, "ts timestamp_ntz, userid bigint, movieid bigint, title string, "
                    "genres string, rating double, prediction double")
    return ranking_report(written).select(
        "test_rows", (F.lit(n_test) - F.col("test_rows")).alias("dropped_rows"), "rmse",
        "map_reference", "map_standard", "ndcg_at_3")


def hybrid_evaluation(spark: SparkSession, root: str, target: int = 100_000,
                      seed: int = 42, weights=(0.5, 0.5)) -> DataFrame:
    cur = current.current_ratings(read_table(spark, root, "ratings"))
    return hybrid_pipeline(cur, read_table(spark, root, "movies"),
                           work_dir(spark, "hybrid_predictions"), target, seed, weights)
