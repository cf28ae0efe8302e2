"""Approximate aggregates with stated error bounds, built from mergeable sketches so that a
hot group is combined map-side like any other aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_users_per_genre(ratings: DataFrame, movies: DataFrame,
                                    lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct raters per genres string.

    Each movie's raters go into an HLL sketch first (one small sketch per movie), the sketches
    are joined to the movie list and unioned per genres string. ``lg_config_k = 14`` gives a
    relative standard error near 0.8%.
    """
    per_movie = (ratings.where(F.col("movieid").isNotNull() & F.col("userid").isNotNull())
                 .groupBy("movieid")
                 .agg(F.hll_sketch_agg("userid", lg_config_k).alias("sketch")))
    per_genre = (per_movie.join(movies.select("movieid", "genres"), "movieid", "inner")
                 .groupBy("genres").agg(F.hll_union_agg("sketch").alias("sketch")))
    return per_genre.select("genres",
                            F.hll_sketch_estimate("sketch").cast("double").alias("approx_users"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per movie: exact count of non-null ratings, approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per movie with rank error at most
    ``n / accuracy``; returned values are ratings that occur in the data.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (ratings.where(F.col("movieid").isNotNull() & F.col("rating").isNotNull())
            .groupBy("movieid")
            .agg(F.count("rating").alias("n_ratings"), q.alias("q"))
            .select("movieid", "n_ratings", F.col("q")[0].alias("approx_median"),
                    F.col("q")[1].alias("approx_p90")))
