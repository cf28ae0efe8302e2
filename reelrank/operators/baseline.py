"""Predictions from averages alone: the mean rating, shifted by what is usual for the movie and
for the user. A trained model must do better than this."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import join_reference


def baseline_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Score every pair of ``test`` (userid, movieid, rating) by what ``train`` shows.

    With m the mean of all training ratings, a movie's offset is the mean of ``rating - m`` over
    its ratings, and a user's offset the mean of ``rating - m - movie offset`` over the user's.
    The prediction is the sum of the three; an unseen movie or user has offset 0. No pair is
    dropped and nothing is clipped. Without training ratings all predictions are NULL.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    m = F.lit(mean).cast("double")
    movies = train.groupBy("movieid").agg((F.avg(F.col("rating") - m)).alias("movie_offset"))
    rest = F.col("rating") - m - F.col("movie_offset")
    users = join_reference(train, movies).groupBy("userid").agg(F.avg(rest).alias("user_offset"))
    offsets = [F.coalesce(c, F.lit(0.0)) for c in ("movie_offset", "user_offset")]
    return (join_reference(test, movies, how="left").join(users, "userid", "left")
            .select("userid", "movieid", "rating", (m + offsets[0] + offsets[1])
                    .alias("prediction")))
