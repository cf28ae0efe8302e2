"""Similar movies by the ratings of shared users: a sparse product of the rating matrix with
itself.

Each user's pairs of movies are made and added up within the join's own tasks, so that the shuffle
carries one row per pair of movies and task at most. A user with many ratings is cut into slices:
each holds some of the movies and meets all of them, so no task gets all of that user's pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import join_reference

# Ratings of one user that are paired with all of the user's ratings in one go.
SLICE = 256


def rated_together(ratings: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Per pair of movies (a < b) that a user rated both of: ``product``, the sum over these users
    of the two ratings' product, and ``common_users``. ``ratings`` has one row per (userid,
    movieid)."""
    of_user = F.count(F.lit(1)).over(Window.partitionBy("userid"))
    sized = ratings.select("userid", "movieid", "rating",
                           F.ceil(of_user / slice_size).cast("int").alias("slices"))
    some = sized.select("userid", F.col("movieid").alias("a"), F.col("rating").alias("rating_a"),
                        F.pmod(F.hash("movieid"), F.col("slices")).alias("slice"))
    every = sized.select("userid", F.col("movieid").alias("b"), F.col("rating").alias("rating_b"),
                         F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    return (some.join(every, ["userid", "slice"]).where(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.sum(F.col("rating_a") * F.col("rating_b")).alias("product"),
                                   F.count(F.lit(1)).alias("common_users")))


def similar_items(ratings: DataFrame, k: int = 10, slice_size: int = SLICE) -> DataFrame:
    """Each movie's ``k`` most similar ones among those that share a user with it.

    The similarity of two movies is the cosine of their columns of the rating matrix, where a
    missing rating is 0, rounded to 6 decimals; ties go by movie id. Movies whose ratings are all 0
    are left out. Output: movieid, rank (from 1), similar_movieid, similarity, common_users.
    """
    lengths = (ratings.groupBy("movieid")
               .agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
               .where(F.col("length") > 0))
    pairs = rated_together(ratings, slice_size)
    for side in ("a", "b"):
        pairs = join_reference(pairs, lengths.toDF(side, f"length_{side}"), side)
    cosine = F.col("product") / (F.col("length_a") * F.col("length_b"))
    ways = F.array(*[F.struct(F.col(x).alias("movieid"), F.col(y).alias("similar_movieid"))
                     for x, y in ("ab", "ba")])
    order = Window.partitionBy("movieid").orderBy(F.desc("similarity"), "similar_movieid")
    return (pairs.select(F.round(cosine, 6).alias("similarity"), "common_users", F.inline(ways))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movieid", "rank", "similar_movieid", "similarity", "common_users"))
