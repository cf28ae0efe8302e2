"""Best unrated movies per user from latent factors.

Blocks of users meet blocks of movies. Each pair of blocks is one small matrix product whose
rated entries are masked, and only the best few per user leave the task. Every user and candidate
is scored once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USERS_PER_BLOCK = 65_536
FEWEST_PER_BLOCK = 2_048
ITEMS_PER_BLOCK = 131_072
USERS_AT_ONCE = 256
ITEMS_AT_ONCE = 2_048


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in a row, and how many each row has."""
    whole = column.combine_chunks()
    return (whole.flatten().to_numpy(zero_copy_only=False),
            whole.value_lengths().to_numpy(zero_copy_only=False))


def best_unrated(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """``k`` unrated ``items`` (movieid, features) of the highest score for each of ``users``
    (userid, features, rated), equal scores by movieid.

    Scores in single precision tell which movies can reach a user's list at all; those alone are
    scored in double precision. Movies that suit the average user come first, so few of the later
    ones reach a list.
    """
    out = []
    if users.num_rows and items.num_rows:
        items = items.sort_by("movieid")
        ids = items["movieid"].to_numpy()
        taste = _lists(users["features"])[0].reshape(users.num_rows, -1).astype(np.float64)
        traits = _lists(items["features"])[0].reshape(len(ids), -1).astype(np.float64)
        rated, counts = _lists(users["rated"])
        owner = np.repeat(np.arange(users.num_rows), counts)
        place = np.searchsorted(ids, rated)
        here = np.flatnonzero(ids[np.minimum(place, len(ids) - 1)] == rated)
        order = np.argsort(-(traits @ taste.mean(axis=0)), kind="stable")
        turn = np.argsort(order)
        owner, place = owner[here], turn[place[here]]
        ids, traits = ids[order], traits[order]
        for start in range(0, users.num_rows, USERS_AT_ONCE):
            first, last = np.searchsorted(owner, [start, start + USERS_AT_ONCE])
            user, item, score = _best_of_some(taste[start:start + USERS_AT_ONCE], traits, ids,
                                              owner[first:last] - start, place[first:last], k)
            out.append((user + start, ids[item], score))
    user, item, score = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int),) * 3
    return pa.table({"userid": users["userid"].take(pa.array(user)),
                     "movieid": pa.array(item, pa.int64()), "score": pa.array(score, pa.float32())})


def _best_of_some(taste: np.ndarray, traits: np.ndarray, ids: np.ndarray, owner: np.ndarray,
                  place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User, item and score of the ``k`` best items of each user, but for the rated ones, which
    are at (``owner``, ``place``)."""
    rough_taste, rough_traits = taste.astype(np.float32), traits.astype(np.float32)
    # More than twice what single precision can add to or take from a score.
    slack = (4 * (taste.shape[1] + 4) * np.finfo(np.float32).eps
             * np.linalg.norm(taste, axis=1) * np.linalg.norm(traits, axis=1).max())
    least = np.full(len(taste), -np.inf)
    user, item, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32)
    for start in range(0, len(traits), ITEMS_AT_ONCE):
        rough = rough_taste @ rough_traits[start:start + ITEMS_AT_ONCE].T
        here = (place >= start) & (place < start + ITEMS_AT_ONCE)
        rough[owner[here], place[here] - start] = -np.inf
        if not start and rough.shape[1] >= k:
            least = np.partition(rough, -k, axis=1)[:, -k].astype(np.float64)
        # A finite bound keeps rated items out of lists that are not full yet.
        enough = np.maximum(least - slack, np.finfo(np.float32).min).astype(np.float32)
        new_user, new_item = np.divmod(np.flatnonzero(rough >= enough[:, None]), rough.shape[1])
        new_item += start
        found = np.einsum("ij,ij->i", taste[new_user], traits[new_item]).astype(np.float32)
        user, item = np.r_[user, new_user], np.r_[item, new_item]
        score = np.r_[score, found]
        order = np.lexsort((ids[item], -score, user))
        user, item, score = user[order], item[order], score[order]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        full = rank == k - 1
        least[user[full]] = score[full]
        user, item, score = user[rank < k], item[rank < k], score[rank < k]
    return user, item, score


def recommend_from_factors(users: DataFrame, items: DataFrame, rated: DataFrame,
                           k: int = 10) -> DataFrame:
    """Each user's ``k`` best-scored items that the user has not rated: userid, rank (from 1),
    movieid and score, the inner product of the two factor vectors.

    ``users`` and ``items`` hold id and features, ``rated`` userid and movieid. Equal scores go by
    movieid; users with fewer than ``k`` candidates get them all.
    """
    known = rated.groupBy("userid").agg(F.collect_list("movieid").alias("rated"))
    asking = (users.select(F.col("id").cast("bigint").alias("userid"), "features")
              .join(known, "userid", "left")
              .withColumn("rated", F.coalesce("rated", F.array().cast("array<bigint>"))))
    there = items.select(F.col("id").cast("bigint").alias("movieid"), "features")
    n_users = max(1, users.count())
    # Every block of users gets all movies, so there are no more than keep all cores busy.
    user_blocks = max(math.ceil(n_users / USERS_PER_BLOCK),
                      min(math.ceil(n_users / FEWEST_PER_BLOCK),
                          4 * users.sparkSession.sparkContext.defaultParallelism))
    item_blocks = math.ceil(max(1, items.count()) / ITEMS_PER_BLOCK)

    def dealt(name: str, key: str, number: int):
        return F.pmod(F.xxhash64(key), F.lit(number)).cast("int").alias(name)

    def each(name: str, number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    keys = ["user_block", "item_block"]
    left = asking.select("*", dealt(keys[0], "userid", user_blocks), each(keys[1], item_blocks))
    right = there.select("*", dealt(keys[1], "movieid", item_blocks), each(keys[0], user_blocks))
    order = Window.partitionBy("userid").orderBy(F.desc("score"), "movieid")
    # A pair of blocks is few bytes but much work: with a number, Spark keeps the pairs apart.
    tasks = user_blocks * item_blocks
    left, right = (side.repartition(tasks, *keys) for side in (left, right))
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(lambda own, others: best_unrated(own, others, k),
                          "userid bigint, movieid bigint, score float")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("userid", "rank", "movieid", "score"))
