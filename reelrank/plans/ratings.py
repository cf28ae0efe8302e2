"""Jobs that reduce, merge, sample and split the rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import current
from reelrank.plans.reports import STRICT_TS_SQL
from reelrank.tables import read_table


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    return current.current_ratings(read_table(spark, root, "ratings"))


VALID_RATINGS_SQL = f"""
SELECT userid, movieid, rating, {STRICT_TS_SQL.format(c='ts')} AS ts FROM ratings
WHERE movieid IS NOT NULL AND rating IS NOT NULL
  AND ({STRICT_TS_SQL.format(c='ts')}) IS NOT NULL
"""

CURRENT_RATINGS_SQL = f"""
SELECT userid, movieid, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid
                               ORDER BY ts DESC, rating DESC) AS rn
  FROM ({VALID_RATINGS_SQL}) v) WHERE rn = 1
"""


def sample_ratings_to_size(spark: SparkSession, root: str, target: int = 100_000,
                           seed: int = 42) -> DataFrame:
    from reelrank.operators.sampling import sample_to_size

    return sample_to_size(read_table(spark, root, "ratings"), target, seed)


def train_test_split_keyed(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    from pyspark.sql import functions as F

    from reelrank.operators.sampling import keyed_split

    ratings = read_table(spark, root, "ratings").where(F.col("movieid").isNotNull())
    return keyed_split(ratings, 0.3, seed)


KEY_BUCKET_SQL = ("CAST(('0x' || substr(md5(CAST(userid AS VARCHAR) || ':' || "
                  "CAST(movieid AS VARCHAR) || ':42'), 1, 8)) AS UBIGINT) % 100")

TRAIN_TEST_SPLIT_KEYED_SQL = f"""
SELECT userid, movieid, rating, ts,
       CASE WHEN {KEY_BUCKET_SQL} < 30 THEN 'test' ELSE 'train' END AS side
FROM ratings WHERE movieid IS NOT NULL
"""


def random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    from reelrank.operators.sampling import random_split as split

    return split(current.current_ratings(read_table(spark, root, "ratings")), (0.7, 0.3), seed)


def rating_batch_upsert(spark: SparkSession, root: str,
                        cutoff: str = "2012-01-01 00:00:00",
                        path: str | None = None) -> DataFrame:
    """Build a current table from valid rows before ``cutoff``, merge the later valid rows into
    it, and return the merged table (it equals the current ratings over all rows). The table
    goes to ``path`` (by default a fresh folder under the checkpoint root), with the inserted and
    updated keys of each merge beside it (``LatestTable.merges``)."""
    from pyspark.sql import functions as F

    from reelrank.session import work_dir
    from reelrank.sources.tables import LatestTable

    valid = current.valid_ratings(read_table(spark, root, "ratings"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    table = LatestTable(spark, path or work_dir(spark, "current_ratings"), key=current.KEY)
    table.merge(valid.where(F.col("ts") < cut))
    table.merge(valid.where(F.col("ts") >= cut))
    return table.read()


RATING_BATCH_UPSERT_SQL = CURRENT_RATINGS_SQL


def popular_movies_for_new_users(spark: SparkSession, root: str, min_count: int = 100,
                                 n: int = 10) -> DataFrame:
    """The best-rated movies of each genres string, for users whom no model knows yet."""
    from reelrank.operators.reports import popular_per_genres

    return popular_per_genres(current_ratings(spark, root), read_table(spark, root, "movies"),
                              min_count, n)


POPULAR_MOVIES_FOR_NEW_USERS_SQL = f"""
WITH rated AS (SELECT movieid, avg(rating) AS avg_rating, count(*) AS rating_count
               FROM ({CURRENT_RATINGS_SQL}) c GROUP BY movieid HAVING count(*) >= 100)
SELECT genres, CAST(rank AS INTEGER) AS rank, movieid, avg_rating, rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY genres ORDER BY avg_rating DESC, movieid) AS rank
  FROM rated JOIN (SELECT DISTINCT movieid, genres FROM movies) m USING (movieid)) r
WHERE rank <= 10
"""
