"""Data-quality jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import prepare, quality
from reelrank.plans.reports import STRICT_TS_SQL
from reelrank.schemas import MAX_TEXT_LENGTH, TABLE_NAMES
from reelrank.tables import read_table, read_tables


def rating_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_violation_rows(read_table(spark, root, "ratings"), ["userid", "movieid"])


RATING_KEY_VIOLATIONS_SQL = """
SELECT userid, movieid, count(*) AS n_rows FROM ratings GROUP BY userid, movieid
HAVING count(*) > 1 OR userid IS NULL OR movieid IS NULL
"""


def tag_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_violation_rows(read_table(spark, root, "tags"),
                                      ["userid", "movieid", "tag"])


TAG_KEY_VIOLATIONS_SQL = """
SELECT userid, movieid, tag, count(*) AS n_rows FROM tags GROUP BY userid, movieid, tag
HAVING count(*) > 1 OR userid IS NULL OR movieid IS NULL OR tag IS NULL
"""


def movie_key_violations(spark: SparkSession, root: str) -> DataFrame:
    movies = read_table(spark, root, "movies")
    return (quality.check_primary_key(movies, ["movieid"],
                                      [F.count_distinct("title").alias("n_titles")])
            .select("movieid", "n_rows", "n_titles"))


MOVIE_KEY_VIOLATIONS_SQL = """
SELECT movieid, count(*) AS n_rows, count(DISTINCT title) AS n_titles FROM movies
GROUP BY movieid HAVING count(*) > 1 OR movieid IS NULL
"""


def genome_score_fk_violations(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("genome_scores", "movies", "genome_tags"))
    flagged = quality.flag_missing_parents(
        t["genome_scores"], [("movieid", t["movies"], "movie"),
                             ("tagid", t["genome_tags"], "tag")])
    return (flagged.where(F.col("missing_movie") | F.col("missing_tag"))
            .select("movieid", "tagid", "relevance", "missing_movie", "missing_tag"))


GENOME_SCORE_FK_VIOLATIONS_SQL = """
SELECT movieid, tagid, relevance,
       movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM movies
                                               WHERE movieid IS NOT NULL) AS missing_movie,
       tagid IS NOT NULL AND tagid NOT IN (SELECT tagid FROM genome_tags
                                           WHERE tagid IS NOT NULL) AS missing_tag
FROM genome_scores
WHERE (movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM movies
                                               WHERE movieid IS NOT NULL))
   OR (tagid IS NOT NULL AND tagid NOT IN (SELECT tagid FROM genome_tags
                                           WHERE tagid IS NOT NULL))
"""


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_violations(read_tables(spark, root, TABLE_NAMES))


def _domain_sql():
    parts = []
    for t in ("ratings", "tags"):
        parts.append(f"SELECT '{t}' AS table_name, 'ts' AS column_name, ts AS value, "
                     f"count(*) AS n_rows FROM {t} WHERE ts IS NOT NULL AND "
                     f"({STRICT_TS_SQL.format(c='ts')}) IS NULL GROUP BY ts")
    for t, c in (("movies", "title"), ("movies", "genres"), ("tags", "tag"),
                 ("genome_tags", "tag")):
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
                     f"count(*) AS n_rows FROM {t} WHERE length({c}) > {MAX_TEXT_LENGTH} "
                     f"GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


DOMAIN_VIOLATIONS_SQL = _domain_sql()

REQUIRED_COLUMNS = (("ratings", ("userid", "movieid")), ("movies", ("movieid",)),
                    ("tags", ("userid", "movieid", "tag")), ("genome_tags", ("tagid",)))


def required_value_violations(spark: SparkSession, root: str) -> DataFrame:
    parts = [quality.null_counts(read_table(spark, root, t), t, cols)
             for t, cols in REQUIRED_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


REQUIRED_VALUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS n_null_rows "
    f"FROM {t}" for t, cols in REQUIRED_COLUMNS for c in cols)


def drop_incomplete_ratings(spark: SparkSession, root: str) -> DataFrame:
    return prepare.drop_incomplete(read_table(spark, root, "ratings"))


DROP_INCOMPLETE_RATINGS_SQL = """
SELECT * FROM ratings
WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
  AND NOT isnan(rating)
"""


def rating_days(spark: SparkSession, root: str) -> DataFrame:
    return prepare.parse_day(read_table(spark, root, "ratings"))


RATING_DAYS_SQL = f"""
SELECT userid, movieid, rating, date_trunc('day', {STRICT_TS_SQL.format(c='ts')}) AS ts
FROM ratings
"""


def tag_days(spark: SparkSession, root: str) -> DataFrame:
    return prepare.parse_day(read_table(spark, root, "tags"))


TAG_DAYS_SQL = f"""
SELECT userid, movieid, tag, date_trunc('day', {STRICT_TS_SQL.format(c='ts')}) AS ts
FROM tags
"""
