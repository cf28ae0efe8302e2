"""The five analytics reports and the descriptive jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import describe, reports
from reelrank.schemas import TABLE_NAMES
from reelrank.tables import read_table, read_tables


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the five tables, repeated and null-holding rows included."""
    return reports.row_counts(read_tables(spark, root, TABLE_NAMES))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in TABLE_NAMES)


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_counts(read_table(spark, root, "movies"))


GENRE_COUNTS_SQL = """
SELECT genres, count(*) AS genre_count FROM movies
GROUP BY genres ORDER BY genre_count DESC, genres
"""


def movie_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_avg_rating(read_table(spark, root, "ratings"),
                                   read_table(spark, root, "movies"))


MOVIE_AVG_RATING_SQL = """
SELECT r.movieid, m.title, avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m ON r.movieid = m.movieid
GROUP BY r.movieid, m.title
ORDER BY avg_rating DESC NULLS LAST, r.movieid, m.title NULLS LAST
"""


def movie_rating_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_rating_count(read_table(spark, root, "ratings"),
                                     read_table(spark, root, "movies"))


MOVIE_RATING_COUNT_SQL = """
SELECT r.movieid, m.title, count(r.rating) AS rating_count
FROM ratings r JOIN movies m ON r.movieid = m.movieid
GROUP BY r.movieid, m.title
ORDER BY rating_count DESC, r.movieid, m.title NULLS LAST
"""


def genre_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_avg_rating(read_table(spark, root, "ratings"),
                                    read_table(spark, root, "movies"))


GENRE_AVG_RATING_SQL = """
SELECT m.genres, avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m ON r.movieid = m.movieid
GROUP BY m.genres
ORDER BY avg_rating DESC NULLS LAST, m.genres
"""


def top_rated_movies(spark: SparkSession, root: str, min_count: int = 100,
                     n: int = 10) -> DataFrame:
    return reports.top_rated_items(read_table(spark, root, "ratings"),
                                   read_table(spark, root, "movies"), min_count, n)


TOP_RATED_MOVIES_SQL = """
SELECT r.movieid, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS rating_count
FROM ratings r JOIN movies m ON r.movieid = m.movieid
GROUP BY r.movieid, m.title
HAVING count(r.rating) >= 100
ORDER BY avg_rating DESC NULLS LAST, r.movieid, m.title NULLS LAST
LIMIT 10
"""


def rating_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe.describe_numeric(read_table(spark, root, "ratings"),
                                     ["userid", "movieid", "rating"])


RATING_DESCRIBE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
       CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM ratings""" for c in ("userid", "movieid", "rating"))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("ratings", "movies", "tags"))
    return reports.dataset_profile(t["ratings"], t["movies"], t["tags"])


STRICT_TS_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                 "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                 "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")

DATASET_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM ratings) AS rating_rows,
       (SELECT count(*) FROM movies) AS movie_rows,
       (SELECT count(*) FROM tags) AS tag_rows,
       (SELECT count(DISTINCT userid) FROM ratings) AS users,
       (SELECT count(DISTINCT movieid) FROM ratings
         WHERE movieid IN (SELECT movieid FROM movies)) AS movies_rated,
       (SELECT CAST(min({STRICT_TS_SQL.format(c='ts')}) AS DATE) FROM ratings) AS first_day,
       (SELECT CAST(max({STRICT_TS_SQL.format(c='ts')}) AS DATE) FROM ratings) AS last_day,
       (SELECT min(n) FROM (SELECT count(*) AS n FROM ratings GROUP BY userid))
         AS min_ratings_per_user
"""


def ratings_with_movies(spark: SparkSession, root: str) -> DataFrame:
    return reports.ratings_with_movies(read_table(spark, root, "ratings"),
                                       read_table(spark, root, "movies"))


RATINGS_WITH_MOVIES_SQL = """
SELECT r.userid, r.movieid, r.rating, r.ts, m.title, m.genres
FROM ratings r JOIN movies m ON r.movieid = m.movieid
"""


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_ratings(read_table(spark, root, "ratings"),
                                  read_table(spark, root, "movies"))


ORPHAN_RATINGS_SQL = """
SELECT movieid, count(*) AS n_rows, count(DISTINCT userid) AS n_users
FROM ratings
WHERE movieid IS NOT NULL
  AND movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL)
GROUP BY movieid
"""


def approx_distinct_raters_per_genre(spark: SparkSession, root: str) -> DataFrame:
    from reelrank.operators.approx import approx_distinct_users_per_genre

    return approx_distinct_users_per_genre(read_table(spark, root, "ratings"),
                                           read_table(spark, root, "movies"))


def approx_rating_quantiles_per_movie(spark: SparkSession, root: str) -> DataFrame:
    from reelrank.operators.approx import approx_rating_quantiles

    return approx_rating_quantiles(read_table(spark, root, "ratings"))


def genome_top_tags_per_movie(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five most relevant genome tags of each movie."""
    return reports.top_genome_tags(read_table(spark, root, "genome_scores"),
                                   read_table(spark, root, "genome_tags"), k)


GENOME_TOP_TAGS_PER_MOVIE_SQL = """
WITH best AS (SELECT movieid, tagid, max(relevance) AS relevance FROM genome_scores
              WHERE movieid IS NOT NULL AND tagid IS NOT NULL AND relevance IS NOT NULL
              GROUP BY movieid, tagid),
     vocab AS (SELECT tagid, min(tag) AS tag FROM genome_tags WHERE tagid IS NOT NULL
               GROUP BY tagid),
     ranked AS (SELECT b.movieid, b.tagid, v.tag, b.relevance,
                       row_number() OVER (PARTITION BY b.movieid
                                          ORDER BY b.relevance DESC, b.tagid) AS rank
                FROM best b JOIN vocab v ON b.tagid = v.tagid)
SELECT movieid, CAST(rank AS INTEGER) AS rank, tagid, tag, relevance FROM ranked WHERE rank <= 5
"""


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: rating rows, mean rating, first and last valid day."""
    return reports.user_activity(read_table(spark, root, "ratings"))


USER_ACTIVITY_SQL = f"""
SELECT userid, count(*) AS n_ratings, avg(rating) AS avg_rating,
       CAST(min({STRICT_TS_SQL.format(c='ts')}) AS DATE) AS first_day,
       CAST(max({STRICT_TS_SQL.format(c='ts')}) AS DATE) AS last_day
FROM ratings GROUP BY userid
"""


def movie_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per movie and year of rating time: rows, ratings and mean rating."""
    return reports.movie_rating_trend(read_table(spark, root, "ratings"))


MOVIE_RATING_TREND_SQL = f"""
SELECT movieid, CAST(year({STRICT_TS_SQL.format(c='ts')}) AS INTEGER) AS year,
       count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM ratings
WHERE movieid IS NOT NULL AND ({STRICT_TS_SQL.format(c='ts')}) IS NOT NULL
GROUP BY 1, 2
"""


def genre_yearly_activity(spark: SparkSession, root: str) -> DataFrame:
    """How interest in each genres string changes from year to year."""
    return reports.genre_yearly_activity(read_table(spark, root, "ratings"),
                                         read_table(spark, root, "movies"))


GENRE_YEARLY_ACTIVITY_SQL = f"""
SELECT genres, CAST(year({STRICT_TS_SQL.format(c='ts')}) AS INTEGER) AS year,
       count(*) AS n_ratings, count(DISTINCT userid) AS n_users, avg(rating) AS avg_rating
FROM ratings JOIN movies USING (movieid)
WHERE rating IS NOT NULL AND ({STRICT_TS_SQL.format(c='ts')}) IS NOT NULL
GROUP BY 1, 2
"""


def tag_text_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tag applications per tag text folded for case, spacing and Unicode form."""
    return reports.tag_text_counts(read_table(spark, root, "tags"))


TAG_TEXT_COUNTS_SQL = r"""
WITH t AS (SELECT tag, userid,
                  lower(regexp_replace(trim(nfc_normalize(tag)), '\s+', ' ', 'g')) AS folded
           FROM tags WHERE tag IS NOT NULL)
SELECT folded AS tag, count(*) AS n_rows, count(DISTINCT tag) AS n_forms,
       count(DISTINCT userid) AS n_users
FROM t WHERE folded <> '' GROUP BY folded
"""
