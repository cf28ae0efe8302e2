"""The analytics reports over ratings and movies.

Every report pairs each rating with every movie row of the same id (an inner equi-join), then
groups. Ratings are the large, skewed side (one movie may hold a large share of all rows), and
movies is small reference data. The reports therefore aggregate ratings per movie id *before*
the join: the partial (map-side) aggregate collapses a hot movie inside each task, the shuffle
carries one row per movie id per task, and the join then pairs movie-sized inputs only. Sums
and counts are re-added after the join, so a movie listed twice counts each rating twice,
exactly as the row-level pairing would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import strict_time
from reelrank.operators.joins import join_reference


def rating_totals_per_movie(ratings: DataFrame) -> DataFrame:
    """Per non-null movieid: sum of ratings, count of non-null ratings and count of rows."""
    return (ratings.where(F.col("movieid").isNotNull())
            .groupBy("movieid")
            .agg(F.sum("rating").alias("rating_sum"),
                 F.count("rating").alias("rating_n"),
                 F.count(F.lit(1)).alias("row_n")))


def _mean(sum_col: str, n_col: str):
    return F.try_divide(F.sum(sum_col), F.sum(n_col)).cast("double")


def join_items(ratings: DataFrame, items: DataFrame, on: str = "movieid") -> DataFrame:
    """Attach the item columns to each rating whose item is listed (inner equi-join).

    The item side is broadcast when its measured size allows, else the join is salted, so a
    movie holding a large share of the ratings does not land in one task.
    """
    return join_reference(ratings.where(F.col(on).isNotNull()),
                          items.where(F.col(on).isNotNull()), on, "inner")


def ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating paired with each movie row of equal non-null movieid."""
    return (join_items(ratings, movies.select("movieid", "title", "genres"))
            .select("userid", "movieid", "rating", "ts", "title", "genres"))


def order_desc(df: DataFrame, by: str, tiebreak=(), n: int | None = None) -> DataFrame:
    """Global sort by ``by`` descending with NULLs last, ties by ``tiebreak`` ascending, and an
    optional limit (planned as a distributed top-n when ``n`` is given)."""
    out = df.orderBy(F.desc_nulls_last(by), *[F.asc_nulls_last(c) for c in tiebreak])
    return out.limit(n) if n is not None else out


def genre_counts(movies: DataFrame) -> DataFrame:
    """Report 1: movies per genres string (opaque, never split), most first."""
    counts = movies.groupBy("genres").agg(F.count(F.lit(1)).alias("genre_count"))
    return order_desc(counts, "genre_count", ["genres"])


def _per_movie_title(ratings: DataFrame, movies: DataFrame,
                     totals: DataFrame | None = None) -> DataFrame:
    totals = rating_totals_per_movie(ratings) if totals is None else totals
    return (totals.join(movies.select("movieid", "title"), "movieid", "inner")
            .groupBy("movieid", "title")
            .agg(_mean("rating_sum", "rating_n").alias("avg_rating"),
                 F.sum("rating_n").alias("rating_count")))


def item_avg_rating(ratings: DataFrame, movies: DataFrame,
                    totals: DataFrame | None = None) -> DataFrame:
    """Report 2: mean rating per (movieid, title), highest first, nulls last.

    ``totals`` may pass precomputed ``rating_totals_per_movie`` so several reports share one
    pass over the ratings.
    """
    means = _per_movie_title(ratings, movies, totals).select("movieid", "title", "avg_rating")
    return order_desc(means, "avg_rating", ["movieid", "title"])


def item_rating_count(ratings: DataFrame, movies: DataFrame,
                      totals: DataFrame | None = None) -> DataFrame:
    """Report 3: non-null ratings per (movieid, title), most first."""
    counts = _per_movie_title(ratings, movies, totals).select("movieid", "title", "rating_count")
    return order_desc(counts, "rating_count", ["movieid", "title"])


def genre_avg_rating(ratings: DataFrame, movies: DataFrame,
                     totals: DataFrame | None = None) -> DataFrame:
    """Report 4: mean over all paired ratings per genres string (not a mean of movie means)."""
    totals = rating_totals_per_movie(ratings) if totals is None else totals
    means = (totals.join(movies.select("movieid", "genres"), "movieid", "inner")
             .groupBy("genres").agg(_mean("rating_sum", "rating_n").alias("avg_rating")))
    return order_desc(means, "avg_rating", ["genres"])


def top_rated_items(ratings: DataFrame, movies: DataFrame, min_count: int = 100,
                    n: int = 10, totals: DataFrame | None = None) -> DataFrame:
    """Report 5: the best ``n`` means among movies with at least ``min_count`` ratings."""
    means = (_per_movie_title(ratings, movies, totals)
             .where(F.col("rating_count") >= min_count)
             .select("movieid", "title", "avg_rating", "rating_count"))
    return order_desc(means, "avg_rating", ["movieid", "title"], n)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with all its rows counted; the counts run as one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row, without a join."""
    cols = [c for p in parts for c in p.columns]
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in cols])


def dataset_profile(ratings: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Headline facts: table sizes, users, movies rated, date range, fewest ratings per user."""
    per_user = ratings.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    rated = (ratings.select("movieid").where(F.col("movieid").isNotNull()).distinct()
             .join(movies.select("movieid").where(F.col("movieid").isNotNull()).distinct(),
                   "movieid", "left_semi"))
    day = F.to_date(strict_time("ts"))
    return one_row(
        ratings.agg(F.count(F.lit(1)).alias("rating_rows"), F.min(day).alias("first_day"),
                    F.max(day).alias("last_day")),
        movies.agg(F.count(F.lit(1)).alias("movie_rows")),
        tags.agg(F.count(F.lit(1)).alias("tag_rows")),
        per_user.agg(F.count("userid").alias("users"),
                     F.min("n").alias("min_ratings_per_user")),
        rated.agg(F.count(F.lit(1)).alias("movies_rated")),
    ).select("rating_rows", "movie_rows", "tag_rows", "users", "movies_rated",
             "first_day", "last_day", "min_ratings_per_user")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per non-null movieid missing from movies: its rating rows and distinct users.

    The anti-join runs on the raw rows against the distinct listed ids (measured, then
    broadcast or salted), so only the orphan rows reach the two-level aggregate that counts
    rows and distinct users.
    """
    listed = movies.select("movieid").where(F.col("movieid").isNotNull()).distinct()
    rows = ratings.where(F.col("movieid").isNotNull()).select("movieid", "userid")
    orphans = join_reference(rows, listed, "movieid", "left_anti")
    per_user = orphans.groupBy("movieid", "userid").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("movieid")
            .agg(F.sum("n").alias("n_rows"), F.count("userid").alias("n_users")))


def top_genome_tags(scores: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """Each movie's ``k`` most relevant genome tags with their text.

    Repeated (movie, tag) rows keep their highest relevance; rows without relevance or whose
    tag is not in the vocabulary are left out. Ties are broken by tag id. A movie's group is
    bounded by the size of the tag vocabulary, so the per-movie window stays small.
    """
    from pyspark.sql import Window

    best = (scores.where(F.col("movieid").isNotNull() & F.col("tagid").isNotNull()
                         & F.col("relevance").isNotNull())
            .groupBy("movieid", "tagid").agg(F.max("relevance").alias("relevance")))
    vocab = tags.where(F.col("tagid").isNotNull()).groupBy("tagid").agg(F.min("tag").alias("tag"))
    named = best.join(vocab, "tagid", "inner")
    w = Window.partitionBy("movieid").orderBy(F.desc("relevance"), F.asc("tagid"))
    return (named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("movieid", "rank", "tagid", "tag", "relevance"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, mean of the non-null ratings, first and last valid day."""
    day = F.to_date(strict_time("ts"))
    return (ratings.groupBy("userid")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day")))


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and calendar year of a valid rating time: rows, non-null ratings, mean."""
    year = F.year(strict_time("ts"))
    return (ratings.where(F.col("movieid").isNotNull()).withColumn("year", year)
            .where(F.col("year").isNotNull()).groupBy("movieid", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"),
                 F.avg("rating").alias("avg_rating")))


def genre_yearly_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genres string and calendar year of a valid rating time: the ratings, distinct raters
    and mean rating over all pairs of a rating and a listing of its movie.

    Pairs are reduced to one row per user before users are counted, so a popular genres string is
    combined in the tasks that read it.
    """
    listed = (movies.where(F.col("movieid").isNotNull()).groupBy("movieid", "genres")
              .agg(F.count(F.lit(1)).alias("listings")))
    rated = (ratings.select("movieid", "userid", "rating", F.year(strict_time("ts")).alias("year"))
             .where(F.col("rating").isNotNull() & F.col("year").isNotNull()))
    per_user = (join_items(rated, listed).groupBy("genres", "year", "userid")
                .agg(F.sum("listings").alias("n"),
                     F.sum(F.col("rating") * F.col("listings")).alias("total")))
    return (per_user.groupBy("genres", "year")
            .agg(F.sum("n").alias("n_ratings"), F.count("userid").alias("n_users"),
                 _mean("total", "n").alias("avg_rating")))


def popular_per_genres(ratings: DataFrame, movies: DataFrame, min_count: int = 100,
                       n: int = 10) -> DataFrame:
    """Per genres string, the ``n`` best mean ratings among its movies with at least
    ``min_count`` ratings, ranked from 1; equal means go by movieid."""
    totals = (rating_totals_per_movie(ratings).where(F.col("rating_n") >= min_count)
              .select("movieid", (F.col("rating_sum") / F.col("rating_n")).alias("avg_rating"),
                      F.col("rating_n").alias("rating_count")))
    best = Window.partitionBy("genres").orderBy(F.desc("avg_rating"), "movieid")
    return (totals.join(movies.select("movieid", "genres").distinct(), "movieid")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("genres", "rank", "movieid", "avg_rating", "rating_count"))


def tag_text_counts(tags: DataFrame) -> DataFrame:
    """Tag applications per folded tag text (case, spacing and Unicode form folded).

    Output per non-empty folded text: n_rows (applications), n_forms (distinct texts as typed)
    and n_users (distinct users). Tags are first reduced to distinct (text, user) pairs, and the
    folding runs once per distinct text, so the Python step sees the vocabulary, not the rows.
    """
    from reelrank.functions.text import fold_text

    pairs = (tags.where(F.col("tag").isNotNull()).groupBy("tag", "userid")
             .agg(F.count(F.lit(1)).alias("n")))
    forms = pairs.select("tag").distinct().withColumn("folded", fold_text("tag"))
    folded = pairs.join(forms, "tag").where(F.col("folded") != "")
    per_user = folded.groupBy("folded", "userid").agg(F.sum("n").alias("n"))
    users = per_user.groupBy("folded").agg(F.sum("n").alias("n_rows"),
                                           F.count("userid").alias("n_users"))
    n_forms = forms.where(F.col("folded") != "").groupBy("folded").agg(
        F.count(F.lit(1)).alias("n_forms"))
    return (users.join(n_forms, "folded").select(F.col("folded").alias("tag"), "n_rows",
                                                 "n_forms", "n_users"))
