"""Per-user ranking and the ranking metrics, as windows and grouped aggregates.

Every metric is computed per user with windows partitioned by the user key and aggregates
grouped by it, so the work spreads over users and no list is gathered in one place. A user's
group is bounded by the number of movies. ``users`` may name several columns (for example a
model name and the user id) to score several prediction sets in one pass.

Conventions: ranks count from 1 by score descending, ties broken by item ascending. The truth is
a DataFrame of (user, item, rating); every user in the truth weighs equally in a mean, a truth
user without predictions scores 0, and predictions of users absent from the truth are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.partitions import dealt


def _keys(users):
    return [users] if isinstance(users, str) else list(users)


def rank_per_user(df: DataFrame, by: str = "prediction", users=("userid",),
                  item: str = "movieid", rank_col: str = "rank") -> DataFrame:
    """Number each user's rows from the highest ``by`` down, ties by ``item`` ascending."""
    w = Window.partitionBy(*_keys(users)).orderBy(F.desc(by), F.asc(item))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k_per_user(df: DataFrame, by: str = "prediction", k: int = 3, users=("userid",),
                   item: str = "movieid", rank_col: str = "rank") -> DataFrame:
    """Each user's first ``k`` rows by ``by``; Spark plans this as a per-group limit."""
    return rank_per_user(df, by, users, item, rank_col).where(F.col(rank_col) <= k)


def ground_truth(df: DataFrame, users=("userid",), item: str = "movieid",
                 rating: str = "rating") -> DataFrame:
    """Per user, aligned lists of items (ascending) and their ratings."""
    keys = _keys(users)
    pairs = F.sort_array(F.collect_list(F.struct(F.col(item).alias("i"),
                                                 F.col(rating).alias("r"))))
    return (df.groupBy(*keys).agg(pairs.alias("_p"))
            .select(*keys, F.col("_p.i").alias(f"{item}s"), F.col("_p.r").alias(f"{rating}s")))


def join_truth(predictions: DataFrame, truth: DataFrame, users=("userid",),
               item: str = "movieid", rating: str = "rating") -> DataFrame:
    """Mark each prediction as a hit (its pair is in the truth) and attach the true rating."""
    keys = _keys(users) + [item]
    t = truth.select(*keys, F.col(rating).alias("true_rating"), F.lit(True).alias("hit"))
    return (predictions.join(t, keys, "left")
            .withColumn("hit", F.coalesce(F.col("hit"), F.lit(False))))


def truth_sizes(truth: DataFrame, users=("userid",)) -> DataFrame:
    return truth.groupBy(*_keys(users)).agg(F.count(F.lit(1)).alias("truth_n"))


def precision_recall_at_rank(predictions: DataFrame, truth: DataFrame, by: str = "prediction",
                             users=("userid",), item: str = "movieid") -> DataFrame:
    """Running hits, precision and recall at every rank of each user's list."""
    keys = _keys(users)
    ranked = rank_per_user(join_truth(predictions, truth, keys, item), by, keys, item)
    w = (Window.partitionBy(*keys).orderBy("rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ranked.withColumn("hits", F.sum(F.col("hit").cast("bigint")).over(w))
    return (running.join(truth_sizes(truth, keys), keys, "left")
            .select(*keys, item, "rank", "hits",
                    (F.col("hits") / F.col("rank")).alias("precision"),
                    F.try_divide(F.col("hits"), F.col("truth_n")).cast("double")
                    .alias("recall")))


def _meet(predictions: DataFrame, truth: DataFrame, by: str, keys: list[str], item: str,
          rating: str = "rating") -> DataFrame:
    """One row per pair of either input with its score and true rating, all of a user's in one
    partition."""
    none = F.lit(None).cast("double")
    scored = predictions.select(*keys, item, F.col(by).alias("_score"), F.lit(True).alias("_scored"),
                                none.alias("_true"), F.lit(False).alias("_known"))
    known = truth.select(*keys, item, none, F.lit(False), F.col(rating), F.lit(True))
    both = scored.union(known)
    return (dealt(both, both.count(), *keys).groupBy(*keys, item)
            .agg(*[F.max(c).alias(c) for c in ("_score", "_scored", "_true", "_known")]))


def _per_user(pairs: DataFrame, keys: list[str], item: str, k: int) -> DataFrame:
    """All sums that the list metrics need, in one pass over ``pairs`` by user: truth_n, p_sum (the
    precision at each hit), dcg, idcg, n_rows and squares (of the errors, where both are known)."""
    both = F.col("_scored") & F.col("_known")

    def place(*order) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))

    by_score = Window.partitionBy(*keys).orderBy(F.desc("_scored"), F.desc("_score"), item)
    ranked = (pairs.withColumn("_both", both)
              .withColumn("_rank", F.row_number().over(by_score))
              .withColumn("_hits", F.count_if("_both").over(
                  by_score.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              # A hit's number among the hits is its place once the other predictions are gone.
              .withColumn("_i", F.when(F.col("_both"), F.col("_hits")))
              .withColumn("_j", place(F.desc("_both"), F.desc("_true"), item)))
    gain = F.when(F.col("_both"), F.pow(F.lit(2.0), F.col("_true")) - 1.0)
    error = F.col("_true").cast("double") - F.col("_score").cast("double")
    return ranked.groupBy(*keys).agg(
        F.count_if("_known").alias("truth_n"), F.count_if("_both").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_both"), F.col("_hits") / F.col("_rank"))), F.lit(0.0))
        .alias("p_sum"),
        *[F.coalesce(F.sum(F.when(F.col(i) <= k, gain / F.log2(F.col(i) + 1))), F.lit(0.0))
          .alias(name) for i, name in (("_i", "dcg"), ("_j", "idcg"))],
        F.sum(F.when(F.col("_both"), error * error)).alias("squares"))


def average_precision(predictions: DataFrame, truth: DataFrame, by: str = "prediction",
                      users=("userid",), item: str = "movieid") -> DataFrame:
    """AP per truth user in two forms.

    With G the user's truth size and P(i) the hits among ranks 1..i divided by i, summed over
    the ranks that hit: ``ap_standard = sum P(i) / G`` and ``ap_reference = sum P(i) / G**2``
    (the doubly divided form some pipelines report).
    """
    keys = _keys(users)
    found = _per_user(_meet(predictions, truth, by, keys, item), keys, item, 0)
    return found.where("truth_n > 0").select(
        *keys, (F.col("p_sum") / (F.col("truth_n") * F.col("truth_n"))).alias("ap_reference"),
        (F.col("p_sum") / F.col("truth_n")).alias("ap_standard"))


def mean_average_precision(predictions: DataFrame, truth: DataFrame, by: str = "prediction",
                           users=("userid",), item: str = "movieid", group=()) -> DataFrame:
    """Means of both AP forms over the truth users (NULL when there are none)."""
    ap = average_precision(predictions, truth, by, users, item)
    return ap.groupBy(*group).agg(F.avg("ap_reference").alias("map_reference"),
                                  F.avg("ap_standard").alias("map_standard"),
                                  F.count(F.lit(1)).alias("n_users"))


def list_quality(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """How well recommended ``lists`` (userid, rank, movieid) meet ``relevant`` (userid, movieid).

    One row per user with relevant movies: recommended (movieids, best first), relevant and hits
    (how many), and average_precision, the sum of precision at each hit over ``relevant``. A user
    without a list has an empty one. Both inputs meet in one shuffle by user.
    """
    rows = (lists.select("userid", "movieid", "rank", F.lit(False).alias("liked"))
            .unionByName(relevant.select("userid", "movieid", F.lit(None).cast("int").alias("rank"),
                                         F.lit(True).alias("liked")))
            .repartition("userid").groupBy("userid", "movieid")
            .agg(F.max("rank").alias("rank"), F.max("liked").alias("liked")))
    hit = F.col("liked") & F.col("rank").isNotNull()
    order = (Window.partitionBy("userid").orderBy(F.asc_nulls_last("rank"), "movieid")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    places = F.sort_array(F.collect_list(F.when(F.col("rank").isNotNull(),
                                                F.struct("rank", "movieid"))))
    precision = F.sum(F.when(F.col("hit"), F.col("hits") / F.col("rank")))
    return (rows.withColumn("hit", hit).withColumn("hits", F.count_if("hit").over(order))
            .groupBy("userid").agg(
                places["movieid"].alias("recommended"), F.count_if("liked").alias("relevant"),
                F.count_if("hit").alias("hits"), precision.alias("precision"))
            .where(F.col("relevant") > 0)
            .select("userid", "recommended", "relevant", "hits",
                    (F.coalesce("precision", F.lit(0.0)) / F.col("relevant"))
                    .alias("average_precision")))


def ndcg(predictions: DataFrame, truth: DataFrame, k: int = 3, by: str = "prediction",
         users=("userid",), item: str = "movieid", rating: str = "rating") -> DataFrame:
    """Exponential-gain NDCG at ``k`` per truth user: columns dcg, idcg, ndcg.

    Predictions without a true rating are removed before ranking. ``dcg`` sums
    ``(2**r - 1) / log2(i + 1)`` over positions ``i <= k`` by score; ``idcg`` sums the same over
    those rows ordered by ``r``. ``ndcg`` is their ratio when ``idcg > 0``, else 0.
    """
    keys = _keys(users)
    found = _per_user(_meet(predictions, truth, by, keys, item, rating), keys, item, k)
    return found.where("truth_n > 0").select(*keys, "dcg", "idcg", _ratio().alias("ndcg"))


def _ratio() -> Column:
    return F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")).otherwise(F.lit(0.0))


def mean_ndcg(predictions: DataFrame, truth: DataFrame, k: int = 3, by: str = "prediction",
              users=("userid",), item: str = "movieid", rating: str = "rating",
              group=()) -> DataFrame:
    """Unweighted mean of per-user NDCG over every truth user; NULL when there are none."""
    per_user = ndcg(predictions, truth, k, by, users, item, rating)
    return per_user.groupBy(*group).agg(F.avg("ndcg").alias("ndcg_at_k"),
                                        F.count(F.lit(1)).alias("n_users"))


def _linear_weight(i):
    return F.when(i == 1, F.lit(1.0)).otherwise(F.lit(1.0) / F.log2(i))


def linear_dcg(df: DataFrame, k: int = 3, by: str = "prediction", relevance: str = "rating",
               users=("userid",), item: str = "movieid") -> DataFrame:
    """Linear-gain DCG at ``k`` per user and its ratio to the ideal.

    ``dcg = r(1) + sum_{2 <= i <= k} r(i) / log2(i)``, so the first two positions weigh the same;
    ``ideal_dcg`` is the same over relevances sorted descending; ``ndcg`` is 0 when the ideal
    is 0.
    """
    keys = _keys(users)
    by_score = Window.partitionBy(*keys).orderBy(F.desc(by), F.asc(item))
    by_rel = Window.partitionBy(*keys).orderBy(F.desc(relevance), F.asc(item))
    ranked = (df.withColumn("_i", F.row_number().over(by_score))
              .withColumn("_j", F.row_number().over(by_rel)))
    r = F.col(relevance)
    out = ranked.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("_i") <= k, r * _linear_weight(F.col("_i")))),
                   F.lit(0.0)).alias("dcg"),
        F.coalesce(F.sum(F.when(F.col("_j") <= k, r * _linear_weight(F.col("_j")))),
                   F.lit(0.0)).alias("ideal_dcg"))
    return out.withColumn("ndcg", F.when(F.col("ideal_dcg") == 0, F.lit(0.0))
                          .otherwise(F.col("dcg") / F.col("ideal_dcg")))


def dcg_linear(df: DataFrame, group="userid", order: str = "prediction",
               relevance: str = "rating", k: int = 3, item: str = "movieid") -> DataFrame:
    """Linear-gain DCG at ``k`` per group, ranking by ``order`` descending."""
    return linear_dcg(df, k, order, relevance, group, item).select(*_keys(group), "dcg")


def ndcg_linear(df: DataFrame, group="userid", order: str = "prediction",
                relevance: str = "rating", k: int = 3, item: str = "movieid") -> DataFrame:
    """Linear-gain DCG at ``k`` over its ideal per group (0 when the ideal is 0)."""
    return linear_dcg(df, k, order, relevance, group, item).select(*_keys(group), "ndcg")


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction",
         group=()) -> DataFrame:
    """Rows and root mean squared error (NULL without rows)."""
    err = F.pow(F.col(label).cast("double") - F.col(prediction).cast("double"), 2)
    return predictions.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.sqrt(F.avg(err)).alias("rmse"))


def compare_models(named_predictions: dict[str, DataFrame], k: int = 3,
                   model_col: str = "model") -> DataFrame:
    """One row per model: scored pairs, RMSE, reference-form mAP and NDCG at ``k``.

    Each model's truth is its own scored pairs with their ratings. The pairs of all models are
    shuffled once, by model and user, and every metric comes from that pass.
    """
    parts = [df.select(F.lit(name).alias(model_col), "userid", "movieid",
                       F.col("prediction").cast("double").alias("_score"),
                       F.col("rating").cast("double").alias("_true"))
             for name, df in named_predictions.items()]
    pairs = reduce(DataFrame.unionByName, parts).select(
        "*", F.lit(True).alias("_scored"), F.lit(True).alias("_known"))
    keys = [model_col, "userid"]
    found = _per_user(dealt(pairs, pairs.count(), *keys), keys, "movieid", k)
    return found.groupBy(model_col).agg(
        F.sum("n_rows").alias("n_rows"), F.sqrt(F.sum("squares") / F.sum("n_rows")).alias("rmse"),
        F.avg(F.col("p_sum") / (F.col("truth_n") * F.col("truth_n"))).alias("map_reference"),
        F.avg(_ratio()).alias(f"ndcg_at_{k}"))
