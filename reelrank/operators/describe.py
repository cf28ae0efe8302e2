"""Summary statistics with exact, linearly interpolated quartiles, computed without sorting a
whole column in one task.

Exact percentiles need the values at given positions of the sorted column. ``percentile``
would hold a map of every distinct value in one aggregation buffer, which does not scale with a
column such as ``userid``. Here each column is reduced to (value, count) pairs, the pairs are cut
into value ranges whose bounds come from an approximate quantile pass, and each range computes
its running counts in its own task. Range totals give each range's starting position (one
small row per range), so every distinct value learns the span of sorted positions it covers,
and only the few values covering the wanted positions come back. All columns share the same
three jobs: counts and moments, range bounds, and the covering values.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)

# A column with at most this many distinct values is finished by Spark's exact ``percentile``
# over its (value, count) pairs: its buffer then holds a proven, small number of entries.
SMALL_DISTINCT = 100_000
# Distinct values per range the range path aims for, and the most ranges it will use.
RANGE_VALUES = 1_000_000
MAX_RANGES = 16_384


def _positions(p: float, n: int) -> tuple[int, int]:
    x = p * (n - 1)
    return int(math.floor(x)), int(math.ceil(x))


def _value_counts(df: DataFrame, columns) -> DataFrame:
    """(c, v, n): each column's distinct non-null values and how often they occur, in one scan."""
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return (values.unpivot([], list(columns), "c", "v").where(F.col("v").isNotNull())
            .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))


def _spans(counts: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    """(c, v, start, end): value v of column c covers sorted positions start .. end - 1."""
    parts = []
    for c, b in bounds.items():
        sub = counts.where(F.col("c") == c)
        splits = [float("-inf")] + sorted({x for x in b if x == x}) + [float("inf")]
        if len(splits) > 2:
            sub = Bucketizer(splits=splits, inputCol="v", outputCol="r",
                             handleInvalid="keep").transform(sub)
        else:
            sub = sub.withColumn("r", F.lit(0.0))
        parts.append(sub)
    ranged = reduce(DataFrame.unionByName, parts)
    per_range = ranged.groupBy("c", "r").agg(F.sum("n").alias("range_n"))
    offsets = per_range.select(
        "c", "r", (F.sum("range_n").over(Window.partitionBy("c").orderBy("r"))
                   - F.col("range_n")).alias("offset"))
    within = Window.partitionBy("c", "r").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.sum("n").over(within)
    return (ranged.join(F.broadcast(offsets), ["c", "r"])
            .select("c", "v", (F.col("offset") + running - F.col("n")).alias("start"),
                    (F.col("offset") + running).alias("end")))


def exact_quantiles_many(df: DataFrame, counts_by_column: dict[str, int], probs=QUARTILES,
                         ranges: int = 256, small_distinct: int | None = None
                         ) -> dict[str, dict[float, float | None]]:
    """Percentiles of several numeric columns, interpolated at position p (n - 1) from 0.

    ``counts_by_column`` gives each column's number of non-null values. Nulls are skipped;
    NaN sorts above every number. A column without values gets ``None`` for every p.
    """
    counts = _value_counts(df, counts_by_column).persist()
    found = _quantiles(counts, counts_by_column, probs, ranges, small_distinct)
    counts.unpersist()
    return found


def _quantiles(counts: DataFrame, counts_by_column: dict[str, int], probs=QUARTILES,
               ranges: int = 256, small_distinct: int | None = None
               ) -> dict[str, dict[float, float | None]]:
    """The percentiles of ``exact_quantiles_many`` from the value counts of all columns."""
    out = {c: {p: None for p in probs} for c in counts_by_column}
    live = [c for c, n in counts_by_column.items() if n]
    if not live:
        return out
    distinct = dict(counts.groupBy("c").agg(F.count(F.lit(1)).alias("d")).collect())
    limit = SMALL_DISTINCT if small_distinct is None else small_distinct
    small = [c for c in live if distinct.get(c, 0) <= limit]
    if small:
        exact = (counts.where(F.col("c").isin(small)).groupBy("c")
                 .agg(F.percentile("v", list(probs), F.col("n")).alias("q")).collect())
        for r in exact:
            out[r.c] = dict(zip(probs, r.q))
    live = [c for c in live if c not in small]
    if not live:
        return out
    # About a million distinct values per range at most, whatever the column's size.
    ranges = max(ranges, min(MAX_RANGES, max(distinct[c] for c in live) // RANGE_VALUES + 1))
    grid = [i / ranges for i in range(1, ranges)]
    rows = (counts.where(F.col("c").isin(live)).groupBy("c")
            .agg(F.percentile_approx(F.when(~F.isnan("v"), F.col("v")), grid, 4 * ranges)
                 .alias("b")).collect())
    bounds = {c: [] for c in live}
    bounds.update({r.c: list(r.b or []) for r in rows if r.c in live})
    spans = _spans(counts.where(F.col("c").isin(live)), bounds)
    cond = None
    for c in live:
        for k in sorted({k for p in probs for k in _positions(p, counts_by_column[c])}):
            term = (F.col("c") == c) & (F.col("start") <= k) & (F.col("end") > k)
            cond = term if cond is None else cond | term
    covering = spans.where(cond).collect()

    def at(c: str, k: int) -> float:
        for r in covering:
            if r.c == c and r.start <= k < r.end:
                return r.v
        raise AssertionError(f"no value of {c} covers position {k}")

    for c in live:
        n = counts_by_column[c]
        for p in probs:
            lo, hi = _positions(p, n)
            v_lo, v_hi = at(c, lo), at(c, hi)
            frac = p * (n - 1) - lo
            out[c][p] = v_lo if hi == lo or frac == 0 else v_lo + frac * (v_hi - v_lo)
    return out


def exact_quantiles(df: DataFrame, column: str, probs=QUARTILES) -> dict[float, float | None]:
    """Percentiles of one numeric column (see ``exact_quantiles_many``)."""
    n = df.where(F.col(column).isNotNull()).count()
    return exact_quantiles_many(df, {column: n}, probs)[column]


def describe_numeric(df: DataFrame, columns=None, name_col: str = "column_name") -> DataFrame:
    """One row per numeric column: n, mean, sample stddev, min, q25, q50, q75, max."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    schema = (f"{name_col} string, n bigint, mean double, stddev double, min double, "
              "q25 double, q50 double, q75 double, max double")
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], schema)
    # The table is read once; everything else comes from its distinct values and their counts.
    counts = _value_counts(df, columns).persist()
    base = {r.c: r for r in counts.groupBy("c").agg(
        F.sum("n").alias("n"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max")).collect()}
    spread = {}
    if base:
        mean = F.coalesce(*[F.when(F.col("c") == c, F.lit(r.mean)) for c, r in base.items()])
        squares = F.sum(F.col("n") * F.pow(F.col("v") - mean, 2))
        spread = dict(counts.groupBy("c").agg(F.when(F.sum("n") > 1, F.sqrt(
            squares / F.greatest(F.sum("n") - 1, F.lit(1))))).collect())
    q = _quantiles(counts, {c: base[c].n if c in base else 0 for c in columns})
    counts.unpersist()
    rows = [(c, base[c].n, base[c].mean, spread[c], base[c].min, *q[c].values(), base[c].max)
            if c in base else (c, 0, *[None] * 7) for c in columns]
    return spark.createDataFrame(rows, schema)
