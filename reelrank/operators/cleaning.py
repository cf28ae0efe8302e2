"""Splitting raw tables into rows fit for publishing and rows to set aside, each with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import is_strict_time
from reelrank.operators.joins import join_reference
from reelrank.schemas import MAX_TEXT_LENGTH, SPECS

REASON = "reason"


def _first_fault(name: str) -> Column:
    """The first thing wrong with a row of table ``name`` taken by itself, or NULL."""
    spec = SPECS[name]
    faults = [(F.col(c).isNull(), f"{c} is missing") for c in spec.key]
    faults += [(F.col(c).isNotNull() & ~is_strict_time(c), f"{c} is not a valid time")
               for c in spec.time_columns]
    faults += [(F.length(c) > MAX_TEXT_LENGTH, f"{c} is too long") for c in spec.limited_text]
    return F.coalesce(*[F.when(bad, F.lit(text)) for bad, text in faults],
                      F.lit(None).cast("string"))


def with_reasons(df: DataFrame, name: str, parents: dict[str, DataFrame] | None = None
                 ) -> DataFrame:
    """``df`` with a column ``reason``: why a row of table ``name`` is not fit for publishing, NULL
    if it is.

    Of rows that are right in themselves and share a key, one is fit: the latest, then the one with
    the larger rating, where the table has these columns. ``parents`` holds the published rows
    of the tables that this one refers to; a row needs a parent in each.
    """
    spec = SPECS[name]
    out = df.withColumn(REASON, _first_fault(name))
    if spec.key:
        # Valid times sort as text. Faulty rows sort last, so that they never take the place.
        best = [F.desc_nulls_last(c) for c in ("ts", "rating") if c in df.columns]
        place = F.row_number().over(Window.partitionBy(*spec.key).orderBy(
            F.asc_nulls_first(REASON), *best, *(c for c in df.columns if c not in spec.key)))
        out = (out.withColumn("_place", place)
               .withColumn(REASON, F.when(F.col(REASON).isNull() & (F.col("_place") > 1),
                                          "key is taken by another row").otherwise(F.col(REASON)))
               .drop("_place"))
    for column, parent in spec.references:
        keys = parents[parent].select(column, F.lit(True).alias("_listed")).distinct()
        out = (join_reference(out, keys, column, "left")
               .withColumn(REASON, F.coalesce(REASON, F.when(
                   F.col("_listed").isNull(), f"{column} is not in {parent}"))).drop("_listed"))
    return out.select(*df.columns, REASON)
