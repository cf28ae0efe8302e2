"""Constraint checks. Each returns the violating rows rather than failing, so a load can
report every problem and decide what to publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import is_strict_time
from reelrank.schemas import MAX_TEXT_LENGTH, SPECS


def _any_null(cols):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def check_primary_key(df: DataFrame, keys, extra_aggs=()) -> DataFrame:
    """Distinct key values (nulls equal) that have a null part or occur in several rows.

    Spark partially aggregates per key before the shuffle; keys are expected to be nearly
    unique, so no key concentrates the work.
    """
    keys = list(keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *extra_aggs)
            .where((F.col("n_rows") > 1) | _any_null(keys)))


def key_violation_rows(df: DataFrame, keys) -> DataFrame:
    """One row per violating key value with ``n_rows``; summing it counts every copy."""
    return check_primary_key(df, keys).select(*keys, "n_rows")


def check_not_null(df: DataFrame, cols) -> DataFrame:
    """The rows with a NULL in any of ``cols``."""
    return df.where(_any_null(list(cols)))


def null_counts(df: DataFrame, table_name: str, cols) -> DataFrame:
    """One row per column with the number of rows where it is NULL (always present)."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"'{table_name}' AS table_name",
                          f"stack({len(cols)}, {stack}) AS (column_name, n_null_rows)")


def check_foreign_key(child: DataFrame, parent: DataFrame, keys) -> DataFrame:
    """Child rows whose non-null key has no parent."""
    keys = list(keys)
    parent_keys = parent.select(*keys).na.drop().distinct()
    return child.na.drop(subset=keys).join(parent_keys, keys, "left_anti")


def flag_missing_parents(child: DataFrame, references) -> DataFrame:
    """Add ``missing_<name>`` flags for each (column, parent frame, name) reference.

    A flag is true when the child's value is non-null and absent from the parent. Parents are
    reduced to distinct keys first, so each check is a join against one row per key.
    """
    out = child
    for col, parent, name in references:
        marker = f"_has_{name}"
        keys = (parent.select(col).where(F.col(col).isNotNull()).distinct()
                .withColumn(marker, F.lit(True)))
        out = (out.join(keys, col, "left")
               .withColumn(f"missing_{name}", F.col(col).isNotNull() & F.col(marker).isNull())
               .drop(marker))
    return out


def domain_violations(tables: dict[str, DataFrame], max_len: int = MAX_TEXT_LENGTH
                      ) -> DataFrame:
    """Per (table, column, offending value): rows holding a value outside its domain.

    Domains: time text must be a valid ``yyyy-MM-dd HH:mm:ss`` time; length-limited text may
    hold at most ``max_len`` code points. NULL is never a violation.
    """
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        for c in spec.time_columns:
            bad = F.col(c).isNotNull() & ~is_strict_time(c)
            parts.append(_grouped_values(df, name, c, bad))
        for c in spec.limited_text:
            bad = F.col(c).isNotNull() & (F.length(c) > max_len)
            parts.append(_grouped_values(df, name, c, bad))
    return reduce(DataFrame.unionByName, parts)


def _grouped_values(df, table, col, bad):
    return (df.where(bad).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    "value", "n_rows"))


def domain_bad_rows(df: DataFrame, name: str, max_len: int = MAX_TEXT_LENGTH):
    """A boolean column: the row holds at least one value outside its domain."""
    spec = SPECS[name]
    conds = [F.col(c).isNotNull() & ~is_strict_time(c) for c in spec.time_columns]
    conds += [F.col(c).isNotNull() & (F.length(c) > max_len) for c in spec.limited_text]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def check_domain(df: DataFrame, name: str, max_len: int = MAX_TEXT_LENGTH) -> DataFrame:
    """The rows of table ``name`` holding at least one value outside its declared domain."""
    return df.where(domain_bad_rows(df, name, max_len))
