"""Row-level preparation: projections, time parsing, dropping incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import day_of


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (in its order), renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def parse_day(df: DataFrame, src: str = "ts", dst: str = "ts") -> DataFrame:
    """Replace the time text ``src`` by midnight of its day (TIMESTAMP_NTZ) in column ``dst``.

    Invalid or null text becomes NULL; the column keeps its position.
    """
    cols = [day_of(src).alias(dst) if c == src else F.col(c) for c in df.columns]
    if src != dst and dst in df.columns:
        cols = [c for c, name in zip(cols, df.columns) if name != dst]
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows holding a NULL (or a NaN in a floating column) in any of ``cols``."""
    return df.na.drop("any", subset=cols)
