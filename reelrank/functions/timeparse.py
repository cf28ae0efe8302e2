"""Strict parsing of time text.

A time value is valid only when it is exactly ``yyyy-MM-dd HH:mm:ss`` and names a real calendar
date and time; anything else (empty text, epoch seconds, ISO form with ``T`` or ``Z``, month 13,
February 30, all zeros) is invalid. Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted time text (yyyy-MM-dd HH:mm:ss): four-digit year, two-digit fields.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_time(c) -> Column:
    """The time as TIMESTAMP_NTZ, or NULL when the text is null or not a valid time.

    The pattern fixes the shape ``yyyy-MM-dd HH:mm:ss``; Spark's own string-to-timestamp cast then
    rejects impossible dates and times (month 13, February 30, hour 24) and is several times
    cheaper than a formatter-based parse.
    """
    text = _col(c)
    return F.when(text.rlike(TIME_SHAPE), text.try_cast("timestamp_ntz"))


def is_strict_time(c) -> Column:
    """True when the text is a valid time, false otherwise (also false for NULL)."""
    return F.coalesce(strict_time(c).isNotNull(), F.lit(False))


def day_of(c) -> Column:
    """Midnight of the day of a valid time text, as TIMESTAMP_NTZ; NULL otherwise."""
    return F.to_date(strict_time(c)).cast("timestamp_ntz")
