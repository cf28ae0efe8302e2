"""Current ratings: one rating per (user, movie), the latest valid time winning.

The winner is ``max(struct(ts, rating))`` per key: latest time first, the larger rating on equal
times. Late rows win wherever they arrive, and the same rule merges a new batch into an existing
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import strict_time
from reelrank.operators.partitions import dealt

KEY = ("userid", "movieid")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a movieid, a rating and a valid time; ``ts`` parsed with its time of day."""
    return (ratings.withColumn("ts", strict_time("ts"))
            .where(F.col("movieid").isNotNull() & F.col("rating").isNotNull()
                   & F.col("ts").isNotNull()))


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """The complement of ``valid_ratings``, rows unchanged (time still as text)."""
    ok = (F.col("movieid").isNotNull() & F.col("rating").isNotNull()
          & strict_time("ts").isNotNull())
    return ratings.where(~ok)


def latest_per_key(df: DataFrame, key=KEY) -> DataFrame:
    """Keep per key the row with the greatest (ts, rating)."""
    best = F.max(F.struct("ts", "rating")).alias("best")
    return (df.groupBy(*key).agg(best)
            .select(*key, F.col("best.rating").alias("rating"), F.col("best.ts").alias("ts")))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Reduce raw rating events to the current rating per (userid, movieid).

    Few keys repeat, so the rows are dealt out before they are sorted and combined, not after.
    """
    return latest_per_key(dealt(valid_ratings(ratings), ratings.count(), *KEY))
