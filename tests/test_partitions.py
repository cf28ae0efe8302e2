"""The work of one task stays bounded as tables grow."""

import re

import pytest
from pyspark.sql import functions as F

from reelrank.operators import current, partitions, ranking


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)


def _ratings(spark, n=2000):
    return spark.range(n).select((F.col("id") % 500).alias("userid"),
                                 F.floor(F.col("id") / 500).alias("movieid"),
                                 F.lit(3.5).alias("rating"), F.lit(4.0).alias("prediction"),
                                 F.lit("2010-01-01 00:00:00").alias("ts"))


def _most_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan))


def test_current_ratings_get_more_partitions_with_more_rows(spark, small_tasks):
    out = current.current_ratings(_ratings(spark))
    assert _most_partitions(out) == 200
    assert out.count() == 2000


def test_metrics_get_more_partitions_with_more_pairs(spark, small_tasks):
    pairs = _ratings(spark)
    assert _most_partitions(ranking.compare_models({"a": pairs, "b": pairs})) == 400
    assert _most_partitions(ranking.mean_ndcg(pairs, pairs)) == 400


def test_small_tables_keep_the_partitions_of_the_session(spark):
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert _most_partitions(current.current_ratings(_ratings(spark))) == own
