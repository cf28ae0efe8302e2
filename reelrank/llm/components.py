"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with the smallest node it can reach, as (node, component).

    Nodes take the smallest label among their neighbours, then the label of their label, until
    nothing changes; the number of rounds grows with the logarithm of the longest path. Labels
    are reduced by aggregation before each join, and each round is cut off by a checkpoint, so
    a lost executor repeats one round at most. Links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").dropna()
    both = (links.union(links.select(F.col("b"), F.col("a"))).distinct()
            .toDF("node", "other").checkpoint())
    labels = (both.groupBy("node").agg(F.min("other").alias("least"))
              .select("node", F.least("node", "least").alias("component")).checkpoint())
    while True:
        offers = (both.join(labels.toDF("other", "offer"), "other")
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        nearer = labels.join(offers, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("hop"))
        hops = labels.toDF("hop", "beyond")
        moved = (nearer.join(hops, "hop")
                 .select("node", "old", F.least("hop", "beyond").alias("component"))
                 .checkpoint())
        labels = moved.select("node", "component")
        if moved.filter("old <> component").isEmpty():
            return labels
