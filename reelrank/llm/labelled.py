"""Samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Text and label (0 or 1) of at most ``size`` labelled documents that are not held out,
    chosen by a hash of their ids. The ids are few enough to broadcast."""
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                        F.coalesce(docs["text"], F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
