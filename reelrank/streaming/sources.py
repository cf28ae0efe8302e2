"""Streaming reads of the rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import RAW

MAX_FILE_AGE = "36500d"


def rating_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings files in ``folder`` (optionally those matching ``pattern``) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch. A file that
    arrives late counts however old its modification time is.
    """
    reader = spark.readStream.schema(RAW["ratings"]).option("maxFileAge", MAX_FILE_AGE)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
