"""Genre features: the genres string is one opaque category, indexed by frequency and one-hot
encoded, fitted on the whole movie table before any join or split."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def index_category(col: str = "genres", out: str = "genre_index") -> StringIndexer:
    """Index by descending frequency, equal counts alphabetically; unseen or NULL values fail."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="error")


def one_hot(col: str = "genre_index", out: str = "genre_vec") -> OneHotEncoder:
    """Sparse vector of size categories - 1; the last category encodes as all zeros."""
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True,
                         handleInvalid="error")


def fit_genre_features(items: DataFrame, col: str = "genres") -> PipelineModel:
    return Pipeline(stages=[index_category(col), one_hot()]).fit(items)


def genre_features(items: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Each item row with genre_index and genre_vec, and the fitted encoder."""
    model = fit_genre_features(items)
    return model.transform(items), model


def genre_index_table(items: DataFrame) -> DataFrame:
    """Per distinct genres value: its row count and its frequency index."""
    counts = items.groupBy("genres").agg(F.count(F.lit(1)).alias("genre_count"))
    indexer = index_category().fit(items)
    return indexer.transform(counts).select("genres", "genre_count", "genre_index")
