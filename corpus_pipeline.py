"""From raw documents to packed training sequences, in stages that each work on what the one
before has kept.

Every stage takes (spark, docs, folder) and returns a table; all but the last return the columns
of ``docs``. Rows of one doc_id stay or go together. Null texts count as empty, columns beyond
``doc_id`` and ``text`` are carried along, and empty tables pass through.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.packing import pack
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.simhash import near_duplicates
from reelrank.llm.surrogates import with_surrogates
from reelrank.llm.tokens import WORD_TOKENIZER, tokenizer_file
from reelrank.llm.toxicity import fit_toxicity, score_toxicity
from reelrank.session import work_dir
from reelrank.tables import table_path


def _restored(found: DataFrame, docs: DataFrame, text) -> DataFrame:
    """The columns of ``docs`` with a new text, whose length goes to ``n_chars``."""
    new = found.select("rest.*", text.alias("text"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies."""
    first = (near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("first")).distinct())
    return docs.join(first, docs["doc_id"].cast("long").eqNullSafe(first["first"]), "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the passages of over 50 words, or of 400 bytes, that occur more than once. They are
    put together from repeated strings of 200 bytes, so one of 51 very short words can stay. A
    character that loses a part of its bytes goes as a whole."""
    return _restored(remove_repeats(docs, 200, words=51, size=400), docs, F.col("text"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put stand-ins in the place of personal data and credentials."""
    key = spark.conf.get("spark.reelrank.surrogateKey", None) or secrets.token_hex(32)
    return _restored(with_surrogates(docs, key), docs, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the ids of all documents into sequences of 2048 tokens, one row per piece."""
    return pack(docs, tokenizer_file(None, WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written before the next one reads."""
    base = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
