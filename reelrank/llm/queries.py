"""Jobs over a folder of tables that apply each text operator to its whole table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import RANK_FILE, encoded
from reelrank.llm.cascade import judged
from reelrank.llm.labelled import held_out
from reelrank.llm.line_quality import fit_line_quality, score_line_quality
from reelrank.llm.neighbours import nearest
from reelrank.llm.packing import pack
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.simhash import near_duplicates
from reelrank.llm.surrogates import with_surrogates
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.llm.tokens import WORD_TOKENIZER, tokenizer_file
from reelrank.llm.toxicity import fit_toxicity, score_toxicity
from reelrank.llm.url_filter import Rule, judge_urls
from reelrank.session import work_dir
from reelrank.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as plane-compressed files and read them back."""
    path = work_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file(None, WORD_TOKENIZER))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    pieces = pack(documents(spark, folder), tokenizer_file(None, WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by three bits or fewer."""
    groups = near_duplicates(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs more than once in the documents."""
    found = remove_repeats(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("rest.doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model fitted to the labels that are not held
    out."""
    docs = documents(spark, folder)
    model = fit_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality with a model fitted to the labels that are not held
    out."""
    docs = documents(spark, folder)
    model = fit_line_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_line_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the cascade of quality rules."""
    return judged(documents(spark, folder).select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rule")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data and credentials in all documents. The key is the setting
    ``spark.reelrank.surrogateKey``, or a new one for this run alone."""
    key = spark.conf.get("spark.reelrank.surrogateKey", None) or secrets.token_hex(32)
    found = with_surrogates(documents(spark, folder).select("doc_id", "text"), key)
    return found.select("rest.doc_id", "text", "kinds")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode the ids."""
    found, coder = encoded(spark, documents(spark, folder).select("doc_id", "text"),
                           tokenizer_file(None, RANK_FILE))
    return found.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(coder.decode(F.col("ids")), 256).alias("decoded_sha256"))


URL_RULES = (
    Rule("org", "/", allows=True),
    Rule("example.org", "/es/", allows=False),
    Rule("example.org", "/en/1", allows=False),
    Rule("com", "/fr/", allows=True),
    Rule("com", "/de/", allows=False),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page by rules, or else by character models."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict",
                                               "score")
