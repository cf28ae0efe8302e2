"""Quality rules as a short-circuit cascade: the rule that rejects most per unit of cost first.

Everything here is built from DataFrame functions. Rules are plain conditions on a text and its
words; which come first changes the cost of the verdict, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"
WINDOW = 8
SAMPLE_TEXTS = 100
SAMPLE_CHARS = 20_000
SAMPLE_REPEATS = 6


@dataclass(frozen=True)
class Rule:
    """A named condition that good documents meet; null counts as not met."""

    name: str
    passes: Column


def occurrences(text: Column, characters: str) -> Column:
    """How many characters of a pattern class a text holds."""
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def with_words(docs: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``text`` (null: empty), its ``words`` (runs
    without ASCII white space) and its ``lines`` that hold a word."""
    text = F.coalesce(docs["text"], F.lit(""))
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                        text.alias("text"))
            .withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
            .withColumn("lines", F.filter(F.split("text", "\n"),
                                          lambda line: line.rlike(r"[^ \t-\r]"))))


def repeated_words(words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words that lie in a run of ``WINDOW`` words found twice or
    more in the text. A run's code joins the codes of its halves, and only texts in which some
    run recurs pay for finding where."""

    def joined(codes: str, apart: int) -> Column:
        return F.transform(codes, lambda code, i: F.xxhash64(code, F.get(codes, i + apart)))

    placed = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform(
        "runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    twice = F.filter("placed", lambda own, i: (
        F.coalesce(own["run"] == F.get("placed", i - 1)["run"], F.lit(False))
        | F.coalesce(own["run"] == F.get("placed", i + 1)["run"], F.lit(False))))
    places = F.sort_array(F.transform(twice, lambda own: own["at"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda sum_, at: F.struct(
            (sum_["total"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("total"),
            at.alias("last")), lambda sum_: sum_["total"])
    return (words.withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
            .withColumn("codes", joined("codes", 1)).withColumn("codes", joined("codes", 2))
            .withColumn("codes", joined("codes", 4))
            .withColumn("runs", F.slice("codes", 1, F.greatest(F.size("codes") - (WINDOW - 1),
                                                               F.lit(0))))
            .withColumn("placed", placed)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("codes", "runs", "placed"))


def measured(docs: DataFrame) -> DataFrame:
    """:func:`with_words` and the counts that the rules use."""
    return repeated_words(with_words(docs)).select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        occurrences(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))


def standard_rules() -> list[Rule]:
    """Rules on ``text``, ``words`` and ``lines`` that prose meets in any language written with
    spaces: few symbols, capitals and exclamations, words of common length, little repetition."""
    words, chars = F.size("words"), F.length(F.array_join("words", ""))
    lines = F.size("lines")
    return [
        Rule("few symbols", 10 * occurrences(F.col("text"), SYMBOLS) <= words),
        Rule("few capitals", 10 * occurrences(F.col("text"), CAPITALS) <= 3 * chars),
        Rule("few exclamations", 5 * occurrences(F.col("text"), "!") <= words),
        Rule("common word length", chars.between(2 * words, 12 * words)),
        Rule("few repeated lines", 2 * (lines - F.size(F.array_distinct("lines"))) <= lines),
        Rule("varied neighbours", 5 * F.size(F.filter("words", lambda word, i: F.coalesce(
            word == F.get("words", i - 1), F.lit(False)))) <= words),
    ]


def sample_of(docs: DataFrame) -> DataFrame:
    """A few texts of ``docs``, repeated so that a rule's time can be told from a job's. Very
    long texts are left out of the sample, which only serves to order the rules."""
    spark: SparkSession = docs.sparkSession
    rows = (docs.select("text").filter(F.length("text") <= SAMPLE_CHARS)
            .limit(SAMPLE_TEXTS).collect())
    texts = F.array(*[F.lit(r.text) for r in rows]).cast("array<string>")
    return spark.range(0, SAMPLE_REPEATS, 1, 1).select(F.explode(texts).alias("text"))


def ordered(rules: list[Rule], docs: DataFrame) -> list[Rule]:
    """The rules by rejection per cost, both estimated on a sample of ``docs``."""
    sample = with_words(sample_of(docs)).select("text", "words", "lines")

    def seconds_and_share(condition: Column) -> tuple[float, float]:
        began = time.perf_counter()
        row = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int"))).first()
        return time.perf_counter() - began, 1 - (row[0] if row[0] is not None else 1.0)

    seconds_and_share(F.size("words") + F.size("lines") >= 0)
    base, _ = seconds_and_share(F.size("words") + F.size("lines") >= 0)
    gains = []
    for rule in rules:
        cost, rejected = seconds_and_share(rule.passes)
        gains.append(rejected / max(cost - base, 1e-3))
    return [rule for _, rule in sorted(zip(gains, rules, strict=True), key=lambda x: -x[0])]


def first_failed(rules: list[Rule]) -> Column:
    """The name of the first rule that a row fails, or null; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(~F.coalesce(rule.passes, F.lit(False)), F.lit(rule.name)).otherwise(
            verdict)
    return verdict


def judged(docs: DataFrame, rules: list[Rule] | None = None, min_words: int = 20,
           max_repeated_percent: int = 30) -> DataFrame:
    """Judge every document by its basic counts, then by the cascade of ``rules``.

    Returns per input row: ``row`` (a struct of its columns), the counts of :func:`measured`,
    ``base_failed`` (fewer than ``min_words`` words, or over ``max_repeated_percent`` percent of
    them in repeated runs), ``failed_rule`` (only looked for if the base holds) and ``kept``.
    Null and empty texts have no words and fail the base. An empty table gives no rows.
    """
    rules = ordered(rules if rules is not None else standard_rules(), docs)
    base = ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (measured(docs).withColumn("base_failed", base)
            .withColumn("failed_rule", F.when(~F.col("base_failed"), first_failed(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .drop("text", "words", "lines"))
