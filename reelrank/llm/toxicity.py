"""Toxicity scores by weak supervision.

1. Words and word beginnings that mark toxic documents are gathered from labelled examples. They
   are dealt out to many voters: small lexicons of words and small sets of patterns.
2. A generative label model estimates how often each voter speaks on toxic and on clean texts,
   and how far voters repeat each other, and gives each example a posterior label.
3. A linear classifier over the single words and patterns is trained on the posterior labels and
   scores every document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.labelled import training_sample
from reelrank.session import ensure_checkpoint_dir

SAMPLE_SIZE = 20_000
VOTERS_PER_KIND = 12
MIN_RATIO = 20
BEGINNINGS = (4, 5, 6)
NOT_LETTERS = re.compile(r"[\W\d_]+")


def terms_of(text: str) -> set[str]:
    """The distinct lower-case words of a text, and the beginnings of the longer ones (marked
    with a star)."""
    words = set(NOT_LETTERS.sub(" ", text.lower()).split())
    terms = set(words)
    for size in BEGINNINGS:
        terms.update(w[:size] + "*" for w in words if len(w) > size)
    return terms


def one_of_each(sample: DataFrame) -> DataFrame:
    """Leave out most copies and near copies: rows whose texts agree in the word triple with the
    least hash. A phrase in a hundred copies would else look like a hundred uses of it."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for text in batch.column(0).to_pylist():
                words = text.encode().split()
                triples = map(b" ".join, zip(words, words[1:], words[2:], strict=False))
                keys.append(min(map(xxhash.xxh3_64_intdigest, triples), default=0) >> 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())],
                                             ["text", "label", "triple"])

    return (sample.select("text", "label")
            .mapInArrow(keyed, "text string, label int, triple long")
            .dropDuplicates(["label", "triple"]).select("text", "label"))


def marking_terms(sample: DataFrame) -> list[str]:
    """The terms that are so much more frequent in toxic than in clean examples (label 1 and 0)
    that chance would give about one (and ``MIN_RATIO`` times as frequent at least), strongest
    first. The sample alone bounds their number."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                   strict=True):
                counts[label].update(terms_of(text))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64())
                                                 for c in counts)], ["term", "clean", "toxic"])

    sizes = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not sizes[0] or not sizes[1]:
        return []
    counts = (sample.select("text", "label")
              .mapInArrow(counted, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("clean") + F.col("toxic")

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    strength = 2 * (part(F.col("toxic"), both * share) + part(F.col("clean"), both * (1 - share)))
    known = counts.filter(F.col("toxic") > 2).checkpoint()
    limit = 2 * math.log(max(2, known.count()))
    return [r.term for r in known.withColumn("strength", strength)
            .filter((F.col("toxic") > MIN_RATIO * share / (1 - share) * F.col("clean"))
                    & (F.col("strength") > limit))
            .orderBy(F.desc("strength"), "term").select("term").collect()]


def voter_of(term: str) -> int:
    """The voter a term belongs to: words and the beginnings of each length vote apart."""
    kind = BEGINNINGS.index(len(term) - 1) + 1 if term.endswith("*") else 0
    return kind * VOTERS_PER_KIND + zlib.crc32(term.encode()) % VOTERS_PER_KIND


def posterior_labels(votes: np.ndarray, share: float, rounds: int = 10) -> np.ndarray:
    """Probability that each row is toxic, from 0/1 votes (rows x voters) alone.

    Expectation-maximisation over a two-class model: a voter that speaks counts by how much more
    often it speaks on toxic rows, and one that is silent abstains; only the silence of all is
    evidence as well. After each round the correlation that is left between voters within the
    classes tells how far they repeat each other, and a voter's weight falls by what it shares
    with the rest.
    """
    votes = votes.astype(np.float64)
    silent = ~votes.any(axis=1)
    found = np.where(silent, 0.01, 0.9)
    for _ in range(rounds):
        toxic, clean = found.sum(), (1 - found).sum()
        speaks = (found @ votes + 0.5) / (toxic + 1), ((1 - found) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(found, speaks[0]) - np.outer(1 - found, speaks[1])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        shared = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        quiet = (math.log((found @ silent + 0.5) / (toxic + 1))
                 - math.log(((1 - found) @ silent + 0.5) / (clean + 1)))
        odds = votes @ (np.log(speaks[0] / speaks[1]) / shared.sum(axis=1)) + quiet * silent
        found = 1 / (1 + np.exp(-np.clip(odds + math.log(share / (1 - share)), -30, 30)))
    return found


def fit_linear(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int,
               rounds: int = 500, decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features, given as (row, column) pairs, by gradient descent
    with per-weight step sizes; ``labels`` are probabilities."""
    weights, bias = np.zeros(width), 0.0
    seen, seen_bias = np.full(width, 1e-8), 1e-8
    for _ in range(rounds):
        score = bias + np.bincount(rows, weights=weights[columns], minlength=len(labels))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        step = np.bincount(columns, weights=error[rows], minlength=width) / len(labels)
        step += decay * weights
        seen, seen_bias = seen + step ** 2, seen_bias + error.mean() ** 2
        weights -= 0.5 * step / np.sqrt(seen)
        bias -= 0.5 * error.mean() / math.sqrt(seen_bias)
    return weights, bias


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the linear classifier; without terms, every text scores the base rate."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        total = self.bias
        if self.weights:
            total += sum(self.weights[t] for t in self.weights.keys() & terms_of(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 sample_size: int = SAMPLE_SIZE) -> ToxicityModel:
    """Fit on at most ``sample_size`` labelled documents that are not held out. Without examples
    of both classes, the model gives every text the share of toxic examples (0 without any)."""
    ensure_checkpoint_dir(docs.sparkSession)
    sample = one_of_each(training_sample(docs, labels, label, sample_size)).checkpoint()
    place = {term: i for i, term in enumerate(marking_terms(sample))}

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[place[t] for t in place.keys() & terms_of(text)]
                     for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["terms", "label"])

    rows = (sample.select("text", "label").mapInArrow(matched, "terms array<int>, label int")
            .toArrow())
    truth = rows["label"].to_numpy()
    share = min(max(float(truth.mean()) if len(truth) else 0.0, 1e-6), 1 - 1e-6)
    if not place:
        return ToxicityModel({}, math.log(share / (1 - share)))
    sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = rows["terms"].combine_chunks().flatten().to_numpy()
    voter = np.array([voter_of(t) for t in place])
    used = {v: i for i, v in enumerate(np.unique(voter).tolist())}
    votes = np.zeros((len(sizes), len(used)), dtype=bool)
    votes[row, np.array([used[v] for v in voter.tolist()])[column]] = True
    weights, bias = fit_linear(row, column, posterior_labels(votes, share), len(place))
    return ToxicityModel({t: float(weights[i]) for t, i in place.items()}, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the toxicity score of each text as one more column ``toxicity`` after a
    struct ``row`` of its own columns. A null text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t or "") for t in batch.column(0).field("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["row", "toxicity"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(scored, f"row {kind}, toxicity double")
