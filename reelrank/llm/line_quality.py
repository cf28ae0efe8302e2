"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own features and those of the lines next to it speak for either,
and labels of neighbouring lines depend on each other. A document's quality is the mean
probability that its lines are good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.labelled import training_sample

SAMPLE_SIZE = 6_000
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#*$%&|<>!=~^{}[]\\_"
DIGITS = b"0123456789"


def line_features(text: bytes) -> tuple[list[tuple[float, ...]], list[int]]:
    """Features and lengths of a text's lines that hold a word."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, count = len(line), len(words)
        rows.append((
            1.0,
            (size - len(line.translate(None, CAPITALS))) / size,
            min(3.0, (size - len(line.translate(None, SYMBOLS))) / count),
            (size - len(line.translate(None, DIGITS))) / size,
            sum(map(eq, words, words[1:])) / count,
            1 - len(set(words)) / count,
            float(line in seen),
            min(3.0, size / count / 6),
            1.0 if count < 4 else 0.0,
        ))
        sizes.append(size)
        seen.add(line)
    return rows, sizes


FEATURES = len(line_features(b"a")[0][0])


def with_neighbours(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it in its document."""
    ends = np.cumsum(counts)
    before, after = np.roll(rows, 1, axis=0), np.roll(rows, -1, axis=0)
    before[(ends - counts)[counts > 0]] = 0
    after[(ends - 1)[counts > 0]] = 0
    return np.concatenate([rows, before, after], axis=1)


def chain_marginals(scores: np.ndarray, links: np.ndarray, counts: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once.

    ``scores`` says how much each line speaks for good rather than bad, ``links`` (2 x 2) how
    well a label goes with the next one, ``counts`` how many lines each document has. Returns the
    probability that each line is good and the expected number of each pair of labels.
    """
    own = np.stack([np.zeros(len(scores)), scores], axis=1)
    forward, backward = own.copy(), np.zeros_like(own)
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = [int(np.searchsorted(-sizes, -at)) for at in range(longest)]
    for at in range(1, longest):
        here = starts[:active[at]] + at
        past = forward[here - 1][:, :, None] + links
        forward[here] += np.logaddexp(past[:, 0], past[:, 1])
    for at in range(longest - 1, 0, -1):
        here = starts[:active[at]] + at
        ahead = links + (own[here] + backward[here])[:, None, :]
        backward[here - 1] = np.logaddexp(ahead[:, :, 0], ahead[:, :, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(scores), dtype=bool)
    inner[starts[sizes > 0]] = False
    next_ = np.flatnonzero(inner)
    pairs = np.exp(forward[next_ - 1][:, :, None] + links
                   + (own[next_] + backward[next_])[:, None, :] - total[next_][:, None, None])
    return np.exp(both[:, 1] - total), pairs.sum(axis=0)


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features (own, previous, next line) and of pairs of labels."""

    weights: np.ndarray
    links: np.ndarray
    empty_score: float
    scale: tuple[float, float] = (0.0, 1.0)

    def quality(self, texts: list[bytes]) -> np.ndarray:
        """The mean probability of good lines, scaled so that it is a text's own probability."""
        mean = np.clip(self.mean_good(texts), 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-self.scale[0] - self.scale[1] * np.log(mean / (1 - mean))))

    def mean_good(self, texts: list[bytes]) -> np.ndarray:
        rows, sizes, counts = lines_of(texts)
        if not len(rows):
            return np.full(len(texts), self.empty_score)
        good, _ = chain_marginals(with_neighbours(rows, counts) @ self.weights, self.links, counts)
        text = np.repeat(np.arange(len(texts)), counts)
        weight = np.bincount(text, weights=sizes, minlength=len(texts))
        total = np.bincount(text, weights=sizes * good, minlength=len(texts))
        return np.where(counts > 0, np.clip(total / np.maximum(weight, 1), 0, 1),
                        self.empty_score)


def lines_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and the number of lines of each text."""
    found = [line_features(t) for t in texts]
    rows = [row for own, _ in found for row in own]
    return (np.array(rows, dtype=np.float64).reshape(-1, FEATURES),
            np.array([s for _, own in found for s in own], dtype=np.float64),
            np.array([len(own) for own, _ in found], dtype=np.int64))


def fit_lines(texts: list[bytes], labels: np.ndarray, rounds: int = 300,
              decay: float = 1e-3) -> LineModel:
    """Fit the field to texts whose lines all carry their text's label (1 good, 0 bad), by
    gradient ascent on the likelihood with per-weight step sizes. Texts count alike, however
    many lines they have. Without texts of both labels every text scores their share."""
    labels = np.asarray(labels, dtype=np.float64)
    share = float(labels.mean()) if len(labels) else 0.5
    rows, _, counts = lines_of(texts)
    if not len(rows) or share in (0.0, 1.0):
        odds = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return LineModel(np.r_[odds, np.zeros(3 * FEATURES - 1)], np.zeros((2, 2)), share)
    features = with_neighbours(rows, counts)
    truth = np.repeat(labels, counts)
    inner = np.maximum(counts - 1, 0)
    pairs = np.diag([(inner * (1 - labels)).sum(), (inner * labels).sum()])
    weights, links = np.zeros(features.shape[1]), np.zeros((2, 2))
    seen, seen_links = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        good, expected = chain_marginals(features @ weights, links, counts)
        step = (truth - good) @ features / len(truth) - decay * weights
        step_links = (pairs - expected) / len(truth) - decay * links
        seen, seen_links = seen + step ** 2, seen_links + step_links ** 2
        weights = weights + 0.5 * step / np.sqrt(seen)
        links = links + 0.5 * step_links / np.sqrt(seen_links)
    model = LineModel(weights, links, share)
    mean = np.clip(model.mean_good(texts), 1e-6, 1 - 1e-6)
    return replace(model, scale=_scale(np.log(mean / (1 - mean)), labels))


def _scale(odds: np.ndarray, labels: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Offset and slope of a logistic regression of ``labels`` on ``odds``, by Newton steps with
    a small penalty that keeps them finite."""
    design, found = np.stack([np.ones(len(odds)), odds], axis=1), np.array([0.0, 1.0])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (labels - chance) - 0.1 * found
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        found = found + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(found[0]), float(found[1])


def fit_line_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                     sample_size: int = SAMPLE_SIZE) -> LineModel:
    """Fit on at most ``sample_size`` labelled documents that are not held out. Their lines'
    features, not their texts, are what the fit needs; the sample bounds what is collected."""
    rows = training_sample(docs, labels, label, sample_size).select(
        F.col("text").cast("binary"), "label").toArrow()
    return fit_lines(rows["text"].to_pylist(), rows["label"].to_numpy())


def score_line_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and ``quality`` (0 to 1) of each row of ``docs``. Texts without a word, or null,
    score the share of good examples; other columns are ignored."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                quality = model.quality([t or b"" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(quality)],
                                                 ["doc_id", "quality"])

    return (docs.select(docs["doc_id"].cast("long"), docs["text"].cast("binary"))
            .mapInArrow(scored, "doc_id long, quality double"))
