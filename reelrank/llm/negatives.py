"""Hard negatives for training embedding models, by a vertical scan of blocks of vectors.

Anchors meet all rows in blocks. A block holds its vectors by component, and each anchor reads the
components in the order of its own largest ones. After every few of them, the least and the
greatest value that the rest can still add bound each row's score, and rows that cannot be among
those wanted leave the candidates. Scores of the rows that remain at the end are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

ROWS_PER_BLOCK = 16_384
ANCHORS_PER_PART = 2_048
COMPONENTS_PER_STEP = 8
LARGEST_COMPONENT = 1 << 24


def vertical_scan(anchor: np.ndarray, columns: np.ndarray, lows: np.ndarray, highs: np.ndarray,
                  candidates: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``candidates`` that ``wanted`` keeps to the end, and their inner products with
    ``anchor``. ``columns`` holds one array per component, ``lows`` and ``highs`` the least and
    the greatest value of each. ``wanted`` gets the least and the greatest possible score of each
    candidate and says which ones to keep."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    a, b = anchor[order] * lows[order], anchor[order] * highs[order]
    least, most = (np.r_[np.cumsum(side[::-1])[::-1], 0] for side in (np.minimum(a, b),
                                                                     np.maximum(a, b)))
    scores = np.zeros(len(candidates), np.int64)
    for start in range(0, len(order), COMPONENTS_PER_STEP):
        own = order[start:start + COMPONENTS_PER_STEP]
        scores += anchor[own] @ columns[own[:, None], candidates]
        at = start + len(own)
        keep = wanted(scores + least[at], scores + most[at])
        candidates, scores = candidates[keep], scores[keep]
        if not len(candidates):
            break
    return candidates, scores


def _best(count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can be among the ``count`` highest scores."""
    def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= count:
            return np.ones(len(least), bool)
        return most >= np.partition(least, len(least) - count)[len(least) - count]
    return wanted


def _best_in_windows(windows: np.ndarray, count: int
                     ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can be among the ``count`` highest scores within any of ``windows`` (rows of
    a lowest and a highest score)."""
    def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), bool)
        for low, high in windows:
            possible = (most >= low) & (least <= high)
            sure = least[(least >= low) & (most <= high)]
            if len(sure) > count:
                possible &= most >= np.partition(sure, len(sure) - count)[len(sure) - count]
            keep |= possible
        return keep
    return wanted


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def _integers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, scale: int) -> Column:
    """Whether a vector is not empty and all its components are finite and, times ``scale``, small
    enough for exact 64-bit scores."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST_COMPONENT), F.lit(False))),
        F.lit(False))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's own kind.

    ``vectors`` has vec_id, embedding and label; ``anchors`` says which rows are anchors. Components
    count as ``floor(scale * x)``, so that scores (inner products) are exact integers. Higher scores
    come first, ties by smaller vec_id. An anchor's positives are its first ``positives`` other rows
    of the same label. For each of them, its negatives are the first ``negatives`` rows of another
    label whose score is within ``window``, in percent of the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Anchors without positives and positives without negatives give no rows.

    Rows with a null id, label or vector take no part, nor do those with an empty vector or a
    component that is null, not finite or of 2**24 or more after scaling. Rows of one vec_id count
    as one, that of the least label and vector. Only vectors of equal length are compared. An empty
    table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = vectors["embedding"]
    rows = (vectors.select(vectors["vec_id"].cast("long").alias("id"),
                           vectors["label"].cast("long").alias("label"),
                           F.when(usable(vector, scale), _integers(vector, scale)).alias("vector"),
                           F.coalesce(anchors, F.lit(False)).alias("asks"))
            .dropna(subset=["id", "label", "vector"])
            .groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row"))
            .select("id", "row.*", F.size("row.vector").alias("width")).checkpoint())
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = (math.ceil(max(1, n) / size) for n, size in
                     ((count, ROWS_PER_BLOCK), (asking, ANCHORS_PER_PART)))

    def each(name: str, number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    def dealt(name: str, number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias(name)

    keys = ["width", "block", "part"]
    held = (rows.select("id", "label", "vector", "width", dealt("block", blocks),
                        each("part", parts)).groupBy(*keys))

    def scanned(asked: pa.Table, there: pa.Table, found: Callable) -> pa.Table:
        """Runs ``found`` for every anchor of a part over the rows of a block."""
        out = []
        if asked.num_rows and there.num_rows:
            columns = np.ascontiguousarray(_matrix(there).T)
            ids, labels = there["id"].to_numpy(), there["label"].to_numpy()
            sides = columns.min(axis=1), columns.max(axis=1)
            for row, anchor in zip(asked.drop(["vector"]).to_pylist(), _matrix(asked), strict=True):
                def scan(candidates, wanted, anchor=anchor):
                    return vertical_scan(anchor, columns, *sides, candidates, wanted)
                out += found(row, ids, labels, scan)
        return out

    def nearest_alike(asked: pa.Table, there: pa.Table) -> pa.Table:
        def found(row, ids, labels, scan):
            alike = np.flatnonzero((labels == row["label"]) & (ids != row["id"]))
            at, scores = scan(alike, _best(positives))
            best = _first(ids[at], scores, positives)
            return zip([row["id"]] * len(best), ids[at][best].tolist(), scores[best].tolist())
        out = list(zip(*scanned(asked, there, found), strict=True)) or [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in out],
                        names=["id", "positive_id", "positive_score"])

    anchor_rows = rows.filter("asks").drop("asks")
    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (anchor_rows.select("*", dealt("part", parts), each("block", blocks)).groupBy(*keys)
              .cogroup(held).applyInArrow(nearest_alike,
                                          "id long, positive_id long, positive_score long")
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
              .groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score"))
                                 .alias("positives")))
    low, high = window

    def nearest_others(asked: pa.Table, there: pa.Table) -> pa.Table:
        def found(row, ids, labels, scan):
            windows = np.array([(-(-low * p["positive_score"] // 100),
                                 high * p["positive_score"] // 100) for p in row["positives"]])
            at, scores = scan(np.flatnonzero(labels != row["label"]),
                              _best_in_windows(windows, negatives))
            for own, (least, most) in zip(row["positives"], windows, strict=True):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[_first(ids[at][inside], scores[inside], negatives)]
                for negative, score in zip(ids[at][best].tolist(), scores[best].tolist()):
                    yield (row["id"], own["positive_id"], negative, own["positive_score"], score)
        out = list(zip(*scanned(asked, there, found), strict=True)) or [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in out], names=[
            "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id"))
    return (anchor_rows.toDF(*anchor_rows.columns).join(chosen, "id")
            .select("*", dealt("part", parts), each("block", blocks)).groupBy(*keys)
            .cogroup(held).applyInArrow(nearest_others, "anchor_id long, positive_id long, "
                                        "negative_id long, positive_score long, "
                                        "negative_score long")
            .withColumn("rank", place).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
