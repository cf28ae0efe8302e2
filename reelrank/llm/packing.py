"""Packing documents into fixed-length token sequences by multiway number partitioning."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelrank.llm.tokens import word_encoder

PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")
SEQUENCES_PER_GROUP = 192
FILLER_SHARE = 4
FILLER_TOKENS = 96


def balanced_windows(lengths: list[int], count: int) -> list[int]:
    """Deal items into ``count`` windows of near-equal total length; return each item's window.

    Karmarkar-Karp differencing: every item starts as a partial partition of its own. The two
    partitions with the widest gap between their fullest and emptiest windows are merged again
    and again, the fullest window of one with the emptiest of the other, until one is left.
    """
    if not lengths:
        return []
    sums: list[np.ndarray | None] = []
    parents: list[tuple[int, int, np.ndarray]] = []
    for length in lengths:
        own = np.zeros(count, dtype=np.int64)
        own[-1] = length
        sums.append(own)
    heap = [(-length, i) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        merged = sums[a] + sums[b][::-1]
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(merged[0] - merged[-1]), len(sums)))
        sums.append(merged)
        parents.append((a, b, order))
    places: dict[int, np.ndarray] = {len(sums) - 1: np.arange(count)}
    for node in range(len(sums) - 1, len(lengths) - 1, -1):
        a, b, order = parents[node - len(lengths)]
        window = np.empty(count, dtype=np.int64)
        window[order] = places.pop(node)
        places[a], places[b] = window, window[::-1]
    return [int(places[i][-1]) for i in range(len(lengths))]


def fitting_windows(lengths: list[int], capacity: int) -> tuple[list[int], int]:
    """The windows of :func:`balanced_windows` at the smallest count, from the least possible
    upwards, at which none exceeds ``capacity``."""
    count = max(1, math.ceil(sum(lengths) / capacity))
    while True:
        windows = balanced_windows(lengths, count)
        if np.bincount(windows, weights=lengths, minlength=count).max() <= capacity:
            return windows, count
        count += 1


def _cuts(tokens: int, capacity: int, fine: bool) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: full sequences, then the rest, which a few
    documents give in small pieces that even out the windows."""
    full = tokens - tokens % capacity
    for start in range(0, full, capacity):
        yield start, capacity
    step = FILLER_TOKENS if fine else capacity
    for start in range(full, tokens, step):
        yield start, min(step, tokens - start)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity``
    tokens; return one row per piece with its ids (little-endian unsigned 32-bit).

    A document is its text's ids and ``end_id``. Stretches of ``capacity`` tokens fill
    sequences of their own. What is left of each document is gathered in groups of about
    ``SEQUENCES_PER_GROUP`` sequences and dealt out by :func:`fitting_windows`. Each partition
    packs its own documents, so no token is shuffled and memory is bounded by a group and the
    longest text; a partition's last group is what costs padding.

    A null or empty text is a document of the end token alone. Repeated rows are packed as
    often as they occur, a null doc_id stays null, and other columns are ignored. An empty
    table gives no pieces.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        waiting_tokens, documents = 0, 0

        def windows_of(group: list[tuple]) -> list[tuple]:
            nonlocal next_id
            windows, count = fitting_windows([p[2] for p in group], capacity)
            used = [0] * count
            rows = []
            for piece, window in zip(group, windows, strict=True):
                rows.append((*piece, next_id + window, used[window]))
                used[window] += piece[2]
            next_id += count
            return rows

        for batch in batches:
            ids_of = batch.column(0).to_pylist()
            rows: list[tuple] = []
            size = 0
            for doc_id, ids in zip(ids_of, encoder.encode(batch.column(1).to_pylist()),
                                   strict=True):
                ids += end
                tokens = len(ids) // 4
                documents += 1
                for start, length in _cuts(tokens, capacity, documents % FILLER_SHARE == 0):
                    piece = (doc_id, start, length, ids[4 * start:4 * (start + length)], tokens)
                    if length == capacity:
                        rows.append((*piece, next_id, 0))
                        next_id += 1
                    else:
                        waiting.append(piece)
                        waiting_tokens += length
                size += len(ids)
                if waiting_tokens >= (SEQUENCES_PER_GROUP - 0.1) * capacity:
                    rows += windows_of(waiting)
                    waiting, waiting_tokens = [], 0
                if size > 8 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)
        if waiting:
            yield _batch(windows_of(waiting))

    return (docs.select(docs["doc_id"].cast("long"), docs["text"].cast("binary"))
            .mapInArrow(packed, PIECES_SCHEMA))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
