"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.session import ensure_checkpoint_dir

SEED = 42
MAX_BITS = 3
ROWS_COMPARED_AT_ONCE = 8
SHINGLES_AT_ONCE = 1 << 15
LANES = np.uint64(0x0001000100010001)
SHIFTS = np.arange(16, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        count = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros((16, 4), dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        # Each 64-bit sum counts four bits at once, 16 places apart.
        part = hashes[start:start + SHINGLES_AT_ONCE]
        sums = ((part >> SHIFTS[:, None]) & LANES).sum(axis=1, dtype=np.uint64)
        ones += sums.astype("<u8").view("<u2").reshape(16, 4)
    set_bits = 2 * ones > count
    return sum(1 << (shift + 16 * lane) for shift, lane in np.argwhere(set_bits).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of each row of ``docs``.

    Words are lower-cased (A to Z) runs without ASCII white space; a text of fewer words than a
    shingle is one shingle, and a text without words, or null, has the fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return (docs.select(docs["doc_id"].cast("long"), docs["text"].cast("binary"))
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that each 64-bit value has to meet others at: (row of the value, anchor).

    Two values that differ in three bits or fewer differ in at most one bit of their lower or
    their upper half. In each half, the anchors are the words of the Hamming code of 31 bits,
    which covers every 31-bit word within one bit, each with either value of the 32nd bit. A
    value goes to all anchors within the covering radius plus one bit, and so meets the nearest
    anchor of every value that is one bit away.
    """
    rows, found = [], []
    places = np.arange(1, 32, dtype=np.uint64)
    one = np.uint64(1)
    every = np.arange(len(values))
    for half in (0, 1):
        word = (values >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        syndrome = np.zeros(len(word), dtype=np.uint64)
        for place in places:
            syndrome ^= ((word >> (place - one)) & one) * place
        off = syndrome > 0
        nearest = np.where(off, word ^ (one << (np.maximum(syndrome, one) - one)), word)
        for anchor in (nearest, nearest ^ np.uint64(1 << 31)):
            rows.append(every)
            found.append(anchor | np.uint64(half << 32))
        for place in places:
            # Code words two bits away flip two places whose numbers xor to the syndrome.
            other = syndrome ^ place
            pick = off & (other > place)
            rows.append(every[pick])
            found.append((word[pick] ^ (one << (place - one)) ^ (one << (other[pick] - one)))
                         | np.uint64(half << 32))
    return np.concatenate(rows), np.concatenate(found)


def linked_to_least(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Link each value to the least one of its component, where two values are neighbours if
    they differ in ``max_bits`` bits or fewer. Each value is compared with those not reached
    yet, so a dense cluster takes one pass."""
    left = np.unique(values)
    while len(left):
        least, left = left[0], left[1:]
        queue = [least]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            reached = left[near].tolist()
            queue += [np.uint64(v) for v in reached]
            left = left[~near]
            yield from ((int(least), v) for v in reached)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all values of ``prints.fingerprint`` differing in ``max_bits``
    bits or fewer (three at most) into the same components: values are compared at each anchor,
    and an anchor gives one link per value at most, not one per pair."""
    if max_bits > MAX_BITS:
        raise ValueError(f"max_bits can be {MAX_BITS} at most")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            rows, found = anchors(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(values[rows].view(np.int64))],
                ["anchor", "value"])

    def compare(anchor: np.ndarray, value: np.ndarray) -> list[tuple[int, int]]:
        links: list[tuple[int, int]] = []
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        for at in np.flatnonzero(sizes > ROWS_COMPARED_AT_ONCE):
            links += linked_to_least(value[starts[at]:starts[at] + sizes[at]], max_bits)
        few = np.repeat(sizes <= ROWS_COMPARED_AT_ONCE, sizes)
        anchor, value = anchor[few], value[few]
        for step in range(1, ROWS_COMPARED_AT_ONCE):
            a, b = value[:-step], value[step:]
            near = (anchor[:-step] == anchor[step:]) & (np.bitwise_count(a ^ b) <= max_bits)
            links += zip(a[near].tolist(), b[near].tolist(), strict=True)
        return links

    def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0
            if whole:
                yield batch_of(compare(anchor[:whole], value[:whole]))
                anchor, value = anchor[whole:], value[whole:]
        if len(anchor):
            yield batch_of(compare(anchor, value))

    return (prints.select("fingerprint").dropna().distinct()
            .mapInArrow(spread, "anchor long, value long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compared, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose fingerprints are linked, directly or
    through others, by differences of ``max_bits`` bits or fewer.

    Returns one row per input row: doc_id, fingerprint (signed long) and ``component_id``, the
    smallest doc_id of its group. Exact copies share a fingerprint and enter the comparison as
    one value. Rows with a null doc_id keep it and are grouped like others; a group of such rows
    alone has a null component_id. Other columns are ignored, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    linked = connected_components(near_links(values, max_bits)).toDF("fingerprint", "component")
    grouped = (values.join(linked, "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
