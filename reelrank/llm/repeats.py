"""Removal of every long byte string that occurs more than once in a corpus.

A suffix array over all positions would be many times the corpus. Here only one suffix in about
150 bytes is sorted: of the stretch that a string of the given length covers, the 64 bytes with
the least hash are its anchor, so equal strings have their anchors at the same place. Strings
next to each other share an anchor and form a run.

1. Runs whose anchor occurs nowhere else have no repeated string and are left out.
2. Runs whose whole stretch occurs twice are repeats, all strings in them included.
3. Where runs agree at the anchor but not as a whole, the suffixes that start at their anchors
   are range-partitioned by their leading bytes (sampled splitters) and sorted in each bucket by
   multikey quicksort. Strings are compared among runs with equal leads. Splitters lie between
   leads, so no string has its equal in another bucket. Runs of a very common lead are compared in
   parts, each for some of the places at which a string can start before its anchor.

All steps are exact but for collisions of 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.slices import bounded
from reelrank.session import ensure_checkpoint_dir, work_dir

LEAD = 64
SEGMENT = 1 << 18
RUNS_PER_PART = 4_000
RUNS_PER_BUCKET = 20_000
POSITION_BITS = np.uint64((1 << 24) - 1)
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

RUNS_SCHEMA = ("doc_id long, text_crc long, first long, last long, anchor long, lead long, "
               "whole long")
STRETCHES_SCHEMA = "doc_id long, text_crc long, first long, last long"


@lru_cache(maxsize=2)
def _powers(multiplier: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2 to the 64, and a random value for
    each byte."""
    size = 2 * SEGMENT + 1
    out = []
    for base in (multiplier, pow(multiplier, -1, 1 << 64)):
        own = np.full(size, base, dtype=np.uint64)
        own[0] = 1
        out.append(np.multiply.accumulate(own))
    values = np.random.default_rng(multiplier).integers(1, 1 << 63, 256, dtype=np.uint64)
    return out[0], out[1], values


def rolling_hashes(data: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position of ``data``."""
    up, down, values = _powers(multiplier)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    found = (sums[length:] - sums[:-length]) * down[:len(data) - length + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found


def anchor_places(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in ``data``, where its anchor starts."""
    leads = rolling_hashes(data, LEAD, MULTIPLIERS[0]) & ~POSITION_BITS
    leads |= np.arange(len(leads), dtype=np.uint64)
    window = length - LEAD + 1
    padded = np.full(-(-len(leads) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(leads)] = leads
    blocks = padded.reshape(-1, window)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    least = np.minimum(after[:count], before[window - 1:window - 1 + count])
    return (least & POSITION_BITS).astype(np.int64)


def _starts(offsets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions offset, offset + 1, ... of each piece, and the piece of each."""
    piece = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(piece)) - before[piece] + offsets[piece], piece


def text_runs(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The runs of all texts: (text, first and last start, anchor, hash of the anchor's lead,
    hash of the whole stretch)."""

    def of(pieces: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int, int, int, int]]:
        data = b"".join(p[2] for p in pieces)
        sizes = np.array([len(p[2]) for p in pieces])
        offsets = np.cumsum(sizes) - sizes
        place, piece = _starts(offsets, sizes - length + 1)
        anchor = anchor_places(np.frombuffer(data, np.uint8), length)[place]
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])])
        last = place[np.r_[new[1:], len(place)] - 1]
        for k, a, b, c in zip(piece[new].tolist(), place[new].tolist(), last.tolist(),
                              anchor[new].tolist(), strict=True):
            shift = pieces[k][1] - int(offsets[k])
            yield (pieces[k][0], a + shift, b + shift, c + shift,
                   xxhash.xxh3_64_intdigest(data[c:c + LEAD]),
                   xxhash.xxh3_64_intdigest(data[a:b + length]))

    pieces, size = [], 0
    for k, text in enumerate(texts):
        for start in range(0, max(0, len(text) - length + 1), SEGMENT - length):
            pieces.append((k, start, text[start:start + SEGMENT - 1]))
            size += len(pieces[-1][2])
            if size >= SEGMENT:
                yield from of(pieces)
                pieces, size = [], 0
    if pieces:
        yield from of(pieces)


def multikey_quicksort(keys: np.ndarray) -> list[np.ndarray]:
    """Sort the rows of ``keys`` and return the row numbers of each group of equal rows, in order.

    Rows are split in three by one key of a pivot row: less, equal and greater. Only equal ones
    go on to the next key.
    """
    groups, stack = [], [(np.arange(len(keys)), 0)]
    while stack:
        rows, at = stack.pop()
        if len(rows) < 2 or at == keys.shape[1]:
            if len(rows):
                groups.append(rows)
            continue
        own = keys[rows, at]
        pivot = own[len(own) // 2]
        stack += [(rows[own > pivot], at), (rows[own == pivot], at + 1), (rows[own < pivot], at)]
    return groups


def _settle(rows: list[dict], length: int) -> Iterator[pa.RecordBatch]:
    """Compare the strings of one bucket's runs, lead by lead, and give the repeated ones."""
    leads = np.frombuffer(b"".join(r["lead"] for r in rows), ">u8").astype(np.uint64)
    parts = np.array([[r["part"]] for r in rows], np.uint64)
    groups = multikey_quicksort(np.hstack([leads.reshape(-1, LEAD // 8), parts]))
    chunk: list[int] = []
    size = 0
    for at, group in enumerate(groups):
        if len(group) > 1:
            chunk += group.tolist()
            size += sum(len(rows[k]["stretch"]) for k in group.tolist())
        if chunk and (size >= SEGMENT or at == len(groups) - 1):
            yield _compare([rows[k] for k in chunk], length)
            chunk, size = [], 0


def _hashes_of(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every string in each text, and the text of each string."""
    hashes: list[list[np.ndarray]] = [[], []]
    at = 0
    while at < len(texts):
        part, size = [], 0
        while at < len(texts) and size < SEGMENT:
            part.append(texts[at])
            size += len(texts[at])
            at += 1
        sizes = np.array([len(t) for t in part])
        place, _ = _starts(np.cumsum(sizes) - sizes, sizes - length + 1)
        data = np.frombuffer(b"".join(part), np.uint8)
        for own, multiplier in zip(hashes, MULTIPLIERS, strict=True):
            own.append(rolling_hashes(data, length, multiplier)[place])
    counts = np.array([len(t) - length + 1 for t in texts])
    return (np.concatenate(hashes[0]), np.concatenate(hashes[1]),
            np.repeat(np.arange(len(texts)), counts))


def _compare(rows: list[dict], length: int) -> pa.RecordBatch:
    a, b, owner = _hashes_of([r["stretch"] for r in rows], length)

    def of_row(name: str) -> np.ndarray:
        return np.array([r[name] for r in rows])[owner]

    counts = np.bincount(owner, minlength=len(rows))
    offset = np.arange(len(a)) - (np.cumsum(counts) - counts)[owner]
    before_anchor = of_row("before") - offset
    own = np.flatnonzero(before_anchor * of_row("parts") // (length - LEAD + 1) == of_row("part"))
    a, b, owner, offset = a[own], b[own], owner[own], offset[own]
    shared = of_row("shared")

    order = np.lexsort((b, a))
    new = np.ones(len(a), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    number = np.cumsum(new) - 1
    known = (np.bincount(number) > 1) | (np.bincount(number, weights=shared[order]) > 0)
    repeated = np.empty(len(a), dtype=bool)
    repeated[order] = known[number]

    start = offset + of_row("first")
    told = np.flatnonzero(repeated & ~shared)
    gap = np.ones(len(told) + 1, bool)
    gap[1:-1] = (owner[told][1:] != owner[told][:-1]) | (start[told][1:] != start[told][:-1] + 1)
    firsts, lasts = told[gap[:-1]], told[gap[1:]]
    found = [[rows[k][name] for k in owner[firsts].tolist()] for name in ("doc_id", "text_crc")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in (*found, start[firsts], start[lasts])],
        ["doc_id", "text_crc", "first", "last"])


def _find_runs(texts: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = list(text_runs([t or b"" for t in batch.column(2).to_pylist()], length))
            if rows:
                text, first, last, anchor, lead, whole = (np.array(c, dtype=np.uint64) for c in
                                                          zip(*rows, strict=True))
                own = batch.select([0, 1]).take(pa.array(text.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(c.view(np.int64)) for c in
                                     (first, last, anchor, lead, whole))],
                    ["doc_id", "text_crc", "first", "last", "anchor", "lead", "whole"])

    return texts.mapInArrow(found, RUNS_SCHEMA)


def _compressed(texts: DataFrame) -> DataFrame:
    """``texts`` with zstandard frames in the place of its binary column ``text``: whole texts
    are what takes room in a shuffle."""

    def squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            frames = pa.array([compressor.compress(t) for t in batch.column(at).to_pylist()],
                              pa.binary())
            yield batch.set_column(at, "text", frames)

    return texts.mapInArrow(squeezed, texts.schema)


def _same_text(a: str, b: str) -> Column:
    return (F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
            & (F.col(f"{a}.text_crc") == F.col(f"{b}.text_crc")))


def repeated_stretches(spark: SparkSession, texts: DataFrame, length: int) -> DataFrame:
    """The first and last start of repeated strings, per text of ``texts`` (doc_id, text_crc,
    text). Stretches can touch."""
    path = work_dir(spark, "text-runs")
    _find_runs(texts, length).write.parquet(path)
    runs = spark.read.schema(RUNS_SCHEMA).parquet(path)
    # Few leads occur twice. From a file, Spark knows their size and can spare the runs a shuffle.
    (runs.groupBy("lead").count().filter("count > 1").select("lead")
     .write.parquet(f"{path}-leads"))
    leads = spark.read.schema("lead long").parquet(f"{path}-leads")
    runs.join(leads, "lead", "left_semi").select(runs.columns).write.parquet(f"{path}-shared")
    runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{path}-shared")

    place = F.struct("doc_id", "text_crc", "first", "last", "anchor")
    kinds = runs.groupBy("lead", "whole").agg(F.count("*").alias("n"), F.min(place).alias("at"))
    kinds.write.parquet(f"{path}-kinds")
    kinds = spark.read.schema(kinds.schema).parquet(f"{path}-kinds")
    whole = (runs.join(kinds.filter("n > 1").select("lead", "whole"), ["lead", "whole"])
             .select("doc_id", "text_crc", "first", "last"))
    parts = F.least(F.ceil(F.col("kinds") / RUNS_PER_PART), F.lit(length - LEAD + 1)).cast("int")
    mixed = (kinds.groupBy("lead").agg(F.count("*").alias("kinds")).filter("kinds > 1")
             .withColumn("parts", parts))
    compared = mixed.agg(F.sum(F.col("kinds") * F.col("parts"))).first()[0] or 0
    wanted = (kinds.join(mixed, "lead").select("at.*", (F.col("n") > 1).alias("shared"), "parts")
              .groupBy("doc_id", "text_crc")
              .agg(F.collect_list(F.struct("first", "last", "anchor", "shared", "parts"))
                   .alias("runs")))
    cut_schema = pa.schema([
        ("doc_id", pa.int64()), ("text_crc", pa.int64()), ("first", pa.int64()),
        ("before", pa.int64()), ("shared", pa.bool_()), ("parts", pa.int32()),
        ("lead", pa.binary()), ("stretch", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expander = zstandard.ZstdDecompressor()
        for batch in bounded(batches, "text"):
            rows = []
            for row in batch.to_pylist():
                text = expander.decompress(row["text"])
                rows += [{"doc_id": row["doc_id"], "text_crc": row["text_crc"],
                          "first": r["first"], "before": r["anchor"] - r["first"],
                          "shared": r["shared"], "parts": r["parts"],
                          "lead": text[r["anchor"]:r["anchor"] + LEAD],
                          "stretch": text[r["first"]:r["last"] + length]} for r in row["runs"]]
            yield pa.RecordBatch.from_pylist(rows, schema=cut_schema)

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield from _settle(rows, length)

    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(compared / RUNS_PER_BUCKET))
    found = (_compressed(texts).alias("t").join(wanted.alias("w"), _same_text("t", "w"))
             .select("t.doc_id", "t.text_crc", "text", "runs")
             .mapInArrow(cut, "doc_id long, text_crc long, first long, before long, "
                              "shared boolean, parts int, lead binary, stretch binary")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .repartitionByRange(buckets, "lead", "part").mapInArrow(settled, STRETCHES_SCHEMA))
    return whole.union(found)


def _without(text: bytes, stretches: list[dict] | None, length: int, words: int, size: int
             ) -> tuple[list[bytes], list[tuple[int, int]]]:
    """The pieces that remain of a text, and the spans between them: those of ``words`` words or
    ``size`` bytes at least."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in stretches or ()):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    spans = [(a, b) for a, b in spans if b - a >= size or len(text[a:b].split()) >= words]
    edges = [0, *(e for span in spans for e in span), len(text)]
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)], spans


def remove_repeats(docs: DataFrame, length: int = 400, words: int = 0,
                   size: int = 0) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) all bytes that lie in a string of
    ``length`` UTF-8 bytes which also starts anywhere else, in the same text or another one.

    Every occurrence goes, the first included; strings are judged on the input. Given ``words`` and
    ``size``, a run of such bytes stays if it has fewer words and fewer bytes. Returns one row
    per input row: ``rest`` (a struct of all its columns but the text), ``n_bytes`` (of the
    text), ``kept`` (the remaining bytes), ``spans`` (start and end of each removed run) and
    ``text``. Removal can cut through a character, so ``kept`` is binary; ``text`` lacks what is
    left of such characters.

    A null text counts as empty, and texts shorter than ``length`` stay as they are. Repeated
    rows count as copies of each other. Null and repeated doc_ids are told apart by their texts.
    An empty table gives no rows.
    """
    if length < 2 * LEAD:
        raise ValueError(f"length must be {2 * LEAD} at least")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(docs["text"].cast("binary"), F.lit(b""))
    keyed = docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                        F.crc32(text).alias("text_crc"), text.alias("text"),
                        F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"))
    stretches = (repeated_stretches(spark, keyed.drop("rest"), length)
                 .groupBy("doc_id", "text_crc")
                 .agg(F.collect_list(F.struct("first", "last")).alias("stretches")))
    joined = (_compressed(keyed).alias("t").join(stretches.alias("s"), _same_text("t", "s"), "left")
              .select("rest", "text", "stretches"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expander = zstandard.ZstdDecompressor()
        for batch in bounded(batches, "text"):
            texts = [expander.decompress(t) for t in batch.column(1).to_pylist()]
            found = [_without(t, s, length, words, size) for t, s in zip(
                texts, batch.column(2).to_pylist(), strict=True)]
            spans = pa.array([[{"start": a, "stop": b} for a, b in s] for _, s in found],
                             pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, texts)), pa.int64()),
                 pa.array([b"".join(k) for k, _ in found], pa.binary()), spans,
                 pa.array(["".join(p.decode("utf-8", "ignore") for p in k) for k, _ in found],
                          pa.string())],
                ["rest", "n_bytes", "kept", "spans", "text"])

    rest = joined.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(removed, f"rest {rest}, n_bytes long, kept binary, "
                                      "spans array<struct<start:long,stop:long>>, text string")
