"""Token ids of a corpus as files: id blocks cut into bit or byte planes, each plane compressed.

A folder holds one Parquet row per chunk of whole documents. The row's columns are the chunk's
index: its shard and where in there it starts, the ids of its documents, their token counts, and
where each plane ends in the column ``planes``. High planes are nearly constant and so take
almost no room. Parquet is only the container (it works on any storage that Spark reaches); its
own compression is off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tokens import word_encoder

CHUNK_SCHEMA = ("shard int, chunk int, first_id long, plane_bits int, block_ids int, "
                "doc_ids array<long>, doc_tokens array<long>, plane_ends array<long>, "
                "planes binary")
CHUNK_IDS = 1 << 18
BLOCK_IDS = 1 << 16


def split_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose 32-bit ids into 4 byte planes or 32 bit planes, lowest plane first."""
    parts = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return np.ascontiguousarray(parts.T)
    bits = np.unpackbits(parts, axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")


def join_planes(planes: np.ndarray, plane_bits: int, count: int) -> np.ndarray:
    """The ids that :func:`split_planes` cut up."""
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
        planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def compress_ids(ids: np.ndarray, plane_bits: int, block_ids: int) -> tuple[list[int], bytes]:
    """Compress the planes of each block of ``block_ids`` ids; return their ends and the bytes."""
    compressor, ends, parts, size = zstandard.ZstdCompressor(level=1), [], [], 0
    for start in range(0, len(ids), block_ids):
        for plane in split_planes(ids[start:start + block_ids], plane_bits):
            parts.append(compressor.compress(plane.tobytes()))
            size += len(parts[-1])
            ends.append(size)
    return ends, b"".join(parts)


def expand_ids(count: int, plane_bits: int, block_ids: int, ends: list[int],
               planes: bytes) -> np.ndarray:
    """The ``count`` ids that :func:`compress_ids` wrote."""
    expander, per_block = zstandard.ZstdDecompressor(), 32 // plane_bits
    starts, out = [0, *ends[:-1]], [np.zeros(0, "<u4")]
    for block, first in enumerate(range(0, count, block_ids)):
        own = slice(block * per_block, (block + 1) * per_block)
        raw = [np.frombuffer(expander.decompress(planes[a:b]), np.uint8)
               for a, b in zip(starts[own], ends[own], strict=True)]
        out.append(join_planes(np.stack(raw), plane_bits, min(block_ids, count - first)))
    return np.concatenate(out)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                      plane_bits: int = 8, chunk_ids: int = CHUNK_IDS,
                      block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to the new folder ``path``, in
    ascending order of doc_id, each document closed by ``end_id``.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. A null or empty text is the end id
    alone; a null doc_id comes first; repeated ids stay next to each other as separate
    documents; other columns are ignored; an empty table gives a folder without chunks.
    """
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits must be 1 or 8")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        end, number = np.array([end_id], dtype="<u4").tobytes(), 0
        first_id = 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def chunk() -> pa.RecordBatch:
            nonlocal number, first_id, doc_ids, texts, size
            ends, planes = compress_ids(np.frombuffer(b"".join(texts), "<u4"), plane_bits,
                                        block_ids)
            row = {"shard": shard, "chunk": number, "first_id": first_id,
                   "plane_bits": plane_bits, "block_ids": block_ids, "doc_ids": doc_ids,
                   "doc_tokens": [len(t) // 4 for t in texts], "plane_ends": ends,
                   "planes": planes}
            number, first_id, doc_ids, texts, size = number + 1, first_id + size, [], [], 0
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()),
                ("plane_bits", pa.int32()), ("block_ids", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())),
                ("doc_tokens", pa.list_(pa.int64())), ("plane_ends", pa.list_(pa.int64())),
                ("planes", pa.binary())]))

        for batch in batches:
            encoded = encoder.encode(batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= chunk_ids:
                    yield chunk()
        if doc_ids:
            yield chunk()

    (docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(chunks, CHUNK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files: doc_id, ``start`` (ids of all documents
    before it), n_tokens and ``ids`` (little-endian unsigned 32-bit).

    Chunks hold whole documents, so each is read on its own. A chunk knows where it starts
    within its shard, so only one number per shard, the ids before it, is sent to all tasks.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                counts = np.array(row["doc_tokens"], dtype=np.int64)
                raw = expand_ids(int(counts.sum()), row["plane_bits"], row["block_ids"],
                                 row["plane_ends"], row["planes"]).tobytes()
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first_id"] + ends - counts), pa.array(counts),
                     pa.array([raw[4 * (e - n):4 * e] for e, n in
                               zip(ends.tolist(), counts.tolist(), strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy("shard").agg(F.sum(size).alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    return (chunks.join(F.broadcast(shards), "shard")
            .withColumn("first_id", F.col("first_id") + F.col("base")).drop("base")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
