"""Nearest vectors by inner product: cross-polytope hashing finds candidates, exact scores rank
them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

TABLES = 8
PROBES = 16
AXES_PROBED_OF = 128
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row (a power of two long)."""
    size, step = rows.shape[1], 1
    out = rows.copy()
    while step < size:
        pairs = out.reshape(len(rows), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                       axis=2).reshape(len(rows), size)
        step *= 2
    return out / math.sqrt(size)


def axis_scores(rows: np.ndarray, table: int) -> np.ndarray:
    """How near each row is to every signed axis after the pseudo-rotation of ``table``: three
    rounds of random signs and a Hadamard transform."""
    width = 1 << max(1, (rows.shape[1] - 1).bit_length())
    turned = np.zeros((len(rows), width))
    turned[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for own in signs:
        turned = hadamard(turned * own)
    return np.concatenate([turned, -turned], axis=1)


def _rows_of(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, matrix) of the vectors of each length."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        flat = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        yield at, flat.astype(np.float64).reshape(len(at), size)


def _buckets(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each row at the ``probes`` signed axes nearest to it in every table."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in _rows_of(batch.column(1)):
                own = batch.take(pa.array(at))
                for table in range(tables):
                    scores = axis_scores(matrix, table)
                    count = min(probes, scores.shape[1])
                    best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
                    rows = own.take(pa.array(np.repeat(np.arange(len(at)), count)))
                    bucket = (best.ravel() * tables + table).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(bucket * 65536 + matrix.shape[1])],
                        ["id", "vector", "bucket"])

    return rows.mapInArrow(hashed, "id long, vector array<double>, bucket long")


def taking_part(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all 0."""
    finite = F.forall(vector, lambda v: F.coalesce(
        v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, tables: int = TABLES,
            probes: int = PROBES) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that satisfies ``queries``, the ``k`` rows
    other than itself with the largest inner product among the candidates found, as query_id,
    rank (from 1), vec_id and score; equal scores go by vec_id.

    Hashing takes directions into account, so vectors should be of about unit length. A row is
    kept at its nearest signed axis in each of ``tables`` rotations; a query probes its
    ``probes`` nearest axes. Only rows that share an axis with the query are scored, in double
    precision. More tables or probes find more of the true neighbours. Vectors of another length
    than the query's are no candidates.

    Of equal vectors only the ``k`` + 1 smallest ids can be among anyone's nearest, so the others
    are left out before the search, and equal queries are searched once. Large buckets are
    compared in blocks of bounded size.

    Null, zero, empty or non-finite vectors and null ids take no part. Repeated rows count as one;
    an empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"),
                           F.col("embedding").cast("array<double>").alias("vector"),
                           queries.alias("asks"))
            .filter(F.col("id").isNotNull() & taking_part(F.col("vector"))))
    same = Window.partitionBy("vector").orderBy("id")
    data = (rows.select("id", "vector").distinct()
            .withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
            .select("id", "vector"))
    asked = rows.filter("asks").select("id", "vector").distinct()
    groups = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    members = (asked.join(groups.withColumnRenamed("id", "group"), "vector")
               .select("id", "group").checkpoint())

    per_bucket = AXES_PROBED_OF * ROWS_PER_BLOCK
    blocks = math.ceil(max(1, rows.count()) / per_bucket)
    parts = math.ceil(max(1, members.count()) * probes / (AXES_PROBED_OF * QUERIES_PER_BLOCK))
    held = (_buckets(data, tables, 1)
            .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    probing = (_buckets(groups, tables, probes)
               .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.lit(blocks - 1).cast("long")))))

    def best(asking: pa.Table, there: pa.Table) -> pa.Table:
        ids, found = asking["id"].to_numpy(), there["id"].to_numpy()
        out: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ids) and len(found):
            order = np.argsort(found)
            found = found[order]
            left = asking["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            right = there["vector"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
            scores = np.einsum("ij,kj->ik", left, right[order], optimize=True)
            top = min(k + 1, len(found))
            least = -np.partition(-scores, top - 1, axis=1)[:, top - 1:top]
            query, row = np.nonzero(scores >= least)
            out = [ids[query], found[row], scores[query, row]]
        return pa.table(out, names=["group", "vec_id", "score"])

    keys = ["bucket", "block", "part"]
    candidates = (probing.groupBy(*keys).cogroup(held.groupBy(*keys))
                  .applyInArrow(best, "group long, vec_id long, score double")
                  .repartition("group").groupBy("group", "vec_id").agg(F.max("score").alias("score")))
    order = [F.col("score").desc(), F.col("vec_id")]
    short = (candidates.withColumn("rank", F.row_number().over(
        Window.partitionBy("group").orderBy(*order))).filter(F.col("rank") <= k + 1))
    return (members.withColumnRenamed("id", "query_id").join(short.drop("rank"), "group")
            .filter("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(
                Window.partitionBy("query_id").orderBy(*order)))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
