"""The tree of shared openings of conversations, from whole sequences.

Equal conversations first collapse to one weighted sequence. Sequences that no longer one starts
with are the leaves of the tree, and the weights of all sequences add up in their prefixes. Texts
are read once: from then on a prefix is known by its length and a 128-bit hash of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
IDS_PER_PART = 65_536


class ConversationTree(NamedTuple):
    """``nodes``: node (its key), conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves and
    saved_tokens. ``ends``: node, part and conv_ids (ascending), the conversations that end at a
    node, in parts of bounded size."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included: conv_id, node, above (the node
    one turn shorter) and words (of the last text)."""
    content = [F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"),
        F.xxhash64(F.lit("a"), *content).alias("a"), F.xxhash64(F.lit("b"), *content).alias("b"),
        F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("words")).dropna(
            subset=["conv_id"])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    # Each turn is hashed with its place, so that the sum without carry depends on their order.
    a, b = (F.xxhash64(F.lit(c), "depth", "a", "b") for c in ("a", "b"))
    keyed = (placed.withColumn("own_a", a).withColumn("own_b", b)
             .withColumn("a", F.bit_xor("own_a").over(so_far))
             .withColumn("b", F.bit_xor("own_b").over(so_far)))
    above = F.struct((F.col("depth") - 1).alias("depth"),
                     F.col("a").bitwiseXOR(F.col("own_a")).alias("a"),
                     F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b"))
    return (keyed.select("conv_id", F.struct("depth", "a", "b").alias("node"), above.alias("above"),
                         "words")
            .union(ids.select("conv_id", root, F.when(F.lit(False), root), zero)))


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None) -> ConversationTree:
    """Every distinct sequence of first turns in ``turns`` (conv_id, turn, role, text) as the node
    of a tree, from the root without turns on.

    A node's members are the conversations that start with its turns. Its conv_id is their
    smallest, n_convs their number. n_leaves counts the nodes without children in its subtree, the
    node itself included, and saved_tokens adds up over the subtree what storing each node's last
    text once saves: its words for every member but one.

    Turns are ordered by ``turn``, null first, and equal ones by their content. A null role or text
    counts as empty, and rows without conv_id are left out. A repeated row is one more turn.
    ``conv_ids`` (conv_id) adds conversations without turns, which are members of the root alone.
    Empty tables give no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ids = turns.select(turns["conv_id"].cast("long").alias("conv_id"))
    if conv_ids is not None:
        ids = ids.union(conv_ids.select(conv_ids["conv_id"].cast("long")))
    prefixes = _prefixes(turns, ids.dropna().distinct()).checkpoint()

    whole = prefixes.groupBy("conv_id").agg(F.max("node").alias("node")).checkpoint()
    sequences = whole.groupBy("node").agg(F.count("*").alias("weight"),
                                          F.min("conv_id").alias("conv_id"))
    paths = prefixes.join(sequences.select("conv_id", "weight"), "conv_id").checkpoint()
    longer = paths.select(F.col("above").alias("node")).distinct()
    leaves = sequences.join(longer, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = (paths.join(leaves, "conv_id", "left").groupBy("node")
             .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
                  F.count("leaf").alias("n_leaves"), F.max("above").alias("above"),
                  F.max("words").alias("words")).checkpoint())

    # A node belongs to the sequence of its smallest member. These nodes are the lower end of that
    # sequence's path, so sums from the end of each path upwards hold every node once.
    own = nodes.select("conv_id", "node", ((F.col("n_convs") - 1) * F.col("words")).alias("saves"))
    upwards = (Window.partitionBy("conv_id").orderBy(F.desc("node"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    saved = (paths.select("conv_id", "node").join(own, ["conv_id", "node"], "left")
             .withColumn("saved", F.sum(F.coalesce("saves", F.lit(0))).over(upwards))
             .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    children = (nodes.groupBy(F.col("above").alias("node"))
                .agg(F.count("*").alias("n_children")))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(saved, "node").join(children, "node", "left").join(parents, "above", "left")
             .select("node", "conv_id", "node.depth", "parent_conv_id", "n_convs",
                     F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                     "n_leaves", "saved_tokens"))
    part = F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")
    ends = whole.groupBy("node", part).agg(F.sort_array(F.collect_set("conv_id")).alias("conv_ids"))
    return ConversationTree(found, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: the hash of the ids of the conversations that end there, in
    ascending order and joined by commas. The list of a node is hashed part by part and never
    held as a whole."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == last:
                    state.update(b"," + ids.encode())
                else:
                    done.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256(ids.encode())
            yield rows(batch.schema.field("node").type, done)
        if last:
            yield rows(batch.schema.field("node").type, [(last, state.hexdigest())])

    def rows(kind: pa.DataType, done: list[tuple[dict | None, str]]) -> pa.RecordBatch:
        own = [d for d in done if d[0]]
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in own], kind),
                                           pa.array([d[1] for d in own], pa.string())],
                                          ["node", "ends_sha256"])

    return (ends.select("node", "part", F.array_join(F.col("conv_ids").cast("array<string>"), ",")
                        .alias("ids"))
            .repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(hashed, "node struct<depth:long,a:long,b:long>, ends_sha256 string"))
