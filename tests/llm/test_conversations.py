"""The tree of shared openings against a plain version, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

from reelrank.llm.conversations import conversation_tree, end_digests

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {n: [c for c, t in conversations.items() if tuple(t[:len(n)]) == n] for n in nodes}
    out = {}
    for node in nodes:
        below = [n for n in nodes if n[:len(node)] == node]
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out[(min(members[node]), len(node))] = (
            min(members[node[:-1]]) if node else None, len(members[node]),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in nodes if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None)
    return out


def found_tree(spark, turns, ids=None) -> dict:
    tree = conversation_tree(turns, ids)
    rows = tree.nodes.join(end_digests(tree.ends), "node", "left").collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                                    r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def test_tree_equals_a_plain_version(spark):
    draw = random.Random(5)
    conversations = {c: [(draw.choice(["user", "assistant"]), draw.choice(["hi  there", "go", ""]))
                         for _ in range(draw.choice([0, 1, 2, 3, 5]))] for c in range(-3, 120)}
    conversations[70_000] = conversations[140_000] = conversations[8]
    conversations[500] = [("user", f"turn {i}") for i in range(40)]
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = found_tree(spark, spark.createDataFrame(rows, SCHEMA).repartition(7), ids)
    assert found == plain_tree(conversations)


def test_nulls_come_first_and_count_as_empty(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", "b", ""), (1, None, None, None, ""), (2, 5, "", "", None),
        (2, 7, "user", "b", ""), (None, 1, "user", "x", "")], SCHEMA)
    assert found_tree(spark, turns) == plain_tree({c: [("", ""), ("user", "b")] for c in (1, 2)})
    empty = conversation_tree(turns.limit(0))
    assert empty.nodes.count() == 0 and end_digests(empty.ends).count() == 0
