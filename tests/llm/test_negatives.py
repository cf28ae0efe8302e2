"""Hard negatives against a plain version that scores all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import negatives
from reelrank.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string"


def plain(rows: dict[int, tuple[list[float], int]], anchors) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, (v, label) in rows.items()}
    out = set()
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(whole[a][0], v)), i)
                        for i, (v, _) in whole.items() if i != a and len(v) == len(whole[a][0]))
        alike = [(s, i) for s, i in scores if whole[i][1] == whole[a][1]][:5]
        for minus, positive in alike:
            near = [(s, i) for s, i in scores if whole[i][1] != whole[a][1]
                    and 30 * -minus <= 100 * -s <= 90 * -minus][:10]
            out |= {(a, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [50, 16_384])
def test_negatives_equal_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_PER_PART", 7)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(4, 20))
    rows = {}
    for i in range(400):
        label = int(draw.integers(0, 4)) if i % 3 else 0
        vector = np.round(centres[label] * 0.4 + draw.normal(size=20) * 0.4, 1 if i % 2 else 7)
        rows[i] = (vector.astype(np.float32).astype(float).tolist(), label)
    for i in (20, 21, 300):  # ties and a single short vector
        rows[i] = rows[40]
    rows[60] = ([0.5, 1.0], 1)
    odd = [(900, None, 1, ""), (910, rows[1][0], None, ""), (920, [math.nan] * 20, 1, ""),
           (930, [None] * 20, 1, ""), (940, [math.inf] * 20, 1, ""), (None, rows[1][0], 1, ""),
           (950, [], 1, ""), (960, [1e30] * 20, 1, "")]
    table = spark.createDataFrame([(i, v, label, "clash") for i, (v, label) in rows.items()]
                                  + odd + [(40, *rows[40], "again")], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(rows, range(0, 400, 20))
    assert hard_negatives(table.limit(0), F.col("vec_id") > 0).count() == 0


def test_scan_drops_rows_early_and_keeps_the_best():
    draw = np.random.default_rng(1)
    columns = draw.integers(-200, 200, (64, 1000))
    anchor = columns[:, 3] + draw.integers(-9, 9, 64)
    seen = []

    def wanted(least, most):
        seen.append(len(least))
        return negatives._best(5)(least, most)

    rows, scores = negatives.vertical_scan(anchor, columns, columns.min(axis=1),
                                           columns.max(axis=1), np.arange(1000), wanted)
    exact = anchor @ columns
    assert set(np.argsort(-exact)[:5]) <= set(rows) and (exact[rows] == scores).all()
    assert seen[-1] < 1000
