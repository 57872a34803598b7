"""Hard negatives against scoring every row for every anchor."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysight.llm import hard_negatives as module
from paysight.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, rank int, is_anchor string, tree int"


def slow(rows, anchor, positives=5, negatives=10):
    rows = {r[0]: r for r in rows if None not in r[:3] and None not in r[1] and np.isfinite(r[1]).all()}
    points = {i: [int(np.floor(256 * float(np.float32(x)))) for x in r[1]] for i, r in rows.items()}
    found = []
    for a in filter(anchor, rows):
        score = {i: sum(x * y for x, y in zip(points[a], p)) for i, p in points.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][2] == rows[a][2] and i != a][:positives]:
            near = [i for i in order if rows[i][2] != rows[a][2] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("anchors_in_a_tree", [1024, 7])
def test_negatives_match_brute_force(spark, monkeypatch, anchors_in_a_tree):
    monkeypatch.setattr(module, "TREE_ANCHORS", anchors_in_a_tree)
    monkeypatch.setattr(module, "TREES_AT_ONCE", 2)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + pick.normal(size=6) / 2).round(1).tolist(), int(pick.integers(3))) for i in range(300)]
    rows += [(300, None, 1), (310, [1.0] * 6, None), (320, [float("nan")] * 6, 1), (330, [None] * 6, 1), (None, [1.0] * 6, 1)]
    rows += [(340, [9.0, 9.0], 2), (350, [], 0), (360, [float("inf")] * 6, 0)]
    table = spark.createDataFrame([(*r, "a", "b", 1, "c", 2) for r in [*rows, rows[0], rows[11]]], SCHEMA).repartition(3)
    found = hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
    expected = slow(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "a", "b", 1, "c", 2)], SCHEMA)
    assert hard_negatives(spark, table, F.lit(False)).count() == 0
    assert hard_negatives(spark, table.limit(0), F.lit(True)).count() == 0
