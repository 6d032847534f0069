"""Hard negatives against a plain search; all vectors here are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from simtide.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def plain_negatives(rows, is_anchor, positives=5, negatives=5):
    whole = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(x * 256) for x in vector])
        whole[vec_id] = min(whole.get(vec_id, row), row)
    found = []
    for anchor in filter(is_anchor, whole):
        label, vector = whole[anchor]
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, l) for i, (l, v) in whole.items() if i != anchor and len(v) == len(vector))
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:negatives]
            found += [(anchor, positive, rank + 1, i, -top, -score) for rank, (score, i, _) in enumerate(window)]
    return sorted(found)


def mined(spark, rows, is_anchor):
    return sorted(tuple(r[c] for c in COLUMNS) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), is_anchor).collect())


@pytest.mark.parametrize("block", [4096, 7])
def test_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(H, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(H, "ROW_BLOCK", block)
    monkeypatch.setattr(H, "TILE", 20 * block)
    rng = random.Random(block)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(3)]
    rows = [(i, [x + rng.choice([0, 0.125, -0.125]) for x in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2]), "x") for i in range(300)]
    rows += [(1000 + i, centres[0], i % 2, "copies") for i in range(60)]
    rows += [(2000, None, 1, "x"), (2010, [None, 1.0, 1.0, 1.0], 1, "x"), (2020, [math.nan, 1.0, 1.0, 1.0], 0, "x"), (2030, [math.inf] * 4, 0, "x"),
             (2040, centres[1], None, "x"), (None, centres[1], 0, "x"), (2050, [], 0, "x"), (2051, [], 1, "x"), (2060, [1.0, 2.0], 0, "x"), (2061, [1.0, 2.0], 0, "x"),
             (2062, [1.0, 2.0], 1, "x"), (2070, [0.0] * 4, 1, "x"), (10, [1.0, 1.0, 1.0, 1.0], 0, "again"), rows[20]]
    assert mined(spark, rows, F.col("vec_id") % 10 == 0) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_nothing_to_mine(spark):
    assert mined(spark, [], F.lit(True)) == []
    assert mined(spark, [(1, [1.0], 0, "x"), (2, [1.0], 1, "x")], F.lit(True)) == []
    assert mined(spark, [(1, [1.0], 0, "x"), (2, [1.0], 0, "x"), (3, [1.0], 1, "x")], F.col("vec_id") > 5) == []


def test_blocks_are_not_broadcast(spark):
    rows = [(i, [float(i % 7), 1.0], i % 2, "x") for i in range(40)]
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
