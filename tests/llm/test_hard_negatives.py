"""Hard negatives against a comparison of every anchor with all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import hard_negatives

ROWS = "id bigint, label int, vector array<bigint>, rank int"


def expected(rows, anchors, positives=5, negatives=3, window=(50, 95)):
    rows = [(i, l, v) for i, l, v, *_ in rows if i is not None and l is not None and v is not None and None not in v]
    unique = {}
    for i, l, v in sorted(rows):
        unique.setdefault(i, (l, v))
    out = []
    for a in (i for i in unique if i % anchors == 0):
        label, own = unique[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, l) for i, (l, v) in unique.items())
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != a][:positives]:
            fit = [x for x in scored if x[2] != label and window[0] * -s <= 100 * -x[0] <= window[1] * -s]
            out += [(a, p, r, i, -s, -t) for r, (t, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_a_comparison_with_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 10 * block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    draw = random.Random(3)
    vector = lambda: [round(draw.gauss(0, 40)) for _ in range(6)]
    same = vector()
    rows = [(i, draw.randrange(3), same if i % 3 == 0 else vector(), 1) for i in range(300)]  # a third are copies
    # Odd rows: nulls, short and empty vectors, very large components, repeated ids.
    rows += [(None, 1, same, 1), (400, None, same, 1), (402, 1, None, 1), (404, 1, [1, None], 1), (410, 1, [9, -4], 1), (420, 2, [], 1),
             (425, 2, [1 << 30] * 6, 1), (430, 1, same, 1), (430, 0, same, 1), (430, 0, same, 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows, ROWS), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)
    assert hard_negatives.mine(spark.createDataFrame([], ROWS), F.col("id") % 10 == 0).count() == 0


def test_reading_stops_before_the_end_where_one_row_stands_out():
    vectors = np.zeros((1000, 2), np.int64)
    vectors[:, 0] = np.arange(1000)
    block, met = hard_negatives.Block.of(np.arange(1000), np.zeros(1000), vectors, vectors), []

    def every(rows):
        met.extend(rows.tolist())
        return np.ones(len(rows), bool)

    (ids, scores), = hard_negatives.search(block, np.array([2, 0]), every, 1, np.array([-np.inf]), np.array([np.inf]))
    assert ids.tolist() == [999] and scores.tolist() == [1998] and len(met) == hard_negatives.FIRST_DEPTH


def test_scaling_and_unusable_vectors(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("-inf")],), ([None],), (None,), ([],)], "vector array<float>")
    assert [r.v for r in rows.where(hard_negatives.usable()).select(hard_negatives.scaled().alias("v")).collect()] == [[128, -1], []]
