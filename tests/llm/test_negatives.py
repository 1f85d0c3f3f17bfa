"""Hard negatives against a plain search over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from climgrid.llm import negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def plain(rows, anchors, positives=5, wanted=3, low=50, high=95):
    """(anchor, positive, rank, negative, scores) by sorting every row for every anchor."""
    found = []
    for anchor in anchors:
        _, label, vector = next(r for r in rows if r[0] == anchor)
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:wanted]
            found += [(anchor, positive, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(fits)]
    return sorted(found)


def mined(table, **settings):
    rows = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, **settings).collect()
    return sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id, int(r.positive_score), int(r.negative_score)) for r in rows)


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_mined_rows_are_those_of_a_plain_search(spark, spread):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 12))
    values = np.floor(20 * (base[rng.integers(0, 6, 600)] + spread * rng.standard_normal((600, 12)))).astype(int).tolist()
    values[10:40] = [values[10]] * 30
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(values)]
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    expected = plain(rows, range(0, 600, 5))
    assert len(expected) > 500
    assert mined(table, part_rows=150, clusters=8) == expected


def test_odd_rows(spark):
    rows = [(0, 0, [4, 0]), (1, 0, [4, 0]), (2, 1, [3, 0]), (3, 1, [3, 0]), (4, 1, [0, 0]), (5, 1, [0, 0]), (6, 0, [-4, 0]),
            (7, 1, [3, 0, 0]), (10, 2, [1, 1, 1, 1])]
    missing = [(20, None, [4, 0]), (25, 0, None), (30, 0, [None, 1]), (None, 0, [4, 0]), (35, 0, [])]
    table = spark.createDataFrame([(*r, "own") for r in rows + missing + rows[:4] + [(3, 2, [4, 0])]], SCHEMA)
    assert mined(table) == plain(rows, [0, 5, 10]) != []


def test_no_rows(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(1, 0, [1, 2], "")], SCHEMA)) == []
