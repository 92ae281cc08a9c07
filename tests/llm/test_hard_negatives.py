"""Hard negatives against a plain ranking of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from datamill.llm import hard_negatives
from datamill.llm.hard_negatives import level_columns, mine_hard_negatives, summaries

ROW = "vec_id long, embedding array<double>, label int, anchor_id string"  # the last name clashes with the result's


def _plain(rows, k=5):
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, v, label, _ in rows]
    out = []
    for anchor, own, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted(((-int(v @ vector), i, label) for i, label, v in rows if i != anchor))
        for positive, p, _ in [r for r in ranked if r[2] == own][:k]:
            close = [(-s, i) for s, i, label in ranked if label != own and 80 * -positive <= 100 * -s <= 100 * -positive][:k]
            out += [(anchor, p, rank, i, -positive, s) for rank, (s, i) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_equals_a_ranking_of_all_pairs(spark, monkeypatch, scale):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 12)) * scale + 2 * rng.standard_normal((300, 1)) * scale
    vectors[40:90] = vectors[3]  # a group of equal vectors, with several labels
    rows = [(i, v.tolist(), int(rng.integers(4)), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, "x"), (1010, [], 1, "x"), (1020, [1.0] * 11 + [None], 1, "x"), (1030, [1.0] * 11 + [float("nan")], 1, "x"),
           (1040, [1.0] * 12, None, "x"), (1050, [float("inf")] * 12, 2, "x"), (1060, [1e300] * 12, 2, "x"), (None, [1.0] * 12, 2, "x"),
           (1070, [1.0] * 5, 2, "x")]
    monkeypatch.setattr(hard_negatives, "ROWS", 70)  # several blocks of rows and of anchors
    monkeypatch.setattr(hard_negatives, "ANCHORS", 11)
    got = mine_hard_negatives(spark.createDataFrame(rows + odd, ROW), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _plain(rows)


def test_empty_tables_have_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROW), F.lit(True)).count() == 0


def test_summaries_bound_products_ever_closer():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-99, 99, (20, 13)), rng.integers(-99, 99, (30, 13))
    x, y, exact, before = summaries(a), summaries(b), a @ b.T, np.inf
    for mean, deviation in level_columns():
        middle, around = x[:, mean] @ y[:, mean].T, x[:, deviation] @ y[:, deviation].T
        assert (np.abs(exact - middle) <= around + 1).all()
        assert around.mean() < before
        before = around.mean()
