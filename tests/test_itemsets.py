"""Frequent itemsets: the three methods agree with each other and with brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from datamill.operators import itemsets as I
from datamill.operators.chunk_apriori import chunk_frequent_itemsets
from datamill.sinks import reports

WORKED = [["a", "b", "c"], ["a", "b", "a"], ["a", "c"], ["a", "b", "c"], ["d"]]


def lines_frame(spark, baskets):
    rows = [(f"b{i}", item) for i, b in enumerate(baskets) for item in b]
    return spark.createDataFrame(rows, "basket_id string, item string")


def brute_force(baskets, support):
    sets = [frozenset(b) for b in baskets if b]
    items = sorted(set().union(*sets)) if sets else []
    out = {}
    for k in range(1, len(items) + 1):
        level = False
        for combo in itertools.combinations(items, k):
            n = sum(1 for s in sets if s.issuperset(combo))
            if n >= support:
                out[combo] = n
                level = True
        if not level:
            break
    return out


def as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


@pytest.mark.parametrize("method", ["son", "apriori", "fpgrowth"])
def test_worked_example(spark, method):
    baskets = I.basket_sets(lines_frame(spark, WORKED))
    got = as_dict(I.frequent_itemsets(baskets, 2, method, n_baskets=5))
    assert got == {("a",): 4, ("b",): 3, ("c",): 3, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 2, ("a", "b", "c"): 2}
    assert I.frequent_itemsets(baskets, 6, method, n_baskets=5).count() == 0


def test_report_lines(spark):
    baskets = I.basket_sets(lines_frame(spark, WORKED))
    lines = reports.itemset_report_lines(I.son(baskets, 2, 5)).orderBy("line_no").collect()
    assert [r["line"] for r in lines] == ["(a), (b), (c)", "", "(a,b), (a,c), (b,c)", "", "(a,b,c)", ""]
    assert [r["line_no"] for r in lines] == list(range(1, 7))


def test_basket_sets_ignore_null_and_empty(spark):
    df = spark.createDataFrame([("x", "b"), ("x", "a"), ("x", "a"), ("x", ""), ("y", None), ("z", "B")],
                               "basket_id string, item string")
    got = {r[0]: (list(r[1]), r[2]) for r in I.basket_sets(df).collect()}
    assert got == {"x": (["a", "b"], 2), "z": (["B"], 1)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_methods_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(12)] + ["Hot", "hot"]
    baskets = []
    for _ in range(150):
        size = rnd.randint(1, 7)
        b = [rnd.choice(vocab[:5]) if rnd.random() < 0.5 else rnd.choice(vocab) for _ in range(size)]
        if rnd.random() < 0.3:
            b += ["Hot"]
        baskets.append(b)
    support = rnd.choice([6, 10, 15])
    want = brute_force(baskets, support)
    frame = I.basket_sets(lines_frame(spark, baskets)).persist()
    n = frame.count()
    for method in ("son", "apriori", "fpgrowth"):
        assert as_dict(I.frequent_itemsets(frame, support, method, n_baskets=n)) == want, method
    # Small chunks force SON's first pass to run on many chunks at a low threshold.
    assert as_dict(I.son(frame, support, n, chunk_baskets=20, min_local_support=1)) == want
    # Low chunk thresholds switch to the level-wise method; the result is the same.
    assert as_dict(I.son(frame, 2, n, min_local_support=50)) == brute_force(baskets, 2)
    pairs = {(r[0], r[1]): r[2] for r in I.pair_support(frame, support).collect()}
    singles = sorted(k[0] for k in want if len(k) == 1)
    assert set(pairs) == set(itertools.combinations(singles, 2))
    for (a, b), s in pairs.items():
        assert s == sum(1 for x in baskets if a in x and b in x)


def test_apriori_max_size(spark):
    frame = I.basket_sets(lines_frame(spark, WORKED))
    got = as_dict(I.apriori(frame, 2, max_size=2))
    assert max(len(k) for k in got) == 2 and len(got) == 6


def test_chunk_apriori_local():
    found = set(chunk_frequent_itemsets([["a", "b", "c"], ["a", "b"], ["a", "c"], ["a", "b", "c"]], 2))
    assert found == {("a",), ("b",), ("c",), ("a", "b"), ("a", "c"), ("b", "c"), ("a", "b", "c")}
    assert chunk_frequent_itemsets([], 1) == []


def test_methods_without_broadcasts(spark, monkeypatch):
    """Tables too large to broadcast take the shuffled, hot-key-splitting joins; results are unchanged."""
    monkeypatch.setattr(I, "fits_broadcast", lambda df, limit=0: False)
    rnd = random.Random(5)
    baskets = [[rnd.choice("abcdefg") for _ in range(rnd.randint(1, 5))] + (["hot"] if i % 2 else [])
               for i in range(120)]
    frame = I.basket_sets(lines_frame(spark, baskets)).persist()
    n = frame.count()
    want = brute_force(baskets, 8)
    for method in ("son", "apriori"):
        assert as_dict(I.frequent_itemsets(frame, 8, method, n_baskets=n)) == want, method
    pairs = {(r[0], r[1]): r[2] for r in I.pair_support(frame, 8).collect()}
    assert all(s == sum(1 for x in baskets if a in x and b in x) for (a, b), s in pairs.items())


def test_empty_result_gives_no_report_lines(spark):
    baskets = I.basket_sets(lines_frame(spark, WORKED))
    assert reports.itemset_report_lines(I.son(baskets, 6, 5)).count() == 0
