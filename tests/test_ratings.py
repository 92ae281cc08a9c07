"""Recommenders on a hand-made rating matrix, cold starts, leakage and ALS invariants."""

from __future__ import annotations

import random

import pytest
from datamill.operators import ratings as R
from datamill.operators.ids import dense_ids
from datamill.operators.skew import split_hot_join

# Invented rating matrix for the tests (users u1-u5, businesses A-E).
TRAIN = [
    ("u1", "A", 5.0), ("u1", "B", 4.0), ("u1", "C", 5.0), ("u1", "E", 1.0),
    ("u2", "A", 3.0), ("u2", "B", 2.0),
    ("u3", "A", 1.0), ("u3", "C", 2.0),
    ("u4", "B", 3.0), ("u4", "C", 5.0), ("u4", "D", 4.0),
    ("u5", "E", 5.0),
]
PAIRS = [("u4", "A", 4.0), ("u5", "A", 1.0), ("u9", "A", 2.0), ("u4", "Z", 3.0), ("u9", "Z", 5.0)]
SCHEMA = "user_id string, business_id string, stars double"
PAIR_SCHEMA = "user_id string, business_id string, truth double"


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(PAIRS, PAIR_SCHEMA)


def test_loading_drops_headers_and_quarantines(spark):
    train = spark.createDataFrame([("user_id", "business_id", None), ("u", "b", 4.0), ("u", "b", 2.0), ("v", "b", None)], SCHEMA)
    test = spark.createDataFrame([("user_id", "business_id", None), ("u", "b", 5.0)], SCHEMA)
    valid, bad = R.load_rating_files(train, test)
    assert valid.count() == 3
    assert {r[0]: r[1] for r in R.quarantine_counts(bad).collect()} == {"train": 1}
    clean = {(r[0], r[1]): (r["stars"], r["lines"]) for r in R.clean_ratings(valid).collect()}
    assert clean[("train", "u")] == (3.0, 2) and clean[("test", "u")] == (5.0, 1)


def test_dense_ids_match_sorted_order(spark):
    rnd = random.Random(3)
    keys = ["".join(rnd.choice("aAbB09_") for _ in range(rnd.randint(1, 6))) for _ in range(3000)]
    df = spark.createDataFrame([("k" if i % 2 else "j", k) for i, k in enumerate(keys)], "kind string, key string")
    got = {(r["kind"], r["key"]): r["id"] for r in dense_ids(df.repartition(7), "key", group="kind").collect()}
    for kind in ("j", "k"):
        want = sorted({k for i, k in enumerate(keys) if ("k" if i % 2 else "j") == kind})
        assert [got[(kind, k)] for k in want] == list(range(1, len(want) + 1))


def test_split_hot_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"c{i}", i) for i in range(50)] + [(None, 1)], "k string, v long")
    other = spark.createDataFrame([("hot", "H"), ("c1", "x"), ("c2", "y")], "k string, w string")
    for how in ("inner", "left"):
        a = sorted(map(tuple, split_hot_join(big, other, "k", how, rows_per_task=125).select("k", "v", "w").collect()), key=repr)
        b = sorted(map(tuple, big.join(other, "k", how).select("k", "v", "w").collect()), key=repr)
        assert a == b
