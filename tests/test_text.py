"""Term features and k-means on hand-made documents."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from datamill.operators import kmeans as K
from datamill.operators import mlclustering as M
from datamill.operators import textfeatures as T

DOCS = [(0, "a a b"), (1, "a a a b"), (2, "c c"), (3, "c c c c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string")


def test_tokens_drop_empty_and_keep_case(spark):
    df = spark.createDataFrame([(1, " Food  food "), (2, "")], "doc_id long, text string")
    rows = [tuple(r) for r in T.document_tokens(df).orderBy("doc_id", "position").collect()]
    assert rows == [(1, 1, "Food"), (1, 2, "food")]


def test_tfidf_worked_example(docs):
    w = {(r[0], r[1]): r[2] for r in T.tfidf(docs).collect()}
    assert w[(0, "a")] == pytest.approx(2 / 3 * math.log(2), abs=1e-9)
    s = {(r[0], r[1]): r[2] for r in T.smoothed_tfidf(docs).collect()}
    assert s[(0, "a")] == pytest.approx(2 * math.log(5 / 3), abs=1e-9)


def test_tf_sums_to_one(docs):
    sums = T.term_frequency(docs).groupBy("doc_id").agg(F.sum("tf").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_lloyd_worked_example(spark, docs):
    seeds = spark.createDataFrame([(1, 0), (2, 2)], "cluster int, doc_id long")
    res = K.kmeans_lloyd(T.count_vectors(docs), docs, k=2, max_iter=20, seeds=seeds)
    cent = {(r[0], r[1]): r[2] for r in res.centroids.collect()}
    assert cent == {(1, "a"): 2.5, (1, "b"): 1.0, (2, "c"): 3.0}
    summary = {r["cluster"]: (r["size"], r["error"]) for r in K.cluster_summary(
        res.assignment, K.top_terms(res.centroids, "cluster", "weight"), 2).collect()}
    assert summary[1] == (2, pytest.approx(0.5)) and summary[2] == (2, pytest.approx(2.0))


def test_empty_document_is_assigned(spark):
    docs = spark.createDataFrame([(0, "x y"), (1, ""), (2, "z")], "doc_id long, text string")
    seeds = spark.createDataFrame([(1, 0), (2, 2)], "cluster int, doc_id long")
    vec = T.count_vectors(docs)
    a = {r[0]: (r[1], r[2]) for r in K.assign_clusters(vec, docs, K.seed_centroids(vec, seeds), 2).collect()}
    assert a[1] == (2, 1.0) and a[0] == (1, 0.0)


def test_seed_documents_order(spark):
    import hashlib

    docs = spark.range(50).select(F.col("id").alias("doc_id"))
    got = [r["doc_id"] for r in K.seed_documents(docs, 5).orderBy("cluster").collect()]
    want = sorted(range(50), key=lambda d: hashlib.md5(f"20181031:{d}".encode()).hexdigest())[:5]
    assert got == want


@pytest.mark.parametrize("algorithm", ["kmeans", "bisecting"])
def test_library_clusters_and_errors(spark, algorithm):
    rows = [(i, " ".join(["apple", "pear"] * 3)) for i in range(20)] + \
           [(100 + i, " ".join(["train", "bus", "tram"] * 2)) for i in range(20)] + [(999, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    feats = T.hashed_features(docs, 1 << 10, idf=True)
    a = M.fit_and_assign(feats, algorithm, k=2, max_iter=20, seed=42).collect()
    assert len(a) == len(rows)
    by_doc = {r["doc_id"]: r["cluster"] for r in a}
    assert len({by_doc[i] for i in range(20)}) == 1 and len({by_doc[100 + i] for i in range(20)}) == 1
    assert by_doc[0] != by_doc[100]
    assert all(r["distance_sq"] >= 0 for r in a)


def test_lloyd_without_broadcast_centroids(spark, docs, monkeypatch):
    """Centroid tables above the broadcast bound are joined by a shuffle; the result is unchanged."""
    seeds = spark.createDataFrame([(1, 0), (2, 2)], "cluster int, doc_id long")
    small = K.kmeans_lloyd(T.count_vectors(docs), docs, k=2, max_iter=20, seeds=seeds)
    monkeypatch.setattr(K, "BROADCAST_ROW_LIMIT", 0)
    big = K.kmeans_lloyd(T.count_vectors(docs), docs, k=2, max_iter=20, seeds=seeds)
    assert sorted(map(tuple, small.assignment.collect())) == sorted(map(tuple, big.assignment.collect()))


def _lloyd_by_hand(texts, seed_ids, rounds=20):
    """Plain-Python Lloyd on word counts: the brute-force statement of the job."""
    from collections import Counter

    vecs = {d: Counter(t for t in text.split(" ") if t) for d, text in texts}
    cents = {j + 1: dict(vecs[d]) for j, d in enumerate(seed_ids)}

    def dist(v, c):
        keys = set(v) | set(c)
        return sum((v.get(t, 0) - c.get(t, 0.0)) ** 2 for t in keys)

    def assign():
        return {d: min(cents, key=lambda j: (round(dist(v, cents[j]), 9), j)) for d, v in vecs.items()}

    prev = None
    for _ in range(rounds):
        cur = assign()
        if cur == prev:
            break
        for j in cents:
            members = [d for d, c in cur.items() if c == j]
            if members:
                total = Counter()
                for d in members:
                    total.update(vecs[d])
                cents[j] = {t: w / len(members) for t, w in total.items() if w}
        prev = cur
    return assign(), cents


def test_emptied_cluster_keeps_its_centroid(spark):
    # Two identical seed documents: in round one every document ties and goes to cluster 1,
    # cluster 2 is empty and keeps its centroid, then wins its documents back.
    texts = [(0, "a b"), (1, "a b"), (2, "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    vec = T.count_vectors(docs)
    seeds = spark.createDataFrame([(1, 0), (2, 1)], "cluster int, doc_id long")
    first = K.assign_clusters(vec, docs, K.seed_centroids(vec, seeds), 2)
    assert {r["cluster"] for r in first.collect()} == {1}
    kept = K.update_centroids(vec, first, K.seed_centroids(vec, seeds)).filter("cluster = 2").collect()
    assert {(r["term"], r["weight"]) for r in kept} == {("a", 1.0), ("b", 1.0)}
    res = K.kmeans_lloyd(vec, docs, k=2, max_iter=20, seeds=seeds)
    want, _ = _lloyd_by_hand(texts, [0, 1])
    assert {r["doc_id"]: r["cluster"] for r in res.assignment.collect()} == want


def test_lloyd_matches_brute_force(spark):
    import random

    rnd = random.Random(9)
    words = ["x", "y", "z", "w", "Q"]
    texts = [(i, " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 8)))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    seeds = spark.createDataFrame([(1, 3), (2, 17), (3, 25)], "cluster int, doc_id long")
    res = K.kmeans_lloyd(T.count_vectors(docs), docs, k=3, max_iter=20, seeds=seeds)
    want, cents = _lloyd_by_hand(texts, [3, 17, 25])
    assert {r["doc_id"]: r["cluster"] for r in res.assignment.collect()} == want
    got_cents = {(r["cluster"], r["term"]): r["weight"] for r in res.centroids.collect()}
    assert got_cents == pytest.approx({(j, t): w for j, c in cents.items() for t, w in c.items()})


def test_tokens_can_keep_empty_pieces(spark):
    from datamill.functions.text import tokens

    df = spark.createDataFrame([(" a  b ",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["a", "b"]
    assert df.select(tokens(F.col("t"), keep_empty=True)).first()[0] == ["", "a", "", "b", ""]


def test_cluster_counts_share_their_rounds(spark):
    """Each count gives what it gives alone, with few more Spark jobs for three counts than for one."""
    texts = [(i, " ".join("abcdefg"[(i * j) % 7] for j in range(1, i % 6 + 1))) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    jobs, results = {}, {}
    for counts in ((2,), (4,), (5,), (2, 4, 5)):
        spark.sparkContext.setJobGroup(f"counts {counts}", "")
        results[counts] = K.kmeans_lloyd_for(T.tfidf(docs), docs, counts)
        jobs[counts] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"counts {counts}"))
    spark.sparkContext.setJobGroup("others", "")
    for k, shared in zip((2, 4, 5), results[2, 4, 5]):
        alone = results[k,][0]
        assert shared.rounds == alone.rounds
        want = {r["doc_id"]: (r["cluster"], pytest.approx(r["distance_sq"])) for r in alone.assignment.collect()}
        assert {r["doc_id"]: (r["cluster"], r["distance_sq"]) for r in shared.assignment.collect()} == want
    assert jobs[2, 4, 5] < 0.6 * (jobs[2,] + jobs[4,] + jobs[5,])
