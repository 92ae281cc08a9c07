"""Association rules, merged spellings, rising hashtags and the choice of a cluster count on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from datamill.operators.itemsets import association_rules, fpgrowth
from datamill.operators.posts import rising_per_hour
from datamill.operators.survey import merge_spellings
from datamill.plans import clustering, ratings
from tests.conftest import scale_dir


def test_rules_equal_counts_over_baskets(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a"], ["b", "c"], ["a", "b", "c"]]
    frame = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "basket_id string, items array<string>")
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in association_rules(fpgrowth(frame, 2), len(baskets), 0.7).collect()}

    def holding(items):
        return sum(set(items) <= set(b) for b in baskets)

    want = {}
    for whole in ("ab", "ac", "bc", "abc"):
        for c in whole:
            rest = tuple(x for x in whole if x != c)
            share = holding(whole) / holding(rest)
            if share >= 0.7:
                want[rest, c] = (holding(whole), pytest.approx(share), pytest.approx(share * 5 / holding(c)))
    assert got == want


def test_no_rules_without_pairs(spark):
    assert association_rules(spark.createDataFrame([(["a"], 1, 3)], "items array<string>, size int, support bigint"), 5).count() == 0


def test_spellings_merge_by_full_case_folding(spark):
    rows = [("Straße", 2), ("STRASSE\u00a0", 2), ("caf\u00e9", 1), ("CAFE\u0301", 4), ("cafe", 1), ("", 1), (None, 3)]
    got = merge_spellings(spark.createDataFrame(rows, "country string, n bigint"), "country", "n").collect()
    assert {(r.country, r.spellings, r.n) for r in got} == {
        ("STRASSE\u00a0", 2, 4), ("CAFE\u0301", 2, 5), ("cafe", 1, 1), ("", 1, 1), (None, 0, 3)}


def test_rise_over_the_hour_before(spark):
    hour = [dt.datetime(2026, 3, 2, h) for h in range(4)]
    rows = [(hour[0], "#a", 3), (hour[1], "#a", 5), (hour[1], "#b", 2), (hour[3], "#a", 4), (hour[3], "#b", 4)]
    got = rising_per_hour(spark.createDataFrame(rows, "window_start timestamp, hashtag string, count bigint"), 1)
    assert sorted(map(tuple, got.collect())) == [(hour[0], 1, "#a", 3, 3), (hour[1], 1, "#a", 5, 2), (hour[3], 1, "#a", 4, 4)]


def test_sweep_agrees_with_the_single_run(spark):
    base = scale_dir("sf0.001")
    row = clustering.cluster_count_sweep(spark, base, [5]).first()
    clusters = clustering.lloyd_kmeans_tfidf(spark, base).collect()
    assert row.wssse == pytest.approx(sum(c.error for c in clusters))
    assert row.largest == max(c["size"] for c in clusters)


def test_sweep_with_more_clusters_than_documents(spark, tmp_path):
    path = str(tmp_path / "review_docs.parquet")
    spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id bigint, text string").write.parquet(path)
    assert [tuple(r) for r in clustering.cluster_count_sweep(spark, str(tmp_path), [1, 9]).orderBy("k").collect()][1] == (9, 2, 0.0, 1)


def test_parameter_search_marks_the_lowest_error(spark):
    rows = ratings.als_parameter_search(spark, scale_dir("sf0.001"), [1, 2], [0.1, 0.3]).collect()
    assert {(r["rank"], r.regularisation) for r in rows} == {(1, 0.1), (1, 0.3), (2, 0.1), (2, 0.3)}
    assert len({r.pairs for r in rows}) == 1 and rows[0].pairs > 0
    assert [r.rmse for r in rows if r.best] == [min(r.rmse for r in rows)]
