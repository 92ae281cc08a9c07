"""Jobs whose exact output is left open, checked by invariants, brute force and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from datamill.functions.text import tokens
from datamill.operators import itemsets as I
from datamill.operators import kmeans as K
from datamill.operators import posts as P
from datamill.plans import clustering, itemsets, posts, ratings, survey, text
from datamill.sources import read_table
from tests.conftest import scale_dir

BASE = scale_dir("sf0.01")


def test_partition_skew_report_lines_sum_to_valid_rows(spark):
    total = survey.valid_response_total(spark, BASE).first()[0]
    lines = {r["line_no"]: r["line"] for r in survey.partition_skew_report(spark, BASE).collect()}
    assert sorted(lines) == [1, 2, 3]
    for line in lines.values():
        label, *counts = line.split(", ")
        assert sum(int(c) for c in counts) == total
    jvm = [int(c) for c in lines[3].split(", ")[1:]]
    assert jvm == [r["rows"] for r in survey.hash_bucket_load(spark, BASE).orderBy("bucket").collect()]


def test_salary_stats_file_round_trip(spark):
    back = survey.salary_stats_csv_file(spark, BASE).orderBy("row_no").collect()
    stats = survey.salary_stats_by_country(spark, BASE).collect()
    assert sorted((tuple(r)[1:] for r in back), key=repr) == sorted(map(tuple, stats), key=repr)
    countries = [r["country"] for r in back if r["country"] is not None]
    assert countries == sorted(countries, key=lambda c: c.encode("utf-8"))


def test_recommender_comparison_matches_evaluations(spark):
    got = {r["model"]: (r["pairs"], r["rmse"]) for r in ratings.recommender_comparison(spark, BASE).collect()}
    im = ratings.item_mean_evaluation(spark, BASE).first()
    cf = ratings.item_cf_evaluation(spark, BASE).first()
    assert got["item_mean"] == (im["pairs"], pytest.approx(im["rmse"]))
    assert got["item_cf"] == (cf["pairs"], pytest.approx(cf["rmse"]))
    assert got["als"][0] == im["pairs"] and 0 <= got["als"][1] <= 4


def test_als_predictions_are_complete(spark):
    pred = ratings.als_rating_predictions(spark, BASE).collect()
    pairs = ratings.test_pair_coverage(spark, BASE).collect()
    assert len(pred) == len(pairs) == len({(r[0], r[1]) for r in pred})
    assert all(r["stars"] is not None and not math.isnan(r["stars"]) and 0 <= r["stars"] <= 5 for r in pred)
    fallback = {(r[0], r[1]): r["stars"] for r in ratings.item_mean_predictions(spark, BASE).collect()}
    cold = [(r[0], r[1]) for r in pairs if not (r["known_user"] and r["known_business"])]
    got = {(r[0], r[1]): r["stars"] for r in pred}
    assert all(got[p] == pytest.approx(fallback[p]) for p in cold)
    factors = ratings.als_factor_fit(spark, BASE)
    assert factors.filter(F.size("factors") != 2).count() == 0


def test_son_candidates_cover_result(spark):
    cands = {tuple(r["items"]) for r in itemsets.son_local_candidates(spark, BASE).collect()}
    found = {tuple(r["items"]) for r in itemsets.son_frequent_itemsets(spark, BASE).collect()}
    assert found <= cands


def test_hashed_counts_keep_every_token(spark):
    from pyspark.ml.feature import HashingTF

    docs = read_table(spark, BASE, "review_docs")
    want = {r[0]: r[1] for r in docs.select("doc_id", F.size(tokens(F.col("text")))).collect()}
    rows = text.hashed_term_counts(spark, BASE).collect()
    got: dict = {}
    for r in rows:
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + r["count"]
        assert 0 <= r["slot"] < (1 << 20) and r["count"] >= 1
    assert {d: int(c) for d, c in got.items()} == {d: n for d, n in want.items() if n > 0}
    one = HashingTF(numFeatures=1 << 20, inputCol="words", outputCol="vec")
    sample = docs.filter(F.length("text") > 0).first()
    vec = one.transform(spark.createDataFrame([(tokens_list(sample["text"]),)], "words array<string>")).first()["vec"]
    mine = {r["slot"]: r["count"] for r in rows if r["doc_id"] == sample["doc_id"]}
    assert mine == {int(i): float(v) for i, v in zip(vec.indices, vec.values)}


def tokens_list(text):
    return [t for t in text.split(" ") if t]


def test_approximate_counts_within_bounds(spark):
    exact = text.corpus_vocabulary(spark, BASE).count()
    est = text.approx_vocabulary_size(spark, BASE).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    valid = P.valid_posts(read_table(spark, BASE, "feed_posts")).filter(F.col("screen_name").isNotNull())
    exact_h = {r[0]: r[1] for r in valid.groupBy(F.window("received_at", "1 hour").start).agg(
        F.countDistinct("screen_name")).collect()}
    est_h = {r[0]: r[1] for r in posts.approx_distinct_posters_per_hour(spark, BASE).collect()}
    assert set(est_h) == set(exact_h)
    assert all(abs(est_h[h] - exact_h[h]) <= 0.05 * exact_h[h] for h in exact_h)


@pytest.mark.parametrize("job", [clustering.hashed_kmeans_report, clustering.bisecting_kmeans_report])
def test_library_cluster_reports(spark, job):
    n = read_table(spark, BASE, "review_docs").count()
    rows = job(spark, BASE).collect()
    assert [r["cluster"] for r in rows] == list(range(1, 9)) or sorted(r["cluster"] for r in rows) == list(range(1, 9))
    assert sum(r["size"] for r in rows) == n
    assert all(r["error"] >= 0 and len(r["terms"]) <= 10 for r in rows)


def test_library_kmeans_errors_sum_to_training_cost(spark):
    from pyspark.ml.clustering import KMeans

    from datamill.operators import mlclustering as M
    from datamill.operators import textfeatures as T

    docs = read_table(spark, BASE, "review_docs").select("doc_id", "text")
    feats = T.hashed_features(docs, 1 << 14, idf=True).persist()
    a = M.fit_and_assign(feats, "kmeans", 8, 20, 42)
    total = K.wssse(a).first()[0]
    model = KMeans(k=8, maxIter=20, seed=42, initMode="random").fit(feats)
    assert total == pytest.approx(model.summary.trainingCost, rel=1e-6)


def test_order_itemsets(spark):
    sets = I.son(I.basket_sets(read_table(spark, BASE, "basket_lines")), 500)
    ranked = I.order_itemsets(sets).collect()
    for size in {r["size"] for r in ranked}:
        group = sorted((r for r in ranked if r["size"] == size), key=lambda r: r["rank"])
        assert [list(r["items"]) for r in group] == sorted(list(r["items"]) for r in group)
