"""Account sessions, stored cluster models and basket suggestions on small rows and against their batch form."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from datamill.operators import itemsets as I
from datamill.operators import posts as P
from datamill.operators.clustermodel import load_model, place_documents
from datamill.plans import clustering
from datamill.plans import posts as plans
from datamill.sources import read_table
from datamill.streaming import jobs
from tests.conftest import scale_dir
from tests.helpers import assert_same_rows, duck

T0 = dt.datetime(2026, 3, 2, 10, 29, 59)


def test_sessions_end_at_a_long_pause(spark):
    minutes = {"a": [0, 30, 60, 91, 91.5], "b": [5], "A": [0, 31]}
    rows = [(T0 + dt.timedelta(minutes=m), name) for name, made in minutes.items() for m in made] + [(None, "a"), (T0, None)]
    got = P.account_sessions(spark.createDataFrame(rows, "created_at timestamp, screen_name string").repartition(3)).collect()
    found = sorted((r.screen_name, (r.session_start - T0).total_seconds() / 60, (r.session_end - T0).total_seconds() / 60, r.posts) for r in got)
    assert found == [("A", 0, 0, 1), ("A", 31, 31, 1), ("a", 0, 60, 3), ("a", 91, 91.5, 2), ("b", 5, 5, 1)]


def test_sessions_are_the_same_in_any_order_and_across_a_restart(spark, tmp_path):
    feed = read_table(spark, scale_dir("sf0.01"), "feed_posts")
    parts = [feed.where(F.pmod(F.hash("payload", "received_at"), F.lit(4)) == i) for i in range(4)]  # posts and re-deliveries in any order
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint"))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(inbox)
        stream = jobs.read_feed_stream(spark, inbox)
        jobs.write_partials(stream, jobs.account_posts, out, checkpoint, {"availableNow": True}, P.account_posts, merge_every=2).awaitTermination()
    want = duck(scale_dir("sf0.01")).sql(plans.POSTER_SESSIONS_SQL).fetchall()
    assert_same_rows(jobs.account_sessions(spark, out).collect(), want)


def test_posts_with_a_reviews_text_get_its_cluster(spark, tmp_path):
    base, path = scale_dir("sf0.001"), str(tmp_path / "model")
    clustering.store_review_clusters(spark, base, path)
    reviews = read_table(spark, base, "review_docs")
    own = clustering.lloyd_document_clusters(spark, base).withColumnRenamed("doc_id", "post_id")
    model = load_model(spark, path, clustering.LLOYD_K)
    placed = place_documents(reviews.select(F.col("doc_id").alias("post_id"), "text"), model)
    assert_same_rows(placed.select("post_id", "cluster", "distance_sq").collect(), own.select("post_id", "cluster", "distance_sq").collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "nowordlikethis"), (3, "nowordlikethis")], "post_id long, text string")
    assert [r.post_id for r in place_documents(odd, model).orderBy("post_id").collect()] == [1, 2, 3, 3]


def test_streamed_posts_are_placed_once(spark):
    base = scale_dir("sf0.001")
    placed = plans.post_review_clusters(spark, base)
    assert_same_rows(placed.select("post_id", "received_at").collect(),
                     plans.post_ingest_batch(spark, base).select("post_id", "received_at").collect())
    assert placed.where("cluster not between 1 and 5 or distance_sq is null").count() == 0
    assert os.path.basename(placed.inputFiles()[0]).endswith(".parquet")


def test_suggestions_of_a_few_rules(spark):
    rules = spark.createDataFrame([(["a"], "b", 0.5), (["a", "c"], "b", 0.9), (["c"], "d", 0.9), (["b"], "a", 0.7)],
                                  "antecedent array<string>, consequent string, confidence double")
    baskets = spark.createDataFrame([("1", ["a"]), ("2", ["a", "c"]), ("3", ["a", "b"]), ("4", ["x"])], "basket_id string, items array<string>")
    assert sorted(map(tuple, I.suggest_items(baskets, rules).collect())) == [("1", 1, "b", 0.5), ("2", 1, "b", 0.9), ("2", 2, "d", 0.9)]
    assert I.suggest_items(baskets, rules, 1).count() == 2
