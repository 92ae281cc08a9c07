"""Jobs over the tables at parameters other than their defaults."""

from __future__ import annotations

from datamill.operators import partitions
from datamill.plans import clustering, itemsets
from tests.conftest import scale_dir


def test_support_is_a_parameter(spark):
    base = scale_dir("sf0.001")
    singles = {r["item"]: r["support"] for r in itemsets.frequent_single_items(spark, base, support=2).collect()}
    assert min(singles.values()) >= 2 and len(singles) > itemsets.frequent_single_items(spark, base).count()
    for job in (itemsets.son_frequent_itemsets, itemsets.apriori_itemsets_upto, itemsets.frequent_item_pair_support,
                itemsets.review_word_itemsets, itemsets.hashtag_cooccurrence_itemsets):
        assert job(spark, base, support=10**9).count() == 0  # more than there are baskets


def test_seed_documents_take_number_and_seed(spark):
    base = scale_dir("sf0.001")
    first, other = (clustering.seed_documents(spark, base, k=7, seed=s).collect() for s in (1, 2))
    assert [r["cluster"] for r in first] == list(range(1, 8))
    assert {r["doc_id"] for r in first} != {r["doc_id"] for r in other}


def test_partitions_are_counted_as_spark_lays_rows_out(spark):
    rows = spark.createDataFrame([(c,) for c in ["a", "b", None, "c", "a", "dd", "é"] * 3], "country string")
    got = {r["partition"]: r["rows"] for r in partitions.partition_profile(rows, 3, "country").collect()}
    laid_out = rows.repartition(3, "country").rdd.glom().map(len).collect()
    assert got == {i: n for i, n in enumerate(laid_out) if n}
