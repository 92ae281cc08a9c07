"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from datamill.plans import clustering, itemsets, ratings, survey, text
from tests.conftest import scale_dir
from tests.helpers import assert_same_rows

JOBS = [survey.salary_stats_by_country, survey.country_count_report_lines, ratings.rating_id_dictionary,
        ratings.item_neighbors, itemsets.son_frequent_itemsets, itemsets.frequent_item_pair_support,
        text.tfidf_weights, clustering.lloyd_document_clusters]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_partition_count(spark, job):
    base = scale_dir("sf0.001")
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(job(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert_same_rows(results[0], results[1])
