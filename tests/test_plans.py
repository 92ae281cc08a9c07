"""Physical plans of every job: no row-at-a-time Python UDFs, no cartesian or nested-loop joins."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from datamill.config import cut_lineage
from datamill.operators import itemsets, textfeatures
from tests.conftest import scale_dir
from tests.test_odd_tables import _jobs

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", _jobs())
def test_plan_has_no_row_udf_or_pairwise_join(spark, job):
    plan = job(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scans_read_only_needed_columns(spark):
    from datamill.plans import survey

    plan = survey.country_response_counts(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<country:string,salary:string>" in plan
    assert "PushedFilters: [Or(IsNull(salary),Not(In(salary, [0,NA])))]" in plan or "PushedFilters: [Or(" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_few_rules_travel_to_the_baskets(spark):
    baskets = spark.createDataFrame([("x", ["a", "b"]), ("y", ["a", "c"])], "basket_id string, items array<string>")
    rules = cut_lineage(spark.createDataFrame([(["a"], "c", 0.6)], "antecedent array<string>, consequent string, confidence double"))
    found = itemsets.suggest_items(baskets, rules)
    assert "BroadcastHashJoin" in _plan(found) and "SortMergeJoin" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("x", 1, "c", 0.6)]


def test_vectors_are_taken_apart_without_python(spark):
    rows = [(1, Vectors.sparse(9, {2: 3.0, 7: 1.0})), (2, Vectors.dense([0.0, 4.0, 0.0])), (3, Vectors.sparse(9, {})), (4, None)]
    parts = textfeatures.vector_entries(spark.createDataFrame(rows, ["doc_id", "features"]))
    assert "ArrowEvalPython" not in _plan(parts)
    assert sorted(tuple(r) for r in parts.collect()) == [(1, 2, 3.0), (1, 7, 1.0), (2, 1, 4.0)]
