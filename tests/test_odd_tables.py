"""Every job runs over the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from datamill.plans import clustering, itemsets, posts, ratings, survey, text
from tests.conftest import scale_dir


def _jobs():
    out = []
    for mod in (survey, ratings, itemsets, text, clustering, posts):
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "base_dir")):
                out.append(pytest.param(fn, id=name))
    return out


def _jobs_without_sql():
    """Jobs with a SQL twin already run on the odd tables in test_sql_agreement."""
    out = []
    for p in _jobs():
        fn = p.values[0]
        mod = importlib.import_module(fn.__module__)
        if not hasattr(mod, fn.__name__.upper() + "_SQL"):
            out.append(p)
    return out


@pytest.mark.parametrize("job", _jobs_without_sql())
def test_job_runs_on_odd_tables(spark, job):
    df = job(spark, scale_dir("odd"))
    rows = df.collect()
    assert df.columns and isinstance(rows, list)


TABLES = ["survey_responses", "ratings_train", "ratings_test", "basket_lines", "review_docs", "feed_posts",
          "tracked_phrases"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    """The same tables with their schemas and no rows."""
    base = tmp_path_factory.mktemp("empty-tables")
    for t in TABLES:
        spark.read.parquet(os.path.join(scale_dir("sf0.001"), f"{t}.parquet")).limit(0).coalesce(1) \
            .write.parquet(str(base / f"{t}.parquet"))
    return str(base)


@pytest.mark.parametrize("job", _jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    assert isinstance(job(spark, empty_dir).collect(), list)
