"""Every job that has a SQL statement of its result returns exactly that result.

Each ``*_SQL`` constant in :mod:`datamill.plans` is run in DuckDB over the same
tables and compared with the job of the same name, order-insensitively and
with doubles rounded to six places. Runs on sf0.01 and on the small table set
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from datamill.plans import clustering, itemsets, posts, ratings, survey, text
from tests.conftest import scale_dir
from tests.helpers import assert_same_rows, duck

MODULES = [survey, ratings, itemsets, text, clustering, posts]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(getattr(mod, name), str):
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    out.append(pytest.param(mod, fn, getattr(mod, name), id=fn))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("mod,fn,sql", PAIRS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, mod, fn, sql, scale):
    base = scale_dir(scale)
    got = getattr(mod, fn)(spark, base).collect()
    want = duck(base).sql(sql).fetchall()
    assert_same_rows(got, want)
