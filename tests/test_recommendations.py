"""Recommendations per user against plain rankings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from datamill.plans import ratings as plans
from tests.conftest import scale_dir
from tests.helpers import assert_same_rows, duck


def test_recommended_businesses_are_liked_better_than_others(spark):
    base = scale_dir("sf0.01")
    rows = plans.top_businesses_per_user(spark, base).join(plans.business_rating_means(spark, base), "business_id")
    everywhere = plans.business_rating_means(spark, base).agg({"mean_stars": "avg"}).first()[0]
    assert rows.agg({"mean_stars": "avg"}).first()[0] > everywhere


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hit_rates_of_popular_businesses(spark, scale):
    rows = plans.recommendation_hit_rates(spark, scale_dir(scale)).collect()
    assert [r["model"] for r in rows] == ["als", "popular"] and rows[0][1:3] == rows[1][1:3]
    assert_same_rows([rows[1]], duck(scale_dir(scale)).sql(plans.RECOMMENDATION_HITS_OF_POPULAR_SQL).fetchall())
