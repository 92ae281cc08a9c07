"""Comparison helpers for tests: DuckDB views over the tables and order-insensitive row equality."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["survey_responses", "ratings_train", "ratings_test", "basket_lines", "review_docs",
          "feed_posts", "tracked_phrases"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def as_rows(records, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in records), key=repr)


def assert_same_rows(got, want, places: int = 6):
    a, b = as_rows(got, places), as_rows(want, places)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=repr)[:5]}; "
            f"only in SQL: {sorted(sb - sa, key=repr)[:5]}")
