"""Code that runs inside tasks reaches Python workers that cannot import the package by name."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import datamill

REPO = os.path.dirname(os.path.dirname(os.path.abspath(datamill.__file__)))


def test_worker_side_functions_travel_with_tasks(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from datamill.operators import itemsets as I
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2").getOrCreate())
        rows = [(f"b{{i}}", x) for i, b in enumerate(["abc", "aba", "ac", "abc", "d"]) for x in b]
        baskets = I.basket_sets(spark.createDataFrame(rows, "basket_id string, item string"))
        got = sorted(tuple(r["items"]) for r in I.son(baskets, 2, 5).collect())
        print("RESULT", got)
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "RESULT [('a',), ('a', 'b'), ('a', 'b', 'c'), ('a', 'c'), ('b',), ('b', 'c'), ('c',)]" in out.stdout, out.stderr[-2000:]
