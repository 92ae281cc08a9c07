"""Each stage of the corpus pipeline, and all of them, on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

ROW = "doc_id long, text string, lang string, source string, n_chars long, language string, n_lines int, n_removed int"


def _words(n, seed, letters="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def _documents(spark, texts, lang="aa"):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "own", 7, 8) for i, t in enumerate(texts)], ROW)


def _kept(stage, spark, docs, base_dir=""):
    out = stage(spark, docs, base_dir)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert all((r.language, r.n_lines, r.n_removed) == ("own", 7, 8) for r in rows.values())
    return rows


@pytest.fixture
def base_dir(spark, tmp_path):
    spark.createDataFrame([(1, _words(20, 99)), (2, None), (3, "")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_language_stage(spark):
    texts = [_words(60, i) for i in range(20)] + [None, "", "12 34", "жщфъ ыьэю ячшц" * 9]
    assert sorted(_kept(pipeline.known_language, spark, _documents(spark, texts).replace("aa", None, "lang").where("doc_id >= 20"))) == [20, 21, 22, 23]
    docs = _documents(spark, texts[:20]).unionByName(_documents(spark, texts, None).where("doc_id >= 20"))
    assert sorted(_kept(pipeline.known_language, spark, docs)) == list(range(20))


def test_line_stage(spark):
    lines = [_words(4, i) for i in range(8)]
    got = _kept(pipeline.new_lines, spark, _documents(spark, ["\n".join(lines), "\n".join([*lines[2:6], "new"]), "\n".join(lines), None, "", "one", "one"]))
    assert {i: (r.text, r.n_chars) for i, r in got.items()} == {
        0: ("\n".join(lines), len("\n".join(lines))), 1: ("new", 3), 3: (None, 0), 4: ("", 0), 5: ("one", 3), 6: ("one", 3)}


def test_near_duplicate_stage(spark):
    text = _words(100, 1)
    assert sorted(_kept(pipeline.one_of_each_group, spark, _documents(spark, [text, text + " more", _words(100, 2), text, None, "", None]))) == [0, 2, 4, 5, 6]


def test_benchmark_stage(spark, base_dir):
    texts = [_words(30, 1), f"Question: {_words(20, 99)}?", None, ""]
    assert sorted(_kept(pipeline.no_benchmark_items, spark, _documents(spark, texts), base_dir)) == [0, 2, 3]


@pytest.mark.parametrize("rows", [0, 30])
def test_whole_pipeline(spark, base_dir, rows):
    texts = ([_words(80, i) for i in range(25)] + [_words(80, 3), None, "", f"x {_words(20, 99)}", _words(80, 4) + " end"])[:rows]
    _documents(spark, texts).write.parquet(f"{base_dir}/documents.parquet")
    assert {r.doc_id for r in pipeline.run(spark, base_dir).collect()} == set(range(min(rows, 25)))
