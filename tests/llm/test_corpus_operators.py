"""Neighbours, benchmark items, token files, groups, licences, languages and packing on small made-up rows."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from datamill.llm import contamination
from datamill.llm.components import connected_components
from datamill.llm.contamination import banded_edits, find_benchmark_items
from datamill.llm.languages import LanguageModels, _folding, _identify, _sequences, fit_language_models, identify_languages
from datamill.llm.licences import scan_licences
from datamill.llm.near_duplicates import near_duplicates
from datamill.llm.neighbors import nearest_neighbors
from datamill.llm.packing import pack_documents
from datamill.llm.token_files import count_document_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCUMENT = "doc_id long, text string, label string, n int"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], DOCUMENT)


def test_benchmark_items_of_any_length_against_a_plain_search(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(40)]
    items = ["".join(c for c in " ".join(rng.choices(words, k=30))[:n]).strip() + "x" * (n % 2) for n in (12, 12, 20, 37, 39, 100, 140) for _ in range(3)]
    texts = []
    for _ in range(80):
        item, around = rng.choice(items), [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(2)]
        texts.append(rng.choice([" ", "", ", ", "."]).join([around[0], rng.choice([item, item.upper(), item[1:]]), around[1]]))
    texts += [f"{i}" for i in items] + [f" {i}!" for i in items]
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(
        _documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}

    def plain(text):
        return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())

    for doc, text in enumerate(texts):
        for i, item in enumerate(items):
            text_, item_ = plain(text), plain(item)
            if len(item_) < 40:
                assert ((doc, i) in got) == (len(item_) >= 12 and f" {item_} " in f" {text_} "), (text, item)
            else:
                whole = banded_edits(np.frombuffer(item_.encode(), np.uint8), np.frombuffer(text_.encode(), np.uint8), int(0.05 * len(item_)))
                assert ((doc, i) in got) == (whole is not None), (text, item)


def test_neighbours_reach_high_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 16))
    vectors[100:160] = vectors[7]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, []), (940, [0.0] * 16), (960, [float("nan")] * 16), (980, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest_neighbors(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 400, 20))
    hits = 0
    for query, found in got.items():
        score = vectors @ vectors[query]
        best = [i for i in sorted(range(400), key=lambda i: (-round(score[i], 9), i)) if i != query][:10]
        hits += len({i for i, _ in found} & set(best))
        assert np.allclose([s for _, s in found], score[[i for i, _ in found]])
    assert hits >= 0.9 * 10 * len(got)
    assert [i for i, _ in got[120]] == [7, *range(100, 109)]
    assert nearest_neighbors(frame.limit(0), F.lit(True)).count() == 0


def test_benchmark_items_are_found_whole_and_edited(spark):
    rng = random.Random(1)
    item = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(25))
    edited = item.replace(item[50:53], "zz").upper()
    far = " ".join(item.split()[::-1])
    texts = [f"Before it: {item}, and after.", f"Other words. {edited}!", far, None, "", item[: len(item) // 2], item]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short one"), (8, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in find_benchmark_items(_documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 5), (1, 5), (6, 5)}
    assert got[0, 5] == got[6, 5] == 0 < got[1, 5] <= 4
    assert find_benchmark_items(_documents(spark, texts).limit(0), benchmark).count() == 0
    assert find_benchmark_items(_documents(spark, texts), benchmark.limit(0)).count() == 0


def test_banded_edits_equal_the_full_table():
    rng = np.random.default_rng(8)
    for _ in range(60):
        item, text = rng.integers(0, 3, rng.integers(5, 20)), rng.integers(0, 3, 24)
        row = np.zeros(len(text) + 1, int)
        for i, char in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (char != other), row[j] + 1, new[-1] + 1))
            row = np.array(new)
        got = banded_edits(item, text, len(item))
        assert got == row.min()


@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_token_counts_of_flat_files(spark, tmp_path, monkeypatch, dtype):
    monkeypatch.setattr("datamill.llm.token_files.BLOCK", 64)  # documents cross many blocks
    rng = np.random.default_rng(2)
    want = []
    for name, closed in (("a", True), ("b", False)):
        sizes = [0, 3, 200, 0, 1, 31, 32, 33, 90]
        tokens = np.concatenate([np.r_[rng.integers(3, 900, n), 2] for n in sizes])
        (tokens if closed else tokens[:-1]).astype(dtype).tofile(tmp_path / name)
        starts = np.cumsum([0, *(n + 1 for n in sizes[:-1])]).tolist()
        want += [(name, start, n) for start, n in zip(starts, sizes)]
    (tmp_path / "empty").touch()
    got = count_document_tokens(spark, str(tmp_path), 2, dtype).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.start, r.n_tokens) for r in got) == want


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "two words", "Two  WORDS", "a b c d e f"]
    for _ in range(8):
        base = [str(rng.randrange(10**6)) for _ in range(60)]
        texts.append(" ".join(base))
        for _ in range(12):  # edited copies, some linked only through others
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i: i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(_documents(spark, texts), 4).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_components_of_chains_and_stars(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 201: 200}


def test_licence_phrases_and_reworded_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software"
    texts = ["The MIT License, not the mit-license", notice, "GNU General Public License", "license mit", None, "", "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in scan_licences(_documents(spark, texts)).collect()}
    assert got == {0: (7, 2, 1, 5, "mit", "mit"), 1: (17, 0, None, None, "", "mit"), 2: (4, 1, 1, 1, "gpl", "gpl"),
                   3: (2, 0, None, None, "", ""), 4: (0, 0, None, None, "", ""), 5: (0, 0, None, None, "", ""),
                   6: (7, 0, None, None, "", "cc-by-nc")}


def test_most_specific_notice_counts(spark):
    opening = "Text licensed under a Creative Commons Attribution"
    texts = {f"{opening} licence": "cc-by", f"{opening}-NonCommercial 4.0": "cc-by-nc", f"{opening}-ShareAlike": "cc-by-sa",
             f"{opening}-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
             "Licensed under CC BY-SA 4.0": "cc-by-sa", "Licensed under CC BY 4.0": "cc-by"}
    got = {r.doc_id: r.labels for r in scan_licences(_documents(spark, list(texts))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_repeated_words_of_a_notice_count_once(spark):
    row = scan_licences(_documents(spark, ["licensed under CC; under CC BY-SA"]), [], [("cc-by-nc", "licensed under cc by nc")]).first()
    assert (row.labels, row.score) == ("", 0.0)


def test_languages_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 5 == 0
    found = identify_languages(documents.where(held_out), documents.where(~held_out)).select("lang", "language.*").toDF(
        "truth", "lang", "nats", "score", "rejected").toPandas()
    assert (found.truth == found.lang).mean() > 0.95
    assert found.rejected.mean() < 0.01 and found.score.between(0, 1).all()
    odd = _documents(spark, [None, "", "123 !", "жщф ъыь эюя чшц жщф"])
    assert [r.language.rejected for r in identify_languages(odd, documents).orderBy("doc_id").collect()] == [True] * 4
    assert {r.language.lang for r in identify_languages(odd, documents.limit(0)).collect()} == {"und"}


def test_a_text_is_judged_alone(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang").limit(300).toPandas()
    documents.loc[0, "text"] = " ".join(documents.text.dropna().head(60)) * 4  # longer than what is handled at once
    model, limits = fit_language_models(spark.createDataFrame(documents))
    judge, texts = _identify(model, limits), documents.text.tolist()
    together = judge(pa.array(texts)).to_pylist()
    assert together == judge(pa.array(texts[::-1])).to_pylist()[::-1]
    assert together[:40] == [judge(pa.array([t])).to_pylist()[0] for t in texts[:40]]


def test_language_models_are_interpolated_kneser_ney():
    texts = {"aa": ["abab abba", "ab a b"], "bb": ["bcbc", "cab cab"]}  # made up
    fold, order = _folding(), 4
    keys = [(lang, key) for lang, some in enumerate(texts.values()) for key in _sequences(some, fold)[0].tolist()]
    counts = Counter(keys)
    lang, key = (np.array(c) for c in zip(*counts))
    model = LanguageModels.from_counts(list(texts), lang, key.astype(np.uint64), np.array(list(counts.values())))
    letters = len({k & 0xFFFF for _, k in keys})

    def probability(lang: int, sequence: tuple, tables: dict) -> float:
        if not sequence:
            return 1 / letters
        table = tables[lang, len(sequence)]
        context = {s: n for s, n in table.items() if s[:-1] == sequence[:-1]}
        lower = probability(lang, sequence[1:], tables)
        if not context:
            return lower
        total = sum(context.values())
        return max(context.get(sequence, 0) - 0.75, 0) / total + 0.75 * len(context) / total * lower

    tables: dict = {}
    for i in range(2):
        table = Counter({tuple(k >> 16 * b & 0xFFFF for b in range(order - 1, -1, -1)): n for (of, k), n in counts.items() if of == i})
        for length in range(order, 0, -1):
            tables[i, length] = table
            table = Counter(s[1:] for s in table)  # different characters before it
    for text in ("abc", "cabba b", "bb  aa", "x"):
        padded = [32] * 3 + [32 if c == " " else ord(c) for c in " ".join(text.split())]
        want = [-np.mean([np.log(probability(i, tuple(padded[n: n + 4]), tables)) for n in range(len(padded) - 3)]) for i in range(2)]
        assert model.entropies(pa.array([text]), fold)[0][0] == pytest.approx(want, rel=1e-4)


def test_copies_of_one_text_leave_the_language_sample_whole(spark):
    texts = [chr(0x4E00 + i) * 6 for i in range(60)]  # made up, each with a letter of its own
    once = spark.createDataFrame([(t, "aa") for t in texts] + [("some other words", "bb")], "text string, lang string")
    copies = spark.range(30_000).select(F.lit(texts[0]).alias("text"), F.lit("aa").alias("lang"))
    want, want_limits = fit_language_models(once, sample=60)
    model, limits = fit_language_models(once.unionByName(copies), sample=60)
    assert model.languages == ["aa", "bb"] and len(model.seen[0]) > 60
    assert all(np.array_equal(a, b) for a, b in zip(model.seen, want.seen))
    assert limits == pytest.approx(want_limits)


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(6)
    words = ["The", "naïve", "ÉTÉ", "don't", "(x)", "3.14", "...", "<|endoftext|>", "日本", "Σας", "a,b", "é", "'s", "*'s", "end."]
    texts = [None, "", *(" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(40)), "word " * 3000]
    texts.append(texts[5])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces: dict = {}
    sequences: dict = {}
    for r in pack_documents(_documents(spark, texts), TOKENIZER, length=256).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [x for _, ids, _ in sorted(pieces[i]) for x in ids] == want
        assert {total for *_, total in pieces[i]} == {len(want)}
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 256 and end & (end - 1) == 0


def test_marks_of_benchmark_items_are_bits():
    marks = contamination._packed(np.array([0, 5, 700, (1 << 24) - 1]))
    gram = np.array([0, 1, 5, 700, 701, (1 << 24) - 1, (1 << 24) + 5, (1 << 63) + 6], np.uint64)
    assert contamination._is_marked(marks, gram).tolist() == [True, False, True, True, False, True, True, False]
    assert marks.nbytes == 1 << 21


def test_aligning_items_holds_few_texts_as_python_objects():
    item = "an item made up for this test, long enough to be found with edits"
    texts = [f"text {n} " + "." * 6_000 + (item if n % 100 == 0 else "") for n in range(3_000)]
    regions = pa.array([[{"item_id": 7, "item": item, "band": 1}]] * len(texts))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), regions], names=["doc_id", "text", "regions"])
    tracemalloc.start()
    try:
        found = [row for part in contamination._align(iter([batch])) for row in part.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{"doc_id": n, "item_id": 7, "edits": 0} for n in range(0, 3_000, 100)]
    assert peak < sum(map(len, texts)) / 4
