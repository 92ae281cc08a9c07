"""Passages, byte strings and lines that occurred before, against plain loops over small texts."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest

from datamill.llm import lines
from datamill.llm.lines import remove_repeated_lines
from datamill.llm.passages import remove_repeated_passages
from datamill.llm.suffixes import remove_repeated_strings

SCHEMA = "doc_id long, text string, start int, spans string"


def _texts() -> list[tuple]:
    """Made-up texts that share passages, with null, empty, repeated, very long and odd ones."""
    rng = random.Random(5)
    words = ["ab", "cd.", "é", "Zz", "x" * 30, " k", "q\x1c"]
    passage = [rng.choice(words) for _ in range(40)]
    texts = [None, "", " \n ", "one", "same same " * 60, "\n".join(["a", "b", "c", "a", "b", "c", "", "a", "b"])]
    for _ in range(25):
        own = [rng.choice(words) for _ in range(rng.randrange(30))]
        low, high = sorted(rng.sample(range(41), 2))
        texts.append(rng.choice([" ", "\n"]).join([*own, *passage[low:high], *own[::-1]]))
    texts += [texts[8], texts[8], " ".join(passage * 50)]
    return [(i * 3, t, 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(), SCHEMA)


def _covered(keys: list, size: int, known) -> set[int]:
    return {j for i, key in enumerate(keys) if key in known for j in range(i, i + size)}


def test_passages_found_in_earlier_documents_go(documents):
    seen, want = set(), {}
    for doc, text, *_ in _texts():
        words = (text or "").encode().split()
        keys = [tuple(words[i: i + 12]) for i in range(len(words) - 11)]
        gone = _covered(keys, 12, seen)
        seen.update(keys)
        want[doc] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in remove_repeated_passages(documents, 12).collect()}
    assert got == want
    assert sum(x[2] for x in want.values()) > 100


def test_strings_that_started_earlier_go(documents):
    seen, want = set(), {}
    for doc, text, *_ in _texts():
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 39):
            if data[i: i + 40] in seen:
                gone.update(range(i, i + 40))
            seen.add(data[i: i + 40])
        runs = sum(i - 1 not in gone for i in gone)
        want[doc] = (bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), runs)
    got = {r.doc_id: (bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_strings(documents, 40).collect()}
    assert got == want


def test_texts_that_share_less_than_a_passage_stay_whole(spark):
    # made-up texts, chosen because half of the bits of their hashes agree
    words = [f"the eight words that both of these texts share {n} a b c" for n in (179967, 206138, 144936, 348254)]
    strings = [f"These are the forty-four bytes that both texts share {n}" for n in ("0055162", "0149286")]
    passages = remove_repeated_passages(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string"), 12)
    assert {r.doc_id: r.kept_text for r in passages.collect()} == dict(enumerate(words))
    cut = remove_repeated_strings(spark.createDataFrame(list(enumerate(strings)), "doc_id long, text string"), 60)
    assert {r.doc_id: bytes(r.kept_bytes).decode() for r in cut.collect()} == dict(enumerate(strings))


def test_line_windows_that_occurred_before_go(documents):
    seen, want = set(), {}
    for doc, text, *_ in _texts():
        lines, gone = [x for x in (text or "").split("\n") if x], set()
        for i in range(len(lines) - 2):
            if tuple(lines[i: i + 3]) in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(tuple(lines[i: i + 3]))
        want[doc] = ([x for i, x in enumerate(lines) if i not in gone], len(lines), len(gone))
    result = remove_repeated_lines(documents)
    assert result.columns == ["doc_id", "text", "start", "spans", "n_lines", "n_removed"]
    got = {r.doc_id: ([x for x in (r.text or "").split("\n") if x], r.n_lines, r.n_removed) for r in result.collect()}
    assert got == want


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for remove in (remove_repeated_lines, remove_repeated_passages, remove_repeated_strings):
        assert remove(nothing).count() == 0


def test_digest_of_whole_documents_is_that_of_their_bytes(spark):
    row = remove_repeated_strings(spark.createDataFrame([(1, "né")], "doc_id long, text string")).first()
    assert hashlib.sha256(bytes(row.kept_bytes)).digest() == hashlib.sha256("né".encode()).digest()


def test_passage_is_found_in_any_earlier_document(spark):
    # made-up texts: the first document shares less with the last than each of the two between
    shared = [f"w{i}" for i in range(30)]
    texts = [shared[10:19], ["a", *shared[4:18], "b"], ["c", *shared[12:26], "d"], ["e", *shared, "f"]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.kept_text.split() for r in remove_repeated_passages(documents, 10).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: texts[2], 3: ["e", *shared[:4], *shared[26:], "f"]}


def test_cutting_lines_holds_few_texts_as_python_objects():
    texts = ["\n".join(f"line {i} of text {n}" + "." * 80 for i in range(60)) for n in range(3_000)]
    given = pa.array(texts), pa.array([[1] if n % 2 else None for n in range(3_000)], pa.list_(pa.int32()))
    size = sum(map(len, texts))
    tracemalloc.start()
    try:
        cut = lines._cut(3)(*given)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cut.field("n_removed").to_pylist() == [0, 3] * 1_500
    assert cut[1]["text"].as_py() == "\n".join(texts[1].split("\n")[:1] + texts[1].split("\n")[4:])
    assert peak < size / 4
