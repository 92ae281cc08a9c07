"""Alignment of two tokenizers against whole texts encoded and compared byte by byte."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from datamill.llm import token_alignment
from datamill.llm.token_alignment import align_tokenizers, token_links, weigh_links

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# made-up texts with white space, scripts, marks and special tokens that tokenizers treat in their own ways
TEXTS = ["a b", "a b", None, "", " ", "  lead  two   three \n new\nline\t tab ", "naïve café ﬁ ½ 日本語 テキスト 🎉 x", "a ́b é ́x",
         "<|endoftext|> <s> </s> <0x41> a", "x▁y z", "  a   b \x1c c \x85 d　e f", "don't 's it 'll 123,456.78 -- ... !? '", "\x00 nul \x00",
         "क्षेत्र में हिन्दी", "word" * 3000]


def _ends(parts):
    return np.cumsum([len(p) for p in parts]).tolist()


def _plain(texts):
    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    symbols = token_alignment._byte_symbols()
    rows = []
    for text in texts:
        text = text or ""
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text)
        a_bytes = [bytes(symbols[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append((0, 0, "", []))
            continue
        a_at, b_at = {e: i + 1 for i, e in enumerate(_ends(a_bytes))}, {e: i + 1 for i, e in enumerate(_ends(b_bytes))}
        groups, i, j = [], 0, 0
        for end in [e for e in a_at if e in b_at]:
            groups.append(",".join(map(str, a_ids[i: a_at[end]])) + "|" + ",".join(map(str, b_ids[j: b_at[end]])))
            i, j = a_at[end], b_at[end]
        rows.append((len(a_ids), len(b_ids), ";".join(groups), [(a_ids[a_at[e] - 1], b_ids[b_at[e] - 1]) for e in a_at if e in b_at]))
    return rows


def test_equals_whole_texts_encoded_and_compared(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "STRETCHES", 50)  # forgets what it aligned now and then
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices(["a", "the", "é", " ", "\n", ".", "'s", "1", " w"], k=60)) for _ in range(100)]
    documents = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    aligned = align_tokenizers(documents, A_FILE, B_FILE)
    got = {r.doc_id: r for r in weigh_links(aligned).collect()}
    plain = _plain(texts)
    counts = Counter(link for *_, links in plain for link in links)
    best: dict = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    assert len(got) == len(texts)
    assert plain[9][0] == 0  # its pieces give other bytes back
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        assert (got[i].n_a, got[i].n_b, got[i].groups, got[i].n_groups) == (n_a, n_b, groups, len(groups.split(";")) if groups else 0)
        assert (got[i].n_links, got[i].n_best, got[i].count_sum) == (
            len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert weigh_links(align_tokenizers(documents.limit(0), A_FILE, B_FILE)).count() == 0


def test_links_of_every_kind():
    rng = np.random.default_rng(4)
    for _ in range(30):
        total = int(rng.integers(1, 40))
        a, b = (np.diff(np.r_[0, np.sort(rng.choice(np.arange(1, total), rng.integers(0, total), replace=False)), total]) for _ in range(2))
        (a_end, b_end), cuts = (np.cumsum(a), np.cumsum(b)), set(np.cumsum(a)) & set(np.cumsum(b))
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b))]
        overlap = [(i, j) for i, j in pairs if min(a_end[i], b_end[j]) > max(a_end[i] - a[i], b_end[j] - b[j])]
        group = [(i, j) for i, j in pairs if sum(c < a_end[i] for c in cuts) == sum(c < b_end[j] for c in cuts)]
        for kind, want in ("overlap", overlap), ("group", group), ("end", [(i, j) for i, j in pairs if a_end[i] == b_end[j]]):
            assert list(zip(*(x.tolist() for x in token_links(a, b, kind)))) == want
