"""Align the tokens of two tokenizers (token-byte incidence matrices).

Both tokenizers cut a text's bytes into tokens. With a row per token and a column per byte, the product of
the one's incidence matrix and the transposed other holds the tokens that overlap; the same product over
groups (stretches between bytes where tokens of both end) holds the tokens that share a group.

Neither tokenizer joins characters across a single space between two words. So texts are cut there, and a
stretch between such spaces is encoded and aligned once for all the places where a task meets it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datamill.llm.rolling import portions
from datamill.llm.storage import written

STRETCHES = 150_000  # aligned stretches a task keeps; more only costs aligning them again
PORTION = 1 << 18  # bytes of text aligned at once; bounds a task's memory
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class Incidence:
    """A sparse 0/1 matrix in compressed rows: row i has ones in columns ``columns[start[i]: start[i + 1]]``."""

    def __init__(self, start: np.ndarray, columns: np.ndarray):
        self.start, self.columns = start, columns

    @classmethod
    def of(cls, row: np.ndarray, column: np.ndarray, rows: int) -> Incidence:
        order = np.argsort(row, kind="stable")
        return cls(np.r_[0, np.cumsum(np.bincount(row, minlength=rows))], column[order])

    def transposed(self, columns: int) -> Incidence:
        return Incidence.of(self.columns, np.repeat(np.arange(len(self.start) - 1), np.diff(self.start)), columns)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of all non-zero cells of the product, in order.

        Row by row (Gustavson): row i is the sum of the other matrix's rows that row i's columns name.
        """
        row = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        many = np.diff(other.start)[self.columns]
        row, first = np.repeat(row, many), np.repeat(other.start[self.columns] - (np.cumsum(many) - many), many)
        column = other.columns[first + np.arange(len(first))]
        width = int(column.max(initial=0)) + 1
        cells, value = np.unique(row * width + column, return_counts=True)
        return cells // width, cells % width, value


def token_links(a_sizes: np.ndarray, b_sizes: np.ndarray, kind: str = "end") -> tuple[np.ndarray, np.ndarray]:
    """Linked tokens of two tokenizations of the same bytes, given their tokens' sizes.

    ``kind`` is ``overlap`` (tokens with a byte in common), ``group`` (tokens between the same two nearest bytes
    where tokens of both end) or ``end`` (overlapping tokens that end together).
    """
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    if kind == "group":
        cuts = np.intersect1d(a_end, b_end)
        a, b = (Incidence(np.arange(len(end) + 1), np.searchsorted(cuts, end)) for end in (a_end, b_end))
        return a.times(b.transposed(len(cuts)))[:2]
    a, b = (Incidence(np.r_[0, end], np.arange(end[-1] if len(end) else 0)) for end in (a_end, b_end))
    i, j, _ = a.times(b.transposed(len(b.columns)))
    if kind == "end":
        together = a_end[i] == b_end[j]
        return i[together], j[together]
    return i, j


def _byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones as they are, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Aligner:
    """Aligned stretches of text: for each its tokens' number, groups as text and linked ids."""

    def __init__(self, byte_level: str, pieces: bytes, kind: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        symbols = _byte_symbols()
        a_tokens = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(map(symbols.get, t)) if all(c in symbols for c in t) else t.encode() for t in a_tokens]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        self.most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]
        self.kind = kind
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both, groups, and whether both give the text's bytes back
        self.start, self.linked = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def encode(self, stretches: list[str], at_once: int) -> tuple[list[int], list[int], list[int]]:
        """Ids of both for all stretches together, and the bytes of each; 0 and no ids where the bytes don't come back."""
        parts = [stretches[i: i + at_once] for i in range(0, len(stretches), at_once)]
        lines = list(map(" ".join, parts))
        a_lines = self.a.encode_batch_fast([" " + line for line in lines], add_special_tokens=False)
        a_ids, b_ids, sizes = [], [], []
        for part, line, a, b in zip(parts, lines, a_lines, self.b.encode(lines, num_threads=1)):  # B puts the space itself
            a, n = a.ids, [len(s.encode()) + 1 for s in part]
            if b"".join(map(self.a_bytes.__getitem__, a)) == (" " + line).encode() == b"".join(map(self.b_bytes.__getitem__, b)):
                pass
            elif len(part) > 1:
                a, b, n = self.encode(part, 1)
            else:
                a, b, n = [], [], [0]
            a_ids += a
            b_ids += b
            sizes += n
        return a_ids, b_ids, sizes

    def add(self, stretches: list[str], at_once: int) -> None:
        """Align stretches that aren't known yet, ``at_once`` of them encoded as one line; each stands after a space."""
        a, b, lengths = (np.array(x, np.int64) for x in self.encode(stretches, at_once))
        a_sizes, b_sizes, ends = self.a_size[a], self.b_size[b], np.cumsum(lengths)
        a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_of, b_of, group_of = (np.searchsorted(ends, x) for x in (a_end, b_end, cuts))  # the stretch of each
        sizes = np.stack([*(np.bincount(x, minlength=len(stretches)) for x in (a_of, b_of, group_of)), lengths > 0], axis=1)
        i, j = token_links(a_sizes, b_sizes, self.kind)
        self.start = np.r_[self.start, self.start[-1] + np.cumsum(np.bincount(a_of[i], minlength=len(stretches)))]
        self.linked = np.r_[self.linked, a[i] << 32 | b[j]]
        # a group's ids of A, then those of B, each with the mark that follows it
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        marked = np.r_[a + self.most * np.isin(a_end, cuts), b + 2 * self.most * np.isin(b_end, cuts)][order]
        text = list(map(self.written.__getitem__, marked.tolist()))
        last = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.groups += ["".join(text[low:high]) for low, high in zip([0, *last], last)]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches))))

    def align(self, texts: list[list[str]]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Tokens of both, groups, groups as text, and the different linked ids with their number, for each text's stretches."""
        wanted = set().union(*texts)
        if len(self.known) + len(wanted) > STRETCHES:
            self.clear()
        new = [s for s in wanted if s not in self.known]
        # white space at a text's edge would join the next stretch
        closed = [s for s in new if s and not s[0].isspace() and not s[-1].isspace()]
        for stretches, at_once in (closed, 100), (list(set(new).difference(closed)), 1):
            if stretches:
                self.add(stretches, at_once)
        for text in texts:
            at = np.fromiter(map(self.known.__getitem__, text), np.int64, len(text))
            a, b, groups, right = self.sizes[at].sum(axis=0).tolist()
            if right < len(at) or not text:
                yield 0, 0, 0, "", self.linked[:0], self.linked[:0]
                continue
            many = (self.start[at + 1] - self.start[at])
            places = np.repeat(self.start[at] - (np.cumsum(many) - many), many)
            linked, n = np.unique(self.linked[places + np.arange(len(places))], return_counts=True)
            yield a, b, groups, "".join(map(self.groups.__getitem__, at.tolist()))[:-1], linked, n


def _align(byte_level: Broadcast, pieces: Broadcast, kind: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in (part for whole in batches for part in portions(whole, 1, PORTION)):
            aligner = aligner or _Aligner(byte_level.value, pieces.value, kind)
            a, b, groups, text, linked, n = zip(*aligner.align(
                [_BETWEEN_WORDS.split(t) if t else [] for t in batch.column(1).to_pylist()]))
            starts = pa.array(np.r_[0, np.cumsum([len(x) for x in linked])].astype(np.int32))
            linked, n = np.concatenate(linked), np.concatenate(n)
            links = pa.StructArray.from_arrays([pa.array((linked >> 32).astype(np.int32)), pa.array((linked & 0xFFFFFFFF).astype(np.int32)),
                                                pa.array(n.astype(np.int64))], names=["a", "b", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (a, b, groups)), pa.array(text, pa.string()),
                 pa.ListArray.from_arrays(starts, links)], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return align


def align_tokenizers(documents: DataFrame, byte_level_file: str, piece_file: str, kind: str = "end") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a sentence-piece model (B) match, for every document.

    A encodes the text after a space, B the text alone, as it puts that space itself. Special tokens in a text are
    plain text. Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between bytes where tokens
    of both end), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of both, group by group) and ``links``: the different pairs
    of linked ids as ``a``, ``b`` and ``n``, how often they are linked in the document. ``kind`` says which tokens are
    linked (``token_links``).

    Null and empty texts, and texts whose bytes the tokens don't give back, have no tokens: zeros, an empty string
    and no links. Repeated rows and null ids are carried through; other columns are ignored. Text without a single
    space between words is encoded as one stretch, which takes some hundred times its size in memory.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as byte_level, open(piece_file, "rb") as pieces:
        files = context.broadcast(byte_level.read()), context.broadcast(pieces.read())
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _align(*files, kind), "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: bigint>>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (from ``align_tokenizers``) with each document's links judged by all documents.

    A pair of ids counts as often as all documents together link it. ``links`` is replaced by ``n_links`` (links of
    the document), ``n_best`` (those whose pair has the highest count of all pairs with the same B id, ties included) and
    ``count_sum`` (sum of their pairs' counts). Documents without links have zeros.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = rows.select("row", F.inline("links"))
    # at most one row for each id of A shares an id of B
    counts = (pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b"))))
    weights = pairs.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.drop("links").join(weights, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
