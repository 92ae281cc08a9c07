"""Find benchmark items in documents, edited ones too (q-gram lemma filtering).

An item of m characters that a document holds with at most e edits shares m + 1 - q (e + 1) of its
q-grams with it, all close to one diagonal (document position minus item position). Shared q-grams are
counted in overlapping diagonal bands; bands that reach the bound are verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.llm import rolling
from datamill.llm.storage import written

GRAM = 12
EDITS = 0.05  # edits allowed for each character of an item
EXACT = 40  # characters; shorter items must stand word for word, as clean documents hold something like them
_PORTION = rolling.SLICE // 4  # bytes of text handled at once; bounds a task's memory
_MARKS = 1 << 24  # size of the table of marks that spares most document q-grams the shuffle
_FOLD = np.full(256, 32, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in lower case, every run of ASCII other than letters and digits made one space, none at either end."""
    flat, lengths = rolling.text_bytes(pc.utf8_lower(texts))
    flat = _FOLD[flat]
    before = np.r_[np.uint8(32), flat[:-1]] if len(flat) else flat
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 32  # each text is folded alone
    keep = (flat != 32) | (before != 32)
    flat, lengths = flat[keep], np.diff(np.r_[0, np.r_[0, np.cumsum(keep)][np.cumsum(lengths)]])
    some = np.flatnonzero(lengths)
    last = np.cumsum(lengths)[some] - 1
    open_ended = flat[last] == 32
    lengths[some[open_ended]] -= 1
    return np.delete(flat, last[open_ended]), lengths


def _grams(flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and position of every q-gram within a text."""
    many = np.maximum(lengths - GRAM + 1, 0)
    text = np.repeat(np.arange(len(lengths)), many)
    at = np.arange(len(text)) - (np.cumsum(many) - many)[text]
    place = at + (np.cumsum(lengths) - lengths)[text]
    return rolling.hashes_at(flat, place, place + GRAM), text, at


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
        flat, lengths = folded(batch.column(1))
        gram, text, at = _grams(flat, lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram.view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(at.astype(np.int32)),
             pa.array(lengths[text].astype(np.int32))], names=["gram", "item_id", "item_at", "length"])


def _packed(marked: np.ndarray) -> np.ndarray:
    """Table of marks in which the numbers of ``marked`` are set, one bit for each: every task holds a copy."""
    marks = np.zeros(_MARKS, bool)
    marks[marked] = True
    return np.packbits(marks, bitorder="little")


def _is_marked(marks: np.ndarray, gram: np.ndarray) -> np.ndarray:
    mark = gram & np.uint64(_MARKS - 1)
    return (marks[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _document_grams(marks: np.ndarray):
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1, _PORTION)):
            gram, text, at = _grams(*folded(batch.column(1)))
            keep = _is_marked(marks, gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[keep].view(np.int64)), batch.column(0).take(pa.array(text[keep])),
                 pa.array(at[keep].astype(np.int32))], names=["gram", "doc_id", "at"])

    return grams


def banded_edits(item: np.ndarray, text: np.ndarray, most: int) -> int | None:
    """Least edits that turn ``item`` into some stretch of ``text``, or None if more than ``most``.

    The stretch may begin anywhere; ``text`` is only as much longer than ``item`` as its diagonal band
    is wide, and alignments stay in that band and ``most`` diagonals around it.
    """
    width = max(1, len(text) - len(item) + 1 + 2 * most)
    padded = np.r_[np.full(most, -1, np.int16), text.astype(np.int16), np.full(width + len(item), -1, np.int16)]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # cell c of row i: the item's first i characters end at text position i + c
    for i, char in enumerate(item.tolist()):
        new = row + (padded[i: i + width] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return None
    return int(row.min())


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in rolling.portions(whole, 1, _PORTION)):
        rows = []
        for doc, text, regions in zip(*(c.to_pylist() for c in batch.columns)):
            flat, _ = folded(pa.array([text], pa.string()))
            best: dict = {}
            for region in regions:
                item, _ = folded(pa.array([region["item"]], pa.string()))
                exact = len(item) < EXACT
                most = 0 if exact else int(EDITS * len(item))
                low = max(0, region["band"] * (most + 1) - most)
                high = max(0, (region["band"] + 2) * (most + 1) + len(item) + most)
                if exact:  # on word borders
                    edits = 0 if b" %b " % item.tobytes() in b" %b " % flat[max(0, low - 1): high + 1].tobytes() else None
                else:
                    window = flat[low:high]
                    edits = 0 if item.tobytes() in window.tobytes() else banded_edits(item, window, most)
                if edits is not None:
                    best[region["item_id"]] = min(edits, best.get(region["item_id"], edits))
            rows += [(doc, item, edits) for item, edits in best.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "item_id", "edits"])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id``, ``item_id`` and ``edits``.

    Texts are compared without case, ASCII punctuation and differences of white space. An item is found
    if some stretch of the document equals it but for at most 5 edits per 100 characters. One row for
    each pair, with the fewest edits; clean documents have none.

    Null and empty texts match nothing, nor do items of fewer than 40 characters. Equal documents and
    equal items are found each. Rows without id are left out; other columns are ignored.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").alias("item"))
    index = written(items.mapInArrow(_item_grams, "gram long, item_id long, item_at int, length int"), "item-grams")
    marked = index.select(F.col("gram").bitwiseAND(F.lit(_MARKS - 1)).cast("int").alias("mark"))
    marks = _packed(marked.distinct().toArrow()["mark"].to_numpy())  # at most one entry for each mark
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    # edits shift diagonals by as many; bands are twice as wide and overlap by half
    width = F.when(F.col("length") < EXACT, 1).otherwise(F.floor(F.col("length") * EDITS) + 1)
    band = F.floor((F.col("at") - F.col("item_at")) / F.col("width"))
    shared = (texts.mapInArrow(_document_grams(marks), "gram long, doc_id long, at int").join(index, "gram")
              .withColumn("width", width).withColumn("band", F.explode(F.array(band, band - 1)))
              .groupBy("doc_id", "item_id", "band", "length", "width").agg(F.count("*").alias("n")))
    regions = (shared.where(F.col("n") >= F.greatest(F.lit(1), F.col("length") + 1 - GRAM * F.col("width")))
               .join(items, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "band")).alias("regions")))
    return (texts.join(written(regions, "regions"), "doc_id").select("doc_id", "text", "regions")
            .mapInArrow(_align, "doc_id long, item_id long, edits long"))
