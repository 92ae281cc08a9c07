"""Remove runs of lines that occurred before (overlapping three-line windows)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.llm import rolling
from datamill.llm.copies import later_copies

_NEW_LINE = np.arange(256) == 10


def _windows(size: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            lines, counts = rolling.word_hashes(batch.column(1), _NEW_LINE)
            first = np.cumsum(counts) - counts
            many = np.maximum(counts - size + 1, 0)
            doc = np.repeat(np.arange(len(counts)), many)
            start = np.arange(len(doc)) - (np.cumsum(many) - many)[doc]
            at = first[doc] + start
            yield pa.RecordBatch.from_arrays(
                [pa.array(rolling.hashes_at(lines, at, at + size).view(np.int64)),
                 pa.array((lines[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 batch.column(0).take(pa.array(doc)), pa.array(start.astype(np.int32))],
                names=["key", "salt", "doc_id", "start"])

    return windows


def _cut(size: int):
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())])

    def cut_one(text: str | None, starts: list[int] | None) -> dict:
        lines = (text or "").split("\n")
        gone = {i for start in starts or () for i in range(start, start + size)}
        kept, number = [], 0
        for line in lines:
            if not line:
                kept.append(line)
                continue
            if number not in gone:
                kept.append(line)
            number += 1
        return {"text": text if not gone else "\n".join(kept).strip("\n"), "n_lines": number, "n_removed": len(gone)}

    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        # only a portion of the texts is held as Python objects at a time
        rows = pa.RecordBatch.from_arrays([texts, repeated], names=["text", "repeated"])
        done = [pa.array([cut_one(text.as_py(), starts.as_py()) for text, starts in zip(*part.columns)], kind)
                for part in rolling.portions(rows, 0)]
        return pa.concat_arrays(done) if done else pa.array([], kind)

    return cut


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """All columns of ``documents`` with repeated lines cut out of ``text``, and line counts.

    A line goes if it lies in ``window`` consecutive lines that also stand, in that order, earlier:
    in a document with a smaller ``doc_id`` or further up in the same one. Single repeated lines
    (headings, signatures) stay. Lines end at a line feed; empty lines don't count as lines and never
    make a match. ``n_lines`` and ``n_removed`` count the lines found and removed.

    Documents of fewer than ``window`` lines stay whole. Null texts stay null. Of equal documents the
    first stays; the later ones end up with an empty text. Rows without ``doc_id`` pass unchanged.
    Existing columns ``n_lines`` and ``n_removed`` are replaced.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    copies = later_copies(texts.mapInArrow(_windows(window), "key long, salt int, doc_id long, start int"))
    starts = copies.groupBy("doc_id").agg(F.collect_list("start").alias("starts")).select(
        F.struct(F.col("doc_id").alias("id"), "starts").alias("repeated_line_windows"))
    cut = F.arrow_udf(_cut(window), "text string, n_lines long, n_removed long")
    rest = [F.col(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    return (documents.join(starts, documents["doc_id"] == F.col("repeated_line_windows.id"), "left")
            .withColumn("repeated_line_windows", cut(documents["text"], F.col("repeated_line_windows.starts")))
            .select(*rest, F.col("repeated_line_windows.*"))
            .select(*[c for c in documents.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed"))
