"""Remove byte strings that already occurred (hashed windows of bytes).

A string of ``length`` bytes goes if it starts earlier as well. To find such strings no suffix array
is needed: every window of ``length`` bytes is hashed, neighbouring windows that elect the same seed
travel as one block, and equal blocks and windows are found by sorting their hashes (see ``stretches``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.llm.passages import covered
from datamill.llm.rolling import text_bytes
from datamill.llm.stretches import repeated_stretches

SEED = 44  # bytes in the string by which windows are grouped; any value up to length gives the same result


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                removed = runs = 0
                kept = data
                if spans:
                    gone = covered(len(data), spans, length)
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc, kept, len(data), removed, runs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), *[pa.int64()] * 3))],
                names=["doc_id", "kept_bytes", "n_bytes", "n_removed", "n_spans"])

    return cut


def remove_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every document's UTF-8 bytes without strings of ``length`` bytes that start earlier as well.

    Earlier means in a document with a smaller ``doc_id`` or further up in the same document;
    overlapping occurrences count, and matches never cross documents. All strings are judged on the
    texts as given, so the first copy of a string always stays. Returns ``doc_id``, ``kept_bytes``
    (binary: a cut may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    removed runs).

    Null and empty texts have no bytes; documents shorter than ``length`` stay whole. Rows without
    ``doc_id`` are left out; other columns are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    spans = repeated_stretches(texts, text_bytes, length, min(SEED, length), within=True)
    return (texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut(length), "doc_id long, kept_bytes binary, n_bytes long, n_removed long, n_spans long"))
