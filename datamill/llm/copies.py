"""Find the rows of a table whose key already occurred in an earlier row, without gathering keys.

The rows are range-partitioned and sorted by key and then by position. A key shared by any number
of rows thus spreads over as many partitions as it needs, and each row only looks at the row before
it. What a partition can't know is whether its first key began in the partition before; for these
few rows the partitions report where their last key began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATER, _OPEN, _LAST = 0, 1, 2  # a later copy; a row of the first key; where the last key began


def _scan(within: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        last = None  # key and position at which the current key began
        opening = True  # still in the partition's first key
        for batch in batches:
            if not batch.num_rows:
                continue
            schema = batch.schema
            key, salt, doc, start = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (salt[1:] != salt[:-1])
            if last is not None:
                new[0] = (key[0], salt[0]) != last[:2]
            begins = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            first_doc = doc[begins]
            first_start = start[begins]
            if last is not None:
                first_doc = np.where(begins < 0, last[2], first_doc)
                first_start = np.where(begins < 0, last[3], first_start)
            later = doc > first_doc if not within else ~new
            kind = np.where(later, _LATER, -1)
            if opening:
                changes = np.flatnonzero(new)
                end = changes[0] if last is not None and len(changes) else (
                    changes[1] if last is None and len(changes) > 1 else len(key))
                kind[:end][~later[:end]] = _OPEN
                opening = end == len(key)
            last = (key[-1], salt[-1], first_doc[-1], first_start[-1])
            keep = np.flatnonzero(kind >= 0)
            if len(keep):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kind[keep].astype(np.int8)), *(pa.array(c[keep]) for c in (key, salt, doc, start))],
                    names=["kind", "key", "salt", "doc_id", "start"])
        if last is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_LAST], pa.int8()), *(pa.array([v], schema.field(i).type) for i, v in enumerate(last))],
                names=["kind", "key", "salt", "doc_id", "start"])

    return scan


def later_copies(rows: DataFrame, within: bool = True) -> DataFrame:
    """Positions (``doc_id``, ``start``) whose key also stands at an earlier position.

    ``rows`` has the columns ``key`` (long), ``salt`` (int), ``doc_id`` (long) and ``start`` (int)
    without nulls; key and salt together are the key. Earlier means a smaller ``doc_id`` or, if
    ``within`` is true, also a smaller ``start`` in the same document.
    """
    order = ["key", "salt", "doc_id", "start"]
    scanned = (rows.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(_scan(within), "kind byte, key long, salt int, doc_id long, start int"))
    position = F.struct("doc_id", "start")
    began = (scanned.where(F.col("kind") == _LAST).groupBy("key", "salt").agg(F.min(position).alias("first")))
    opening = scanned.where(F.col("kind") == _OPEN).join(began, ["key", "salt"])
    earlier = position > F.col("first") if within else F.col("doc_id") > F.col("first.doc_id")
    return (scanned.where(F.col("kind") == _LATER).select("doc_id", "start")
            .unionByName(opening.where(earlier).select("doc_id", "start")))
