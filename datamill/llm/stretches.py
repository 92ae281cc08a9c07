"""Repeated stretches of fixed length across documents, from winnowed seeds.

Every stretch of ``length`` units (bytes or words) elects one of the seeds in it, the one of
smallest hash. Equal stretches elect the same seed, so it is enough to compare stretches that share
one. Neighbouring stretches mostly elect the same seed; they travel as one row, a *block*, with
the hash of all the text they cover:

1. Blocks are sorted by seed and content. A block whose whole content stands earlier is repeated.
2. Only blocks that share their seed but not all their content (where a copy begins, ends or was
   edited) are looked at stretch by stretch.

This moves about one row for every thirty units instead of one for each, and both sorts split
groups of any size over many partitions (see ``copies``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.llm import rolling
from datamill.llm.copies import later_copies
from datamill.llm.storage import written

Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]  # texts -> flat units, units per text

_BLOCKS = "seed long, content long, doc_id long, start int, count int"
_FOUND = "seed int, doc_id long, start int, count int, repeated boolean"


def _blocks(units: Units, length: int, seed: int):
    """Rows of blocks: their seed, content, first stretch and number of stretches."""
    width = length - seed + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            flat, counts = units(batch.column(1))
            begins = np.cumsum(counts) - counts
            for group in rolling.slices(counts, length - 1):
                doc, low, high = (np.array(x, np.int64) for x in zip(*group))
                part = np.concatenate([flat[begins[d] + a: begins[d] + b] for d, a, b in group])
                prefix = rolling.prefix_hashes(part)
                at = np.arange(len(part) - seed + 1)
                hashes = rolling.stretch_hashes(prefix, at, at + seed)
                ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
                elected = (rolling.sliding_minimum(ranked, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                # stretches that lie within one document
                sizes = high - low
                offset = np.cumsum(sizes) - sizes
                whole = sizes - length + 1
                piece = np.repeat(np.arange(len(group)), whole)
                first = np.cumsum(whole) - whole
                stretch = np.arange(len(piece)) - first[piece] + offset[piece]
                chosen = elected[stretch]
                runs = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
                count = np.diff(np.r_[runs, len(chosen)])
                start = stretch[runs]
                content = rolling.stretch_hashes(prefix, start, start + count - 1 + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[chosen[runs]].view(np.int64)),
                     pa.array(content.view(np.int64)),
                     pa.array(ids[doc[piece[runs]]]),
                     pa.array((start - offset[piece[runs]] + low[piece[runs]]).astype(np.int32)),
                     pa.array(count.astype(np.int32))],
                    names=["seed", "content", "doc_id", "start", "count"])

    return find


def _compare(within: bool):
    """Mark sorted blocks as repeated whole, or pass on those that may be repeated in part.

    A block that begins or ends a partition may have companions in the next one; it is passed on.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(seed, doc, start, count, repeated):
            return pa.RecordBatch.from_arrays(
                [pa.array((seed >> 32).astype(np.int32)), pa.array(doc), pa.array(start), pa.array(count),
                 pa.array(repeated)], names=["seed", "doc_id", "start", "count", "repeated"])

        held = None  # the last content's first block, while no other content with its seed was seen
        last = None  # seed, content and count of the last row, and the document in which that content began
        for batch in batches:
            if not batch.num_rows:
                continue
            seed, content, doc, start, count = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new_seed = np.r_[last is None or seed[0] != last[0], seed[1:] != seed[:-1]]
            new = new_seed | np.r_[last is None or (content[0], count[0]) != last[1:3],
                                   (content[1:] != content[:-1]) | (count[1:] != count[:-1])]
            begins = np.maximum.accumulate(np.where(new, np.arange(len(seed)), -1))
            first_doc = doc[begins] if last is None else np.where(begins < 0, last[3], doc[begins])
            repeated = ~new if within else doc > first_doc
            firsts = np.flatnonzero(new)
            if held is not None and len(firsts):
                if not new_seed[firsts[0]]:
                    yield rows(*held, np.array([False]))
                held = None
            # other content with the same seed stands before or after
            shared = np.zeros(len(seed), bool)
            shared[firsts] = ~new_seed[firsts]
            shared[firsts[:-1]] |= ~new_seed[firsts[1:]]
            if last is None:
                shared[0] = True
            shared |= ~new & ~repeated  # the same content again in its first document
            if len(firsts) and not shared[firsts[-1]]:
                held = tuple(x[firsts[-1]: firsts[-1] + 1] for x in (seed, doc, start, count))
            last = (seed[-1], content[-1], count[-1], first_doc[-1])
            keep = np.flatnonzero(repeated | shared)
            if len(keep):
                yield rows(seed[keep], doc[keep], start[keep], count[keep], repeated[keep])
        if held is not None:
            yield rows(*held, np.array([False]))

    return compare


def _stretches(units: Units, length: int):
    """One row for each stretch of the blocks listed beside a text."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            flat, counts = units(batch.column(1))
            offset = np.cumsum(counts) - counts
            blocks = batch.column(2)
            doc = np.repeat(np.arange(len(ids)), blocks.value_lengths().to_numpy(zero_copy_only=False))
            inner = blocks.flatten()
            seed, start, count = (inner.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            block = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(block)) - (np.cumsum(count) - count)[block] + start[block]
            place = at + offset[doc[block]]
            key = rolling.hashes_at(flat, place, place + length).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(seed[block]), pa.array(ids[doc[block]]), pa.array(at.astype(np.int32))],
                names=["key", "salt", "doc_id", "start"])

    return expand


def compared_blocks(texts: DataFrame, units: Units, length: int, seed: int, within: bool) -> DataFrame:
    """The first step: blocks that are ``repeated`` whole, and those that may be in part.

    ``texts`` has the columns ``doc_id`` (long, unique) and ``text``. Returns ``seed``, ``doc_id``, ``start``,
    ``count`` and ``repeated``; blocks that share nothing are left out.
    """
    order = ["seed", "content", "count", "doc_id", "start"]
    blocks = texts.mapInArrow(_blocks(units, length, seed), _BLOCKS)
    return written(blocks.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_compare(within), _FOUND), "blocks")


def with_open_blocks(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and an array of the ``blocks`` in it that are not settled yet."""
    partly = (found.where(~F.col("repeated")).groupBy("doc_id")
              .agg(F.collect_list(F.struct("seed", "start", "count")).alias("blocks")))
    return texts.join(partly, "doc_id").select("doc_id", "text", "blocks")


def repeated_stretches(texts: DataFrame, units: Units, length: int, seed: int, within: bool) -> DataFrame:
    """Where stretches of ``length`` units stand that also stand earlier.

    ``texts`` has the columns ``doc_id`` (long, unique) and ``text``. Returns one row per document
    that has any: ``doc_id`` and ``spans``, an array of (start, count): ``count`` consecutive
    stretches from ``start`` on. Earlier means in a smaller ``doc_id`` or, if ``within`` is true,
    also further up in the same document.
    """
    found = compared_blocks(texts, units, length, seed, within)
    rows = with_open_blocks(texts, found).mapInArrow(
        _stretches(units, length), "key long, salt int, doc_id long, start int")
    single = later_copies(rows, within).withColumn("count", F.lit(1))
    return (found.where("repeated").select("doc_id", "start", "count").unionByName(single)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans")))
