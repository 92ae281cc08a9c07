"""Remove long passages that already stand in another document: seed and extend.

Every passage of ``length`` words elects one of the runs of ``SEED`` words in it as its anchor, and equal
passages elect the same. Where the text around an anchor is the same as in an earlier document throughout,
hashes settle it (see ``stretches``). The other places are joined on their anchors and extended:

1. Each place meets the first one with its anchor, and the match is extended both ways, word by word.
   Passages within the match are repeated.
2. Passages that reach beyond it can only be equal to others that leave the match at the same word. They
   meet again under that word, until no place has company.

No two places of a group meet but with the group's first, so the work grows with the places, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datamill.llm import rolling
from datamill.llm.storage import written
from datamill.llm.stretches import compared_blocks, with_open_blocks

SEED = 8  # words in an anchor; any value up to the passage length gives the same result

_PLACES = "key long, doc_id long, at int, before string, after string, low int, high int"


def covered(length: int, spans: list[dict] | None, stretch: int) -> np.ndarray:
    """Which of ``length`` units lie in one of the stretches that begin in ``spans``."""
    change = np.zeros(length + 1, np.int64)
    for span in spans or ():
        change[span["start"]] += 1
        change[span["start"] + span["count"] - 1 + stretch] -= 1
    return np.cumsum(change[:-1]) > 0


def _places(length: int, seed: int):
    """The anchor of every open block, with the block's words before it (nearest first) and from it on.

    ``low`` and ``high`` bound how many words before the anchor the block's passages begin.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            flat, counts = rolling.word_hashes(batch.column(1))
            blocks = batch.column(2)
            doc = np.repeat(np.arange(batch.num_rows), blocks.value_lengths().to_numpy(zero_copy_only=False))
            start, count = (blocks.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
            # runs of words that all passages of a block hold; the anchor is the one of smallest hash
            first, runs = start + count - 1, length - seed - count + 2
            begins = np.cumsum(runs) - runs
            step = np.arange(runs.sum()) - np.repeat(begins, runs)
            place = np.repeat(first + (np.cumsum(counts) - counts)[doc], runs) + step
            hashes = rolling.hashes_at(flat, place, place + seed)
            ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | step.astype(np.uint64)
            chosen = (np.minimum.reduceat(ranked, begins) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            at = first + chosen
            before, after, known, words = [], [], -1, []
            for d, a, low, high in zip(doc.tolist(), at.tolist(), start.tolist(), (first + length).tolist()):
                if d != known:
                    known, words = d, batch.column(1)[d].as_py().encode().split()
                before.append(b" ".join(words[low:a][::-1]).decode())
                after.append(b" ".join(words[a:high]).decode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[begins + chosen].view(np.int64)), batch.column(0).take(pa.array(doc)),
                 pa.array(at.astype(np.int32)), pa.array(before, pa.string()), pa.array(after, pa.string()),
                 pa.array((at - first).astype(np.int32)), pa.array((at - start).astype(np.int32))],
                names=["key", "doc_id", "at", "before", "after", "low", "high"])

    return find


def _words(text: str) -> Column:
    return F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def _first_words(text: str, n: Column) -> Column:
    return F.call_function("substring_index", F.col(text), F.lit(" "), n)


def _in_common(a: str, b: str) -> Column:
    """How many words two lists begin with in common."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def _extend(places: DataFrame, length: int) -> DataFrame:
    """Match every place with the first of its ``key``.

    Returns ranges of passages as places again: repeated ones without a key, undecided ones under a new key.
    """
    first = (places.groupBy("key").agg(F.min(F.struct("doc_id", "at", "before", "after")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("key", "first"))
    first = written(first, "first-places")  # a table of its own, so that Spark can split a key with many places in the join
    met = places.join(first, "key").where("(doc_id, at) > (first.doc_id, first.at)").select(
        "*", _words("before").alias("_before"), _words("after").alias("_after"),
        _words("first.before").alias("_first_before"), _words("first.after").alias("_first_after"))
    met = met.withColumns({"_left": _in_common("_before", "_first_before"), "_right": _in_common("_after", "_first_after")})
    # a passage beginning n words before the anchor has length - n words from the anchor on
    least = F.greatest("low", F.lit(length) - F.col("_right"))
    repeated = F.struct(F.lit(None).cast("long").alias("key"), least.alias("low"), F.least("high", "_left").alias("high"))
    beyond_right = F.struct(F.xxhash64("key", F.lit("after"), "_right", F.get("_after", F.col("_right"))).alias("key"),
                            F.col("low"), F.least(F.col("high"), F.lit(length - 1) - F.col("_right")).alias("high"))
    beyond_left = F.struct(F.xxhash64("key", F.lit("before"), "_left", F.get("_before", F.col("_left"))).alias("key"),
                           F.greatest(least, F.col("_left") + 1).alias("low"), F.col("high"))
    ranges = F.filter(F.array(repeated, beyond_right, beyond_left), lambda x: (x["low"] <= x["high"]) & (
        x["key"].isNotNull() | (F.col("doc_id") > F.col("first.doc_id"))))
    parts = met.select("doc_id", "at", "before", "after", F.explode(ranges).alias("part"))
    is_open = F.col("part.key").isNotNull()
    return parts.select(
        "part.key", "doc_id", "at",
        F.when(is_open, _first_words("before", F.col("part.high"))).alias("before"),
        F.when(is_open, _first_words("after", length - F.col("part.low"))).alias("after"),
        "part.low", "part.high")


def repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """Where passages of ``length`` words stand that a document of smaller ``doc_id`` holds too.

    Returns ``doc_id`` and ``spans``, an array of (start, count): ``count`` consecutive passages from ``start`` on.
    """
    seed = min(SEED, length)
    found = compared_blocks(texts, rolling.word_hashes, length, seed, within=False)
    spans = found.where("repeated").select("doc_id", "start", "count")
    places = written(with_open_blocks(texts, found).mapInArrow(_places(length, seed), _PLACES), "anchors")
    while not places.isEmpty():
        extended = written(_extend(places, length), "matches")
        spans = spans.unionByName(extended.where("key is null").select(
            "doc_id", (F.col("at") - F.col("high")).alias("start"), (F.col("high") - F.col("low") + 1).alias("count")))
        places = extended.where("key is not null")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()  # ASCII white space only
                gone = covered(len(words), spans, length)
                kept = b" ".join(w for w, x in zip(words, gone.tolist()) if not x) if spans else b" ".join(words)
                rows.append((doc, kept.decode(), len(words), int(gone.sum())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                names=["doc_id", "kept_text", "n_words", "n_removed"])

    return cut


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the passages that a document of smaller ``doc_id`` holds as well.

    A word (a run without ASCII white space, unchanged) goes if any ``length`` consecutive words
    around it also stand, in that order, in a document with a smaller ``doc_id``. All passages are
    judged on the texts as given. Returns ``doc_id``, ``kept_text`` (kept words joined by single
    spaces), ``n_words`` and ``n_removed``.

    Null and empty texts have no words and stay empty; documents of fewer than ``length`` words
    stay whole. Of equal documents the one with the smallest ``doc_id`` stays whole. Rows without
    ``doc_id`` are left out; other columns are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    spans = repeated_passages(texts, length)
    return (texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut(length), "doc_id long, kept_text string, n_words long, n_removed long"))
