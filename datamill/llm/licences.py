"""Find licence notices in documents by diagonal voting.

Every run of a few words of a document is looked up among the positions of the same run in licence
templates. Each hit votes for its diagonal (document position minus template position); neighbouring
diagonals are one notice with words added or left out. A notice counts if enough of its template's
words are there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datamill.llm import rolling
from datamill.llm.storage import written

GRAM = 3  # words looked up together; shorter templates are looked up whole
SHARE = 0.8  # a notice holds more than this share of its template's words
# Phrases that name a licence; they must stand word for word.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
# Opening words of common licence notices; they may be worded a little differently.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-nd", "licensed under cc by nd"),
    ("cc-by-nc-sa", "licensed under cc by nc sa"),
    ("cc-by-nc-nd", "licensed under cc by nc nd"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    ("cc-by-nd", "licensed under a creative commons attribution noderivatives"),
    ("cc-by-nc-sa", "licensed under a creative commons attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "licensed under a creative commons attribution noncommercial noderivatives"),
]
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SEPARATES = np.ones(256, bool)
_SEPARATES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (letters, digits and non-ASCII characters; A-Z lower-cased) and words per text."""
    flat, lengths = rolling.text_bytes(texts)
    flat = _FOLD[flat]
    start, end, counts = rolling.word_bounds(flat, lengths, _SEPARATES)
    return rolling.hashes_at(flat, start, end), counts


def _runs(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and position of every run of ``size`` words."""
    many = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), many)
    at = np.arange(len(text)) - (np.cumsum(many) - many)[text]
    place = at + (np.cumsum(counts) - counts)[text]
    return rolling.hashes_at(words, place, place + size), text, at


def template_positions(templates: list[tuple[str, str, bool]]) -> list[tuple]:
    """Rows of (run, template, label, exact, words, run's words, position) for each run of the templates."""
    rows = []
    for number, (label, text, exact) in enumerate(templates):
        words, counts = _words(pa.array([text]))
        size = min(GRAM, len(words))
        runs, _, at = _runs(words, counts, size)
        rows += [(run, number, label, exact, len(words), size, i) for run, i in zip(runs.view(np.int64).tolist(), at.tolist())]
    return rows


def _look_up(known: np.ndarray):
    """Word count of every text, and where runs stand that some template has too."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in rolling.portions(whole, 1)):
            words, counts = _words(batch.column(1))
            hits = []
            for size in range(1, GRAM + 1):
                run, text, at = _runs(words, counts, size)
                found = known[np.minimum(np.searchsorted(known, run), len(known) - 1)] == run
                hits.append(np.stack([text[found], run[found].view(np.int64), at[found], np.full(found.sum(), size)]))
            text, run, at, size = np.concatenate(hits, axis=1)
            order = np.argsort(text, kind="stable")
            offsets = np.r_[0, np.cumsum(np.bincount(text, minlength=len(counts)))].astype(np.int32)
            hit = pa.StructArray.from_arrays([pa.array(run[order]), pa.array(at[order]), pa.array(size[order])],
                                             names=["run", "at", "size"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), hit)],
                                             names=["doc_id", "n_words", "hits"])

    return look_up


def scan_licences(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every document.

    ``phrases`` and ``notices`` are pairs of label and words. A phrase counts wherever its words stand
    one after the other; a notice where over 80% of its words do, up to two words added or left out
    at a time. Of notices that begin at the same word the one with most of its words there counts, so a licence is
    not taken for a freer one with the same opening. Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (the first and last such place, in words from 0, or null), ``base_labels`` and ``labels``
    (distinct labels of phrases, and of phrases and notices; sorted, joined by commas) and ``score`` (the
    largest share of a template found, 0 if none).

    Null, empty and wordless texts have no words and no labels. Rows without ``doc_id`` are left out;
    other columns are ignored.
    """
    spark = documents.sparkSession
    positions = template_positions([(*p, True) for p in phrases] + [(*n, False) for n in notices])
    templates = spark.createDataFrame(positions, "run long, template int, label string, exact boolean, words int, size long, item_at int")
    known = np.unique(np.array([row[0] for row in positions], np.int64).view(np.uint64))
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    scanned = written(texts.mapInArrow(_look_up(known), "doc_id long, n_words long, hits array<struct<run long, at long, size long>>"),
                      "licence-hits")
    votes = (scanned.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*").join(templates, ["run", "size"])
             .withColumn("diagonal", F.col("at") - F.col("item_at"))
             .groupBy("doc_id", "template", "label", "exact", "words", "size", "diagonal")
             .agg(F.collect_set("item_at").alias("votes")))
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > 2, F.lit(True)) | F.col("exact")
    item_at = F.col("item_at")
    # words on several diagonals, as around a repeated piece, count once
    notices_found = (votes.withColumn("notice", F.sum(apart.cast("int")).over(near))
                     .withColumn("item_at", F.explode("votes"))
                     .withColumn("word", F.explode(F.sequence(item_at, (item_at + F.col("size") - 1).cast("int"))))
                     .groupBy("doc_id", "template", "label", "exact", "words", "notice")
                     .agg(F.size(F.collect_set("word")).alias("there"), F.min("diagonal").alias("at"))
                     .withColumn("share", F.col("there") / F.col("words"))
                     .where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") > SHARE)))
    closest = Window.partitionBy("doc_id", "exact", "at").orderBy(F.desc("there"), F.desc("share"), "template")
    notices_found = notices_found.withColumn("place", F.row_number().over(closest)).where("exact or place = 1")
    at = F.when(F.col("exact"), F.col("at"))
    found = notices_found.groupBy("doc_id").agg(
        F.count(at).alias("n_base"), F.min(at).alias("first_word"), F.max(at).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    return scanned.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
