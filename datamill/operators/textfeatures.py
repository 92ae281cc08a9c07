"""Term features of documents in long form: one row per (document, term).

Documents are split on single spaces with empty tokens dropped and case kept.
Counting a document's terms needs no cross-document shuffle in principle, and
Spark's partial aggregation does exactly that: each document's rows are
collapsed in the task that read it before the (doc, term) shuffle. Joins to
per-term statistics split hot terms (present in many documents), which are
read off the document-frequency counts themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datamill.functions.text import tokens
from datamill.operators.skew import hot_from_counts, split_hot_join


def document_tokens(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, position (1-based among kept tokens), token."""
    return docs.select(doc, F.posexplode(tokens(F.col(text))).alias("pos", "token")).select(
        doc, (F.col("pos") + 1).cast("int").alias("position"), "token")


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct term with its total number of occurrences."""
    return docs.select(F.explode(tokens(F.col(text))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("occurrences"))


def term_counts(docs: DataFrame, doc: str = "doc_id", text: str = "text", with_length: bool = False) -> DataFrame:
    """doc_id, term, count; with ``with_length`` also the document's token count ``length``."""
    toks = docs.select(doc, tokens(F.col(text)).alias("_t"))
    exploded = toks.select(doc, F.size("_t").alias("length"), F.explode("_t").alias("term"))
    keys = [doc, "length", "term"] if with_length else [doc, "term"]
    return exploded.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Number of documents containing each term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))


def term_frequency(docs: DataFrame) -> DataFrame:
    """doc_id, term, tf = count / the document's token count."""
    counts = term_counts(docs, with_length=True)
    return counts.select("doc_id", "term", (F.col("count") / F.col("length")).alias("tf"))


def document_count(docs: DataFrame) -> Column:
    """Number of documents as a scalar subquery (evaluated inside the plan)."""
    return docs.agg(F.count(F.lit(1))).scalar()


def _with_df(counts: DataFrame) -> DataFrame:
    dfreq = document_frequency(counts)
    return split_hot_join(counts, dfreq, "term", hot=hot_from_counts(dfreq, ["term"], "documents"))


def tfidf(docs: DataFrame) -> DataFrame:
    """doc_id, term, weight = tf * ln(N / df): unsmoothed, not normalised; N counts empty documents."""
    n = document_count(docs)
    joined = _with_df(term_counts(docs, with_length=True))
    w = (F.col("count") / F.col("length")) * F.ln(n.cast("double") / F.col("documents"))
    return joined.select("doc_id", "term", w.alias("weight"))


def smoothed_tfidf(docs: DataFrame) -> DataFrame:
    """doc_id, term, weight = count * ln((N + 1) / (df + 1))."""
    n = document_count(docs)
    joined = _with_df(term_counts(docs))
    w = F.col("count") * F.ln((n.cast("double") + 1) / (F.col("documents") + 1))
    return joined.select("doc_id", "term", w.alias("weight"))


def count_vectors(docs: DataFrame) -> DataFrame:
    """doc_id, term, weight = raw count (word-count features)."""
    return term_counts(docs).select("doc_id", "term", F.col("count").cast("double").alias("weight"))


def hashed_features(docs: DataFrame, num_features: int = 1 << 20, idf: bool = False) -> DataFrame:
    """doc_id and ``features``: raw term counts in hashed slots (``pyspark.ml.feature.HashingTF``),
    optionally weighted by MLlib's smoothed IDF, ln((N + 1) / (df + 1)) per slot."""
    from pyspark.ml.feature import IDF, HashingTF

    toks = docs.select("doc_id", tokens(F.col("text")).alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(toks)
    if not idf or tf.isEmpty():
        return tf.select("doc_id", F.col("tf").alias("features"))
    model = IDF(inputCol="tf", outputCol="features").fit(tf)
    return model.transform(tf).select("doc_id", "features")


def flat_entries(features: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of every stored entry of a batch of ML vectors (given in their struct form)."""
    if features.empty:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    sizes = features["values"].str.len().to_numpy(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    slots = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # right for dense vectors
    sparse = features["type"].to_numpy() == 0
    if sparse.any():
        slots[sparse[rows]] = np.concatenate(features["indices"][sparse].to_list())
    return rows, slots, np.concatenate(features["values"].to_list()).astype(np.float64)


def vector_entries(df: DataFrame, key: str = "doc_id", vector: str = "features") -> DataFrame:
    """Long form of a vector column: one row per entry (key, slot, value), without the zeros of dense vectors.

    The vectors are taken apart by column expressions, so no batch of them is held outside Spark's own memory.
    """
    parts = df.select(key, F.unwrap_udt(vector).alias("_v"))
    sparse = F.col("_v.type") == 0
    places = F.when(sparse, F.col("_v.indices")).otherwise(F.transform("_v.values", lambda _, i: i))
    entries = parts.select(key, sparse.alias("_sparse"), F.explode(F.arrays_zip(places.alias("slot"), F.col("_v.values").alias("value"))).alias("_e"))
    return entries.filter(F.col("_sparse") | (F.col("_e.value") != 0)).select(key, F.col("_e.slot").alias("slot"), F.col("_e.value").alias("value"))
