"""Text feature jobs over the review corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.operators import textfeatures as T
from datamill.sources import read_table


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_docs").select("doc_id", "text")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review's space-separated tokens with 1-based positions."""
    return T.document_tokens(_docs(spark, base_dir))


def corpus_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct terms of the corpus with total occurrences."""
    return T.vocabulary(_docs(spark, base_dir))


def document_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each term in each review."""
    return T.term_counts(_docs(spark, base_dir))


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of reviews containing each term."""
    return T.document_frequency(T.term_counts(_docs(spark, base_dir)))


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term count over document length."""
    return T.term_frequency(_docs(spark, base_dir))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unsmoothed TF-IDF weight of every term in every review."""
    return T.tfidf(_docs(spark, base_dir))


def smoothed_tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw count times ln((N+1)/(df+1))."""
    return T.smoothed_tfidf(_docs(spark, base_dir))


def hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw term counts in 2^20 hashed slots: one row per (review, non-empty slot) with its count."""
    features = T.hashed_features(_docs(spark, base_dir), 1 << 20)
    return T.vector_entries(features).select("doc_id", "slot", F.col("value").alias("count"))


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct terms (relative standard error 0.5%)."""
    from datamill.functions.text import tokens

    toks = _docs(spark, base_dir).select(F.explode(tokens(F.col("text"))).alias("t"))
    return toks.agg(F.approx_count_distinct("t", 0.005).cast("double").alias("terms"))


_TOKENS_SQL = """
toks AS (
  SELECT doc_id, tok, row_number() OVER (PARTITION BY doc_id ORDER BY ord) AS position
  FROM (SELECT doc_id, unnest(string_split(text, ' ')) AS tok, unnest(range(len(string_split(text, ' ')))) AS ord
        FROM review_docs)
  WHERE tok <> ''
), counts AS (
  SELECT doc_id, tok AS term, count(*) AS n FROM toks GROUP BY 1, 2
), lens AS (
  SELECT doc_id, count(*) AS len FROM toks GROUP BY 1
), dfreq AS (
  SELECT term, count(*) AS documents FROM counts GROUP BY 1
), ndocs AS (SELECT count(*) AS n FROM review_docs)"""

DOCUMENT_TOKENS_SQL = "WITH" + _TOKENS_SQL + " SELECT doc_id, CAST(position AS INTEGER) AS position, tok AS token FROM toks"
CORPUS_VOCABULARY_SQL = "WITH" + _TOKENS_SQL + " SELECT tok AS term, CAST(count(*) AS BIGINT) AS occurrences FROM toks GROUP BY 1"
DOCUMENT_TERM_COUNTS_SQL = "WITH" + _TOKENS_SQL + " SELECT doc_id, term, CAST(n AS BIGINT) AS count FROM counts"
TERM_DOCUMENT_FREQUENCY_SQL = "WITH" + _TOKENS_SQL + " SELECT term, CAST(documents AS BIGINT) AS documents FROM dfreq"
TERM_FREQUENCY_SQL = "WITH" + _TOKENS_SQL + """
SELECT c.doc_id, c.term, c.n / l.len AS tf FROM counts c JOIN lens l USING (doc_id)"""
TFIDF_WEIGHTS_SQL = "WITH" + _TOKENS_SQL + """
SELECT c.doc_id, c.term, (c.n / l.len) * ln((SELECT n FROM ndocs) / d.documents) AS weight
FROM counts c JOIN lens l USING (doc_id) JOIN dfreq d USING (term)"""
SMOOTHED_TFIDF_WEIGHTS_SQL = "WITH" + _TOKENS_SQL + """
SELECT c.doc_id, c.term, c.n * ln(((SELECT n FROM ndocs) + 1) / (d.documents + 1)) AS weight
FROM counts c JOIN dfreq d USING (term)"""
