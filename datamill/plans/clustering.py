"""Text clustering jobs over the review corpus: seeded Lloyd k-means and MLlib k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.config import cut_lineage
from datamill.operators import kmeans as K
from datamill.operators import mlclustering as M
from datamill.operators import textfeatures as T
from datamill.operators.clustermodel import save_model
from datamill.sinks import reports
from datamill.sources import read_table

LLOYD_K = 5
LLOYD_ROUNDS = 20
LIBRARY_K = 8
LIBRARY_ITERATIONS = 20
LIBRARY_SLOTS = 1 << 14


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_docs").select("doc_id", "text")


def seed_documents(spark: SparkSession, base_dir: str, k: int = LLOYD_K, seed: int = K.DEFAULT_SEED) -> DataFrame:
    """The ``k`` starting documents of smallest md5('<seed>:<doc_id>'), numbered from 1."""
    return K.seed_documents(_docs(spark, base_dir), k, seed)


def nearest_centroid_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One assignment round: each review to the nearest seed document over TF-IDF weights."""
    docs = _docs(spark, base_dir)
    vectors = T.tfidf(docs)
    centroids = K.seed_centroids(vectors, K.seed_documents(docs, LLOYD_K))
    return K.assign_clusters(vectors, docs, centroids, LLOYD_K)


def centroid_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """One update: the mean TF-IDF vector of each cluster after the first assignment."""
    docs = _docs(spark, base_dir)
    vectors = T.tfidf(docs)
    seeds = K.seed_centroids(vectors, K.seed_documents(docs, LLOYD_K))
    assignment = K.assign_clusters(vectors, docs, seeds, LLOYD_K)
    return K.update_centroids(vectors, assignment, seeds)


def _lloyd(spark: SparkSession, base_dir: str, features: str) -> tuple[K.LloydResult, DataFrame]:
    docs = _docs(spark, base_dir)
    vectors = T.tfidf(docs) if features == "tfidf" else T.count_vectors(docs)
    return K.kmeans_lloyd(vectors, docs, LLOYD_K, LLOYD_ROUNDS), docs


def _lloyd_report(spark: SparkSession, base_dir: str, features: str) -> DataFrame:
    result, _ = _lloyd(spark, base_dir, features)
    terms = K.top_terms(result.centroids, "cluster", "weight", 10)
    return K.cluster_summary(result.assignment, terms, LLOYD_K)


def lloyd_kmeans_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded Lloyd k-means (k=5, 20 rounds) on TF-IDF: size, error and top terms per cluster."""
    return _lloyd_report(spark, base_dir, "tfidf")


def lloyd_kmeans_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded Lloyd k-means (k=5, 20 rounds) on word counts: size, error and top terms per cluster."""
    return _lloyd_report(spark, base_dir, "counts")


def cluster_count_sweep(spark: SparkSession, base_dir: str, counts: Sequence[int] = (2, 3, 5, 8, 13),
                        iterations: int = LLOYD_ROUNDS) -> DataFrame:
    """Total error of seeded TF-IDF Lloyd k-means for several cluster counts, to choose one by."""
    docs = _docs(spark, base_dir)
    vectors = T.tfidf(docs)
    n = docs.count()
    rows = []
    for k, result in zip(counts, K.kmeans_lloyd_for(vectors, docs, [max(1, min(k, n)) for k in counts], iterations)):
        clusters = result.assignment.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance_sq").alias("error"))
        rows.append(clusters.agg(F.coalesce(F.sum("error"), F.lit(0.0)).alias("wssse"), F.coalesce(F.max("size"), F.lit(0)).alias("largest"))
                    .select(F.lit(k).alias("k"), F.lit(result.rounds).alias("rounds"), "wssse", "largest"))
    return reduce(DataFrame.unionByName, rows)


def lloyd_document_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final TF-IDF Lloyd cluster and squared distance of every review."""
    return _lloyd(spark, base_dir, "tfidf")[0].assignment


def store_review_clusters(spark: SparkSession, base_dir: str, path: str) -> None:
    """Fit the TF-IDF Lloyd clusters of the reviews and store them as a model in the new folder ``path``."""
    result, docs = _lloyd(spark, base_dir, "tfidf")
    save_model(docs, result.centroids, path)


def cluster_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten commonest raw words of each final TF-IDF Lloyd cluster."""
    result, docs = _lloyd(spark, base_dir, "tfidf")
    return _top_words(result.assignment, docs)


def _top_words(assignment: DataFrame, docs: DataFrame) -> DataFrame:
    counts = T.term_counts(docs).join(assignment.select("doc_id", "cluster"), "doc_id")
    totals = counts.groupBy("cluster", "term").agg(F.sum("count").alias("occurrences"))
    return K.top_terms(totals, "cluster", "occurrences", 10).select("cluster", "rank", "term", "occurrences")


def _library_report(spark: SparkSession, base_dir: str, algorithm: str, slots: int) -> DataFrame:
    docs = _docs(spark, base_dir)
    features = T.hashed_features(docs, slots, idf=True)
    assignment = M.fit_and_assign(features, algorithm, LIBRARY_K, LIBRARY_ITERATIONS, 42).persist()
    terms = _top_words(assignment, docs).select("cluster", "rank", "term")
    return K.cluster_summary(assignment, terms, LIBRARY_K)


def hashed_kmeans_report(spark: SparkSession, base_dir: str, slots: int = LIBRARY_SLOTS) -> DataFrame:
    """MLlib k-means (random start, k=8, seed 42) on hashed smoothed TF-IDF: size, error, commonest words."""
    return _library_report(spark, base_dir, "kmeans", slots)


def bisecting_kmeans_report(spark: SparkSession, base_dir: str, slots: int = LIBRARY_SLOTS) -> DataFrame:
    """MLlib bisecting k-means (k=8, seed 42) on hashed smoothed TF-IDF: size, error, commonest words."""
    return _library_report(spark, base_dir, "bisecting", slots)


def clustering_job(spark: SparkSession, docs_path: str, method: str, out_path: str, k: int | None = None,
                   iterations: int = LLOYD_ROUNDS) -> DataFrame:
    """Whole job on a one-document-per-line file: cluster and write the JSON report.

    ``method`` is ``W`` (Lloyd on word counts), ``T`` (Lloyd on TF-IDF), ``K``
    (MLlib k-means) or ``B`` (bisecting k-means). ``k`` is 5 for the first two
    and 8 for the others, unless given; ``iterations`` is the most rounds.
    """
    from datamill.sources.files import read_documents

    k = k or (LLOYD_K if method in ("W", "T") else LIBRARY_K)
    # Line ids come from the file split; checkpointing fixes them once for every later pass.
    docs = cut_lineage(read_documents(spark, docs_path))
    if method in ("W", "T"):
        vectors = T.count_vectors(docs) if method == "W" else T.tfidf(docs)
        result = K.kmeans_lloyd(vectors, docs, k, iterations)
        summary = K.cluster_summary(result.assignment, K.top_terms(result.centroids, "cluster", "weight", 10), k)
        name = "Lloyd k-means, " + ("word counts" if method == "W" else "TF-IDF")
    else:
        features = T.hashed_features(docs, LIBRARY_SLOTS, idf=True)
        assignment = M.fit_and_assign(features, "kmeans" if method == "K" else "bisecting", k, iterations)
        summary = K.cluster_summary(assignment, _top_words(assignment, docs).select("cluster", "rank", "term"), k)
        name = "K-Means" if method == "K" else "Bisecting K-Means"
    reports.write_cluster_report(summary, name, out_path)
    return summary


# ---------------------------------------------------------------------------
# DuckDB statements of the same results. Lloyd's rounds are unrolled: once no
# document changes cluster the centroids stop changing, so running all rounds
# reaches the state the early stop leaves.

def _vectors_sql(features: str) -> str:
    from datamill.plans.text import _TOKENS_SQL

    if features == "tfidf":
        vec = """, vec AS MATERIALIZED (
  SELECT c.doc_id, c.term, (c.n / l.len) * ln((SELECT n FROM ndocs) / d.documents) AS weight
  FROM counts c JOIN lens l USING (doc_id) JOIN dfreq d USING (term)
)"""
    else:
        vec = """, vec AS MATERIALIZED (SELECT doc_id, term, CAST(n AS DOUBLE) AS weight FROM counts)"""
    return "WITH" + _TOKENS_SQL + vec + f""", xx AS MATERIALIZED (
  SELECT doc_id, sum(weight * weight) AS xx FROM vec GROUP BY doc_id
), seeds AS MATERIALIZED (
  SELECT CAST(row_number() OVER (ORDER BY md5('20181031:' || CAST(doc_id AS VARCHAR)), doc_id) AS INTEGER) AS cluster, doc_id
  FROM review_docs ORDER BY md5('20181031:' || CAST(doc_id AS VARCHAR)), doc_id LIMIT {LLOYD_K}
), ks AS (SELECT CAST(range + 1 AS INTEGER) AS cluster FROM range({LLOYD_K})
), c0 AS MATERIALIZED (SELECT s.cluster, v.term, v.weight FROM seeds s JOIN vec v USING (doc_id))"""


def _assign_sql(r: int) -> str:
    return f""", d{r} AS MATERIALIZED (
  SELECT d.doc_id, ks.cluster,
         greatest(0.0, coalesce(xx.xx, 0) - 2 * coalesce(dot.dot, 0) + coalesce(cc.cc, 0)) AS dist
  FROM review_docs d CROSS JOIN ks
  LEFT JOIN xx USING (doc_id)
  LEFT JOIN (SELECT v.doc_id, c.cluster, sum(v.weight * c.weight) AS dot
             FROM vec v JOIN c{r - 1} c USING (term) GROUP BY 1, 2) dot
         ON dot.doc_id = d.doc_id AND dot.cluster = ks.cluster
  LEFT JOIN (SELECT cluster, sum(weight * weight) AS cc FROM c{r - 1} GROUP BY 1) cc ON cc.cluster = ks.cluster
), a{r} AS MATERIALIZED (
  SELECT doc_id, cluster, dist FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(dist, 9), cluster) AS rn FROM d{r}) WHERE rn = 1
)"""


def _update_sql(r: int) -> str:
    return f""", c{r} AS MATERIALIZED (
  SELECT * FROM (
    SELECT a.cluster, v.term, sum(v.weight) / m.m AS weight
    FROM a{r} a JOIN vec v USING (doc_id)
    JOIN (SELECT cluster, count(*) AS m FROM a{r} GROUP BY 1) m USING (cluster)
    GROUP BY a.cluster, v.term, m.m
    UNION ALL
    SELECT * FROM c{r - 1} WHERE cluster NOT IN (SELECT cluster FROM a{r})
  ) WHERE weight <> 0
)"""


def _lloyd_sql(features: str, rounds: int = LLOYD_ROUNDS) -> str:
    parts = [_vectors_sql(features)]
    for r in range(1, rounds + 1):
        parts.append(_assign_sql(r))
        parts.append(_update_sql(r))
    parts.append(_assign_sql(rounds + 1))
    final = rounds + 1
    parts.append(f""", final AS (SELECT * FROM a{final}), cent AS (SELECT * FROM c{rounds})""")
    return "".join(parts)


SEED_DOCUMENTS_SQL = _vectors_sql("tfidf") + " SELECT cluster, doc_id FROM seeds"

NEAREST_CENTROID_ASSIGNMENT_SQL = _vectors_sql("tfidf") + _assign_sql(1) + """
SELECT doc_id, CAST(cluster AS INTEGER) AS cluster, dist AS distance_sq FROM a1"""

CENTROID_UPDATE_SQL = _vectors_sql("tfidf") + _assign_sql(1) + _update_sql(1) + """
SELECT CAST(cluster AS INTEGER) AS cluster, term, weight FROM c1"""


def _report_sql(features: str) -> str:
    return _lloyd_sql(features) + """, terms AS (
  SELECT cluster, list(term ORDER BY rk) AS terms FROM (
    SELECT cluster, term, row_number() OVER (PARTITION BY cluster ORDER BY round(weight, 9) DESC, term DESC) AS rk
    FROM cent WHERE weight <> 0) WHERE rk <= 10 GROUP BY cluster
), st AS (SELECT cluster, count(*) AS size, sum(dist) AS error FROM final GROUP BY cluster)
SELECT ks.cluster, CAST(coalesce(st.size, 0) AS BIGINT) AS size, coalesce(st.error, 0.0) AS error,
       coalesce(terms.terms, []) AS terms
FROM ks LEFT JOIN st USING (cluster) LEFT JOIN terms USING (cluster)"""


LLOYD_KMEANS_TFIDF_SQL = _report_sql("tfidf")
LLOYD_KMEANS_COUNTS_SQL = _report_sql("counts")
LLOYD_DOCUMENT_CLUSTERS_SQL = _lloyd_sql("tfidf") + """
SELECT doc_id, CAST(cluster AS INTEGER) AS cluster, dist AS distance_sq FROM final"""
CLUSTER_TOP_WORDS_SQL = _lloyd_sql("tfidf") + """, tot AS (
  SELECT f.cluster, c.term, sum(c.n) AS occurrences FROM final f JOIN counts c USING (doc_id) GROUP BY 1, 2
)
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(rk AS INTEGER) AS rank, term, CAST(occurrences AS BIGINT) AS occurrences
FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY occurrences DESC, term DESC) AS rk FROM tot)
WHERE rk <= 10"""
