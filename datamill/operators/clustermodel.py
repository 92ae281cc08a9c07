"""A stored TF-IDF k-means model, and documents placed by it.

The model is two tables: ``terms`` (term, idf) with the weights of the documents it was fitted on, and
``centroids`` (cluster, term, weight). Placing documents changes neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.config import cut_lineage
from datamill.operators import kmeans as K
from datamill.operators import textfeatures as T


@dataclass
class ClusterModel:
    terms: DataFrame
    centroids: DataFrame
    k: int


def save_model(docs: DataFrame, centroids: DataFrame, path: str) -> None:
    """Write the model of ``docs`` (doc_id, text) with these centroids to the new folder ``path``."""
    idf = F.ln(T.document_count(docs).cast("double") / F.col("documents"))
    T.document_frequency(T.term_counts(docs)).select("term", idf.alias("idf")).write.parquet(f"{path}/terms")
    centroids.select("cluster", "term", "weight").write.parquet(f"{path}/centroids")


def load_model(spark: SparkSession, path: str, k: int) -> ClusterModel:
    """The model of ``k`` clusters that ``save_model`` wrote."""
    return ClusterModel(spark.read.schema("term string, idf double").parquet(f"{path}/terms"),
                        spark.read.schema("cluster int, term string, weight double").parquet(f"{path}/centroids"), k)


def place_documents(docs: DataFrame, model: ClusterModel) -> DataFrame:
    """``docs`` with the nearest ``cluster`` of each ``text`` and its ``distance_sq``, ties to the lower number.

    Words that the model doesn't know count only in a text's length. Every row is placed, repeated ones again and
    texts without known words as the zero vector.
    """
    rows = cut_lineage(docs.withColumn("doc_id", F.monotonically_increasing_id()))
    counts = T.term_counts(rows, with_length=True).join(model.terms, "term")
    vectors = counts.select("doc_id", "term", (F.col("count") / F.col("length") * F.col("idf")).alias("weight"))
    return rows.join(K.assign_clusters(vectors, rows, model.centroids, model.k), "doc_id").drop("doc_id")
