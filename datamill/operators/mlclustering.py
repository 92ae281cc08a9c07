"""MLlib k-means and bisecting k-means on hashed TF-IDF vectors, with per-document errors.

``pyspark.ml`` models return no distances, so each document's squared
distance to its centre is computed in Arrow batches from the sparse indices
and values of its vector against the k centres (a k x slots array whose size
is fixed by the parameters, shipped once with the function). Vectors are never
densified.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.operators.textfeatures import flat_entries


def _squared_distance_udf(centers: np.ndarray):
    center_norms = (centers * centers).sum(axis=1)

    @F.pandas_udf("double")
    def dist(features: pd.DataFrame, cluster: pd.Series) -> pd.Series:
        rows, slots, values = flat_entries(features)
        own = cluster.to_numpy(np.int64)
        dots = np.bincount(rows, values * centers[own[rows], slots], len(own))
        norms = np.bincount(rows, values * values, len(own))
        return pd.Series(np.maximum(0.0, norms - 2.0 * dots + center_norms[own]))

    return dist


def fit_and_assign(features: DataFrame, algorithm: str, k: int = 8, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """doc_id, cluster (1..k) and distance_sq to the cluster centre.

    ``algorithm`` is ``kmeans`` (random initialisation) or ``bisecting``. With
    fewer documents than ``k``, ``k`` drops to the number of documents.
    """
    from pyspark.ml.clustering import BisectingKMeans, KMeans

    features = features.persist()
    n = features.count()
    if n == 0:
        return features.sparkSession.createDataFrame([], "doc_id bigint, cluster int, distance_sq double")
    # MLlib cannot start more centres than there are points.
    k = max(1, min(k, n))
    if algorithm == "kmeans":
        est = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="random", featuresCol="features")
    elif algorithm == "bisecting":
        est = BisectingKMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features")
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    model = est.fit(features)
    centers = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    pred = model.transform(features)
    dist = _squared_distance_udf(centers)
    return pred.select("doc_id", (F.col("prediction") + 1).cast("int").alias("cluster"),
                       dist(F.col("features"), F.col("prediction")).alias("distance_sq"))
