"""Rounds of Lloyd's k-means as one pass each over the documents, for centroids that fit in a matrix.

A document is one row with the numbers and weights of its terms. Every task holds the centroids, places its documents
and sums their weights by term and cluster; Spark adds up the tasks' sums, which are the next centroids. Clusterings
with different cluster counts share their passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.config import cut_lineage

# Most weights (terms times clusters) that a task and the driver hold: 32 MB a matrix.
CELLS = 1 << 22
# Products of weights that a task forms at once.
PRODUCTS_AT_ONCE = 1 << 20


def points(vectors: DataFrame, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id, terms and weights of every document; ``ids`` (term, id) numbers the terms from 1."""
    entries = vectors.join(F.broadcast(ids), "term").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct((F.col("id") - 1).alias("id"), F.col("weight").cast("double").alias("weight")))).alias("_e"))
    return docs.select("doc_id").join(entries, "doc_id", "left").select(
        "doc_id", F.coalesce("_e.id", F.array().cast("array<int>")).alias("terms"),
        F.coalesce("_e.weight", F.array().cast("array<double>")).alias("weights"))


def _portions(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of some documents, the number of terms of each, and all their terms and weights."""
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        place = np.cumsum(sizes) // max(1, PRODUCTS_AT_ONCE // width)
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(sizes)]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                part = batch.slice(low, high - low)
                yield part.column(0), sizes[low:high], part.column(1).flatten().to_numpy(), part.column(2).flatten().to_numpy()


def _nearest(sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, centroids: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each clustering, every document's nearest centroid (from 0, the first of equals) and squared distance.

    Distances are compared at 9 decimal places, so that summation order cannot split equal documents.
    """
    some = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[some]
    square = np.zeros(len(sizes))
    if len(starts):
        square[some] = np.add.reduceat(weights * weights, starts)
    for matrix in centroids:
        dots = np.zeros((len(sizes), matrix.shape[1]))
        if len(starts):
            dots[some] = np.add.reduceat(matrix[terms] * weights[:, None], starts, axis=0)
        distances = np.maximum(0, square[:, None] - 2 * dots + (matrix * matrix).sum(axis=0))
        best = np.argmin(np.round(distances, 9), axis=1)
        yield best, distances[np.arange(len(best)), best]


def _sums(now: list[np.ndarray], before: list[np.ndarray] | None):
    """Arrow function that places documents and sums their weights.

    For each clustering, ``cell`` counts through the weights of the new centroids, the members of each cluster and,
    last, the documents that were elsewhere with the centroids ``before``.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(m.size + m.shape[1] + 1) for m in now]
        for _, sizes, terms, weights in _portions(batches, max(m.shape[1] for m in now)):
            old = [None] * len(now) if before is None else [best for best, _ in _nearest(sizes, terms, weights, before)]
            for total, matrix, was, (best, _) in zip(totals, now, old, _nearest(sizes, terms, weights, now)):
                k = matrix.shape[1]
                np.add.at(total, terms.astype(np.int64) * k + np.repeat(best, sizes), weights)
                total[matrix.size: -1] += np.bincount(best, minlength=k)
                total[-1] += len(best) if was is None else np.count_nonzero(best != was)
        for run, total in enumerate(totals):
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), run, np.int32)), pa.array(cell), pa.array(total[cell])], names=["run", "cell", "total"])

    return sums


def _places(centroids: list[np.ndarray]):
    """Arrow function that gives every document its cluster (from 1) and squared distance in each clustering."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, terms, weights in _portions(batches, max(m.shape[1] for m in centroids)):
            for run, (best, distance) in enumerate(_nearest(sizes, terms, weights, centroids)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), run, np.int32)), ids, pa.array((best + 1).astype(np.int32)), pa.array(distance)],
                                                 names=["run", "doc_id", "cluster", "distance_sq"])

    return places


def cluster(data: DataFrame, n_terms: int, seeds: DataFrame, counts: Sequence[int], max_iter: int) -> tuple[DataFrame, list[np.ndarray], list[int]]:
    """Cluster the :func:`points` once for each of ``counts``, from the first so many ``seeds`` (cluster, doc_id).

    Returns run (place in ``counts``), doc_id, cluster and distance_sq of every document, and each run's centroids
    (a row for each term, a column for each cluster) and number of rounds.
    """
    now = [np.zeros((n_terms, k)) for k in counts]
    for row in data.join(F.broadcast(seeds), "doc_id").select("cluster", "terms", "weights").collect():
        for matrix in now:
            if row["cluster"] <= matrix.shape[1]:
                matrix[row["terms"], row["cluster"] - 1] += row["weights"]
    before: list[np.ndarray] | None = None
    rounds, going = [0] * len(counts), list(range(len(counts)))
    for _ in range(max_iter):
        if not going:
            break
        sent = _sums([now[r] for r in going], before and [before[r] for r in going])
        found = data.mapInArrow(sent, "run int, cell long, total double").groupBy("run", "cell").agg(F.sum("total").alias("total")).toArrow()
        run, cell, value = (found[c].to_numpy() for c in ("run", "cell", "total"))
        before, still = list(now), []
        for i, r in enumerate(going):
            rounds[r] += 1
            matrix, total = now[r], np.zeros(now[r].size + counts[r] + 1)
            total[cell[run == i]] = value[run == i]
            members = total[matrix.size: -1]
            if total[-1]:
                means = total[: matrix.size].reshape(matrix.shape) / np.maximum(members, 1)
                now[r] = np.where(members > 0, means, matrix)  # an empty cluster keeps its centroid
                still.append(r)
        going = still
    kind = data.schema["doc_id"].dataType.simpleString()
    return cut_lineage(data.mapInArrow(_places(now), f"run int, doc_id {kind}, cluster int, distance_sq double")), now, rounds


def long_form(centroids: np.ndarray, ids: DataFrame) -> DataFrame:
    """cluster, term, weight of the non-zero weights."""
    term, column = np.nonzero(centroids)
    table = pa.table({"id": (term + 1).astype(np.int32), "cluster": (column + 1).astype(np.int32), "weight": centroids[term, column]})
    return ids.sparkSession.createDataFrame(table).join(ids, "id").select("cluster", "term", "weight")
