"""Nearest neighbours by inner product, from several shifted Hilbert orderings.

Each ordering projects the vectors to a few dimensions by its own random directions and shift and
sorts them along a Hilbert curve, cut into ranges of equal size. A query is compared with the ranges
around its own place, in every ordering; the nearest found are merged and ranked by the original
vectors. The share of the curve searched is a parameter, so recall doesn't depend on the table's
size, and work is queries times that share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datamill.llm.hilbert import hilbert_keys, to_grid
from datamill.llm.storage import written

DIMENSIONS, BITS = 4, 12
GROUP = 8192  # vectors compared at once


def _places(curves: int):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, queries, rows = [], [], []
            for vec_id, query, vector in zip(*(c.to_pylist() for c in batch.columns)):
                if vec_id is None or not vector or None in vector:
                    continue
                values = np.array(vector, float)
                if np.isfinite(values).all() and values.any():
                    ids.append(vec_id)
                    queries.append(bool(query))
                    rows.append(values)
            sizes = np.array([len(r) for r in rows], np.int64)
            keys = np.zeros((len(rows), curves), np.int64)
            for size in np.unique(sizes).tolist():
                some = np.flatnonzero(sizes == size)
                matrix = np.stack([rows[i] for i in some])
                largest = np.abs(matrix).max(axis=1, keepdims=True)  # first, as squares may overflow
                matrix /= largest
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                for curve in range(curves):
                    chance = np.random.default_rng([size, curve])
                    place = matrix @ chance.standard_normal((size, DIMENSIONS)) + chance.uniform(-0.5, 0.5, DIMENSIONS)
                    keys[some, curve] = hilbert_keys(to_grid(place, BITS), BITS)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * curves)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(queries, pa.bool_()), pa.array(sizes), pa.array(rows, pa.list_(pa.float64())),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                names=["vec_id", "query", "size", "vector", "places"])

    return places


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0))


def _nearest(k: int):
    def nearest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(rows):
            return empty
        rows = rows.sort_by("vec_id")
        x, x_ids = _matrix(rows["vector"]), rows["vec_id"].to_numpy()
        # of equal vectors only the k + 1 smallest ids can be among a query's nearest k
        _, same = np.unique(x, axis=0, return_inverse=True)
        order = np.argsort(same.ravel(), kind="stable")
        ordered = same.ravel()[order]
        start = np.searchsorted(ordered, ordered)
        keep = np.sort(order[np.arange(len(order)) - start <= k])
        x, x_ids = x[keep], x_ids[keep]
        q, q_ids = _matrix(queries["vector"]), queries["vec_id"].to_numpy()
        found = []
        for low in range(0, len(q), 256):
            part, part_ids = q[low: low + 256], q_ids[low: low + 256]
            rough = part @ x.T
            rough[part_ids[:, None] == x_ids[None, :]] = -np.inf
            least = np.partition(rough, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
            margin = 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(least), least, 0)))
            i, j = np.nonzero((rough >= (least - margin)[:, None]) & (rough > -np.inf))
            score = (part[i] * x[j]).sum(axis=1)  # summed alike for equal vectors
            by = np.lexsort((x_ids[j], -score, i))
            i, j, score = i[by], j[by], score[by]
            best = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append(pa.table({"query_id": part_ids[i[best]], "vec_id": x_ids[j[best]], "score": score[best]}))
        return pa.concat_tables(found)

    return nearest


def nearest_neighbors(vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 3, ranges: int = 8,
                      reach: int = 2) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by largest inner product.

    ``vectors`` has ``vec_id`` (long, unique) and ``embedding``; rows where ``is_query`` holds are the
    queries, and every other row is a candidate. Each of the ``curves`` orderings is cut into
    ``ranges`` and closed to a ring; a query sees ``reach`` ranges on either side of its own. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller ``vec_id``.

    Vectors that are null, empty, all zero or hold a null or non-finite component take no part.
    Vectors of different lengths are not compared. Other columns are ignored.
    """
    placed = written(vectors.select(F.col("vec_id").cast("long"), is_query.alias("query"), F.col("embedding").cast("array<double>"))
                     .mapInArrow(_places(curves), "vec_id long, query boolean, size long, vector array<double>, places array<long>"),
                     "placed-vectors")
    total, asked = placed.agg(F.count("*"), F.count_if("query")).first()
    shares = [i / ranges for i in range(1, ranges)]
    cuts = placed.select(*[F.col("places")[c].cast("double").alias(f"place_{c}") for c in range(curves)]).approxQuantile(
        [f"place_{c}" for c in range(curves)], shares, 0.01)
    segments = F.array(*[sum((F.when(F.col("places")[c] > cut, 1).otherwise(0) for cut in cuts[c]), F.lit(0)) for c in range(curves)])
    row_parts, query_parts = (max(1, -(-n // (ranges * GROUP))) for n in (total, asked))
    by = ["curve", "segment", "size", "row_part", "query_part"]

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    here = placed.select("vec_id", "query", "size", "vector", F.posexplode(segments).alias("curve", "segment"))
    rows = here.withColumn("row_part", part(row_parts)).withColumn("query_part", every(query_parts))
    around = F.array_distinct(F.transform(F.sequence(F.lit(-reach), F.lit(reach)), lambda i: F.pmod(F.col("segment") + i, F.lit(ranges))))
    queries = (here.where("query").withColumn("segment", F.explode(around))
               .withColumn("query_part", part(query_parts)).withColumn("row_part", every(row_parts)))
    found = (queries.groupBy(*by).cogroup(rows.groupBy(*by))
             .applyInArrow(_nearest(k), "query_id long, vec_id long, score double").distinct())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
