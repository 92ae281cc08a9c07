"""Hard negatives for contrastive training (segment summary filtering).

For an anchor vector, its positives are the nearest vectors of its own label, and the hard negatives of a
positive are the nearest vectors of other labels that are close to it in score but not above it. Every
vector is stored with the mean and deviation of its segments: over a segment, the product of two vectors
lies within the product of their means plus or minus the product of their deviations. Pairs that such
bounds rule out, first over the whole vector and then over ever shorter segments, are never scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datamill.llm.storage import written

SEGMENTS = (1, 2, 4, 8)  # of each level of summaries
ROWS, ANCHORS = 32768, 4096  # vectors and anchors that a task compares
_LONGEST = 2.0**31  # products of shorter vectors fit 64 bits
_STORED = "vec_id long, label long, anchor boolean, size int, vector array<long>, summary array<float>"
_POSITIVES = "anchor_id long, positive_id long, score long"
_NEGATIVES = "anchor_id long, positive_id long, negative_id long, positive_score long, score long"


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Means, then deviations, of the segments of every level, each times the root of its segment's length.

    The dot product of two rows' means plus or minus that of their deviations then bounds the dot product
    of the vectors, for the columns of any level (``level_columns``).
    """
    means, deviations = [], []
    for parts in SEGMENTS:
        for segment in np.array_split(vectors.astype(float), parts, axis=1):
            if segment.shape[1]:
                means.append(segment.mean(axis=1) * np.sqrt(segment.shape[1]))
                deviations.append(segment.std(axis=1) * np.sqrt(segment.shape[1]))
            else:
                means.append(np.zeros(len(vectors)))
                deviations.append(np.zeros(len(vectors)))
    return np.stack(means + deviations, axis=1).astype(np.float32)


def level_columns() -> Iterator[tuple[slice, slice]]:
    """Columns of the means and of the deviations of every level of ``summaries``."""
    begin, half = 0, sum(SEGMENTS)
    for parts in SEGMENTS:
        yield slice(begin, begin + parts), slice(half + begin, half + begin + parts)
        begin += parts


def _stored(scale: int):
    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, anchors, vectors = (c.to_pylist() for c in batch.columns)
            sizes = np.array([len(v) if v and None not in v else 0 for v in vectors])
            for size in np.unique(sizes[sizes > 0]).tolist():
                some = np.flatnonzero(sizes == size)
                values = np.array([vectors[i] for i in some], float)
                with np.errstate(over="ignore", invalid="ignore"):
                    values = np.floor(values * scale)
                    fits = np.isfinite(values).all(axis=1) & (np.sqrt((values * values).sum(axis=1)) < _LONGEST)
                some, values = some[fits], values[fits].astype(np.int64)
                kept = summaries(values)
                ends = np.arange(len(some) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in some], pa.int64()), pa.array([labels[i] for i in some], pa.int64()),
                     pa.array([anchors[i] for i in some], pa.bool_()), pa.array(np.full(len(some), size, np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends * size), pa.array(values.ravel())),
                     pa.ListArray.from_arrays(pa.array(ends * kept.shape[1]), pa.array(kept.ravel()))],
                    names=["vec_id", "label", "anchor", "size", "vector", "summary"])

    return stored


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy())


def _possible(a: np.ndarray, b: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Pairs of summaries ``a`` and ``b`` whose vectors may have a product of ``least`` to ``most`` (one for each of ``a``)."""
    possible = np.ones((len(a), len(b)), bool)
    size = np.sqrt((a[:, :1] ** 2 + a[:, sum(SEGMENTS)][:, None] ** 2).astype(float))  # lengths of the vectors
    other = np.sqrt(float((b[:, 0].astype(float) ** 2 + b[:, sum(SEGMENTS)].astype(float) ** 2).max(initial=0)))
    slack = 1 + 1e-5 * size * other  # summaries are rounded
    for mean, deviation in level_columns():
        i, j = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        if not len(i):
            break
        middle, around = a[i][:, mean] @ b[j][:, mean].T, a[i][:, deviation] @ b[j][:, deviation].T
        possible[np.ix_(i, j)] &= (middle + around >= least[i, None] - slack[i]) & (middle - around <= most[i, None] + slack[i])
    return possible


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; floating point is faster and exact up to 53 bits."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


class _Best:
    """The ``k`` largest scores seen for each of ``n`` searches, equal ones by smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.which, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(n, -np.inf)  # the k-th score of each search that has as many

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, which: np.ndarray) -> None:
        i, j = np.nonzero(allowed & (scores >= self.least[which][:, None]))
        which, ids, scores = (np.r_[old, new] for old, new in zip((self.which, self.ids, self.scores), (which[i], ids[j], scores[i, j])))
        order = np.lexsort((ids, -scores, which))
        which, ids, scores = which[order], ids[order], scores[order]
        place = np.arange(len(which)) - np.searchsorted(which, which)
        keep = place < self.k
        self.least[which[place == self.k - 1]] = scores[place == self.k - 1]
        self.which, self.ids, self.scores = which[keep], ids[keep], scores[keep]


def _blocks(anchors: pa.Table, rows: pa.Table, same: bool):
    """Runs of anchors of one label, each with the rows of that label or of all others, in order of id."""
    labels, other = anchors["label"].to_numpy(), rows["label"].to_numpy()
    for label in np.unique(labels):
        mine, theirs = np.flatnonzero(labels == label), np.flatnonzero((other == label) == same)
        for low in range(0, len(mine), 256):
            yield mine[low: low + 256], [theirs[start: start + 4096] for start in range(0, len(theirs), 4096)]


def _positives(k: int):
    def positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            (a_ids, a, a_kept), (ids, x, kept) = ((t["vec_id"].to_numpy(), _matrix(t["vector"]), _matrix(t["summary"])) for t in (anchors, rows))
            for mine, parts in _blocks(anchors, rows, True):
                best = _Best(len(mine), k)
                for part in parts:
                    possible = _possible(a_kept[mine], kept[part], best.least, np.full(len(mine), np.inf))
                    possible &= a_ids[mine][:, None] != ids[part][None, :]
                    i, j = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
                    best.add(_products(a[mine[i]], x[part[j]]), possible[np.ix_(i, j)], ids[part[j]], i)
                out.append((a_ids[mine[best.which]], best.ids, best.scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["anchor_id", "positive_id", "score"])

    return positives


def _negatives(k: int, percent: int):
    def negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            (a_ids, a, a_kept), (ids, x, kept) = ((t["vec_id"].to_numpy(), _matrix(t["vector"]), _matrix(t["summary"])) for t in (anchors, rows))
            positives = anchors["positives"].to_pylist()
            for mine, parts in _blocks(anchors, rows, False):
                found = [(n, p["positive_id"], p["score"]) for n, i in enumerate(mine.tolist()) for p in positives[i] if p["score"] >= 0]
                if not found:
                    continue
                of, positive, most = (np.array(c, np.int64) for c in zip(*found))
                floor = np.array([-(-percent * p // 100) for p in most.tolist()], np.int64)
                best = _Best(len(of), k)
                for part in parts:
                    # an anchor's pairs matter if they may serve any of its positives
                    least, highest = np.full(len(mine), np.inf), np.full(len(mine), -np.inf)
                    np.minimum.at(least, of, np.maximum(floor, best.least))
                    np.maximum.at(highest, of, most)
                    possible = _possible(a_kept[mine], kept[part], least, highest)
                    i, j = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
                    if not len(i):
                        continue
                    scores = _products(a[mine[i]], x[part[j]])
                    searches = np.flatnonzero(np.isin(of, i))
                    scores = scores[np.searchsorted(i, of[searches])]
                    best.add(scores, (scores >= floor[searches, None]) & (scores <= most[searches, None]), ids[part[j]], searches)
                out.append((a_ids[mine[of[best.which]]], positive[best.which], best.ids, most[best.which], best.scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "negative_id", "positive_score", "score"])

    return negatives


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its ``positives`` nearest vectors of the same label.

    ``vectors`` has ``vec_id`` (long, unique), ``label`` (integer) and ``embedding``; rows where ``is_anchor`` holds
    are the anchors. Every component x counts as floor(``scale`` * x), so that scores (inner products) are exact
    integers; higher scores come first, equal ones by smaller ``vec_id``. Negatives are the first rows of another
    label whose score is at most the positive's and at least ``percent`` per cent of it. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, a null label, a null or empty vector or a null or non-finite component take no part, nor do
    vectors whose scaled length reaches 2^31. Vectors of different lengths are not compared. A positive with a
    negative score has no negatives. Other columns are ignored.
    """
    stored = written(vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.col("embedding").cast("array<double>")).mapInArrow(_stored(scale), _STORED), "summarised-vectors")
    total, asked = stored.agg(F.count("*"), F.count_if("anchor")).first()
    row_parts, anchor_parts = max(1, -(-total // ROWS)), max(1, -(-asked // ANCHORS))
    by = ["size", "row_part", "anchor_part"]

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    rows = dealt(stored.drop("anchor"), "row_part", row_parts, "anchor_part", anchor_parts)
    anchors = stored.where("anchor").drop("anchor").toDF("vec_id", "label", "size", "vector", "summary")  # apart from the rows' columns

    def compared(anchors: DataFrame, search, schema: str) -> DataFrame:
        return (dealt(anchors, "anchor_part", anchor_parts, "row_part", row_parts).groupBy(*by)
                .cogroup(rows.groupBy(*by)).applyInArrow(search, schema))

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = (compared(anchors, _positives(positives), _POSITIVES).withColumn("place", F.row_number().over(nearest))
              .where(F.col("place") <= positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")))
    with_positives = anchors.join(written(chosen, "positives"), F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "negative_id")
    return (compared(with_positives, _negatives(negatives, percent), _NEGATIVES).withColumn("rank", F.row_number().over(hardest))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))
