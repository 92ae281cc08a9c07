"""Lloyd's k-means on sparse long-form vectors (doc_id, term, weight), entirely in DataFrames.

Centroids are a long-form frame too, so they may grow with the vocabulary.
Squared distances use ``|x|^2 - 2 x.c + |c|^2``: the centroid frame is pivoted
to one row per term holding the k weights (k is small), joined to the
document terms on the term (broadcast when its counted size allows), and one
aggregate per document yields ``|x|^2`` and the k dot products. Documents
without terms are the zero vector and are carried from the document list.

Each round checkpoints the assignment and the centroids, so the plan does not
grow with the number of rounds and a lost executor costs at most one round.

Where the centroids fit in a matrix that every task can hold, the rounds run by
:mod:`datamill.operators.lloyd` instead, which needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datamill.config import BROADCAST_ROW_LIMIT, cut_lineage
from datamill.operators import lloyd
from datamill.operators.ids import dense_ids
from datamill.operators.skew import hot_keys, split_hot_join

# Seed of the hash order that picks the starting documents.
DEFAULT_SEED = 20181031


def seed_documents(docs: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """The k documents with the smallest md5('<seed>:<doc_id>'), numbered 1..k in that order.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k and a merge,
    so no task sorts the whole table.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")))
    top = docs.select("doc_id", digest.alias("_d")).orderBy("_d", "doc_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy("_d", "doc_id")).cast("int").alias("cluster"), "doc_id")


def seed_centroids(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    """cluster, term, weight of the seed documents' vectors."""
    return vectors.join(F.broadcast(seeds), "doc_id").select("cluster", "term", "weight")


def _centroid_columns(centroids: DataFrame, k: int) -> DataFrame:
    """One row per term with the weight in each of the k centroids (0 where absent)."""
    cols = [F.sum(F.when(F.col("cluster") == j, F.col("weight")).otherwise(F.lit(0.0))).alias(f"_c{j}") for j in range(1, k + 1)]
    return centroids.groupBy("term").agg(*cols)


def centroid_stats(centroids: DataFrame) -> tuple[dict[int, float], int]:
    """Squared norm of each centroid and the total number of centroid rows (k small rows)."""
    rows = centroids.groupBy("cluster").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("cc"), F.count(F.lit(1)).alias("n")).collect()
    return {int(r["cluster"]): float(r["cc"]) for r in rows}, sum(int(r["n"]) for r in rows)


def assign_clusters(vectors: DataFrame, docs: DataFrame, centroids: DataFrame, k: int,
                    stats: tuple[dict[int, float], int] | None = None) -> DataFrame:
    """doc_id, cluster (nearest, ties to the lowest number), distance_sq for every document.

    Distances are compared at 9 decimal places so that summation order cannot
    split equal documents between clusters. The pivoted centroids are
    broadcast when the centroid frame has at most ``BROADCAST_ROW_LIMIT`` rows
    (its row count bounds the pivot's), else joined by a shuffle on the term.
    """
    cc, n_rows = centroid_stats(centroids) if stats is None else stats
    return _assign_wide(vectors, docs, _centroid_columns(centroids, k), k, cc, n_rows)


def _assign_wide(vectors: DataFrame, docs: DataFrame, wide: DataFrame, k: int,
                 cc: dict[int, float], n_rows: int, hot_terms: DataFrame | None = None) -> DataFrame:
    if n_rows <= BROADCAST_ROW_LIMIT:
        joined = vectors.join(F.broadcast(wide), "term", "left")
    else:
        # Centroids too large to ship: shuffle on the term, spreading terms found in many documents.
        hot = hot_keys(vectors, ["term"]) if hot_terms is None else hot_terms
        joined = split_hot_join(vectors, wide, "term", "left", hot=hot)
    per_doc = joined.groupBy("doc_id").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("_xx"),
        *[F.sum(F.col("weight") * F.coalesce(F.col(f"_c{j}"), F.lit(0.0))).alias(f"_dot{j}") for j in range(1, k + 1)])
    all_docs = docs.select("doc_id").join(per_doc, "doc_id", "left")
    xx = F.coalesce(F.col("_xx"), F.lit(0.0))
    dists = [F.greatest(F.lit(0.0), xx - 2 * F.coalesce(F.col(f"_dot{j}"), F.lit(0.0)) + F.lit(cc.get(j, 0.0)))
             for j in range(1, k + 1)]
    best = F.array_min(F.array(*[F.struct(F.round(d, 9).alias("r"), F.lit(j).alias("cluster"), d.alias("d"))
                                 for j, d in enumerate(dists, start=1)]))
    return all_docs.select("doc_id", best["cluster"].cast("int").alias("cluster"), best["d"].alias("distance_sq"))


def _wide_stats(wide: DataFrame, k: int) -> tuple[dict[int, float], int]:
    """Squared norm of each centroid and the number of pivoted rows, in one small job."""
    row = wide.agg(F.count(F.lit(1)).alias("n"),
                   *[F.coalesce(F.sum(F.col(f"_c{j}") * F.col(f"_c{j}")), F.lit(0.0)).alias(f"cc{j}")
                     for j in range(1, k + 1)]).first()
    return {j: float(row[f"cc{j}"]) for j in range(1, k + 1)}, int(row["n"])


def _update_wide(vectors: DataFrame, assignment: DataFrame, old: DataFrame, k: int,
                 sizes: dict[int, int]) -> DataFrame:
    """Member means in pivoted form; columns of empty clusters are taken from ``old``."""
    joined = vectors.join(assignment.select("doc_id", "cluster"), "doc_id")
    cols = []
    for j in range(1, k + 1):
        m = sizes.get(j, 0)
        total = F.sum(F.when(F.col("cluster") == j, F.col("weight")).otherwise(F.lit(0.0)))
        cols.append((total / F.lit(float(m)) if m else F.lit(0.0)).alias(f"_c{j}"))
    new = joined.groupBy("term").agg(*cols)
    empty = [j for j in range(1, k + 1) if not sizes.get(j, 0)]
    if empty:
        prior = old.select("term", *[F.col(f"_c{j}").alias(f"_o{j}") for j in empty])
        new = new.join(prior, "term", "full_outer").select(
            "term", *[(F.coalesce(F.col(f"_o{j}"), F.lit(0.0)) if j in empty else F.coalesce(F.col(f"_c{j}"), F.lit(0.0))).alias(f"_c{j}")
                      for j in range(1, k + 1)])
    nonzero = None
    for j in range(1, k + 1):
        c = F.col(f"_c{j}") != 0
        nonzero = c if nonzero is None else (nonzero | c)
    return new.filter(nonzero)


def _long_form(wide: DataFrame, k: int) -> DataFrame:
    """cluster, term, weight rows (non-zero weights) of pivoted centroids."""
    entries = F.array(*[F.struct(F.lit(j).alias("cluster"), F.col(f"_c{j}").alias("weight")) for j in range(1, k + 1)])
    return wide.select("term", F.explode(entries).alias("_e")).select(
        F.col("_e.cluster").cast("int").alias("cluster"), "term", F.col("_e.weight").alias("weight")).filter(
        F.col("weight") != 0)


def update_centroids(vectors: DataFrame, assignment: DataFrame, old: DataFrame,
                     sizes: dict[int, int] | None = None) -> DataFrame:
    """Mean vector of each cluster's members (absent terms count as 0); an empty cluster keeps ``old``.

    ``sizes`` (members per cluster) may be passed when already known. Rows with
    weight 0 are dropped: they carry no information in a sparse vector.
    """
    if sizes is None:
        sizes = {int(r[0]): int(r[1]) for r in assignment.groupBy("cluster").count().collect()}
    members = F.lit(None).cast("double")
    for j, m in sizes.items():
        members = F.when(F.col("cluster") == j, F.lit(float(m))).otherwise(members)
    sums = vectors.join(assignment.select("doc_id", "cluster"), "doc_id").groupBy("cluster", "term").agg(
        F.sum("weight").alias("_s"))
    new = sums.select("cluster", "term", (F.col("_s") / members).alias("weight"))
    kept = old.filter(~F.col("cluster").isin(*[j for j, m in sizes.items() if m > 0]))
    return new.unionByName(kept).filter(F.col("weight") != 0)


@dataclass
class LloydResult:
    assignment: DataFrame  # doc_id, cluster, distance_sq to the final centroids
    centroids: DataFrame  # cluster, term, weight
    rounds: int


def kmeans_lloyd(vectors: DataFrame, docs: DataFrame, k: int = 5, max_iter: int = 20,
                 seed: int = DEFAULT_SEED, seeds: DataFrame | None = None) -> LloydResult:
    """Seeded Lloyd iterations until no document changes cluster or ``max_iter`` rounds,
    then a final assignment to the final centroids.

    ``seeds`` (cluster, doc_id) overrides the hash-order choice of starting documents.
    """
    return kmeans_lloyd_for(vectors, docs, [k], max_iter, seed, seeds)[0]


def kmeans_lloyd_for(vectors: DataFrame, docs: DataFrame, counts: Sequence[int], max_iter: int = 20,
                     seed: int = DEFAULT_SEED, seeds: DataFrame | None = None) -> list[LloydResult]:
    """:func:`kmeans_lloyd` for each of several cluster counts; those whose centroids fit in memory share their rounds."""
    vectors = vectors.select("doc_id", "term", "weight").persist()
    seeds = cut_lineage(seed_documents(docs, max(counts), seed) if seeds is None else seeds)
    ids = cut_lineage(dense_ids(vectors, "term"))
    n_terms = ids.count()
    most = lloyd.CELLS if n_terms <= BROADCAST_ROW_LIMIT else 0
    together: list[list[int]] = []  # places in counts
    for place, k in enumerate(counts):
        if together and n_terms * (k + sum(counts[p] for p in together[-1])) <= most:
            together[-1].append(place)
        else:
            together.append([place])
    results: dict[int, LloydResult] = {}
    points = None
    for places in together:
        if n_terms * counts[places[0]] > most:
            k = counts[places[0]]
            results[places[0]] = _lloyd_by_joins(vectors, docs, k, max_iter, seeds.filter(F.col("cluster") <= k))
            continue
        points = lloyd.points(vectors, docs, ids).persist() if points is None else points
        placed, centroids, rounds = lloyd.cluster(points, n_terms, seeds, [counts[p] for p in places], max_iter)
        for run, place in enumerate(places):
            results[place] = LloydResult(placed.filter(F.col("run") == run).drop("run"), lloyd.long_form(centroids[run], ids), rounds[run])
    if points is not None:
        points.unpersist()
    vectors.unpersist()
    return [results[place] for place in range(len(counts))]


def _lloyd_by_joins(vectors: DataFrame, docs: DataFrame, k: int, max_iter: int, seeds: DataFrame) -> LloydResult:
    """Lloyd iterations for centroids of any size."""
    vectors = vectors.repartition("doc_id").persist()
    docs = docs.select("doc_id").repartition("doc_id").persist()
    # Centroids stay pivoted (term, _c1.._ck) between rounds, so no round re-pivots them.
    wide = cut_lineage(_centroid_columns(seed_centroids(vectors, seeds), k))
    cc, n_rows = _wide_stats(wide, k)
    prev = None
    rounds = 0
    for _ in range(max_iter):
        rounds += 1
        cur = _assign_wide(vectors, docs, wide, k, cc, n_rows)
        if prev is not None:
            cur = cur.join(prev.select("doc_id", F.col("cluster").alias("_prev")), "doc_id")
        else:
            cur = cur.withColumn("_prev", F.lit(None).cast("int"))
        cur = cut_lineage(cur.withColumn("_changed", F.coalesce(F.col("_prev") != F.col("cluster"), F.lit(True))))
        # One small job gives both the cluster sizes and the number of changed documents.
        per = cur.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), F.count_if("_changed").alias("c")).collect()
        sizes = {int(r["cluster"]): int(r["m"]) for r in per}
        cur = cur.select("doc_id", "cluster", "distance_sq")
        if sum(int(r["c"]) for r in per) == 0:
            break
        wide = cut_lineage(_update_wide(vectors, cur, wide, k, sizes))
        cc, n_rows = _wide_stats(wide, k)
        prev = cur
    final = cut_lineage(_assign_wide(vectors, docs, wide, k, cc, n_rows))
    centroids = cut_lineage(_long_form(wide, k))
    vectors.unpersist()
    docs.unpersist()
    return LloydResult(final, centroids, rounds)


def top_terms(weights: DataFrame, group: str, value: str, n: int = 10) -> DataFrame:
    """Per ``group``: rank, term, value of the ``n`` terms with the largest non-zero ``value``,
    ties by term descending (values compared at 9 decimal places)."""
    w = Window.partitionBy(group).orderBy(F.round(F.col(value), 9).desc(), F.col("term").desc())
    ranked = weights.filter(F.col(value) != 0).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(group, F.col("rank").cast("int").alias("rank"), "term", value)


def wssse(assignment: DataFrame) -> DataFrame:
    """Within-cluster sum of squared errors: one row, ``WSSSE``."""
    return assignment.agg(F.coalesce(F.sum("distance_sq"), F.lit(0.0)).alias("WSSSE"))


def cluster_summary(assignment: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """One row per cluster 1..k: size, error (sum of squared distances) and its top terms in rank order."""
    spark = assignment.sparkSession
    stats = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"), F.sum("distance_sq").alias("_err"))
    listed = terms.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
    ids = spark.range(1, k + 1).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(stats, "cluster", "left").join(listed, "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("_size"), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.col("_err"), F.lit(0.0)).alias("error"),
        F.coalesce(F.transform("_t", lambda s: s["term"]), F.array().cast("array<string>")).alias("terms"),
    )
