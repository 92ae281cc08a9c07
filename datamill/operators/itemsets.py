"""Exact frequent-itemset mining on baskets: level-wise Apriori, SON and FP-Growth.

Support is an absolute, inclusive basket count and an item repeated in a
basket counts once. All three methods return the same rows
(``items`` sorted ascending, ``size``, ``support``); they differ in how work
is spread:

* ``apriori`` grows itemsets one item per level, entirely in DataFrames. Each
  level extends the per-basket occurrences of the previous level's frequent
  sets, keeps the pruned candidates and counts them with one aggregate; the
  occurrence table stays partitioned by basket and is checkpointed per level.
* ``son`` finds sets frequent within bounded chunks of baskets at a
  proportionally scaled threshold (pass 1, in parallel tasks), then counts
  every candidate over all baskets (pass 2) and keeps those reaching the
  threshold. A set frequent overall is frequent in at least one chunk, so
  nothing is missed.
* ``fpgrowth`` is ``pyspark.ml.fpm.FPGrowth``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datamill.config import cut_lineage, fits_broadcast
from datamill.operators.chunk_apriori import chunk_frequent_itemsets
from datamill.operators.ids import dense_ids
from datamill.operators.skew import hot_from_counts, split_hot_join

ITEMSET_SCHEMA = "items array<string>, size int, support bigint"


def basket_sets(lines: DataFrame, basket: str = "basket_id", item: str = "item") -> DataFrame:
    """Distinct items of each basket, sorted; null and empty items are ignored."""
    valid = lines.filter(F.col(item).isNotNull() & (F.col(item) != ""))
    return valid.groupBy(F.col(basket).alias("basket_id")).agg(
        F.array_sort(F.collect_set(item)).alias("items")).withColumn("size", F.size("items"))


def default_support(n_baskets: int, fraction: float) -> int:
    """``ceil(fraction * baskets)``, at least 1."""
    return max(1, math.ceil(fraction * n_baskets - 1e-9))


def item_support(baskets: DataFrame) -> DataFrame:
    """Number of baskets containing each item (partial aggregation absorbs hot items)."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("support"))


def frequent_items(baskets: DataFrame, support: int) -> DataFrame:
    """Items in at least ``support`` baskets."""
    return item_support(baskets).filter(F.col("support") >= support)


def restrict_to_items(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets with only the given items kept (arrays stay sorted); empty baskets dropped.

    ``items`` holds distinct items with their basket ``support``; it is
    broadcast when its counted size allows, otherwise the join splits the hot
    items, read off that support.
    """
    exploded = baskets.select("basket_id", F.explode("items").alias("item"))
    keep = items.select("item")
    if fits_broadcast(keep):
        kept = exploded.join(F.broadcast(keep), "item", "left_semi")
    else:
        kept = split_hot_join(exploded, keep, "item", hot=hot_from_counts(items, ["item"], "support"))
    return kept.groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))


def _ordered_pairs(items: DataFrame) -> DataFrame:
    """Every pair (item_a < item_b) of the distinct ``item`` values of a small frame.

    Items are numbered in key order by range partitions plus offsets; item
    number i is paired with numbers i+1..n by a generator and an equi-join, so
    no cross join is planned and no task sorts all items.
    """
    indexed = cut_lineage(dense_ids(items.select("item"), "item", id_col="idx"))
    n = indexed.agg(F.max("idx")).scalar()
    right = indexed.select(F.col("item").alias("item_b"), F.col("idx").alias("_j"))
    left = indexed.select(F.col("item").alias("item_a"),
                          F.explode(F.sequence(F.col("idx") + 1, F.greatest(n, F.col("idx") + 1))).alias("_j"))
    return left.join(right, "_j").filter(F.col("item_a") < F.col("item_b")).drop("_j")


def pair_support(baskets: DataFrame, support: int) -> DataFrame:
    """Support of every unordered pair of frequent single items, including pairs below ``support``."""
    singles = cut_lineage(frequent_items(baskets, support))
    all_pairs = _ordered_pairs(singles)
    restricted = restrict_to_items(baskets, singles)
    arr = F.col("items")
    nn = F.size(arr)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(nn - 2, F.lit(0))),
        lambda i: F.transform(F.slice(arr, i + 2, F.greatest(nn - i - 1, F.lit(1))),
                              lambda b: F.struct(F.get(arr, i).alias("item_a"), b.alias("item_b")))))
    counted = (restricted.filter(nn >= 2).select(F.explode(pairs).alias("p")).select("p.item_a", "p.item_b")
               .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_n")))
    return all_pairs.join(counted, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("support"))


def _candidates_from(level: DataFrame, k: int) -> DataFrame:
    """Size-k candidates from the frequent (k-1)-sets: prefix join, then all-subsets pruning."""
    if k == 2:
        singles = level.select(F.get(F.col("items"), 0).alias("item"))
        return _ordered_pairs(singles).select(F.array("item_a", "item_b").alias("items"))
    pre = F.slice(F.col("items"), 1, k - 2)
    last = F.get(F.col("items"), k - 2)
    a = level.select(pre.alias("prefix"), last.alias("x"))
    b = level.select(pre.alias("prefix"), last.alias("y"))
    cands = a.join(b, "prefix").filter(F.col("x") < F.col("y")).select(
        F.concat("prefix", F.array("x", "y")).alias("items"))
    # Every (k-1)-subset must be frequent: drop one position at a time and look it up.
    subsets = cands.select("items", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("d")).select(
        "items", F.filter("items", lambda _, i: i != F.col("d") - 1).alias("sub"))
    found = subsets.join(level.select(F.col("items").alias("sub")), "sub", "left_semi")
    return found.groupBy("items").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == k).select("items")


def apriori(baskets: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """Level-wise frequent itemsets up to ``max_size`` (all sizes when None).

    Level k extends each basket's occurrences of frequent (k-1)-sets by the
    basket's larger items, keeps pruned candidates and counts them. Baskets and
    occurrences are both hash-partitioned by basket and checkpointed, so the
    per-level join between them needs no shuffle; only the counts shuffle,
    after partial aggregation.
    """
    singles = cut_lineage(frequent_items(baskets, support))
    levels = [singles.select(F.array("item").alias("items"), F.lit(1).alias("size"), "support")]
    restricted = cut_lineage(restrict_to_items(baskets, singles).repartition("basket_id"))
    occ = restricted.select("basket_id", F.explode("items").alias("_x")).select("basket_id", F.array("_x").alias("set"))
    level = levels[0].select("items")
    k = 2
    while max_size is None or k <= max_size:
        cands = cut_lineage(_candidates_from(level, k))
        if cands.isEmpty():
            break
        last = F.get(F.col("set"), k - 2)
        grown = occ.join(restricted, "basket_id").select(
            "basket_id", "set", F.explode(F.filter("items", lambda x: x > last)).alias("_x"))
        grown = grown.select("basket_id", F.concat("set", F.array("_x")).alias("set"))
        c = cands.withColumnRenamed("items", "set")
        grown = grown.join(F.broadcast(c) if fits_broadcast(c) else c, "set", "left_semi")
        counts = cut_lineage(grown.groupBy("set").agg(F.count(F.lit(1)).alias("support"))
                             .filter(F.col("support") >= support))
        if counts.isEmpty():
            break
        levels.append(counts.select(F.col("set").alias("items"), F.lit(k).alias("size"), "support"))
        keep = counts.select("set")
        occ = cut_lineage(grown.join(F.broadcast(keep) if fits_broadcast(keep) else keep, "set", "left_semi"))
        level = counts.select(F.col("set").alias("items"))
        k += 1
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("items", F.col("size").cast("int").alias("size"), F.col("support").cast("bigint").alias("support"))


def son_candidates(baskets: DataFrame, support: int, n_baskets: int, chunk_baskets: int = 20000,
                   max_size: int | None = None) -> DataFrame:
    """SON pass 1: sets frequent in at least one chunk at the chunk's scaled threshold.

    Baskets are hashed into ``ceil(n_baskets / chunk_baskets)`` chunks, so a
    chunk's size is bounded whatever the data size; a chunk's threshold is
    ``max(1, ceil(support * chunk size / n_baskets))``. Returns distinct
    ``items`` with ``size`` and ``chunks``, the number of chunks it was found in.
    """
    n_chunks = max(1, math.ceil(n_baskets / max(1, chunk_baskets)))
    chunked = baskets.select(F.pmod(F.xxhash64("basket_id"), F.lit(n_chunks)).alias("chunk"), "items")
    total = max(1, n_baskets)

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        threshold = max(1, math.ceil(support * len(pdf) / total - 1e-9))
        found = chunk_frequent_itemsets([list(x) for x in pdf["items"]], threshold, max_size)
        return pd.DataFrame({"items": [list(s) for s in found], "size": [len(s) for s in found]})

    local_sets = chunked.groupBy("chunk").applyInPandas(local, "items array<string>, size int")
    return local_sets.groupBy("items").agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("chunks"))


def count_support(baskets: DataFrame, candidates: DataFrame, singles: DataFrame) -> DataFrame:
    """SON pass 2: the number of baskets containing each candidate (``items`` column).

    Each candidate is keyed on its rarest item (from ``singles``: item,
    support); a basket is tested only against candidates keyed on one of its
    items, by array containment, and hits are counted per candidate.
    """
    ranked = candidates.select("items", F.explode("items").alias("item")).join(singles, "item")
    key = ranked.groupBy("items").agg(F.min(F.struct("support", "item")).alias("_k")).select(
        "items", F.col("_k.item").alias("item"))
    exploded = baskets.select(F.col("items").alias("basket_items"), F.explode("items").alias("item"))
    if fits_broadcast(key):
        joined = exploded.join(F.broadcast(key), "item")
    else:
        joined = split_hot_join(exploded, key, "item", hot=hot_from_counts(singles, ["item"], "support"))
    hits = joined.filter(
        F.forall("items", lambda x: F.array_contains(F.col("basket_items"), x)))
    return hits.groupBy("items").agg(F.count(F.lit(1)).alias("support"))


# SON chunks hold at most this many baskets, so one task's local mining stays bounded.
MAX_CHUNK_BASKETS = 200_000


def son(baskets: DataFrame, support: int, n_baskets: int | None = None, chunk_baskets: int = 20000,
        max_size: int | None = None, min_local_support: int = 5) -> DataFrame:
    """Exact frequent itemsets by SON: local candidates per chunk, then one global count.

    A chunk's threshold scales with its share of the baskets; below
    ``min_local_support`` nearly every subset of a basket would become a local
    candidate, so chunks are enlarged (up to ``MAX_CHUNK_BASKETS``) to keep the
    threshold at that level, and when even that is not enough the level-wise
    :func:`apriori`, which never enumerates a basket's subsets, is used instead.
    """
    n_baskets = baskets.count() if n_baskets is None else n_baskets
    if support > n_baskets:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    needed = math.ceil(min_local_support * n_baskets / max(1, support))
    chunk_baskets = max(chunk_baskets, min(needed, MAX_CHUNK_BASKETS))
    if chunk_baskets < n_baskets and support * chunk_baskets / n_baskets < min_local_support:
        return apriori(baskets, support, max_size)
    singles = frequent_items(baskets, support)
    singles = cut_lineage(singles)
    restricted = restrict_to_items(baskets, singles)
    cands = cut_lineage(son_candidates(restricted, support, n_baskets, chunk_baskets, max_size))
    counted = count_support(restricted, cands.select("items"), singles)
    return counted.filter(F.col("support") >= support).select(
        "items", F.size("items").cast("int").alias("size"), F.col("support").cast("bigint"))


def fpgrowth(baskets: DataFrame, support: int, n_baskets: int | None = None) -> DataFrame:
    """Exact frequent itemsets with ``pyspark.ml.fpm.FPGrowth``.

    The fractional threshold is ``(support - 0.5) / n`` so that sets found in
    exactly ``support`` baskets are not lost to rounding.
    """
    from pyspark.ml.fpm import FPGrowth

    n_baskets = baskets.count() if n_baskets is None else n_baskets
    if support > n_baskets or n_baskets == 0:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n_baskets, minConfidence=1.0).fit(
        baskets.select("items"))
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"))


def association_rules(itemsets: DataFrame, n_baskets: int, confidence: float = 0.5) -> DataFrame:
    """Rules 'baskets with the antecedent also hold the consequent' of at least ``confidence``.

    ``itemsets`` (items, size, support) holds every frequent set of ``n_baskets`` baskets. As all parts
    of a frequent set are frequent, the counts of both sides of a rule are looked up there and no
    basket is read again. Returns antecedent (sorted), consequent, support, confidence and lift.
    """
    known = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("_with_antecedent"))
    single = itemsets.filter(F.col("size") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("support").alias("_with_consequent"))
    split = itemsets.filter(F.col("size") > 1).select("items", "support", F.explode("items").alias("consequent"))
    rules = split.select(F.filter("items", lambda x: x != F.col("consequent")).alias("antecedent"), "consequent", "support")
    share = F.col("support") / F.col("_with_antecedent")
    return rules.join(known, "antecedent").join(single, "consequent").filter(share >= confidence).select(
        "antecedent", "consequent", "support", share.alias("confidence"),
        (share * n_baskets / F.col("_with_consequent")).alias("lift"))


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Adds ``rank``: the position of each itemset within its size, by its sorted item list."""
    from pyspark.sql import Window

    w = Window.partitionBy("size").orderBy("items")
    return itemsets.withColumn("rank", F.row_number().over(w).cast("int"))


def frequent_itemsets(baskets: DataFrame, support: int, method: str = "son", max_size: int | None = None,
                      n_baskets: int | None = None) -> DataFrame:
    """Every itemset in at least ``support`` baskets by the chosen method."""
    if method == "son":
        return son(baskets, support, n_baskets, max_size=max_size)
    if method == "apriori":
        return apriori(baskets, support, max_size)
    if method == "fpgrowth":
        out = fpgrowth(baskets, support, n_baskets)
        return out if max_size is None else out.filter(F.col("size") <= max_size)
    raise ValueError(f"unknown method {method!r}")


def suggest_items(baskets: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """basket_id, rank, item, confidence: the ``k`` items that each basket lacks and ``rules`` foretell most surely.

    A rule applies to baskets that hold its whole antecedent. An item foretold by several rules counts with the
    highest confidence; equal ones rank by item. Rules meet baskets on one item of the antecedent, the last in order.
    They are sent to the baskets when their counted number allows, so that no basket is copied for each of its items.
    """
    keyed = rules.select(F.element_at("antecedent", -1).alias("_key"), "antecedent", F.col("consequent").alias("item"), "confidence")
    holding = baskets.select("basket_id", "items", F.explode("items").alias("_key")).join(
        F.broadcast(keyed) if fits_broadcast(keyed) else keyed, "_key")
    applies = F.forall("antecedent", lambda x: F.array_contains("items", x)) & ~F.array_contains("items", F.col("item"))
    best = holding.filter(applies).groupBy("basket_id", "item").agg(F.max("confidence").alias("confidence"))
    w = Window.partitionBy("basket_id").orderBy(F.desc("confidence"), "item")
    return best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("basket_id", "rank", "item", "confidence")
