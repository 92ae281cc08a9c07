"""Frequent-itemset jobs over basket lines, review words and post hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.config import cut_lineage
from datamill.functions.text import hashtags, tokens
from datamill.operators import itemsets as I
from datamill.operators import partitions
from datamill.operators.posts import parse_posts
from datamill.sinks import reports
from datamill.sources import read_table

# Default support as a fraction of the number of baskets, per source.
BASKET_SUPPORT = 0.03
REVIEW_SUPPORT = 0.3
HASHTAG_SUPPORT = 0.01


def _baskets(spark: SparkSession, base_dir: str, support: int | None = None) -> tuple[DataFrame, int, int]:
    """Basket sets (cached), their number and ``support``, by default 3% of that number."""
    baskets = I.basket_sets(read_table(spark, base_dir, "basket_lines")).persist()
    n = baskets.count()
    return baskets, n, support or I.default_support(n, BASKET_SUPPORT)


def basket_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sorted items of each basket."""
    return I.basket_sets(read_table(spark, base_dir, "basket_lines"))


def frequent_single_items(spark: SparkSession, base_dir: str, support: int | None = None) -> DataFrame:
    """Items in at least ceil(3% of baskets) baskets."""
    baskets, _, s = _baskets(spark, base_dir, support)
    return I.frequent_items(baskets, s)


def frequent_item_pair_support(spark: SparkSession, base_dir: str, support: int | None = None) -> DataFrame:
    """Support of every pair of frequent single items, below the threshold included."""
    baskets, _, s = _baskets(spark, base_dir, support)
    return I.pair_support(baskets, s)


def son_frequent_itemsets(spark: SparkSession, base_dir: str, support: int | None = None) -> DataFrame:
    """All itemsets in at least ceil(3% of baskets) baskets, by SON."""
    baskets, n, s = _baskets(spark, base_dir, support)
    return I.son(baskets, s, n)


def association_rules(spark: SparkSession, base_dir: str, confidence: float = 0.5, support: int | None = None) -> DataFrame:
    """Rules between items of frequent sets, with support, confidence and lift."""
    baskets, n, s = _baskets(spark, base_dir, support)
    return I.association_rules(cut_lineage(I.son(baskets, s, n)), n, confidence)


def basket_item_suggestions(spark: SparkSession, base_dir: str, k: int = 5, confidence: float = 0.5, support: int | None = None) -> DataFrame:
    """For every basket, up to ``k`` items it lacks that the association rules foretell with most confidence."""
    baskets, n, s = _baskets(spark, base_dir, support)
    rules = cut_lineage(I.association_rules(cut_lineage(I.son(baskets, s, n)), n, confidence))
    return I.suggest_items(baskets, rules, k)


def apriori_itemsets_upto(spark: SparkSession, base_dir: str, max_size: int = 3, support: int | None = None) -> DataFrame:
    """Frequent itemsets of at most ``max_size`` items, level by level."""
    baskets, _, s = _baskets(spark, base_dir, support)
    return I.apriori(baskets, s, max_size)


def son_local_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SON pass 1: sets frequent in at least one chunk at the chunk's scaled threshold."""
    baskets, n, s = _baskets(spark, base_dir)
    singles = I.frequent_items(baskets, s)
    return I.son_candidates(I.restrict_to_items(baskets, singles), s, n)


def itemset_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The itemset report: one line per size, each followed by a blank line."""
    return reports.itemset_report_lines(son_frequent_itemsets(spark, base_dir))


def itemset_job(spark: SparkSession, lines_path: str, support: int, out_path: str, method: str = "son") -> DataFrame:
    """Whole job on headerless ``basket,item`` text lines: mine and write the report."""
    from datamill.sources.files import read_basket_lines

    baskets = I.basket_sets(read_basket_lines(spark, lines_path)).persist()
    found = I.frequent_itemsets(baskets, support, method, n_baskets=baskets.count())
    reports.write_itemset_report(found, out_path)
    return found


def review_word_itemsets(spark: SparkSession, base_dir: str, support: int | None = None) -> DataFrame:
    """Word sets in at least ceil(30%) of the non-empty reviews, each review a basket of its words."""
    docs = read_table(spark, base_dir, "review_docs")
    words = docs.select(F.col("doc_id").cast("string").alias("basket_id"),
                        F.array_sort(F.array_distinct(tokens(F.col("text")))).alias("items"))
    baskets = words.filter(F.size("items") > 0).persist()
    n = baskets.count()
    return I.son(baskets, support or I.default_support(n, REVIEW_SUPPORT), n)


def hashtag_cooccurrence_itemsets(spark: SparkSession, base_dir: str, support: int | None = None) -> DataFrame:
    """Hashtag sets used together in at least ceil(1%) of the posts that carry tags."""
    posts = parse_posts(read_table(spark, base_dir, "feed_posts")).filter(F.col("valid"))
    tags = posts.select("post_id", F.explode(hashtags(F.col("text"))).alias("item"))
    baskets = tags.groupBy(F.col("post_id").cast("string").alias("basket_id")).agg(
        F.array_sort(F.collect_set("item")).alias("items")).persist()
    n = baskets.count()
    return I.son(baskets, support or I.default_support(n, HASHTAG_SUPPORT), n)


def basket_item_bucket_load(spark: SparkSession, base_dir: str, n: int = 64) -> DataFrame:
    """Basket lines per bucket when split by the JVM string hash of the item into ``n``."""
    lines = read_table(spark, base_dir, "basket_lines").select("item")
    load = partitions.hash_bucket_load(lines, "item", n, "lines")
    total = load.agg(F.sum("lines")).scalar()
    return load.select("bucket", "lines", F.try_divide(F.col("lines"), total).alias("share"))


_BASKETS_SQL = """
baskets AS (
  SELECT basket_id, list_sort(list_distinct(list(item))) AS items
  FROM basket_lines WHERE item IS NOT NULL AND item <> '' GROUP BY basket_id
), nb AS (SELECT count(*) AS b, CAST(ceil(0.03 * count(*) - 1e-9) AS BIGINT) AS s FROM baskets
), occ AS (
  SELECT DISTINCT basket_id, item FROM basket_lines WHERE item IS NOT NULL AND item <> ''
), singles AS (
  SELECT item, count(*) AS support FROM occ GROUP BY item HAVING count(*) >= (SELECT greatest(s, 1) FROM nb)
)"""

BASKET_SETS_SQL = """
SELECT basket_id, list_sort(list_distinct(list(item))) AS items,
       CAST(len(list_distinct(list(item))) AS INTEGER) AS size
FROM basket_lines WHERE item IS NOT NULL AND item <> '' GROUP BY basket_id"""

FREQUENT_SINGLE_ITEMS_SQL = "WITH" + _BASKETS_SQL + " SELECT item, CAST(support AS BIGINT) AS support FROM singles"

FREQUENT_ITEM_PAIR_SUPPORT_SQL = "WITH" + _BASKETS_SQL + """, fo AS (
  SELECT o.* FROM occ o JOIN singles USING (item)
), pc AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
  FROM fo a JOIN fo b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY 1, 2
)
SELECT a.item AS item_a, b.item AS item_b, CAST(coalesce(pc.n, 0) AS BIGINT) AS support
FROM singles a JOIN singles b ON a.item < b.item
LEFT JOIN pc ON pc.item_a = a.item AND pc.item_b = b.item"""


def _levels_sql(max_level: int = 8, baskets_sql: str | None = None) -> str:
    """Frequent itemsets of sizes 1..max_level by joins of per-basket occurrences.

    Level k extends each basket's occurrences of frequent (k-1)-sets by a larger
    item of the same basket. The statement is complete for inputs whose largest
    frequent set has at most ``max_level`` items; the jobs have no such limit.
    """
    parts = ["WITH" + (baskets_sql or _BASKETS_SQL) + """, fo AS (
  SELECT o.* FROM occ o JOIN singles USING (item)
), o1 AS (SELECT basket_id, [item] AS items, item AS last FROM fo
), l1 AS (SELECT [item] AS items, support AS n FROM singles)"""]
    for k in range(2, max_level + 1):
        parts.append(f""", c{k} AS (
  SELECT o.basket_id, list_append(o.items, f.item) AS items, f.item AS last
  FROM o{k - 1} o JOIN fo f ON f.basket_id = o.basket_id AND f.item > o.last
), l{k} AS (
  SELECT items, count(*) AS n FROM c{k} GROUP BY items HAVING count(*) >= (SELECT s FROM nb)
), o{k} AS (
  SELECT c.* FROM c{k} c SEMI JOIN l{k} USING (items)
)""")
    union = " UNION ALL ".join(f"SELECT items, {k} AS size, n FROM l{k}" for k in range(1, max_level + 1))
    parts.append(f", allsets AS ({union})")
    return "".join(parts)


_LEVELS_SQL = _levels_sql()

_REVIEW_BASKETS_SQL = """
occ AS (
  SELECT DISTINCT doc_id AS basket_id, tok AS item
  FROM (SELECT doc_id, unnest(string_split(text, ' ')) AS tok FROM review_docs) WHERE tok <> ''
), nb AS (SELECT count(DISTINCT basket_id) AS b, CAST(ceil(0.3 * count(DISTINCT basket_id) - 1e-9) AS BIGINT) AS s FROM occ
), singles AS (
  SELECT item, count(*) AS support FROM occ GROUP BY item HAVING count(*) >= (SELECT greatest(s, 1) FROM nb)
)"""

VALID_POSTS_SQL = """
SELECT post_id, received_at, payload::JSON AS j FROM feed_posts
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.text') = 'VARCHAR'"""

_HASHTAG_BASKETS_SQL = f"""
vp AS ({VALID_POSTS_SQL}
), occ AS (
  SELECT DISTINCT post_id AS basket_id, lower(tok) AS item
  FROM (SELECT post_id, unnest(string_split(j->>'text', ' ')) AS tok FROM vp) WHERE tok LIKE '#%'
), nb AS (SELECT count(DISTINCT basket_id) AS b, CAST(ceil(0.01 * count(DISTINCT basket_id) - 1e-9) AS BIGINT) AS s FROM occ
), singles AS (
  SELECT item, count(*) AS support FROM occ GROUP BY item HAVING count(*) >= (SELECT greatest(s, 1) FROM nb)
)"""

REVIEW_WORD_ITEMSETS_SQL = _levels_sql(12, _REVIEW_BASKETS_SQL) + """
SELECT items, CAST(size AS INTEGER) AS size, CAST(n AS BIGINT) AS support FROM allsets"""

HASHTAG_COOCCURRENCE_ITEMSETS_SQL = _levels_sql(8, _HASHTAG_BASKETS_SQL) + """
SELECT items, CAST(size AS INTEGER) AS size, CAST(n AS BIGINT) AS support FROM allsets"""

SON_FREQUENT_ITEMSETS_SQL = _LEVELS_SQL + """
SELECT items, CAST(size AS INTEGER) AS size, CAST(n AS BIGINT) AS support FROM allsets"""

ASSOCIATION_RULES_SQL = _LEVELS_SQL + """, split AS (
  SELECT items, n, unnest(items) AS consequent FROM allsets WHERE size > 1
), rules AS (
  SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, n FROM split
)
SELECT r.antecedent, r.consequent, CAST(r.n AS BIGINT) AS support, r.n / a.n AS confidence,
       r.n / a.n * (SELECT b FROM nb) / c.n AS lift
FROM rules r JOIN allsets a ON a.items = r.antecedent JOIN allsets c ON c.items = [r.consequent]
WHERE r.n / a.n >= 0.5"""

APRIORI_ITEMSETS_UPTO_SQL = _LEVELS_SQL + """
SELECT items, CAST(size AS INTEGER) AS size, CAST(n AS BIGINT) AS support FROM allsets WHERE size <= 3"""

ITEMSET_REPORT_LINES_SQL = _LEVELS_SQL + """, lines AS (
  SELECT size, string_agg('(' || array_to_string(items, ',') || ')', ', ' ORDER BY items) AS line
  FROM allsets GROUP BY size
)
SELECT CAST(size * 2 - 1 AS INTEGER) AS line_no, line FROM lines
UNION ALL SELECT CAST(size * 2 AS INTEGER), '' FROM lines"""

BASKET_ITEM_BUCKET_LOAD_SQL = None  # set below from the shared hash expression


def _bucket_load_sql() -> str:
    from datamill.plans.survey import JVM_HASH_DUCKDB

    return f"""
WITH keyed AS (SELECT item, count(*) AS n FROM basket_lines GROUP BY item),
hashed AS (
  SELECT CAST(((({JVM_HASH_DUCKDB.format(s='item')}) % 64) + 64) % 64 AS INTEGER) AS bucket, n FROM keyed
), per AS (
  SELECT b.range AS bucket, coalesce(sum(h.n), 0) AS lines
  FROM range(64) b LEFT JOIN hashed h ON h.bucket = b.range GROUP BY b.range
)
SELECT CAST(bucket AS INTEGER) AS bucket, CAST(lines AS BIGINT) AS lines,
       lines / (SELECT sum(lines) FROM per) AS share FROM per"""


BASKET_ITEM_BUCKET_LOAD_SQL = _bucket_load_sql()

BASKET_ITEM_SUGGESTIONS_SQL = "WITH rules AS (" + ASSOCIATION_RULES_SQL + "), held AS (" + BASKET_SETS_SQL + """), foretold AS (
  SELECT basket_id, consequent AS item, max(confidence) AS confidence FROM held JOIN rules
  ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY ALL
)
SELECT basket_id, CAST(rk AS INTEGER) AS rank, item, confidence FROM (
  SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, item) AS rk FROM foretold)
WHERE rk <= 5"""
