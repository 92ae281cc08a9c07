"""A key holding a third of all rows is spread over several tasks and every result stays whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from datamill.operators import partitions
from datamill.operators.skew import hot_keys, join_in_blocks, split_hot_join


def test_hot_key_is_split_across_tasks(spark):
    # Observe the shuffle join itself: no broadcast of the small side, no merging of small partitions.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                           "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_split(spark)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _check_split(spark):
    n = 30000
    big = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("k"),
        F.col("id").alias("v"))
    other = spark.range(1000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"), F.col("id").alias("w")) \
        .unionByName(spark.createDataFrame([("hot", -1)], "k string, w long"))
    hot = {r["k"] for r in hot_keys(big, ["k"], rows_per_task=1000).collect()}
    assert hot == {"hot"}
    joined = split_hot_join(big, other, "k", rows_per_task=600)
    unsplit = big.join(other, "k").filter(F.col("k") == "hot").groupBy(F.spark_partition_id()).count().collect()
    assert len(unsplit) == 1
    assert joined.count() == n
    hot_rows = joined.filter(F.col("k") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(hot_rows) >= 4
    assert max(r["count"] for r in hot_rows) < n // 3 // 2
    plain = big.join(other, "k")
    assert sorted(map(tuple, joined.select("k", "v", "w").collect())) == sorted(map(tuple, plain.select("k", "v", "w").collect()))


def test_hot_key_bucket_load_is_whole(spark):
    lines = spark.range(9000).select(F.when(F.col("id") % 3 == 0, F.lit("laim")).otherwise(
        (F.col("id") % 50).cast("string")).alias("item"))
    load = partitions.hash_bucket_load(lines, "item", 64, "lines").collect()
    assert sum(r["lines"] for r in load) == 9000 and len(load) == 64


def test_keys_are_split_by_rows_whatever_their_share(spark):
    df = spark.range(30000).select(F.when(F.col("id") < 250, F.lit("small share")).otherwise(
        (F.col("id") % 400).cast("string")).alias("k"), "id")
    hot = {r["k"]: r["_nsalt"] for r in hot_keys(df, ["k"], rows_per_task=100).collect()}
    assert hot == {"small share": 3}


def test_blocks_pair_every_row_once_and_bound_each_task(spark):
    rows = spark.range(900).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 200).cast("string")).alias("k"), "id")
    counts = rows.groupBy("k").agg(F.count("*").alias("n"))
    left, right = rows.withColumnRenamed("id", "a"), rows.withColumnRenamed("id", "b")
    met = join_in_blocks(left, right, "k", counts, "n", block_rows=50)
    assert sorted(map(tuple, met.select("k", "a", "b").collect())) == sorted(map(tuple, left.join(right, "k").collect()))
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = met.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert sum(r["count"] for r in tasks) == 300 * 300
