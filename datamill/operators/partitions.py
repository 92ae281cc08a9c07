"""Partition layout and key skew: where rows land under a given partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.functions.hashing import hash_bucket


def partition_profile(df: DataFrame, n: int | None = None, by: str | None = None) -> DataFrame:
    """Rows in each physical partition: as scanned, round-robin into ``n`` or hashed by ``by``.

    The layout is Spark's real one. For ``by`` the rows stay where they are: they are counted per key,
    and each key's partition follows from the hash that Spark partitions by.
    """
    if by is not None:
        n = n or df.rdd.getNumPartitions()
        per_key = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.groupBy(F.pmod(F.hash(by), F.lit(n)).alias("partition")).agg(F.sum("_n").alias("rows"))
    if n is not None:
        df = df.repartition(n)
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def hash_bucket_load(df: DataFrame, key: str, n: int = 2, name: str = "rows") -> DataFrame:
    """Rows each of ``n`` buckets receives when ``df`` is split by the JVM string hash of ``key``.

    Rows are first counted per distinct key (partial aggregation before the
    shuffle absorbs hot keys), then only the distinct keys are hashed and their
    counts summed per bucket. Every bucket 0..n-1 appears, empty ones with 0.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    per_bucket = per_key.groupBy(hash_bucket(F.col(key), n).alias("bucket")).agg(F.sum("_n").alias("_rows"))
    spark = df.sparkSession
    buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(per_bucket, "bucket", "left").select(
        "bucket", F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias(name)
    )
