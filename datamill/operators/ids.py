"""Dense integer ids for string keys, numbered in key order without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datamill.config import cut_lineage

_LOW33 = (1 << 33) - 1


def dense_ids(keys: DataFrame, key: str, group: str | None = None, id_col: str = "id") -> DataFrame:
    """Number the distinct ``key`` values 1, 2, 3, ... in ascending binary order (per ``group``).

    The keys are range-partitioned and sorted within partitions; each row gets
    its index inside its partition; the layout is checkpointed so that it cannot
    change between the two passes; per-partition counts (one row per partition)
    give each partition its starting offset. No task ever holds more than one
    partition of keys, and the mapping does not depend on input order.
    """
    order = [group, key] if group else [key]
    distinct = keys.select(*order).distinct()
    ranged = (distinct.repartitionByRange(*order).sortWithinPartitions(*order)
              .select(*order, F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW33)).alias("_local")))
    ranged = cut_lineage(ranged)
    part_keys = ["_pid"] + ([group] if group else [])
    sizes = ranged.groupBy(*part_keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    # One row per (partition, group): tiny, so an unpartitioned running sum is cheap.
    w = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part_keys, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = ranged.join(F.broadcast(offsets), part_keys)
    return joined.select(*order, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int").alias(id_col))
