"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the data makes one task do a third of the work. ``split_hot_join``
cuts each key with more than ``rows_per_task`` rows into sub-keys of about that
size by a deterministic hash of the row, and copies the other side's rows of
that key once per sub-key; other keys join as usual. There is at most one such
key in every ``rows_per_task`` rows, which keeps the broadcast list of them
small: a million keys for 10^12 rows.

``join_in_blocks`` is for keys with many rows on both sides, where the work
grows with the product: it cuts both sides, and each two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

_SALT = "_salt"
_NSALT = "_nsalt"

ROWS_PER_TASK = 1_000_000
# Rows of one key that a task pairs with as many of the other side: 25 million pairs.
BLOCK_ROWS = 5_000


def hot_from_counts(counts: DataFrame, keys: Sequence[str], count_col: str,
                    rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, and into how many sub-keys to cut them."""
    return counts.filter(F.col(count_col) > rows_per_task).select(
        *keys, F.ceil(F.col(count_col) / rows_per_task).cast("int").alias(_NSALT))


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """As :func:`hot_from_counts`, counting the rows of ``df`` first."""
    return hot_from_counts(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), keys, "_n", rows_per_task)


def _row_hash(df: DataFrame, keys: Sequence[str]) -> F.Column:
    """Any deterministic function of the row spreads a hot key; map columns cannot be hashed."""
    return F.xxhash64(*([f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)] or keys))


def split_hot_join(
    big: DataFrame,
    other: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``big.join(other, on, how)`` with the hot keys of ``big`` spread over several tasks.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept). The result has
    exactly the rows of the plain join. ``hot`` (from :func:`hot_from_counts`)
    may be passed when the per-key counts are known.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    hot = F.broadcast(hot_keys(big, keys, rows_per_task) if hot is None else hot)
    salted_big = big.join(hot, keys, "left").withColumn(
        _SALT, F.when(F.col(_NSALT).isNull(), F.lit(0)).otherwise(F.pmod(_row_hash(big, keys), F.col(_NSALT))).cast("int")
    ).drop(_NSALT)
    copies = F.when(F.col(_NSALT).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(_NSALT) - 1))
    salted_other = other.join(hot, keys, "left").withColumn(_SALT, F.explode(copies)).drop(_NSALT)
    return salted_big.join(salted_other, keys + [_SALT], how).drop(_SALT)


def deal_in_blocks(left: DataFrame, right: DataFrame, key: str, counts: DataFrame, count_col: str,
                   block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with block numbers, and the columns to join on instead of ``key``.

    No more than about ``block_rows`` squared pairs of a key then meet in a task. ``counts`` has the rows per key
    of the larger side. How the block numbers reach the rows is left to Spark, which broadcasts them when they are few.
    """
    blocks = counts.filter(F.col(count_col) > block_rows).select(
        key, F.ceil(F.col(count_col) / block_rows).cast("int").alias("_blocks"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        n = F.coalesce(F.col("_blocks"), F.lit(1))
        return (side.join(blocks, key, "left").withColumn(own, F.pmod(_row_hash(side, [key]), n).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), n - 1))).drop("_blocks"))

    return dealt(left, "_i", "_j"), dealt(right, "_j", "_i"), [key, "_i", "_j"]


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, counts: DataFrame, count_col: str,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``left.join(right, key)`` by :func:`deal_in_blocks`."""
    left, right, keys = deal_in_blocks(left, right, key, counts, count_col, block_rows)
    return left.join(right, keys).drop("_i", "_j")
