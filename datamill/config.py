"""Shared settings: size bounds for broadcasts and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a frame may have to be shipped to every executor as a
# broadcast. Frames are only broadcast after their size has been counted (or
# is bounded by a parameter such as k centroids or a bucket count).
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from the SparkContext or ``spark.checkpoint.dir``. Only
    when neither is set and the master is local (tests, laptops) is a private
    temporary folder chosen; on a cluster an unset folder is an error, because
    a machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "so iterative jobs can cut their lineage"
            )
        configured = tempfile.mkdtemp(prefix="datamill-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used by iterative jobs (Lloyd rounds, Apriori levels, id dictionaries) so
    that a lost executor recomputes from the last checkpoint, not from scratch,
    and so the logical plan does not grow with every round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counted, not guessed)."""
    return df.limit(limit + 1).count() <= limit
