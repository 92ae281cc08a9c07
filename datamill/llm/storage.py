"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from datamill.config import checkpoint_dir


def fresh_folder(df: DataFrame, name: str) -> str:
    """A new folder for one table, under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(df.sparkSession), "datamill-llm", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later jobs start from the files, so a lost executor costs them nothing that is already written.
    """
    path = fresh_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
