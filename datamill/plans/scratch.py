"""Output folders for jobs that write files and read them back."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from datamill.config import checkpoint_dir


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's output, under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "datamill-output", f"{name}-{uuid.uuid4().hex}")
