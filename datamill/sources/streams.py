"""Unbounded sources of text lines and post records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """A stream of text lines as (ts, text).

    ``fmt`` is any Structured Streaming source that yields a ``value`` column
    (``text`` files landing in a folder, ``socket`` with host and port options,
    ``kafka`` with its options). Lines carry no event time, so each is stamped
    with its arrival (``current_timestamp()``); windows over such a stream are
    windows of arrival time.
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    lines = reader.load(path) if path is not None else reader.load()
    return lines.select(F.current_timestamp().alias("ts"), F.col("value").cast("string").alias("text"))
