"""Readers for raw text exports: survey CSV, rating CSV, basket lines and documents.

These accept the files as delivered (header CSVs with quoted fields, headerless
comma lines, one document per line) and return the same columns as the Parquet
tables, so every operator works on either.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files with a header, as text columns; quoted fields may span lines.

    Spark's own reader takes such a file whole, in one task. Here all lines are read in parallel, and only those of
    records that span lines are gathered. A line with an odd number of quotes opens such a record or closes it, so
    the number of these lines in the blocks before tells where a block of the file begins.

    A quote within a quoted field is doubled. An empty field is null, a quoted empty one is empty text. Lines end in a
    line feed, with or without a carriage return; empty lines are skipped. All files have the first one's columns, and
    fields that a record lacks are null. After a quote that is never closed, the rest of the file is one record.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value", (quotes % 2).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd")).select(  # a row for each block
        "file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy("file", "block").orderBy("line")
    turns = F.col("before") + F.sum("odd").over(above) - F.col("odd")
    placed = lines.join(blocks, ["file", "block"]).select(
        "file", "block", "line", "value", "odd", turns.alias("turns"), ((F.col("block") == 0) & (F.row_number().over(above) == 1)).alias("header"))
    alone = (F.col("turns") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    spanning = placed.where(~alone).groupBy("file", F.floor(F.col("turns") / 2)).agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"), F.max("header").alias("header"))
    records = placed.where(alone).select("value", "header").unionByName(spanning.select("value", "header")).where(~F.col("header"))
    columns = spark.read.csv(path, header=True, multiLine=True, escape='"').columns
    # whatever text stands for null must not be a field's own
    options = {"escape": '"', "multiLine": "true", "nullValue": uuid.uuid4().hex,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    record = F.regexp_replace("value", "\r$", "")
    fields = F.from_csv(record, F.lit(", ".join(f"_{i} string" for i in range(len(columns)))), options)
    return records.where(record != "").select(fields.alias("r")).select(
        *[F.col(f"r._{i}").alias(name) for i, name in enumerate(columns)])


def read_survey_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("country", "salary", "salary_type"),
    respondent: str | None = None,
) -> DataFrame:
    """Read a survey export by its header; ``columns`` names its country, salary and pay-period columns, in that order.

    With ``respondent``, the name of its id column, the ids come first as ``respondent_id``.
    """
    df = read_csv_records(spark, path)
    ids = [F.col(f"`{respondent}`").cast("bigint").alias("respondent_id")] if respondent else []
    return df.select(*ids, *[F.col(f"`{c}`").alias(name) for c, name in zip(columns, ("country", "salary", "salary_type"), strict=True)])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id,business_id,stars`` lines by position.

    Every line is read as data (no header handling by the reader), so a header
    line repeated anywhere in the file is kept as a row with ``user_id`` equal
    to ``'user_id'`` and null stars; :func:`datamill.operators.ratings.load_rating_files`
    drops it. Later fields are ignored.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), ",")
    return lines.select(
        F.get(parts, 0).alias("user_id"),
        F.get(parts, 1).alias("business_id"),
        F.get(parts, 2).try_cast("double").alias("stars"),
    )


def read_basket_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``basket,item`` lines; fields after the second are ignored."""
    parts = F.split(F.col("value"), ",")
    return spark.read.text(path).select(
        F.get(parts, 0).alias("basket_id"), F.get(parts, 1).alias("item")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One document per line, with a ``doc_id`` that is unique but not dense.

    ``monotonically_increasing_id`` depends on the file split, so callers that
    reuse the ids across passes should checkpoint the result once
    (:func:`datamill.config.cut_lineage`), which also keeps them stable if an
    executor is lost.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("doc_id"), F.col("value").alias("text")
    )
