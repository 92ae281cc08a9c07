"""Count the tokens of every document in flat token files (separator scan).

Such files hold nothing but token ids, each document's followed by an end-of-document id; there is no
index. Files are cut into blocks, each block is searched for the separator in one vectorised step, and
a running sum over the blocks of a file joins the documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20  # bytes; a multiple of the size of an id


def _separators(end_id: int, dtype: str):
    """Tokens of each block and the positions of its separators."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, blocks, data = batch.columns
            counts, ends = [], []
            for block in data:
                ids = np.frombuffer(block.as_buffer(), dtype)
                counts.append(len(ids))
                ends.append(np.flatnonzero(ids == end_id))
            yield pa.RecordBatch.from_arrays(
                [files, blocks, pa.array(counts, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "block", "tokens", "ends"])

    return find


def count_document_tokens(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2") -> DataFrame:
    """Tokens of each document in the flat token files under ``path``.

    ``dtype`` is the ids' numpy type (2 or 4 bytes). Returns ``file``, ``start`` (the document's first token in
    its file) and ``n_tokens``, the separator not counted. Consecutive separators enclose empty documents. Tokens
    after a file's last separator are a document that was not closed; they count as one. Empty files hold no
    documents. A length that is no multiple of the id's size is an error. Spark reads a file of up to 2 GB at a
    time; files of some hundred MB keep tasks small.
    """
    size = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    whole = F.when(F.col("length") % size == 0, F.col("content")).otherwise(
        F.raise_error(F.concat(F.lit("incomplete token id at the end of "), "path")).cast("binary"))
    blocks = (files.select(F.col("path").alias("file"), whole.alias("content"), "length")
              .select("file", "content", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / BLOCK))).alias("block"))
              .select("file", "block", F.substring("content", F.col("block") * BLOCK + 1, F.lit(BLOCK)).alias("data")))
    found = blocks.mapInArrow(_separators(end_id, dtype), "file string, block long, tokens long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (found.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
              .withColumn("last_end", F.col("first") + F.element_at("ends", F.when(F.size("ends") > 0, -1)))
              .withColumn("open", F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)))  # where the open document began
              .withColumn("final", F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()))
    ends = F.transform("ends", lambda end: end + F.col("first"))
    rest = F.col("first") + F.col("tokens")
    begun = F.coalesce(F.col("last_end") + 1, F.col("open"))
    unclosed = F.when(F.col("final") & (begun < rest), F.array(rest)).otherwise(F.array().cast("array<bigint>"))
    ends = F.concat(ends, unclosed)
    starts = F.concat(F.array("open"), F.transform(ends, lambda end: end + 1))
    return (placed.select("file", F.explode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("document"))
            .where("document.end is not null")
            .select("file", F.col("document.start").alias("start"), (F.col("document.end") - F.col("document.start")).alias("n_tokens")))
