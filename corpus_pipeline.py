"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, base_dir) and returns what it keeps, with the columns of ``documents``;
the last returns packed sequences. ``run`` writes every stage's result as Parquet to the shared checkpoint
folder and reads it again, so a failed stage starts from the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.llm.contamination import find_benchmark_items
from datamill.llm.languages import identify_languages
from datamill.llm.lines import remove_repeated_lines
from datamill.llm.near_duplicates import near_duplicates
from datamill.llm.packing import pack_documents
from datamill.llm.storage import written
from datamill.sources.tables import read_table


def _hidden(docs: DataFrame, *names: str) -> dict[str, str]:
    """Other names for columns of ``docs`` that an operator would replace."""
    return {name: f"{name} of the input" for name in names if name in docs.columns}


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the labelled documents have.

    Null and empty texts have no letters. Repeated rows are judged alike. Without any labelled text there is nothing to
    judge by, and all documents stay.
    """
    if docs.where("lang is not null and text is not null and text != ''").isEmpty():
        return docs
    hidden = _hidden(docs, "language")
    docs = docs.withColumnsRenamed(hidden)
    known = identify_languages(docs, docs).where(~F.col("language.rejected")).select(*docs.columns)
    return known.withColumnsRenamed({new: old for old, new in hidden.items()})


def new_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut runs of three lines that occurred before; drop documents of which nothing is left.

    Texts without such lines stay as they are, null and empty ones too. Of repeated documents of three lines or more
    the one with the smallest id stays.
    """
    hidden = _hidden(docs, "n_lines", "n_removed")
    columns = docs.columns
    cut = remove_repeated_lines(docs.withColumnsRenamed(hidden)).where("n_removed = 0 or text != ''")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    cut = cut.withColumn("n_chars", length).drop("n_lines", "n_removed")
    return cut.withColumnsRenamed({new: old for old, new in hidden.items()}).select(*columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, similarity 0.8).

    Null and empty texts are like nothing and stay.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``; null and empty texts, in either table, match nothing."""
    leaks = find_benchmark_items(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens; the tokenizer is in the folder that TOKENIZER_DIR names.

    Null and empty texts give only the id that ends a document.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", new_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
