"""Corpus jobs over a folder of tables: each takes (spark, base_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datamill.llm.contamination import find_benchmark_items
from datamill.llm.languages import identify_languages
from datamill.llm.licences import scan_licences
from datamill.llm.lines import remove_repeated_lines
from datamill.llm.near_duplicates import near_duplicates
from datamill.llm.neighbors import nearest_neighbors
from datamill.llm.packing import pack_documents
from datamill.llm.passages import remove_repeated_passages
from datamill.llm.storage import fresh_folder
from datamill.llm.suffixes import remove_repeated_strings
from datamill.llm.token_alignment import align_tokenizers, weigh_links
from datamill.llm.warc import read_archives, resolve_revisits, write_archives
from datamill.sources.tables import read_table


def embedding_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return nearest_neighbors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the edits between them."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of documents at a similarity of 0.8 over four-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle=4)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents, picked by id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.rejected").alias("rejected"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing passages of 50 words found in earlier documents leaves, as digests."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing strings of 100 bytes that occurred before leaves, as digests."""
    return remove_repeated_strings(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, one row per piece with a checksum of its ids.

    The tokenizer's file is found in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without runs of three lines that occurred before, with line counts."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, links judged by the whole corpus.

    Both tokenizers are found in the folder that TOKENIZER_DIR names.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokenizers(read_table(spark, base_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages written to archives that hold every payload once, and what the archives say about them."""
    pages = read_table(spark, base_dir, "pages")
    path = fresh_folder(pages, "archives")
    write_archives(pages, path)
    return resolve_revisits(read_archives(spark, path))
