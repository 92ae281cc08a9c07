"""Parquet tables, one file or folder per table name under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can read (local, HDFS, S3, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark finished writing; none if there is no such path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, "*/_SUCCESS"))
    return [status.getPath().getParent().getName() for status in found or []]


def stream_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a file stream finds table ``name``'s files.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from its parent with the file's name
    as the pattern (a file stream always watches a folder).
    """
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return path, "*.parquet"
    return base_dir, os.path.basename(path)
