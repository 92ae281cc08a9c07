"""Readers for the inputs the jobs receive: Parquet tables, CSV and text files, and streams."""

from datamill.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
