"""Named tables of a catalogue folder.

A catalogue folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select columns early so Parquet scans read only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "accession_register", "bib_exports", "shelf_pages", "provider_volumes",
    "provider_responses", "lookup_lines", "catalog_books", "book_vectors",
    "search_requests", "search_log", "text_index",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from folder ``root``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
