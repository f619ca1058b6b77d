"""Jobs over fetched listing pages and downloaded shelf exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import feeds as fd
from shelfmark.operators import rejects
from shelfmark.sources.bibtex import bibtex_entries as split_bibtex
from shelfmark.tables import read_table


def _exports(spark, root):
    return read_table(spark, root, "bib_exports", "seq", "feed_id", "fetched_at", "content")


def _pages(spark, root):
    return read_table(spark, root, "shelf_pages", "page_id", "url", "html")


def _register(spark, root):
    return read_table(spark, root, "accession_register")


def payload_guard(spark: SparkSession, root: str) -> DataFrame:
    """Every download, accepted or rejected as an HTML or security-check page."""
    return fd.guard_payloads(_exports(spark, root)).select("seq", "feed_id", "accepted", "reason")


def last_good_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the newest accepted export, falling back past failed downloads."""
    return fd.newest_accepted(_exports(spark, root))


def bibtex_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every export split into BibTeX entries with key, fields and validity."""
    return split_bibtex(_exports(spark, root))


def arrival_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every valid export entry as the register's three basic columns."""
    return fd.arrival_rows(_exports(spark, root))


def arrivals_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """Within each export, the first entry of each accession number."""
    return fd.first_per_key(fd.arrival_rows(_exports(spark, root)))


def new_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Entries of accepted exports whose accession number the register lacks."""
    return fd.new_arrivals(_exports(spark, root), _register(spark, root).select("acc_no"))


def shelf_links(spark: SparkSession, root: str) -> DataFrame:
    """The new-arrivals shelf number found on every crawled listing page."""
    return fd.shelf_links(_pages(spark, root))


def link_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Every shelf number carried by listing-page links, in page order."""
    return fd.link_parameters(_pages(spark, root))


def sync_register(spark: SparkSession, root: str, shelf: str | None = None) -> DataFrame:
    """Accessions the newest accepted export of the new-arrivals shelf adds."""
    return fd.sync_rows(_pages(spark, root), _exports(spark, root),
                        _register(spark, root).select("acc_no"), shelf)


def register_union(spark: SparkSession, root: str) -> DataFrame:
    """The grown register: existing rows followed by the synced arrivals."""
    return fd.register_union(_register(spark, root), sync_register(spark, root))


def rejected_input(spark: SparkSession, root: str) -> DataFrame:
    """Everything the catalogue's jobs cannot read: lookup lines, downloads and export entries, each with its reason."""
    return rejects.rejected_items(read_table(spark, root, "lookup_lines", "seq", "line"), _exports(spark, root))
