"""Shelf feeds: pick the new-arrivals shelf, accept downloads, merge new accessions.

Every step works on whole tables (all crawled pages, all downloaded exports),
so a sync over many libraries or shelves is one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.links import shelf_parameter
from shelfmark.functions.text import WHITESPACE, strip_whitespace
from shelfmark.sources.bibtex import bibtex_entries
from shelfmark.sources.html import anchors

DEFAULT_SHELF = "393"
NEW_ARRIVALS_LABEL = "new arrivals"


def guard_payloads(exports: DataFrame) -> DataFrame:
    """Add ``reason`` ('html', 'security_check' or null) and ``accepted`` to exports.

    HTML: the content, after leading white space, starts with '<'.  Security
    check: the content contains 'Security Check' (case-sensitive).  An empty
    content is accepted.
    """
    reason = (F.when(F.col("content").rlike(f"^{WHITESPACE}*<"), F.lit("html"))
              .when(F.col("content").contains("Security Check"), F.lit("security_check")))
    return exports.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def newest_accepted(exports: DataFrame) -> DataFrame:
    """Per feed: the newest accepted export's seq and fetch time, and whether it fell back."""
    guarded = guard_payloads(exports)
    order = F.struct("fetched_at", "seq")
    per_feed = guarded.groupBy("feed_id").agg(
        F.max_by(F.struct("seq", "fetched_at"), F.when(F.col("accepted"), order)).alias("_good"),
        F.max_by("accepted", order).alias("_latest_ok"))
    return per_feed.select(
        "feed_id", F.col("_good")["seq"].alias("seq"), F.col("_good")["fetched_at"].alias("fetched_at"),
        (F.col("_good").isNotNull() & ~F.col("_latest_ok")).alias("fell_back"))


def arrival_rows(exports: DataFrame) -> DataFrame:
    """Valid entries as register rows: seq, entry_pos, acc_no, title, author (trimmed, '' if missing)."""
    entries = bibtex_entries(exports).filter("is_valid")

    def field(name):
        return F.coalesce(strip_whitespace(F.try_element_at(F.col("fields"), F.lit(name))), F.lit(""))

    return entries.select("seq", "entry_pos", strip_whitespace("bib_id").alias("acc_no"),
                          field("title").alias("title"), field("author").alias("author"))


def first_per_key(rows: DataFrame) -> DataFrame:
    """Within each export, the first entry (lowest entry_pos) of each accession number."""
    first = rows.groupBy("seq", "acc_no").agg(
        F.min_by(F.struct("entry_pos", "title", "author"), "entry_pos").alias("_e"))
    return first.select("seq", F.col("_e")["entry_pos"].alias("entry_pos"), "acc_no",
                        F.col("_e")["title"].alias("title"), F.col("_e")["author"].alias("author"))


def not_in_register(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Rows whose acc_no equals no register acc_no exactly (register values untrimmed)."""
    stored = register.select(F.col("acc_no").alias("_stored")).filter(F.col("_stored").isNotNull())
    return rows.join(stored, F.col("acc_no") == F.col("_stored"), "left_anti")


def new_arrivals(exports: DataFrame, register: DataFrame) -> DataFrame:
    """For every accepted export, its first entries whose accession number is new."""
    accepted = guard_payloads(exports).filter("accepted").select("seq", "content")
    return not_in_register(first_per_key(arrival_rows(accepted)), register)


def shelf_links(pages: DataFrame, label: str = NEW_ARRIVALS_LABEL, default: str = DEFAULT_SHELF) -> DataFrame:
    """Per page: the shelf number of its first matching link that carries one, else ``default``."""
    links = anchors(pages)
    matching = links.filter(F.lower("text").contains(label.lower()) & F.col("href").contains("shelfnumber="))
    first = matching.groupBy("page_id").agg(F.min_by(shelf_parameter("href"), "anchor_pos").alias("_shelf"))
    out = pages.select("page_id").join(first, "page_id", "left")
    return out.select("page_id", F.coalesce("_shelf", F.lit(default)).alias("shelf_id"),
                      F.col("_shelf").isNotNull().alias("found"))


def link_parameters(pages: DataFrame) -> DataFrame:
    """Every shelf number carried by a page's links, numbered in document order."""
    from pyspark.sql import Window
    links = anchors(pages).filter(F.col("href").contains("shelfnumber="))
    order = Window.partitionBy("page_id").orderBy("anchor_pos")
    return links.select("page_id", F.row_number().over(order).cast("int").alias("link_pos"),
                        shelf_parameter("href").alias("value"))


def sync_rows(pages: DataFrame, exports: DataFrame, register: DataFrame, shelf: str | None = None,
              label: str = NEW_ARRIVALS_LABEL, default: str = DEFAULT_SHELF) -> DataFrame:
    """Accessions the newest accepted export of the shelf adds to the register.

    The shelf is ``shelf`` when given, else the one found on the page with the
    lowest page_id.  Columns: acc_no, title, author, feed_seq, entry_pos.
    """
    if shelf is None:
        first_page = pages.agg(F.min("page_id").alias("page_id"))
        chosen = shelf_links(pages.join(first_page, "page_id", "left_semi"), label, default)
        shelf_col = chosen.select(F.col("shelf_id").alias("_shelf"))
    else:
        shelf_col = exports.sparkSession.range(1).select(F.lit(shelf).alias("_shelf"))
    # One row: the chosen shelf.
    feed = exports.join(F.broadcast(shelf_col), F.col("feed_id") == F.col("_shelf"), "left_semi")
    newest = newest_accepted(feed).filter(F.col("seq").isNotNull()).select("seq")
    chosen_export = exports.join(newest, "seq", "left_semi").select("seq", "content")
    rows = not_in_register(first_per_key(arrival_rows(chosen_export)), register)
    return rows.select("acc_no", "title", "author", F.col("seq").alias("feed_seq"), "entry_pos")


REGISTER_COLUMNS = ("acc_no", "title", "author", "edition_volume", "publisher_info", "book_no",
                    "acc_date", "price")


def register_union(register: DataFrame, arrivals: DataFrame) -> DataFrame:
    """All register rows followed by the arrivals, aligned to the register's columns."""
    reg = register.select(F.lit("register").alias("origin"), F.col("seq").alias("pos"),
                          *[F.col(c) for c in REGISTER_COLUMNS])
    arr = arrivals.select(F.lit("arrival").alias("origin"), F.col("entry_pos").cast("bigint").alias("pos"),
                          "acc_no", "title", "author",
                          *[F.lit(None).cast("string").alias(c) for c in REGISTER_COLUMNS[3:]])
    return reg.unionByName(arr)
