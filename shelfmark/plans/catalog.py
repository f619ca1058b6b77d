"""Jobs that build the catalogue: parse, transform, deduplicate, load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.books import extract_isbn, join_list, present
from shelfmark.functions import text as txt
from shelfmark.operators import catalog as cat
from shelfmark.operators import dedup
from shelfmark.operators import transform as tr
from shelfmark.sources.jsonl import PAYLOAD_COLUMNS, parse_lines, valid_records
from shelfmark.tables import read_table


def _lines(spark, root):
    return read_table(spark, root, "lookup_lines", "seq", "line")


def _register(spark, root, *cols):
    return read_table(spark, root, "accession_register", *cols)


def register_scan(spark: SparkSession, root: str) -> DataFrame:
    """The register as an all-text table keyed by its input order ``seq``."""
    return _register(spark, root, "seq", "acc_no", "title", "author", "edition_volume",
                     "publisher_info", "book_no", "acc_date", "price")


def jsonl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed enrichment records from every line that is one JSON object."""
    recs = valid_records(_lines(spark, root))
    p = F.col("payload")
    return recs.select("seq", "original_id", "original_title", "original_author", "payload_keys",
                       *[p[c].alias(c) for c in PAYLOAD_COLUMNS], "found")


def matched_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records carrying a non-empty provider payload, whatever their found flag."""
    return tr.matched_records(_lines(spark, root)).select(
        "seq", "original_id", F.col("payload")["google_id"].alias("google_id"))


def extract_isbns(spark: SparkSession, root: str) -> DataFrame:
    """ISBN-13 and ISBN-10 picked from each provider volume's identifier list."""
    vols = read_table(spark, root, "provider_volumes", "google_id", "industry_identifiers")
    return vols.select("google_id",
                       extract_isbn("industry_identifiers", "ISBN_13").alias("isbn_13"),
                       extract_isbn("industry_identifiers", "ISBN_10").alias("isbn_10"))


def join_lists(spark: SparkSession, root: str) -> DataFrame:
    """Provider author and category lists as the catalogue's comma-joined text."""
    vols = read_table(spark, root, "provider_volumes", "google_id", "authors", "categories")
    return vols.select("google_id", join_list("authors").alias("authors"),
                       join_list("categories").alias("categories"))


def register_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per accession number, the last register row winning."""
    return tr.register_last_wins(
        _register(spark, root, "seq", "acc_no", *tr.REGISTER_METADATA))


def merge_register(spark: SparkSession, root: str) -> DataFrame:
    """Register metadata attached to every matched enrichment record."""
    matched = tr.matched_records(_lines(spark, root)).select("seq", "original_id")
    joined = tr.attach_register(matched, _register(spark, root, "seq", "acc_no", *tr.REGISTER_METADATA))
    return joined.select("seq", *tr.REGISTER_METADATA)


def flatten_record(spark: SparkSession, root: str) -> DataFrame:
    """Each matched payload as a flat book record (no rating, no accession number)."""
    return tr.flatten_payload(tr.matched_records(_lines(spark, root)))


def transform_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned book rows: matched, flattened, ISBNs picked, register metadata attached."""
    return tr.transform_records(
        _lines(spark, root), _register(spark, root, "seq", "acc_no", *tr.REGISTER_METADATA))


def dedup_cleaned(spark: SparkSession, root: str, max_rounds: int | None = None) -> DataFrame:
    """Cleaned rows minus those an earlier kept row blocks by provider id or ISBN-13."""
    kept, _ = dedup.keep_first_two_keys(transform_enriched(spark, root), max_rounds=max_rounds)
    return kept


def _catalog(spark, root):
    return read_table(spark, root, "catalog_books")


def unseen_books(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated rows whose ISBN-13 and provider id are both absent from the catalogue."""
    books = _catalog(spark, root).select("isbn_13", "google_id", "seq")
    return cat.unseen_rows(dedup_cleaned(spark, root), books, check_seq=False).select(
        "seq", "isbn_13", "google_id")


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Books a load appends: unseen, deduplicated rows with ids after the stored maximum."""
    books = _catalog(spark, root).select("id", "isbn_13", "google_id", "seq")
    return cat.books_to_load(dedup_cleaned(spark, root), books)


def surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ids a load gives its books, consecutive in ``seq`` order."""
    return load_catalog(spark, root).select("seq", "id")


def catalog_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored books that break the uniqueness of id, ISBN-13 or provider id."""
    return cat.key_violations(_catalog(spark, root).select("id", "isbn_13", "google_id"))


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty identifiers each stage keys on."""
    ids = valid_records(_lines(spark, root)).select(present("original_id").alias("v"))
    acc = _register(spark, root, "acc_no").select(present("acc_no").alias("v"))
    books = _catalog(spark, root).select(present("isbn_13").alias("i"), present("google_id").alias("g"))
    parts = [
        ids.agg(F.lit("processed_id").alias("kind"), F.count_distinct("v").alias("n")),
        acc.agg(F.lit("acc_no").alias("kind"), F.count_distinct("v").alias("n")),
        books.agg(F.lit("isbn_13").alias("kind"), F.count_distinct("i").alias("n")),
        books.agg(F.lit("google_id").alias("kind"), F.count_distinct("g").alias("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _funnel(spark, root):
    """Row counts of every catalogue-building stage, computed in one pass each."""
    lines = _lines(spark, root)
    parsed = parse_lines(lines)
    line_counts = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("parsed"),
        F.count_if(F.col("valid") & F.col("payload").isNotNull()).alias("matched")).first()
    transformed = line_counts["matched"]
    deduped = dedup_cleaned(spark, root)
    n_dedup = deduped.count()
    books = _catalog(spark, root).select("id", "isbn_13", "google_id", "seq")
    n_load = cat.books_to_load(deduped, books).count()
    register = _register(spark, root, "seq", "acc_no")
    n_register = register.count()
    attempted = valid_records(lines).select(F.col("original_id").alias("acc_no")).filter(
        F.col("acc_no").isNotNull())
    n_pending = register.join(attempted, "acc_no", "left_anti").count()
    return dict(lines=line_counts["lines"], parsed=line_counts["parsed"],
                matched=line_counts["matched"], transformed=transformed, deduped=n_dedup,
                loaded=n_load, register=n_register, pending=n_pending)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, out and dropped per catalogue-building stage."""
    n = _funnel(spark, root)
    rows = [("parse", n["lines"], n["parsed"]), ("transform", n["parsed"], n["transformed"]),
            ("dedup", n["transformed"], n["deduped"]), ("load", n["deduped"], n["loaded"]),
            ("pending", n["register"], n["pending"])]
    df = spark.createDataFrame(rows, "stage string, rows_in bigint, rows_out bigint")
    return df.withColumn("dropped", F.col("rows_in") - F.col("rows_out"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Input, output and success rate of each stage, as the quality summary shows them."""
    n = _funnel(spark, root)
    rows = [(1, "source", n["register"], n["register"]), (2, "enrichment", n["parsed"], n["matched"]),
            (3, "dedup", n["matched"], n["deduped"]), (4, "load", n["deduped"], n["loaded"])]
    df = spark.createDataFrame(rows, "stage_order int, stage string, rows_in bigint, rows_out bigint")
    return df.withColumn("rate", F.try_divide(F.col("rows_out").cast("double"), F.col("rows_in")))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Lookup forms of every register title and author."""
    return _register(spark, root, "seq", "title", "author").select(
        "seq", txt.clean_text("title").alias("clean_title"),
        txt.clean_text("author").alias("clean_author"))


def match_key(spark: SparkSession, root: str) -> DataFrame:
    """Case- and spacing-insensitive title and author keys of every register row."""
    return _register(spark, root, "seq", "title", "author").select(
        "seq", txt.match_key("title").alias("match_title"), txt.match_key("author").alias("match_author"))


def normalize_key(spark: SparkSession, root: str) -> DataFrame:
    """Accession numbers of the register and of enrichment records, trimmed for joining."""
    reg = _register(spark, root, "seq", "acc_no").select(
        F.lit("register").alias("source"), F.col("seq").alias("pos"), F.col("acc_no").alias("raw"))
    rec = valid_records(_lines(spark, root)).select(
        F.lit("lookup").alias("source"), F.col("seq").alias("pos"), F.col("original_id").alias("raw"))
    both = reg.unionByName(rec)
    return both.withColumn("key", txt.strip_whitespace("raw"))


def catalog_extras(spark: SparkSession, root: str, synced_at: dt.datetime | None = None) -> DataFrame:
    """Opt-in extras on each matched record: provider rating and a last-synced time, in UTC (default: now)."""
    synced_at = synced_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return tr.matched_records(_lines(spark, root)).select(
        "seq", F.col("payload")["average_rating"].alias("average_rating"),
        F.lit(synced_at.isoformat(" ")).cast("timestamp_ntz").alias("last_synced"))


def _with_identity(spark, root):
    return transform_enriched(spark, root).withColumn("identity", dedup.identity_key())


def dedup_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in: first row per ranked identity (ISBN-13, else provider id, else title and authors)."""
    return dedup.first_per_identity(_with_identity(spark, root))


def merge_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in: field-by-field merge of rows sharing a ranked identity."""
    fields = ("title", "subtitle", "isbn_13", "isbn_10", "google_id", "published_date", "page_count")
    merged = dedup.merge_by_identity(_with_identity(spark, root), fields)
    return merged.select("identity", "seq", "title", "subtitle", "description", "isbn_13",
                         "isbn_10", "google_id", "published_date", "page_count")


def book_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copies the library holds of every catalogue book, with their call numbers."""
    return cat.book_copies(read_table(spark, root, "catalog_books", "id", "isbn_13", "google_id"),
                           read_table(spark, root, "lookup_lines", "seq", "line"),
                           read_table(spark, root, "accession_register"))


def register_status(spark: SparkSession, root: str) -> DataFrame:
    """For every register row, whether the catalogue has its book or where it stopped on the way."""
    return cat.register_status(_register(spark, root, "seq", "acc_no", "title"), _lines(spark, root),
                               read_table(spark, root, "catalog_books", "id", "isbn_13", "google_id"))


def correct_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in: books whose register metadata changed since they were loaded, with the right values."""
    return cat.metadata_corrections(read_table(spark, root, "catalog_books"), _lines(spark, root),
                                    read_table(spark, root, "accession_register"))
