"""From enrichment records to flat, cleaned book rows.

Steps: keep records with a non-empty payload, flatten the payload, pick the
ISBNs from its identifier list, and attach edition, publisher and call number
from the register (last register row per accession number wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import extract_isbn
from shelfmark.functions.text import strip_whitespace
from shelfmark.sources.jsonl import valid_records

REGISTER_METADATA = ("edition_volume", "publisher_info", "book_no")

# Column order of a cleaned book row.
CLEANED_COLUMNS = (
    "seq", "title", "subtitle", "authors", "description", "isbn_13", "isbn_10", "categories",
    "page_count", "published_date", "thumbnail", "preview_link", "google_id",
    *REGISTER_METADATA,
)


def matched_records(lines: DataFrame) -> DataFrame:
    """Valid lines whose payload is an object with at least one key (found is ignored)."""
    return valid_records(lines).filter(F.col("payload_keys") > 0)


def flatten_payload(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The flat record of each matched payload, without rating or accession number.

    Authors and categories are [] when absent from the payload and null when
    the payload holds null for them.
    """
    p = F.col("payload")
    return records.select(
        "seq",
        p["title"].alias("title"),
        p["subtitle"].alias("subtitle"),
        _list_or_empty("authors").alias("authors"),
        p["description"].alias("description"),
        extract_isbn(p["industry_identifiers"], "ISBN_13").alias("isbn_13"),
        extract_isbn(p["industry_identifiers"], "ISBN_10").alias("isbn_10"),
        _list_or_empty("categories").alias("categories"),
        p["page_count"].alias("page_count"),
        p["published_date"].alias("published_date"),
        p["thumbnail"].alias("thumbnail"),
        p["preview_link"].alias("preview_link"),
        p["google_id"].alias("google_id"),
        *carry,
    )


def transform_records(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Cleaned book rows: matched, flattened, with register metadata attached."""
    return clean_matched(attach_register(matched_records(lines), register))


def clean_matched(matched: DataFrame) -> DataFrame:
    """Cleaned book rows of matched records that already carry register metadata."""
    return flatten_payload(matched, carry=REGISTER_METADATA).select(*CLEANED_COLUMNS)


def _list_or_empty(name: str):
    """Payload list: [] when the key is absent, null when present with null."""
    value = F.col("payload")[name]
    has_key = F.array_contains(F.col("payload_key_names"), name)
    return F.when(value.isNotNull(), value).when(~has_key, F.array().cast("array<string>"))


def register_last_wins(register: DataFrame, with_seq: bool = False) -> DataFrame:
    """One metadata row per trimmed accession number; the highest ``seq`` wins.

    Blank keys are left out; values are trimmed and null becomes ''.
    """
    key = strip_whitespace("acc_no")
    values = F.struct(*[F.coalesce(strip_whitespace(c), F.lit("")).alias(c) for c in REGISTER_METADATA])
    last = (register.select(key.alias("acc_no"), "seq", values.alias("_m"))
            .filter(F.col("acc_no").isNotNull() & (F.col("acc_no") != ""))
            .groupBy("acc_no").agg(F.max_by("_m", "seq").alias("_m"), F.max("seq").alias("seq")))
    return last.select("acc_no", *(["seq"] if with_seq else []), *[F.col("_m")[c].alias(c) for c in REGISTER_METADATA])


def attach_register(records: DataFrame, register: DataFrame) -> DataFrame:
    """Left-join register metadata by the record's trimmed ``original_id``.

    Null metadata means no register row; '' means a blank cell.  The register
    side has one row per key, so repeated register keys never multiply rows.
    """
    return attach_metadata(records, register_last_wins(register))


def attach_metadata(records: DataFrame, meta: DataFrame) -> DataFrame:
    """Left-join metadata rows of :func:`register_last_wins` by trimmed ``original_id``."""
    keyed = records.withColumn("_key", strip_whitespace("original_id"))
    return (keyed.join(meta.withColumnRenamed("acc_no", "_key"), "_key", "left").drop("_key"))


def record_keys(records: DataFrame) -> DataFrame:
    """Distinct non-blank trimmed ``original_id`` values of records, as ``acc_no``."""
    key = strip_whitespace("original_id")
    return (records.select(key.alias("acc_no"))
            .filter(F.col("acc_no").isNotNull() & (F.col("acc_no") != "")).distinct())
