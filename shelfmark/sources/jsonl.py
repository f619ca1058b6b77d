"""Enrichment output: one JSON object per line.

Lines are parsed once into a VARIANT; fields are then extracted with typed
``try_variant_get`` calls, so a field of the wrong type nulls only itself.
A line counts only when it is one complete standard JSON object: blank,
cut-off and NaN-bearing lines are rejected and kept aside with their ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The provider payload as the enrichment step records it.
PAYLOAD_FIELDS = (
    ("google_id", "string"),
    ("title", "string"),
    ("subtitle", "string"),
    ("authors", "array<string>"),
    ("description", "string"),
    ("published_date", "string"),
    ("page_count", "int"),
    ("categories", "array<string>"),
    ("average_rating", "double"),
    ("thumbnail", "string"),
    ("preview_link", "string"),
    ("industry_identifiers", "array<struct<type: string, identifier: string>>"),
)
PAYLOAD_COLUMNS = tuple(name for name, _ in PAYLOAD_FIELDS)
PAYLOAD_TYPE = "struct<" + ", ".join(f"{n}: {t}" for n, t in PAYLOAD_FIELDS) + ">"


def one_json_value(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one standard JSON value, else null.

    ``try_parse_json`` alone accepts text after the first value.  So the text is parsed
    once as ``[[text], hash of the text]``: text that closes the brackets itself would
    have to contain its own hash.
    Of repeated keys the last one counts (``spark.sql.variant.allowDuplicateKeys``).
    """
    check = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("[["), text, F.lit("],"), check.cast("string"), F.lit("]")))

    def only_value(v: Column) -> Column:
        alone = F.size(F.try_variant_get(v, "$[0]", "array<variant>")) == 1
        return F.when((F.try_variant_get(v, "$[1]", "bigint") == check) & alone, F.try_variant_get(v, "$[0][0]", "variant"))

    return F.transform(F.array(wrapped), only_value)[0]  # the function's argument is parsed only once


def _id_text(value: Column) -> Column:
    """A JSON string as it is; a number in plain decimals, without trailing zeros."""
    text = F.try_variant_get(value, "$.original_id", "string")
    number = F.try_variant_get(value, "$.original_id", "decimal(38,12)").cast("string")
    kind = F.schema_of_variant(F.try_variant_get(value, "$.original_id", "variant"))
    plain = F.regexp_replace(F.regexp_replace(number, "(\\.[0-9]*?)0+$", "$1"), "\\.$", "")
    return F.when(kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.coalesce(plain, text)).otherwise(text)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line; adds ``valid`` and the typed record fields.

    Output columns: the input columns, ``valid``, ``original_id`` (a JSON
    number as its decimal text), ``original_title``, ``original_author``,
    ``found``, ``payload_keys`` (key count of an object payload, else null),
    ``payload_key_names`` and ``payload`` (the payload struct, null unless it
    has at least one key).
    """
    is_object = F.col(line_col).rlike("^[ \\t\\r\\n]*\\{")  # reads only the start of a line
    # Filters on the record do not pass below the generator, where each would parse the line again.
    parsed = (lines.withColumn("_v", F.explode(F.array(F.when(is_object, one_json_value(F.col(line_col))))))
              .withColumn("valid", F.col("_v").isNotNull()))
    names = F.map_keys(F.try_variant_get(F.col("_v"), "$.google_book_data", "map<string,variant>"))
    keys = F.size(names)
    payload = F.try_variant_get(F.col("_v"), "$.google_book_data", PAYLOAD_TYPE)
    return (parsed
            .withColumn("original_id", _id_text(F.col("_v")))
            .withColumn("original_title", F.try_variant_get(F.col("_v"), "$.original_title", "string"))
            .withColumn("original_author", F.try_variant_get(F.col("_v"), "$.original_author", "string"))
            .withColumn("found", F.try_variant_get(F.col("_v"), "$.found", "boolean"))
            .withColumn("payload_keys", keys)
            .withColumn("payload_key_names", names)
            .withColumn("payload", F.when(keys > 0, payload))
            .drop("_v"))


def valid_records(lines: DataFrame) -> DataFrame:
    """Parsed lines that are one JSON object (the rows every later stage reads)."""
    return parse_lines(lines).filter("valid").drop("valid")


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine: lines that are not one JSON object, with their ``seq``."""
    parsed = parse_lines(lines, line_col)
    return parsed.filter(~F.col("valid")).select("seq", line_col)


def flat_payload(payload: Column | str = "payload") -> list[Column]:
    """The 12 payload fields as top-level columns."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return [p[name].alias(name) for name in PAYLOAD_COLUMNS]


def record_line(payload_cols_prefix: str = "") -> Column:
    """Serialise an enrichment result as one JSON line, null fields written.

    Expects columns original_id, original_title, original_author, found and
    the 12 payload columns; the payload nests under ``google_book_data`` and
    is null when the lookup found nothing.
    """
    payload = F.struct(*[F.col(payload_cols_prefix + n).alias(n) for n in PAYLOAD_COLUMNS])
    record = F.struct(
        F.col("original_id"), F.col("original_title"), F.col("original_author"),
        F.when(F.col("found"), payload).alias("google_book_data"), F.col("found"))
    return F.to_json(record, {"ignoreNullFields": "false"})


def read_jsonl(spark, path: str) -> DataFrame:
    """Read JSON-lines text files as (file, block, line) rows, in file order.

    The result carries ``_order`` (file path, block start, position in block)
    for callers that number the lines with ``number_rows``.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"))
    return raw
