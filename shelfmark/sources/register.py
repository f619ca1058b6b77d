"""The accession register as exported to CSV, and the register's writers.

Columns are found by header name, never by position, and every cell stays
text: '007' stays '007' and 'NA' stays 'NA'.  Quoted cells may hold doubled
quotes and line breaks.  ``seq`` is derived once from file and position and
persisted, so later runs continue above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.ordering import number_rows

# Register headers and the column each one becomes.
HEADER_COLUMNS = {
    "Acc. No.": "acc_no",
    "Title": "title",
    "Author/Editor": "author",
    "Ed./Vol.": "edition_volume",
    "Place & Publisher": "publisher_info",
    "Class No./Book No.": "book_no",
}
REGISTER_COLUMNS = ("acc_no", "title", "author", "edition_volume", "publisher_info", "book_no")


def _column_name(header: str) -> str:
    if header in HEADER_COLUMNS:
        return HEADER_COLUMNS[header]
    cleaned = "".join(ch.lower() if ch.isalnum() else "_" for ch in header.strip())
    return "_".join(p for p in cleaned.split("_") if p) or "column"


def read_register_csv(spark: SparkSession, path: str, start_seq: int = 0) -> DataFrame:
    """Register CSV files as an all-text table with ``seq`` from ``start_seq`` in file order.

    Files with the same header row are read together.  Each file is read whole (multi-line cells), so a file is one task; split
    large registers into several files.  Columns missing from a file (such as a
    register created by a first sync with three columns) are null.
    """
    first_lines = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                                F.monotonically_increasing_id().alias("line"))
                   .groupBy("file").agg(F.min_by("value", "line").alias("header")))
    tagged = None
    for _, files in first_lines.groupBy("header").agg(F.array_sort(F.collect_list("file"))).collect():
        raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .option("inferSchema", False).option("mode", "PERMISSIVE").csv(files))
        part = raw.select(*[F.col(f"`{c}`").alias(_column_name(c)) for c in raw.columns],
                          F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_mid"))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    for name in REGISTER_COLUMNS:
        if name not in tagged.columns:
            tagged = tagged.withColumn(name, F.lit(None).cast("string"))
    # Files are read whole, so within a file the partition-local id follows the line order.
    ordered = number_rows(tagged, ["_file", "_mid"], start=start_seq, name="seq")
    extra = [c for c in tagged.columns if c not in (*REGISTER_COLUMNS, "_file", "_mid")]
    return ordered.select("seq", *REGISTER_COLUMNS, *extra)


def write_register_csv(register: DataFrame, path: str, mode: str = "append") -> None:
    """Write register rows as headed CSV with the register's own header names."""
    names = {v: k for k, v in HEADER_COLUMNS.items()}
    out = register.select(*[F.col(c).alias(names.get(c, c)) for c in register.columns if c != "seq"])
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)
