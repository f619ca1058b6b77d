"""Shelf exports in BibTeX: one row per entry, with its key and fields.

Entries are split with Spark (an entry starts at a line beginning with '@');
only the field scan, which must follow nested braces, runs as a vectorised
Python function over the entry texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions.text import strip_whitespace

FIELDS_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
])


def _balanced(text: str) -> bool:
    depth = 0
    for ch in text:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth -= 1
            if depth < 0:
                return False
    return depth == 0


def _delimited(text: str, start: int, close: str) -> int:
    """Index of the delimiter closing a value opened at ``start`` (-1 if none)."""
    depth = 0
    i = start + 1
    while i < len(text):
        ch = text[i]
        if ch == "{":
            depth += 1
        elif ch == "}":
            if depth == 0 and close == "}":
                return i
            depth -= 1
        elif ch == close and depth == 0:
            return i
        i += 1
    return -1


def scan_fields(text: str) -> dict[str, str]:
    """Fields ``name = {value}``, ``name = "value"`` or ``name = bare`` of one entry.

    Names are lower-cased; a value loses its outermost delimiters only and is
    trimmed; a repeated name keeps its last value.
    """
    brace = text.find("{")
    comma = text.find(",", brace + 1)
    fields: dict[str, str] = {}
    if brace < 0 or comma < 0:
        return fields
    i, n = comma + 1, len(text)
    while i < n:
        while i < n and (text[i].isspace() or text[i] == ","):
            i += 1
        if i >= n or text[i] == "}":
            break
        eq = text.find("=", i)
        if eq < 0:
            break
        comma = text.find(",", i, eq)
        if comma >= 0:  # a piece without a value
            i = comma + 1
            continue
        name = text[i:eq].strip().lower()
        i = eq + 1
        while i < n and text[i].isspace():
            i += 1
        if i >= n:
            break
        if text[i] in "{\"":
            end = _delimited(text, i, "}" if text[i] == "{" else '"')
            if end < 0:
                break
            value, i = text[i + 1:end], end + 1
        else:
            end = i
            while end < n and text[end] not in ",}":
                end += 1
            value, i = text[i:end], end
        fields[name] = value.strip()
    return fields


@F.pandas_udf(FIELDS_TYPE)
def entry_fields(entries: pd.Series, keys: pd.Series) -> pd.DataFrame:
    """Validity and fields of each entry text; fields are null when invalid."""
    valid, names, values = [], [], []
    for text, key in zip(entries, keys):
        ok = text is not None and key is not None and key != "" and _balanced(text)
        valid.append(ok)
        if ok:
            f = scan_fields(text)
            names.append(list(f.keys()))
            values.append(list(f.values()))
        else:
            names.append(None)
            values.append(None)
    return pd.DataFrame({"valid": valid, "names": names, "values": values})


def split_entries(exports: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per entry of every export: the export's columns, entry_pos and entry text."""
    pieces = F.split(F.col(content_col), "(?m)^(?=@)", -1)
    entries = F.filter(pieces, lambda e: e.startswith("@"))
    return (exports.select("*", F.posexplode(entries).alias("_pos", "entry"))
            .withColumn("entry_pos", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def _parsed_entries(exports: DataFrame) -> DataFrame:
    entries = split_entries(exports.select("seq", "content"))
    bib_id = strip_whitespace(F.regexp_extract(F.col("entry"), "^[^{]*\\{([^,]*)", 1))
    with_key = entries.withColumn("bib_id", F.when(F.col("entry").contains("{"), bib_id).otherwise(F.lit("")))
    return with_key.withColumn("_f", entry_fields(F.col("entry"), F.col("bib_id")))


def rejected_entries(exports: DataFrame) -> DataFrame:
    """Entries that cannot be read: seq, entry_pos, entry text and reason ('unbalanced' braces or 'no_key')."""
    balanced = entry_fields(F.col("entry"), F.lit("any key"))["valid"]
    return _parsed_entries(exports).filter(~F.col("_f")["valid"]).select(
        "seq", "entry_pos", "entry", F.when(balanced, "no_key").otherwise("unbalanced").alias("reason"))


def bibtex_entries(exports: DataFrame) -> DataFrame:
    """seq, entry_pos, bib_id, fields and is_valid of every entry of every export."""
    parsed = _parsed_entries(exports)
    return parsed.select(
        "seq", "entry_pos", "bib_id",
        F.when(F.col("_f")["valid"], F.map_from_arrays(F.col("_f")["names"], F.col("_f")["values"])).alias("fields"),
        F.col("_f")["valid"].alias("is_valid"))
