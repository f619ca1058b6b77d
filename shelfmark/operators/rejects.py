"""What the catalogue's jobs reject as unreadable, kept with its place and reason.

The quarantine is a table that only grows; an item is added once, however often
its input is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import strip_whitespace
from shelfmark.operators.feeds import guard_payloads
from shelfmark.session import materialize
from shelfmark.sources.bibtex import rejected_entries
from shelfmark.sources.jsonl import rejected_lines

REJECTED = "source string, seq bigint, entry_pos int, reason string, content string"


def _rows(rows: DataFrame, source: str, content: str) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), "seq", "entry_pos", "reason", strip_whitespace(content).alias("content"))


def rejected_lookups(lines: DataFrame) -> DataFrame:
    """Lookup lines that are not one JSON object: 'blank' or 'invalid'."""
    blank = F.coalesce(strip_whitespace("line"), F.lit("")) == ""
    return _rows(rejected_lines(lines).withColumns({
        "entry_pos": F.lit(0), "reason": F.when(blank, "blank").otherwise("invalid")}), "line", "line")


def rejected_exports(exports: DataFrame) -> DataFrame:
    """Downloads that are no export, and the unreadable entries of those that are."""
    guarded = guard_payloads(exports)
    whole = _rows(guarded.filter("NOT accepted").withColumn("entry_pos", F.lit(0)), "export", "content")
    return whole.union(_rows(rejected_entries(guarded.filter("accepted")), "entry", "entry"))


def rejected_items(lines: DataFrame, exports: DataFrame) -> DataFrame:
    return rejected_lookups(lines).union(rejected_exports(exports))


def quarantine(rejected: DataFrame, path: str) -> int:
    """Add rejected items to the table at ``path`` that it does not have yet; returns how many."""
    try:
        held = rejected.sparkSession.read.schema(REJECTED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rejected = rejected.join(held, ["source", "seq", "entry_pos"], "left_anti").select(rejected.columns)
    new = materialize(rejected, "rejected")  # written before the table it was compared with grows
    new.write.mode("append").parquet(path)
    return new.count()
