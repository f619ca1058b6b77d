"""Jobs over the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import history as hist
from shelfmark.tables import read_table


def recent_queries(spark: SparkSession, root: str) -> DataFrame:
    """Every user's recent-search history as the interface keeps it."""
    return hist.recent_queries(read_table(spark, root, "search_log", "seq", "user_id", "q"))
