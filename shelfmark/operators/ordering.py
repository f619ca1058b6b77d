"""Consecutive numbering in a given order without a single-partition window.

A global ``row_number()`` window moves every row into one task.  Instead the
rows are range-partitioned by the order, tagged with a partition-local index,
materialised, and each partition's offset is the running sum of the earlier
partitions' counts.  The offset table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(df: DataFrame, order: list[Column | str], start: int | Column = 1,
                name: str = "pos") -> DataFrame:
    """Add ``name`` = start + 0-based position of the row in ``order``.

    ``order`` must be a total order (e.g. end with a unique column).
    """
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (start_col + F.col("_off") + local).cast("bigint"))
            .drop("_mid", "_part", "_off"))
