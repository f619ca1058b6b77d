"""Running totals over a whole table, in order, without one task that sees it all.

Rows fall into equal slices of their sort key; totals of whole slices come from
one small aggregate, and only rows of one slice are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def unit_random(seed: int, *columns: str | Column) -> Column:
    """A repeatable number in [0, 1) for each row, evenly spread."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def with_group(rows: DataFrame, groups: DataFrame, group: str, how: str = "inner", parts: int = 64,
               spread_by: str = "doc_id") -> DataFrame:
    """Join rows to the one row of their group; a large group is spread over ``parts`` keys by the hash of a column."""
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return spread.join(copies, [group, "_part"], how).drop("_part")


def total_before(df: DataFrame, group: str, key: str, ties: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of each ``group``.

    Rows are ordered by ``key``, a double in [0, 1) that should be spread evenly,
    then by ``ties``.  ``group`` must not be null.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(key) * SLICES).cast("int")).withColumn("_amount", amount)
    totals = sliced.groupBy(group, "_slice").agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_slice").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.join(offsets, [group, "_slice"])
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .drop("_slice", "_amount", "_offset"))
