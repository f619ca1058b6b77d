"""Connected components of a table of links, as rounds of joins.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond") replace each link by one to the smallest neighbour until
every component is a star around its smallest node.  Each round is written to
the checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them.  Needs a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link down and no smallest node has any."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter(
        "down > 1 OR down = 1 AND up = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b`` (long, not null); direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component``; nodes without a
    link to another are absent, as is the smallest node of each component.
    """
    links = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    while not _settled(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
