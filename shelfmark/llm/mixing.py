"""Mix sources to target weights by Pareto order sampling.

A source whose target is 1.4 times its size gives every document one certain
copy; the remaining 0.4 comes from a sample.  Documents are ranked by random odds over
inclusion odds (Rosen, "On sampling with probability proportional to size"), and the
first ones are taken until their words fill the target.

Inclusion odds follow a document's size against its source's mean, from half to twice
those of an average one, so that a source that is cut down loses its stubs first.  A
factor common to all odds of a source would not change the order; the place where the
target is full sets it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.running import total_before, unit_random, with_group
from shelfmark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
LEAST_ODDS, MOST_ODDS = 0.5, 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and split
    ``share`` times all words.  No source gives more than ``most`` times its own;
    what is above is shared again by weight.  Returns ``source``, ``stratum``,
    ``source_size``, ``mean_size`` and ``target``.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source", "stratum").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.row_number().over(listed) - 1) % len(weights) + 1))
               .withColumn("most", F.col("source_size") * float(most)))
    # Sources reach their limit in this order, so one pass finds the common level of the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "stratum")
    levels = (sources.withColumn("total", F.sum("source_size").over(Window.partitionBy()) * float(share))
              .withColumn("full_before", F.coalesce(
                  F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
              .withColumn("open", F.col("level") * F.col("weight") < F.col("most")))
    common = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("common", common).select(
        "source", "stratum", "source_size", "mean_size",
        F.when(F.col("open"), F.col("common") * F.col("weight")).otherwise(F.col("most")).alias("target"))


def mixture(documents: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0,
            seed: int = 23) -> DataFrame:
    """How many copies of each document the mixture takes.

    ``documents`` needs ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``size``
    (words; none for a null text), ``source_size``, ``target`` (see
    :func:`source_targets`), ``copies`` and ``taken`` (words, copies counted).
    Whole documents are taken, so a source misses its target by less than the size
    of one, mostly by a few words.  Null sources form one source.  Reruns agree.
    """
    sizes = materialize(documents.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("stratum"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        unit_random(seed, "doc_id").alias("random")), "sizes")
    targets = materialize(
        source_targets(sizes, weights, share, most)
        .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("certain", F.floor("expected"))
        .withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size")).drop("source"), "targets")
    odds = F.least(F.greatest(F.col("size") / F.greatest("mean_size", F.lit(1.0)), F.lit(LEAST_ODDS)), F.lit(MOST_ODDS))
    # Random odds over inclusion odds, brought into [0, 1] in the same order; bounded odds keep them evenly spread.
    rank = F.col("random") / (F.col("random") + odds * (1 - F.col("random")))
    ranked = with_group(sizes.drop("source"), targets, "stratum").withColumn("rank", rank)
    ranked = materialize(total_before(ranked, "stratum", "rank", ["doc_id"], F.col("size"), "before")
                         .withColumn("fits", F.col("before") + F.col("size") <= F.col("rest")), "ranked")

    # One more document closes the gap before the first that does not fit.
    gaps = ranked.groupBy("stratum").agg(
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("fits"), F.col("before") + F.col("size"))), F.lit(0))).alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (with_group(ranked.filter("NOT fits"), gaps, "stratum").filter(miss < F.col("gap")).groupBy("stratum")
               .agg(F.min_by("doc_id", F.struct(miss, "rank", "doc_id")).alias("closing")))
    chosen = F.col("fits") | F.coalesce(F.col("doc_id") == F.col("closing"), F.lit(False))
    return (with_group(ranked, closing, "stratum", "left")
            .withColumn("copies", (F.col("certain") + chosen.cast("int")).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def mix_documents(documents: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The documents of the mixture, repeated as often as it takes them, with all their columns."""
    copies = mixture(documents, weights, share, most).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (documents.join(copies.filter("_copies > 0"), "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))
