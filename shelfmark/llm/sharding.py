"""Training shards that all hold the mixture of the whole corpus.

Documents are shuffled within their source by a seeded hash.  Sorting by the
fractional rank, (rank + 1/2) / documents of the source, interleaves all sources
in proportion, so any cut of that order holds every source at its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.running import total_before, unit_random, with_group
from shelfmark.session import materialize


def interleaved_shards(documents: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Place every document in a shard; shard sizes differ by one document at most.

    ``documents`` needs ``doc_id`` (unique), ``source`` and ``text``; null sources form
    one source.  Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for
    its record header; a null text has none), ``text_crc32``, ``shard`` (from 0)
    and ``slot`` (place in the shard, from 0 without gaps).  Reruns agree.  With
    fewer documents than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        unit_random(seed, "doc_id").alias("shuffled"))
    counts = rows.groupBy("stratum").agg(F.count("*").alias("documents"))
    ranked = with_group(total_before(rows, "stratum", "shuffled", ["doc_id"], F.lit(1), "rank"), counts, "stratum")
    ranked = materialize(ranked.select(
        "doc_id", "stratum", "size", "text_crc32", ((F.col("rank") + 0.5) / F.col("documents")).alias("fraction"),
        F.lit(0).alias("all")), "ranked")
    total = ranked.count()
    placed = total_before(ranked, "all", "fraction", ["stratum", "doc_id"], F.lit(1), "position")
    return (placed.withColumn("shard", F.expr(f"position * {int(shards)} div {max(total, 1)}").cast("int"))
            .select("doc_id", "size", "text_crc32", "shard",
                    F.expr(f"position - (shard * {total}L + {int(shards) - 1}) div {int(shards)}").alias("slot")))


def write_shards(documents: DataFrame, path: str, shards: int, seed: int = 17) -> None:
    """Write the documents as one folder per shard, rows in slot order."""
    placed = interleaved_shards(documents, shards, seed).select("doc_id", "shard", "slot")
    (documents.join(placed, "doc_id").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
