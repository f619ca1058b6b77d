"""Register sync as a stream of downloaded shelf exports.

Each micro-batch keeps the accepted exports of one shelf (rejected ones go to
a quarantine), reads their valid entries, credits every accession number to
its first export in seq order and its first entry there, drops numbers the
register already holds, and adds the rest to the register as partition
``batch=N``.  The register is the state: a number added once is never added
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators import feeds as fd
from shelfmark.operators.ordering import number_rows
from shelfmark.sources.bibtex import bibtex_entries
from shelfmark.streaming import read_before, write_batch


def merge_batch(spark: SparkSession, exports: DataFrame, register_path: str, synced_path: str,
                quarantine_path: str, shelf: str, batch_id: int) -> None:
    """Merge one batch of exports into the batch-partitioned register."""
    guarded = fd.guard_payloads(exports.filter(F.col("feed_id") == shelf))
    rejected = guarded.filter(~F.col("accepted")).select("seq", "feed_id", "reason")
    malformed = bibtex_entries(guarded.filter("accepted")).filter(~F.col("is_valid")).select(
        "seq", "entry_pos", "bib_id", F.lit("malformed_entry").alias("reason"))
    write_batch(rejected.unionByName(malformed, allowMissingColumns=True), quarantine_path, batch_id)

    rows = fd.first_per_key(fd.arrival_rows(guarded.filter("accepted").select("seq", "content")))
    first = rows.groupBy("acc_no").agg(F.min_by(F.struct("seq", "entry_pos", "title", "author"),
                                                F.struct("seq", "entry_pos")).alias("_e"))
    register = read_before(spark, register_path, batch_id)
    new = fd.not_in_register(first.select("acc_no", "_e.*"), register.select("acc_no"))
    synced = new.select("acc_no", "title", "author", F.col("seq").alias("feed_seq"), "entry_pos")
    write_batch(synced, synced_path, batch_id)

    added = spark.read.parquet(f"{synced_path}/batch={batch_id}")
    top = register.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("_top"))
    start = F.col("_top") + 1
    numbered = number_rows(added.crossJoin(F.broadcast(top)), ["feed_seq", "entry_pos"],  # one-row table
                           start=start, name="seq")
    full = numbered.select(*[F.col(c) if c in numbered.columns else F.lit(None).cast(t).alias(c)
                             for c, t in register.dtypes])
    write_batch(full, register_path, batch_id)


def start_feed_stream(exports: DataFrame, register_path: str, synced_path: str, quarantine_path: str,
                      checkpoint: str, shelf: str = fd.DEFAULT_SHELF) -> StreamingQuery:
    """Run the export stream over all available input, then stop."""
    spark = exports.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, register_path, synced_path, quarantine_path, shelf, batch_id)

    return (exports.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(run).trigger(availableNow=True).start())


def synced_rows(spark: SparkSession, synced_path: str) -> DataFrame:
    """Every accession number the stream added, with the export and entry it came from."""
    return spark.read.parquet(synced_path).select("acc_no", "title", "author", "feed_seq", "entry_pos")
