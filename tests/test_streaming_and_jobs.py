"""Streaming jobs equal their batch forms; writing jobs are safe to rerun."""

import tempfile

import pytest
from pyspark.sql import functions as F
from shelfmark.operators import feeds as fd
from shelfmark.operators import history as hist
from shelfmark.streaming import write_batch
from shelfmark.streaming.feeds import start_feed_stream, synced_rows
from shelfmark.streaming.history import current_histories, start_history_stream
from shelfmark.operators import transform as tr
from shelfmark.streaming.ingest import batch_metadata
from shelfmark.tables import read_table, table_path
from tests.helpers import data_root, norm


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(df, path, bounds, order="seq"):
    """Write rows of ``df`` with order in [lo, hi) as one file per range, in order."""
    for lo, hi in bounds:
        df.filter((F.col(order) >= lo) & (F.col(order) < hi)).coalesce(1).write.mode("append").parquet(path)


def as_set(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_history_stream_survives_a_restart(spark):
    root = scratch()
    log = read_table(spark, data_root("sf0.01"), "search_log", "seq", "user_id", "q")
    top = log.agg(F.max("seq")).first()[0] + 1
    cut = [0, top // 3, 2 * top // 3, top]
    land(log, f"{root}/landing", [(cut[0], cut[1]), (cut[1], cut[2])])
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    start_history_stream(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    land(log, f"{root}/landing", [(cut[2], cut[3])])
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    start_history_stream(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    assert as_set(current_histories(spark, f"{root}/out")) == as_set(hist.recent_queries(log))


def test_feed_stream_adds_each_number_once(spark):
    root = scratch()
    tables = data_root("sf0.01")
    exports = read_table(spark, tables, "bib_exports", "seq", "feed_id", "fetched_at", "content")
    register = read_table(spark, tables, "accession_register")
    write_batch(register, f"{root}/register", -1)
    write_batch(spark.createDataFrame([], "acc_no string, title string, author string, feed_seq bigint, entry_pos int"),
                f"{root}/synced", -1)
    top = exports.agg(F.max("seq")).first()[0] + 1
    land(exports, f"{root}/landing", [(s, s + 1) for s in range(top)])
    stream = spark.readStream.schema(exports.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    start_feed_stream(stream, f"{root}/register", f"{root}/synced", f"{root}/quarantine",
                      f"{root}/ckpt", "393").awaitTermination()
    got = synced_rows(spark, f"{root}/synced")
    accepted = fd.guard_payloads(exports.filter(F.col("feed_id") == "393")).filter("accepted")
    firsts = fd.first_per_key(fd.arrival_rows(accepted.select("seq", "content")))
    best = firsts.groupBy("acc_no").agg(F.min_by(F.struct("title", "author", "seq", "entry_pos"),
                                                 F.struct("seq", "entry_pos")).alias("e"))
    want = fd.not_in_register(best.select("acc_no", "e.title", "e.author", F.col("e.seq").alias("feed_seq"),
                                          "e.entry_pos"), register.select("acc_no"))
    assert as_set(got) == as_set(want)
    assert got.count() == got.select("acc_no").distinct().count()


def test_batch_metadata_takes_the_newest_row_of_the_batch_keys(spark):
    """Made-up register rows: accession 2 comes again later, 3 is not asked for."""
    meta = spark.createDataFrame([("1", 1, "a", -1), ("2", 2, "old", -1), ("3", 3, "c", -1), ("2", 9, "new", 0)],
                                 "acc_no string, seq long, edition_volume string, batch int")
    records = spark.createDataFrame([(" 1",), ("2",), ("4",), (None,)], "original_id string")
    assert {tuple(r) for r in batch_metadata(meta, records).collect()} == {("1", "a"), ("2", "new")}


def copy_warehouse(spark, tables, names):
    root = scratch()
    for name in names:
        read_table(spark, tables, name).write.parquet(table_path(root, name))
    return root
