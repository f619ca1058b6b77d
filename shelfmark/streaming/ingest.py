"""Streaming catalogue build: register rows are enriched and loaded as they arrive.

Per micro-batch: rows whose accession number was not looked up before the stream
began are matched against the provider snapshot; their lines are
added after all existing lines; the new cleaned rows are deduplicated against
the keys of every row kept so far (the rule is prefix-consistent, so this
equals deduplicating all lines again); the kept rows not yet in the catalogue
get ids after its maximum.  A later register row of a book's accession number changes
the book's edition, publisher and call number: the change table has the new values.

All state lies in batch-partitioned tables below one folder (``lines``, ``keys``,
``books``, ``register``, ``numbers``, ``changes``), so a replayed batch rewrites the same rows
and adds no book twice.  No watermark is needed: keys never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.books import present
from shelfmark.functions.text import strip_whitespace
from shelfmark.operators import catalog as cat
from shelfmark.operators import dedup
from shelfmark.operators import enrich as en
from shelfmark.operators import transform as tr
from shelfmark.plans.jobs import new_lines
from shelfmark.streaming import batch_partition, read_before, write_batch


def kept_keys(rows: DataFrame) -> DataFrame:
    """The non-empty provider ids and ISBN-13s of kept rows, as (kind, key)."""
    g = rows.select(F.lit("google_id").alias("kind"), present("google_id").alias("key"))
    i = rows.select(F.lit("isbn_13").alias("kind"), present("isbn_13").alias("key"))
    return g.unionByName(i).filter(F.col("key").isNotNull())


STORED_BATCH, CATCH_UP_BATCH = -2, -1


def batch_metadata(meta: DataFrame, records: DataFrame) -> DataFrame:
    """The newest metadata of the records' accession numbers only.

    ``meta`` has a row per accession number and batch; the highest ``seq`` wins.
    """
    columns = [c for c in meta.columns if c not in ("acc_no", "seq", "batch")]
    newest = (meta.join(tr.record_keys(records), "acc_no", "left_semi")
              .groupBy("acc_no").agg(F.max_by(F.struct(*columns), "seq").alias("_m")))
    return newest.select("acc_no", *[F.col("_m")[c].alias(c) for c in columns])


def _book_numbers(books: DataFrame, records: DataFrame) -> DataFrame:
    """The trimmed accession number each book was looked up for."""
    return books.select("id", "seq").join(records.select("seq", strip_whitespace("original_id").alias("acc_no")), "seq").select("id", "acc_no")


def seed_state(spark: SparkSession, lines: DataFrame, catalog: DataFrame, state: str, register: DataFrame | None = None) -> None:
    """The state before the first micro-batch, in the new folder ``state``.

    Lines, kept keys and books start from the stored tables; books of existing
    lines that the catalogue does not hold yet are caught up first, as a full
    build would load them.  Their register metadata comes from ``register``, if it is given,
    and in any case from the rows that the stream brings.
    """
    en.attempted_ids(lines).write.parquet(f"{state}/attempted")
    if register is None:
        register = spark.createDataFrame([], "seq bigint, acc_no string, edition_volume string, publisher_info string, book_no string")
    write_batch(tr.register_last_wins(register, with_seq=True), f"{state}/register", CATCH_UP_BATCH)
    write_batch(lines.select("seq", "line"), f"{state}/lines", CATCH_UP_BATCH)
    caught = tr.matched_records(spark.read.parquet(batch_partition(f"{state}/lines", CATCH_UP_BATCH)))
    cleaned = tr.clean_matched(tr.attach_metadata(caught, batch_metadata(spark.read.parquet(f"{state}/register"), caught)))
    kept, _ = dedup.keep_first_two_keys(cleaned)
    write_batch(kept_keys(kept), f"{state}/keys", CATCH_UP_BATCH)
    write_batch(catalog, f"{state}/books", STORED_BATCH)
    stored = spark.read.parquet(batch_partition(f"{state}/books", STORED_BATCH))
    caught_up = cat.books_to_load(kept, stored.select("id", "isbn_13", "google_id", "seq"))
    write_batch(caught_up.select(*stored.columns), f"{state}/books", CATCH_UP_BATCH)
    caught_up = spark.read.parquet(batch_partition(f"{state}/books", CATCH_UP_BATCH))
    write_batch(_book_numbers(caught_up, caught), f"{state}/numbers", CATCH_UP_BATCH)
    write_batch(caught_up.select("id", *tr.REGISTER_METADATA).limit(0), f"{state}/changes", CATCH_UP_BATCH)


def ingest_batch(spark: SparkSession, batch: DataFrame, volumes: DataFrame, state: str, batch_id: int) -> None:
    """Enrich, transform, deduplicate and load one micro-batch of register rows."""
    work = en.not_attempted(batch.select("seq", "acc_no", "title", "author"), spark.read.parquet(f"{state}/attempted"))
    lines = read_before(spark, f"{state}/lines", batch_id)
    write_batch(new_lines(en.enrich_rows(work, volumes), lines), f"{state}/lines", batch_id)
    fresh = spark.read.parquet(batch_partition(f"{state}/lines", batch_id))

    matched = tr.matched_records(fresh)
    write_batch(tr.register_last_wins(batch, with_seq=True), f"{state}/register", batch_id)
    meta = spark.read.parquet(f"{state}/register").filter(F.col("batch") <= batch_id)
    cleaned = tr.clean_matched(tr.attach_metadata(matched, batch_metadata(meta, matched)))
    keys = read_before(spark, f"{state}/keys", batch_id)
    for kind in ("google_id", "isbn_13"):
        taken = keys.filter(F.col("kind") == kind).select(F.col("key").alias("_taken"))
        cleaned = cleaned.join(taken, present(cleaned[kind]) == F.col("_taken"), "left_anti")
    kept, _ = dedup.keep_first_two_keys(cleaned)
    write_batch(kept_keys(kept), f"{state}/keys", batch_id)

    books = read_before(spark, f"{state}/books", batch_id)
    added = cat.books_to_load(kept, books.select("id", "isbn_13", "google_id", "seq"))
    write_batch(added.select(*books.columns), f"{state}/books", batch_id)
    added = spark.read.parquet(batch_partition(f"{state}/books", batch_id))
    write_batch(_book_numbers(added, matched), f"{state}/numbers", batch_id)
    write_batch(_changes(meta, read_before(spark, f"{state}/numbers", batch_id), batch_id), f"{state}/changes", batch_id)


def _changes(meta: DataFrame, numbers: DataFrame, batch_id: int) -> DataFrame:
    """New register metadata of books added by earlier batches, where this batch's rows change it."""
    arrived = meta.filter(F.col("batch") == batch_id).select(F.col("acc_no").alias("original_id"))
    held = numbers.join(tr.record_keys(arrived), "acc_no", "left_semi")
    affected = held.select(F.col("acc_no").alias("original_id"))
    now, before = batch_metadata(meta, affected), batch_metadata(meta.filter(F.col("batch") < batch_id), affected)
    same = now.join(before, now.columns, "left_semi")
    return held.join(now.join(same, "acc_no", "left_anti"), "acc_no").select("id", *tr.REGISTER_METADATA)


def start_ingest_stream(register_stream: DataFrame, volumes: DataFrame, state: str) -> StreamingQuery:
    """Run the ingest stream over all available register rows, then stop.

    ``state`` is the folder that :func:`seed_state` filled; a stopped stream goes on from it.
    """
    spark = register_stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, volumes, state, batch_id)

    return (register_stream.writeStream.option("checkpointLocation", f"{state}/checkpoint")
            .foreachBatch(run).trigger(availableNow=True).start())


def added_books(spark: SparkSession, state: str) -> DataFrame:
    """Books the stream added, the catch-up of existing lines included, with their latest register metadata."""
    books = spark.read.parquet(f"{state}/books").filter(F.col("batch") > STORED_BATCH).drop("batch")
    changes = (spark.read.parquet(f"{state}/changes").groupBy("id")
               .agg(F.max_by(F.struct(*tr.REGISTER_METADATA), "batch").alias("_new")))
    return books.join(changes, "id", "left").select(
        *[F.coalesce(F.col("_new")[c], F.col(c)).alias(c) if c in tr.REGISTER_METADATA else F.col(c) for c in books.columns])
