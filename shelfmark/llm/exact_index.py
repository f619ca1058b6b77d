"""Exact deduplication with an extendible-hash index kept as shared files.

A directory maps key prefixes to buckets.  While a bucket is overfull, the
directory doubles and that bucket splits by one more bit, so bucket sizes follow
the texts and not a preset count.  The task that owns a bucket reads its entries
in key order, compares the bytes of texts that share a key, and chains texts that
differ.  Entries carry the latest doc_id and the number of copies of their text, which
the owner adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.textbytes import small_batches, text_slices
from shelfmark.session import materialize

NO_ID = -2**63
BUCKET_BYTES = 32 << 20
ENTRY = "bucket long, key long, sha256 string, text string, last_id long, copies long"


def _fold(batch: pa.RecordBatch) -> tuple[pa.Array, list[bytes]]:
    texts = pc.fill_null(pc.ascii_lower(batch.column("text")), "")
    return texts, [hashlib.sha256(t.as_buffer()).digest() for t in texts]


def _keys(digests: list[bytes], key_bits: int) -> np.ndarray:
    """The leading ``key_bits`` of each digest, in a signed 64-bit number."""
    leading = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">u8").astype(np.uint64)
    return (leading >> np.uint64(64 - key_bits) << np.uint64(64 - key_bits)).view(np.int64)


def _fingerprints(key_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                texts, digests = _fold(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(_keys(digests, key_bits)), pa.array([d.hex() for d in digests]),
                     pc.cast(pc.binary_length(texts), pa.int64())], ["doc_id", "key", "sha256", "n_bytes"])

    return run


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """The directory slot of each key: its leading ``bits``."""
    return (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _entries(key_bits: int, bits: int, buckets: np.ndarray):
    """One entry for each distinct text of a task, so copies meet before the shuffle.

    Copies that come after the entry was handed on follow in one entry without text.
    ``buckets`` has the first slot of every bucket, in order.
    """
    def made(digests: list[bytes], texts: pa.Array, seen: dict[bytes, tuple[int, int]]) -> pa.RecordBatch:
        last, copies = zip(*(seen[d] for d in digests))
        keys = _keys(digests, key_bits)
        bucket = buckets[np.searchsorted(buckets, _slots(keys, bits), "right") - 1]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket), pa.array(keys), pa.array([d.hex() for d in digests]), texts, pa.array(last, pa.int64()),
             pa.array(copies, pa.int64())], ["bucket", "key", "sha256", "text", "last_id", "copies"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}
        for whole in batches:
            for batch in text_slices(whole, "text"):
                texts, digests = _fold(batch)
                new = []
                for k, (digest, doc_id) in enumerate(zip(digests, pc.fill_null(batch.column("doc_id"), NO_ID).to_pylist())):
                    if digest not in seen:
                        new.append(k)
                    last, copies = seen.get(digest, (NO_ID, 0))
                    seen[digest] = max(last, doc_id), copies + 1
                if new:
                    own = [digests[k] for k in new]
                    yield made(own, texts.take(pa.array(new)), seen)
                    seen.update((d, (NO_ID, 0)) for d in own)
        more = [d for d, (_, copies) in seen.items() if copies]
        for at in range(0, len(more), 1000):
            own = more[at:at + 1000]
            yield made(own, pa.nulls(len(own), pa.string()), seen)

    return run


def _own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the entries of each text; ``chain`` numbers the different texts of one key.

    Entries come in key order, those without text last; they belong to the text of
    their key with the same sha256.
    """
    names = ["bucket", "key", "sha256", "text", "last_id", "copies", "chain"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]

    def merged(entries: list[list]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*entries), types)]
        return pa.RecordBatch.from_arrays([*columns[:3], columns[3].cast(pa.string()), *columns[4:]], names)

    place, chain = None, []
    for batch in batches:
        done = []
        columns = [batch.column(name).to_pylist() for name in ("bucket", "key", "sha256", "last_id", "copies")]
        for text, bucket, key, sha256, last_id, copies in zip(batch.column("text"), *columns):
            if (bucket, key) != place:
                done += chain
                place, chain = (bucket, key), []
            text = text.as_buffer().to_pybytes() if text.is_valid else None
            same = next((e for e in chain if (e[2] == sha256 if text is None else e[3] == text)), None)
            if same:
                same[4:6] = max(same[4], last_id), same[5] + copies
            else:
                chain.append([bucket, key, sha256, text, last_id, copies, len(chain)])
        if done:
            yield merged(done)
    if chain:
        yield merged(chain)


def directory_bits(n_bytes: int, bucket_bytes: int) -> int:
    """The full depth of a directory over ``n_bytes`` of text: two to four slots for each full bucket."""
    return max(1, (n_bytes // bucket_bytes).bit_length() + 1)


def grow_directory(slot_bytes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """The bucket of each slot: the number of the first slot it covers.

    ``slot_bytes`` has the bytes behind each key prefix at full depth.  A bucket
    that is overfull at full depth holds a text of about that size; its task streams it.
    """
    bucket = np.zeros(slot_bytes.size, np.int64)
    width = slot_bytes.size
    while width > 1:
        held = np.bincount(bucket, weights=slot_bytes, minlength=slot_bytes.size)
        overfull = held[bucket] > bucket_bytes
        if not overfull.any():
            break
        width //= 2
        slots = np.arange(slot_bytes.size)
        bucket = np.where(overfull, slots // width * width, bucket)
    return bucket


def exact_groups(documents: DataFrame, key_bits: int = 64, bucket_bytes: int = BUCKET_BYTES,
                 index_path: str | None = None) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    ``documents`` needs ``doc_id`` (unique) and ``text``; null texts count as empty.
    Returns one row per document: ``doc_id``, ``keep_id`` (largest doc_id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` (of the folded text).
    ``index_path`` names a new folder that keeps the index; otherwise it lies under
    the checkpoint folder.
    """
    spark = documents.sparkSession
    small_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    prints = materialize(
        texts.mapInArrow(_fingerprints(key_bits), "doc_id long, key long, sha256 string, n_bytes long"), "fingerprints")
    bits = directory_bits(prints.agg(F.sum("n_bytes")).first()[0] or 0, bucket_bytes)
    distinct = prints.select("sha256", "key", "n_bytes").distinct()
    slots = distinct.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("slot")).agg(F.sum("n_bytes").alias("held")).toArrow()
    slot_bytes = np.zeros(1 << bits, np.int64)  # at most four numbers for each ``bucket_bytes`` of text
    slot_bytes[slots["slot"].to_numpy()] = slots["held"].to_numpy()
    buckets = np.unique(grow_directory(slot_bytes, bucket_bytes))

    owned = (texts.mapInArrow(_entries(key_bits, bits, buckets), ENTRY)
             .repartition(buckets.size, "bucket").sortWithinPartitions("bucket", "key", F.col("text").isNull())
             .mapInArrow(_own_buckets, f"{ENTRY}, chain int"))
    if index_path:
        owned.write.parquet(index_path)
        index = spark.read.parquet(index_path)
    else:
        index = materialize(owned, "index")
    held = index.select("sha256", F.nullif("last_id", F.lit(NO_ID)).alias("keep_id"), F.col("copies").alias("group_size"))
    return prints.join(held, "sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))
