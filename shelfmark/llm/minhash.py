"""Near-duplicate groups by circulant MinHash.

Two random permutations make every signature coordinate: the first scatters a
document's shingles, the second is read at circularly shifted positions, once
for each coordinate (Li and Li, "C-MinHash").  Bands of coordinates bring
similar documents into shared buckets, and exact Jaccard similarity on whole
shingle sets confirms each link.

Equal shingle sets are one candidate, so large groups of copies cost one row.
Within a bucket every document is compared with the smallest one first.  After
that only documents outside the largest group still look for links, against
bounded blocks of the others, so a large group of near copies never makes all of
its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.llm.textbytes import mix, shingle_sets, small_batches, text_data, text_slices, word_hashes
from shelfmark.session import materialize

UNIVERSE_BITS = 20
BANDS = 32
ROWS_PER_BAND = 5
BLOCK_SHINGLES = 1 << 18


@lru_cache(maxsize=1)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the second one's circular windows of ``coordinates`` values."""
    random = np.random.default_rng(7)
    scatter = random.permutation(1 << UNIVERSE_BITS).astype(np.int32)
    shifted = random.permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    ring = np.concatenate([shifted, shifted[:coordinates - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Coordinate k is the smallest value of the second permutation, shifted by k, over all shingles."""
    scatter, windows = _permutations(coordinates)
    places = scatter[(shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
    least = np.full(coordinates, 1 << UNIVERSE_BITS, np.uint32)
    for at in range(0, places.size, 512):
        np.minimum(least, windows[places[at:at + 512]].min(axis=0), out=least)
    return least


def _sketches(width: int, bands: int, rows: int):
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
    weights = mix(np.arange(1000, 1000 + rows, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sizes, keys, buckets = [], [], []
                for shingles in shingle_sets(*word_hashes(*text_data(batch.column("text"))), width):
                    sizes.append(shingles.size)
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    if shingles.size:
                        values = signature(shingles, bands * rows).astype(np.uint64).reshape(bands, rows)
                        buckets.append(mix((values * weights).sum(axis=1, dtype=np.uint64) ^ salt).view(np.int64))
                    else:
                        buckets.append(np.zeros(0, np.int64))
                ends = np.cumsum([0, *map(len, buckets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(buckets)))],
                    ["doc_id", "n_shingles", "set_key", "buckets"])

    return run


def _shingle_bytes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = shingle_sets(*word_hashes(*text_data(batch.column("text"))), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    return run


def _confirm(percent: int):
    """Keep pairs whose shingle sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                shared = np.intersect1d(one, other, assume_unique=True).size
                keep.append(100 * shared >= percent * (one.size + other.size - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links_across(percent: int):
    """Links between groups, one at least for each document that asks and each group it has a link to.

    Rows come sorted by cluster and block, documents to search before those that
    ask.  A block is held as an inverted index from shingles to its documents.
    """
    def search(index, asking: int, own: int, shingles: np.ndarray):
        values, owners, sizes, ids, components = index
        first, last = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
        spans = last - first
        places = np.arange(spans.sum()) + np.repeat(first - np.cumsum(spans) + spans, spans)
        shared = np.bincount(owners[places], minlength=sizes.size)
        near = np.flatnonzero((100 * shared >= percent * (sizes + shingles.size - shared)) & (components != own))
        return [(asking, ids[k]) for k in near[np.unique(components[near], return_index=True)[1]]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, index = None, [], None
        for batch in batches:
            found = []
            columns = [batch.column(k).to_pylist() for k in range(5)]
            for *block, asks, doc_id, component, shingles in zip(*columns, batch.column("shingles")):
                if block != key:
                    key, held, index = block, [], None
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                if not asks:
                    held.append((doc_id, component, shingles.copy()))
                    continue
                if held and index is None:
                    ids, components, sets = zip(*held)
                    sizes, values = np.array([s.size for s in sets]), np.concatenate(sets)
                    order = np.argsort(values, kind="stable")
                    index = (values[order], np.repeat(np.arange(sizes.size), sizes)[order], sizes, np.array(ids), np.array(components))
                    held = [None]
                if index:
                    found += search(index, doc_id, component, shingles)
            yield pa.RecordBatch.from_arrays([pa.array([int(x[k]) for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that reach each other over links of near-equal shingle sets.

    ``documents`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_shingles`` (distinct
    ``width``-word shingles, the whole text if it has fewer words), ``component_id``
    (smallest doc_id of its group) and ``kept`` (whether it is that one).

    Null, empty and blank texts have no shingles and stand alone.  Rows with a null
    doc_id cannot be linked and are left out.  With the default bands a pair at 80 %
    similarity shares no bucket with a probability of 3 in a million.
    """
    small_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    sketches = materialize(
        texts.mapInArrow(_sketches(width, BANDS, ROWS_PER_BAND),
                         "doc_id long, n_shingles long, set_key binary, buckets array<long>"), "sketches")
    sets = (sketches.filter("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))

    # One row for each bucket and distinct set; buckets of one set need no comparison.
    rows = (sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
            .select(F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members")).filter("members > 1")
    members = materialize(rows.join(shared.select("bucket", "pivot"), "bucket"), "members")
    shingles = materialize(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_shingle_bytes(width), "doc_id long, shingles binary"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a"))
        other = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b"))
        return pairs.join(one, "a").join(other, "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(
            _confirm(percent), "a long, b long")

    near_size = f"100 * least(n_a, n_b) >= {int(percent)} * greatest(n_a, n_b)"
    sizes = members.filter("doc_id = pivot").select("bucket", F.col("n_shingles").alias("n_b"))
    to_pivot = (members.filter("doc_id <> pivot").withColumnRenamed("n_shingles", "n_a").join(sizes, "bucket")
                .filter(near_size).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())
    links = materialize(confirmed(to_pivot), "confirmed")
    groups = connected_components(links)

    # Documents that share a bucket with one pivot may link to each other and not to it.
    # Where they are in several groups, all but the largest group look for links to the others.
    clusters = (members.select("pivot", "doc_id", "n_shingles").distinct()
                .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    counts = clusters.groupBy("pivot", "component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    mixed = (counts.groupBy("pivot").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"),
        F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("groups"))
        .filter("groups > 1").drop("groups"))
    open_rows = clusters.join(mixed, "pivot")
    held = open_rows.select("pivot", F.expr("pmod(xxhash64(doc_id), blocks)").cast("int").alias("block"),
                            F.lit(False).alias("asks"), "doc_id", "component")
    asking = open_rows.filter("component <> largest").select(
        "pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True), "doc_id", "component")
    more = materialize(
        held.union(asking).join(shingles, "doc_id").repartition("pivot", "block")
        .sortWithinPartitions("pivot", "block", "asks").select("pivot", "block", "asks", "doc_id", "component", "shingles")
        .mapInArrow(_links_across(percent), "a long, b long"), "confirmed")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    # Copies follow the first document of their set, which follows its group.
    copies = (sets.filter("copies > 1").select("set_key", "first_id"))
    components = groups.select(F.col("node").alias("first_id"), "component")
    found = (sketches.select("doc_id", "n_shingles", "set_key").join(copies, "set_key", "left")
             .withColumn("first_id", F.coalesce("first_id", "doc_id"))
             .join(components, "first_id", "left")
             .withColumn("component_id", F.coalesce("component", "first_id")))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
