"""Collocations: phrases whose words stand together more often than apart.

Texts become shards of word numbers with a dictionary each.  Frequent words get an
id over all texts, and every shard is told the ids of its own words, so no task ever
holds the whole dictionary.  Each shard counts its phrases in counting quotient
filters (:mod:`shelfmark.llm.quotient`), and the filters of a region are merged by
one task.  Regions follow from the number of words and hold about equal shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm import quotient
from shelfmark.llm.running import with_group
from shelfmark.llm.textbytes import LOWER, gathered, placed_words, small_batches, text_data
from shelfmark.operators.ordering import number_rows
from shelfmark.session import materialize

PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = PIECE_END.copy()
GAPS[[0x20, 0x09]] = True

SHARD_BYTES = 8 << 20
REGION_KEYS = 1 << 21
FILTER = "group string, width int, region int, size int, slots binary, rests binary, tails binary, counts binary"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group of a stretch of texts: its words, their counts, and the texts as word numbers.

    Numbers start at 1; a 0 stands wherever a phrase cannot go on.
    """
    for batch in gathered(batches, "text", SHARD_BYTES):
        groups = batch.column("group").dictionary_encode()
        for code, group in enumerate(groups.dictionary):
            data, offsets = text_data(batch.column("text").filter(pc.equal(groups.indices, code)))
            words, codes, begin, _ = placed_words(LOWER[data], offsets, GAPS)
            if not codes.size:
                continue
            piece = np.searchsorted(np.flatnonzero(PIECE_END[data]), begin) + np.searchsorted(offsets, begin, "right")
            places = np.insert(codes.astype(np.int64) + 1, np.flatnonzero(np.diff(piece)) + 1, 0)
            kind = np.min_scalar_type(len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([group.as_py()]), pa.array([words.cast(pa.string()).to_pylist()]), pa.array([np.bincount(codes)]),
                 pa.array([kind.itemsize], pa.int32()), pa.array([places.astype(kind).tobytes()])],
                ["group", "words", "counts", "code_bytes", "codes"])


def _filters(bits: int, longest: int, region_bits: int):
    """Count the phrases of each shard; words without an id end a phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, known in zip(batch.drop_columns(["known"]).to_pylist(), batch.column("known")):
                ids = np.zeros(row["words_total"] + 1, np.uint64)
                ids[known.values.field("place").to_numpy() + 1] = known.values.field("id").to_numpy()
                words = ids[np.frombuffer(row["codes"], f"<u{row['code_bytes']}")]
                for width in range(2, longest + 1):
                    at = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(words != 0, width).all(axis=1)) if words.size >= width else []
                    if not len(at):
                        break
                    keys, counts = quotient.tally(quotient.permute(quotient.pack([words[at + k] for k in range(width)], bits)))
                    yield pa.RecordBatch.from_pylist(
                        [{"group": row["group"], "width": width, "region": region, **quotient.store(part, n, region_bits)}
                         for region, part, n in _regions(keys, counts, region_bits)], schema=_FILTER)

    return run


_FILTER = pa.schema([("group", pa.string()), ("width", pa.int32()), ("region", pa.int32()), ("size", pa.int32()), ("slots", pa.binary()),
                     ("rests", pa.binary()), ("tails", pa.binary()), ("counts", pa.binary())])


def _regions(keys: quotient.Keys, counts: np.ndarray, region_bits: int) -> Iterator[tuple[int, quotient.Keys, np.ndarray]]:
    regions = (keys.left >> np.uint64(keys.half - region_bits)).astype(np.int64) if region_bits else np.zeros(keys.left.size, np.int64)
    ends = np.searchsorted(regions, np.arange((1 << region_bits) + 1))
    for region in np.flatnonzero(np.diff(ends)).tolist():
        part = slice(ends[region], ends[region + 1])
        yield region, quotient.Keys(keys.left[part], keys.right[part], keys.half), counts[part]


def _merged(bits: int, region_bits: int, least: int):
    """Add up the filters of one region and give back the phrases that occur often enough."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group, width, region = (k.as_py() for k in key)
        half = width * bits // 2
        parts = [quotient.load(row, half, region, region_bits) for batch in table.to_batches(64) for row in batch.to_pylist()]
        keys, counts = quotient.tally(quotient.Keys(np.concatenate([k.left for k, _ in parts]), np.concatenate([k.right for k, _ in parts]), half),
                                      np.concatenate([n for _, n in parts]))
        often = counts >= least
        ids = quotient.unpack(quotient.restore(quotient.Keys(keys.left[often], keys.right[often], half)), bits)
        phrases = pa.array(list(np.stack(ids, axis=1).astype(np.int64)), pa.list_(pa.int64()))
        return pa.table({"group": pa.array([group] * len(phrases), pa.string()), "phrase": phrases, "n": pa.array(counts[often], pa.int64())})

    return run


def phrase_counts(documents: DataFrame, group: str, least: int, longest: int = 4, missing: str = "und") -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur at least ``least`` times in texts of a group.

    Texts without a group count as group ``missing``.
    Returns the words (``group``, ``word``, ``id``, ``n``, all words with their counts, ``id``
    null for rare ones) and the phrases (``group``, ``phrase`` as an array of ids,
    ``n``; single words included).
    """
    spark = documents.sparkSession
    small_batches(spark)
    shards = materialize(
        documents.select("text", F.coalesce(group, F.lit(missing)).alias("group")).filter("text IS NOT NULL")
        .mapInArrow(_shards, "group string, words array<string>, counts array<long>, code_bytes int, codes binary")
        .withColumn("shard", F.monotonically_increasing_id()), "shards")
    entries = shards.select("shard", "group", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")).select(
        "shard", "group", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    words = materialize(entries.groupBy("group", "word").agg(F.sum("n").alias("n")), "words")
    frequent = number_rows(words.filter(F.col("n") >= least), ["group", "word"], name="id")
    known = (entries.select("shard", "group", "place", "word").join(frequent.select("group", "word", "id"), ["group", "word"])
             .groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("known")))

    top, largest = frequent.agg(F.coalesce(F.max("id"), F.lit(1))).first()[0], words.groupBy("group").agg(F.sum("n").alias("n")).agg(
        F.coalesce(F.max("n"), F.lit(1))).first()[0]
    region_bits = int(largest // REGION_KEYS).bit_length()
    bits = max(8, region_bits, int(top).bit_length())
    bits += bits % 2
    if bits > 32:
        raise ValueError(f"{top} frequent words; their ids must fit in 32 bits")
    filters = (shards.select("shard", "group", F.size("words").alias("words_total"), "code_bytes", "codes").join(known, "shard")
               .drop("shard").mapInArrow(_filters(bits, longest, region_bits), FILTER))
    phrases = filters.groupBy("group", "width", "region").applyInArrow(_merged(bits, region_bits, least), "group string, phrase array<long>, n long")
    single = frequent.select("group", F.array("id").alias("phrase"), "n")
    return words.join(frequent.select("group", "word", "id"), ["group", "word"], "left"), materialize(phrases.union(single), "phrases")


def collocations(documents: DataFrame, group: str = "lang", least: int = 30, longest: int = 4, part_percent: int = 80,
                 top: int = 2000, scale: int = 2_000_000) -> DataFrame:
    """The best phrases of each group of documents.

    Words are runs of characters other than spaces and tabs, with A-Z as a-z; phrases do
    not cross ``.,;:!?`` or line ends.  A phrase of 2 to ``longest`` words that occurs ``a``
    times (``least`` or more) scores ``scale * a / (l + r)``, rounded down, where l and r count
    its two parts at the cut with the lowest score.  Phrases are dropped if a longer
    one that occurs ``part_percent`` % as often holds them.  Returns ``group``, ``rank`` (to
    ``top``), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the group) and ``score``.

    Null and empty texts have no words.  Repeated rows count each time.  A null group is
    named ``und``.
    """
    words, counts = phrase_counts(documents, group, least, longest)
    phrases = counts.filter(F.size("phrase") > 1).withColumnRenamed("n", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1))).withColumns({
        "first": F.struct("group", F.slice("phrase", 1, F.col("cut")).alias("phrase")),
        "rest": F.struct("group", F.expr("slice(phrase, cut + 1, size(phrase) - cut)").alias("phrase"))})
    for side, count in (("first", "l"), ("rest", "r")):
        # Spark sees the size of the stored table, not of its copies, which fill the driver's memory if they are broadcast.
        parts = counts.select(F.struct("group", "phrase").alias(side), F.col("n").alias(count)).hint("merge")
        cuts = with_group(cuts, parts, side, parts=8, spread_by="phrase")
    score = F.expr(f"(cast({int(scale)} AS decimal(10, 0)) * cast(a AS decimal(19, 0))) DIV cast(l + r AS decimal(19, 0))")
    scored = cuts.withColumn("score", score).groupBy("group", "phrase").agg(
        F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "cut")).alias("best")).select("group", "phrase", "best.*")

    inner = (phrases.filter(F.size("phrase") > 2).withColumn("width", F.explode(F.expr("sequence(2, size(phrase) - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(1, size(phrase) - width + 1)")))
             .groupBy("group", F.expr("slice(phrase, start, width)").alias("phrase")).agg(F.max("a").alias("longer")))
    scored = scored.join(inner, ["group", "phrase"], "left").filter(
        f"longer IS NULL OR 100 * cast(longer AS decimal(19, 0)) < {int(part_percent)} * cast(a AS decimal(19, 0))").drop("longer")

    # Only phrases that can reach the list are spelled out, ties at its end included.
    order = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for window in (Window.partitionBy("group", part), Window.partitionBy("group")):
        scored = scored.withColumn("rank", F.rank().over(window.orderBy(*order))).filter(F.col("rank") <= top)
    spelled = (scored.select("*", F.posexplode("phrase").alias("place", "id"))
               .join(words.filter("id IS NOT NULL").select("id", "word"), "id").groupBy("group", "phrase")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text")))
    totals = words.groupBy("group").agg(F.sum("n").alias("n"))
    ranked = Window.partitionBy("group").orderBy(*order, "text")
    return (scored.drop("rank").join(spelled, ["group", "phrase"]).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
            .join(totals, "group").select("group", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
