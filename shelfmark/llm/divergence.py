"""How far the sources of a language differ in their words.

Frequent terms are found by refining prefixes: term prefixes of a dozen bytes are
counted first, by the documents they occur in, and only prefixes of enough documents
are extended to twice their length, until whole terms remain.  Long rare strings are
so given up after their first bytes.  Sources are then compared over the kept terms,
in blocks of terms that each hold a bounded table of terms by sources.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.running import with_group
from shelfmark.llm.textbytes import LOWER, gathered, placed_words, small_batches, text_data
from shelfmark.session import materialize, scratch_path

NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

FIRST_BYTES = 12  # most words end before; only longer strings need a further level
MARK_BITS = 1 << 25
BUCKET_BYTES = 4096
SHARD_BYTES = 12 << 20
BLOCK_CELLS = 1 << 21
SCALE = 1_000_000_000


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    begin = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:values.size])
    return values[begin], np.diff(np.append(begin, values.size))


def _terms_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """For each language of a stretch of texts: its rows, distinct terms, the number of each term met, and its row."""
    for batch in gathered(batches, "text", SHARD_BYTES):
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            part = batch.filter(pc.equal(langs.indices, code))
            data, offsets = text_data(part.column("text"))
            terms, codes, begin, _ = placed_words(LOWER[data], offsets, NOT_LETTERS)
            if codes.size:
                yield lang, part, terms, codes.astype(np.int64), np.searchsorted(offsets, begin, "right") - 1


def _prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each prefix of ``FIRST_BYTES`` * 2 ** level bytes; shorter ones are whole terms and have no further level."""
    for lang, _, terms, codes, document in _terms_by_language(batches):
        pairs, _ = _distinct(document * len(terms) + codes)
        document, codes, sizes = pairs // len(terms), pairs % len(terms), pc.binary_length(terms).to_numpy()
        level, width = 0, FIRST_BYTES
        while codes.size:
            prefixes = pc.binary_slice(terms, 0, width).dictionary_encode()
            order = len(prefixes.dictionary)
            counts = np.bincount(_distinct(document * order + prefixes.indices.to_numpy()[codes])[0] % order, minlength=order)
            found = int((counts > 0).sum())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, found), pa.repeat(pa.scalar(level, pa.int32()), found), prefixes.dictionary.filter(pa.array(counts > 0)),
                 pa.array(counts[counts > 0].astype(np.int64))], ["lang", "level", "term", "n"])
            longer = sizes[codes] >= width
            document, codes, level, width = document[longer], codes[longer], level + 1, 2 * width


def _mark(lang: Column, term: Column) -> Column:
    """A place among ``MARK_BITS`` for each term of a language; :func:`_source_rows` computes the same."""
    return F.crc32(F.concat(lang.cast("binary"), F.lit(b"\0"), term)) % MARK_BITS


def _source_rows(marks: np.ndarray):
    """Occurrences of each term in each source, without terms whose place is not marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part, terms, codes, document in _terms_by_language(batches):
            start = zlib.crc32(lang.encode() + b"\0")
            places = np.fromiter((zlib.crc32(t, start) for t in terms.to_pylist()), np.int64, len(terms)) % MARK_BITS
            marked = (marks[places // 8] >> (places % 8).astype(np.uint8) & 1).astype(bool)[codes]
            sources = part.column("source").dictionary_encode()
            pairs, counts = _distinct(sources.indices.to_numpy()[document[marked]] * len(terms) + codes[marked])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(pairs)), sources.dictionary.take(pa.array(pairs // len(terms))), terms.take(pa.array(pairs % len(terms))),
                 pa.array(counts.astype(np.int64))], ["lang", "source", "term", "n"])

    return run


def _marked(terms: DataFrame) -> np.ndarray:
    """One bit for each place that a term has; its size is fixed, and terms sharing a place only cost time."""
    place = _mark(F.col("lang"), F.col("term")) + 1  # buckets and positions within them count from 1 and 0
    found = terms.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros(MARK_BITS // 8, np.uint8)
    for bucket, bits in found.collect():  # 1024 rows at most
        marks[(bucket - 1) * BUCKET_BYTES:bucket * BUCKET_BYTES] = np.frombuffer(bits, np.uint8)
    return marks


def _frequent_terms(prefixes: DataFrame, least: int) -> DataFrame:
    """Terms of at least ``least`` documents of their language, by prefixes of doubling length."""
    level, width, kept, open_ones = 0, FIRST_BYTES, [], None
    while True:
        here = prefixes.filter(F.col("level") == level).select("lang", "term", "n")
        if open_ones is not None:
            parent = F.expr(f"substring(term, 1, {width // 2})")
            here = here.withColumn("parent", parent).join(open_ones.withColumnRenamed("term", "parent"), ["lang", "parent"], "left_semi")
        counted = materialize(here.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("lang", "term"), "prefixes")
        kept.append(counted.filter(F.octet_length("term") < width))
        open_ones = counted.filter(F.octet_length("term") == width)
        if open_ones.isEmpty():
            break
        level, width = level + 1, 2 * width
    terms = kept[0]
    for more in kept[1:]:
        terms = terms.union(more)
    return terms


def _share(count: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exactly."""
    count = count.cast("decimal(18, 0)") + 2
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10, 0)") * count, (F.col("total") + 2 * F.col("terms")).cast("decimal(19, 0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(table: pa.Table) -> pa.Table:
    """Sum of the difference over a block's terms, for each two sources; rows without a term have a source's share for count 0."""
    lang = table.column("lang")[0].as_py()
    base = table.filter(pc.is_null(table.column("term")))
    place = {source: k for k, source in enumerate(base.column("source").to_pylist())}
    table = table.filter(pc.is_valid(table.column("term")))
    terms = table.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(base.column("p").to_numpy()[:, None], len(terms.dictionary), axis=1)
    sources = table.column("source").combine_chunks().dictionary_encode()
    shares[np.array([place[s] for s in sources.dictionary.to_pylist()], np.int64)[sources.indices.to_numpy()], terms.indices.to_numpy()] = table.column("p").to_numpy()
    names, sums = pa.array(list(place), pa.string()), []
    for own in shares:
        sums.append(((shares - own)**2 // (shares + own)).sum(axis=1))
    size = len(place)
    return pa.table({"lang": pa.array([lang] * size**2, pa.string()), "source": names.take(pa.array(np.repeat(np.arange(size), size))),
                     "item": names.take(pa.array(np.tile(np.arange(size), size))), "value": pa.array(np.concatenate(sums))})


def source_divergence(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare each source of a language with the others, and list the terms it uses more than its language.

    ``documents`` needs ``text``, ``lang`` and ``source``; nulls count as ``''``, and every row is
    a document.  Terms are runs of letters A-Z (as a-z) and of characters beyond ASCII; those in at
    least ``least_documents`` documents of a language count.  A term's share in a source is smoothed
    by two occurrences and scaled to a billion; two shares differ by (p - q)^2 / (p + q), rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair``: the summed
    difference to each other source.  Part ``term``: the ``top_terms`` terms above the language's share.
    A source without terms is compared all the same.  The number of sources must allow a result with one
    row for each two of them.
    """
    spark = documents.sparkSession
    small_batches(spark)
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    path = scratch_path(spark, "prefixes")
    documents.select("lang", "text").mapInArrow(_prefix_rows, "lang string, level int, term binary, n long").write.partitionBy("level").parquet(path)
    terms = materialize(_frequent_terms(spark.read.schema("lang string, term binary, n long, level int").parquet(path), least_documents), "terms")

    counts = (documents.mapInArrow(_source_rows(_marked(terms)), "lang string, source string, term binary, n long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))
    counts = materialize(counts.join(terms, ["lang", "term"], "left_semi").withColumn("term", F.col("term").cast("string")), "counts")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = materialize(
        documents.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(sizes, "lang", "left").fillna(0, ["total", "terms"]), "sources")

    shares = materialize(
        with_group(counts.withColumn("key", F.struct("lang", "source")),
                   groups.select(F.struct("lang", "source").alias("key"), "total", "terms"), "key", spread_by="term")
        .select("lang", "source", "term", "n", _share(F.col("n")).alias("p")), "shares")
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") * F.first("terms") / BLOCK_CELLS).cast("int").alias("blocks"))
    cells = (shares.join(blocks, "lang").select("lang", F.expr("pmod(xxhash64(term), blocks)").cast("int").alias("block"), "source", "term", "p"))
    bases = groups.filter("terms > 0").join(blocks, "lang").select(
        "lang", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "source", F.lit(None).cast("string").alias("term"),
        _share(F.lit(0)).alias("p"))
    sums = (cells.union(bases).groupBy("lang", "block").applyInArrow(_pair_sums, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source <> item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    used = shares.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang").select(
        F.struct("lang", "term").alias("key"), _share(F.col("n")).alias("q"))
    above = (shares.withColumn("key", F.struct("lang", "term")).join(used, "key").filter("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    listed = above.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(listed)
