"""Language identification with string kernels.

The blended-spectrum presence kernel counts the byte n-grams of 1 to 4 bytes that
two texts share, over the root of their numbers of n-grams.  Kernel ridge
regression, one language against the rest, is fitted on a bounded labelled sample
over Nystroem landmarks.  The kernel is linear in n-gram presence, so landmarks and
coefficients fold into one weight matrix, and a batch of texts is scored by one
matrix product.

A long text has almost every n-gram of its alphabet, so presence in the whole of it
says little.  Texts are therefore cut into even stretches of at most 16 kB, which are
learnt and scored like short texts, and a text's score is the mean over all of its
stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.running import unit_random
from shelfmark.llm.textbytes import LOWER, small_batches, text_data, text_slices

LONGEST_GRAM = 4
GRAM_BITS = 15
BATCH_TEXTS = 64
STRETCH_BYTES = 1 << 14
UNDETERMINED = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def gram_presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text and a column per hashed n-gram: 1 where the text has it.  A-Z count as a-z."""
    found = np.zeros((len(offsets) - 1, 1 << GRAM_BITS), np.uint8)
    grams, flat = np.zeros(data.size, np.uint32), found.reshape(-1)
    lowered = LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) << GRAM_BITS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(data.size)  # bytes to the end of the text
    for length in range(1, LONGEST_GRAM + 1):
        size = data.size - length + 1
        if size <= 0:
            break
        grams = (grams[:size] << np.uint32(8)) | lowered[length - 1:]
        codes = (grams * np.uint32(2654435761) + np.uint32(length * 0x9E3779B1 & 0xFFFFFFFF)) >> np.uint32(32 - GRAM_BITS)
        flat[(row[:size] + codes)[left[:size] >= length]] = 1
    return found


def stretches(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where even stretches of each text start (and the last one ends), and the number of stretches of each text."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // STRETCH_BYTES))
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(offsets[:-1], counts) + place * np.repeat(sizes, counts) // np.repeat(counts, counts)
    return np.append(starts, offsets[-1]), counts


def mean_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """A row per text and a column per language: the mean margin of the text's stretches."""
    data, offsets = text_data(texts)
    cuts, counts = stretches(offsets)
    margins = np.empty((len(cuts) - 1, weights.shape[1]), np.float32)
    for at in range(0, len(margins), BATCH_TEXTS):
        own = cuts[at:at + BATCH_TEXTS + 1]
        grams = gram_presence(data[own[0]:own[-1]], own - own[0]).astype(np.float32)
        margins[at:at + BATCH_TEXTS] = grams @ weights / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
    return np.add.reduceat(margins, np.cumsum(counts) - counts, axis=0) / counts[:, None]


def _batches(arrays: Iterator[pa.Array]) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
    for texts in arrays:
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        yield texts, [part.column(0).slice(k, BATCH_TEXTS) for part in text_slices(whole, "text")
                      for k in range(0, part.num_rows, BATCH_TEXTS)]


def has_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, offsets = text_data(texts)
    ascii_letters = np.append(0, np.cumsum(_LETTER[data]))[offsets]
    found = np.diff(ascii_letters) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(c.isalpha() for c in texts[row].as_py() or "")
    return found


def _stretch(text: str, count: str, place: Column) -> Column:
    """The bytes of one of a text's ``count`` even stretches, cut as :func:`stretches` does."""
    size = F.octet_length(text).cast("long")
    start, end = (F.floor((place + k) * size / F.col(count)).cast("int") for k in (0, 1))
    return F.substring(F.col(text).cast("binary"), start + 1, end - start)


def _packed_presence(text: str) -> Column:
    @F.arrow_udf("binary")
    def pack(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, parts in _batches(arrays):
            yield pa.array([row.tobytes() for part in parts
                            for row in np.packbits(gram_presence(*text_data(part)), axis=1)], pa.binary())

    return pack(text)


def fit_languages(documents: DataFrame, per_language: int = 300, landmarks: int = 64,
                  ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """Learn from ``text`` and ``lang``: the languages, and a weight for each n-gram and language.

    Rows without text or language are skipped, and copies of a text count once.  About ``per_language`` stretches of each
    language are drawn by hash, each as 4 kB of n-gram presence, and ``landmarks`` of
    them span the kernel space.
    """
    small_batches(documents.sparkSession)
    labelled = (documents.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
                .withColumn("stretches", F.greatest(F.lit(1), F.ceil(F.octet_length("text") / STRETCH_BYTES)).cast("int"))
                .withColumn("hash", F.xxhash64(F.lit(31), "text")))
    distinct = labelled.select("lang", "hash", "stretches").distinct()
    counts = {lang: n for lang, n in distinct.groupBy("lang").agg(F.sum("stretches")).collect()}
    if not counts:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    drawn = F.filter(F.sequence(F.lit(0), F.col("stretches") - 1),
                     lambda place: unit_random(31, "hash", place) < shares[F.col("lang")])
    parts = F.transform("drawn", lambda place: F.struct(
        unit_random(31, "hash", place).alias("order"), _stretch("text", "stretches", place).alias("part")))
    sample = (labelled.withColumn("drawn", drawn)
              .filter(F.size("drawn") > 0).select("lang", F.inline(parts)).dropDuplicates(["lang", "order"])
              .select("lang", "order", _packed_presence("part").alias("grams")).toPandas().sort_values(["order", "lang"]))
    languages = sorted(sample["lang"].unique())
    grams = np.unpackbits(np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), -1), axis=1)
    grams = grams.astype(np.float32) / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True, dtype=np.float32), 1))
    own = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    marks = grams[sample.groupby("lang").cumcount().to_numpy() < landmarks]
    rows, inner = (grams @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    left = rows.T @ rows + ridge * len(rows) * inner + 1e-6 * np.eye(len(inner))
    return languages, marks.T @ np.linalg.solve(left, rows.T @ own).astype(np.float32)


def identify_language(text: str | Column, model: tuple[list[str], np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    ``lang`` is ``und`` and the score 0 for null texts, texts without a letter, and
    where the model knows no language.
    """
    languages, weights = model

    @F.arrow_udf("lang string, score double")
    def identify(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*languages, UNDETERMINED], dtype=object)
        for texts, parts in _batches(arrays):
            best, scores = np.full(len(texts), len(languages)), np.zeros(len(texts))
            at = 0
            for part in parts if languages else []:
                each = mean_margins(part, weights)
                known, rows = has_letters(part), slice(at, at + len(part))
                best[rows] = np.where(known, each.argmax(axis=1), len(languages))
                scores[rows] = np.where(known, np.clip((each.max(axis=1) + 1) / 2, 0, 1), 0)
                at += len(part)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(scores)], ["lang", "score"])

    # A filter on the result would otherwise be pushed below it, and every text be classified twice.
    return identify.asNondeterministic()(text)
