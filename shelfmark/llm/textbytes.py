"""Byte-level helpers for Arrow functions over a text column.

Texts are read straight from Arrow's buffers as NumPy byte arrays, so words are
found and hashed without making a Python object for each.  Words are maximal
runs of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BYTE_VALUES[SPACE] = 0

SLICE_BYTES = 1 << 20
STRETCH_BYTES = 1 << 18


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; one longer text stands alone."""
    ends = text_offsets(batch.column(column))[1:]
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else int(ends[0]) - text_length(batch.column(column), 0)
        stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def gathered(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join small batches until their texts hold ``max_bytes``; one longer text stands alone."""
    held, size = [], 0
    for whole in batches:
        for part in text_slices(whole, column, max_bytes):
            ends = text_offsets(part.column(column))
            if held and size + int(ends[-1] - ends[0]) > max_bytes:
                yield pa.concat_batches(held)
                held, size = [], 0
            held.append(part)
            size += int(ends[-1] - ends[0])
    if held:
        yield pa.concat_batches(held)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` rows at a time; texts are long, and batches go by rows."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def text_length(array: pa.Array, row: int) -> int:
    offsets = text_offsets(array)
    return int(offsets[row + 1] - offsets[row])


def text_offsets(array: pa.Array) -> np.ndarray:
    """Byte offsets of each text in the array's data buffer (one more than rows)."""
    width = np.int64 if pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type) else np.int32
    if len(array) == 0:
        return np.zeros(1, dtype=width)
    return np.frombuffer(array.buffers()[1], dtype=width)[array.offset:array.offset + len(array) + 1]


def text_data(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each starts and ends.  Null texts are empty."""
    offsets = text_offsets(array).astype(np.int64)
    buffer = array.buffers()[2] if len(array) else None
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.empty(size, np.uint64), np.empty(size, np.uint64)
    up[0] = down[0] = 1
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each text's first word in that list (one more than texts).

    Works through the bytes in stretches that end at white space or at the end
    of a text, so memory does not grow with the longest text.
    """
    if not data.size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes, starts, at = [], [], 0
    while at < data.size:
        stop = min(data.size, at + STRETCH_BYTES)
        while stop < data.size and not SPACE[data[stop]]:
            gaps = np.flatnonzero(SPACE[data[stop:stop + STRETCH_BYTES]])
            stop = stop + int(gaps[0]) if gaps.size else min(data.size, stop + STRETCH_BYTES)
        part = data[at:stop]
        inside = ~SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = offsets[(offsets >= at) & (offsets < stop)] - at
        first[own] = inside[own]
        begin = np.flatnonzero(first)
        if begin.size:
            up, down = _powers(max(STRETCH_BYTES * 2, 1 << int(part.size).bit_length()))
            sums = np.add.reduceat(_BYTE_VALUES[part] * up[:part.size], begin)
            hashes.append(mix(sums * down[begin]))
            starts.append(begin + at)
        at = stop
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    for first, last in zip(bounds[:-1], bounds[1:]):
        words = hashes[first:last]
        if not words.size:
            yield words
            continue
        span = min(width, words.size)
        total = np.full(words.size - span + 1, span, np.uint64)
        for k in range(span):
            total = total * np.uint64(_BASE) + words[k:words.size - span + 1 + k]
        yield np.unique(mix(total))


def coded_words(texts: pa.Array, gaps: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words as bytes, the number of each word in that list, and each text's first word (one more than texts).

    ``gaps`` marks the byte values that stand between words.  Null texts have no words.
    """
    words, codes, begin, offsets = placed_words(*text_data(texts), gaps)
    return words, codes, np.searchsorted(begin, offsets)


def placed_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`coded_words`, with the byte where each word begins; texts lie end to end in ``data``."""
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    own = offsets[:-1][np.diff(offsets) > 0]
    first[own] = inside[own]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    begin = np.flatnonzero(first)
    ends = np.cumsum(np.flatnonzero(last) + 1 - begin)
    words = pa.Array.from_buffers(pa.binary(), begin.size, [
        None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[inside])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), begin, offsets
