"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in batches of about equal bytes, and only lengths go back to
Spark.  A long text is cut where a word starts: no piece spans that place, so the
parts have as many tokens as the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 18
PART_CHARS = 1 << 14
WORD_START = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


@lru_cache(maxsize=2)
def load_processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def text_parts(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """Cut a text before words, without the one space that the encoder puts before every text."""
    parts, at = [], 0
    while len(text) - at > part_chars and (cut := WORD_START.search(text, at + part_chars)):
        parts.append(text[at:cut.start()])
        at = cut.end()
    return [*parts, text[at:]]


def count_texts(processor, texts: list[str | None]) -> np.ndarray:
    """Tokens of each text; null counts as empty."""
    counts = np.zeros(len(texts), np.int64)
    parts, rows, held = [], [], 0
    for row, text in enumerate([*texts, None]):
        if row == len(texts) or held > BATCH_BYTES:
            np.add.at(counts, rows, [len(ids) for ids in processor.encode(parts, num_threads=1)])
            parts, rows, held = [], [], 0
        for part in text_parts(text or ""):
            parts.append(part)
            rows.append(row)
            held += len(part)
            if held > BATCH_BYTES and row < len(texts):
                np.add.at(counts, rows, [len(ids) for ids in processor.encode(parts, num_threads=1)])
                parts, rows, held = [], [], 0
    return counts


def token_count(text: str | Column, model_path: str) -> Column:
    """Number of tokens of each text, without begin and end marks; 0 for null and empty texts.

    The model must put a space before each text and keep all others, and no piece
    may go on past the start of a word.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    processor = load_processor(model)
    if "".join(processor.encode(" a  b", out_type=str)) != "▁▁a▁▁b" or any(
            re.search("[^▁]▁", processor.id_to_piece(k)) for k in range(processor.get_piece_size())):
        raise ValueError(f"{model_path}: texts of this model cannot be cut before words")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(count_texts(load_processor(model), texts.to_pylist()))

    return count(text)
