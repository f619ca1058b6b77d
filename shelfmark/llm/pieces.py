"""SentencePiece encoding and decoding by a shared-prefix Viterbi pass.

The distinct words of a batch, marked with their leading spaces, are sorted, which
is the depth-first order of their trie.  The forward pass keeps its state for each
character of the current path, so a word only pays for the characters it does not
share with the word before.

For a unigram model the state of a prefix is its best score.  For a BPE model a
step is allowed only if merging would leave the two neighbouring pieces as they
are.  Exactly one path then reaches each prefix, and it is the segmentation that
merging gives, so results equal the SentencePiece library's for both kinds.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from shelfmark.llm.textbytes import small_batches, text_data, text_slices
from shelfmark.llm.tokens import load_processor

MARK = "▁"
BATCH_BYTES = 1 << 21
KNOWN_WORDS = 20_000
UNKNOWN_PENALTY = 10.0


class PrefixSegmenter:
    """Segments words given in sorted order; ``scores`` has every piece that text can give."""

    def __init__(self, scores: dict[str, float], merging: bool):
        self.scores, self.merging = scores, merging
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.after: dict[str, dict[str, bool]] = {}

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbouring symbols, leftmost first, until none fit."""
        symbols = list(text)
        while len(symbols) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``before`` and ``piece`` apart, each in one piece."""
        known = self.merge(before + piece) == ([before, piece] if before else [piece])
        self.after.setdefault(before, {})[piece] = known
        return known

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Pieces of each word.  Unsorted words give the same pieces, at more cost."""
        previous, last, state = "", [""], [self.after.setdefault("", {}) if self.merging else 0.0]
        step = self._merged_steps if self.merging else self._scored_steps
        for word in words:
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1:], state[shared + 1:]
            step(word, shared, last, state)
            previous = word
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield pieces[::-1]

    def _merged_steps(self, word: str, shared: int, last: list[str], state: list[dict[str, bool]]) -> None:
        """For each further character, the one piece that ends there and may follow the path to its start."""
        scores = self.scores
        for end in range(shared + 1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                follows = state[start].get(piece)
                if follows or follows is None and (piece in scores or start == end - 1) and self.may_follow(last[start], piece):
                    break
            else:
                raise ValueError(f"no merged path reaches {word[:end]!r}")
            last.append(piece)
            state.append(self.after.setdefault(piece, {}))

    def _scored_steps(self, word: str, shared: int, last: list[str], state: list[float]) -> None:
        """For each further character, the piece that ends there with the best total score."""
        for end in range(shared + 1, len(word) + 1):
            best, choice = state[end - 1] + self.scores.get(word[end - 1], self.unknown), word[end - 1]
            for start in range(max(0, end - self.longest), end - 1):
                score = self.scores.get(word[start:end])
                if score is not None and state[start] + score > best:
                    best, choice = state[start] + score, word[start:end]
            last.append(choice)
            state.append(best)


class PieceCodec:
    """Ids of whole texts and back, for one model that keeps all white space."""

    def __init__(self, model: bytes, merging: bool):
        processor = load_processor(model)
        if processor.encode("ﬁ  a ", out_type=str)[:2] != [MARK, "ﬁ"] or processor.decode(
                processor.encode("a  b ")) != "a  b ":
            raise ValueError("only models that keep texts as they are can be used")
        every = range(processor.get_piece_size())
        self.ids = {processor.id_to_piece(k): k for k in every
                    if not (processor.is_byte(k) or processor.is_control(k) or processor.is_unknown(k))}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.segmenter = PrefixSegmenter({p: processor.get_score(k) for p, k in self.ids.items()}, merging)
        self.known: dict[str, bytes] = {}
        self.line_breaks_alone = not any("\n" in p for p in self.ids)
        raw = [b"" if processor.is_control(k) else processor.id_to_piece(k).replace(MARK, " ").encode() for k in every]
        for byte, k in enumerate(self.byte_ids):
            raw[k] = bytes([byte])
        self.raw = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])

    def word_ids(self, pieces: list[str]) -> bytes:
        """Ids of the pieces as 32-bit numbers; characters without a piece are spelled in bytes."""
        ids = [self.ids.get(p) for p in pieces]
        if None in ids:
            ids = [k for p in pieces for k in ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()])]
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", pc.replace_substring(texts, MARK, " "), ""))
        data, offsets = text_data(texts)
        space, line = data == 0x20, (data == 0x0A) & self.line_breaks_alone
        first = space | line
        first[1:] &= ~(space[1:] & space[:-1])
        first[1:] |= line[:-1]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(first)
        words = pa.Array.from_buffers(pa.string(), begin.size, [
            None, pa.py_buffer(np.append(begin, data.size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = pc.replace_substring(words.dictionary, " ", MARK).to_pylist()
        # The first words met are the frequent ones; beyond the limit, others are kept for this batch only.
        new = sorted(w for w in distinct if w not in self.known)
        own = {w: self.word_ids(pieces) for w, pieces in zip(new, self.segmenter.segment(new))}
        found = [self.known.get(w) or own[w] for w in distinct]
        if len(self.known) < KNOWN_WORDS:
            self.known |= own
        flat = np.frombuffer(b"".join(found), np.int32)
        ids, ends = _gather(flat, np.cumsum([0, *map(len, found)]) // 4, words.indices.to_numpy())
        bounds = np.append(0, ends)[np.searchsorted(begin, offsets)]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        data, ends = _gather(*self.raw, ids.flatten().to_numpy())
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer(np.append(0, ends)[bounds].astype(np.int32)), pa.py_buffer(data)])
        return pa.array([t.as_buffer().to_pybytes()[1:].decode(errors="replace") for t in texts], pa.string())


def _gather(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[offsets[c]:offsets[c + 1]]`` of all codes, end to end, and where each ends."""
    sizes = np.diff(offsets)[codes]
    ends = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(offsets[codes] - ends + sizes, sizes)], ends


@lru_cache(maxsize=2)
def load_codec(model: bytes, merging: bool) -> PieceCodec:
    return PieceCodec(model, merging)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def with_pieces(documents: DataFrame, model_path: str, merging: bool = True) -> DataFrame:
    """Add the SentencePiece encoding of ``text`` to documents, checked by decoding it.

    Adds ``piece_ids`` (as the SentencePiece library gives them; none for null and
    empty texts), ``n_pieces`` and ``restored`` (whether decoding gives the text
    back; it does not where a text holds the space mark itself).  Columns of these
    names are replaced.  ``merging`` tells a BPE model from a unigram model.
    """
    small_batches(documents.sparkSession)
    model = _model(model_path)
    added = ["piece_ids", "n_pieces", "restored"]
    documents = documents.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model, merging)
        for whole in batches:
            for batch in text_slices(whole, "text", BATCH_BYTES):
                ids = codec.encode(batch.column("text"))
                same = pc.equal(codec.decode(ids), pc.fill_null(batch.column("text"), ""))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, pc.list_value_length(ids), same],
                                                 [*batch.schema.names, *added])

    schema = StructType([*documents.schema, StructField("piece_ids", ArrayType(IntegerType())),
                         StructField("n_pieces", IntegerType()), StructField("restored", BooleanType())])
    return documents.mapInArrow(encode, schema)


def decode_pieces(ids: str | Column, model_path: str, merging: bool = True) -> Column:
    """Text of each list of piece ids; empty for null and empty lists."""
    model = _model(model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            parts = [load_codec(model, merging).decode(lists.slice(k, 256)) for k in range(0, len(lists), 256)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)
