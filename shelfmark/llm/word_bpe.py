"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

A merge can only make tokens of the vocabulary.  Two neighbouring symbols that stand
together inside no token therefore never end up in one, and the text can be cut
between them before anything is merged.  Each distinct fragment is merged once, and
the ids of a text are those of its fragments, end to end.

Rules come from a ``tokenizers`` JSON file; its normaliser and its word pattern are
applied to each distinct word of a batch.  Results equal the library's.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from shelfmark.llm.textbytes import SPACE, coded_words, small_batches, text_slices

BATCH_BYTES = 1 << 22
KNOWN_WORDS = 400_000
SHORT = 40


class FragmentMerger:
    """Merges symbols by rank; ``vocabulary`` maps tokens to ids, ``merges`` lists pairs of tokens in order.

    A word is a string of symbols, one character each; its last symbol carries ``suffix``.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = ""):
        merges = list(merges)
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a.removesuffix(suffix) + b] for a, b in merges]
        plain = {token: id for token, id in vocabulary.items() if len(token) == 1}
        ending = {token[0]: id for token, id in vocabulary.items() if suffix and len(token) == 1 + len(suffix) and token.endswith(suffix)}
        self.width = max(map(ord, [*plain, *ending]), default=0) + 2  # the last place stands for unknown characters
        self.single = np.full(2 * self.width, -1, np.int64)
        for shift, symbols in ((0, plain), (self.width, ending if suffix else plain)):
            for symbol, id in symbols.items():
                self.single[ord(symbol) + shift] = id
        self.together = np.zeros((self.width, 2 * self.width), bool)
        for token in vocabulary:
            ends = bool(suffix) and token.endswith(suffix) and len(token) > len(suffix)
            marks = self.symbols([token[:-len(suffix)] if ends else token], ends or not suffix)
            self.together[marks[:-1], marks[1:]] = True
            if not suffix:  # the same letters inside a word
                self.together[marks[:-1], marks[1:] % self.width] = True
        self.known: dict[bytes, bytes] = {}

    def symbols(self, words: list[str], ends: bool = True) -> np.ndarray:
        """The characters of all words as numbers; those that end a word are higher by ``width``."""
        marks = np.minimum(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), self.width - 1).astype(np.int32)
        if ends and words:
            marks[np.cumsum([len(w) for w in words]) - 1] += self.width
        return marks

    def fragments(self, marks: np.ndarray) -> np.ndarray:
        """Where each fragment ends: after a word, and between symbols that no token holds together."""
        inner = marks[:-1] < self.width
        joined = inner & self.together[np.where(inner, marks[:-1], 0), marks[1:]]
        return np.append(np.flatnonzero(~joined) + 1, marks.size)

    def merge(self, ids: list[int]) -> list[int]:
        """Join the lowest-ranked neighbours, leftmost first, until none fit."""
        if len(ids) > SHORT:
            return self._merge_long(ids)
        rank_of, none = self.ranks.get, len(self.merged)
        while len(ids) > 1:
            ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            ids[at:at + 2] = [self.merged[best]]
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, whose time does not grow with the square of the length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.ranks[pair], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if right == len(ids) or self.ranks.get((ids[at], ids[right])) != rank:
                continue  # one of the two was merged meanwhile
            ids[at], ids[right], after[at] = self.merged[rank], -1, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids) and (pair := (ids[left], ids[after[left]])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left))
        return [id for id in ids if id >= 0]

    def encode(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """Ids of all words end to end as 32-bit numbers, and where each word's begin (one more than words).

        Characters without a token give none.
        """
        marks = self.symbols(words)
        if not marks.size:
            return b"", np.zeros(len(words) + 1, np.int64)
        ends, data, ids, at = self.fragments(marks), marks.tobytes(), [], 0
        for end in ends.tolist():
            key = data[4 * at:4 * end]
            found = self.known.get(key)
            if found is None:
                found = array("i", self.merge([id for id in self.single[marks[at:end]].tolist() if id >= 0])).tobytes()
                if len(self.known) < KNOWN_WORDS and end - at <= SHORT:
                    self.known[key] = found
            ids.append(found)
            at = end
        before = np.cumsum([0, *map(len, ids)]) // 4
        return b"".join(ids), before[np.searchsorted(ends, np.cumsum([0, *map(len, words)]), side="right")]


class WordBpeCodec:
    """Ids of whole texts and back, by the rules of one ``tokenizers`` JSON file."""

    def __init__(self, rules: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(rules)
        spec = json.loads(rules)
        model = spec["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in (
                "dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")) or spec["decoder"]:
            raise ValueError("only plain byte-pair models without a decoder can be used")
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merger = FragmentMerger(model["vocab"], pairs, model.get("end_of_word_suffix") or "")
        self.special = special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or re.search(r"\s", t["content"])
               for t in spec["added_tokens"]):
            raise ValueError("added tokens must stand for themselves")
        self.special_pattern = re.compile("(" + "|".join([*map(re.escape, sorted(special, key=len, reverse=True)), "(?!)"]) + ")")
        tokens = {id: token for token, id in {**model["vocab"], **special}.items()}
        self.tokens = pa.array([tokens.get(k, "") for k in range(max(tokens) + 1)])
        self.known: dict[bytes, bytes] = {}

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.library.pre_tokenizer.pre_tokenize_str(text)

    def _mixed_word(self, text: str) -> bytes:
        """Ids of a word that holds added tokens or white space beyond ASCII."""
        ids = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
            elif part:
                ids.append(self.merger.encode([piece for piece, _ in self._pieces(self.library.normalizer.normalize_str(part))])[0])
        return b"".join(ids)

    def word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each stretch of text without white space, as 32-bit numbers.

        All but mixed words go through the normaliser and the word pattern together.
        """
        plain = [w for w in words if len(w.split()) == 1 and not self.special_pattern.search(w)]
        text = self.library.normalizer.normalize_str(" ".join(plain))
        if len(text.split(" ")) != len(plain):  # the normaliser does not keep these words apart
            plain, text = [], ""
        sizes = [len(w) + 1 for w in text.split(" ")] if plain else []
        found = self._pieces(text)
        ids, bounds = self.merger.encode([piece for piece, _ in found])
        firsts = np.searchsorted([start for _, (start, _) in found], np.cumsum([0, *sizes]))
        ends = (4 * bounds[firsts]).tolist()
        spans = iter(zip(ends, ends[1:]))
        taken = set(plain)
        for word in words:
            if word in taken:
                first, last = next(spans)
                yield ids[first:last]
            else:
                yield self._mixed_word(word)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; none for null and empty texts."""
        words, codes, bounds = coded_words(texts, SPACE)
        distinct = words.to_pylist()
        new = [w for w in distinct if w not in self.known]
        own = dict(zip(new, self.word_ids([w.decode() for w in new])))
        found = [own[w] if w in own else self.known[w] for w in distinct]
        if len(self.known) < KNOWN_WORDS:  # the first words met are the frequent ones
            self.known |= {w: ids for w, ids in own.items() if len(w) <= SHORT}
        starts = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))
        ends = np.append(0, np.cumsum(np.diff(starts)[codes]))
        return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), lists.take(pa.array(codes)).flatten())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list with one space between them, as the library gives them without a decoder."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
        tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), self.tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")


@lru_cache(maxsize=2)
def load_codec(rules: str) -> WordBpeCodec:
    return WordBpeCodec(rules)


def _rules(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_token_ids(documents: DataFrame, model_path: str) -> DataFrame:
    """Add the byte-pair encoding of ``text`` to documents, and its decoding.

    Adds ``token_ids`` (as the tokenizers library gives them without begin and end
    marks; none for null and empty texts), ``n_tokens`` and ``decoded``.  Columns of
    these names are replaced; repeated rows stay.  Texts are handled whole, about
    4 MB at a time, and a longer one by itself.
    """
    small_batches(documents.sparkSession)
    rules = _rules(model_path)
    load_codec(rules)  # unusable rules fail here and not in a task
    added = ["token_ids", "n_tokens", "decoded"]
    documents = documents.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(rules)
        for whole in batches:
            for batch in text_slices(whole, "text", BATCH_BYTES):
                ids = codec.encode(batch.column("text"))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, pc.cast(pc.list_value_length(ids), pa.int64()), codec.decode(ids)],
                                                 [*batch.schema.names, *added])

    schema = StructType([*documents.schema, StructField("token_ids", ArrayType(IntegerType())),
                         StructField("n_tokens", LongType()), StructField("decoded", StringType())])
    return documents.mapInArrow(encode, schema)


def decode_tokens(ids: str | Column, model_path: str) -> Column:
    """Text of each list of token ids; empty for null and empty lists."""
    rules = _rules(model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield load_codec(rules).decode(lists)

    return decode(ids)
