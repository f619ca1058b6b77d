"""Counting quotient filters over keys of several word ids.

A key's bits are permuted invertibly, which spreads keys evenly.  The leading bits
name the region, the next ones (the quotient) a slot within it; the rest is kept in
full, so no two keys are ever confused and each can be had back.  Filters are sorted.
Merging some of one region adds up the counts of equal keys.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfmark.llm.textbytes import mix

ROUNDS = tuple(mix(np.arange(1, 5, dtype=np.uint64)))
U64 = np.uint64


class Keys(NamedTuple):
    """Two halves of ``half`` bits for each key."""

    left: np.ndarray
    right: np.ndarray
    half: int


def _mask(bits: int) -> np.uint64:
    return U64((1 << bits) - 1)


def pack(ids: list[np.ndarray], bits: int) -> Keys:
    """Keys of ids with ``bits`` (even, at most 32) each; ids come as one array for each position."""
    half, total = len(ids) * bits // 2, len(ids) * bits
    left, right = np.zeros(ids[0].size, U64), np.zeros(ids[0].size, U64)
    for position, word in enumerate(ids, 1):
        shift = total - position * bits
        if shift >= half:
            left |= word << U64(shift - half)
        elif shift + bits <= half:
            right |= word << U64(shift)
        else:
            left |= word >> U64(half - shift)
            right |= word << U64(shift) & _mask(half)
    return Keys(left, right, half)


def unpack(keys: Keys, bits: int) -> list[np.ndarray]:
    ids, total = [], 2 * keys.half
    for position in range(1, total // bits + 1):
        shift = total - position * bits
        if shift >= keys.half:
            word = keys.left >> U64(shift - keys.half)
        elif shift + bits <= keys.half:
            word = keys.right >> U64(shift)
        else:
            word = keys.left << U64(keys.half - shift) | keys.right >> U64(shift)
        ids.append(word & _mask(bits))
    return ids


def permute(keys: Keys) -> Keys:
    left, right, half = keys
    for salt in ROUNDS:
        left, right = right, left ^ mix(right ^ salt) & _mask(half)
    return Keys(left, right, half)


def restore(keys: Keys) -> Keys:
    """Undo :func:`permute`."""
    left, right, half = keys
    for salt in reversed(ROUNDS):
        left, right = right ^ mix(left ^ salt) & _mask(half), left
    return Keys(left, right, half)


def tally(keys: Keys, counts: np.ndarray | None = None) -> tuple[Keys, np.ndarray]:
    """Sorted distinct keys with the sum of their counts (1 each if not given)."""
    left, right, half = keys
    if 2 * half <= 64:
        whole = left << U64(half) | right
        if counts is None:
            whole = np.sort(whole)
        else:
            order = np.argsort(whole)
            whole, counts = whole[order], counts[order]
        left, right = whole >> U64(half), whole & _mask(half)
    else:
        order = np.lexsort((right, left))
        left, right, counts = left[order], right[order], None if counts is None else counts[order]
    first = np.ones(left.size, bool)
    first[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    begin = np.flatnonzero(first)
    sums = np.diff(np.append(begin, left.size)) if counts is None else np.add.reduceat(counts, begin) if begin.size else counts
    return Keys(left[begin], right[begin], half), sums


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """Numbers of ``bits`` in as few whole bytes as hold them."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(bits + 7) // 8]).tobytes()


def _widen(data: bytes, bits: int, size: int) -> np.ndarray:
    wide = np.zeros((size, 8), np.uint8)
    wide[:, :(bits + 7) // 8] = np.frombuffer(data, np.uint8).reshape(size, -1) if bits and size else 0
    return wide.view("<u8").ravel()


def store(keys: Keys, counts: np.ndarray, region_bits: int) -> dict[str, bytes | int]:
    """The filter of sorted keys that share their leading ``region_bits``.

    Slots are written in unary: a one for each key, a zero after each slot.
    """
    slot_bits = min(keys.half - region_bits, int(keys.left.size).bit_length())
    low = keys.half - region_bits - slot_bits
    slots = (keys.left >> U64(low) & _mask(slot_bits)).astype(np.int64)
    marks = np.zeros(slots.size + (1 << slot_bits), bool)
    marks[slots + np.arange(slots.size)] = True
    return {"size": slots.size, "slots": np.packbits(marks).tobytes(), "rests": _narrow(keys.left & _mask(low), low),
            "tails": _narrow(keys.right, keys.half), "counts": counts.astype(np.min_scalar_type(int(counts.max(initial=1)))).tobytes()}


def load(stored: dict[str, bytes | int], half: int, region: int, region_bits: int) -> tuple[Keys, np.ndarray]:
    size = stored["size"]
    slot_bits = min(half - region_bits, int(size).bit_length())
    low = half - region_bits - slot_bits
    marks = np.flatnonzero(np.unpackbits(np.frombuffer(stored["slots"], np.uint8)))
    slots = (marks - np.arange(size)).astype(U64)
    left = _widen(stored["rests"], low, size) | slots << U64(low) | U64(region) << U64(half - region_bits)
    counts = np.frombuffer(stored["counts"], f"<u{len(stored['counts']) // size}").astype(np.int64)
    return Keys(left, _widen(stored["tails"], half, size), half), counts
