"""Exact and near duplicates against brute force over small corpora made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfmark.llm.components import connected_components
from shelfmark.llm.exact_index import directory_bits, exact_groups, grow_directory
from shelfmark.llm.minhash import near_duplicates

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def corpus():
    """A hundred texts: near copies of a few, exact copies, and odd ones."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(6):
        base = [pick.choice(words) for _ in range(pick.choice([12, 60, 150]))]
        for _ in range(14):
            copy = list(base)
            for _ in range(pick.randrange(0, 1 + len(base) // 12)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    return texts + [None, "", " \n\t", "One", "one", "ONE two", "one  TWO", "É one", "é one", "x" * 5000, texts[0].upper(), texts[0]]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_brute_force(texts, width, percent):
    sets, parent = [shingles(t, width) for t in texts], list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for b, other in enumerate(sets):
        for a, one in enumerate(sets[:b]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k), root(k) == k) for k in range(len(texts))}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    texts = corpus()
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, component string")
    found = {r[0]: r[1:] for r in near_duplicates(table, width).collect()}
    assert found == groups_by_brute_force(texts, width, 80)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert dict(connected_components(chain).collect()) == {k: 0 for k in range(1, 41)} | {101: 100}


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_groups_equal_brute_force(spark, key_bits):
    """Two-bit keys make almost every text collide, so chains must tell texts apart."""
    texts = corpus()
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string")
    folded = [(t or "").translate(FOLD) for t in texts]
    expected = {}
    for k, text in enumerate(folded):
        own = [j for j, other in enumerate(folded) if other == text]
        expected[k] = (own[-1], len(own), own[-1] == k, hashlib.sha256(text.encode()).hexdigest())
    found = {r[0]: r[1:] for r in exact_groups(table.repartition(3), key_bits, bucket_bytes=2000).collect()}
    assert found == expected


def test_exact_groups_of_nothing(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert grow_directory(np.array([1, 1, 1, 1, 9, 1, 0, 0]), 5).tolist() == [0, 0, 0, 0, 4, 5, 6, 6]


def test_the_index_holds_groups_and_copies(spark, tmp_path):
    texts = ["a b", "A b", "c", None, "a B", ""] * 5
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    exact_groups(table, key_bits=1, index_path=str(tmp_path / "index")).count()
    entries = spark.read.parquet(str(tmp_path / "index")).select("text", "last_id", "copies").collect()
    assert sorted(map(tuple, entries)) == [("", 29, 10), ("a b", 28, 15), ("c", 26, 5)]


def test_directory_depth_follows_the_bytes():
    for n_bytes in (0, 1, 99, 100, 5_000, 10**9):
        slots = 1 << directory_bits(n_bytes, 100)
        assert 2 * n_bytes <= 100 * slots <= max(200, 4 * n_bytes)
