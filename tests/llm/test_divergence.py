"""The comparison of sources against a plain version on rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

from shelfmark.llm import divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def plain_divergence(rows, least=10, top=10):
    used, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(TERM, (text or "").translate(LOWER))
        used[lang, source].update(terms)
        seen[lang].update(set(terms))
    found = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        groups = {s: c for (x, s), c in used.items() if x == lang}
        groups[None] = sum(groups.values(), Counter())
        shares = {}
        for source, counts in groups.items():
            total = sum(counts[t] for t in kept)
            shares[source] = {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def value(p, q):
            return (p - q)**2 // (p + q)

        whole = shares.pop(None)
        for source, own in shares.items():
            parts = {"pair": [(-sum(value(own[t], q[t]) for t in kept), other.encode()) for other, q in shares.items() if other != source],
                     "term": [(-value(own[t], whole[t]), t.encode()) for t in kept if groups[source][t] and own[t] > whole[t]]}
            for part, items in parts.items():
                found += [(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(sorted(items), 1)
                          if part == "pair" or rank <= top]
    return sorted(found)


def test_sources_are_compared_as_a_plain_count_does(spark, monkeypatch):
    pick = random.Random(6)
    words = ["a", "The", "the", "über", "漢字", "x1y", "abcd", "abcdefgh", "abcdefgi", "l" * 3000, "it's", "ABCDEFGHIJKLMNOPQ", "é"]
    words += ["".join(pick.choice("aeiknt") for _ in range(pick.randrange(1, 9))) for _ in range(60)]

    def text():
        own = pick.sample(words, 30)
        return " ".join(pick.choice(own) for _ in range(pick.randrange(40)))

    rows = [(text(), pick.choice(["xx", "xx", "yy", None]), pick.choice(["web", "web", "wiki", "é", None, ""])) for _ in range(300)]
    rows += [(None, "xx", "blank"), ("12 3", "zz", "one"), ("rare words", "zz", "two"), *[("copy of this", "yy", "web")] * 12, ("the " * 30000, "xx", "long")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    want = plain_divergence(rows)
    assert sorted(tuple(r) for r in divergence.source_divergence(table).collect()) == want
    assert {r[2] for r in want} == {"pair", "term"} and ("zz", "one", "pair", "two", 0, 1) in want
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 20)
    assert sorted(tuple(r) for r in divergence.source_divergence(table).collect()) == want
    assert divergence.source_divergence(table.limit(0)).count() == 0
