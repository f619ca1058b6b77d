"""Collocations against a plain count of all phrases, and the filters they are counted in."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmark.llm import quotient
from shelfmark.llm.phrases import collocations

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


@pytest.mark.parametrize("bits", [8, 20, 22, 32])
@pytest.mark.parametrize("width", [2, 3, 4])
def test_filters_lose_no_key_and_add_up(bits, width):
    values = np.random.default_rng(bits + width)
    rows = [[values.integers(0, 2**bits if k else 30, 2000, dtype=np.uint64) // np.uint64(2**(bits - 4)) for _ in range(width)] for k in (0, 1)]
    want, merged = Counter(), Counter()
    for region_bits in (0, 3):
        filters = defaultdict(list)
        for ids in rows:
            want.update(zip(*(i.tolist() for i in ids)))
            keys, counts = quotient.tally(quotient.permute(quotient.pack(ids, bits)))
            regions = keys.left >> np.uint64(keys.half - region_bits) if region_bits else np.zeros(keys.left.size, np.uint64)
            for region in np.unique(regions):
                own = regions == region
                stored = quotient.store(quotient.Keys(keys.left[own], keys.right[own], keys.half), counts[own], region_bits)
                filters[int(region)].append(quotient.load(stored, keys.half, int(region), region_bits))
        for parts in filters.values():
            whole = quotient.Keys(*(np.concatenate([getattr(k, side) for k, _ in parts]) for side in ("left", "right")), width * bits // 2)
            keys, counts = quotient.tally(whole, np.concatenate([n for _, n in parts]))
            for *ids, n in zip(*(i.tolist() for i in quotient.unpack(quotient.restore(keys), bits)), counts.tolist()):
                merged[tuple(ids)] += n
    assert merged == want


def plain_collocations(rows, least, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for group, text in rows:
        group = "und" if group is None else group
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[group] += len(words)
            counts[group].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for group, n in counts.items():
        kept = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * kept[p[i:i + k]]}
        scored = []
        for p in kept.keys() - inside:
            score, cut = min((2000000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        found += [(group, rank, p.decode(), -a, left, right, total[group], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_equal_a_plain_count(spark):
    pick = random.Random(2)
    words = ["the", "THE", "é", "to", "in\x01", "in", "as", "well", "漢", "of", "x" * 50]

    def text(n):
        return "".join(pick.choice(words[:pick.randrange(2, 12)]) + pick.choice([" ", " ", "  ", "\t", " ", ". ", "\n", "-"]) for _ in range(n))

    rows = [(pick.choice(["xx", "xx", "yy", None, "und"]), text(pick.randrange(60))) for _ in range(400)]
    rows += [("xx", None), (None, ""), ("zz", " .,\n"), ("yy", text(20000)), ("ww", "once only"), *[("xx", "copied as well as ever")] * 50]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for least, top in ((30, 2000), (5, 40)):
        found = sorted(tuple(r) for r in collocations(table, "lang", least=least, top=top).collect())
        assert found == plain_collocations(rows, least, top) and len(found) > 60
    assert collocations(table.limit(0)).count() == 0


def test_counts_of_phrase_parts_are_not_broadcast(spark):
    table = spark.createDataFrame([("xx", "as well as ever")] * 40, "lang string, text string")
    plan = collocations(table)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [first#" in plan and "SortMergeJoin [rest#" in plan
