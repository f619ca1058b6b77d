"""Mixing, sharding, token counts, piece encoding and the learned filters on made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import grades, language, mixing, pieces, quality_rules, reputation, sharding, tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizers")
ODD = [None, "", " ", "  a  b ", "\n\na", "▁a▁▁b", "①ﬁ é\x00", "x" * 3000, "漢字 かな", "<s> <0x41>", "🙂 🙂🙂", "a\tb\r\n  c",
       "word " * 9000, "  spaced   out  " * 3000]


def rows(spark, texts, **more):
    return spark.createDataFrame([(k, t, *[v[k] for v in more.values()]) for k, t in enumerate(texts)],
                                 ", ".join(["doc_id long, text string", *[f"{n} string" for n in more]]))


@needs_model
def test_token_counts_and_pieces_equal_the_library(spark):
    pick = random.Random(5)
    texts = ODD + ["".join(pick.choice("abetinorsh  \n.,éüжд漢①0123456789") for _ in range(pick.randrange(80))) for _ in range(400)]
    with open(MODEL, "rb") as file:
        ids = tokens.load_processor(file.read()).encode([t or "" for t in texts])
    table = rows(spark, texts, n_pieces=["clash"] * len(texts))
    counted = {r[0]: r[1] for r in table.select("doc_id", tokens.token_count("text", MODEL)).collect()}
    encoded = pieces.with_pieces(table, MODEL)
    found = encoded.select("*", pieces.decode_pieces("piece_ids", MODEL).alias("decoded")).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.piece_ids == ids[row.doc_id] and row.n_pieces == counted[row.doc_id] == len(ids[row.doc_id])
        assert row.decoded == text.replace("▁", " ") and row.restored == ("▁" not in text)


def test_unigram_segmentation_has_the_best_score():
    """Against every segmentation, with a small table of pieces made up for the test."""
    scores = {"a": -3.0, "b": -3.1, "c": -4.0, "ab": -4.5, "bc": -5.0, "abc": -8.9, "ca": -4.2, "cab": -7.7}

    def every(text):
        return [[]] if not text else [[text[:k], *rest] for k in range(1, 4) if text[:k] in scores for rest in every(text[k:]) if len(text) >= k]

    words = sorted({"".join(random.Random(k).choice("abc") for _ in range(k % 9 + 1)) for k in range(200)})
    for word, found in zip(words, pieces.PrefixSegmenter(scores, merging=False).segment(words)):
        assert "".join(found) == word
        assert sum(map(scores.get, found)) == pytest.approx(max(sum(map(scores.get, x)) for x in every(word)))


def test_mixture_reaches_its_targets(spark):
    pick = random.Random(1)
    sources = [pick.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    texts = [None if k == 5 else "w " * pick.randrange(0, 60) for k in range(600)]
    table = rows(spark, texts, source=sources, copies=["clash"] * 600)
    found = mixing.mixture(table, (5, 2, 1), share=1.5).collect()
    words = {k: len((t or "").split()) for k, t in enumerate(texts)}
    size, taken, target = Counter(), Counter(), {}
    for row in found:
        source = sources[row.doc_id]
        assert row["size"] == words[row.doc_id] and row.taken == row["size"] * row.copies and row.copies <= 2
        size[source] += row["size"]
        taken[source] += row.taken
        target[source] = row.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6 and abs(taken[source] - target[source]) <= 15
    level = {s: target[s] / w for s, w in zip(["a", "b", "c", None], (5, 2, 1, 5)) if target[s] < 2 * size[s] - 1e-6}
    assert max(level.values(), default=0) == pytest.approx(min(level.values(), default=0))
    copies = Counter(r.doc_id for r in mixing.mix_documents(table, (5, 2, 1), share=1.5).collect())
    assert copies == Counter({r.doc_id: r.copies for r in found if r.copies})
    assert mixing.mixture(table.limit(0), (5, 2, 1)).count() == 0


def test_longer_documents_have_higher_odds_in_a_source_that_is_cut_down(spark):
    table = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"),
                                      F.expr("repeat('w ', IF(id % 2 = 0, 10, 40))").alias("text"))
    for share in (0.5, 0.9):
        found = mixing.mixture(table, (1,), share=share).groupBy("size").agg(
            F.avg("copies").alias("p"), F.sum("taken").alias("taken")).collect()
        odds = {r["size"]: r.p / (1 - r.p) for r in found}
        assert odds[40] / odds[10] == pytest.approx(1.6 / 0.5, rel=0.15)
        assert abs(sum(r.taken for r in found) - share * 500_000) <= 20


def test_shards_hold_the_mixture(spark, tmp_path):
    sources = ["a"] * 300 + ["b"] * 90 + [None] * 41
    texts = [None, ""] + ["é" * (k % 7) for k in range(429)]
    table = rows(spark, texts, source=sources, shard=["clash"] * 431)
    found = sharding.interleaved_shards(table, 7).collect()
    slots, mixed = defaultdict(list), defaultdict(Counter)
    for row in found:
        assert row["size"] == 8 + len((texts[row.doc_id] or "").encode())
        slots[row.shard].append(row.slot)
        mixed[row.shard][sources[row.doc_id]] += 1
    assert len(found) == 431 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, total in Counter(sources).items():
        assert all(abs(m[source] - total / 7) <= 2 for m in mixed.values())
    assert sharding.interleaved_shards(table.limit(0), 7).count() == 0
    sharding.write_shards(table.drop("shard"), str(tmp_path / "shards"), 7)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 7


def sentences(letters, n, seed):
    pick = random.Random(seed)
    return [" ".join("".join(pick.choice(letters) for _ in range(pick.randrange(2, 8))) for _ in range(30)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    """Two made-up languages with different letters."""
    learnt = sentences("aeiknt", 40, 1) + sentences("oumlsr", 40, 2)
    model = language.fit_languages(rows(spark, [*learnt, None, "x"], lang=["xx"] * 40 + ["yy"] * 40 + ["xx", None]), landmarks=10)
    texts = sentences("aeiknt", 10, 3) + sentences("oumlsr", 10, 4) + [None, "", "12 !", "①"]
    found = [r[0] for r in rows(spark, texts).select(language.identify_language("text", model)).collect()]
    assert [r.lang for r in found] == ["xx"] * 10 + ["yy"] * 10 + ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found)
    unlearnt = language.fit_languages(rows(spark, texts, lang=[None] * len(texts)))
    assert {r[0].lang for r in rows(spark, texts).select(language.identify_language("text", unlearnt)).collect()} == {"und"}


def test_languages_of_book_length_texts(spark):
    """Two made-up languages with the same letters and other habits; whole books of both have the same n-grams."""
    def book(common, rare, size, seed):
        pick = np.random.default_rng(seed)
        words = ["".join(pick.choice(list("aeiknotrs"), pick.integers(2, 5))) for _ in range(4000)]
        chosen = pick.choice([*common, *rare, *words], size // 4,
                             p=[0.3 / len(common)] * len(common) + [2e-4 / len(rare)] * len(rare) + [0.6998 / 4000] * 4000)
        return " ".join(chosen)

    one, other = ["zab", "zeb", "zib", "zob"], ["bax", "bex", "bix", "box"]
    learnt = [book(one, other, 1500, k) for k in range(60)] + [book(other, one, 1500, k) for k in range(60, 120)]
    learnt += [book(one, other, 300_000, 120), book(other, one, 300_000, 121)]
    model = language.fit_languages(rows(spark, learnt, lang=["xx"] * 60 + ["yy"] * 60 + ["xx", "yy"]))
    books = [book(one, other, 3_000_000, 200), book(other, one, 3_000_000, 201)]
    texts = [*books, *(b[:10_000] for b in books)]
    found = [r[0] for r in rows(spark, texts).select(language.identify_language("text", model)).collect()]
    assert [r.lang for r in found] == ["xx", "yy"] * 2
    assert all(abs(whole.score - page.score) < 0.1 for whole, page in zip(found[:2], found[2:]))


def test_stretches_cover_every_text():
    offsets = np.array([0, 0, 5, 5 + language.STRETCH_BYTES, 6 + 4 * language.STRETCH_BYTES])
    cuts, counts = language.stretches(offsets)
    assert counts.tolist() == [1, 1, 1, 4] and set(offsets) <= set(cuts)
    assert np.diff(cuts).min() >= 0 and np.diff(cuts).max() <= language.STRETCH_BYTES


def test_a_filter_on_languages_classifies_once(spark):
    model = ["en"], np.ones((1 << language.GRAM_BITS, 1), np.float32)
    found = rows(spark, ["some text"]).withColumn("found", language.identify_language("text", model)).filter("found.lang = 'en'")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc_id for r in found.collect()] == [0]


def test_ordinal_grades_follow_their_words():
    pick = np.random.default_rng(2)
    levels = pick.integers(0, 3, 900)
    texts = [" ".join([*(f"w{k}" for k in pick.integers(0, 50, 20)), *[("bad", "fair", "good")[g]] * 2]) for g in levels]
    marks = list(grades.word_marks(pa.array(texts)))
    model = grades.fit_ordinal(marks[:600], levels[:600], 3)
    lines = np.array([model.weights[m].sum() for m in marks[600:]])
    assert model.thresholds[0] <= model.thresholds[1]
    assert ((lines[:, None] > model.thresholds).sum(axis=1) == levels[600:]).mean() > 0.95


def test_grades_of_odd_texts(spark):
    models = grades.fit_grades(rows(spark, ["a"]), spark.createDataFrame([(0, None), (7, 1)], "doc_id long, grade int"), levels=3)
    found = [r[0] for r in rows(spark, [None, "", "a b"]).select(grades.grade_texts("text", models)).collect()]
    assert all(r.expected == pytest.approx(1.0) and r.above[0] > r.above[1] for r in found)


def test_text_statistics_equal_brute_force(spark):
    pick = random.Random(9)
    texts = [None, "", " \n ", "a b", "a b c a b c", "A\x0bB #x\nA\x0bB #x\n\n", "é|é é|é é|é é|é"] + [
        "".join(pick.choice("ab#Z") + pick.choice(["", " ", "\n"]) for _ in range(pick.randrange(60))) for _ in range(60)]
    for row in quality_rules.text_statistics(rows(spark, texts, words=["clash"] * len(texts))).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))


def test_rules_find_bad_rows_and_spare_the_rest(spark):
    pick = random.Random(4)
    made = [(k, 200, 1000, pick.choice([0, 0, 3, 200]), 12, 0, pick.choice([0, 0, 180])) for k in range(1500)]
    table = spark.createDataFrame(made, "doc_id long, n_words long, word_chars long, n_symbols long, n_capitals long, "
                                        "n_dup_lines long, n_repeat_words long")
    rules = quality_rules.learn_rules(table.selectExpr("*", "int(n_symbols > 100 OR n_repeat_words > 100) AS bad"))
    found = quality_rules.with_shares(table).withColumn("rule", quality_rules.verdict(rules)).collect()
    assert all((r.rule is not None) == (r.n_symbols > 100 or r.n_repeat_words > 100) for r in found)
    assert quality_rules.learn_rules(table.limit(0).selectExpr("*", "0 AS bad")) == []


def test_urls_are_judged_by_rule_then_reputation(spark):
    rules = {"com/": "allow", "a.com/en/": "block", "w.a.com/en/": "allow"}
    urls = ["http://A.com/en/1?x", "http://w.a.com/en/2", "https://x.w.a.com/en/3#t", "http://ba.com/en/", "http://a.com/fr/en/", "http://a.com",
            None, "", "mailto:x"] + ["http://bad.org/x"] * 40 + ["http://good.org/x"] * 40 + ["http://new.org/://y"]
    bad = [None] * 9 + [1] * 40 + [0] * 40 + [1]
    table = spark.createDataFrame([(k, u, b, "x") for k, (u, b) in enumerate(zip(urls, bad))], "page_id long, url string, bad int, host string")
    found = {r.page_id: r for r in reputation.judge_urls(table, rules).collect()}
    assert len(found) == len(urls)
    assert [found[k].rule for k in range(9)] == ["a.com/en/", "w.a.com/en/", "w.a.com/en/", "com/", "com/", None, None, None, None]
    assert (found[0].host, found[0].path, found[5].path, found[6].host, found[8].host) == ("a.com", "/en/1", "", "", "")
    assert [found[k].verdict for k in (0, 1, 6, 9, 49, 89)] == ["block", "allow", "allow", "block", "allow", "allow"]
    assert reputation.judge_urls(table.limit(0), rules).count() == 0


def test_registered_domains(spark):
    """Hosts made up for the test, and the domain and suffix of each."""
    expected = {"a.b.shop.co.uk": ("shop.co.uk", "co.uk"), "shop.co.uk:8080": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
                "w.example.com:80": ("example.com", "com"), "x.y.ck": ("x.y.ck", "y.ck"), "a.www.ck": ("www.ck", "ck"),
                "me.github.io": ("me.github.io", "github.io"), "a.b.unlisted": ("b.unlisted", "unlisted"), "": ("", ""),
                "10.0.0.1:90": ("10.0.0.1", ""), "[::1]:90": ("[::1]", ""), "localhost": ("localhost", "localhost")}
    found = reputation.with_domain(spark.createDataFrame([(h,) for h in expected], "host string")).collect()
    assert len(found) == len(expected) and {r.host: (r.domain, r.suffix) for r in found} == expected


def test_bad_domain_under_a_suffix_of_two_parts(spark):
    """One site with many thinly labelled subdomains among good ones, made up for the test."""
    made = [(f"s{k}.bad.co.uk", 1) for k in range(60)] + [(f"www.good{k}.co.uk", 0) for k in range(60) for _ in range(5)]
    found = reputation.host_reputation(spark.createDataFrame(made, "host string, bad int")).collect()
    assert all(r.blocked == r.host.endswith("bad.co.uk") for r in found)


def test_samples_count_copies_once(spark, monkeypatch):
    """A text that is most of its language leaves room for the others, and comes once."""
    drawn = []
    monkeypatch.setattr(grades, "fit_ordinal", lambda marks, levels, n: drawn.append(len(marks)))
    texts = ["same text"] * 3000 + [f"text {k}" for k in range(50)]
    table = rows(spark, texts)
    grades.fit_grades(table, table.selectExpr("doc_id", "int(doc_id % 2) AS grade"), levels=2, sample_rows=100)
    assert sum(drawn) == 51
    made = rows(spark, ["aei " * 9] * 3000 + sentences("aeiknt", 5, 1) + sentences("oumlsr", 20, 2), lang=["xx"] * 3005 + ["yy"] * 20)
    model = language.fit_languages(made, per_language=30)
    found = rows(spark, sentences("aeiknt", 5, 3)).select(language.identify_language("text", model)).collect()
    assert {r[0].lang for r in found} == {"xx"}
