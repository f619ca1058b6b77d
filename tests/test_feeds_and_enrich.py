"""Feeds, enrichment and history on rows built here."""

import datetime as dt
import json
import random

import pytest

from shelfmark.operators import enrich as en
from shelfmark.operators import feeds as fd
from shelfmark.operators import history as hist
from shelfmark.sources.bibtex import bibtex_entries, scan_fields

EXPORT_DDL = "seq bigint, feed_id string, fetched_at timestamp_ntz, content string"
T0 = dt.datetime(2025, 1, 1)


def exports(spark, rows):
    return spark.createDataFrame([(i, f, T0 + dt.timedelta(days=i), c) for i, (f, c) in enumerate(rows)], EXPORT_DDL)


def test_bibtex_fields_keep_inner_braces_and_last_repeat():
    entry = '@book{ 12 ,\n title = {The {TeX} Book},\n author = "Knuth, D.",\n year = 1984,\n TITLE = {Again}\n}\n'
    assert scan_fields(entry) == {"title": "Again", "author": "Knuth, D.", "year": "1984"}


def test_bibtex_entries_validity(spark):
    # Made-up exports: a comment line first, a cut-off entry, and one without a key.
    content = ("% exported list\n@book{1,\n title = {A {B} C}\n}\n@book{2,\n title = {Cut\n"
               "@book{,\n title = {No key}\n}\n")
    rows = bibtex_entries(exports(spark, [("393", content)])).orderBy("entry_pos").collect()
    assert [(r.entry_pos, r.bib_id, r.is_valid) for r in rows] == [(1, "1", True), (2, "2", False), (3, "", False)]
    assert rows[0].fields == {"title": "A {B} C"}
    assert rows[1].fields is None


def test_payload_guard(spark):
    df = exports(spark, [("393", "  <html>"), ("393", "@book{1, title={Security Check}}"), ("393", "")])
    got = [(r.accepted, r.reason) for r in fd.guard_payloads(df).orderBy("seq").collect()]
    assert got == [(False, "html"), (False, "security_check"), (True, None)]


def test_newest_accepted_falls_back(spark):
    df = exports(spark, [("393", "@book{1,\n}\n"), ("393", "<html>"), ("7", "<html>")])
    got = {r.feed_id: (r.seq, r.fell_back) for r in fd.newest_accepted(df).collect()}
    assert got == {"393": (0, True), "7": (None, False)}


def test_first_entry_wins_and_known_numbers_are_skipped(spark):
    content = ("@book{1,\n title={One}\n}\n@book{2,\n title={Two}\n}\n"
               "@book{ 2,\n title={Two again}\n}\n")
    register = spark.createDataFrame([("1",), (None,)], "acc_no string")
    rows = fd.new_arrivals(exports(spark, [("393", content)]), register).collect()
    assert [(r.acc_no, r.title, r.entry_pos) for r in rows] == [("2", "Two", 2)]


def test_shelf_links(spark):
    # Made-up listing pages.
    pages = spark.createDataFrame([
        (1, '<a href="/new.html">New Arrivals</a><a href="/s?shelfnumber=12&amp;x=1"><b>NEW</b> ARRIVALS</a>'),
        (2, '<a href="/s?shelfnumber=5">Old arrivals</a>'),
        (3, '<a href="/s?shelfnumber=9">New  Arrivals</a>'),
    ], "page_id bigint, html string")
    got = {r.page_id: (r.shelf_id, r.found) for r in fd.shelf_links(pages).collect()}
    assert got == {1: ("12", True), 2: ("393", False), 3: ("393", False)}


def lines_df(spark, records):
    return spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "seq bigint, line string")


def test_a_recorded_miss_is_not_pending(spark):
    register = spark.createDataFrame([(0, "1", "T", "A"), (1, "2", "T", "A"), (2, None, "T", "A")],
                                     "seq bigint, acc_no string, title string, author string")
    lines = lines_df(spark, [{"original_id": "1", "google_book_data": None, "found": False}])
    assert sorted(r.seq for r in en.pending(register, lines).collect()) == [1, 2]
    assert en.budget(register, 0).count() == 3
    assert [r.seq for r in en.budget(register, 2).collect()] == [0, 1]


def test_retry_rule(spark):
    ok = json.dumps({"items": [{"id": "v1", "volumeInfo": {"title": "T"}}]})
    rows = [("a", 1, 429, ok), ("a", 2, 429, ok), ("a", 3, 200, ok)]
    rows += [("b", n, 429, "Too many") for n in range(1, 7)]
    rows += [("c", 1, 500, "error"), ("c", 2, 200, ok)]
    rows += [("d", 1, 429, "Too many")]
    responses = spark.createDataFrame([(r, a, s, T0, b) for r, a, s, b in rows],
                                      "request string, attempt int, status int, received_at timestamp_ntz, body string")
    got = {r.request: (r.outcome, r.attempts, r.found, r.google_id, r.authors)
           for r in en.resolve_requests(responses).collect()}
    assert got == {"a": ("ok", 3, True, "v1", []), "b": ("rate_limited", 6, False, None, None),
                   "c": ("failed", 1, False, None, None), "d": ("incomplete", 1, False, None, None)}


def test_outcomes_by_day_counts_each_request_on_its_first_day(spark):
    ok = json.dumps({"items": [{"id": "v1", "volumeInfo": {"title": "T"}}]})
    miss = json.dumps({"totalItems": 0})
    late = T0 + dt.timedelta(hours=23, minutes=59)
    rows = [("a", 1, 429, late, "Too many"), ("a", 2, 200, late + dt.timedelta(minutes=2), ok),
            ("b", 1, 200, T0, miss), ("b", 1, 200, T0, miss),
            ("c", 1, 503, T0 + dt.timedelta(days=1), "error"),
            ("d", 1, 429, None, "Too many")]
    responses = spark.createDataFrame(rows, "request string, attempt int, status int, "
                                            "received_at timestamp_ntz, body string")
    got = {r.day: (r.requests, r.ok, r.found, r.failed, r.rate_limited, r.incomplete, r.attempts, r.found_rate)
           for r in en.outcomes_by_day(responses).collect()}
    day0, day1 = T0.date(), T0.date() + dt.timedelta(days=1)
    assert got == {day0: (2, 2, 1, 0, 0, 0, 3, 0.5), day1: (1, 0, 0, 1, 0, 0, 1, 0.0),
                   None: (1, 0, 0, 0, 0, 1, 1, 0.0)}


def test_response_items(spark):
    bodies = ["{}", '{"items": []}', '{"items": [{}]}', '{"items": [{"id": "x"', "Backend error"]
    responses = spark.createDataFrame([("r", i + 1, 200, T0, b) for i, b in enumerate(bodies)],
                                      "request string, attempt int, status int, received_at timestamp_ntz, body string")
    got = [(r.parsed, r.found, r.authors, r.categories) for r in en.parse_responses(responses).orderBy("attempt").collect()]
    assert got == [(True, False, None, None), (True, False, None, None), (True, True, [], []),
                   (False, False, None, None), (False, False, None, None)]


def test_provider_match_prefers_fewest_extra_words(spark):
    rows = spark.createDataFrame([(1, "1", "Optics", "Rao"), (2, "2", "Optics", ""), (3, "3", "Unknown words", "")],
                                 "seq bigint, acc_no string, title string, author string")
    volumes = spark.createDataFrame([
        ("v2", "Optics and Waves", ["A. Rao"], "en"), ("v1", "Optics", ["Someone"], "en"),
        ("v0", "Optics", ["Rao"], "fr"), ("v3", "Modern Optics", ["Rao, K."], "en")],
        "google_id string, title string, authors array<string>, language string")
    got = {r.seq: r.google_id for r in en.match_volumes(en.titled(rows), volumes).collect()}
    assert got == {1: "v3", 2: "v1", 3: None}


def test_history_fold_examples():
    assert hist.fold_history([], ["a", "b", "a"]) == ["a", "b"]
    queries = [f"q{i}" for i in range(1, 12)] + ["q1"]
    history = hist.fold_history([], queries)
    assert list(reversed(history[-5:])) == ["q1", "q11", "q10", "q9", "q8"]


def test_recent_queries_per_user(spark):
    log = spark.createDataFrame([(i, 7, q) for i, q in enumerate(["a", "", "b", "a", "c"])] + [(9, 8, "")],
                                "seq bigint, user_id bigint, q string")
    got = {r.user_id: (r.history, r.recent) for r in hist.recent_queries(log).collect()}
    assert got == {7: (["a", "b", "c"], ["c", "b", "a"]), 8: ([], [])}


def _brute_histories(log_rows):
    """Sequential fold per user in seq order: the definition the chunked fold must match."""
    histories = {}
    for seq, user, q in sorted(log_rows, key=lambda r: r[0]):
        if user is not None:
            hist.fold_history(histories.setdefault(user, []), [q])
    return histories


@pytest.mark.parametrize("chunk_rows", [5, 1000])
def test_chunked_history_matches_sequential_fold(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    # One hot user with a small vocabulary (many hits, slow to agree across
    # chunks), one cycling through eleven queries (every row evicts), light
    # users, '' rows, repeats, a null q and a row without a user.
    rows = []
    for seq in range(600):
        r = rng.random()
        if r < 0.45:
            rows.append((seq, 7, rng.choice(["a", "b", "c", "", "d", "e", "A", " a"] + [f"x{seq % 13}"])))
        elif r < 0.65:
            rows.append((seq, 8, f"k{seq % 11}"))
        else:
            rows.append((seq, rng.randrange(20, 40), rng.choice(["p", "q", "r", "", f"z{seq}"])))
    rows += [(600, 9, None), (601, None, "lost"), (602, 10, ""), (603, 7, "a"), (604, 7, "a")]
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, "seq bigint, user_id bigint, q string").repartition(5)
    got = {r.user_id: (r.history, r.recent)
           for r in hist.recent_queries(log, chunk_rows=chunk_rows).collect()}
    want = _brute_histories(rows)
    assert got == {u: (h, list(reversed(h[-5:]))) for u, h in want.items()}


def test_matching_shuffles_word_sets_by_a_short_key(spark):
    asked = spark.createDataFrame([(1, "data systems", "ann lee"), (2, "data", None), (3, "data", ""), (4, "", "")],
                                  "seq long, clean_title string, clean_author string")
    volumes = spark.createDataFrame([("a", "data systems today", ["ann lee"], "en"), ("b", "data", ["bo"], "en")],
                                    "google_id string, title string, authors array<string>, language string")
    found = en.match_volumes(asked, volumes)
    assert "hashpartitioning(_qt" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.seq: r.google_id for r in found.collect()} == {1: "a", 2: "b", 3: "b", 4: None}
