"""Parsers, matching and encoding on awkward inputs made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from shelfmark.operators import enrich
from shelfmark.session import apply_sql_settings
from shelfmark.sources.bibtex import scan_fields
from shelfmark.sources.html import page_anchors
from shelfmark.sources.jsonl import one_json_value, parse_lines
from shelfmark.sources.register import read_register_csv


def test_only_one_complete_json_object_counts(spark):
    apply_sql_settings(spark)
    lines = {'{"original_id": 1}': "1", ' {"original_id": "007"} ': "007", '\t \r\n{"original_id": 8}': "8", '{"original_id": 1e3}': "1000",
             '{"original_id": 2.50}': "2.5", '{"original_id": 1, "original_id": 2}': "2", '{"found": true}': None}
    bad = ['{"a": 1} {"b": 2}', '{"a": 1}}', '{"a": NaN}', "", "12", "[{}]", '{"a": 1}, {"b": 2}', '{"a": 1', None]
    table = spark.createDataFrame([(k, x) for k, x in enumerate([*lines, *bad])], "seq long, line string")
    found = {r.line: r for r in parse_lines(table).collect()}
    assert {x: found[x].original_id for x in lines} == lines and all(found[x].valid for x in lines)
    assert not any(found[x].valid for x in bad)
    assert "translate(" not in parse_lines(table)._jdf.queryExecution().toString()  # which would rewrite each line to see how it starts


def test_bibtex_piece_without_a_value_is_skipped():
    assert scan_fields("@book{K1, junk, title = {A, B}, year = 1999}") == {"title": "A, B", "year": "1999"}


def test_anchors_are_read_as_a_browser_reads_them():
    page = ('<!-- <a href="/no">x</a> --><a name="top"><a title="a > b" href="/x?a=1&amp;b=2">New <b>Arrivals</b> &amp; more</a>'
            '<A HREF=/y>open <a href="">last')
    assert page_anchors(page) == [{"href": "/x?a=1&b=2", "text": "New Arrivals & more"}, {"href": "/y", "text": "open "},
                                  {"href": "", "text": "last"}]
    assert page_anchors(None) == []


def test_register_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Acc. No.,Title\n007,One\n")
    (tmp_path / "b.csv").write_text("Title,Acc. No.,Price\nTwo,8,5\n")
    found = read_register_csv(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.acc_no, r.title, r.price) for r in found] == [("007", "One", None), ("8", "Two", "5")]


def test_volume_matching_equals_brute_force(spark):
    volumes = [("v1", "Red Fox", ["Ann Lee"], "en"), ("v2", "The Red Fox", ["Bo Lee"], "en"), ("v3", "Fox", [], "en"),
               ("v0", "Fox", [], "en"), ("v4", "Red Fox", ["Ann Lee"], "de"), ("v5", "Lee", ["Fox Ann"], "en")]
    asked = [("Fox", ""), ("fox red", "Lee"), ("Red Fox", "Bo"), ("Red", None), ("Lee", "ann"), ("Red Owl", ""), ("Owl", ""), ("—", "Lee")]
    queries = spark.createDataFrame([(k, *q) for k, q in enumerate(asked + asked)], "seq long, clean_title string, clean_author string")
    table = spark.createDataFrame(volumes, "google_id string, title string, authors array<string>, language string")
    found = {r.seq: r.google_id for r in enrich.match_volumes(queries, table).collect()}
    split = lambda text: {w for w in (text or "").lower().split() if w.isalnum()}
    for k, (title, author) in enumerate(asked + asked):
        fits = [(len(split(t)), g) for g, t, a, lang in volumes if lang == "en" and split(title) and split(title) <= split(t)
                and split(author) <= split(" ".join(a))]
        assert found[k] == (min(fits)[1] if fits else None), (title, author)


def test_text_after_a_json_value_is_rejected_even_if_it_closes_brackets(spark):
    texts = {'{"a":1}': '{"a":1}', ' {"a":[1,{"b":null}]} ': '{"a":[1,{"b":null}]}', '{"a":1,"a":2}': '{"a":2}'}
    texts |= dict.fromkeys(['{"a":1} x', '{"a":1}] x', '{"a":1}],[{"b":2}', '{"a":1},{"b":2}', '{"a":1}],5] x', '{"a":1}}', '{"a":NaN}', "", None])
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", one_json_value(F.col("t")).cast("string").alias("v"))
    assert {r.t: r.v for r in rows.collect()} == texts
