"""Parsing, transform, deduplication and loading on rows built here."""

import json
from shelfmark.operators import transform as tr
from shelfmark.sources.jsonl import parse_lines, rejected_lines, valid_records

CLEANED_DDL = ("seq bigint, google_id string, isbn_13 string")


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string")


def test_cut_off_blank_and_nan_lines_are_set_aside(spark):
    good = json.dumps({"original_id": "1", "google_book_data": None, "found": False})
    lines = [good, '{"original_id": "2", "orig', "", '{"original_id": NaN, "found": false}',
             '{"original_id": 7, "found": true} trailing', good]
    df = lines_df(spark, lines)
    assert [r.seq for r in valid_records(df).orderBy("seq").collect()] == [0, 5]
    assert sorted(r.seq for r in rejected_lines(df).collect()) == [1, 2, 3, 4]


def test_numbers_become_decimal_text(spark):
    df = lines_df(spark, ['{"original_id": 42, "found": true}'])
    assert valid_records(df).first().original_id == "42"


def test_payload_presence(spark):
    lines = [json.dumps({"original_id": "a", "google_book_data": None}),
             json.dumps({"original_id": "b", "google_book_data": {}}),
             json.dumps({"original_id": "c", "google_book_data": {"title": None}}),
             json.dumps({"original_id": "d"})]
    kept = tr.matched_records(lines_df(spark, lines)).select("original_id").collect()
    assert [r[0] for r in kept] == ["c"]
    keys = {r.original_id: r.payload_keys for r in parse_lines(lines_df(spark, lines)).collect()}
    assert keys == {"a": None, "b": 0, "c": 1, "d": None}


def test_absent_lists_are_empty_and_null_lists_stay_null(spark):
    lines = [json.dumps({"original_id": "a", "google_book_data": {"title": "T", "authors": None}})]
    row = tr.flatten_payload(tr.matched_records(lines_df(spark, lines))).first()
    assert row.authors is None
    assert row.categories == []


def test_register_last_wins_trims_keys(spark):
    reg = spark.createDataFrame([(1, " 7 ", "1st", "P", "B"), (2, "7", None, "P2", ""), (3, "", "x", "y", "z")],
                                "seq bigint, acc_no string, edition_volume string, publisher_info string, book_no string")
    rows = tr.register_last_wins(reg).collect()
    assert [(r.acc_no, r.edition_volume, r.publisher_info, r.book_no) for r in rows] == [("7", "", "P2", "")]


def test_unmatched_record_gets_null_metadata(spark):
    reg = spark.createDataFrame([(1, "7", "e", "p", "b")],
                                "seq bigint, acc_no string, edition_volume string, publisher_info string, book_no string")
    recs = spark.createDataFrame([(10, "8"), (11, " 7")], "seq bigint, original_id string")
    got = {r.seq: r.edition_volume for r in tr.attach_register(recs, reg).collect()}
    assert got == {10: None, 11: "e"}


def serial_keep(rows):
    """The first-kept-wins rule, walked in seq order."""
    seen_g, seen_i, kept = set(), set(), []
    for seq, g, i in sorted(rows):
        g = g or None
        i = i or None
        if (g is not None and g in seen_g) or (i is not None and i in seen_i):
            continue
        kept.append(seq)
        if g is not None:
            seen_g.add(g)
        if i is not None:
            seen_i.add(i)
    return kept


def cleaned_rows(spark, rows):
    """Cleaned book rows from (seq, google_id, isbn_13, authors, categories); other fields null."""
    from pyspark.sql import functions as F
    base = spark.createDataFrame(rows, "seq bigint, google_id string, isbn_13 string, "
                                       "authors array<string>, categories array<string>")
    ddl = dict(title="string", subtitle="string", description="string", isbn_10="string", page_count="int",
               published_date="string", thumbnail="string", preview_link="string", edition_volume="string",
               publisher_info="string", book_no="string")
    for name, kind in ddl.items():
        base = base.withColumn(name, F.lit(None).cast(kind))
    return base.select(*tr.CLEANED_COLUMNS)
