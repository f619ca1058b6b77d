"""Recorded lookups with a wrong volume, on rows made up for the test."""

import json

from shelfmark.operators.enrich import better_matches


def test_lines_whose_volume_lacks_a_word(spark):
    def line(seq, title, author, volume):
        return seq, json.dumps({"original_id": str(seq), "original_title": title, "original_author": author, "google_book_data": volume})

    lines = [line(1, "Deep Sea", "Ann Lee", {"google_id": "x", "title": "Deep Sky", "authors": ["Ann Lee"]}),
             line(2, "SEA, deep", None, {"google_id": "x", "title": "The deep sea", "authors": None}),
             line(3, "Deep Sea", "Ann Lee", {"google_id": "x", "title": "Deep Sea", "authors": ["Lee"]}),
             line(4, "Deep Sea", "Ann Lee", {"google_id": None, "title": None}), line(5, "Unknown", "", {"google_id": "x", "title": "Other"}),
             line(6, "Deep Sea", "Ann Lee", {"google_id": "v2", "title": "Wrong"}), line(7, "Deep Sea", "Ann Lee", None), (8, "{cut")]
    volumes = [("v1", "Deep Sea Tales", ["Lee, Ann"], "en"), ("v2", "Deep Sea", ["Ann", "Lee"], "en"), ("v0", "Deep Sea", ["Ann Lee"], "de")]
    found = better_matches(spark.createDataFrame(lines, "seq long, line string"),
                           spark.createDataFrame(volumes, "google_id string, title string, authors array<string>, language string"))
    assert {tuple(r) for r in found.select("seq", "original_id", "google_id", "better_id").collect()} == {
        (1, "1", "x", "v2"), (3, "3", "x", "v2"), (4, "4", None, "v2")}
