"""Alerts on new books and demand for books, on small tables made up for the test."""

import datetime as dt

from shelfmark.operators import search as srch

BOOKS = "id long, title string, authors string, isbn_13 string, isbn_10 string"


def log(spark, *rows):
    return spark.createDataFrame([(q, user, dt.datetime(2024, 1, day)) for q, user, day in rows], "q string, user_id long, ts timestamp_ntz")


def test_alerts_name_only_searches_the_catalogue_could_not_answer(spark):
    books = spark.createDataFrame([(1, "Deep Sea", "Ann Lee", None, "12345678x")], BOOKS)
    new = spark.createDataFrame([(2, "Deep Space", None, "978X", None), (3, None, "Bo SPACEk", None, None)], BOOKS)
    searches = log(spark, ("Space", 7, 1), ("SPACE", 7, 3), ("978x", 7, 2), ("deep", 7, 9), ("12345678X", 7, 9), ("space", 8, 4), ("sp", 9, 5), ("é__", 9, 5))
    got = {(r.user_id, r.id): (r.qs, r.last_ts.day) for r in srch.arrival_alerts(searches, books, new).collect()}
    assert got == {(7, 2): (["978x", "space"], 3), (7, 3): (["space"], 3), (8, 2): (["space"], 4), (8, 3): (["space"], 4)}
    assert srch.arrival_alerts(searches, books.union(new), new).count() == 0
    assert srch.arrival_alerts(searches, books, new.limit(0)).count() == 0
    # Each distinct text is lower-cased once, not every row of the log.
    assert "translate(" not in srch.arrival_alerts(searches, books, new)._jdf.queryExecution().toString()


def test_demand_adds_up_to_the_searches_that_find_a_book(spark):
    books = spark.createDataFrame([(1, "Deep Sea", "Ann Lee", None, "12345678x"), (2, "Deep Space", None, None, None), (3, None, None, None, None)], BOOKS)
    searches = log(spark, ("Deep", 7, 1), ("deep", 7, 1), ("deep", 7, 1), ("12345678X", 8, 2), ("none such", 8, 2), ("de", 8, 2))
    copies = spark.createDataFrame([(1, 4)], "id long, copies long")
    got = {r.id: (r.searches, r.demand, r.copies) for r in srch.book_demand(searches, books, copies).collect()}
    assert got == {1: (4, 2.5, 4), 2: (3, 1.5, 0), 3: (0, 0.0, 0)}
    assert {r.demand for r in srch.book_demand(searches.limit(0), books, copies).collect()} == {0.0}
