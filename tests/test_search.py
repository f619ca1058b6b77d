"""Search steps on rows built here, checked against brute force and SQLite."""

import sqlite3
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from shelfmark.operators import search as srch

HIT_DDL = "query_id bigint, doc_id string, distance double, rank int"
BOOK_DDL = "id bigint, isbn_13 string, google_id string"


def test_hydrate_prefers_the_isbn_hit_and_skips_orphans(spark):
    hits = spark.createDataFrame([(1, "gA", 0.1, 1), (1, "orphan", 0.2, 2), (1, "iA", 0.3, 3), (1, "gB", 0.4, 4)], HIT_DDL)
    books = spark.createDataFrame([(10, "iA", "gA"), (11, "", "gB"), (12, None, None)], BOOK_DDL)
    got = sorted((r.id, r.rank, r.distance) for r in srch.hydrate(hits, books).collect())
    assert got == [(10, 3, 0.3), (11, 4, 0.4)]


def unit(rows):
    m = np.array(rows, dtype=np.float64)
    return (m / np.linalg.norm(m, axis=1)[:, None]).astype(np.float32).tolist()


def test_limit_counts_hits_that_match_no_book(spark):
    vecs = unit([[1, 0, 0], [1, 0.1, 0], [1, 0.2, 0]])
    vectors = spark.createDataFrame([("orphan", vecs[0]), ("iA", vecs[1]), ("iB", vecs[2])],
                                    "doc_id string, embedding array<float>")
    requests = spark.createDataFrame([(1, "query text", vecs[0])], "query_id bigint, q string, embedding array<float>")
    books = spark.createDataFrame([(1, "iA", None), (2, "iB", None)], BOOK_DDL)
    got = [(r.id, r.rank) for r in srch.semantic_search(requests, vectors, books, limit=2, threshold=2.0).collect()]
    assert got == [(1, 2)]
    short = requests.withColumn("q", F.lit("ab"))
    assert srch.semantic_search(short, vectors, books, threshold=2.0).count() == 0


def test_result_page_three_of_thirty_one(spark):
    results = spark.createDataFrame([(1, i, i, 0.1) for i in range(1, 32)], "query_id bigint, id bigint, rank int, distance double")
    page = srch.result_page(results, 3).collect()
    assert [(r.position, r.first_pos, r.last_pos, r.has_next) for r in page] == [(31, 31, 31, False)]
    totals = srch.result_totals(spark.createDataFrame([(1,), (2,)], "query_id bigint"), results).collect()
    assert sorted((r.query_id, r.n_results, r.n_pages) for r in totals) == [(1, 31, 3), (2, 0, 0)]


def test_list_books_rejects_negative_arguments(spark):
    books = spark.createDataFrame([(i,) for i in range(5)], "id bigint")
    assert [r.position for r in srch.page_by_id(books, 3, 10).collect()] == [4, 5]
    for bad in ((-1, 1), (0, -1)):
        try:
            srch.page_by_id(books, *bad)
        except ValueError:
            continue
        raise AssertionError("negative skip or limit must be rejected")


def test_isbn_lookup_is_exact(spark):
    books = spark.createDataFrame([(2, "9780000000002", "0000000002"), (1, "x", "9780000000002")],
                                  "id bigint, isbn_13 string, isbn_10 string")
    assert [r.id for r in srch.isbn_match(books, "9780000000002").collect()] == [1]
    assert srch.isbn_match(books, "978-0000000002").count() == 0


# Search texts and titles are made up for the test, with wildcard and accent cases.
ALPHABET = st.sampled_from(list("abAB%_\\ éÉ"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(ALPHABET, min_size=3, max_size=5), min_size=1, max_size=6, unique=True),
       st.lists(st.text(ALPHABET, min_size=0, max_size=8), min_size=1, max_size=8))
def test_keyword_batch_agrees_with_sqlite(spark, queries, titles):
    books = [(i, t, None if i % 3 == 0 else t[::-1], None) for i, t in enumerate(titles)]
    con = sqlite3.connect(":memory:")
    con.execute("create table b (id, title, authors, isbn_13)")
    con.executemany("insert into b values (?, ?, ?, ?)", books)
    want = set()
    for q in queries:
        for (i,) in con.execute("select id from b where title like ? or authors like ? or isbn_13 = ?",
                                (f"%{q}%", f"%{q}%", q)):
            want.add((q, i))
    book_df = spark.createDataFrame(books, "id bigint, title string, authors string, isbn_13 string")
    q_df = spark.createDataFrame([(q,) for q in queries], "q string")
    got = {(r.q, r.id) for r in srch.keyword_matches_batch(q_df, book_df).collect()}
    assert got == want


def test_long_searches_do_not_meet_every_book_with_a_common_gram(spark):
    books = spark.createDataFrame([(n, f"thermal{n:03d} networks", None, None) for n in range(300)],
                                  "id bigint, title string, authors string, isbn_13 string")
    asked = spark.createDataFrame([(f"mal{n:03d} net",) for n in range(300)] + [("MAL007 net",)], "q string")
    got = {(r.q, r.id) for r in srch.keyword_matches_batch(asked, books).collect()}
    assert got == {(f"mal{n:03d} net", n) for n in range(300)} | {("MAL007 net", 7)}
