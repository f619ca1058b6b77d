"""Deep pages from books stored in id order equal pages of the sorted table."""

import tempfile

import pytest

from shelfmark.operators import pages
from shelfmark.plans import search as plans
from shelfmark.tables import read_table
from tests.helpers import data_root


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pages"


def test_pages_equal_the_sorted_catalogue(spark):
    root, path = data_root("sf0.01"), new_folder()
    books = read_table(spark, root, "catalog_books", "id", "title", "authors", "isbn_13")
    ids = sorted(r.id for r in books.select("id").collect())
    cut = ids[len(ids) // 3]
    pages.store_books(books.filter(books.id <= cut), path, rows_per_file=50)
    books.limit(5).write.parquet(f"{path}/books/stopped")  # a run that stopped before the directory named its files
    pages.add_books(books, path, rows_per_file=50)
    pages.add_books(books, path, rows_per_file=50)

    files = sorted(pages.open_directory(spark, path).collect(), key=lambda f: f.first_position)
    assert sum(f.n_books for f in files) == len(ids) and max(f.n_books for f in files) <= 50
    for f in files:
        assert (f.first_id, f.last_id) == (ids[f.first_position - 1], ids[f.first_position + f.n_books - 2])
    for skip, limit in ((0, 100), (len(ids) // 3 - 5, 12), (len(ids) - 3, 10), (len(ids), 10), (7, 0)):
        page = plans.list_books(spark, root, skip, limit, pages_path=path)
        expected = plans.list_books(spark, root, skip, limit)
        assert page.schema == expected.schema
        assert sorted(map(tuple, page.collect())) == sorted(map(tuple, expected.collect()))


def test_a_deep_page_reads_only_its_files(spark):
    path = new_folder()
    pages.store_books(spark.range(0, 2000, 2).repartition(4), path, rows_per_file=10)
    page = pages.read_page(spark, path, 700, 10)
    assert [tuple(r) for r in page.orderBy("position").collect()] == [(2 * k, k + 1) for k in range(700, 710)]
    assert 1 <= len(page.inputFiles()) <= 3


def test_pages_of_an_empty_catalogue(spark):
    path = new_folder()
    pages.store_books(spark.range(0), path)
    assert pages.read_page(spark, path, 0, 10).count() == 0
    pages.add_books(spark.range(3), path)
    assert [r.id for r in pages.read_page(spark, path, 1, 10).orderBy("position").collect()] == [1, 2]
    with pytest.raises(ValueError):
        pages.read_page(spark, path, -1, 10)
