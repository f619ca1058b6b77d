"""Jobs behind the catalogue's search screens: semantic, keyword, ISBN, paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import display
from shelfmark.functions.books import document_id as document_id_expr, document_text as document_text_expr
from shelfmark.operators import pages
from shelfmark.operators import search as srch
from shelfmark.operators.keyword_index import KeywordIndex, create_index, open_index
from shelfmark.operators.vectors import nearest_vectors
from shelfmark.plans import catalog, jobs
from shelfmark.session import materialize, scratch_path
from shelfmark.tables import read_table


def _books(spark, root, *cols):
    return read_table(spark, root, "catalog_books", *cols)


def _requests(spark, root):
    return read_table(spark, root, "search_requests", "query_id", "q", "embedding")


def _vectors(spark, root):
    return read_table(spark, root, "book_vectors", "doc_id", "embedding")


def knn_exact(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k nearest index rows of every search request, nearest first."""
    return nearest_vectors(_requests(spark, root), _vectors(spark, root), k)


def hydrate_hits(spark: SparkSession, root: str, pool: int = 300, threshold: float = 0.7) -> DataFrame:
    """Books found by each request's vector hits within the threshold, each book once."""
    hits = nearest_vectors(_requests(spark, root), _vectors(spark, root), pool, max_distance=threshold)
    books = _books(spark, root, "id", "isbn_13", "google_id")
    return srch.hydrate(hits, books).select("query_id", "id", "rank")


def semantic_search(spark: SparkSession, root: str, limit: int = 100, threshold: float = 0.7,
                    pool: int = 300, min_length: int = 3) -> DataFrame:
    """Catalogue books ranked for each request by cosine distance of their vectors."""
    return srch.semantic_search(_requests(spark, root), _vectors(spark, root),
                                _books(spark, root, "id", "isbn_13", "google_id"),
                                limit=limit, threshold=threshold, pool=pool, min_length=min_length)


def orphan_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Index rows search can never return, with why."""
    vectors = read_table(spark, root, "book_vectors", "doc_id", "metadata")
    return srch.orphans(vectors, _books(spark, root, "id", "isbn_13", "google_id"))


def result_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the number of semantic results and of 15-row pages."""
    return srch.result_totals(_requests(spark, root), semantic_search(spark, root))


def result_page(spark: SparkSession, root: str, page: int = 1) -> DataFrame:
    """One page of each request's semantic results, with range and has-next flag."""
    return srch.result_page(semantic_search(spark, root), page)


def semantic_result_page(spark: SparkSession, root: str, page: int = 1) -> DataFrame:
    """What the search screen shows: one page of cards per semantic request."""
    cards = srch.cards(_books(spark, root)).drop("subtitle_html")
    return result_page(spark, root, page).select("query_id", "position", "id").join(cards, "id").select(
        "query_id", "position", "id", "title_html", "authors_html", "description_html",
        "category_html", "thumbnail")


def result_cards(spark: SparkSession, root: str) -> DataFrame:
    """The list-view card of every catalogue book."""
    return srch.cards(_books(spark, root))


def result_details(spark: SparkSession, root: str) -> DataFrame:
    """The detail view of every catalogue book."""
    return srch.details(_books(spark, root))


def escape_html(spark: SparkSession, root: str) -> DataFrame:
    """Title, authors and description of every book, escaped for HTML."""
    return _books(spark, root, "id", "title", "authors", "description").select(
        "id", display.escape_html("title").alias("title_html"),
        display.escape_html("authors").alias("authors_html"),
        display.escape_html("description").alias("description_html"))


def snippet(spark: SparkSession, root: str) -> DataFrame:
    """The 250-character list-view snippet of every book's description."""
    return _books(spark, root, "id", "description").select("id", display.snippet("description").alias("snippet"))


def primary_category(spark: SparkSession, root: str) -> DataFrame:
    """The first listed category of every book, or General."""
    return _books(spark, root, "id", "categories").select(
        "id", display.primary_category("categories").alias("category"))


def build_keyword_index(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """Index the catalogue's titles and authors for keyword searches; stored at ``index_path``, a new folder."""
    path = index_path or scratch_path(spark, "keyword-index")
    create_index(_books(spark, root, "id", "title", "authors"), path)
    return open_index(spark, path).postings


def _index(spark: SparkSession, index_path: str | None) -> KeywordIndex | None:
    return open_index(spark, index_path) if index_path else None


def keyword_search(spark: SparkSession, root: str, q: str = "Introduction", min_length: int = 3,
                   index_path: str | None = None) -> DataFrame:
    """Books whose title or authors contain ``q``, or whose ISBN-13 equals it."""
    books = _books(spark, root, "id", "title", "authors", "isbn_13")
    return srch.keyword_matches(books, q, min_length, _index(spark, index_path))


def keyword_result_page(spark: SparkSession, root: str, q: str = "Introduction", page: int = 1,
                        min_length: int = 3) -> DataFrame:
    """One page of cards for a keyword search, in ascending id."""
    if page < 1:
        raise ValueError("page is 1-based")
    books = _books(spark, root)
    found = srch.keyword_matches(books, q, min_length)
    shown = srch.page_by_id(srch.cards(found), srch.PAGE_SIZE * (page - 1), srch.PAGE_SIZE)
    return shown.select(F.col("position").cast("int"), "id", "title_html", "authors_html",
                        "description_html", "category_html", "thumbnail")


def keyword_search_batch(spark: SparkSession, root: str, min_length: int = 3, index_path: str | None = None) -> DataFrame:
    """Every distinct logged keyword search answered against the catalogue."""
    log = read_table(spark, root, "search_log", "q")
    return srch.keyword_matches_batch(log, _books(spark, root, "id", "title", "authors", "isbn_13"), min_length,
                                      index=_index(spark, index_path))


def unmet_searches(spark: SparkSession, root: str, min_length: int = 3, index_path: str | None = None) -> DataFrame:
    """Logged searches the catalogue cannot answer, how often they came, and whether the library owns a fitting book."""
    return srch.unmet_searches(read_table(spark, root, "search_log", "q", "user_id", "ts"),
                               _books(spark, root, "id", "title", "authors", "isbn_13", "isbn_10"),
                               read_table(spark, root, "accession_register", "seq", "title", "author"), min_length,
                               _index(spark, index_path))


def arrival_alerts(spark: SparkSession, root: str, min_length: int = 3, index_path: str | None = None) -> DataFrame:
    """Which users to tell of the books that the next catalogue run adds, because they searched for them in vain."""
    arrivals = jobs.build_catalog(spark, root).select("id", "title", "authors", "isbn_13", "isbn_10")
    return srch.arrival_alerts(read_table(spark, root, "search_log", "q", "user_id", "ts"),
                               _books(spark, root, "id", "title", "authors", "isbn_13", "isbn_10"),
                               materialize(arrivals, "arrivals"), min_length, _index(spark, index_path))


def book_demand(spark: SparkSession, root: str, min_length: int = 3, index_path: str | None = None) -> DataFrame:
    """How much users search for every catalogue book, beside the copies the library holds."""
    return srch.book_demand(read_table(spark, root, "search_log", "q", "user_id", "ts"),
                            _books(spark, root, "id", "title", "authors", "isbn_13", "isbn_10"),
                            catalog.book_copies(spark, root), min_length, _index(spark, index_path))


def isbn_lookup(spark: SparkSession, root: str, isbn: str = "9780001149236") -> DataFrame:
    """The catalogue book whose ISBN-13 or ISBN-10 equals ``isbn`` (lowest id)."""
    books = _books(spark, root, "id", "title", "authors", "isbn_13", "isbn_10", "google_id")
    return srch.isbn_match(books, isbn)


def isbn_lookup_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct logged search text resolved as an ISBN against the catalogue."""
    log = read_table(spark, root, "search_log", "q")
    return srch.isbn_matches_batch(log, _books(spark, root, "id", "isbn_13", "isbn_10"))


def list_books(spark: SparkSession, root: str, skip: int = 0, limit: int = 100, pages_path: str | None = None) -> DataFrame:
    """A page of the catalogue in id order; ``pages_path`` names books stored by ``build_book_pages``, for deep pages."""
    if pages_path:
        page = pages.read_page(spark, pages_path, skip, limit)
    else:
        page = srch.page_by_id(_books(spark, root, "id", "title", "authors", "isbn_13"), skip, limit)
    return page.select("position", "id", "title", "authors", "isbn_13")


def build_book_pages(spark: SparkSession, root: str, pages_path: str | None = None,
                     rows_per_file: int = pages.ROWS_PER_FILE) -> DataFrame:
    """Store the catalogue in id order at ``pages_path``, a new folder, and return the directory of its files."""
    path = pages_path or scratch_path(spark, "book-pages")
    pages.store_books(_books(spark, root, "id", "title", "authors", "isbn_13"), path, rows_per_file)
    return pages.open_directory(spark, path).drop("file")


def document_text(spark: SparkSession, root: str) -> DataFrame:
    """The labelled text embedded for every book."""
    return _books(spark, root).select("id", document_text_expr().alias("document"))


def document_id(spark: SparkSession, root: str) -> DataFrame:
    """The index key of every book."""
    return _books(spark, root, "id", "isbn_13", "google_id").select("id", document_id_expr().alias("doc_id"))
