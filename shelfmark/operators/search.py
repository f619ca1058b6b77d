"""Catalogue search: semantic ranking, keyword and ISBN lookups, pages and cards."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.books import present
from shelfmark.functions.display import (
    PLACEHOLDER_THUMBNAIL, escape_html, primary_category, snippet, with_default,
)
from shelfmark.functions.text import fold_ascii, like_contains
from shelfmark.operators.keyword_index import GRAM, MARKED, KeywordIndex, candidate_books, grams, marks
from shelfmark.operators.vectors import nearest_vectors
from shelfmark.session import materialize

PAGE_SIZE = 15


def hydrate(hits: DataFrame, books: DataFrame) -> DataFrame:
    """Books whose ISBN-13 or provider id equals a hit's ``doc_id``, once per request.

    A book matched under both keys takes the position of its ISBN hit, even
    when the provider-id hit ranks better.  Two equi-joins, never an OR join.
    """
    keyed = [
        books.select("id", present("isbn_13").alias("doc_id"), F.lit(0).alias("_via")),
        books.select("id", present("google_id").alias("doc_id"), F.lit(1).alias("_via")),
    ]
    matches = None
    for side in keyed:
        m = hits.join(side.filter(F.col("doc_id").isNotNull()), "doc_id")
        matches = m if matches is None else matches.unionByName(m)
    best = matches.groupBy("query_id", "id").agg(
        F.min_by(F.struct("rank", "distance"), "_via").alias("_hit"))
    return best.select("query_id", "id", F.col("_hit")["rank"].alias("rank"),
                       F.col("_hit")["distance"].alias("distance"))


def semantic_search(requests: DataFrame, vectors: DataFrame, books: DataFrame,
                    limit: int = 100, threshold: float = 0.7, pool: int = 300,
                    min_length: int = 3) -> DataFrame:
    """Rank catalogue books for each request by cosine distance of indexed vectors.

    Per request: the ``pool`` nearest index rows, those within ``threshold``,
    the first ``limit`` of them; positions follow that order and hits that match
    no book still use a place.  Keeping the nearest min(pool, limit) rows within
    the threshold is the same set, so the threshold is applied inside the scan.
    Requests whose text is shorter than ``min_length`` get nothing.
    """
    if limit < 0 or pool < 0:
        raise ValueError("limit and pool must not be negative")
    take = min(pool, limit)
    usable = requests.filter(F.char_length("q") >= min_length)
    if take == 0:
        return books.sparkSession.createDataFrame([], "query_id bigint, id bigint, rank int, distance double")
    hits = nearest_vectors(usable, vectors, take, max_distance=threshold)
    return hydrate(hits, books).select("query_id", "id", "rank", "distance")


def result_totals(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Per request: number of results and of 15-row pages they fill."""
    counts = results.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_results"))
    out = requests.select("query_id").join(counts, "query_id", "left")
    n = F.coalesce(F.col("n_results"), F.lit(0)).cast("bigint")
    return out.select("query_id", n.alias("n_results"),
                      F.floor((n + PAGE_SIZE - 1) / PAGE_SIZE).cast("bigint").alias("n_pages"))


def result_page(results: DataFrame, page: int = 1) -> DataFrame:
    """One 15-row page of each request's results, ordered by rank then id.

    Windows are per request and a request has at most ``limit`` results.
    """
    if page < 1:
        raise ValueError("page is 1-based")
    per_query = Window.partitionBy("query_id")
    numbered = (results
                .withColumn("position", F.row_number().over(per_query.orderBy("rank", "id")))
                .withColumn("_n", F.count(F.lit(1)).over(per_query)))
    first = PAGE_SIZE * (page - 1) + 1
    last = F.least(F.lit(PAGE_SIZE * page), F.col("_n"))
    return (numbered.filter(F.col("position").between(first, PAGE_SIZE * page))
            .select("query_id", F.col("position").cast("int"), "id",
                    F.lit(first).cast("int").alias("first_pos"), last.cast("int").alias("last_pos"),
                    (last < F.col("_n")).alias("has_next")))


def cards(books: DataFrame) -> DataFrame:
    """List-view card of each book: defaults, snippet, first category, escaping."""
    return books.select(
        "id",
        with_default(escape_html("subtitle"), "subtitle", "").alias("subtitle_html"),
        with_default(escape_html("title"), "title", "Untitled").alias("title_html"),
        with_default(escape_html("authors"), "authors", "Unknown Author").alias("authors_html"),
        with_default(escape_html(snippet("description")), "description",
                     "No description available.").alias("description_html"),
        escape_html(primary_category("categories")).alias("category_html"),
        with_default(F.col("thumbnail"), "thumbnail", PLACEHOLDER_THUMBNAIL).alias("thumbnail"),
    )


def details(books: DataFrame) -> DataFrame:
    """Detail view of each book: defaults, full description, all categories, ISBN or N/A."""
    return books.select(
        "id",
        with_default(escape_html("title"), "title", "Untitled").alias("title_html"),
        with_default(escape_html("subtitle"), "subtitle", "").alias("subtitle_html"),
        with_default(escape_html("authors"), "authors", "Unknown Author").alias("authors_html"),
        with_default(escape_html("description"), "description",
                     "No description available.").alias("description_html"),
        with_default(escape_html("categories"), "categories", "General").alias("categories_html"),
        with_default(F.col("thumbnail"), "thumbnail", PLACEHOLDER_THUMBNAIL).alias("thumbnail"),
        with_default(F.col("isbn_13"), "isbn_13", "N/A").alias("isbn"),
    )


def keyword_matches(books: DataFrame, q: str, min_length: int = 3, index: KeywordIndex | None = None) -> DataFrame:
    """Books whose title or authors contain ``q`` (LIKE rules), or whose ISBN-13 is ``q``.

    With a stored ``index`` of the same books, only those that hold the rarest gram of ``q`` are tested.
    """
    if q is None or len(q) < min_length:
        raise ValueError(f"search text must have at least {min_length} characters")
    lit = F.lit(q)
    by_text = like_contains("title", lit) | like_contains("authors", lit)
    held = candidate_books(index, q) if index else None
    if held is None:
        return books.filter(by_text | (F.col("isbn_13") == lit))
    by_isbn = books.filter(F.col("isbn_13") == lit)
    return books.join(held, "id", "left_semi").filter(by_text & ~F.col("isbn_13").eqNullSafe(lit)).select(books.columns).unionByName(by_isbn)


def page_by_id(rows: DataFrame, skip: int, limit: int) -> DataFrame:
    """Rows at 1-based positions skip+1..skip+limit in ascending id, with ``position``.

    A bounded top-(skip+limit) sort; the window runs over at most ``limit`` rows.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    if limit == 0:
        return rows.limit(0).withColumn("position", F.lit(0).cast("bigint"))
    taken = rows.orderBy("id").offset(skip).limit(limit) if skip else rows.orderBy("id").limit(limit)
    return taken.withColumn("position", (F.lit(skip) + F.row_number().over(Window.orderBy("id"))).cast("bigint"))


def isbn_match(books: DataFrame, isbn: str) -> DataFrame:
    """The lowest-id book whose ISBN-13 or ISBN-10 equals ``isbn`` exactly (0 or 1 row)."""
    lit = F.lit(isbn)
    return books.filter((F.col("isbn_13") == lit) | (F.col("isbn_10") == lit)).orderBy("id").limit(1)


def isbn_matches_batch(keys: DataFrame, books: DataFrame, key_col: str = "q") -> DataFrame:
    """For each distinct key, the lowest-id book whose ISBN-13 or ISBN-10 equals it.

    Both ISBN columns are unpivoted into one (value, id) list and equi-joined.
    """
    isbns = books.select(F.explode(F.array(
        F.struct(F.col("isbn_13").alias("v"), F.col("id")),
        F.struct(F.col("isbn_10").alias("v"), F.col("id")))).alias("e")).select("e.v", "e.id")
    isbns = isbns.filter(F.col("v").isNotNull()).groupBy("v").agg(F.min("id").alias("id"))
    return keys.select(key_col).distinct().join(isbns, F.col(key_col) == F.col("v")).select(key_col, "id")


def orphans(vectors: DataFrame, books: DataFrame) -> DataFrame:
    """Index rows no book carries as ISBN-13 or provider id, with a reason."""
    out = vectors.select("doc_id", F.col("metadata")["book_id"].alias("book_id"))
    for key in ("isbn_13", "google_id"):
        stored = books.select(present(key).alias("_k")).filter(F.col("_k").isNotNull())
        out = out.join(stored, F.col("doc_id") == F.col("_k"), "left_anti")
    ids = books.select(F.col("id").cast("string").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    out = out.join(ids, F.col("doc_id") == F.col("_id"), "left")
    return out.select("doc_id", "book_id",
                      F.when(F.col("_id").isNotNull(), "numeric_id").otherwise("no_book").alias("reason"))


def _like_pattern(q: Column) -> Column:
    """The ``LIKE`` pattern of a search with A-Z as a-z; null for one without wildcards, which is a plain substring."""
    escaped = F.replace(q, F.lit("\\"), F.lit("\\\\"))
    return F.when(q.rlike("[%_]"), F.concat(F.lit("%"), escaped, F.lit("%")))


def _holds(texts: str, q: str, pattern: str) -> Column:
    """Whether any of ``texts`` contains ``q`` or, where it has wildcards, fits its ``pattern``."""
    return F.exists(texts, lambda text: F.when(F.col(pattern).isNull(), F.contains(text, F.col(q))).otherwise(F.like(text, F.col(pattern))))


def _keys(size: int, text: Column) -> Column:
    return marks(text) if size == MARKED else grams(text, size)


def keyword_matches_batch(queries: DataFrame, books: DataFrame, min_length: int = 3,
                          query_col: str = "q", index: KeywordIndex | None = None) -> DataFrame:
    """(q, id) for every distinct query text and every book it finds.

    Same rules as ``keyword_matches``.  A LIKE '%q%' match contains each literal
    run of ``q`` (the text between wildcards), so every query is probed only
    against the books holding its rarest literal key: a mark (see ``marks``) of its runs
    of ``MARKED`` characters or more, which few other texts hold, else a gram of length 3, or of
    the longest literal run when that is shorter.  Candidates are then checked
    exactly.  Queries made of wildcards only match on text length
    and join on the number of '_' they hold.  ISBN-13 equality is an equi-join.

    Queries that differ only in the case of A-Z are probed once.  A stored ``index``
    of the same books saves cutting them into grams of length 3.
    """
    asked = queries.select(F.col(query_col).alias("q")).filter(F.char_length("q") >= min_length).distinct()
    runs = F.filter(F.split("_f", "[%_]", -1), lambda run: run != "")
    longest = F.coalesce(F.array_max(F.transform("_runs", lambda run: F.char_length(run))), F.lit(0))
    size = F.when((longest >= MARKED) & F.lit(index is None), MARKED).otherwise(F.least(longest, F.lit(GRAM)))
    searches = materialize(asked.groupBy(fold_ascii("q").alias("_f")).agg(F.collect_set("q").alias("_qs"))
                           .withColumn("_runs", runs).withColumn("_g", size).withColumn("_like", _like_pattern(F.col("_f"))), "searches")

    # One row for each id, so that no pair of search and book comes twice and results need no further grouping.
    held = books.groupBy("id").agg(
        F.array_union(F.collect_set(fold_ascii("title")), F.collect_set(fold_ascii("authors"))).alias("_texts"),
        F.collect_set("isbn_13").alias("_isbns"))
    texts = held.filter(F.col("id").isNotNull()).select("id", "_texts")

    by_text = []
    for g in sorted(row["_g"] for row in searches.select("_g").distinct().collect()):
        some = searches.filter(F.col("_g") == g)
        if g == 0:
            wild = some.withColumn("_u", F.char_length("_f") - F.char_length(F.regexp_replace("_f", "_", "")))
            lengths = texts.select("id", F.array_max(F.transform("_texts", lambda text: F.char_length(text))).alias("_len"))
            # '_' counts are bounded by the longest query, so the distinct counts form a small table.
            by_count = lengths.join(F.broadcast(wild.select("_u").distinct()), F.col("_len") >= F.col("_u")).select("_u", "id")
            found = wild.join(by_count, "_u")
        else:
            keys = partial(_keys, g)
            wanted = some.select("_f", F.explode(F.array_distinct(F.flatten(F.transform(
                F.filter("_runs", lambda run: F.char_length(run) >= g), keys)))).alias("gram"))
            if g == GRAM and index:
                posting, freq = index.postings.select("id", "gram"), index.counts.groupBy("gram").agg(F.sum("n").alias("_df"))
            else:
                posting = texts.select("id", F.explode(F.array_distinct(F.flatten(F.transform("_texts", keys)))).alias("gram"))
                freq = posting.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
            # A query with a key that no book holds finds nothing.
            rarest = (wanted.join(freq, "gram", "left").groupBy("_f")
                      .agg(F.min(F.struct(F.coalesce("_df", F.lit(0)).alias("n"), "gram")).alias("_key"))
                      .filter("_key.n > 0").select("_f", "_key.gram"))
            found = posting.join(some.join(rarest, "_f"), "gram")
        by_text.append(found.select("_f", "_qs", "_like", "id").join(texts, "id")
                       .filter(_holds("_texts", "_f", "_like")).select(F.explode("_qs").alias("q"), "id"))
    by_isbn = (held.select("id", "_texts", F.explode("_isbns").alias("q"))
               .join(searches.select("_f", "_like", F.explode("_qs").alias("q")), "q")
               .filter(F.col("id").isNull() | ~_holds("_texts", "_f", "_like")).select("q", "id"))
    return reduce(DataFrame.unionByName, by_text, by_isbn)


def logged_searches(log: DataFrame, min_length: int = 3) -> DataFrame:
    """Logged searches by ``q`` with A-Z as a-z: their number, their users and the time of the latest."""
    return (log.filter(F.char_length("q") >= min_length).groupBy(fold_ascii("q").alias("q"))
            .agg(F.count(F.lit(1)).alias("searches"), F.countDistinct("user_id").alias("users"), F.max("ts").alias("last_ts")))


def _isbns(books: DataFrame) -> DataFrame:
    isbns = books.select("id", F.explode(F.array(fold_ascii("isbn_13"), fold_ascii("isbn_10"))).alias("q"))
    return isbns.filter(F.col("q").isNotNull())


def answers(asked: DataFrame, books: DataFrame, min_length: int = 3, index: KeywordIndex | None = None) -> DataFrame:
    """(q, id) for every search of ``asked``, lower-cased in A-Z, and every book it finds by keyword, ISBN-13 or ISBN-10."""
    by_isbn = asked.select("q").join(_isbns(books), "q").select("q", "id")
    return keyword_matches_batch(asked, books, min_length, index=index).unionByName(by_isbn).distinct()


def unanswered(asked: DataFrame, books: DataFrame, min_length: int = 3, index: KeywordIndex | None = None) -> DataFrame:
    """Searches of ``asked``, lower-cased in A-Z, that find no book by keyword, ISBN-13 or ISBN-10."""
    return (asked.join(keyword_matches_batch(asked, books, min_length, index=index).select("q").distinct(), "q", "left_anti")
            .join(_isbns(books), "q", "left_anti"))


def unmet_searches(log: DataFrame, books: DataFrame, register: DataFrame, min_length: int = 3,
                   index: KeywordIndex | None = None) -> DataFrame:
    """Logged searches that find no book, with their demand and whether the register holds a fitting one.

    Searches that differ only in the case of A-Z are one.  A search is met when
    it finds a book by keyword or equals an ISBN-13 or ISBN-10.  ``index`` is a stored
    index of ``books``.
    """
    unmet = materialize(unanswered(materialize(logged_searches(log, min_length=min_length), "searches"), books, min_length, index), "unmet")
    # Copies of a book are tested once.
    shelf = (register.groupBy("title", F.col("author").alias("authors")).agg(F.min("seq").alias("id"))
             .withColumn("isbn_13", F.lit(None).cast("string")))
    owned = keyword_matches_batch(unmet, shelf, min_length).select("q").distinct().withColumn("owned", F.lit(True))
    return unmet.join(owned, "q", "left").withColumn("owned", F.coalesce("owned", F.lit(False)))


def arrival_alerts(log: DataFrame, books: DataFrame, arrivals: DataFrame, min_length: int = 3,
                   index: KeywordIndex | None = None) -> DataFrame:
    """Users and the newly loaded books that answer searches of theirs which no book of ``books`` answers.

    One row for each user and book: ``qs``, those searches with A-Z as a-z, and when the user last made one.
    ``index`` is a stored index of ``books``.
    """
    # A log has far more rows than texts: each text is answered once, and only rows with an answered one are grouped by user.
    typed = materialize(log.select(F.col("q").alias("typed")).filter(F.char_length("typed") >= min_length).distinct()
                        .withColumn("q", fold_ascii("typed")), "typed")
    unmet = materialize(unanswered(typed.select("q").distinct(), books, min_length, index), "unmet")
    found = materialize(answers(unmet, arrivals, min_length), "answers")
    answered = materialize(typed.join(found.select("q").distinct(), "q", "left_semi"), "answered")
    own = (log.select(F.col("q").alias("typed"), "user_id", "ts").join(answered, "typed")
           .groupBy("q", "user_id").agg(F.max("ts").alias("last_ts")))
    return (found.join(own, "q").groupBy("user_id", "id")
            .agg(F.sort_array(F.collect_set("q")).alias("qs"), F.max("last_ts").alias("last_ts")))


def book_demand(log: DataFrame, books: DataFrame, copies: DataFrame, min_length: int = 3,
                index: KeywordIndex | None = None) -> DataFrame:
    """How many logged searches find each book, its share of them, and the library's copies.

    A search that finds n books gives each 1/n, so all shares add up to the searches that find any.
    ``copies`` has the number of copies of each book, ``index`` is a stored index of ``books``.
    """
    asked = materialize(logged_searches(log, min_length=min_length).select("q", "searches"), "searches")
    found = materialize(answers(asked, books, min_length, index), "answers")
    shares = asked.join(found.groupBy("q").agg(F.count(F.lit(1)).alias("n")), "q").select(
        "q", "searches", (F.col("searches") / F.col("n")).alias("share"))
    wanted = found.join(shares, "q").groupBy("id").agg(F.sum("searches").alias("searches"), F.sum("share").alias("demand"))
    return (books.select("id").join(wanted, "id", "left").join(copies.select("id", "copies"), "id", "left")
            .select("id", F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"),
                    F.coalesce("demand", F.lit(0.0)).alias("demand"), F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies")))
