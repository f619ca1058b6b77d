"""Enrichment: which register rows to look up, and what the provider answers.

The provider is modelled by two tables: a snapshot of its volumes (matched by
title and author words with a join) and a log of its search responses (parsed
and resolved under the retry rule).  Both are ordinary joins and keyed
aggregations, so enrichment scales with the register instead of with a remote
rate limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.books import extract_isbn, lookup_request, present
from shelfmark.functions.text import clean_text, word_tokens
from shelfmark.session import materialize
from shelfmark.sources.jsonl import PAYLOAD_COLUMNS, one_json_value, valid_records

RATE_LIMITED = 429
MAX_ATTEMPTS = 6


def attempted_ids(lines: DataFrame) -> DataFrame:
    """Accession numbers already sent for lookup (found or not), as recorded text."""
    return (valid_records(lines).select(F.col("original_id").alias("_attempted"))
            .filter(F.col("_attempted").isNotNull()).distinct())


def pending(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Register rows whose accession number, as stored, was never attempted.

    A null accession number is always pending; repeated numbers give one row each.
    """
    return not_attempted(register, attempted_ids(lines))


def not_attempted(register: DataFrame, attempted: DataFrame) -> DataFrame:
    """Register rows whose accession number is not among those of :func:`attempted_ids`."""
    return register.join(attempted, F.col("acc_no") == F.col("_attempted"), "left_anti")


def budget(rows: DataFrame, n: int, order: str = "seq") -> DataFrame:
    """The first ``n`` rows by ``order``; 0 means all.  A bounded top-n sort."""
    if n < 0:
        raise ValueError("the budget must not be negative")
    return rows if n == 0 else rows.orderBy(order).limit(n)


def titled(rows: DataFrame) -> DataFrame:
    """Rows whose cleaned title is not '', with ``clean_title`` and ``clean_author``."""
    return (rows.withColumn("clean_title", clean_text("title"))
            .withColumn("clean_author", clean_text("author"))
            .filter(F.col("clean_title") != ""))


def match_volumes(queries: DataFrame, volumes: DataFrame, language: str = "en") -> DataFrame:
    """Best provider volume per query row: (seq, google_id), null when none.

    A candidate is a volume in ``language`` whose title words include every
    query title word and, when the query names an author, whose author words
    include every query author word.  The fewest extra title words wins, then
    the lowest ``google_id``; that order depends on the volume alone.

    Each distinct set of words is matched once.  A single title word takes the
    best volume of that word from one aggregation.  Longer queries meet volumes
    on their two rarest words, so a common word never pairs all of its queries
    with all of its volumes.
    """
    rows = queries.select("seq", F.array_sort(word_tokens("clean_title")).alias("_qt"),
                          F.array_sort(word_tokens("clean_author")).alias("_qa"))
    # 128 bits stand for a set of words wherever it is shuffled once for each of its words or rows.
    key = ["_k0", "_k1"]
    rows = rows.withColumns({name: F.xxhash64(F.lit(n), "_qt", "_qa") for n, name in enumerate(key)})
    asked = rows.filter(F.size("_qt") > 0).select(*key, "_qt", "_qa").distinct().withColumn("_q", _words("_qt", "_qa"))
    vols = (volumes.filter(F.col("language") == language)
            .select("google_id", word_tokens("title").alias("_vt"),
                    word_tokens(F.array_join("authors", " ")).alias("_va"))
            .withColumn("_order", F.struct(F.size("_vt").alias("words"), "google_id")).withColumn("_v", _words("_vt", "_va")))
    words = (vols.select("_order", F.explode("_v").alias("_w"))
             .groupBy("_w").agg(F.count("*").alias("_df"), F.min("_order").alias("_best")))
    single = asked.filter(F.size("_q") == 1).select(*key, F.col("_q")[0].alias("_w")).join(words, "_w").select(
        *key, F.col("_best.google_id"))

    rarest = (asked.filter(F.size("_q") > 1).select(*key, F.size("_q").alias("_n"), F.explode("_q").alias("_w"))
              .join(words.select("_w", "_df"), "_w").groupBy(*key, "_n").agg(F.array_agg(F.struct("_df", "_w")).alias("_all"))
              # A word that no volume holds leaves the query without a match.
              .filter(F.size("_all") == F.col("_n"))
              .select(*key, F.array_sort(F.transform(F.slice(F.array_sort("_all"), 1, 2), lambda x: x["_w"])).alias("_two"))
              .select(*key, F.xxhash64(F.col("_two")[0], F.col("_two")[1]).alias("_pair"))
              .join(asked.select(*key, "_qt", "_qa"), key))
    # Only a number for each pair and the volume's id are shuffled; its words follow for pairs that are asked for.
    pairs = vols.select("google_id", F.explode(F.flatten(F.transform("_v", lambda a: F.transform(
        F.filter("_v", lambda b: b > a), lambda b: F.xxhash64(a, b))))).alias("_pair"))
    several = (rarest.join(pairs, "_pair").join(vols.select("google_id", "_vt", "_va", "_order"), "google_id")
               .filter((F.size(F.array_except("_qt", "_vt")) == 0) & (F.size(F.array_except("_qa", "_va")) == 0))
               .groupBy(*key).agg(F.min("_order").alias("_best")).select(*key, F.col("_best.google_id")))
    return rows.select("seq", *key).join(single.union(several), key, "left").select("seq", "google_id")


def better_matches(lines: DataFrame, volumes: DataFrame) -> DataFrame:
    """Recorded lookups whose volume lacks a word of the title or author asked for, where another volume has them all.

    One row per such line: seq, original_id, google_id (recorded) and better_id.
    """
    records = valid_records(lines).filter("payload_keys > 0").select(
        "seq", "original_id", F.col("payload.google_id").alias("google_id"),
        F.col("original_title").alias("clean_title"), F.col("original_author").alias("clean_author"),
        word_tokens(F.col("payload.title")).alias("_vt"), word_tokens(F.array_join(F.col("payload.authors"), " ")).alias("_va"))
    unfit = records.filter((F.size(F.array_except(word_tokens("clean_title"), "_vt")) > 0)
                           | (F.size(F.array_except(word_tokens("clean_author"), "_va")) > 0))
    picked = match_volumes(unfit, volumes).withColumnRenamed("google_id", "better_id").filter("better_id IS NOT NULL")
    return (unfit.select("seq", "original_id", "google_id").join(picked, "seq").filter("NOT google_id <=> better_id"))


def _words(title: str, author: str):
    """Title and author words in one list, told apart by their first letter."""
    return F.concat(F.transform(title, lambda w: F.concat(F.lit("t"), w)), F.transform(author, lambda w: F.concat(F.lit("a"), w)))


def enrich(register: DataFrame, lines: DataFrame, volumes: DataFrame, limit: int = 0) -> DataFrame:
    """Look up pending register rows against the provider snapshot.

    Order: not yet attempted, then the budget (blank titles use it), then the
    blank-title filter.  One row per remaining row, repeated accession numbers
    included, with the chosen volume's 12 payload fields and ``found``.
    """
    return enrich_rows(budget(pending(register, lines), limit), volumes)


def enrich_rows(rows: DataFrame, volumes: DataFrame) -> DataFrame:
    """The enrichment results of all given register rows with a title."""
    work = materialize(titled(rows), "lookups")  # read several times below
    picked = match_volumes(work, volumes)
    payload = volumes.select(*PAYLOAD_COLUMNS)
    out = (work.select("seq", "acc_no", "clean_title", "clean_author")
           .join(picked, "seq").join(payload, "google_id", "left"))
    return out.select(
        "seq", F.col("acc_no").alias("original_id"), F.col("clean_title").alias("original_title"),
        F.col("clean_author").alias("original_author"), *PAYLOAD_COLUMNS,
        F.col("google_id").isNotNull().alias("found"))


# The provider's response body, in its own camel-case field names.
VOLUME_INFO_TYPE = (
    "struct<title: string, subtitle: string, authors: array<string>, description: string, "
    "publishedDate: string, pageCount: int, categories: array<string>, averageRating: double, "
    "imageLinks: struct<thumbnail: string>, previewLink: string, "
    "industryIdentifiers: array<struct<type: string, identifier: string>>>"
)


def parse_response_body(body) -> tuple:
    """(parsed, found, payload struct) of a provider search response body.

    ``found`` is whether ``items`` is a non-empty list; the payload is the first
    item as the 12 enrichment fields, lists [] when absent; all null unless found.
    """
    v = one_json_value(body)
    ok = v.isNotNull()
    items = F.try_variant_get(v, "$.items", "array<variant>")
    found = F.coalesce(F.size(items) > 0, F.lit(False))
    item = F.try_element_at(items, F.lit(1))
    info_keys = F.coalesce(F.map_keys(F.try_variant_get(item, "$.volumeInfo", "map<string,variant>")),
                           F.array().cast("array<string>"))
    info = F.try_variant_get(item, "$.volumeInfo", VOLUME_INFO_TYPE)

    def listed(name, element_type="string"):
        empty = F.array().cast(f"array<{element_type}>")
        return F.when(F.array_contains(info_keys, name), info[name]).otherwise(empty)

    payload = F.struct(
        F.try_variant_get(item, "$.id", "string").alias("google_id"),
        info["title"].alias("title"), info["subtitle"].alias("subtitle"),
        listed("authors").alias("authors"), info["description"].alias("description"),
        info["publishedDate"].alias("published_date"), info["pageCount"].alias("page_count"),
        listed("categories").alias("categories"), info["averageRating"].alias("average_rating"),
        info["imageLinks"]["thumbnail"].alias("thumbnail"), info["previewLink"].alias("preview_link"),
        listed("industryIdentifiers", "struct<type: string, identifier: string>").alias("industry_identifiers"))
    return F.coalesce(ok, F.lit(False)), found, F.when(found, payload)


def responses_by_attempt(responses: DataFrame) -> DataFrame:
    """One row per (request, attempt): exact repeats once, else the latest received.

    ``first_received`` is the earliest time the attempt was logged.
    """
    return responses.groupBy("request", "attempt").agg(
        F.max_by(F.struct("status", "body"), F.struct("received_at", "status", "body")).alias("_r"),
        F.min("received_at").alias("first_received"),
    ).select("request", "attempt", F.col("_r")["status"].alias("status"), F.col("_r")["body"].alias("body"),
             "first_received")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Successful responses parsed: request, attempt, parsed, found and 12 payload columns."""
    ok = responses_by_attempt(responses.filter(F.col("status") == 200))
    parsed, found, payload = parse_response_body(F.col("body"))
    return ok.select("request", "attempt", parsed.alias("parsed"), found.alias("found"),
                     *[payload[c].alias(c) for c in PAYLOAD_COLUMNS])


def resolve_requests(responses: DataFrame, first_seen: bool = False) -> DataFrame:
    """Final outcome of each request under the retry rule.

    Only rate-limit answers (429) are retried, at most six attempts.  The first
    other answer decides: 200 is 'ok', anything else 'failed'.  Six 429s give
    'rate_limited'; fewer, with no later attempt logged, 'incomplete'.  With
    ``first_seen``, a last column holds when the request was first logged.
    """
    by_attempt = responses_by_attempt(responses)
    # A request has at most six attempts, so its list of rate-limited attempt
    # numbers is bounded.
    decide_key = F.when(F.col("status") != RATE_LIMITED, F.col("attempt"))
    per_request = by_attempt.groupBy("request").agg(
        F.min_by(F.struct("attempt", "status", "body"), decide_key).alias("_d"),
        F.count(F.lit(1)).alias("_logged"),
        F.collect_list(F.when(decide_key.isNull(), F.col("attempt"))).alias("_limited"),
        F.min("first_received").alias("first_seen"))
    decided = F.col("_d").isNotNull()
    d_attempt = F.col("_d")["attempt"]
    attempts = F.when(decided, F.size(F.filter("_limited", lambda a: a < d_attempt)) + 1).otherwise(F.col("_logged"))
    outcome = (F.when(decided & (F.col("_d")["status"] == 200), "ok")
               .when(decided, "failed")
               .when(F.col("_logged") >= MAX_ATTEMPTS, "rate_limited")
               .otherwise("incomplete"))
    parsed, found, payload = parse_response_body(F.col("_d")["body"])
    is_ok = outcome == "ok"
    return per_request.select(
        "request", outcome.alias("outcome"), attempts.cast("int").alias("attempts"),
        F.when(is_ok, found).otherwise(F.lit(False)).alias("found"),
        *[F.when(is_ok, payload[c]).alias(c) for c in PAYLOAD_COLUMNS],
        *(["first_seen"] if first_seen else []))


def outcomes_by_day(responses: DataFrame) -> DataFrame:
    """Resolved lookups per UTC day of each request's first logged response.

    One row per day (null when a request's times are all missing): requests,
    how many ended 'ok' and found a volume, 'failed', 'rate_limited' and
    'incomplete', the attempts they took and the share that found a volume.
    Requests are resolved by one aggregation on ``request``; the day counts are
    combined map-side, so the result stays one small row per day.
    """
    resolved = resolve_requests(responses, first_seen=True)
    outcome = F.col("outcome")

    return (resolved.groupBy(F.to_date("first_seen").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(outcome == "ok").alias("ok"),
                 F.count_if((outcome == "ok") & F.col("found")).alias("found"),
                 F.count_if(outcome == "failed").alias("failed"),
                 F.count_if(outcome == "rate_limited").alias("rate_limited"),
                 F.count_if(outcome == "incomplete").alias("incomplete"),
                 F.sum("attempts").cast("bigint").alias("attempts"))
            .withColumn("found_rate", F.col("found") / F.col("requests")))


def funnel_by_day(register: DataFrame, responses: DataFrame, books: DataFrame) -> DataFrame:
    """Register rows looked up, found and loaded, per UTC day their request was first logged.

    A row is loaded when the catalogue has the found volume's provider id or ISBN-13.
    Copies of a book share one request, so requests are counted before the joins.
    """
    asked = (titled(register).groupBy(lookup_request("clean_title", "clean_author").alias("request"))
             .agg(F.count(F.lit(1)).alias("_rows")))
    known = [books.select(present(c).alias(key)).filter(F.col(key).isNotNull()).distinct().withColumn(f"{key}_held", F.lit(True))
             for c, key in (("google_id", "_gid"), ("isbn_13", "_isbn"))]
    resolved = resolve_requests(responses, first_seen=True).select(
        "request", "found", F.to_date("first_seen").alias("day"), present("google_id").alias("_gid"),
        present(extract_isbn("industry_identifiers", "ISBN_13")).alias("_isbn"))
    rows = asked.join(resolved, "request").join(known[0], "_gid", "left").join(known[1], "_isbn", "left")

    def total(condition):
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    return (rows.groupBy("day").agg(
        F.sum("_rows").alias("looked_up"), total(F.col("found")).alias("found"),
        total(F.col("found") & (F.col("_gid_held").isNotNull() | F.col("_isbn_held").isNotNull())).alias("loaded"))
        .withColumn("found_rate", F.col("found") / F.col("looked_up")))


def backfill_identifiers(books: DataFrame, volumes: DataFrame) -> DataFrame:
    """Each book's identifier list from the provider snapshot ([] when none)."""
    vols = volumes.select(F.col("google_id").alias("_gid"), F.col("industry_identifiers").alias("_ids"))
    joined = books.join(vols, present(books["google_id"]) == F.col("_gid"), "left")
    ids = F.coalesce(F.col("_ids"), F.array().cast("array<struct<type: string, identifier: string>>"))
    return joined.select("id", ids.alias("industry_identifiers"),
                         extract_isbn(ids, "ISBN_13").alias("isbn_13"))


def retry_candidates(lines: DataFrame) -> DataFrame:
    """Accession numbers whose recorded lookups all missed: misses and last seq."""
    recs = valid_records(lines).filter(F.col("original_id").isNotNull())
    return (recs.groupBy("original_id")
            .agg(F.count(F.lit(1)).alias("misses"), F.max("seq").alias("last_seq"),
                 F.count_if(F.col("payload").isNotNull()).alias("_hits"))
            .filter(F.col("_hits") == 0).drop("_hits"))
