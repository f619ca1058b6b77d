"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``pages``.

Every job reads its whole tables and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (divergence, exact_index, grades, language, minhash, mixing, phrases, pieces, quality_rules,
                           reputation, sharding, tokens, word_bpe)
from shelfmark.session import materialize
from shelfmark.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A model in the folder that ``TOKENIZER_DIR`` names, the SentencePiece one if not said otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of each other, on shingles of two words."""
    return minhash.near_duplicates(read_table(spark, sf_dir, "documents", "doc_id", "text"), width=2, percent=80)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds the training context."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, sf_dir, "documents", "doc_id", "text").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens.token_count(text, tokenizer_path()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by a hash of their id, is never learnt from."""
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.fit_languages(documents.filter("NOT held_out"))
    return (documents.select("doc_id", "held_out", language.identify_language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every document for a mixture of one and a half times the corpus."""
    return mixing.mixture(read_table(spark, sf_dir, "documents", "doc_id", "source", "text"), SOURCE_WEIGHTS, share=1.5,
                          most=2.0).select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes a length and repetition rule and the learned rules."""
    statistics = materialize(quality_rules.text_statistics(read_table(spark, sf_dir, "documents", "doc_id", "text")), "statistics")
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality").filter("quality IS NOT NULL")
    rules = quality_rules.learn_rules(statistics.join(labels, "doc_id").withColumn("bad", F.expr("int(quality = 0)")))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return quality_rules.with_shares(statistics).withColumns({"base_failed": failed, "failed_rule": quality_rules.verdict(rules)}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr("NOT base_failed AND failed_rule IS NULL").alias("kept"), "failed_rule")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl every page, by URL rules and by the labels of the documents of its host.

    A page's path ends in the number of its document; a low-quality or toxic
    document is a bad outcome for its page.
    """
    pages = read_table(spark, sf_dir, "pages", "page_id", "url").withColumn(
        "doc_id", F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/]*/?(?:[?#].*)?$', 1) AS bigint)"))
    outcomes = (read_table(spark, sf_dir, "labels", "doc_id", "quality", "toxic")
                .groupBy("doc_id").agg(F.max(F.expr("int(quality = 0 OR toxic = 1)")).alias("bad")))
    return reputation.judge_urls(pages.join(outcomes, "doc_id", "left"), URL_RULES)


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    return pieces.with_pieces(read_table(spark, sf_dir, "documents", "doc_id", "text"), tokenizer_path()).drop("text")


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; counts of any two shards differ by one at most."""
    placed = sharding.interleaved_shards(read_table(spark, sf_dir, "documents", "doc_id", "source", "text"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; kept where good is the likelier side."""
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text")
    rated = read_table(spark, sf_dir, "labels", "doc_id", "quality", "toxic").selectExpr(
        "doc_id", "CASE WHEN toxic = 1 THEN 0 ELSE quality + 1 END AS grade")
    models = grades.fit_grades(documents, rated, levels=3)
    return (documents.select("doc_id", grades.grade_texts("text", models).alias("graded"))
            .select("doc_id", F.col("graded.expected").alias("expected_grade"), F.col("graded.above")[0].alias("p_not_toxic"),
                    F.col("graded.above")[1].alias("p_good")).withColumn("kept", F.col("p_good") >= 0.5))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z; the latest of each group stays."""
    return exact_index.exact_groups(read_table(spark, sf_dir, "documents", "doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def word_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length of every document in byte-pair tokens, with digests of its ids and of the decoded text."""
    encoded = word_bpe.with_token_ids(read_table(spark, sf_dir, "documents", "doc_id", "text"), tokenizer_path(WORD_TOKENIZER_FILE))
    return encoded.select("doc_id", "n_tokens",
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best collocations of every language."""
    found = phrases.collocations(read_table(spark, sf_dir, "documents", "text", "lang"), "lang", least=30)
    return found.select(F.col("group").alias("lang"), *[c if c == "phrase" else F.col(c).cast("long").alias(c) for c in found.columns[1:]])


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set each one apart."""
    return divergence.source_divergence(read_table(spark, sf_dir, "documents", "text", "lang", "source"))
