"""From raw documents to an encoded training corpus, in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables; its result is written and read again as the next
one's documents.  The first stage numbers the rows in ``_row``, which the last one drops,
and duplicates are decided row by row: of equal texts one row stays, also where rows
share a doc_id or have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import exact_index, language, minhash, mixing, pieces, queries
from shelfmark.session import materialize
from shelfmark.tables import read_table

LEAST_LANGUAGE_SCORE = 0.4
ROW = "_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """The key and text of every row, the key as ``doc_id``."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _keep_one(docs: DataFrame, groups: DataFrame, group: str, best: Column) -> DataFrame:
    """Keep the row with the largest ``best`` of each group; ``groups`` has the row keys as ``doc_id``."""
    grouped = docs.select(ROW, "doc_id").join(groups.select(F.col("doc_id").alias(ROW), group), ROW)
    return docs.join(grouped.groupBy(group).agg(F.max_by(ROW, best).alias(ROW)), ROW, "left_semi").select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language, and name it where ``lang`` is missing."""
    found = (docs.withColumn(ROW, F.monotonically_increasing_id())
             .withColumn("_found", language.identify_language("text", language.fit_languages(docs))))
    return (found.filter((F.col("_found.lang") != language.UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns, ROW))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the latest of documents with equal texts."""
    return _keep_one(docs, exact_index.exact_groups(_by_row(docs)), "keep_id", F.struct("doc_id", ROW))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    first = F.struct(F.bitwise_not("doc_id"), F.bitwise_not(ROW))  # a missing doc_id comes last
    return _keep_one(docs, minhash.near_duplicates(_by_row(docs)), "component_id", first)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document may come twice."""
    keyed = docs.withColumnsRenamed({"doc_id": "_doc_id", ROW: "doc_id"})
    mixed = mixing.mix_documents(keyed, queries.SOURCE_WEIGHTS, share=1.5)
    return mixed.withColumnsRenamed({"doc_id": ROW, "_doc_id": "doc_id"})


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text, checked by decoding them."""
    return pieces.with_pieces(docs.drop(ROW), queries.tokenizer_path())


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixture", mix_sources),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
