"""The catalogue stored in id order, with a directory of its files for deep pages.

Books lie sorted by id in files of bounded length.  The directory has one row per
file: the position of its first book, its number of books and its range of ids.  A
page, however deep, then reads only the files that hold it, where a sort of the table
would pass over every book before the page.

The catalogue only grows, and new books get ids after the largest, so they are added
as further files and no stored position changes.  A file counts once the directory
names it, which is written last; what a stopped run leaves behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_FILE = 1_000_000
_DIRECTORY = "file string, first_position bigint, n_books bigint, first_id bigint, last_id bigint"


def open_directory(spark: SparkSession, path: str) -> DataFrame:
    """(file, first_position, n_books, first_id, last_id) of every stored file; positions start at 1."""
    return spark.read.schema(_DIRECTORY).parquet(f"{path}/directory")


def store_books(books: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store ``books``, whose ``id`` is unique and not null, in the new folder ``path``."""
    _add(books, path, rows_per_file, 0)


def add_books(books: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Add those of ``books`` whose id comes after all stored ones; the others are stored already."""
    held = open_directory(books.sparkSession, path).agg(F.max("last_id"), F.sum("n_books")).first()
    later = books if held[0] is None else books.filter(F.col("id") > held[0])
    _add(later, path, rows_per_file, held[1] or 0)


def _add(books: DataFrame, path: str, rows_per_file: int, n_before: int) -> None:
    spark = books.sparkSession
    data = f"{path}/books/{uuid.uuid4().hex}"
    books.orderBy("id").write.option("maxRecordsPerFile", rows_per_file).parquet(data)
    files = (spark.read.schema(books.schema).parquet(data).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.count(F.lit(1)).alias("n_books"), F.min("id").alias("first_id"), F.max("id").alias("last_id")))
    # One row per file, so a single task can add them up.
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n_books").over(earlier), F.lit(0)) + F.lit(n_before + 1)
    (files.select("file", first.cast("bigint").alias("first_position"), "n_books", "first_id", "last_id")
     .write.mode("append").parquet(f"{path}/directory"))


def read_page(spark: SparkSession, path: str, skip: int, limit: int) -> DataFrame:
    """Stored books at positions skip+1 to skip+limit in ascending id, with ``position``.

    Only the files that hold these positions are read.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    last = F.col("first_position") + F.col("n_books") - 1
    holding = (open_directory(spark, path).filter((F.col("first_position") <= skip + limit) & (last > skip))
               .orderBy("first_position").select("file", "first_position").collect()) if limit else []
    if not holding:
        stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/books")
        return stored.limit(0).withColumn("position", F.lit(0).cast("bigint"))
    passed = skip + 1 - holding[0].first_position
    page = spark.read.parquet(*[h.file for h in holding]).orderBy("id").offset(max(passed, 0)).limit(limit)
    return page.withColumn("position", (F.lit(skip) + F.row_number().over(Window.orderBy("id"))).cast("bigint"))
