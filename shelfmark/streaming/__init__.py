"""Structured Streaming forms of the incremental jobs.

The streaming jobs keep their state in tables partitioned by micro-batch id:
batch N overwrites only its own ``batch=N`` partition and reads only
partitions below N.  A batch replayed after a failure therefore recomputes
and rewrites exactly the same rows, which makes ``foreachBatch`` sinks
effectively exactly-once without a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_partition(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the ``batch=batch_id`` partition of the table at ``path``."""
    df.write.mode("overwrite").parquet(batch_partition(path, batch_id))


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Rows of the batch-partitioned table at ``path`` written by earlier batches."""
    return spark.read.parquet(path).filter(F.col("batch") < batch_id).drop("batch")
