"""Search histories kept up to date as search events stream in.

State per user is the history itself (at most ten strings).  Rows of a
micro-batch are applied in ``seq`` order; late rows are applied on arrival.
Every micro-batch emits the users it changed; the emitted rows are appended
with their batch id, so the newest row per user is the current history and a
replayed batch only rewrites the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmark.operators.history import HISTORY_SIZE, fold_history, shown

OUTPUT_TYPE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("history", T.ArrayType(T.StringType())),
])
STATE_TYPE = T.StructType([T.StructField("history", T.ArrayType(T.StringType()))])


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    history = list(state.get[0]) if state.exists else []
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    fold_history(history, rows["q"].tolist(), HISTORY_SIZE)
    state.update((history,))
    yield pd.DataFrame({"user_id": [key[0]], "history": [history]})


def history_updates(events: DataFrame) -> DataFrame:
    """Streaming (user_id, history) rows for every user a micro-batch changes."""
    typed = events.select(F.col("user_id").cast("bigint").alias("user_id"), "seq", "q")
    return typed.groupBy("user_id").applyInPandasWithState(
        _update, OUTPUT_TYPE, STATE_TYPE, "update", GroupStateTimeout.NoTimeout)


def start_history_stream(events: DataFrame, output_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run the history stream, appending each batch's updated users to ``output_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output_path)

    writer = (history_updates(events).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_histories(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest emitted history of every user, with the five shown entries."""
    rows = spark.read.parquet(output_path)
    latest = rows.groupBy("user_id").agg(F.max_by("history", "batch_id").alias("history"))
    return latest.withColumn("recent", shown(F.col("history")))
