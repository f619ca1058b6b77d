"""Per-user search history: ten distinct queries, first in first out.

A query already held changes nothing; a new one is appended and, past ten
entries, the oldest is dropped, so an evicted query can come back.  This is a
fold in ``seq`` order, and one user may own a large share of the log, so the
fold is split into chunks that run in parallel and then agree on their start
states (speculative chunked execution, as in Mytkowicz, Musuvathi and
Schulte, "Data-parallel finite-state machines", ASPLOS 2014):

1. The log is range-sorted by (user, seq); range partitioning cuts a heavy
   user across many tasks.  Each task numbers its rows, and every
   ``chunk_rows`` consecutive rows form a chunk.  A (user, chunk) group is
   folded from an empty history in the same pass.  Groups that may continue
   an earlier group of the same user (the user's rows started before the
   group) also write their rows to the checkpoint folder.
2. Users with one group are done.  For the rest, each round sets a group's
   start to the end state of the user's previous group and re-folds only the
   groups whose start changed.  At the fixed point every group started from
   its true state, so the result equals the sequential fold.  The true state
   advances at least one group per round, and in practice a chunk's end no
   longer depends on its start after a few dozen new queries, so two or
   three rounds suffice.
Each task sorts about ``CHUNK_ROWS`` rows and holds ten strings of state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize, scratch_path

HISTORY_SIZE = 10
SHOWN = 5
HISTORY_SCHEMA = "user_id bigint, history array<string>"
CHUNK_ROWS = 1_000_000
# Row positions reserved per task: a chunk number is (task * span + row) // chunk_rows.
_TASK_SPAN = 1 << 40

_PASS_SCHEMA = ("kind string, user_id bigint, chunk bigint, seq bigint, q string, "
                "cont boolean, hist array<string>")
_END_SCHEMA = "user_id bigint, chunk bigint, end array<string>"


def _empty():
    return F.array().cast("array<string>")


def fold_history(history: list[str], queries, size: int = HISTORY_SIZE) -> list[str]:
    """Apply queries in order to a history list (in place) and return it."""
    for q in queries:
        if q is None or q == "" or q in history:
            continue
        history.append(q)
        if len(history) > size:
            del history[0]
    return history


def _changes(users: np.ndarray, qs: np.ndarray, prev_user, prev_q) -> np.ndarray:
    """Rows that can change a history: not '' and not a repeat of the user's previous row.

    A repeat of the previous row is always held (that row just made sure it
    is), whatever the history was before.
    """
    before_u = np.empty(len(users), dtype=object)
    before_q = np.empty(len(qs), dtype=object)
    before_u[0], before_q[0] = prev_user, prev_q
    before_u[1:], before_q[1:] = users[:-1], qs[:-1]
    nonempty = np.array([q is not None and q != "" for q in qs], dtype=bool)
    repeat = (before_u == users) & (before_q == qs)
    return nonempty & ~repeat


def _first_pass(chunk_rows: int):
    """Fold every (user, chunk) group of range-sorted rows from an empty history.

    Emits one ``end`` row per group and, for groups that may continue an
    earlier group of their user, the group's rows as ``row`` rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, cont, history = None, False, []
        # Range partitions follow (user, seq) order, so the task's partition
        # id leads the chunk number and chunks stay ordered across tasks.
        pos = TaskContext.get().partitionId() * _TASK_SPAN
        prev_user, prev_q = None, None
        ends: list[tuple] = []
        for pdf in batches:
            if pdf.empty:
                continue
            users = pdf["user_id"].to_numpy(dtype=object)
            qs = pdf["q"].to_numpy(dtype=object)
            chunks = (pos + np.arange(len(pdf))) // chunk_rows
            keep = _changes(users, qs, prev_user, prev_q)
            before = np.empty(len(pdf), dtype=object)
            before[0], before[1:] = prev_user, users[:-1]
            new_key = np.empty(len(pdf), dtype=bool)
            new_key[0] = key is None or key != (users[0], chunks[0])
            new_key[1:] = (users[1:] != users[:-1]) | (chunks[1:] != chunks[:-1])
            bounds = np.r_[0, np.flatnonzero(new_key[1:]) + 1, len(pdf)]
            emit = np.zeros(len(pdf), dtype=bool)
            for s, e in zip(bounds[:-1], bounds[1:]):
                if new_key[s]:
                    if key is not None:
                        ends.append((key[0], int(key[1]), cont, history))
                    # A task's first group may continue the previous task's last user.
                    cont = key is None or users[s] == before[s]
                    key, history = (users[s], chunks[s]), []
                fold_history(history, qs[s:e][keep[s:e]])
                if cont:
                    emit[s:e] = keep[s:e]
            prev_user, prev_q = users[-1], qs[-1]
            pos += len(pdf)
            if emit.any():
                yield pd.DataFrame({"kind": "row", "user_id": users[emit].astype("int64"),
                                    "chunk": chunks[emit].astype("int64"),
                                    "seq": pdf["seq"].to_numpy()[emit].astype("int64"),
                                    "q": qs[emit], "cont": None, "hist": None})
            if len(ends) >= 10000:
                yield _ends_frame(ends)
                ends = []
        if key is not None:
            ends.append((key[0], int(key[1]), cont, history))
        if ends:
            yield _ends_frame(ends)

    return run


def _ends_frame(ends: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({"kind": "end", "user_id": [int(e[0]) for e in ends],
                         "chunk": [e[1] for e in ends], "seq": None, "q": None,
                         "cont": [e[2] for e in ends], "hist": [list(e[3]) for e in ends]})


def _refold(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
    """Fold one group's rows from the given start history."""
    if start.empty:
        return pd.DataFrame({"user_id": [], "chunk": [], "end": []})
    history = fold_history(list(start["start"].iloc[0]), rows.sort_values("seq")["q"].tolist())
    return pd.DataFrame({"user_id": [int(start["user_id"].iloc[0])],
                         "chunk": [int(start["chunk"].iloc[0])], "end": [history]})


def in_order(rows: DataFrame, task_rows: int) -> DataFrame:
    """Rows sorted by user and seq, in ranges of about ``task_rows`` rows, or fewer while that keeps all cores busy.

    Searches repeat and compress well, so ranges sized by shuffled bytes would hold many more.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // task_rows))
    return rows.repartitionByRange(tasks, "user_id", "seq").sortWithinPartitions("user_id", "seq")


def recent_queries(log: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per user with any row: ``history`` (oldest first) and ``recent`` (newest five first)."""
    spark = log.sparkSession
    # Rows without a user belong to no one's history.
    typed = log.filter(F.col("user_id").isNotNull()).select(F.col("user_id").cast("bigint").alias("user_id"),
                       F.col("seq").cast("bigint").alias("seq"), "q")
    first = in_order(typed, CHUNK_ROWS).mapInPandas(_first_pass(chunk_rows), _PASS_SCHEMA)
    path = scratch_path(spark, "history-pass")
    first.write.partitionBy("kind").parquet(path)
    passed = spark.read.parquet(path)
    rows = passed.filter(F.col("kind") == "row").select("user_id", "chunk", "seq", "q")
    groups = passed.filter(F.col("kind") == "end").select("user_id", "chunk", "cont", F.col("hist").alias("end"))

    # Users with a group that may continue another; only their groups take part in rounds.
    chained = groups.filter("cont").select("user_id").distinct()
    single = groups.join(chained, "user_id", "left_anti").select("user_id", F.col("end").alias("history"))
    multi = groups.join(chained, "user_id", "left_semi").select("user_id", "chunk", _empty().alias("start"), "end")

    by_user = Window.partitionBy("user_id").orderBy("chunk")
    while True:  # each round makes one more chunk of every user exact
        guessed = materialize(multi.withColumn("guess", F.coalesce(F.lag("end").over(by_user), _empty())),
                              "history-round")
        dirty = guessed.filter(F.col("guess") != F.col("start")).select("user_id", "chunk", "guess")
        if dirty.isEmpty():
            break
        starts = dirty.withColumnRenamed("guess", "start")
        refolded = (rows.join(starts.select("user_id", "chunk"), ["user_id", "chunk"], "left_semi")
                    .groupBy("user_id", "chunk").cogroup(starts.groupBy("user_id", "chunk"))
                    .applyInPandas(_refold, _END_SCHEMA).withColumnRenamed("end", "new_end"))
        multi = (guessed.join(refolded, ["user_id", "chunk"], "left")
                 .select("user_id", "chunk", F.col("guess").alias("start"),
                         F.coalesce("new_end", "end").alias("end")))

    settled = multi.groupBy("user_id").agg(F.max_by("end", "chunk").alias("history"))
    out = single.unionByName(settled)
    return out.withColumn("recent", shown(F.col("history")))


def shown(history) -> "F.Column":
    """The last five entries of a history, newest first."""
    return F.reverse(F.slice(history, F.greatest(F.size(history) - (SHOWN - 1), F.lit(1)), SHOWN))
