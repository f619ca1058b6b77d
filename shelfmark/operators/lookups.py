"""Lookups through a caller's client of the metadata provider.

Each distinct request is asked once.  A task keeps what it was told in the journal, a
folder all executors reach, every few requests; only then is it read.  A task that
is repeated, and a later run, so ask nothing again that was answered.  The journal
has the columns of a response log (``request``, ``attempt``, ``status``, ``received_at``,
``body``), which :func:`shelfmark.operators.enrich.resolve_requests` reads.
"""

from __future__ import annotations

import itertools
import time
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.books import lookup_request
from shelfmark.operators.enrich import MAX_ATTEMPTS, RATE_LIMITED, budget, pending, resolve_requests, titled
from shelfmark.sources.jsonl import PAYLOAD_COLUMNS

Client = Callable[[str], tuple[int, str | None]]

NO_ANSWER = 0
LONGEST_WAIT = 60.0
RESPONSE = "request string, attempt int, status int, received_at timestamp, body string"
_RESPONSE = pa.schema([("request", pa.string()), ("attempt", pa.int32()), ("status", pa.int32()),
                       ("received_at", pa.timestamp("us", "UTC")), ("body", pa.string())])


def ask(client: Client, request: str, first_wait: float, pause: float) -> list[tuple]:
    """All answers to one request: after a 429 it is asked again, six times at most, with doubled waits between.

    A call that raises an error counts as answered with status 0 and the error's text.
    """
    answers = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = client(request)
        except Exception as error:  # whatever the caller's client raises ends this request only
            status, body = NO_ANSWER, repr(error)
        answers.append((request, attempt, status, datetime.now(timezone.utc), body))
        if status != RATE_LIMITED:
            break
        if attempt < MAX_ATTEMPTS:
            time.sleep(min(first_wait * 2**(attempt - 1), LONGEST_WAIT))
    time.sleep(pause)
    return answers


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def ask_all(connect: Callable[[], Client], run_path: str, at_once: int, save_every: int, first_wait: float, pause: float):
    """The work of one task: ask its requests, ``save_every`` at a time, and write their answers to its own folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        files, folder = _file_system(f"{run_path}/task={context.partitionId() if context else 0}")
        files.create_dir(folder)
        stored = [f.path for f in files.get_file_info(fs.FileSelector(folder)) if f.base_name.startswith("part-")]
        answered = {r for path in stored for r in pq.read_table(path, columns=["request"], filesystem=files, partitioning=None)["request"].to_pylist()}
        open_ones = (r for batch in batches for r in batch.column("request").to_pylist() if r not in answered)
        client = connect()
        with ThreadPoolExecutor(at_once) as pool:
            while some := list(itertools.islice(open_ones, save_every)):
                answers = [a for found in pool.map(lambda r: ask(client, r, first_wait, pause), some) for a in found]
                table = pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*answers), _RESPONSE.types)], schema=_RESPONSE)
                name = uuid.uuid4().hex
                pq.write_table(table, f"{folder}/_{name}", filesystem=files)  # readers skip this name until the file is whole
                files.move(f"{folder}/_{name}", f"{folder}/part-{name}.parquet")
                yield pa.RecordBatch.from_arrays([pa.array([len(some)], pa.int64())], ["asked"])

    return run


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    return spark.read.schema(RESPONSE).option("recursiveFileLookup", "true").parquet(journal)


def look_up(requests: DataFrame, connect: Callable[[], Client], journal: str, at_once: int = 3, tasks: int = 1,
            retry: Collection[str] = (), save_every: int = 20, first_wait: float = 1.5, pause: float = 0.5) -> DataFrame:
    """Ask the provider each distinct ``request`` that the journal has no answer to; return the answers to all of them.

    ``connect`` is called once in each task and gives its client, a function from a request to
    status and body that several threads may call.  At most ``at_once`` calls run at the same time, shared
    by ``tasks`` tasks.  Requests that ended in an outcome of ``retry`` ('failed', 'rate_limited') are asked again.
    Each task asks in the order of the requests.  Null requests are left out.  Speculative execution would ask twice; keep it off.
    """
    if not 1 <= tasks <= at_once:
        raise ValueError("at least one task, and one call at once for each")
    spark, run_path = requests.sparkSession, f"{journal.rstrip('/')}/run={uuid.uuid4().hex}"
    spark.createDataFrame([], RESPONSE).write.parquet(f"{run_path}/task=none")
    settled = resolve_requests(read_journal(spark, journal)).filter(~F.col("outcome").isin(*retry)).select("request")
    wanted = requests.select("request").filter("request IS NOT NULL").distinct()
    (wanted.join(settled, "request", "left_anti").repartition(tasks, "request").sortWithinPartitions("request")
     .mapInArrow(ask_all(connect, run_path, at_once // tasks, save_every, first_wait, pause), "asked long")
     .agg(F.sum("asked")).collect())  # one number; the answers lie in the journal
    return read_journal(spark, journal).join(wanted, "request", "left_semi")


def enrich_by_client(register: DataFrame, lines: DataFrame, connect: Callable[[], Client], journal: str, limit: int = 0,
                     **calls) -> DataFrame:
    """Look up pending register rows through a client, as :func:`shelfmark.operators.enrich.enrich` does in a snapshot."""
    return ask_for_rows(budget(pending(register, lines), limit), connect, journal, **calls)


def ask_for_rows(rows: DataFrame, connect: Callable[[], Client], journal: str, **calls) -> DataFrame:
    """Ask for every register row with a title; rows with equal requests share the answer.

    Returns the cleaned title and author, the ``outcome`` of the request ('ok',
    'failed', 'rate_limited'), the number of ``calls`` it took, ``found`` and the payload of the volume.
    ``calls`` takes the further arguments of :func:`look_up`.
    """
    work = titled(rows).select(
        "seq", F.col("acc_no").alias("original_id"), F.col("clean_title").alias("original_title"),
        F.col("clean_author").alias("original_author"), lookup_request("clean_title", "clean_author").alias("request"))
    answers = resolve_requests(look_up(work, connect, journal, **calls))
    return work.join(answers, "request").select(
        "seq", "original_id", "original_title", "original_author", "outcome", F.col("attempts").alias("calls"), "found", *PAYLOAD_COLUMNS)
