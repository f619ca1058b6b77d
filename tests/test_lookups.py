"""Lookups through a client: the clients and their answers are made up for the tests."""

import json
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pytest

from shelfmark.operators import lookups


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def made_up_client(calls, stop_at=None):
    """Notes every call in a file.  'busy' is rate-limited twice, 'full' always; 'bad' is an error, 'none' finds nothing."""
    def connect():
        def client(request):
            with open(calls, "a") as file:
                file.write(request + "\n")
            with open(calls) as file:
                n = file.read().split("\n").count(request)
            if request == stop_at:
                os._exit(1)  # the worker dies, as with a lost executor
            if "full" in request or "busy" in request and n <= 2:
                return 429, "slow down"
            if "bad" in request:
                raise ConnectionError("unreachable")
            return 200, json.dumps({"items": [] if "none" in request else [{"id": "v" + request[-1], "volumeInfo": {"title": request}}]})

        return client

    return connect


def called(path):
    return Counter(open(path).read().split("\n")[:-1]) if os.path.exists(path) else Counter()


QUICK = dict(first_wait=0.001, pause=0)


def test_each_request_is_asked_once(spark):
    root = scratch()
    lines = spark.createDataFrame([(0, '{"original_id": "9", "google_book_data": null}')], "seq long, line string")
    titles = ["One", "One ", "busy", "full", "bad", "none", "  ", None, "nine"]
    register = spark.createDataFrame([(k, str(k) if k < 8 else "9", t, None) for k, t in enumerate(titles)],
                                     "seq long, acc_no string, title string, author string")
    found = {r.seq: r for r in lookups.enrich_by_client(
        register, lines, made_up_client(f"{root}/calls"), f"{root}/journal", **QUICK).collect()}
    assert {k: (r.outcome, r.calls, r.found) for k, r in found.items()} == {
        0: ("ok", 1, True), 1: ("ok", 1, True), 2: ("ok", 3, True), 3: ("rate_limited", 6, False), 4: ("failed", 1, False), 5: ("ok", 1, False)}
    assert found[0].google_id == found[1].google_id == "ve" and found[0].original_id == "0"
    first = called(f"{root}/calls")
    assert first == {"intitle:One": 1, "intitle:busy": 3, "intitle:full": 6, "intitle:bad": 1, "intitle:none": 1}
    lookups.enrich_by_client(register, lines, made_up_client(f"{root}/calls"), f"{root}/journal", **QUICK).collect()
    assert called(f"{root}/calls") == first
    again = lookups.enrich_by_client(register, lines, made_up_client(f"{root}/calls"), f"{root}/journal", retry=["failed"], **QUICK)
    assert called(f"{root}/calls") - first == {"intitle:bad": 1} and again.filter("outcome = 'failed'").count() == 1


def test_a_run_that_dies_repeats_no_answered_request(spark):
    root, names = scratch(), [f"r{k:03}" for k in range(90)]
    requests = spark.createDataFrame([(n,) for n in [*names, *names, None]], "request string")
    stop = dict(save_every=10, tasks=2, at_once=4, **QUICK)
    with pytest.raises(Exception):
        lookups.look_up(requests, made_up_client(f"{root}/calls", stop_at="r050"), f"{root}/journal", **stop)
    kept = {r.request for r in lookups.read_journal(spark, f"{root}/journal").collect()}
    before = called(f"{root}/calls")
    answers = lookups.look_up(requests, made_up_client(f"{root}/calls"), f"{root}/journal", **stop)
    assert sorted(r.request for r in answers.collect()) == names
    assert not kept & set(called(f"{root}/calls") - before)


def test_a_repeated_task_asks_nothing_again():
    root = scratch()
    rows = [pa.RecordBatch.from_pydict({"request": [f"r{k}" for k in range(25)]})]
    for asked in (25, 0):
        work = lookups.ask_all(made_up_client(f"{root}/calls"), f"{root}/run", at_once=3, save_every=10, **QUICK)
        assert sum(b.column(0)[0].as_py() for b in work(iter(rows))) == asked
    assert set(called(f"{root}/calls").values()) == {1}
