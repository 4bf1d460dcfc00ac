"""Sinks are told exactly what changed, and again what they refused.  All rows are made up for the test."""

import datetime as dt
import json
import os

import pytest

from ioclake.operators.delivery import deliver
from ioclake.plans.sink_sync import sync_sinks

DAY = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
INDICATORS = [("a", "GREEN"), ("b", "GREEN"), ("c", "CLEAR"), ("d", "GREEN"), ("e", "PINK"), ("f", "GREEN")]
# Run (the day on which it finished), indicator, confidence, level, tag.
SIGHTINGS = [
    (0, "a", 50, "GREEN", "x"), (0, "b", 50, "GREEN", "x"), (0, "c", 50, "CLEAR", "x"), (0, "e", 50, "CLEAR", "x"), (0, "f", 9, "GREEN", "x"),
    (1, "a", 70, "GREEN", "x"), (1, "b", 50, "RED", "x"), (1, "c", 40, "PINK", "x"), (1, "d", 50, "GREEN", "x"), (1, "f", 9, "GREEN", "y"),
]


@pytest.fixture(scope="module")
def tables(spark):
    runs = spark.createDataFrame([(str(d), DAY + dt.timedelta(days=d)) for d in range(3)] + [("open", None)], "run_id string, finished_at timestamp")
    rows = [(k, str(run), i, c, tlp, json.dumps({"tags": [tag]}), DAY + dt.timedelta(minutes=k)) for k, (run, i, c, tlp, tag) in enumerate([*SIGHTINGS, ("open", "a", 99, "RED", "z")])]
    observations = spark.createDataFrame(rows, "obs_id long, feed_run_id string, indicator_id string, confidence int, tlp string, raw string, observed_at timestamp")
    indicators = spark.createDataFrame([(i, "domain", f"{i}.example", tlp) for i, tlp in INDICATORS], "id string, type string, value string, tlp string")
    sinks = [("all", "webhook", "RED", True), ("some", "webhook", "GREEN", True), ("off", "webhook", "RED", False), ("odd", "webhook", "PINK", True)]
    return observations, runs, indicators, spark.createDataFrame(sinks, "sink_id string, kind string, max_tlp string, enabled boolean")


def receiver(folder, refusing=()):
    """Writes every accepted change to ``folder``; sinks in ``refusing`` accept nothing."""

    def open_sender():
        def send(sink, body, attempt):
            if sink in refusing or attempt == 1 and '"a"' in body:
                return 503
            with open(os.path.join(folder, "accepted"), "a") as f:
                f.writelines(json.dumps([sink, c["id"], c["change"], c["confidence"], c["tags"]]) + "\n" for c in json.loads(body))
            return 204

        return send

    return open_sender


def accepted(folder):
    path = os.path.join(folder, "accepted")
    return sorted(map(tuple, (json.loads(line)[:3] for line in open(path)))) if os.path.exists(path) else []


def test_sinks_follow_the_log_and_lose_nothing_they_refused(spark, workdir, tables):
    state = os.path.join(workdir, "state")
    days = [os.path.join(workdir, f"day{d}") for d in range(3)]
    for day in days:
        os.mkdir(day)
    first = sync_sinks(*tables, DAY, receiver(days[0]), state, batch_size=2)
    everything = [(sink, i, "add") for sink in ("all", "some") for i in "abcf"]
    assert sorted((r.sink_id, r.id, r.change) for r in first.collect()) == accepted(days[0]) == everything

    changes = sync_sinks(*tables, DAY + dt.timedelta(days=1), receiver(days[1], {"some"}), state, attempts=2)
    to_all = [("all", "a", "update"), ("all", "d", "add"), ("all", "f", "update")]
    to_some = [("some", "a", "update"), ("some", "b", "withdraw"), ("some", "d", "add"), ("some", "f", "update")]
    assert sorted((r.sink_id, r.id, r.change) for r in changes.collect()) == to_all + to_some
    assert accepted(days[1]) == to_all
    found = {(r.sink_id, r.id): (r.value, r.confidence, r.tags) for r in changes.collect()}
    assert found["some", "b"] == ("b.example", None, None)
    assert found["all", "a"] == ("a.example", 70, ["x"])
    assert found["all", "f"] == ("f.example", 9, ["y"])

    sync_sinks(*tables, DAY + dt.timedelta(days=2), receiver(days[2]), state)
    assert accepted(days[2]) == to_some


def test_only_open_batches_are_sent_again(spark, workdir):
    batches = spark.createDataFrame([("s", k, str(k)) for k in range(4)], "sink_id string, batch_seq long, body string")
    log, ledger = os.path.join(workdir, "log"), os.path.join(workdir, "ledger")

    def sender(statuses):
        def send(sink, body, attempt):
            with open(log, "a") as f:
                f.write(f"{body}:{attempt} ")
            return statuses.get(body, 200)

        return lambda: send

    outcome = deliver(batches, sender({"1": 302, "2": None}), ledger, attempts=2)
    assert {r.batch_seq: r.accepted for r in outcome.collect()} == {0: True, 1: False, 2: False, 3: True}
    assert sorted(open(log).read().split()) == ["0:1", "1:1", "1:2", "2:1", "2:2", "3:1"]
    assert deliver(batches, sender({}), ledger).where("accepted").count() == 4
    assert sorted(open(log).read().split())[2:] == ["1:2", "1:3", "2:1", "2:2", "2:3", "3:1"]
    assert deliver(batches.limit(0), sender({}), os.path.join(workdir, "none")).count() == 0
