"""Ingest, replay, backfill, recovery and hooks on small feeds.  Feeds, addresses and messages are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ioclake.plans import hooks, ingest
from ioclake.tables import read

SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def lookups(spark, small):
    return read(spark, small, "indicators").limit(5), read(spark, small, "allowlist_entries").limit(0), read(spark, small, "ip_networks").limit(0)


@pytest.fixture(scope="module")
def feed(spark, make_feed):
    """Runs 0 to 5: fine, invalid JSON, refused, unavailable, timed out, and fine without records."""
    bodies = ['[{"value":"8.8.8.8"},{"value":"9.9.9.9"},{"value":"none"}]', "{broken", None, None, None, "[]"]
    payloads, source = make_feed(
        "json", bodies, indicator_type="ipv4", root_path=None, type_field=None, value_field="value", confidence_field=None, tags_field=None, enrichers=["allowlist"]
    )
    status = {1002: 403, 1003: 503, 1004: None}
    for payload, code in status.items():
        payloads = payloads.withColumn("http_status", F.when(F.col("payload_id") == payload, F.lit(code)).otherwise(F.col("http_status")))
    return payloads, source


def sightings(df):
    return sorted((r.payload_id, r.record_seq, r.value) for r in df.collect())


def test_runs_end_in_the_state_of_their_errors(spark, feed, lookups, workdir):
    payloads, source = feed
    result = ingest.ingest(payloads, source, *lookups)
    snapshot = ingest.write_ingest_outputs(spark, result, workdir)
    runs = {r.run_id: r for r in ingest.write_runs(payloads, result, workdir).collect()}
    assert {k: (r.state, r.error) for k, r in runs.items()} == {
        "run0": ("SUCCESS", None), "run1": ("FAILED", "invalid JSON document"), "run2": ("FAILED", "HTTP 403 from upstream"),
        "run3": ("PARTIAL", "HTTP 503"), "run4": ("PARTIAL", "no answer"), "run5": ("SUCCESS", None),
    }
    assert (runs["run0"].records_in, runs["run0"].rejected, runs["run0"].records_out) == (3, 1, 2)
    assert {r.value for r in snapshot.collect()} >= {"8.8.8.8", "9.9.9.9"}
    assert snapshot.count() == lookups[0].count() + 2


def test_every_start_stage_replays_the_same_sightings(spark, feed, lookups, workdir):
    payloads, source = feed
    stages = os.path.join(workdir, "stages")
    ingest.ingest(payloads, source, *lookups, stages=stages)
    runs = payloads.select("run_id", "source_id", F.lit("FAILED").alias("state"))
    new_ids = set()
    for stage in ingest.STAGES:
        out, report, errors = ingest.replay_runs(payloads, runs, source, *lookups[1:], run_ids=["run0", "run1", "run3"], from_stage=stage, stages=stages)
        assert sightings(out) == [(1000, 0, "8.8.8.8"), (1000, 1, "9.9.9.9")]
        stored = {r.original_run_id: r.has_payload for r in report.collect()}
        assert stored == {"run0": True, "run1": stage == "parse", "run3": False}
        new_ids |= {r.new_run_id for r in out.collect()}
        assert errors.count() == (stage == "parse")
    assert len(new_ids) == len(ingest.STAGES)
    with pytest.raises(ValueError):
        ingest.replay_runs(payloads, runs, source, *lookups[1:], from_stage="enrich")


def test_backfill_keeps_its_observations(spark, feed, lookups, workdir):
    payloads, source = feed
    result, cleared, own = ingest.backfill_source(payloads, source.withColumn("enabled", F.lit(False)), *lookups, "test_src", SINCE)
    ingest.write_ingest_outputs(spark, result, workdir)
    (run,) = ingest.write_runs(own, result, workdir).collect()
    assert (run.state, run.records_out, run.dead_letters) == ("FAILED", 2, 2)
    observations = spark.read.parquet(os.path.join(workdir, "observations"))
    assert {r.feed_run_id for r in observations.collect()} == {run.run_id} and observations.count() == 2
    assert cleared.first().watermark is None
    with pytest.raises(ValueError):
        ingest.backfill_source(payloads, source, *lookups, "unknown", SINCE)


@pytest.fixture(scope="module")
def text_feed(make_feed):
    return make_feed("txt", ["8.8.8.8 8.8.8.8 seen\n# no\n\n nothing \nevil.example 10.0.0.1", "bad", b"\xff 9.9.9.9"])


def test_hooks_of_python_functions(spark, text_feed, lookups, workdir):
    payloads, source = text_feed

    def parse(body):
        if body == b"bad":
            raise ValueError("no feed")
        yield from body.decode(errors="replace").split("\n")

    def normalize(record):
        for word in record.split():
            if word[0].isdigit():
                yield {"type": "ipv4", "value": word, "confidence": 90, "tags": ["own"]}
            elif "." in word:
                yield {"type": "domain", "value": word.upper()}

    def no_google(indicator):
        return None if indicator["value"] == "8.8.8.8" else indicator

    def tag(indicator):
        assert indicator["value"] != "8.8.8.8"
        return indicator | {"tags": [*indicator["tags"], "seen"]}

    steps = {"google": hooks.python_enricher(no_google), "tag": hooks.python_enricher(tag)}
    result = hooks.ingest_with_hooks(payloads, source, lookups[0], hooks.python_parser(parse), hooks.python_normalizer(normalize), steps)
    rows = {(r.payload_id, r.record_seq, r.value): (r.drop_reason, r.tags) for r in result.enriched.collect()}
    assert rows == {
        (1000, 0, "8.8.8.8"): ("google", ["own"]), (1000, 4, "evil.example"): (None, ["seen"]),
        (1000, 4, "10.0.0.1"): (None, ["own", "seen"]), (1002, 0, "9.9.9.9"): (None, ["own", "seen"]),
    }
    ingest.write_ingest_outputs(spark, result, workdir)
    (letter,) = spark.read.parquet(os.path.join(workdir, "dead_letters")).collect()
    assert (letter.payload_id, letter.reason, letter.error_msg) == (1001, "parse", "no feed") and "ValueError" in letter.traceback
    runs = {r.run_id: r for r in ingest.write_runs(payloads, result, workdir).collect()}
    assert {k: r.state for k, r in runs.items()} == {"run0": "SUCCESS", "run1": "FAILED", "run2": "SUCCESS"}
    assert runs["run0"].drops_by_reason == {"google": 1}


def test_hooks_of_spark_functions(spark, text_feed, lookups):
    payloads, source = text_feed
    enrichers = {"private_ip": hooks.drop_private, "tag": hooks.add_tag("new")}
    result = hooks.ingest_with_hooks(payloads, source, lookups[0], hooks.text_lines, hooks.indicators_in_line, enrichers)
    rows = {(r.payload_id, r.record_seq, r.type, r.value, r.drop_reason, *r.tags) for r in result.enriched.collect()}
    assert rows == {
        (1000, 0, "ipv4", "8.8.8.8", None, "new"), (1000, 2, "domain", "evil.example", None, "new"),
        (1000, 2, "ipv4", "10.0.0.1", "private_ip"), (1002, 0, "ipv4", "9.9.9.9", None, "new"),
    }
    assert result.dead_letters.count() == 0


def test_observations_make_no_folder_for_each_run(spark, make_feed, lookups, workdir):
    payloads, source = make_feed("txt", ["8.8.8.8", "9.9.9.9"], extract_kinds=["ipv4"])
    ingest.write_ingest_outputs(spark, ingest.ingest(payloads, source, *lookups), workdir)
    observations = spark.read.parquet(os.path.join(workdir, "observations"))
    assert {r.feed_run_id for r in observations.collect()} == {"run0", "run1"}
    assert {os.path.basename(os.path.dirname(f)) for f in observations.inputFiles()} == {"observations"}
