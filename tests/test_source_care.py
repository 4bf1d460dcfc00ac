"""Feed quality, store care and exports on small rows with results worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ioclake.operators.source_quality import exact_medians, feed_yield
from ioclake.operators.stix import stix_bundles, stix_export
from ioclake.operators.store_care import audit_store, retract_source
from ioclake.plans.editions import extra_fields, feed_changes
from ioclake.tables import read

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
OBSERVATION = "obs_id long, indicator_id string, source_id string, observed_at timestamp, confidence int, tlp string, raw string"


def stored(spark, small, *rows):
    """Indicators from dictionaries; columns not given take plain values."""
    schema = read(spark, small, "indicators").schema
    plain = dict(type="domain", confidence=50, severity="info", tlp="GREEN", tags=[], first_seen_by_us=T0, last_seen_by_us=T0, schema_version="1")
    return spark.createDataFrame([tuple((plain | r).get(c) for c in schema.names) for r in rows], schema)


def test_exact_medians(spark):
    values = {"a": [0, 0, 5, 11, 900], "b": [1, 2, 30, 400], "c": [7], "d": [3] * 6 + [4] * 6}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long").groupBy("k", "v").count()
    for width in (1, 10, 10_000):
        assert {r.k: r.median for r in exact_medians(rows, "k", "v", "count", width).collect()} == {"a": 5, "b": 16, "c": 7, "d": 3.5}


def test_feed_changes_between_editions(spark):
    listed = [("s", "r1", "a"), ("s", "r1", "b"), ("s", "r3", "b"), ("s", "r3", "c"), ("s", "r3", "c"), ("s", "r4", "a"), ("t", "r9", "a")]
    sightings = spark.createDataFrame(listed, "source_id string, run_id string, id string").withColumn("type", F.lit("domain")).withColumn("value", F.col("id"))
    fetched = [("s", f"r{k}", T0 + dt.timedelta(hours=k)) for k in (1, 2, 3, 4)] + [("t", "r9", T0)]
    payloads = spark.createDataFrame(fetched, "source_id string, run_id string, fetched_at timestamp")
    got = {(r.run_id, r.previous_run_id, r.indicator_id, r.change) for r in feed_changes(sightings, payloads).collect()}
    assert got == {("r3", "r1", "a", "delisted"), ("r3", "r1", "c", "added"), ("r4", "r3", "a", "added"),
                   ("r4", "r3", "b", "delisted"), ("r4", "r3", "c", "delisted")}


def test_feed_yield_outcomes(spark, small):
    rows = [(0, "known", None, None), (1, "x", None, None), (2, "x", None, None), (3, "y", None, "private_ip"), (4, None, "missing_value", None)]
    records = spark.createDataFrame(rows, "record_seq long, id string, reason string, drop_reason string").withColumn("source_id", F.lit("s")).withColumn("fetched_at", F.lit(T0))
    got = feed_yield(records, records.where("reason is null"), stored(spark, small, dict(id="known", value="known")), ["fetched_at", "source_id", "record_seq"])
    assert {r.outcome: (r.records, r.share) for r in got.collect()} == {
        "new": (1, 0.2), "repeat": (2, 0.4), "dropped": (1, 0.2), "missing_value": (1, 0.2)}


def test_extra_fields_as_text(spark):
    raw = json.dumps({"port": 80, "threat": "", "reporter": None, "Port": 1, "list": [1, "a"]})
    rows = spark.createDataFrame([(1, 0, raw), (1, 1, "{}")], "payload_id long, record_seq long, raw string")
    fields = {"port": "port", "again": "port", "threat": "threat", "reporter": "reporter", "list": "list"}
    assert [r.extra for r in extra_fields(rows, fields).orderBy("record_seq").collect()] == [{"port": "80", "again": "80", "threat": "", "list": '[1,"a"]'}, {}]
    assert [r.extra for r in extra_fields(rows).collect()] == [{}, {}]


def test_audit_names_each_problem(spark, small):
    ids = {"example.com": "51e57d30-52a5-5848-a133-00b9fd6ab775"}
    indicators = stored(spark, small, dict(id=ids["example.com"], value="example.com"), dict(id="w", value="other.com"), dict(id="n", value="a b"),
                        dict(id="r", type="mutex", value="m", last_seen_by_us=T0 - dt.timedelta(1)), dict(id="r2", type="mutex", value="m"))
    late = T0 + dt.timedelta(1)
    seen = spark.createDataFrame([(1, ids["example.com"], "s", late, 90, "GREEN", "{}"), (2, "gone", "s", T0, 1, "GREEN", "{}")], OBSERVATION)
    got = {(r.indicator_id, r.problem) for r in audit_store(indicators, seen).collect()}
    assert got == {(ids["example.com"], "stale_last_seen"), (ids["example.com"], "low_confidence"), ("w", "wrong_id"), ("n", "not_canonical"),
                   ("r", "wrong_id"), ("r", "repeated_value"), ("r", "seen_order"), ("r2", "wrong_id"), ("r2", "repeated_value"), ("gone", "not_stored")}


def test_retracted_source_leaves_only_what_others_reported(spark, small):
    indicators = stored(spark, small, *(dict(id=i, value=i, confidence=99) for i in ("only", "shared", "other", "unseen")))
    later = T0 + dt.timedelta(3)
    seen = spark.createDataFrame([(1, "only", "bad", T0, 9, "RED", "{}"), (2, "shared", "bad", T0, 99, "RED", "{}"),
                                  (3, "shared", "good", later, 20, "AMBER", '{"tags":["x"]}'), (4, "other", "good", later, 10, "RED", "{}")], OBSERVATION)
    store, log, removed = retract_source(indicators, seen, "bad")
    got = {r.id: (r.confidence, r.tlp, r.tags, r.first_seen_by_us == r.last_seen_by_us) for r in store.collect()}
    assert got == {"shared": (20, "AMBER", ["x"], True), "other": (99, "GREEN", [], True), "unseen": (99, "GREEN", [], True)}
    assert [r.id for r in removed.collect()] == ["only"] and {r.obs_id for r in log.collect()} == {3, 4}
    again, _, none = retract_source(store, log, "bad")
    assert again.exceptAll(store).count() == 0 and again.count() == 3 and none.count() == 0


def test_stix_objects(spark, small):
    uid = "51e57d30-52a5-5848-a133-00b9fd6ab775"
    exported = stix_export(stored(spark, small, dict(id=uid, type="file_name", value="it's\\x", tags=["c2"], valid_until=T0), dict(id="red", value="a.com", tlp="RED"),
                                  dict(id="odd", type="unknown", value="a")))
    row, = exported.collect()
    assert row.pattern == "[file:name = 'it\\'s\\\\x']" and row.valid_until is None
    content = json.loads(row.object)
    assert content["id"] == row.stix_id == f"indicator--{uid}" and content["pattern"] == row.pattern and content["labels"] == ["c2"]
    assert content["valid_from"] == "2026-02-01T00:00:00.000000Z" and "valid_until" not in content
    bundle, = stix_bundles(exported).collect()
    assert json.loads(bundle.value)["objects"] == [content]


def test_feed_changes_read_each_edition_once(spark):
    sightings = spark.createDataFrame([("s", "r1", "a", "domain", "a")], "source_id string, run_id string, id string, type string, value string")
    payloads = spark.createDataFrame([("s", "r1", T0)], "source_id string, run_id string, fetched_at timestamp")
    plan = feed_changes(sightings, payloads)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the ids and once to see which runs are editions.
    assert plan.count("LogicalRDD") == 3 and "Union" not in plan
