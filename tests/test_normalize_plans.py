"""How often normalization does its costly steps for each record."""

import pytest
from pyspark.sql import functions as F

from ioclake.functions.text import ENRICH_REFANG_RULES, refang_enrich
from ioclake.operators.network import is_private_ip
from ioclake.operators.normalize import mapped_fields, normalize_records
from ioclake.plans import editions
from ioclake.plans.digest import url_sightings
from ioclake.plans.ingest import parse_records
from ioclake.sources.parsers import decoded_payloads
from ioclake.tables import stage_cut


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def records(make_feed):
    payloads, source = make_feed("txt", ["8.8.8.8"])
    return stage_cut(parse_records(decoded_payloads(payloads, source), []))


def test_filtered_records_are_converted_once(records):
    plan = plan_of(normalize_records(records).where("reason is null"))
    assert plan.count("canonical_text_udf(") == 1 and plan.count("from_json(") == 1


def test_each_field_is_looked_up_once(records):
    few = records.select("raw", "parser", "type_field", "value_field", "indicator_type", "confidence_field", "tags_field")
    assert plan_of(mapped_fields(few)).count("element_at(") == 4


def test_each_id_takes_one_digest(records):
    assert plan_of(normalize_records(records).select("id")).count("sha1(") == 1


def test_plain_values_are_searched_once_for_defanging(spark):
    values = ["a[.]b", "a(.)b", "a{DOT}b", "a[AT]b", "http[://]b", "HXXPS://b", "hxxp://b", "h[ttp]s://b", "h[TTP]://b", "a.b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    one_by_one = F.col("v")
    for pattern, plain in ENRICH_REFANG_RULES:
        one_by_one = F.regexp_replace(one_by_one, pattern, plain)
    out = df.select("v", refang_enrich("v").alias("out"), one_by_one.alias("expected"))
    assert all(r.out == r.expected for r in out.collect())
    assert "RLIKE" in plan_of(out)


def test_private_addresses_are_told_from_their_text(spark):
    inside = ["10.0.0.0", "10.255.255.255", "127.0.0.1", "169.254.9.9", "172.16.0.0", "172.31.255.255", "192.168.0.1"]
    outside = ["9.255.255.255", "11.0.0.0", "100.10.0.1", "169.25.4.1", "172.15.0.1", "172.32.0.1", "192.169.0.1", "10.0.0.256", "10.0.0"]
    df = spark.createDataFrame([("ipv4", v, True) for v in inside] + [("ipv4", v, False) for v in outside] + [("ipv6", "fe80::1", True), ("ipv6", "2001:db8::1", False), ("url", "10.0.0.1", False), ("ipv4", None, False)], "type string, value string, private boolean")
    private = df.select("*", is_private_ip(F.col("type"), F.col("value")).alias("found"))
    assert private.where("private != found").count() == 0
    assert "bin(" not in plan_of(private)


def test_the_yield_of_feeds_does_not_store_their_records_again(spark, records, monkeypatch):
    tables = {"allowlist_entries": "list_kind string, value string", "ip_networks": "network string, country_code string, asn long", "indicators": "id string"}
    stored = []
    monkeypatch.setattr(editions, "all_records", lambda *_: records)
    monkeypatch.setattr(editions, "read", lambda _, root, name: spark.createDataFrame([], tables[name]))
    monkeypatch.setattr(editions, "stage_cut", lambda df: stored.append(df.columns) or df)
    assert [(r.outcome, r.records, r.share) for r in editions.run_feed_yield(spark, "").collect()] == [("new", 1, 1.0)]
    assert len(stored) == 2 and not any("raw" in columns for columns in stored)


def test_the_url_digest_does_not_store_records_again(make_feed):
    payloads, source = make_feed("csv", ["url\nhttps://a.test/1\n"], delimiter=",", has_header=True, comment_prefix="#", indicator_type="url", type_field=None, value_field="url", confidence_field=None)
    sightings = url_sightings(payloads, source)
    assert [r.value for r in sightings.collect()] == ["https://a.test/1"] and "raw" not in sightings.columns
