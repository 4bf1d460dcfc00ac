"""Operators checked against brute-force Python, fixture cases, merge laws and plan shape."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from ioclake.functions.canonical import canonicalize, with_canonical
from ioclake.operators.analytics import corroboration, effective_tlp
from ioclake.operators.network import allow_domains, allow_ips, drop_private_ips, screen_urls, tag_country
from ioclake.tables import read

TLP_ORDER = ["CLEAR", "GREEN", "AMBER", "AMBER+STRICT", "RED"]


def test_staged_canonical_equals_column_form(spark):
    rows = [("url", "HTTP://Example.com:80/Foo?a=1#frag"), ("url", "hxxps://x[.]org:443"), ("url", "http://bücher.de/a"),
            ("domain", "Example.COM."), ("domain", "bücher.de"), ("domain", "a_b.com"), ("email", "John@Ex[.]com"),
            ("email", "ö@bücher.de"), ("ipv4", " 8.8.8.8 "), ("ipv4", "01.1.1.1"), ("ipv6", "2001:DB8::1"), ("ipv6", "x"),
            ("md5", "A" * 32), ("sha1", "z" * 40), ("file_name", "Bücher.EXE"), ("mutex", "ABC"), ("bogus", "v"),
            ("url", None), (None, "x"), ("domain", "   ")]
    df = spark.createDataFrame(rows, "t string, v string").withColumn("k", F.monotonically_increasing_id())
    value, reason = canonicalize(F.col("t"), F.col("v"))
    col_form = {r.k: (r.o, r.r) for r in df.select("k", value.alias("o"), reason.alias("r")).collect()}
    staged = {r.k: (r.o, r.r) for r in with_canonical(df, "t", "v", "o", "r").collect()}
    assert staged == col_form


def test_canonical_values_take_one_pass(spark):
    """One projection makes all forms, so a plan that uses them stays small enough to compile."""
    df = spark.createDataFrame([("url", "http://a.example")], "t string, v string")
    plan = with_canonical(df, "t", "v", "o", "r")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and len(plan) < 5000


def test_corroboration_matches_pandas(spark, small):
    obs = read(spark, small, "observations")
    got = corroboration(obs).toPandas().set_index("indicator_id").sort_index()
    p = obs.select("indicator_id", "source_id", "feed_run_id", "observed_at", "confidence").toPandas()
    g = p.groupby("indicator_id")
    assert (got["sightings"] == g.size().sort_index()).all()
    assert (got["sources"] == g["source_id"].nunique().sort_index()).all()
    assert (got["distinct_runs"] == g["feed_run_id"].nunique().sort_index()).all()
    assert (got["max_confidence"] == g["confidence"].max().sort_index()).all()
    want_ids = g["source_id"].apply(lambda s: sorted(set(s))).sort_index()
    assert [list(x) for x in got["source_ids"]] == list(want_ids)


def test_effective_tlp_is_strictest(spark, small):
    obs = read(spark, small, "observations")
    got = {r.indicator_id: r.effective_tlp for r in effective_tlp(obs).collect()}
    p = obs.select("indicator_id", "tlp").toPandas()
    p = p[p["tlp"].isin(TLP_ORDER)]
    want = p.groupby("indicator_id")["tlp"].agg(lambda s: max(s, key=TLP_ORDER.index)).to_dict()
    assert got == want


def test_screen_urls_egress_rules(spark):
    urls = spark.createDataFrame([("https://meta.test/x",), ("https://loop.test/",), ("http://ok.test/",), ("https://ok.test/",),
                                  ("ftp://ok.test/",), ("https://nowhere.test/",)], "url string")
    res = spark.createDataFrame([("meta.test", "169.254.169.254"), ("loop.test", "127.0.0.1"), ("ok.test", "8.8.8.8"),
                                 ("nowhere.test", None)], "host string, address string")
    got = {r.url: r.allowed for r in screen_urls(urls, res.withColumn("resolved_at", F.current_timestamp())).collect()}
    assert got == {"https://meta.test/x": False, "https://loop.test/": False, "http://ok.test/": False,
                   "https://ok.test/": True, "ftp://ok.test/": False, "https://nowhere.test/": False}


def _indicators(spark, small, rows):
    schema = read(spark, small, "indicators").schema
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    full = []
    for i, (typ, val) in enumerate(rows):
        rec = {f.name: None for f in schema.fields}
        rec.update(id=f"id{i}", type=typ, value=val, confidence=50, severity="info", tlp="GREEN", tags=[],
                   first_seen_by_us=t, last_seen_by_us=t, schema_version="1")
        full.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_private_ips_dropped(spark, small):
    ind = _indicators(spark, small, [("ipv4", "192.168.0.1"), ("ipv4", "8.8.8.8"), ("ipv6", "fe80::1"), ("ipv6", "2001:4860::8888"),
                                     ("ipv4", "172.31.255.255"), ("ipv4", "172.32.0.1"), ("domain", "10.0.0.1.example")])
    assert sorted(r.value for r in drop_private_ips(ind).collect()) == ["10.0.0.1.example", "172.32.0.1", "2001:4860::8888", "8.8.8.8"]


def test_allowlists_exact_and_suffix(spark, small):
    ind = _indicators(spark, small, [("domain", "example.com"), ("domain", "sub.example.com"), ("domain", "notexample.com"),
                                     ("ipv4", "1.2.3.4"), ("ipv4", "1.2.3.5")])
    allow = spark.createDataFrame([(1, "domain", "Example.COM", None), (2, "ip", "1.2.3.4", None)],
                                  "entry_id bigint, list_kind string, value string, note string")
    kept = sorted(r.value for r in allow_ips(allow_domains(ind, allow), allow).collect())
    assert kept == ["1.2.3.5", "notexample.com"]


def test_tag_country_longest_prefix_and_plan(spark, small):
    ind = _indicators(spark, small, [("ipv4", "10.1.2.3"), ("ipv4", "10.9.9.9"), ("ipv4", "11.0.0.1"), ("ipv6", "2001:db8::5")])
    nets = spark.createDataFrame([("10.0.0.0/8", "AA", 1, "x"), ("10.1.0.0/16", "BB", 2, "y"), ("10.1.2.0/24", "CC", 3, "z"),
                                  ("2001:db8::/32", "DD", 4, "w")], "network string, country_code string, asn bigint, as_org string")
    out = tag_country(ind, nets)
    got = {r.value: list(r.tags) for r in out.collect()}
    assert got == {"10.1.2.3": ["country:CC"], "10.9.9.9": ["country:AA"], "11.0.0.1": [], "2001:db8::5": ["country:DD"]}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
