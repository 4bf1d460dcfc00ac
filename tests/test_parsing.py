"""Parsers, text extraction and normalization on small invented feeds."""

import json

from pyspark.sql import functions as F

from ioclake.operators.normalize import normalize_records
from ioclake.plans.ingest import parse_records
from ioclake.sources.extract import extract_text_indicators
from ioclake.sources.parsers import decoded_payloads, json_records, ndjson_records, parse_csv, text_feed_lines


def test_csv_comment_header_and_names(spark, make_feed):
    pay, src = make_feed("csv", ["# header\n1,foo\n2,bar\n"], has_header=False, field_names=["a", "b"], comment_prefix="#", delimiter=",")
    rows = parse_csv(decoded_payloads(pay, src)).orderBy("record_seq").collect()
    assert [(r.fields["a"], r.fields["b"]) for r in rows] == [("1", "foo"), ("2", "bar")]


def test_csv_quoted_multiline_ragged(spark, make_feed):
    body = 'id,url,tags\r\n1,"http://a.com/x","t1, t2"\r\n2,"http://b.com/\nnext",x\r\n3\r\n4,http://c.com/,y,extra\r\n\r\n'
    pay, src = make_feed("csv", [body], has_header=True, field_names=None, comment_prefix="#", delimiter=",")
    rows = parse_csv(decoded_payloads(pay, src)).orderBy("record_seq").collect()
    got = [dict(r.fields) for r in rows]
    assert got[0] == {"id": "1", "url": "http://a.com/x", "tags": "t1, t2"}
    assert got[1]["url"] == "http://b.com/\nnext"
    assert got[2] == {"id": "3"}
    assert got[3] == {"id": "4", "url": "http://c.com/", "tags": "y"}
    assert len(got) == 4


def test_json_root_path(spark, make_feed):
    pay, src = make_feed("json", ['{"data":{"items":[{"v":1},{"v":2},3]}}', '{"data":{"items":{"v":9}}}', "[{"], root_path="data.items")
    rows = json_records(decoded_payloads(pay, src), ["data.items"]).orderBy("payload_id", "record_seq").collect()
    assert [(r.payload_id, json.loads(r.record)["v"]) for r in rows] == [(1000, 1), (1000, 2), (1001, 9)]


def test_ndjson_skips_bad_lines(spark, make_feed):
    pay, src = make_feed("ndjson", ['{"a":1}\n\nnot json\n[1,2]\n{"a":2}\n'])
    rows = ndjson_records(decoded_payloads(pay, src)).orderBy("record_seq").collect()
    assert [json.loads(r.record)["a"] for r in rows] == [1, 2]


def test_text_lines_extract_ipv4(spark, make_feed):
    pay, src = make_feed("txt", ["# comment\n8.8.8.8\nbad-line\n1.1.1.1\n300.1.1.1\n"], extract_kinds=["ipv4"], comment_prefix="#")
    lines = text_feed_lines(decoded_payloads(pay, src))
    got = [r.value for r in extract_text_indicators(lines).orderBy("line_seq", "match_seq").collect()]
    assert got == ["8.8.8.8", "1.1.1.1"]


def test_text_cidr_host_bits_and_expansion(spark, make_feed):
    body = "10.1.2.3/24 and 192.0.2.9/31\n203.0.113.7/32\n"
    pay, src = make_feed("txt", [body], extract_kinds=["ipv4"], expand_cidrs=True, comment_prefix="#")
    got = [r.value for r in extract_text_indicators(text_feed_lines(decoded_payloads(pay, src))).collect()]
    assert len([v for v in got if v.startswith("10.1.2.")]) == 254
    assert "10.1.2.0" not in got and "10.1.2.255" not in got
    assert sorted(v for v in got if v.startswith("192.0.2.")) == ["192.0.2.8", "192.0.2.9"]
    assert "203.0.113.7" in got


def test_normalize_types_and_invalid(spark, make_feed):
    recs = [{"t": "ipv4", "v": "1.1.1.1"}, {"t": "DOMAIN", "v": "Example.COM."}, {"t": "ipv4", "v": "256.0.0.0"},
            {"t": "ipv4", "v": ""}, {"t": "bogus", "v": "x"}, {"t": "ipv4", "v": "8.8.8.8", "c": 101}]
    body = "\n".join(json.dumps(r) for r in recs)
    pay, src = make_feed("ndjson", [body], type_field="t", value_field="v", confidence_field="c", indicator_type=None)
    d = decoded_payloads(pay, src)
    out = normalize_records(parse_records(d, [None])).orderBy("record_seq").collect()
    assert [(r.type, r.value, r.reason) for r in out] == [
        ("ipv4", "1.1.1.1", None),
        ("domain", "example.com", None),
        ("ipv4", None, "invalid_value"),
        ("ipv4", None, "missing_value"),
        ("bogus", None, "unknown_type"),
        ("ipv4", "8.8.8.8", "confidence_out_of_range"),
    ]


def test_confidence_python_int_rules(spark, make_feed):
    vals = [85, 85.9, "85.9", "", "high", " 7 ", True, None]
    body = "\n".join(json.dumps({"v": "1.2.3.4", "c": c}) for c in vals)
    pay, src = make_feed("ndjson", [body], indicator_type="ipv4", type_field=None, value_field="v", confidence_field="c", confidence_default=60)
    out = normalize_records(parse_records(decoded_payloads(pay, src), [None])).orderBy("record_seq").collect()
    assert [r.confidence for r in out] == [85, 85, 60, 60, 60, 7, 1, 60]


def test_bad_utf8_csv_is_not_parsed(spark, make_feed):
    pay, src = make_feed("csv", [b"a,b\n\xff\xfe,1\n"], has_header=True, comment_prefix="#", delimiter=",")
    assert parse_csv(decoded_payloads(pay, src)).count() == 0


def test_csv_is_read_without_a_shuffle(spark, make_feed):
    pay, src = make_feed("csv", ['a,b\n1,"x\n\ny"\n2\n3,z,4\n', "a\n"], has_header=True, field_names=None, comment_prefix="#", delimiter=",")
    decoded = decoded_payloads(pay, src)
    records = parse_csv(decoded)
    assert [(r.record_seq, r.fields) for r in records.orderBy("record_seq").collect()] == [(0, {"a": "1", "b": "x\ny"}), (1, {"a": "2"}), (2, {"a": "3", "b": "z"})]
    shuffles = [d._jdf.queryExecution().optimizedPlan().toString().count("Repartition") + d._jdf.queryExecution().optimizedPlan().toString().count("Window") for d in (decoded, records)]
    assert shuffles[0] == shuffles[1]
