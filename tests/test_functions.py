import ipaddress
import uuid

from pyspark.sql import functions as F

from ioclake.functions import (
    canonical_domain,
    canonical_email,
    canonical_hash,
    canonical_ipv4,
    canonical_ipv6,
    canonical_url,
    canonicalize,
    indicator_id,
    refang,
)
from ioclake.functions.ids import INDICATOR_NAMESPACE


def one(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.out for r in df.select(col_fn(F.col("v")).alias("out")).collect()]


def test_ipv4(spark):
    assert one(spark, canonical_ipv4, [" 8.8.8.8 ", "256.1.1.1", "01.2.3.4", "1[.]2.3.4", "0.0.0.0", None]) == [
        "8.8.8.8", None, None, None, "0.0.0.0", None]


def test_ipv6_matches_stdlib(spark):
    vals = ["2001:DB8::1", "::ffff:1.2.3.4", "fe80::1%eth0", "1:0:0:1:0:0:0:1", "::", "1::2::3", "[::1]", "::1/128", "1.2.3.4"]
    expected = []
    for v in vals:
        try:
            expected.append(str(ipaddress.IPv6Address(v)))
        except ValueError:
            expected.append(None)
    assert one(spark, canonical_ipv6, vals) == expected
    assert expected[0] == "2001:db8::1"


def test_domain(spark):
    got = one(spark, canonical_domain, ["Example.COM.", "a_b.com", "*.x.com", "", "localhost", "faß.de", "bücher.de", "ex[.]com", "a..b"])
    assert got == ["example.com", None, None, None, "localhost", "fass.de", "xn--bcher-kva.de", "ex.com", None]


def test_url(spark):
    vals = ["HTTP://Example.com:80/Foo?a=1#frag", "/relative", "hxxp://evil[.]com/foo", "https://A.com:443", "http://a.com/x;", "http://a.com/x?", "http:///x", "ftp://U:P@Host/A"]
    assert one(spark, canonical_url, vals) == [
        "http://example.com/Foo?a=1", None, "http://evil.com/foo", "https://a.com/", "http://a.com/x", "http://a.com/x", None, "ftp://u:p@host/A"]


def test_hash_email(spark):
    df = spark.createDataFrame([("sha256", "A" * 64), ("md5", "a" * 64), ("sha256", "deadbeef"), ("sha1", " " + "B" * 40)], "t string, v string")
    got = [r.o for r in df.select(canonical_hash("t", "v").alias("o")).collect()]
    assert got == ["a" * 64, None, None, "b" * 40]
    assert one(spark, canonical_email, ["John@Example.COM", "a[at]b.com", "x@y@Z.org", "@b.com"]) == [
        "john@example.com", None, "x@y@z.org", "@b.com"]


def test_refang(spark):
    assert one(spark, refang, ["hxxp://evil[.]com/foo", "HXXPS://a(.)b", "[AT]{dot}", None]) == [
        "http://evil.com/foo", "https://a.b", "[AT]{dot}", None]


def test_ids_match_uuid5(spark):
    ns = uuid.UUID(INDICATOR_NAMESPACE)
    rows = [("ipv4", "8.8.8.8"), ("domain", "Example.COM"), ("domain", "example.com"), ("file_name", "Bücher.EXE"), ("url", "HTTP://Example.com:80/Foo?a=1#frag")]
    df = spark.createDataFrame(rows, "t string, v string")
    value, reason = canonicalize(F.col("t"), F.col("v"))
    out = df.select("t", value.alias("c"), reason.alias("r")).select("t", "c", indicator_id("t", "c").alias("id")).collect()
    for r in out:
        assert r.id == str(uuid.uuid5(ns, f"{r.t}:{r.c}"))
    assert out[0].id == "b27fe043-c2ff-5784-b6d8-b093bcf2dd95"
    assert out[1].id == out[2].id == "51e57d30-52a5-5848-a133-00b9fd6ab775"
    assert out[3].c == "bücher.exe" and out[3].id == "779ba8e3-6a8f-5728-b4ab-c0d2807e29a6"
    assert out[4].id == "470bc72e-a007-5297-9c4f-6f49b6f9bde8"


def test_canonicalize_reasons(spark):
    df = spark.createDataFrame([("ipv4", "  "), ("foo", "x"), ("ipv4", "256.0.0.0"), ("mutex", "ABC")], "t string, v string")
    value, reason = canonicalize(F.col("t"), F.col("v"))
    got = [(r.o, r.r) for r in df.select(value.alias("o"), reason.alias("r")).collect()]
    assert got == [(None, "empty"), (None, "unknown_type"), (None, "invalid"), ("abc", None)]
