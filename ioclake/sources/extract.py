"""Indicator extraction from text-feed lines, one line to many matches.

Matches are produced per line as an array (kinds in the source's configured
order, matches left to right) and exploded once, so the output order is
line, kind, match without any sort.  CIDR arithmetic is done on longs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.canonical import IPV4_RE, canonical_ipv6
from ioclake.functions.ipaddr import ipv4_long
from ioclake.sources.parsers import decoded_payloads, text_feed_lines
from ioclake.tables import read

# Patterns of the text extractor.
IPV4_CANDIDATE_RE = r"(?U)\b[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?:/[0-9]{1,2})?\b"
IPV6_CANDIDATE_RE = r"(?U)\b[0-9a-fA-F:]{2,39}\b"
URL_RE = r"(?iU)\bhttps?://[^\s\"'<>]+"
DOMAIN_RE = r"(?iU)\b(?:[a-z0-9](?:[a-z0-9-]{0,61}[a-z0-9])?\.)+[a-z]{2,24}\b"
HASH_RE = r"(?U)\b[a-fA-F0-9]{32}\b|\b[a-fA-F0-9]{40}\b|\b[a-fA-F0-9]{64}\b"

MATCH_TYPE = "array<struct<type:string,value:string>>"


def dotted(n: Column) -> Column:
    return F.concat_ws(
        ".",
        *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )


def _cidr_parts(c: Column) -> tuple[Column, Column, Column, Column]:
    addr = F.regexp_extract(c, r"^([^/]*)", 1)
    plen_txt = F.regexp_extract(c, r"/([0-9]+)$", 1)
    is_cidr = plen_txt != ""
    plen = plen_txt.try_cast("int")
    return addr, is_cidr, plen, ipv4_long(addr)


def ipv4_values(line: Column, expand: Column) -> Column:
    """IPv4 matches of a line as text: addresses, CIDRs with host bits zeroed, or CIDR hosts."""

    def one(c: Column) -> Column:
        addr, is_cidr, plen, n = _cidr_parts(c)
        size = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(32) - plen))
        net = n - F.pmod(n, size)
        cidr_text = F.concat(dotted(net), F.lit("/"), plen.cast("string"))
        lo = F.when(plen >= 31, net).otherwise(net + 1)
        hi = F.when(plen == 32, net).when(plen == 31, net + 1).otherwise(net + size - 2)
        hosts = F.transform(F.sequence(lo, hi), lambda h: dotted(h))
        valid = addr.rlike(IPV4_RE) & (~is_cidr | (plen <= 32))
        return (
            F.when(~valid, F.array().cast("array<string>"))
            .when(~is_cidr, F.array(addr))
            .when(F.coalesce(expand, F.lit(False)) & (plen >= 24), hosts)
            .otherwise(F.array(cidr_text))
        )

    return F.flatten(F.transform(F.regexp_extract_all(line, F.lit(IPV4_CANDIDATE_RE), 0), one))


def _typed(values: Column, t: str | Column) -> Column:
    tt = F.lit(t) if isinstance(t, str) else t
    return F.transform(values, lambda v: F.struct(tt.alias("type"), v.alias("value")))


def line_matches(line: Column, kinds: Column, expand: Column) -> Column:
    """All matches of a line for the configured kinds, in kind order then match order."""
    ks = F.coalesce(kinds, F.array(F.lit("ipv4")))
    hashes = F.regexp_extract_all(line, F.lit(HASH_RE), 0)
    hash_typed = F.transform(
        hashes,
        lambda h: F.struct(
            F.when(F.length(h) == 32, F.lit("md5")).when(F.length(h) == 40, F.lit("sha1")).otherwise(F.lit("sha256")).alias("type"),
            h.alias("value"),
        ),
    )
    per_kind = F.transform(
        ks,
        lambda k: F.when(k == "ipv4", _typed(ipv4_values(line, expand), "ipv4"))
        .when(k == "url", _typed(F.regexp_extract_all(line, F.lit(URL_RE), 0), "url"))
        .when(k == "domain", _typed(F.regexp_extract_all(line, F.lit(DOMAIN_RE), 0), "domain"))
        .when(k == "hash", hash_typed)
        .otherwise(F.array().cast(MATCH_TYPE)),
    )
    return F.flatten(per_kind)


def extract_text_indicators(lines: DataFrame) -> DataFrame:
    """One row per match: payload_id, line_seq, match_seq, type, value, raw (the line)."""
    m = line_matches(F.col("line"), F.col("extract_kinds"), F.col("expand_cidrs"))
    out = lines.select(
        "payload_id", "run_id", "source_id", "fetched_at", "line_seq", "line",
        F.posexplode(m).alias("match_seq", "m"),
    )
    return out.select(
        "payload_id", "run_id", "source_id", "fetched_at", "line_seq",
        F.col("match_seq").cast("bigint").alias("match_seq"),
        F.col("m.type").alias("type"), F.col("m.value").alias("value"), F.col("line").alias("raw"),
    )


def extract_ipv4(lines: DataFrame) -> DataFrame:
    vals = ipv4_values(F.col("line"), F.col("expand_cidrs"))
    return lines.select("payload_id", "line_seq", F.posexplode(vals).alias("match_seq", "value")).withColumn(
        "match_seq", F.col("match_seq").cast("bigint")
    )


def expand_cidr_hosts(lines: DataFrame) -> DataFrame:
    """Hosts of every valid CIDR with prefix 24..32 found in text lines."""
    cands = F.filter(
        F.regexp_extract_all(F.col("line"), F.lit(IPV4_CANDIDATE_RE), 0),
        lambda c: F.regexp_extract(c, r"^([^/]*)", 1).rlike(IPV4_RE)
        & (F.coalesce(F.regexp_extract(c, r"/([0-9]+)$", 1).try_cast("int"), F.lit(0)) <= 32),
    )
    m = lines.select("payload_id", "line_seq", F.posexplode(cands).alias("match_seq", "c"))
    addr, is_cidr, plen, n = _cidr_parts(F.col("c"))
    m = m.where(is_cidr & (plen >= 24)).select(
        "payload_id", "line_seq", F.col("match_seq").cast("bigint").alias("match_seq"),
        plen.alias("plen"), n.alias("n"),
    )
    size = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(32) - F.col("plen")))
    net = F.col("n") - F.pmod(F.col("n"), size)
    lo = F.when(F.col("plen") >= 31, net).otherwise(net + 1)
    hi = F.when(F.col("plen") == 32, net).when(F.col("plen") == 31, net + 1).otherwise(net + size - 2)
    m = m.withColumn("cidr", F.concat(dotted(net), F.lit("/"), F.col("plen").cast("string")))
    return m.select(
        "payload_id", "line_seq", "match_seq", "cidr",
        F.posexplode(F.sequence(lo, hi)).alias("host_seq", "h"),
    ).select("payload_id", "line_seq", "match_seq", "cidr", F.col("host_seq").cast("bigint"), dotted(F.col("h")).alias("host"))


def extract_ipv6(lines: DataFrame) -> DataFrame:
    cands = F.filter(F.regexp_extract_all(F.col("line"), F.lit(IPV6_CANDIDATE_RE), 0), lambda c: c.contains(":"))
    m = lines.select("payload_id", "line_seq", F.posexplode(cands).alias("pos", "c"))
    m = m.withColumn("value", canonical_ipv6(F.col("c"))).where(F.col("value").isNotNull())
    from pyspark.sql import Window

    w = Window.partitionBy("payload_id", "line_seq").orderBy("pos")
    return m.select(
        "payload_id", "line_seq", (F.row_number().over(w) - 1).cast("bigint").alias("match_seq"), "value"
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    sources = read(spark, root, "feed_sources")
    return text_feed_lines(decoded_payloads(read(spark, root, "feed_payloads"), sources))


def run_extract_text_indicators(spark: SparkSession, root: str) -> DataFrame:
    return extract_text_indicators(_lines(spark, root)).select(
        "payload_id", "line_seq", "match_seq", "type", "value", "raw"
    )


def run_extract_ipv4(spark: SparkSession, root: str) -> DataFrame:
    return extract_ipv4(_lines(spark, root))


def run_expand_cidr_hosts(spark: SparkSession, root: str) -> DataFrame:
    return expand_cidr_hosts(_lines(spark, root))


def run_extract_ipv6(spark: SparkSession, root: str) -> DataFrame:
    return extract_ipv6(_lines(spark, root))
