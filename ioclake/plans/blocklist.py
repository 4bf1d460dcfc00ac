"""Blocklists for firewalls and resolvers: for each sink the fewest entries that block all it may know of.

Neighbouring addresses become networks, a domain stands for everything below it,
and a URL is listed only where neither its host's domain nor its address is.
Sinks with the same sharing limit get the same list, so each list is worked out
once for each limit.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.canonical import canonical_ipv6, with_canonical
from ioclake.functions.ipaddr import ip_bits
from ioclake.operators.analytics import expired_indicators
from ioclake.operators.network import allow_domains, allow_ips, allow_urls, drop_private_ips, url_host
from ioclake.operators.publish import indicator_export
from ioclake.tables import read, scratch_dir, write_table

ENTRY_SCHEMA = "kind string, entry string, indicators long, sink_id string"


def blockable(indicators: DataFrame, allowlist: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Live addresses, domains and URLs in canonical form that are neither private nor allowlisted: id, type and value."""
    known = indicators.where(F.col("type").isin("ipv4", "ipv6", "domain", "url"))
    known = known.join(expired_indicators(known, as_of).select("id"), "id", "left_anti").select("id", "type", "value")
    clean = with_canonical(known, "type", "value", "_canonical", "_reason").where("_canonical = value").select("id", "type", "value")
    return allow_urls(allow_domains(allow_ips(drop_private_ips(clean), allowlist), allowlist), allowlist)


def fewest_networks(addresses: DataFrame) -> DataFrame:
    """``list``, ``bits`` (the common first bits of a network), ``width`` (32 or 128) and ``n``, from rows for single addresses.

    Two halves of a network are joined round by round; only what was joined in
    one round can be joined in the next, so the work shrinks by half at least.
    """
    done, open_ = [], addresses
    while True:
        halves = open_.groupBy("list", "width", F.expr("left(bits, length(bits) - 1)").alias("shorter"))
        joined = write_table(halves.agg(F.collect_list(F.struct("bits", "n")).alias("halves")), "networks")
        done.append(joined.where("size(halves) = 1").select("list", F.col("halves")[0]["bits"].alias("bits"), "width", F.col("halves")[0]["n"].alias("n")))
        open_ = joined.where("size(halves) = 2").select("list", F.col("shorter").alias("bits"), "width", (F.col("halves")[0]["n"] + F.col("halves")[1]["n"]).alias("n"))
        if open_.isEmpty():
            return reduce(DataFrame.union, done)


def network_text(bits: Column, width: Column) -> Column:
    full = F.rpad(bits, width, F.lit("0"))

    def parts(size: int, count: int, base: int, separator: str) -> Column:
        return F.concat_ws(separator, *(F.conv(F.substring(full, 1 + size * k, size), 2, base) for k in range(count)))

    address = F.when(width == 32, parts(8, 4, 10, ".")).otherwise(canonical_ipv6(F.when(width == 128, parts(16, 8, 16, ":"))))
    return F.concat(address, F.lit("/"), F.length(bits))


def build_blocklist(indicators: DataFrame, observations: DataFrame, sinks: DataFrame, allowlist: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The entries of every enabled sink's blocklist: ``sink_id``, ``kind``, ``entry`` and the ``indicators`` it covers.

    ``kind`` is network (the fewest that hold exactly the listed addresses),
    domain (without those below another entry) or url (on hosts that no other
    entry covers).  Every indicator is covered by exactly one entry.
    """
    limits = sinks.where("enabled").groupBy("max_tlp").agg(F.min("sink_id").alias("list"), F.collect_list("sink_id").alias("members"))
    shared = indicator_export(indicators, observations, limits.select(F.col("list").alias("sink_id"), F.lit("").alias("kind"), "max_tlp", F.lit(True).alias("enabled")))
    listed = blockable(indicators, allowlist, as_of).join(shared.select(F.col("sink_id").alias("list"), "id"), "id")
    host = F.when(F.col("type") == "url", F.lower(url_host(F.col("value")))).otherwise(F.col("value"))
    listed = write_table(listed.distinct().withColumn("host", host).withColumn("bits", ip_bits("host")), "listed-indicators")
    is_url = F.col("type") == "url"

    # Addresses, with the URLs on them.
    on_address = listed.where("bits is not null").groupBy("list", "bits").agg(F.count("*").alias("n"), F.bool_or(~is_url).alias("is_entry"))
    addresses = on_address.where("is_entry").select("list", "bits", F.length("bits").alias("width"), "n")
    networks = fewest_networks(addresses).select("list", F.lit("network").alias("kind"), network_text(F.col("bits"), F.col("width")).alias("entry"), "n")

    # Of a name's listed domains, itself included, the shortest is the entry that covers it.
    named = listed.where("bits is null")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    names = named.select("list", "host").distinct().select("list", "host", F.explode(above).alias("domain"))
    domains = named.where(~is_url).select("list", F.col("host").alias("domain")).distinct()
    covering = names.join(domains, ["list", "domain"]).groupBy("list", "host").agg(F.min_by("domain", F.length("domain")).alias("entry"))
    covered = named.join(covering, ["list", "host"]).groupBy("list", "entry").agg(F.count("*").alias("n"))

    urls = listed.where(is_url).join(covering, ["list", "host"], "left_anti").join(addresses, ["list", "bits"], "left_anti")
    urls = urls.groupBy("list", "value").agg(F.count("*").alias("n"))
    entries = networks.union(covered.select("list", F.lit("domain"), "entry", "n")).union(urls.select("list", F.lit("url"), "value", "n"))
    members = limits.select("list", F.explode("members").alias("sink_id"))
    return entries.join(members, "list").select("sink_id", "kind", "entry", F.col("n").alias("indicators"))


def run_build_blocklist(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Write one folder for each sink's blocklist, as of the latest sighting, and return all entries."""
    indicators = read(spark, root, "indicators")
    as_of = as_of or indicators.agg(F.max("last_seen_by_us")).first()[0]
    entries = build_blocklist(indicators, read(spark, root, "observations"), read(spark, root, "sinks"), read(spark, root, "allowlist_entries"), as_of)
    out = os.path.join(scratch_dir(spark, "blocklists"), "entries")
    entries.write.partitionBy("sink_id").parquet(out)
    return spark.read.schema(ENTRY_SCHEMA).parquet(out).select("sink_id", "kind", "entry", "indicators")
