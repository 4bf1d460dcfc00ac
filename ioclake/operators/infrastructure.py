"""Clusters of indicators that share infrastructure: the same hosts, or hosts with the same addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.ipaddr import bits_in, ip_bits
from ioclake.operators.components import connected_components
from ioclake.operators.network import DENIED_NETWORKS, url_host
from ioclake.tables import read, write_table


def with_place(rows: DataFrame, host: Column, only_address: Column) -> DataFrame:
    """Add ``place``: what ``host`` names, the same for every spelling of a name or an address.

    It is null for empty hosts, for addresses in denied networks, which say
    nothing about who runs a host, and for what is no address where
    ``only_address`` holds.
    """
    rows = rows.withColumn("_host", F.lower(host)).withColumn("_bits", ip_bits("_host"))
    bits = F.col("_bits")
    version = F.when(F.length(bits) == 32, 4).otherwise(6)
    # 64 bits at a time, the most that conv takes.
    address = F.concat(F.lit("@"), F.conv(F.left(bits, F.lit(64)), 2, 16), F.lit(":"), F.conv(F.substring(bits, 65, 64), 2, 16))
    address = F.when(~bits_in(bits, version, DENIED_NETWORKS), F.when(version == 4, F.concat(F.lit("@"), F.conv(bits, 2, 16))).otherwise(address))
    name = F.when(~only_address & (F.col("_host") != ""), F.col("_host"))
    return rows.withColumn("place", F.when(bits.isNotNull(), address).otherwise(name)).drop("_host", "_bits")


def cluster_infrastructure(indicators: DataFrame, resolutions: DataFrame) -> DataFrame:
    """The cluster of every url, domain and address indicator that shares infrastructure with another.

    A URL belongs to its host, a domain or an address to itself, and a host to
    every address it ever resolved to.  All that is linked so, over any number of
    steps, is one cluster, whether or not the hosts between are stored.
    Columns: ``indicator_id``, ``cluster_id`` (the least indicator id of the
    cluster) and ``size``.  Only the links between hosts and addresses are
    followed step by step; indicators join what their host belongs to at the end.
    """
    links = with_place(resolutions.select("host", "address").distinct(), F.col("host"), F.lit(False)).withColumnRenamed("place", "a")
    links = with_place(links, F.col("address"), F.lit(True)).select("a", F.col("place").alias("b"))
    groups = connected_components(links.where("a is not null and b is not null")).select(F.col("node").alias("place"), "component")

    known = indicators.where(F.col("type").isin("url", "domain", "ipv4", "ipv6"))
    host = F.when(F.col("type") == "url", url_host(F.col("value"))).otherwise(F.col("value"))
    placed = with_place(known.select("id", "type", host.alias("host")), F.col("host"), F.col("type").isin("ipv4", "ipv6"))
    placed = placed.where("place is not null").select("id", "place").distinct()
    placed = write_table(placed.join(groups, "place", "left").select("id", F.coalesce("component", "place").alias("cluster")), "placed-indicators")
    clusters = placed.groupBy("cluster").agg(F.min("id").alias("cluster_id"), F.count("*").alias("size")).where("size > 1")
    return placed.join(clusters, "cluster").select(F.col("id").alias("indicator_id"), "cluster_id", "size")


def run_cluster_infrastructure(spark: SparkSession, root: str) -> DataFrame:
    return cluster_infrastructure(read(spark, root, "indicators"), read(spark, root, "host_resolutions"))
