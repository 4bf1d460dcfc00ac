"""The canonical-form functions applied to the values the feeds actually carry.

Each job takes every raw value that parsing produces from the stored
payloads (the value field of each record, before canonicalization) together
with the values already held by the store and lookup tables, and applies one
Column function to all of them.  The work is a narrow projection: no shuffle
beyond the one that lays payloads out by id for parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.canonical import (
    canonical_domain,
    canonical_email,
    canonical_hash,
    canonical_ipv4,
    canonical_ipv6,
    canonical_url,
    with_canonical,
)
from ioclake.functions.ids import with_indicator_id
from ioclake.functions.text import refang
from ioclake.tables import read

HASH_TYPES = ("md5", "sha1", "sha256")


def feed_values(spark: SparkSession, root: str) -> DataFrame:
    """(type, v): the raw value of every parsed record of every stored payload."""
    from ioclake.operators.normalize import raw_type_values
    from ioclake.plans.ingest import all_records

    return raw_type_values(all_records(spark, root))


def store_values(spark: SparkSession, root: str) -> DataFrame:
    """(type, v): every stored indicator value."""
    return read(spark, root, "indicators").select("type", F.col("value").alias("v"))


def _typed(df: DataFrame, *types: str) -> DataFrame:
    return df.where(F.col("type").isin(*types))


def refang_values(values: DataFrame) -> DataFrame:
    return values.select("v", refang(F.col("v")).alias("out"))


def run_refang_values(spark: SparkSession, root: str) -> DataFrame:
    vals = feed_values(spark, root).unionByName(store_values(spark, root))
    return refang_values(vals.select("v"))


def run_canonical_ipv4(spark: SparkSession, root: str) -> DataFrame:
    vals = _typed(feed_values(spark, root).unionByName(store_values(spark, root)), "ipv4")
    return vals.select("v", canonical_ipv4(F.col("v")).alias("out"))


def run_canonical_ipv6(spark: SparkSession, root: str) -> DataFrame:
    feed = _typed(feed_values(spark, root), "ipv6").select("v")
    dns = read(spark, root, "host_resolutions").where(F.col("address").isNotNull()).select(F.col("address").alias("v"))
    return feed.unionByName(dns).select("v", canonical_ipv6(F.col("v")).alias("out"))


def run_canonical_domain(spark: SparkSession, root: str) -> DataFrame:
    vals = _typed(feed_values(spark, root).unionByName(store_values(spark, root)), "domain").select("v")
    allow = read(spark, root, "allowlist_entries").where(F.col("list_kind") == "domain").select(F.col("value").alias("v"))
    return vals.unionByName(allow).select("v", canonical_domain(F.col("v")).alias("out"))


def run_canonical_url(spark: SparkSession, root: str) -> DataFrame:
    vals = _typed(feed_values(spark, root).unionByName(store_values(spark, root)), "url")
    return vals.select("v", canonical_url(F.col("v")).alias("out"))


def run_canonical_hash(spark: SparkSession, root: str) -> DataFrame:
    vals = _typed(feed_values(spark, root).unionByName(store_values(spark, root)), *HASH_TYPES)
    return vals.select("type", "v", canonical_hash(F.col("type"), F.col("v")).alias("out"))


def run_canonical_email(spark: SparkSession, root: str) -> DataFrame:
    vals = _typed(feed_values(spark, root), "email")
    return vals.select("v", canonical_email(F.col("v")).alias("out"))


def canonicalize_values(values: DataFrame) -> DataFrame:
    return with_canonical(values.select("type", "v"), "type", "v", "out", "reason")


def run_canonicalize_values(spark: SparkSession, root: str) -> DataFrame:
    return canonicalize_values(feed_values(spark, root).unionByName(store_values(spark, root)))


def indicator_ids(values: DataFrame) -> DataFrame:
    c = with_canonical(values.select("type", "v"), "type", "v", "_out", "_why")
    return with_indicator_id(c, "type", "_out").select("type", "v", "id")


def run_indicator_ids(spark: SparkSession, root: str) -> DataFrame:
    return indicator_ids(store_values(spark, root).unionByName(feed_values(spark, root)))
