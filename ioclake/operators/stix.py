"""Export of shareable indicators as STIX 2.1 indicator objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.operators.publish import tlp_filter
from ioclake.tables import read, scratch_dir, write_table

# Object path of each indicator type in a STIX pattern.
PATHS = {
    "ipv4": "ipv4-addr:value",
    "ipv6": "ipv6-addr:value",
    "domain": "domain-name:value",
    "url": "url:value",
    "email": "email-addr:value",
    "md5": "file:hashes.MD5",
    "sha1": "file:hashes.'SHA-1'",
    "sha256": "file:hashes.'SHA-256'",
    "file_name": "file:name",
    "mutex": "mutex:name",
    "registry_key": "windows-registry-key:key",
}

# The marking definitions that the standard's TLP 2.0 extension fixes.
TLP_MARKINGS = {
    "CLEAR": "marking-definition--94868c89-83c2-464b-929b-a1a8aa3c8487",
    "GREEN": "marking-definition--bab4a63c-aed9-4cf5-a766-dfca5abac2bb",
    "AMBER": "marking-definition--55d920b0-5e8b-4f79-9ee9-91f868d9b421",
    "AMBER+STRICT": "marking-definition--939a9414-2ddd-4d32-a0cd-375ea402b003",
    "RED": "marking-definition--e828b379-4e03-4974-9ac4-e53a884c97c1",
}

BUNDLE_OBJECTS = 1000


def _lookup(values: dict[str, str], key: str) -> Column:
    return F.try_element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), F.col(key))


def _time(c: Column | str) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def stix_export(indicators: DataFrame, max_tlp: str = "GREEN") -> DataFrame:
    """Indicators at or below ``max_tlp`` with their STIX pattern, validity and JSON object."""
    quoted = F.regexp_replace("value", r"(['\\])", r"\\$1")
    pattern = F.when(F.col("type") == "yara_rule", F.col("value")).otherwise(
        F.concat(F.lit("["), _lookup(PATHS, "type"), F.lit(" = '"), quoted, F.lit("']"))
    )
    rows = tlp_filter(indicators, max_tlp).withColumn("pattern", pattern).where("pattern is not null")
    rows = rows.withColumn("valid_from", F.coalesce("valid_from", "first_seen_by_us"))
    rows = rows.withColumn("valid_until", F.when(F.col("valid_until") > F.col("valid_from"), F.col("valid_until")))
    rows = rows.withColumn("stix_id", F.concat(F.lit("indicator--"), "id")).withColumn("created", F.coalesce("first_seen_by_us", "valid_from"))
    content = F.struct(
        F.lit("indicator").alias("type"),
        F.lit("2.1").alias("spec_version"),
        F.col("stix_id").alias("id"),
        _time("created").alias("created"),
        _time(F.greatest("created", "last_seen_by_us")).alias("modified"),
        "pattern",
        F.when(F.col("type") == "yara_rule", "yara").otherwise("stix").alias("pattern_type"),
        _time("valid_from").alias("valid_from"),
        _time("valid_until").alias("valid_until"),
        "confidence",
        F.when(F.size("tags") > 0, F.col("tags")).alias("labels"),  # the standard forbids empty lists
        F.array(_lookup(TLP_MARKINGS, "tlp")).alias("object_marking_refs"),
    )
    return rows.select("id", "stix_id", "pattern", "valid_from", "valid_until", F.to_json(content).alias("object"))


def stix_bundles(exported: DataFrame) -> DataFrame:
    """The objects in JSON bundles of about ``BUNDLE_OBJECTS`` each, one per row."""
    bundles = max(1, exported.count() // BUNDLE_OBJECTS)
    grouped = exported.groupBy(F.pmod(F.xxhash64("id"), F.lit(bundles)).alias("bundle")).agg(F.array_join(F.collect_set("object"), ",").alias("objects"))
    return grouped.select(F.concat(F.lit('{"type":"bundle","id":"bundle--'), F.expr("uuid()"), F.lit('","objects":['), "objects", F.lit("]}")).alias("value"))


def run_stix_export(spark: SparkSession, root: str, max_tlp: str = "GREEN") -> DataFrame:
    """Write the bundles as JSON lines in the shared folder and return the exported objects."""
    exported = write_table(stix_export(read(spark, root, "indicators"), max_tlp), "stix-objects")
    stix_bundles(exported).write.text(scratch_dir(spark, "stix-bundles"))
    return exported
