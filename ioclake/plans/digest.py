"""URL feed digest: which URLs the URL feeds reported most recently.

The smallest end-to-end slice of the engine: CSV payloads of the enabled URL
feeds are decoded and parsed, normalized (refang, canonical URL, UUIDv5 id),
filtered against the URL-prefix allowlist, consolidated per indicator by the
store's upsert rules and answered as a top-k read.  Everything up to the
consolidation is narrow; one shuffle on the indicator id consolidates, and
the top-k is a TakeOrderedAndProject (a bounded heap per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.operators.network import allow_urls
from ioclake.operators.normalize import normalize_records
from ioclake.plans.ingest import PAYLOAD_META
from ioclake.sources.parsers import decoded_payloads, parse_csv
from ioclake.tables import read, stage_cut

DIGEST_ORDER = ["fetched_at", "payload_id", "record_seq"]


def url_sightings(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Normalized URL sightings of the enabled URL feeds (CSV parser)."""
    src = sources.where(F.col("enabled") & (F.col("indicator_type") == "url") & (F.col("parser") == "csv"))
    decoded = decoded_payloads(payloads.join(src.select("source_id"), "source_id", "left_semi"), src)
    decoded = stage_cut(decoded, keep_partitioning=True)
    recs = parse_csv(decoded).select("payload_id", "record_seq", F.to_json("fields").alias("raw"))
    recs = stage_cut(recs.join(decoded.select(*PAYLOAD_META), "payload_id"))
    return stage_cut(normalize_records(recs).where(F.col("reason").isNull()).select(*DIGEST_ORDER, "type", "id", "value", "confidence", "tags"))


def url_feed_digest(sightings: DataFrame, allowlist: DataFrame, limit: int = 100) -> DataFrame:
    """Top ``limit`` URLs by latest sighting, with greatest confidence and latest tags."""
    kept = allow_urls(sightings, allowlist)
    key = F.struct(*DIGEST_ORDER)
    per_id = kept.groupBy("id").agg(
        F.first("value").alias("value"),
        F.max("confidence").alias("confidence"),
        F.max_by("tags", key).alias("tags"),
        F.max("fetched_at").alias("last_seen"),
    )
    order = [F.desc("last_seen"), F.asc("id")]
    top = per_id.orderBy(*order).limit(limit)
    return top.select(
        "id", "value", "confidence", "tags", "last_seen", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def run_url_feed_digest(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    s = url_sightings(read(spark, root, "feed_payloads"), read(spark, root, "feed_sources"))
    return url_feed_digest(s, read(spark, root, "allowlist_entries"), limit)
