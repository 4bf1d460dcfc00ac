"""Jobs over the parsed records of all stored payloads: feed editions, yield and further record fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.operators.enrich import enrich_chain
from ioclake.operators.normalize import normalize_records, variant_text
from ioclake.operators.source_quality import feed_yield
from ioclake.plans.ingest import WRITE_ORDER, all_records, parse_records
from ioclake.sources.parsers import decoded_payloads, distinct_root_paths
from ioclake.tables import read, stage_cut

EXTRA_FIELDS = {"port": "port", "threat": "threat", "reporter": "reporter", "file_name": "file_name"}


def feed_changes(sightings: DataFrame, payloads: DataFrame) -> DataFrame:
    """What each edition of a feed added and delisted against the edition before it.

    An edition is all that the payloads of one run list; a run that lists
    nothing is none, so a failed fetch delists nothing.
    """
    edition = ["source_id", "run_id"]
    listed = sightings.select(*edition, F.col("id").alias("indicator_id"), "type", "value").distinct()
    fetched = payloads.groupBy(*edition).agg(F.min("fetched_at").alias("fetched_at"))
    editions = fetched.join(listed.select(*edition).distinct(), edition, "left_semi")
    by_time = Window.partitionBy("source_id").orderBy("fetched_at", "run_id")
    editions = editions.select(
        *edition, F.row_number().over(by_time).alias("n"), F.lag("run_id").over(by_time).alias("older"), F.lead("run_id").over(by_time).alias("newer")
    )
    # An id's editions in order: where it was not listed just before it was added, where not just after it was delisted.
    by_id = Window.partitionBy("source_id", "indicator_id").orderBy("n")
    seen = listed.join(editions, edition).select(
        "*", F.lag("n").over(by_id).alias("last_n"), F.lead("n").over(by_id).alias("next_n")
    )
    added = F.when(F.col("older").isNotNull() & ~F.col("last_n").eqNullSafe(F.col("n") - 1), F.struct("run_id", F.col("older").alias("previous_run_id"), F.lit("added").alias("change")))
    delisted = F.when(F.col("newer").isNotNull() & ~F.col("next_n").eqNullSafe(F.col("n") + 1), F.struct(F.col("newer").alias("run_id"), F.col("run_id").alias("previous_run_id"), F.lit("delisted").alias("change")))
    changes = seen.select("source_id", "indicator_id", "type", "value", F.explode(F.array_compact(F.array(added, delisted))).alias("c"))
    return changes.select("source_id", "c.run_id", "c.previous_run_id", "indicator_id", "type", "value", "c.change")


def extra_fields(sightings: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Chosen further fields of each sighting's record as text; ``fields`` maps output names to record fields."""
    record = F.from_json("raw", "map<string,variant>")

    def text(name: str):
        found = F.try_element_at(record, F.lit(name))
        return F.when(F.schema_of_variant(found) != "VOID", variant_text(found))

    pairs = [c for name, source in (fields or {}).items() for c in (F.lit(name), text(source))]
    extra = F.map_filter(F.create_map(*pairs), lambda _, v: v.isNotNull()) if pairs else F.create_map()
    return sightings.select("payload_id", "record_seq", extra.cast("map<string,string>").alias("extra"))


# ---------------------------------------------------------------- table jobs


def run_feed_changes(spark: SparkSession, root: str) -> DataFrame:
    sources = read(spark, root, "feed_sources")
    payloads = read(spark, root, "feed_payloads").where("http_status = 200")
    decoded = stage_cut(decoded_payloads(payloads.where("body is not null"), sources), keep_partitioning=True)
    records = stage_cut(parse_records(decoded, distinct_root_paths(sources)))
    sightings = stage_cut(normalize_records(records).where("reason is null").select("source_id", "run_id", "id", "type", "value"))
    return feed_changes(sightings, payloads)


def run_feed_yield(spark: SparkSession, root: str) -> DataFrame:
    # The records themselves and their further columns end here: the shares need none of them.
    normalized = normalize_records(all_records(spark, root)).select(*WRITE_ORDER, "type", "value", "id", "tags", "enrichers", "reason")
    normalized = stage_cut(normalized)
    allowlist, networks = read(spark, root, "allowlist_entries"), read(spark, root, "ip_networks")
    enriched = stage_cut(enrich_chain(normalized.where("reason is null"), allowlist, networks).select(*WRITE_ORDER, "id", "drop_reason"))
    return feed_yield(normalized, enriched, read(spark, root, "indicators"), WRITE_ORDER)


def run_map_extra_fields(spark: SparkSession, root: str, fields: dict[str, str] = EXTRA_FIELDS) -> DataFrame:
    return extra_fields(normalize_records(all_records(spark, root)).where("reason is null"), fields)
