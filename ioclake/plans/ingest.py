"""The ingest job: payloads -> records -> sightings -> indicator snapshot and observations.

One pass over the payload table does everything: payloads are partitioned
by payload_id once, decoded and parsed in place (narrow stages), normalized
and enriched with broadcast settings and per-distinct-value lookups, and
only then shuffled on the indicator id to consolidate the batch before it
is merged with the current snapshot.  Outputs are written as new folders
(snapshots, with the observations beside them), so re-running a job on the
same input gives the same result.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.functions.ids import uuid5
from ioclake.operators.enrich import enrich_chain
from ioclake.operators.normalize import SILENT_REASONS, normalize_records
from ioclake.operators.runs import run_outcomes
from ioclake.operators.store import INDICATOR_COLUMNS, consolidate_new, upsert_snapshot
from ioclake.sources.extract import extract_text_indicators
from ioclake.sources.parsers import (
    decoded_payloads,
    distinct_root_paths,
    json_records,
    ndjson_records,
    parse_csv,
    strict_text,
    text_feed_lines,
    with_json_document,
)
from ioclake.sources.payloads import dead_letter_rows, fetch_outcomes
from ioclake.tables import read, scratch_dir, stage_cut, write_table

STAGES = ("parse", "normalize", "enrich", "persist")
# What each stage reads; parsing reads the stored payloads.
STAGE_INPUTS = {"normalize": "records", "enrich": "normalized", "persist": "enriched"}
# Write order of sightings: the first write fixes severity and TLP, the last one the tags.
WRITE_ORDER = ["fetched_at", "source_id", "payload_id", "record_seq"]


def write_order_key_type() -> str:
    """DDL type of the write-order key struct carried by streaming snapshots."""
    return "struct<fetched_at:timestamp,source_id:string,payload_id:bigint,record_seq:bigint>"
PAYLOAD_META = (
    "payload_id",
    "run_id",
    "source_id",
    "fetched_at",
    "parser",
    "tlp_default",
    "confidence_default",
    "indicator_type",
    "type_field",
    "value_field",
    "tags_field",
    "confidence_field",
    "static_tags",
    "enrichers",
)


def parse_records(decoded: DataFrame, root_paths: list[str | None]) -> DataFrame:
    """Records of every parser as (payload metadata..., record_seq, raw JSON)."""
    csv_r = parse_csv(decoded).select("payload_id", "record_seq", F.to_json("fields").alias("raw"))
    json_r = json_records(decoded, root_paths).select("payload_id", "record_seq", F.col("record").alias("raw"))
    nd_r = ndjson_records(decoded).select("payload_id", "record_seq", F.col("record").alias("raw"))
    matches = extract_text_indicators(text_feed_lines(decoded))
    w = Window.partitionBy("payload_id").orderBy("line_seq", "match_seq")
    txt_r = matches.select(
        "payload_id",
        (F.row_number().over(w) - 1).cast("bigint").alias("record_seq"),
        F.to_json(F.struct("type", "value", F.col("raw").alias("_raw"))).alias("raw"),
    )
    records = csv_r.unionByName(json_r).unionByName(nd_r).unionByName(txt_r)
    meta = decoded.select(*PAYLOAD_META)
    # One payload may carry tens of thousands of records; spreading records by
    # (payload_id, record_seq) keeps a large feed from becoming one straggler
    # task in the CPU-heavy normalize and enrich stages that follow.
    # An explicit count: normalization is CPU-bound, so partitions must not be merged by bytes.
    n = int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.join(meta, "payload_id").repartition(n, "payload_id", "record_seq")


def all_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of every stored payload with a body (any status), with source settings."""
    sources = read(spark, root, "feed_sources")
    decoded = stage_cut(decoded_payloads(read(spark, root, "feed_payloads"), sources), keep_partitioning=True)
    return stage_cut(parse_records(decoded, distinct_root_paths(sources)))


def keep_stage(df: DataFrame, stages: str | None, name: str) -> DataFrame:
    """Write a stage's output, to the folder ``stages`` if a later replay shall start from it."""
    if stages is None:
        return stage_cut(df)
    path = os.path.join(stages, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def derive_sightings(
    decoded: DataFrame, sources: DataFrame, allowlist: DataFrame, networks: DataFrame, stages: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(normalized records with reject reasons, enriched sightings with drop reasons) of decoded payloads."""
    records = keep_stage(parse_records(decoded, distinct_root_paths(sources)), stages, "records")
    normalized = keep_stage(normalize_records(records), stages, "normalized")
    enriched = keep_stage(enrich_chain(normalized.where(F.col("reason").isNull()), allowlist, networks), stages, "enriched")
    return normalized, enriched


def payload_failures(decoded: DataFrame, payloads: DataFrame) -> DataFrame:
    """Payloads that fail permanently: fetch outcome, decompression, UTF-8 or JSON."""
    perm = fetch_outcomes(payloads).where(F.col("outcome") == "permanent").select("payload_id")
    perm_rows = payloads.join(perm, "payload_id").select(
        "payload_id", "run_id", "source_id", "body",
        F.lit("permanent").alias("reason"),
        F.concat(F.lit("HTTP "), F.coalesce(F.col("http_status").cast("string"), F.lit("?")), F.lit(" from upstream")).alias("error_msg"),
        F.lit(None).cast("string").alias("traceback"),
    )
    d = with_json_document(strict_text(decoded).join(perm, "payload_id", "left_anti"))
    strict = F.col("parser").isin("csv", "json", "ndjson")
    decode_err = F.col("error").isNotNull() | (strict & ~F.col("decode_ok"))
    json_err = (F.col("parser") == "json") & F.col("decode_ok") & ~F.col("parse_ok")
    bad = d.where(decode_err | json_err).select(
        "payload_id", "run_id", "source_id", F.coalesce("body", "data").alias("body"),
        F.when(decode_err, F.lit("decode")).otherwise(F.lit("parse")).alias("reason"),
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(decode_err, F.lit("body is not valid UTF-8"))
        .otherwise(F.lit("invalid JSON document"))
        .alias("error_msg"),
        F.lit(None).cast("string").alias("traceback"),
    )
    return dead_letter_rows(perm_rows.unionByName(bad))


def to_observations(kept: DataFrame) -> DataFrame:
    """Observation rows for sightings that survived enrichment."""
    return kept.select(
        "payload_id",
        "record_seq",
        F.col("id").alias("indicator_id"),
        "source_id",
        F.col("run_id").alias("feed_run_id"),
        F.col("fetched_at").alias("observed_at"),
        "tlp",
        "confidence",
        "raw",
        F.lit("1").alias("schema_version"),
    )


def sightings_for_store(kept: DataFrame) -> DataFrame:
    return kept.select(
        "id", "type", "value", "confidence", "severity", "tlp", "tags",
        F.col("fetched_at").alias("observed_at"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_until"),
        *WRITE_ORDER,
    )


@dataclass
class IngestResult:
    snapshot: DataFrame
    observations: DataFrame
    enriched: DataFrame
    normalized: DataFrame
    dead_letters: DataFrame
    batch: DataFrame


def ingest(
    payloads: DataFrame,
    sources: DataFrame,
    indicators: DataFrame,
    allowlist: DataFrame,
    networks: DataFrame,
    only_enabled: bool = True,
    stages: str | None = None,
) -> IngestResult:
    """Parse, normalize, enrich and merge fetched payloads into a new snapshot (lazy plan).

    With a folder ``stages``, the output of every stage stays there for ``replay_runs``.
    """
    src = sources.where(F.col("enabled")) if only_enabled else sources
    ok = payloads.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    decoded = stage_cut(decoded_payloads(ok, src), keep_partitioning=True)
    normalized, enriched = derive_sightings(decoded, src, allowlist, networks, stages)
    failures = payload_failures(decoded, payloads.join(src.select("source_id"), "source_id", "left_semi"))
    return merged_result(indicators, normalized, enriched, failures)


def merged_result(indicators: DataFrame, normalized: DataFrame, enriched: DataFrame, dead_letters: DataFrame) -> IngestResult:
    """Merge the sightings that no enricher dropped into a new snapshot."""
    kept = enriched.where(F.col("drop_reason").isNull())
    batch = consolidate_new(sightings_for_store(kept), WRITE_ORDER)
    return IngestResult(upsert_snapshot(indicators, batch), to_observations(kept), enriched, normalized, dead_letters, batch)


def run_counters(runs: DataFrame, payloads: DataFrame, result_normalized: DataFrame, enriched: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Per-run counters: bytes, records in/out, rejects, drops by reason, dead letters."""
    bytes_ = payloads.groupBy("run_id").agg(F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("fetched_bytes"))
    recs = result_normalized.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(F.col("reason").isNotNull() & ~F.col("reason").isin(*SILENT_REASONS)).alias("rejected"),
    )
    drops = enriched.where(F.col("drop_reason").isNotNull()).groupBy("run_id", "drop_reason").agg(F.count(F.lit(1)).alias("n"))
    drops = drops.groupBy("run_id").agg(
        F.sum("n").alias("dropped"), F.map_from_entries(F.collect_list(F.struct("drop_reason", "n"))).alias("drops_by_reason")
    )
    out = enriched.where(F.col("drop_reason").isNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("records_out"))
    dl = dead_letters.groupBy(F.col("feed_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("dead_letters"))
    j = runs.select("run_id", "source_id")
    for t in (bytes_, recs, drops, out, dl):
        j = j.join(t, "run_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "run_id",
        "source_id",
        F.coalesce(F.col("fetched_bytes").cast("bigint"), z).alias("fetched_bytes"),
        F.coalesce(F.col("records_in"), z).alias("records_in"),
        F.coalesce(F.col("rejected"), z).alias("rejected"),
        F.coalesce(F.col("dropped").cast("bigint"), z).alias("dropped"),
        F.coalesce(F.col("drops_by_reason"), F.create_map().cast("map<string,bigint>")).alias("drops_by_reason"),
        F.coalesce(F.col("records_out"), z).alias("records_out"),
        F.coalesce(F.col("dead_letters"), z).alias("dead_letters"),
    )


def run_errors(payloads: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Everything that went wrong in the runs that fetched ``payloads``, in the columns of a dead-letter table.

    Beside the dead letters these are timeouts, server errors and rate limits, which a later fetch may overcome.
    """
    outcomes = fetch_outcomes(payloads).where(F.col("outcome").isin("transient", "rate_limited"))
    status = F.coalesce(F.concat(F.lit("HTTP "), F.col("http_status").cast("string")), F.lit("no answer"))
    passing = payloads.join(outcomes, "payload_id").select("run_id", "payload_id", "fetched_at", F.col("outcome").alias("reason"), status.alias("error_msg"))
    lasting = dead_letters.join(payloads.select("payload_id", "fetched_at"), "payload_id").select(
        F.col("feed_run_id").alias("run_id"), "payload_id", "fetched_at", "reason", "error_msg"
    )
    return passing.unionByName(lasting).withColumnsRenamed({"run_id": "feed_run_id", "payload_id": "dl_id", "fetched_at": "created_at"})


def finished_runs(counters: DataFrame, errors: DataFrame) -> DataFrame:
    """Run records with their counters, final state and error messages."""
    outcomes = run_outcomes(counters, errors).withColumnRenamed("message", "error")
    return counters.join(outcomes, "run_id").withColumn("finished_at", F.current_timestamp())


def runs_of(payloads: DataFrame) -> DataFrame:
    return payloads.select("run_id", "source_id").distinct()


def write_ingest_outputs(spark: SparkSession, result: IngestResult, out_dir: str, sinks: DataFrame | None = None) -> DataFrame:
    """Persist an ingest in a new folder: snapshot, observations, dead letters, sink rows."""
    snap_path = os.path.join(out_dir, "indicators")
    result.snapshot.write.mode("errorifexists").parquet(snap_path)
    # One table for all runs of the ingest: a folder for each run would make as many files as there are runs.
    result.observations.write.mode("overwrite").parquet(os.path.join(out_dir, "observations"))
    result.dead_letters.write.mode("overwrite").parquet(os.path.join(out_dir, "dead_letters"))
    if sinks is not None:
        from ioclake.operators.publish import fan_out

        obs = spark.read.parquet(os.path.join(out_dir, "observations")).withColumn("obs_id", F.xxhash64("payload_id", "record_seq"))
        fan_out(obs, spark.read.parquet(snap_path), sinks).write.mode("overwrite").partitionBy("sink_id").parquet(
            os.path.join(out_dir, "published")
        )
    return spark.read.parquet(snap_path)


# ---------------------------------------------------------------- replay and backfill


def replay_runs(
    payloads: DataFrame,
    runs: DataFrame,
    sources: DataFrame,
    allowlist: DataFrame,
    networks: DataFrame,
    run_ids: list[str] | None = None,
    from_stage: str = "parse",
    stages: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Re-derive the sightings of chosen runs under new run ids, without fetching.

    Parsing starts from the stored payloads.  Every later start stage reads what
    the stage before it has left in ``stages``, the folder given to ``ingest``.

    Returns (sightings, report, errors).  The report lists every chosen run with
    its new run id and whether its input was stored; the errors are those of the
    new runs, as in ``run_errors``.
    """
    if from_stage not in STAGES:
        raise ValueError(f"unknown stage {from_stage!r}; expected one of {STAGES}")
    if from_stage != "parse" and stages is None:
        raise ValueError(f"a replay from {from_stage!r} needs the folder with the stages' outputs")
    chosen = runs.where(F.col("run_id").isin(run_ids)) if run_ids is not None else runs.where(F.col("state").isin("FAILED", "PARTIAL"))
    # A fresh namespace per replay: the same run replayed twice gets different new ids.
    token = str(uuid.uuid4())
    chosen = chosen.select(F.col("run_id").alias("original_run_id"), "source_id", uuid5(token, F.col("run_id")).alias("new_run_id"))
    new_ids = chosen.select(F.col("original_run_id").alias("run_id"), "new_run_id")
    if from_stage == "parse":
        stored = payloads.join(new_ids, "run_id", "left_semi").where((F.col("http_status") == 200) & F.col("body").isNotNull())
        decoded = stage_cut(decoded_payloads(stored, sources), keep_partitioning=True)
        _, enriched = derive_sightings(decoded, sources, allowlist, networks)
        errors = run_errors(stored, payload_failures(decoded, stored))
    else:
        stored = payloads.sparkSession.read.parquet(os.path.join(stages, STAGE_INPUTS[from_stage])).join(new_ids, "run_id", "left_semi")
        normalized = stage_cut(normalize_records(stored)) if from_stage == "normalize" else stored
        enriched = normalized if from_stage == "persist" else stage_cut(enrich_chain(normalized.where(F.col("reason").isNull()), allowlist, networks))
        errors = run_errors(payloads.limit(0), payload_failures(decoded_payloads(payloads.limit(0), sources), payloads.limit(0)))
    kept = enriched.where(F.col("drop_reason").isNull())
    out = kept.join(new_ids, "run_id").select(
        F.col("run_id").alias("original_run_id"), "new_run_id", "source_id", "payload_id", "record_seq",
        F.col("id").alias("indicator_id"), "type", "value", "fetched_at", "tlp", "confidence", "raw",
    )
    known = stored.select(F.col("run_id").alias("original_run_id")).distinct().withColumn("has_payload", F.lit(True))
    report = chosen.join(known, "original_run_id", "left").select(
        "original_run_id", "new_run_id", "source_id", F.coalesce("has_payload", F.lit(False)).alias("has_payload")
    )
    errors = errors.join(new_ids.withColumnRenamed("run_id", "feed_run_id"), "feed_run_id").drop("feed_run_id").withColumnRenamed("new_run_id", "feed_run_id")
    return out, report, errors


def backfill_source(
    payloads: DataFrame,
    sources: DataFrame,
    indicators: DataFrame,
    allowlist: DataFrame,
    networks: DataFrame,
    source_id: str,
    since: dt.datetime,
) -> tuple[IngestResult, DataFrame, DataFrame]:
    """Re-ingest one source from ``since`` under a run of its own, with its cursor cleared.

    Returns (result of the ingest, sources with the cursor cleared, payloads under the new run's id).
    """
    if sources.where(F.col("source_id") == source_id).limit(1).count() == 0:
        raise ValueError(f"unknown source_id {source_id!r}")
    cleared = sources.withColumn(
        "watermark", F.when(F.col("source_id") == source_id, F.lit(None).cast("string")).otherwise(F.col("watermark"))
    )
    src = cleared.where(F.col("source_id") == source_id)
    p = payloads.where((F.col("source_id") == source_id) & (F.col("fetched_at") >= F.lit(since).cast("timestamp")))
    p = p.withColumn("run_id", F.lit(str(uuid.uuid4())))
    return ingest(p, src, indicators, allowlist, networks, only_enabled=False), cleared, p


# ---------------------------------------------------------------- table jobs


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("feed_payloads", "feed_sources", "indicators", "allowlist_entries", "ip_networks", "feed_runs", "sinks", "dead_letters")
    return {n: read(spark, root, n) for n in names}


def run_ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    result = ingest(t["feed_payloads"], t["feed_sources"], t["indicators"], t["allowlist_entries"], t["ip_networks"])
    out = scratch_dir(spark, "ingest")
    snapshot = write_ingest_outputs(spark, result, out, t["sinks"])
    payloads = t["feed_payloads"].join(t["feed_sources"].where("enabled").select("source_id"), "source_id", "left_semi")
    write_runs(payloads, result, out)
    return snapshot.select(*INDICATOR_COLUMNS)


def write_runs(payloads: DataFrame, result: IngestResult, out_dir: str) -> DataFrame:
    """Write the record of every run of an ingest beside its other outputs: counters, rejects, drops by reason and final state."""
    spark, path = payloads.sparkSession, os.path.join(out_dir, "feed_runs")
    dead_letters = spark.read.parquet(os.path.join(out_dir, "dead_letters"))
    counters = run_counters(runs_of(payloads), payloads, result.normalized, result.enriched, dead_letters)
    finished_runs(counters, run_errors(payloads, dead_letters)).write.parquet(path)
    return spark.read.parquet(path)


def all_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of every stored payload after their sources' enrichers."""
    t = _tables(spark, root)
    sightings = stage_cut(normalize_records(all_records(spark, root))).where(F.col("reason").isNull())
    return stage_cut(enrich_chain(sightings, t["allowlist_entries"], t["ip_networks"]))


def run_to_observations(spark: SparkSession, root: str) -> DataFrame:
    return to_observations(all_enriched(spark, root).where(F.col("drop_reason").isNull()))


def run_enrich_chain(spark: SparkSession, root: str) -> DataFrame:
    e = all_enriched(spark, root)
    # Drops per run and reason, beside the enriched rows.
    write_table(e.where(F.col("drop_reason").isNotNull()).groupBy("run_id", "drop_reason").count(), "enrich-drops")
    return e.select("payload_id", "record_seq", "value", "id", "tags", "drop_reason")


def run_refang_enrich(spark: SparkSession, root: str) -> DataFrame:
    from ioclake.operators.enrich import refang_step

    sightings = stage_cut(normalize_records(all_records(spark, root))).where(F.col("reason").isNull())
    s = sightings.where(F.array_contains(F.coalesce("enrichers", F.array().cast("array<string>")), "defang"))
    r = refang_step(s).where(~F.col("_rf_bad"))
    return r.select("payload_id", "record_seq", F.col("_rf_value").alias("value"), F.col("_rf_id").alias("id"))


def run_run_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    normalized = stage_cut(normalize_records(all_records(spark, root)))
    enriched = stage_cut(enrich_chain(normalized.where(F.col("reason").isNull()), t["allowlist_entries"], t["ip_networks"]))
    return run_counters(t["feed_runs"], t["feed_payloads"], normalized, enriched, t["dead_letters"])


def run_dead_letter_records(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    decoded = decoded_payloads(t["feed_payloads"], t["feed_sources"])
    # The new dead letters, as appended to a dead-letter table of this run.
    return write_table(payload_failures(decoded, t["feed_payloads"]), "dead-letters")


def run_replay_runs(spark: SparkSession, root: str, run_ids: list[str] | None = None) -> DataFrame:
    t = _tables(spark, root)
    out, report, errors = replay_runs(t["feed_payloads"], t["feed_runs"], t["feed_sources"], t["allowlist_entries"], t["ip_networks"], run_ids)
    out = stage_cut(out)
    replayed = out.withColumnsRenamed({"indicator_id": "id", "new_run_id": "run_id"})
    write_table(to_observations(replayed), "replay-observations")
    # The report lists every chosen run with its new run id and whether a payload was stored;
    # runs with a payload get a new run record.
    report = write_table(report, "replay-report")
    new = report.where("has_payload").select(F.col("new_run_id").alias("run_id"), "source_id", F.col("original_run_id").alias("replay_of"))
    write_table(finished_runs(new, errors), "replay-runs")
    return out.drop("fetched_at", "tlp", "confidence", "raw")


BACKFILL_SINCE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def run_backfill_source(spark: SparkSession, root: str, source_id: str | None = None, since: dt.datetime = BACKFILL_SINCE) -> DataFrame:
    t = _tables(spark, root)
    if source_id is None:
        source_id = t["feed_sources"].agg(F.min("source_id")).first()[0]
    result, sources, payloads = backfill_source(
        t["feed_payloads"], t["feed_sources"], t["indicators"], t["allowlist_entries"], t["ip_networks"], source_id, since
    )
    out = scratch_dir(spark, "backfill")
    snapshot = write_ingest_outputs(spark, result, out, t["sinks"])
    write_runs(payloads, result, out)
    # The cursor is cleared once the snapshot exists, so a failed backfill can start again.
    write_table(sources, "backfill-sources")
    return snapshot.select(*INDICATOR_COLUMNS)
