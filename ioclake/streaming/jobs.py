"""Structured Streaming jobs: incremental ingest, corroboration, hourly counts, alerts and run log.

Every job reads Parquet files as a stream with a declared schema and keeps
its progress in a checkpoint folder.  Results are tables written so that a
micro-batch replayed after a restart (Spark re-runs the last batch whose
commit was not recorded) produces exactly the same files: outputs are keyed
by the batch id and overwritten, or are snapshot versions named by it.

* windowed counts use event-time watermarks and Spark's state store; the
  result table is upserted per batch, partition by partition;
* the breaker replay keeps per-source state with ``applyInPandasWithState``;
* ingest rewrites only the buckets of the store that a batch touches;
* corroboration merges each batch into a versioned snapshot.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ioclake.operators.analytics import corroboration
from ioclake.operators.runs import PERMANENT_REASONS, with_rate_alert
from ioclake.operators.store import INDICATOR_COLUMNS, merge_ordered
from ioclake.plans.ingest import ingest, write_order_key_type
from ioclake.streaming.bucket_store import create_store, file_system, stored_rows, update_store, versions
from ioclake.tables import broadcast_if_small, read, scratch_dir, stage_cut

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_encoding", T.StringType()),
        T.StructField("zip_member", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("retry_after", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("body", T.BinaryType()),
    ]
)
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("feed_run_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("tlp", T.StringType()),
        T.StructField("confidence", T.IntegerType()),
        T.StructField("raw", T.StringType()),
        T.StructField("schema_version", T.StringType()),
    ]
)
DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("dl_id", T.LongType()),
        T.StructField("feed_run_id", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("payload_sha", T.StringType()),
        T.StructField("error_class", T.StringType()),
        T.StructField("error_msg", T.StringType()),
        T.StructField("traceback", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("replayed_at", T.TimestampType()),
    ]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("fetched_bytes", T.LongType()),
        T.StructField("records_in", T.LongType()),
        T.StructField("records_out", T.LongType()),
        T.StructField("parse_errors", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("watermark", T.StringType()),
        T.StructField("raw_uri", T.StringType()),
    ]
)


# ---------------------------------------------------------------- helpers


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Parquet files under ``folder`` matching ``glob`` as a stream.

    A table that is itself a folder of part files is followed in that folder.
    A batch takes all files that have arrived, so the work of catching up does
    not grow with their number; ``max_files`` keeps batches smaller.
    """
    fs, table = file_system(spark, f"{folder}/{glob}")
    if "*" not in glob and fs.exists(table) and fs.getFileStatus(table).isDirectory():
        folder, glob = f"{folder}/{glob}", "*.parquet"
    stream = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files is not None:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(folder)


def latest_before(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    older = [v for v in versions(spark, folder) if v < batch_id]
    return os.path.join(folder, f"v={older[-1]}") if older else None


def latest_version(spark: SparkSession, folder: str) -> str | None:
    vs = versions(spark, folder)
    return os.path.join(folder, f"v={vs[-1]}") if vs else None


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _upsert_partitions(batch_rows: DataFrame, table: str, keys: list[str], part: str) -> None:
    """Replace rows of ``keys`` in the touched ``part`` partitions of ``table`` (idempotent)."""
    spark = batch_rows.sparkSession
    fs, p = file_system(spark, table)
    # The rows are read several times below; counting them anew would load the stream's state each time.
    merged = batch_rows = stage_cut(batch_rows)
    if fs.exists(p):
        touched = batch_rows.select(part).distinct()
        current = spark.read.schema(batch_rows.schema).parquet(table).join(F.broadcast(touched), part, "left_semi")
        merged = current.join(batch_rows.select(*keys), keys, "left_anti").unionByName(batch_rows)
        # The partitions are read and overwritten: cut the lineage first.
        merged = stage_cut(merged)
    merged.repartition(part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table)


# ---------------------------------------------------------------- ingest


def ingest_stream(
    payload_stream: DataFrame,
    sources: DataFrame,
    indicators: DataFrame,
    allowlist: DataFrame,
    networks: DataFrame,
    out_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Merge every micro-batch of payloads into the indicator store; returns its rows.

    Per batch: ingest against the latest snapshot (order-aware merge, so
    arrival order never matters), write the buckets of the store that the
    batch touches, overwrite the batch's observation and dead-letter
    partitions.  Re-running a batch rewrites the same folders from the same
    previous buckets.
    """
    store = os.path.join(out_dir, "indicators")
    obs_path = os.path.join(out_dir, "observations")
    dl_path = os.path.join(out_dir, "dead_letters")
    src = broadcast_if_small(sources)
    keys = (F.lit(None).cast(write_order_key_type()).alias(k) for k in ("first_key", "last_key"))
    start = indicators.select(*INDICATOR_COLUMNS, *keys)
    create_store(start, store)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        result = ingest(batch, src, indicators.limit(0), allowlist, networks)
        update_store(result.batch.select(*start.columns), store, batch_id, merge_ordered, start.limit(0))
        result.observations.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(obs_path)
        result.dead_letters.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(dl_path)

    run_available(payload_stream.writeStream.foreachBatch(per_batch), checkpoint)
    return stored_rows(indicators.sparkSession, store, start.limit(0)).select(*INDICATOR_COLUMNS)


def run_ingest_feeds_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "ingest-stream")
    stream = read_stream(spark, root, PAYLOAD_SCHEMA, "feed_payloads.parquet")
    return ingest_stream(
        stream,
        read(spark, root, "feed_sources"),
        read(spark, root, "indicators"),
        read(spark, root, "allowlist_entries"),
        read(spark, root, "ip_networks"),
        os.path.join(base, "out"),
        os.path.join(base, "checkpoint"),
    )


# ---------------------------------------------------------------- corroboration


def corroboration_stream(obs_stream: DataFrame, out_dir: str, checkpoint: str) -> str:
    """Keep per-indicator corroboration current; returns the result folder.

    Each batch is reduced to (indicator, source, run) partials, stored under
    its batch id (so a replayed batch overwrites, never double counts).  The
    result is then recomputed only for the indicators the batch touched and
    written as a new version next to the untouched rows.
    """
    partials = os.path.join(out_dir, "partials")
    result = os.path.join(out_dir, "result")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = batch.groupBy("indicator_id", "source_id", "feed_run_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
            F.max("confidence").alias("max_confidence"),
        )
        part.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(partials)
        allp = spark.read.parquet(partials).where(F.col("batch_id") <= batch_id)
        # From the stored partials, so that the batch itself is read once.
        touched = allp.where(F.col("batch_id") == batch_id).select("indicator_id").distinct()
        fresh = corroborate_partials(allp.join(touched, "indicator_id", "left_semi"))
        prev = latest_before(spark, result, batch_id)
        out = fresh
        if prev is not None:
            out = spark.read.parquet(prev).join(touched, "indicator_id", "left_anti").unionByName(fresh)
        out.write.mode("overwrite").parquet(os.path.join(result, f"v={batch_id}"))

    run_available(obs_stream.writeStream.foreachBatch(per_batch), checkpoint)
    return result


def corroborate_partials(p: DataFrame) -> DataFrame:
    """Corroboration from (indicator, source, run) partial aggregates."""
    return p.groupBy("indicator_id").agg(
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        F.sum("n").cast("bigint").alias("sightings"),
        F.count_distinct("feed_run_id").cast("bigint").alias("distinct_runs"),
        F.min("first_observed").alias("first_observed"),
        F.max("last_observed").alias("last_observed"),
        F.max("max_confidence").alias("max_confidence"),
    ).select(
        "indicator_id",
        F.size("source_ids").cast("bigint").alias("sources"),
        "sightings",
        "distinct_runs",
        "source_ids",
        "first_observed",
        "last_observed",
        "max_confidence",
    )


def run_corroboration_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "corroboration-stream")
    stream = read_stream(spark, root, OBSERVATION_SCHEMA, "observations.parquet")
    result = corroboration_stream(stream, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return spark.read.parquet(latest_version(spark, result))


# ---------------------------------------------------------------- windowed counts


def sightings_hourly_stream(obs_stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = "24 hours") -> str:
    """Hourly sightings and distinct indicators per source, tolerating ``lateness``.

    The watermark bounds the state: a window's state is dropped once the
    stream has seen an observation more than ``lateness`` past its end.  The
    windows a batch changes are upserted into the result table (partitioned
    by day), so each window appears once, in its latest form.
    """
    agg = (
        obs_stream.withWatermark("observed_at", lateness)
        .groupBy("source_id", F.window("observed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("sightings"), F.collect_set("indicator_id").alias("ids"))
        .select(
            "source_id",
            F.col("w.start").alias("window_start"),
            "sightings",
            F.size("ids").cast("bigint").alias("indicators"),
        )
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.date_format("window_start", "yyyy-MM-dd"))
        _upsert_partitions(rows, out_dir, ["source_id", "window_start"], "day")

    run_available(agg.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return out_dir


def run_sightings_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "hourly-stream")
    stream = read_stream(spark, root, OBSERVATION_SCHEMA, "observations.parquet")
    out = sightings_hourly_stream(stream, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return spark.read.parquet(out).select("source_id", "window_start", "sightings", "indicators")


def dead_letter_rate_stream(dl_stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = "10 minutes") -> str:
    """Dead letters per source in 5-minute windows, with rows up to ``lateness`` late."""
    agg = (
        dl_stream.withWatermark("created_at", lateness)
        .groupBy("source_id", F.window("created_at", "5 minutes").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if(F.col("reason").isin(*PERMANENT_REASONS)).alias("permanent"),
        )
        .select("source_id", F.col("w.start").alias("window_start"), "count", "permanent")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.date_format("window_start", "yyyy-MM-dd"))
        _upsert_partitions(rows, out_dir, ["source_id", "window_start"], "day")

    run_available(agg.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return out_dir


def read_dead_letter_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rate table with the alert flag (needs the previous window of the same source)."""
    rows = spark.read.parquet(out_dir).select("source_id", "window_start", "count", "permanent")
    return with_rate_alert(rows)


def run_dead_letter_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "dead-letter-stream")
    stream = read_stream(spark, root, DEAD_LETTER_SCHEMA, "dead_letters.parquet")
    out = dead_letter_rate_stream(stream, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return read_dead_letter_rate(spark, out)


# ---------------------------------------------------------------- run log


RUN_LOG_OUT = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("refused", T.BooleanType()),
        T.StructField("state", T.StringType()),
        T.StructField("failures", T.IntegerType()),
        T.StructField("watermark", T.StringType()),
    ]
)
RUN_LOG_STATE = T.StructType(
    [
        T.StructField("breaker", T.StringType()),
        T.StructField("failures", T.IntegerType()),
        T.StructField("opened_us", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("refused", T.BooleanType()),
        T.StructField("ok_started_us", T.LongType()),
        T.StructField("ok_run_id", T.StringType()),
        T.StructField("watermark", T.StringType()),
    ]
)


def _breaker_with_state(threshold: int, recovery_us: int):
    def step(key, pdfs, state):
        if state.exists:
            breaker, failures, opened, run_id, refused, ok_us, ok_run, wm = state.get
        else:
            breaker, failures, opened, run_id, refused, ok_us, ok_run, wm = "CLOSED", 0, None, None, None, None, None, None
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["started_us", "run_id"], kind="stable")
        for r in pdf.itertuples(index=False):
            if r.state == "SUCCESS" and (ok_us is None or (r.started_us, r.run_id) > (ok_us, ok_run)):
                ok_us, ok_run, wm = int(r.started_us), r.run_id, r.watermark
            if r.state == "RUNNING":
                continue
            refused = False
            if breaker == "OPEN" and r.started_us - opened >= recovery_us:
                breaker = "HALF_OPEN"
            if breaker == "OPEN":
                refused = True
            elif r.state == "SUCCESS":
                failures, breaker = 0, "CLOSED"
            elif r.state in ("FAILED", "PARTIAL"):
                failures += 1
                if breaker == "HALF_OPEN" or failures >= threshold:
                    breaker, opened = "OPEN", int(r.finished_us)
            run_id = r.run_id
        state.update((breaker, int(failures), opened, run_id, refused, ok_us, ok_run, wm))
        if run_id is None and wm is None:
            return
        yield pd.DataFrame(
            {
                "source_id": [key[0]],
                "run_id": [run_id],
                "refused": [refused],
                "state": [breaker if run_id is not None else None],
                "failures": pd.Series([failures if run_id is not None else None], dtype="Int32"),
                "watermark": [wm],
            }
        )

    return step


def run_log_stream(
    run_stream: DataFrame, out_dir: str, checkpoint: str, threshold: int = 5, recovery_seconds: int = 300
) -> str:
    """Per-source breaker state and latest cursor, kept in Spark's state store."""
    rows = run_stream.select(
        "source_id",
        "run_id",
        "state",
        "watermark",
        F.unix_micros("started_at").alias("started_us"),
        F.unix_micros(F.coalesce("finished_at", "started_at")).alias("finished_us"),
    )
    states = rows.groupBy("source_id").applyInPandasWithState(
        _breaker_with_state(threshold, recovery_seconds * 1_000_000),
        RUN_LOG_OUT,
        RUN_LOG_STATE,
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = latest_before(spark, out_dir, batch_id)
        out = batch
        if prev is not None:
            out = spark.read.parquet(prev).join(batch.select("source_id"), "source_id", "left_anti").unionByName(batch)
        # One row per configured source: a configuration-sized table.
        out.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, f"v={batch_id}"))

    run_available(states.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return out_dir


def run_run_log_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "run-log-stream")
    stream = read_stream(spark, root, RUN_SCHEMA, "feed_runs.parquet")
    out = run_log_stream(stream, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return spark.read.parquet(latest_version(spark, out))
