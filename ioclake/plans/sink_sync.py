"""Keeping sinks up to date: each gets what changed since its last complete delivery.

An indicator is withdrawn from a sink when a report of a stricter sharing level
has arrived since.  What a sink holds follows from the observation log alone:
the sightings of all runs that had finished by a moment give its content at that
moment.  So the only state of a sink is the moment up to which it is complete,
which moves on when all of its changes were accepted.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.tlp import tlp_rank
from ioclake.operators.analytics import sink_rank_grid
from ioclake.operators.delivery import Send, deliver
from ioclake.operators.store import raw_tags
from ioclake.plans.ordering import global_index
from ioclake.tables import broadcast_if_small, read, scratch_dir, write_table

# For sinks that have had no delivery: before any run.
NEVER = -(1 << 62)
SINCE_SCHEMA = "sink_id string, since timestamp"


def contents(observations: DataFrame, runs: DataFrame, moments: list[int]) -> DataFrame:
    """``indicator_id`` and ``at``, a map from each moment (in microseconds) to confidence, tags and strictest level then."""
    finished = runs.select(F.col("run_id").alias("feed_run_id"), F.unix_micros("finished_at").alias("finished"))
    seen = observations.join(broadcast_if_small(finished.where(F.col("finished") <= max(moments))), "feed_run_id")
    later = F.filter(F.array(*map(F.lit, moments)), lambda moment: moment >= F.col("finished"))
    seen = seen.select("indicator_id", "confidence", "raw", tlp_rank("tlp").alias("rank"), F.struct("observed_at", "obs_id").alias("written"), F.explode(later).alias("moment"))
    then = seen.groupBy("indicator_id", "moment").agg(F.max("confidence").alias("confidence"), F.max_by("raw", "written").alias("raw"), F.max("rank").alias("rank"))
    content = F.struct("confidence", raw_tags(F.col("raw")).alias("tags"), "rank")
    # One entry for each moment.
    return then.groupBy("indicator_id").agg(F.map_from_entries(F.collect_list(F.struct("moment", content))).alias("at"))


def sink_changes(observations: DataFrame, runs: DataFrame, indicators: DataFrame, sinks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each enabled sink must be told to hold the right indicators as of ``as_of``.

    ``sinks`` has a column ``since``, the moment up to which the sink is
    complete, null for a new one.  Columns: ``sink_id``, ``id``, ``change``
    (add, update or withdraw), ``type``, ``value``, ``confidence`` and ``tags``,
    the last two null for what is withdrawn.  Unknown levels of sightings are
    ignored; indicators and sinks with an unknown level give no row.
    """
    spark = observations.sparkSession
    now = spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
    since = sinks.where("enabled").select("sink_id", F.coalesce(F.unix_micros("since"), F.lit(NEVER)).alias("since"))
    # Sinks that were last served together share a moment.
    known = sorted(r.since for r in since.select("since").distinct().collect())
    held = contents(observations, runs, sorted({now, *known}))

    stored = indicators.select(F.col("id").alias("indicator_id"), "type", "value", tlp_rank("tlp").alias("stored_rank")).where("stored_rank is not null")
    held = held.join(stored, "indicator_id")
    held = held.select("*", F.try_element_at("at", F.lit(now)).alias("now"), F.explode(F.array(*map(F.lit, known))).alias("since"))
    held = held.withColumn("before", F.try_element_at("at", F.col("since")))
    for side in ("now", "before"):
        held = held.withColumn(f"{side}_rank", F.when(F.col(side).isNotNull(), F.greatest("stored_rank", f"{side}.rank")))
    grid = broadcast_if_small(sink_rank_grid(sinks).join(since, "sink_id").select("sink_id", "max_rank", "rank", "since"))
    rows = held.withColumn("rank", F.least("now_rank", "before_rank")).join(grid, ["rank", "since"])

    has, had = (F.coalesce(F.col(f"{side}_rank") <= F.col("max_rank"), F.lit(False)) for side in ("now", "before"))
    same = F.col("now.confidence").eqNullSafe(F.col("before.confidence")) & F.col("now.tags").eqNullSafe(F.col("before.tags"))
    change = F.when(has & ~had, "add").when(had & ~has, "withdraw").when(has & had & ~same, "update")
    content = (F.when(has, F.col(f"now.{c}")).alias(c) for c in ("confidence", "tags"))
    return rows.select("sink_id", F.col("indicator_id").alias("id"), change.alias("change"), "type", "value", *content).where("change is not null")


def change_batches(changes: DataFrame, batch_size: int = 500) -> DataFrame:
    """The changes as JSON arrays of at most ``batch_size``, each for one sink: ``sink_id``, ``batch_seq`` and ``body``."""
    item = F.to_json(F.struct("id", "change", "type", "value", "confidence", "tags"), {"ignoreNullFields": "false"})
    rows = global_index(changes.select("sink_id", F.struct("sink_id", "id").alias("place"), item.alias("item")), "place")
    batches = rows.groupBy("sink_id", F.floor(F.col("pos") / batch_size).cast("long").alias("batch_seq")).agg(F.collect_list("item").alias("items"))
    return batches.select("sink_id", "batch_seq", F.concat(F.lit("["), F.array_join("items", ","), F.lit("]")).alias("body"))


def served_until(spark: SparkSession, state: str) -> DataFrame:
    """``sink_id`` and ``since`` of the sinks with a complete delivery, from the folder ``state``, made if missing."""
    path = os.path.join(state, "since")
    spark.createDataFrame([], SINCE_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(SINCE_SCHEMA).parquet(path).groupBy("sink_id").agg(F.max("since").alias("since"))


def sync_sinks(
    observations: DataFrame, runs: DataFrame, indicators: DataFrame, sinks: DataFrame, as_of: dt.datetime,
    open_sender: Callable[[], Send], state: str, batch_size: int = 500, attempts: int = 3,
) -> DataFrame:
    """Deliver each enabled sink's changes up to ``as_of`` and return them.

    The folder ``state`` keeps how far each sink is complete.  A sink that did
    not accept all of its batches stays where it was and gets these changes,
    and what has come since, with the next call.
    """
    spark = observations.sparkSession
    enabled = sinks.where("enabled").drop("since").join(served_until(spark, state), "sink_id", "left")
    changes = write_table(sink_changes(observations, runs, indicators, enabled, as_of), "sink-changes")
    batches = write_table(change_batches(changes, batch_size), "sink-batches")
    outcome = deliver(batches, open_sender, scratch_dir(spark, "sink-answers"), attempts)
    behind = outcome.where("not accepted").select("sink_id").distinct()
    complete = enabled.join(behind, "sink_id", "left_anti").select("sink_id", F.lit(as_of).cast("timestamp").alias("since"))
    complete.write.mode("append").parquet(os.path.join(state, "since"))
    return changes


def run_sync_sinks(spark: SparkSession, root: str, open_sender: Callable[[], Send], as_of: dt.datetime | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Bring all sinks from ``since`` (7 days before) up to ``as_of`` (the end of the latest run)."""
    runs, sinks = read(spark, root, "feed_runs"), read(spark, root, "sinks")
    as_of = as_of or runs.agg(F.max("finished_at")).first()[0]
    state = scratch_dir(spark, "sink-state")
    start = F.lit(since or as_of - dt.timedelta(days=7)).cast("timestamp")
    sinks.select("sink_id", start.alias("since")).write.parquet(os.path.join(state, "since"))
    return sync_sinks(read(spark, root, "observations"), runs, read(spark, root, "indicators"), sinks, as_of, open_sender, state)
