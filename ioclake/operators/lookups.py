"""Point lookups and listings: top-k reads with a total order and a 1-based rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.functions.canonical import with_canonical
from ioclake.functions.ids import indicator_id
from ioclake.tables import read


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """First ``limit`` rows by ``order`` (planned as TakeOrderedAndProject) plus rank."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def lookup_indicators(
    indicators: DataFrame,
    ind_type: str | None = None,
    value: str | None = None,
    ind_id: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Exact-match lookup by type, value and/or id; newest sighting first, at most 1000."""
    limit = min(limit, 1000)
    df = indicators
    for name, v in (("type", ind_type), ("value", value), ("id", ind_id)):
        if v is not None:
            df = df.where(F.col(name) == v)
    df = df.select("id", "type", "value", "confidence", "tlp", "tags", "last_seen_by_us")
    return _ranked(df, [F.desc("last_seen_by_us"), F.asc("id")], limit)


def lookup_indicator_probes(probes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Answer a table of raw probe values at once, after canonicalizing them."""
    p = with_canonical(probes.select("probe_id", "type", "value"), "type", "value", "canon", "_why").select(
        "probe_id", indicator_id(F.col("type"), F.col("canon")).alias("id")
    )
    store = indicators.select("id", "last_seen_by_us", "tlp", F.lit(True).alias("found"))
    return p.join(store, "id", "left").select(
        "probe_id", "id", F.coalesce("found", F.lit(False)).alias("found"), "last_seen_by_us", "tlp"
    )


def recent_runs(runs: DataFrame, source_id: str | None = None, run_id: str | None = None, limit: int = 50) -> DataFrame:
    limit = min(limit, 500)
    df = runs
    if source_id is not None:
        df = df.where(F.col("source_id") == source_id)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    df = df.select("run_id", "source_id", "state", "started_at", "finished_at", "error")
    return _ranked(df, [F.desc("started_at"), F.asc("run_id")], limit)


def list_dead_letters(
    dead_letters: DataFrame,
    source_id: str | None = None,
    dl_id: int | None = None,
    unreplayed: bool = True,
    limit: int = 100,
) -> DataFrame:
    df = dead_letters
    if source_id is not None:
        df = df.where(F.col("source_id") == source_id)
    if dl_id is not None:
        df = df.where(F.col("dl_id") == dl_id)
    if unreplayed:
        df = df.where(F.col("replayed_at").isNull())
    df = df.select("dl_id", "feed_run_id", "source_id", "error_class", "error_msg", "reason", "created_at", "replayed_at")
    return _ranked(df, [F.desc("created_at"), F.desc("dl_id")], limit)


def source_status(sources: DataFrame) -> DataFrame:
    return sources.select(
        "source_id", "name", "plugin", "enabled", F.coalesce("watermark", F.lit("{}")).alias("watermark")
    )


# ---------------------------------------------------------------- table jobs


def run_lookup_indicators(spark: SparkSession, root: str, **params) -> DataFrame:
    return lookup_indicators(read(spark, root, "indicators"), **params)


def run_recent_runs(spark: SparkSession, root: str, **params) -> DataFrame:
    return recent_runs(read(spark, root, "feed_runs"), **params)


def run_list_dead_letters(spark: SparkSession, root: str, **params) -> DataFrame:
    return list_dead_letters(read(spark, root, "dead_letters"), **params)


def run_source_status(spark: SparkSession, root: str) -> DataFrame:
    return source_status(read(spark, root, "feed_sources"))


# ---------------------------------------------------------------- reference SQL
# What the default listings return, as plain SQL over the tables (tests run it in DuckDB).

RECENT_RUNS_SQL = """
SELECT run_id, source_id, state, started_at, finished_at, error, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY started_at DESC, run_id ASC) AS INTEGER) AS rank FROM feed_runs
) WHERE rank <= 50
"""

UNREPLAYED_DEAD_LETTERS_SQL = """
SELECT dl_id, feed_run_id, source_id, error_class, error_msg, reason, created_at, replayed_at, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, dl_id DESC) AS INTEGER) AS rank
  FROM dead_letters WHERE replayed_at IS NULL
) WHERE rank <= 100
"""

SOURCE_STATUS_SQL = """
SELECT source_id, name, plugin, enabled, coalesce(watermark, '{}') AS watermark FROM feed_sources
"""

NEWEST_100_INDICATORS_SQL = """
SELECT id, type, value, confidence, tlp, tags, last_seen_by_us, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY last_seen_by_us DESC, id ASC) AS INTEGER) AS rank FROM indicators
) WHERE rank <= 100
"""
