"""Approximate dashboards: distinct counts, quantiles, heavy hitters and a membership hint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.operators.analytics import mark_seen, month_of
from ioclake.tables import read

def approx_distinct_indicators(observations: DataFrame, lg_k: int = 14, exact_up_to: int = 1000) -> DataFrame:
    """Estimated distinct indicators per (source, month).

    A mergeable HLL sketch per group (about 0.8% standard error at lg_k=14)
    answers large groups; groups with an estimate of at most ``exact_up_to`` are
    recounted exactly over their own rows only.  Repeated rows never
    change either answer.
    """
    obs = observations.select("source_id", month_of("observed_at").alias("month"), "indicator_id")
    est = obs.groupBy("source_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("indicator_id", lg_k)).alias("estimate")
    )
    small = est.where(F.col("estimate") <= exact_up_to).select("source_id", "month")
    exact = (
        obs.join(small, ["source_id", "month"], "left_semi")
        .groupBy("source_id", "month")
        .agg(F.count_distinct("indicator_id").alias("exact"))
    )
    j = est.join(exact, ["source_id", "month"], "left")
    return j.select("source_id", "month", F.coalesce("exact", "estimate").cast("bigint").alias("estimate"))


def approx_run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 of finished-run duration per source; each value is an observed duration."""
    d = runs.where(F.col("finished_at").isNotNull()).select(
        "source_id", ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000.0).alias("d")
    )
    g = d.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "source_id",
        "runs",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_indicators(observations: DataFrame, share: float = 0.01) -> DataFrame:
    """Indicators holding more than ``share`` of all sightings.

    Counting is a partial (map-side) aggregation, so the hottest indicator
    costs one row per task before the shuffle; the total is a one-row
    aggregate joined back on a constant key.
    """
    counts = observations.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("estimate"))
    total = observations.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
    j = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.where(F.col("estimate") > F.col("n") * share).select("indicator_id", "estimate")


def seen_hint(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Whether each sighting's indicator is stored.

    A join answers this exactly; Spark filters its larger side at run time where that pays.
    """
    return mark_seen(batch, store).select("obs_id", F.col("seen").alias("maybe_seen"))


# ---------------------------------------------------------------- table jobs


def run_approx_distinct_indicators(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_indicators(read(spark, root, "observations"))


def run_approx_run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_run_duration_quantiles(read(spark, root, "feed_runs"))


def run_approx_heavy_indicators(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_indicators(read(spark, root, "observations"))


def run_approx_seen_filter(spark: SparkSession, root: str) -> DataFrame:
    return seen_hint(read(spark, root, "observations"), read(spark, root, "indicators"))
