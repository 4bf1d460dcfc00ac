"""How good the feeds are: who reports first, whose scores drift, what nobody confirms.

The observation log is reduced to one row per indicator and source before
anything else, so a hot indicator costs as many rows as it has sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.operators.analytics import month_of
from ioclake.tables import read

HOUR_US = 3_600_000_000


def exact_medians(counted: DataFrame, key: str, value: str, count: str, width: int) -> DataFrame:
    """``key`` and the exact ``median`` of its whole-number values, each given with its count.

    Coarse steps of ``width`` are counted first; only the values in the steps
    that hold the middle are put in order, so no task sorts all values of a key.
    """
    steps = counted.withColumn("step", F.floor(F.col(value) / width))
    per_step = steps.groupBy(key, "step").agg(F.sum(count).alias("in_step"))
    ordered = Window.partitionBy(key).orderBy("step")
    per_step = per_step.withColumn("upto", F.sum("in_step").over(ordered)).withColumn("total", F.sum("in_step").over(Window.partitionBy(key)))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1

    def holds_middle(size: str) -> F.Column:
        before = F.col("upto") - F.col(size)
        return ((before < low) & (low <= F.col("upto"))) | ((before < high) & (high <= F.col("upto")))

    middle = per_step.where(holds_middle("in_step")).select(key, "step", "total", (F.col("upto") - F.col("in_step")).alias("before"))
    inside = steps.join(middle, [key, "step"])
    inside = inside.withColumn("upto", F.col("before") + F.sum(count).over(Window.partitionBy(key, "step").orderBy(value)))
    return inside.where(holds_middle(count)).groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def source_lead_time(observations: DataFrame) -> DataFrame:
    """Per source: indicators it alone reported or reported first, and the median delay of the others."""
    reports = observations.groupBy("indicator_id", "source_id").agg(F.min(F.unix_micros("observed_at")).alias("at"))
    # As many entries as there are feeds, at most.
    together = reports.groupBy("indicator_id").agg(F.collect_list(F.struct("source_id", "at")).alias("reports"), F.min("at").alias("earliest"))
    each = together.select("reports", "earliest", F.explode("reports").alias("own")).select("*", "own.source_id")
    led = (F.size("reports") > 1) & (F.col("own.at") == F.col("earliest"))
    totals = each.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("indicators"), F.count_if(F.size("reports") == 1).alias("sole"), F.count_if(led).alias("reported_first")
    )
    others = F.filter("reports", lambda r: r["source_id"] != F.col("source_id"))
    delays = each.where(led).select("source_id", "earliest", F.explode(others).alias("other"))
    delays = delays.groupBy("source_id", (F.col("other.at") - F.col("earliest")).alias("delay")).agg(F.count(F.lit(1)).alias("pairs"))
    medians = exact_medians(delays, "source_id", "delay", "pairs", HOUR_US)
    return totals.join(medians, "source_id", "left").select(
        "source_id", "indicators", "sole", "reported_first", (F.col("median") / 1_000_000).alias("median_delay_seconds")
    )


def confidence_drift(observations: DataFrame) -> DataFrame:
    """Each source's monthly confidence against all sources' for the same indicators, and its change since the month before."""
    # Stored copies of a sighting differ in obs_id alone; a digest stands for the record's text.
    once = observations.select(
        "indicator_id", "source_id", "feed_run_id", "observed_at", "tlp", "confidence", F.unhex(F.sha2("raw", 256)).alias("record")
    ).distinct()
    scores = once.groupBy(month_of("observed_at").alias("month"), "indicator_id", "source_id").agg(F.avg("confidence").alias("score"))
    same = Window.partitionBy("month", "indicator_id")
    shared = scores.withColumn("cross", F.avg("score").over(same)).withColumn("sources", F.count(F.lit(1)).over(same)).where("sources > 1")
    monthly = shared.groupBy("source_id", "month").agg(
        F.count(F.lit(1)).alias("indicators"),
        F.avg("score").alias("mean_confidence"),
        F.stddev_pop("score").alias("spread"),
        F.avg("cross").alias("cross_mean"),
    )
    monthly = monthly.withColumn("difference", F.col("mean_confidence") - F.col("cross_mean"))
    before = F.lag("difference").over(Window.partitionBy("source_id").orderBy("month"))
    return monthly.withColumn("drift", F.col("difference") - before).select(
        "source_id", "month", "indicators", "mean_confidence", F.round("spread", 6).alias("spread"), "cross_mean",
        F.round("difference", 6).alias("difference"), F.round("drift", 6).alias("drift"),
    )


def indicator_decay(indicators: DataFrame, observations: DataFrame, days: int = 30, as_of: dt.datetime | None = None) -> DataFrame:
    """Stored indicators that one source alone saw and that nobody saw again within ``days``.

    ``as_of`` defaults to the latest observation; later ones do not count.
    """
    if as_of is None:
        latest = observations.agg(F.max(F.unix_micros("observed_at"))).first()[0]
        now = F.timestamp_micros(F.lit(latest).cast("long"))
    else:
        now = F.lit(as_of).cast("timestamp")
    seen = observations.where(F.col("observed_at") <= now).select("indicator_id", "source_id", "observed_at")
    until = F.col("first_observed") + F.make_interval(days=F.lit(days))
    lone = seen.groupBy("indicator_id").agg(
        F.min("source_id").alias("source_id"), F.max("source_id").alias("last_source"),
        F.min("observed_at").alias("first_observed"), F.max("observed_at").alias("last_observed"),
    ).where((F.col("source_id") == F.col("last_source")) & (until <= now))
    # Only indicators that were seen again at all need a look at their single sightings.
    later = lone.where("last_observed > first_observed").select("indicator_id", "first_observed")
    soon = seen.select("indicator_id", "observed_at").join(later, "indicator_id")
    soon = soon.where((F.col("observed_at") > F.col("first_observed")) & (F.col("observed_at") <= until)).select("indicator_id").distinct()
    decayed = lone.join(soon, "indicator_id", "left_anti").withColumnRenamed("indicator_id", "id")
    return indicators.select("id", "type", "value").join(decayed, "id").drop("last_source")


def feed_yield(normalized: DataFrame, enriched: DataFrame, indicators: DataFrame, order: list[str]) -> DataFrame:
    """What became of each source's records per month: new, repeat, dropped, or the reason of their rejection.

    ``normalized`` holds all records, ``enriched`` those that were not
    rejected.  ``order`` decides which record brought a new indicator first.
    """
    month = month_of("fetched_at").alias("month")

    def tally(rows: DataFrame, outcome: F.Column) -> DataFrame:
        return rows.groupBy("source_id", month, outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))

    rejected = tally(normalized.where("reason is not null"), F.col("reason"))
    dropped = tally(enriched.where("drop_reason is not null"), F.lit("dropped"))
    kept = enriched.where("drop_reason is null")
    firsts = kept.groupBy("id").agg(F.min(F.struct(*order)).alias("first")).join(indicators.select("id"), "id", "left_anti")
    new = tally(firsts.select("first.*"), F.lit("new"))
    # All kept records that are not new are repeats.
    repeats = tally(kept, F.lit("repeat")).unionByName(new.select("source_id", "month", F.lit("repeat").alias("outcome"), (-F.col("records")).alias("records")))
    repeats = repeats.groupBy("source_id", "month", "outcome").agg(F.sum("records").alias("records")).where("records > 0")
    outcomes = rejected.unionByName(dropped).unionByName(new).unionByName(repeats)
    return outcomes.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("source_id", "month")))


# ---------------------------------------------------------------- table jobs


def run_source_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return source_lead_time(read(spark, root, "observations"))


def run_confidence_drift(spark: SparkSession, root: str) -> DataFrame:
    return confidence_drift(read(spark, root, "observations"))


def run_indicator_decay(spark: SparkSession, root: str, days: int = 30, as_of: dt.datetime | None = None) -> DataFrame:
    return indicator_decay(read(spark, root, "indicators"), read(spark, root, "observations"), days, as_of)


# ---------------------------------------------------------------- reference SQL

SOURCE_LEAD_TIME_SQL = """
WITH r AS (SELECT indicator_id, source_id, epoch_us(min(observed_at)) AS t FROM observations GROUP BY ALL),
     f AS (SELECT *, min(t) OVER (PARTITION BY indicator_id) AS e, count(*) OVER (PARTITION BY indicator_id) AS n FROM r),
     d AS (SELECT a.source_id, median(b.t - a.t) / 1000000.0 AS m
           FROM f a JOIN r b ON a.indicator_id = b.indicator_id AND a.source_id <> b.source_id
           WHERE a.t = a.e GROUP BY a.source_id)
SELECT f.source_id, count(*) AS indicators, count(*) FILTER (n = 1) AS sole,
       count(*) FILTER (n > 1 AND t = e) AS reported_first, CAST(any_value(d.m) AS DOUBLE) AS median_delay_seconds
FROM f LEFT JOIN d ON d.source_id = f.source_id GROUP BY f.source_id
"""

CONFIDENCE_DRIFT_SQL = """
WITH o AS (SELECT DISTINCT indicator_id, source_id, feed_run_id, observed_at, tlp, confidence, raw FROM observations),
     s AS (SELECT strftime(timezone('UTC', observed_at), '%Y-%m') AS month, indicator_id, source_id, avg(confidence) AS score
           FROM o GROUP BY ALL),
     x AS (SELECT *, avg(score) OVER w AS c, count(*) OVER w AS n FROM s WINDOW w AS (PARTITION BY month, indicator_id)),
     m AS (SELECT source_id, month, count(*) AS indicators, avg(score) AS mean_confidence, stddev_pop(score) AS spread,
                  avg(c) AS cross_mean, avg(score) - avg(c) AS difference
           FROM x WHERE n > 1 GROUP BY source_id, month)
SELECT source_id, month, indicators, mean_confidence, round(spread, 6), cross_mean, round(difference, 6),
       round(difference - lag(difference) OVER (PARTITION BY source_id ORDER BY month), 6) AS drift
FROM m
"""

# Not seen again within 30 days, as of the latest observation.
INDICATOR_DECAY_SQL = """
WITH f AS (SELECT *, min(observed_at) OVER (PARTITION BY indicator_id) AS first_observed FROM observations),
     g AS (SELECT indicator_id, min(source_id) AS source_id, first_observed, max(observed_at) AS last_observed
           FROM f GROUP BY indicator_id, first_observed
           HAVING count(DISTINCT source_id) = 1
              AND count(*) FILTER (observed_at > first_observed AND observed_at <= first_observed + INTERVAL 30 DAY) = 0
              AND first_observed + INTERVAL 30 DAY <= (SELECT max(observed_at) FROM observations))
SELECT i.id, i.type, i.value, g.source_id, g.first_observed, g.last_observed FROM indicators i JOIN g ON g.indicator_id = i.id
"""
