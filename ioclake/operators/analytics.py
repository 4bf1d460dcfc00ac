"""Corroboration, sharing-level and history analytics over the observation log.

Every aggregate is written so that the map side reduces first: a hot
indicator that holds a large share of all sightings collapses to one partial
row per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.functions.tlp import TLP_LEVELS, tlp_name, tlp_rank
from ioclake.tables import broadcast_if_small, read

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def month_of(ts_col: str) -> F.Column:
    """'YYYY-MM' of a timestamp in UTC."""
    return F.date_format(F.col(ts_col), "yyyy-MM")


def effective_tlp(observations: DataFrame) -> DataFrame:
    """Strictest ranked level per indicator and how many sources gave it."""
    ranked = observations.select("indicator_id", "source_id", tlp_rank("tlp").alias("rank")).where(
        F.col("rank").isNotNull()
    )
    per_rank = ranked.groupBy("indicator_id", "rank").agg(F.count_distinct("source_id").alias("n"))
    best = per_rank.groupBy("indicator_id").agg(F.max_by(F.struct("rank", "n"), "rank").alias("b"))
    return best.select(
        "indicator_id",
        tlp_name(F.col("b.rank")).alias("effective_tlp"),
        F.col("b.n").cast("bigint").alias("sources"),
    )


def corroboration(observations: DataFrame) -> DataFrame:
    """Sources, sightings, runs and time span behind each indicator."""
    return observations.groupBy("indicator_id").agg(
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("feed_run_id").alias("distinct_runs"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
        F.max("confidence").alias("max_confidence"),
    ).select(
        "indicator_id",
        F.size("source_ids").cast("bigint").alias("sources"),
        "sightings",
        F.col("distinct_runs").cast("bigint").alias("distinct_runs"),
        "source_ids",
        "first_observed",
        "last_observed",
        "max_confidence",
    )


def strictest_tlp_pairs(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per observation with a stored indicator: both ranks and the stricter level."""
    ind = indicators.select(F.col("id").alias("indicator_id"), F.col("tlp").alias("store_tlp"))
    j = observations.select("obs_id", "indicator_id", "tlp").join(ind, "indicator_id")
    obs_rank, store_rank = tlp_rank("tlp"), tlp_rank("store_tlp")
    return j.select(
        "obs_id",
        obs_rank.alias("obs_rank"),
        store_rank.alias("store_rank"),
        tlp_name(F.greatest(obs_rank, store_rank)).alias("strictest"),
    )


def source_overlap(observations: DataFrame) -> DataFrame:
    """Shared indicators and Jaccard index for every pair of sources.

    Instead of joining the observation log with itself, each indicator is
    reduced to the sorted set of its sources; identical sets are counted once
    and only then expanded into source pairs, so the pair work is bounded by
    the number of distinct source sets, not by the number of indicators.
    """
    pairs_src = observations.select("indicator_id", "source_id").distinct()
    sets = pairs_src.groupBy("indicator_id").agg(F.sort_array(F.collect_set("source_id")).alias("srcs"))
    sigs = sets.where(F.size("srcs") > 1).groupBy("srcs").agg(F.count(F.lit(1)).alias("n"))
    pairs = sigs.select(
        F.explode(
            F.flatten(
                F.transform(
                    "srcs",
                    lambda x, i: F.transform(
                        F.slice(F.col("srcs"), i + 2, F.size("srcs")), lambda y: F.struct(x.alias("a"), y.alias("b"))
                    ),
                )
            )
        ).alias("p"),
        "n",
    )
    shared = pairs.groupBy(F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b")).agg(
        F.sum("n").alias("shared")
    )
    sizes = pairs_src.groupBy("source_id").agg(F.count(F.lit(1)).alias("size"))
    sa = sizes.select(F.col("source_id").alias("source_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("source_id").alias("source_b"), F.col("size").alias("size_b"))
    out = shared.join(sa, "source_a").join(sb, "source_b")
    return out.select(
        "source_a",
        "source_b",
        F.col("shared").cast("bigint").alias("shared"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def top_corroborated(observations: DataFrame, indicators: DataFrame, k: int = 100) -> DataFrame:
    """The k indicators backed by the most distinct sources, then most sightings."""
    per = observations.groupBy("indicator_id").agg(
        F.count_distinct("source_id").cast("bigint").alias("sources"),
        F.count(F.lit(1)).alias("sightings"),
    )
    top = per.orderBy(F.desc("sources"), F.desc("sightings"), F.asc("indicator_id")).limit(k)
    # At most k rows: safe to broadcast into the join with the store.
    ind = indicators.select(F.col("id").alias("indicator_id"), "type", "value")
    joined = F.broadcast(top).join(ind, "indicator_id", "left")
    w = Window.orderBy(F.desc("sources"), F.desc("sightings"), F.asc("indicator_id"))
    return joined.select(
        F.row_number().over(w).cast("int").alias("rank"), "indicator_id", "sources", "sightings", "type", "value"
    )


def new_indicators_per_run(observations: DataFrame, runs: DataFrame) -> DataFrame:
    """Sightings per run and how many indicators the run reported first."""
    first = observations.groupBy("indicator_id").agg(
        F.min(F.struct("observed_at", "obs_id", "feed_run_id")).alias("f")
    )
    new_per_run = first.groupBy(F.col("f.feed_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("new_indicators"))
    sightings = observations.groupBy(F.col("feed_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("sightings"))
    out = runs.select("run_id", "source_id").join(sightings, "run_id", "left").join(new_per_run, "run_id", "left")
    return out.select(
        "run_id",
        "source_id",
        F.coalesce("sightings", F.lit(0)).cast("bigint").alias("sightings"),
        F.coalesce("new_indicators", F.lit(0)).cast("bigint").alias("new_indicators"),
    )


def monthly_sightings_by_type(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Sightings, distinct indicators and sources per month and indicator type."""
    # Reduce the log to (month, indicator, source) before joining the store, so
    # a hot indicator costs one row per month and source, not one per sighting.
    pre = observations.groupBy(month_of("observed_at").alias("month"), "indicator_id", "source_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    ind = indicators.select(F.col("id").alias("indicator_id"), "type")
    j = pre.join(ind, "indicator_id", "left").withColumn("type", F.coalesce("type", F.lit("unknown")))
    return j.groupBy("month", "type").agg(
        F.sum("n").cast("bigint").alias("sightings"),
        F.count_distinct("indicator_id").cast("bigint").alias("indicators"),
        F.count_distinct("source_id").cast("bigint").alias("sources"),
    )


def replayed_sightings(observations: DataFrame) -> DataFrame:
    """Groups of identical sightings stored more than once, and the copy to keep."""
    keys = ["indicator_id", "source_id", "feed_run_id", "observed_at", "tlp", "confidence", "raw"]
    g = observations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("obs_id")).alias("ids")
    ).where(F.col("copies") >= 2)
    return g.select(
        "indicator_id",
        "feed_run_id",
        "observed_at",
        "copies",
        F.element_at("ids", 1).alias("keep_obs_id"),
        F.slice("ids", 2, F.size("ids")).alias("extra_obs_ids"),
    )


def late_sightings(observations: DataFrame, runs: DataFrame, slack_seconds: int = 3600) -> DataFrame:
    """Sightings observed well before the run that stored them started."""
    r = runs.select(F.col("run_id").alias("feed_run_id"), "started_at")
    j = observations.select("obs_id", "feed_run_id", "source_id", "observed_at").join(r, "feed_run_id")
    lag_us = F.unix_micros("started_at") - F.unix_micros("observed_at")
    return j.where(lag_us > F.lit(slack_seconds).cast("long") * 1_000_000).select(
        "obs_id", "feed_run_id", "source_id", F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds")
    )


def tlp_leak_audit(observations: DataFrame, sinks: DataFrame) -> DataFrame:
    """Sightings a sink would get by their own level that a stricter source forbids."""
    eff = effective_tlp(observations).select(
        "indicator_id", "effective_tlp", tlp_rank("effective_tlp").alias("eff_rank")
    )
    obs = observations.select(
        "obs_id", "indicator_id", F.col("tlp").alias("obs_tlp"), tlp_rank("tlp").alias("obs_rank")
    ).where(F.col("obs_rank").isNotNull())
    stricter = obs.join(eff, "indicator_id").where(F.col("eff_rank") > F.col("obs_rank"))
    allowed = broadcast_if_small(sink_rank_grid(sinks))
    j = stricter.join(allowed, stricter.obs_rank == allowed["rank"]).where(F.col("eff_rank") > F.col("max_rank"))
    return j.select("obs_id", "sink_id", "indicator_id", "obs_tlp", "effective_tlp")


def sink_rank_grid(sinks: DataFrame) -> DataFrame:
    """One row per (enabled sink, rank it may receive): turns 'rank <= limit' into an equi-join key."""
    ranks = F.array(*[F.lit(i) for i in range(len(TLP_LEVELS))])
    s = sinks.where(F.col("enabled")).select("sink_id", "kind", tlp_rank("max_tlp").alias("max_rank"))
    return s.select("sink_id", "kind", "max_rank", F.explode(F.filter(ranks, lambda r: r <= F.col("max_rank"))).alias("rank"))


def mark_seen(batch: DataFrame, indicators: DataFrame) -> DataFrame:
    """Flag sightings whose indicator is already stored; never drops or repeats a row."""
    known = indicators.select(F.col("id").alias("indicator_id")).distinct().withColumn("seen", F.lit(True))
    return batch.select("obs_id", "indicator_id").join(known, "indicator_id", "left").select(
        "obs_id", "indicator_id", F.coalesce("seen", F.lit(False)).alias("seen")
    )


def count_by_type(indicators: DataFrame) -> DataFrame:
    return indicators.groupBy("type", "tlp").agg(
        F.count(F.lit(1)).alias("indicators"), F.avg("confidence").cast("double").alias("avg_confidence")
    )


def indicators_with_tag(indicators: DataFrame, tag: str = "c2") -> DataFrame:
    return indicators.where(F.array_contains("tags", tag)).select("id", "type", "value", "tags")


def search_values(indicators: DataFrame, text: str, ind_type: str | None = None) -> DataFrame:
    """Case-insensitive literal substring search over stored values."""
    if not text:
        raise ValueError("search text must be non-empty")
    cond = F.lower("value").contains(F.lower(F.lit(text)))
    if ind_type is not None:
        cond = cond & (F.col("type") == ind_type)
    return indicators.where(cond).select("id", "type", "value")


def trigrams(c: F.Column) -> F.Column:
    """Trigram set: lower, split at non-alphanumerics, pad '  w ', all 3-grams."""
    words = F.filter(F.split(F.lower(c), r"(?U)[^\p{L}\p{N}]+"), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def similar_values_trigram(indicators: DataFrame, text: str, threshold: float = 0.3) -> DataFrame:
    """Stored values whose trigram similarity to ``text`` reaches the threshold."""
    q = trigrams(F.lit(text))
    t = indicators.select("id", "value", trigrams(F.col("value")).alias("g"))
    inter = F.size(F.array_intersect("g", q))
    union = F.size(F.array_union("g", q))
    sim = F.when(union == 0, F.lit(0.0)).otherwise(inter / union).cast("double")
    return t.select("id", "value", sim.alias("similarity")).where(F.col("similarity") >= threshold)


def expired_indicators(indicators: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_age_days: int = 90) -> DataFrame:
    as_of_c = F.lit(as_of).cast("timestamp")
    ended = F.col("valid_until").isNotNull() & (F.col("valid_until") < as_of_c)
    stale = F.col("last_seen_by_us") < as_of_c - F.make_interval(days=F.lit(max_age_days))
    reason = F.when(ended, F.lit("validity_ended")).when(stale, F.lit("not_seen"))
    return indicators.select("id", "type", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- table jobs


def run_effective_tlp(spark: SparkSession, root: str) -> DataFrame:
    return effective_tlp(read(spark, root, "observations"))


def run_corroboration(spark: SparkSession, root: str) -> DataFrame:
    return corroboration(read(spark, root, "observations"))


def run_strictest_tlp(spark: SparkSession, root: str) -> DataFrame:
    return strictest_tlp_pairs(read(spark, root, "observations"), read(spark, root, "indicators"))


def run_source_overlap(spark: SparkSession, root: str) -> DataFrame:
    return source_overlap(read(spark, root, "observations"))


def run_top_corroborated(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return top_corroborated(read(spark, root, "observations"), read(spark, root, "indicators"), k)


def run_new_indicators_per_run(spark: SparkSession, root: str) -> DataFrame:
    return new_indicators_per_run(read(spark, root, "observations"), read(spark, root, "feed_runs"))


def run_monthly_sightings_by_type(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sightings_by_type(read(spark, root, "observations"), read(spark, root, "indicators"))


def run_replayed_sightings(spark: SparkSession, root: str) -> DataFrame:
    return replayed_sightings(read(spark, root, "observations"))


def run_late_sightings(spark: SparkSession, root: str, slack_seconds: int = 3600) -> DataFrame:
    return late_sightings(read(spark, root, "observations"), read(spark, root, "feed_runs"), slack_seconds)


def run_tlp_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    return tlp_leak_audit(read(spark, root, "observations"), broadcast_if_small(read(spark, root, "sinks")))


def run_mark_seen(spark: SparkSession, root: str) -> DataFrame:
    return mark_seen(read(spark, root, "observations"), read(spark, root, "indicators"))


def run_count_by_type(spark: SparkSession, root: str) -> DataFrame:
    return count_by_type(read(spark, root, "indicators"))


def run_indicators_with_tag(spark: SparkSession, root: str, tag: str = "c2") -> DataFrame:
    return indicators_with_tag(read(spark, root, "indicators"), tag)


def run_search_values(spark: SparkSession, root: str, text: str = "invoice", ind_type: str | None = None) -> DataFrame:
    return search_values(read(spark, root, "indicators"), text, ind_type)


def run_similar_values_trigram(
    spark: SparkSession, root: str, text: str = "invoice-falcon.com", threshold: float = 0.3
) -> DataFrame:
    return similar_values_trigram(read(spark, root, "indicators"), text, threshold)


def run_expired_indicators(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, max_age_days: int = 90) -> DataFrame:
    return expired_indicators(read(spark, root, "indicators"), as_of, max_age_days)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of the queries above return, over the
# tables registered as views under their own names; tests run them in DuckDB
# and compare the results with the DataFrame operators.

TLP_RANK_SQL = "CASE {col} WHEN 'CLEAR' THEN 0 WHEN 'GREEN' THEN 1 WHEN 'AMBER' THEN 2 WHEN 'AMBER+STRICT' THEN 3 WHEN 'RED' THEN 4 END"

COUNT_BY_TYPE_SQL = """
SELECT type, tlp, count(*) AS indicators, CAST(avg(confidence) AS DOUBLE) AS avg_confidence
FROM indicators GROUP BY type, tlp
"""

CORROBORATION_SQL = """
SELECT indicator_id,
       count(DISTINCT source_id) AS sources,
       count(*) AS sightings,
       count(DISTINCT feed_run_id) AS distinct_runs,
       list_sort(list(DISTINCT source_id)) AS source_ids,
       min(observed_at) AS first_observed,
       max(observed_at) AS last_observed,
       max(confidence) AS max_confidence
FROM observations GROUP BY indicator_id
"""

EFFECTIVE_TLP_SQL = f"""
WITH ranked AS (
  SELECT indicator_id, source_id, {TLP_RANK_SQL.format(col="tlp")} AS rk FROM observations
), top AS (
  SELECT indicator_id, max(rk) AS rk FROM ranked WHERE rk IS NOT NULL GROUP BY indicator_id
)
SELECT t.indicator_id,
       CASE t.rk WHEN 0 THEN 'CLEAR' WHEN 1 THEN 'GREEN' WHEN 2 THEN 'AMBER' WHEN 3 THEN 'AMBER+STRICT' ELSE 'RED' END
         AS effective_tlp,
       count(DISTINCT r.source_id) AS sources
FROM top t JOIN ranked r ON r.indicator_id = t.indicator_id AND r.rk = t.rk
GROUP BY t.indicator_id, t.rk
"""

INDICATORS_WITH_C2_TAG_SQL = """
SELECT id, type, value, tags FROM indicators WHERE list_contains(tags, 'c2')
"""

MONTHLY_SIGHTINGS_BY_TYPE_SQL = """
SELECT strftime(timezone('UTC', o.observed_at), '%Y-%m') AS month,
       coalesce(i.type, 'unknown') AS type,
       count(*) AS sightings,
       count(DISTINCT o.indicator_id) AS indicators,
       count(DISTINCT o.source_id) AS sources
FROM observations o LEFT JOIN indicators i ON o.indicator_id = i.id
GROUP BY 1, 2
"""

SOURCE_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT source_id, indicator_id FROM observations),
     n AS (SELECT source_id, count(*) AS n FROM s GROUP BY source_id),
     p AS (SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared
           FROM s a JOIN s b ON a.indicator_id = b.indicator_id AND a.source_id < b.source_id
           GROUP BY 1, 2)
SELECT p.source_a, p.source_b, p.shared,
       CAST(p.shared AS DOUBLE) / (na.n + nb.n - p.shared) AS jaccard
FROM p JOIN n na ON na.source_id = p.source_a JOIN n nb ON nb.source_id = p.source_b
"""

REPLAYED_SIGHTINGS_SQL = """
SELECT indicator_id, feed_run_id, observed_at, count(*) AS copies, min(obs_id) AS keep_obs_id,
       list_sort(list(obs_id))[2:] AS extra_obs_ids
FROM observations
GROUP BY indicator_id, source_id, feed_run_id, observed_at, tlp, confidence, raw
HAVING count(*) >= 2
"""

LATE_SIGHTINGS_HOUR_SQL = """
SELECT o.obs_id, o.feed_run_id, o.source_id,
       (epoch_us(r.started_at) - epoch_us(o.observed_at)) // 1000000 AS lag_seconds
FROM observations o JOIN feed_runs r ON o.feed_run_id = r.run_id
WHERE o.observed_at < r.started_at - INTERVAL 1 HOUR
"""

MARK_SEEN_SQL = """
SELECT o.obs_id, o.indicator_id, o.indicator_id IN (SELECT id FROM indicators) AS seen
FROM observations o
"""

NEW_INDICATORS_PER_RUN_SQL = """
WITH firsts AS (
  SELECT feed_run_id, row_number() OVER (PARTITION BY indicator_id ORDER BY observed_at, obs_id) AS rn FROM observations
), n AS (
  SELECT feed_run_id, count(*) AS new_indicators FROM firsts WHERE rn = 1 GROUP BY feed_run_id
), s AS (
  SELECT feed_run_id, count(*) AS sightings FROM observations GROUP BY feed_run_id
)
SELECT r.run_id, r.source_id, coalesce(s.sightings, 0) AS sightings, coalesce(n.new_indicators, 0) AS new_indicators
FROM feed_runs r LEFT JOIN s ON s.feed_run_id = r.run_id LEFT JOIN n ON n.feed_run_id = r.run_id
"""

TOP_100_CORROBORATED_SQL = """
WITH per AS (
  SELECT indicator_id, count(DISTINCT source_id) AS sources, count(*) AS sightings FROM observations GROUP BY indicator_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY sources DESC, sightings DESC, indicator_id ASC) AS INTEGER) AS rank FROM per
)
SELECT t.rank, t.indicator_id, t.sources, t.sightings, i.type, i.value
FROM ranked t LEFT JOIN indicators i ON i.id = t.indicator_id
WHERE t.rank <= 100
"""

# As of 2026-07-01T00:00:00Z (1782864000 s) with a 90-day age limit (1775088000 s).
EXPIRED_INDICATORS_JULY_2026_SQL = """
SELECT id, type, value,
       CASE WHEN valid_until IS NOT NULL AND epoch_us(valid_until) < 1782864000000000 THEN 'validity_ended'
            ELSE 'not_seen' END AS reason
FROM indicators
WHERE (valid_until IS NOT NULL AND epoch_us(valid_until) < 1782864000000000)
   OR epoch_us(last_seen_by_us) < 1775088000000000
"""

# Sightings a sink would take by their own level although another source's level forbids it.
TLP_LEAK_AUDIT_SQL = f"""
WITH ranked AS (
  SELECT obs_id, indicator_id, tlp, {TLP_RANK_SQL.format(col="tlp")} AS rk FROM observations
), eff AS (
  SELECT indicator_id, max(rk) AS erk FROM ranked WHERE rk IS NOT NULL GROUP BY indicator_id
)
SELECT r.obs_id, s.sink_id, r.indicator_id, r.tlp AS obs_tlp,
       CASE e.erk WHEN 0 THEN 'CLEAR' WHEN 1 THEN 'GREEN' WHEN 2 THEN 'AMBER' WHEN 3 THEN 'AMBER+STRICT' ELSE 'RED' END
         AS effective_tlp
FROM ranked r JOIN eff e ON e.indicator_id = r.indicator_id
JOIN sinks s ON s.enabled AND r.rk <= {TLP_RANK_SQL.format(col="s.max_tlp")}
WHERE r.rk IS NOT NULL AND e.erk > {TLP_RANK_SQL.format(col="s.max_tlp")}
"""
