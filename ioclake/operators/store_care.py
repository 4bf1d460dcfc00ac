"""Care of the indicator store: an audit of its rules, and the withdrawal of a source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.canonical import with_canonical
from ioclake.functions.ids import indicator_id
from ioclake.operators.store import INDICATOR_COLUMNS, consolidate_sightings
from ioclake.tables import read, write_table


def audit_store(indicators: DataFrame, observations: DataFrame) -> DataFrame:
    """One row (indicator_id, problem) for each rule that a stored or observed indicator breaks."""
    stored = with_canonical(indicators, "type", "value", "canonical", "rejected")
    same = indicators.groupBy("type", "value").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    seen = observations.groupBy(F.col("indicator_id").alias("id")).agg(
        F.max("observed_at").alias("last_observed"), F.max("confidence").alias("most_confidence")
    )
    checked = stored.join(same, ["type", "value"], "left").join(seen, "id", "left")
    accepted = F.col("rejected").isNull()
    rules = {
        "not_canonical": ~accepted | (F.col("canonical") != F.col("value")),
        "wrong_id": accepted & (indicator_id(F.col("type"), F.col("canonical")) != F.col("id")),
        "repeated_value": F.col("repeated"),
        "seen_order": F.col("last_seen_by_us") < F.col("first_seen_by_us"),
        "stale_last_seen": F.col("last_observed") > F.col("last_seen_by_us"),
        "low_confidence": F.col("most_confidence") > F.col("confidence"),
    }
    broken = F.array_compact(F.array(*(F.when(rule, F.lit(problem)) for problem, rule in rules.items())))
    problems = checked.select(F.col("id").alias("indicator_id"), F.explode(broken).alias("problem")).distinct()
    missing = seen.join(indicators.select("id"), "id", "left_anti").select("id", F.lit("not_stored"))
    return problems.union(missing)


def retract_source(indicators: DataFrame, observations: DataFrame, source_id: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Withdraw all that a source reported.

    Returns (new store, observation log without the source, ids of removed
    indicators).  Indicators that others reported too are built anew from the
    remaining sightings; those that the source never reported stay as they are.
    """
    withdrawn = F.col("source_id").eqNullSafe(F.lit(source_id))
    remaining = observations.where(~withdrawn)
    touched = observations.where(withdrawn).select("indicator_id").distinct()
    anew = consolidate_sightings(remaining.join(touched, "indicator_id", "left_semi"))
    anew = anew.select("indicator_id", *(F.col(c).alias(f"new_{c}") for c in ("first_seen", "last_seen", "confidence", "tlp", "tags")))
    state = touched.join(anew.withColumn("remains", F.lit(True)), "indicator_id", "left").withColumn("touched", F.lit(True))
    rows = indicators.join(state, indicators["id"] == state["indicator_id"], "left")
    gone = F.col("touched").isNotNull() & F.col("remains").isNull()
    rebuilt = {
        "first_seen_by_us": "new_first_seen", "last_seen_by_us": "new_last_seen", "confidence": "new_confidence",
        "tlp": "new_tlp", "tags": "new_tags",
    }
    store = rows.where(~gone).select(
        *(F.when(F.col("remains"), F.col(rebuilt[c])).otherwise(F.col(c)).alias(c) if c in rebuilt else F.col(c) for c in INDICATOR_COLUMNS)
    )
    return store, remaining, rows.where(gone).select("id")


# ---------------------------------------------------------------- table jobs


def run_audit_store(spark: SparkSession, root: str) -> DataFrame:
    return audit_store(read(spark, root, "indicators"), read(spark, root, "observations"))


def run_retract_source(spark: SparkSession, root: str, source_id: str | None = None) -> DataFrame:
    """Write the store, the log and the list of removed indicators; by default for the busiest source."""
    observations = read(spark, root, "observations")
    if source_id is None:
        busiest = observations.groupBy("source_id").count().orderBy(F.desc("count"), "source_id").first()
        source_id = busiest["source_id"] if busiest else None
    store, log, removed = retract_source(read(spark, root, "indicators"), observations, source_id)
    write_table(log, "retracted-observations")
    write_table(removed, "retracted-indicators")
    return write_table(store, "indicators")
