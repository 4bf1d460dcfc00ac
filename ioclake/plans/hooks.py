"""Ingest of feeds that need a parser, normalizer or enrichers of the user's own.

Every hook is a function on columns.  Hooks made of Spark functions stay in the
JVM; ``python_parser``, ``python_normalizer`` and ``python_enricher`` turn plain
Python functions into hooks, which run on Arrow batches.

========== =================== ==================================================
hook       takes               gives
========== =================== ==================================================
parser     a payload's bytes   struct of ``records`` (strings), or null records
                               with an ``error`` and its ``traceback``
normalizer a record            array of structs with ``type`` and ``value``, and
                               ``confidence`` and ``tags`` if it knows them
enricher   an indicator struct the indicator, changed or not, or null to drop it
========== =================== ==================================================

Canonical forms and ids are not left to the hooks: the job derives them from
what the normalizer and the enrichers give.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.functions.canonical import with_canonical
from ioclake.functions.ids import indicator_id
from ioclake.functions.text import refang
from ioclake.operators.network import append_tag, is_private_ip
from ioclake.operators.store import INDICATOR_COLUMNS
from ioclake.plans.ingest import IngestResult, merged_result, write_ingest_outputs, write_runs
from ioclake.sources.extract import line_matches
from ioclake.sources.parsers import decoded_payloads, split_lines
from ioclake.sources.payloads import dead_letter_rows
from ioclake.tables import read, scratch_dir, stage_cut

Hook = Callable[[Column], Column]

INDICATOR = "struct<type: string, value: string, confidence: int, severity: string, tlp: string, tags: array<string>>"
FOUND = "array<struct<type: string, value: string, confidence: int, tags: array<string>>>"
PARSED = "struct<records: array<string>, error: string, traceback: string>"

_TAGS = pa.list_(pa.string())
_FOUND = pa.list_(pa.struct([("type", pa.string()), ("value", pa.string()), ("confidence", pa.int32()), ("tags", _TAGS)]))
_INDICATOR = pa.struct([("type", pa.string()), ("value", pa.string()), ("confidence", pa.int32()), ("severity", pa.string()), ("tlp", pa.string()), ("tags", _TAGS)])
_PARSED = pa.struct([("records", pa.list_(pa.string())), ("error", pa.string()), ("traceback", pa.string())])


def parsed(records: Column) -> Column:
    """What a parser made of Spark functions gives; null records mean that the payload cannot be parsed."""
    error = F.when(records.isNull(), F.lit("the parser found no records in the payload"))
    return F.struct(records.alias("records"), error.alias("error"), F.lit(None).cast("string").alias("traceback"))


def python_parser(parse: Callable[[bytes], Iterable[str]]) -> Hook:
    """Parser from a Python function.  Whatever it raises makes the payload a dead letter and leaves the job running."""

    def one(data: bytes | None) -> dict | None:
        try:
            return None if data is None else {"records": list(parse(data))}
        except Exception as error:
            return {"error": str(error) or type(error).__name__, "traceback": traceback.format_exc()}

    @F.arrow_udf(PARSED)
    def run(payloads: pa.Array) -> pa.Array:
        return pa.array([one(p) for p in payloads.to_pylist()], _PARSED)

    return run


def python_normalizer(normalize: Callable[[str], Iterable[dict]]) -> Hook:
    """Normalizer from a Python function that gives a dict for each indicator of a record."""

    @F.arrow_udf(FOUND)
    def run(records: pa.Array) -> pa.Array:
        return pa.array([None if r is None else list(normalize(r)) for r in records.to_pylist()], _FOUND)

    return run


def python_enricher(enrich: Callable[[dict], dict | None]) -> Hook:
    """Enricher from a Python function on one indicator, given as a dict."""

    @F.arrow_udf(INDICATOR)
    def run(indicators: pa.Array) -> pa.Array:
        return pa.array([None if i is None else enrich(i) for i in indicators.to_pylist()], _INDICATOR)

    return run


def normalize_with(records: DataFrame, normalizer: Hook) -> DataFrame:
    """Sightings of ``records``, with a reason where one is rejected.

    An indicator that a record names several times counts once, as first named.
    A record without indicators keeps one row, whose reason is ``missing_value``.
    """
    found = records.select("*", F.posexplode_outer(normalizer(F.col("raw"))).alias("_place", "_found"))
    known = found.schema["_found"].dataType.names

    def given(name: str, kind: str) -> Column:
        return F.col(f"_found.{name}") if name in known else F.lit(None).cast(kind)

    d = found.withColumns({"type": F.col("_found.type"), "_given": F.col("_found.value")})
    d = with_canonical(d, "type", "_given", "value", "_why")
    reason = F.when(F.col("_given").isNull(), "missing_value").when(F.col("_why") == "unknown_type", "unknown_type").when(F.col("_why").isNotNull(), "invalid_value")
    d = d.select(
        *records.columns, "type", "value", "_place",
        indicator_id(F.col("type"), F.col("value")).alias("id"),
        F.coalesce(given("confidence", "int"), "confidence_default", F.lit(50)).alias("confidence"),
        F.lit("info").alias("severity"),
        F.coalesce("tlp_default", F.lit("AMBER")).alias("tlp"),
        F.coalesce(given("tags", "array<string>"), F.array().cast("array<string>")).alias("tags"),
        reason.alias("reason"),
    )
    same = Window.partitionBy("payload_id", "record_seq", F.coalesce("id", F.col("_place").cast("string"))).orderBy("_place")
    return d.withColumn("_repeat", F.row_number().over(same)).where("_repeat = 1").drop("_repeat", "_place")


def enrich_with(sightings: DataFrame, enrichers: dict[str, Hook]) -> DataFrame:
    """Pass sightings through named enrichers in order; ``drop_reason`` names the one that dropped a sighting.

    No later enricher sees a dropped sighting.
    """
    fields = ["type", "value", "confidence", "severity", "tlp", "tags"]
    d = sightings.withColumns({"_now": F.struct(*fields), "drop_reason": F.lit(None).cast("string")})
    for name, enrich in enrichers.items():
        d = d.withColumn("_next", F.when(F.col("_now").isNotNull(), enrich(F.col("_now"))))
        dropped = F.when(F.col("_now").isNotNull() & F.col("_next").isNull(), F.lit(name))
        d = d.withColumn("drop_reason", F.coalesce("drop_reason", dropped)).withColumn("_now", F.col("_next")).drop("_next")
    d = d.withColumns({c: F.when(F.col("_now").isNotNull(), F.col(f"_now.{c}")).otherwise(F.col(c)) for c in fields}).drop("_now")
    return d.withColumn("id", indicator_id(F.col("type"), F.col("value")))


def ingest_with_hooks(
    payloads: DataFrame, sources: DataFrame, indicators: DataFrame, parser: Hook, normalizer: Hook, enrichers: dict[str, Hook]
) -> IngestResult:
    """Ingest every payload with a body through the user's own steps, and merge the result into a new snapshot."""
    decoded = decoded_payloads(payloads, sources)
    parsed_payloads = stage_cut(decoded.withColumn("_parsed", F.when(F.col("error").isNull(), parser(F.col("data")))))
    failed = parsed_payloads.where("error is not null or _parsed.records is null").select(
        "payload_id", "run_id", "source_id", F.coalesce("body", "data").alias("body"),
        F.when(F.col("error").isNull(), "parse").otherwise("decode").alias("reason"),
        F.coalesce("error", "_parsed.error", F.lit("the parser gave nothing")).alias("error_msg"), "_parsed.traceback",
    )
    meta = ["payload_id", "run_id", "source_id", "fetched_at", "tlp_default", "confidence_default"]
    records = parsed_payloads.select(*meta, F.posexplode("_parsed.records").alias("record_seq", "raw"))
    # One payload may hold most records; an explicit count, because normalizing is CPU-bound.
    n = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = records.withColumn("record_seq", F.col("record_seq").cast("long")).repartition(n, "payload_id", "record_seq")
    normalized = stage_cut(normalize_with(records, normalizer))
    enriched = stage_cut(enrich_with(normalized.where("reason is null"), enrichers))
    return merged_result(indicators, normalized, enriched, dead_letter_rows(failed))


# ---------------------------------------------------------------- hooks for text feeds


def text_lines(data: Column) -> Column:
    """Parser: every line that is neither empty nor a ``#`` comment is a record, with its white space."""
    lines = split_lines(F.make_valid_utf8(data.cast("string")))
    return parsed(F.filter(lines, lambda line: (line != "") & ~line.startswith("#")))


def indicators_in_line(line: Column) -> Column:
    """Normalizer: the addresses, URLs, domains and hashes of a refanged line."""
    kinds = F.array(*map(F.lit, ("ipv4", "url", "domain", "hash")))
    return line_matches(refang(line), kinds, F.lit(False))


def drop_private(indicator: Column) -> Column:
    """Enricher: addresses of private networks go."""
    return F.when(~is_private_ip(indicator["type"], indicator["value"]), indicator)


def add_tag(tag: str) -> Hook:
    """Enricher that appends a tag."""
    return lambda indicator: indicator.withField("tags", append_tag(indicator["tags"], F.lit(tag)))


def run_ingest_with_hooks(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of all text feeds by line-wise hooks; snapshot, observations, dead letters and run records are written."""
    sources = read(spark, root, "feed_sources").where("parser = 'txt'")
    payloads = read(spark, root, "feed_payloads").join(sources.select("source_id"), "source_id", "left_semi")
    enrichers = {"private_ip": drop_private, "tag": add_tag("from-feed-x")}
    result = ingest_with_hooks(payloads, sources, read(spark, root, "indicators").select(*INDICATOR_COLUMNS), text_lines, indicators_in_line, enrichers)
    out = scratch_dir(spark, "hooks-ingest")
    write_ingest_outputs(spark, result, out)
    write_runs(payloads, result, out)
    return result.enriched.where("drop_reason is null").select("payload_id", "record_seq", "type", "value", "id", "tags")
