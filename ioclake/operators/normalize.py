"""Normalization: parsed records -> typed, canonical, identified sightings.

Records of every parser share one shape: ``raw`` is the record as compact
JSON (a CSV row is its name -> cell map, a text match is
{"type", "value", "_raw"}).  Field access goes through a
``map<string,variant>`` so that the JSON type of each field (string, integer,
float, boolean, list) is known, as the mapping rules require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.canonical import INDICATOR_TYPES, with_canonical
from ioclake.functions.ids import with_indicator_id
from ioclake.functions.text import py_strip

SILENT_REASONS = ("missing_type", "missing_value")
REJECT_REASONS = ("missing_type", "missing_value", "unknown_type", "invalid_value", "confidence_out_of_range")

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    """A field as text: strings as they are, everything else as JSON text."""
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def is_falsy(v: Column) -> Column:
    """Python truthiness of a JSON value: null, '', 0, 0.0, false, [] and {} are false."""
    k = _kind(v)
    return (
        v.isNull()
        | (k == "VOID")
        | ((k == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | ((k == "BOOLEAN") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(True)))
        | ((k.isin(*_NUMERIC_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"))
           & (F.try_variant_get(v, "$", "double") == 0))
        | (k.startswith("ARRAY") & (F.to_json(v) == "[]"))
        | (k.startswith("OBJECT") & (F.to_json(v) == "{}"))
    )


def _truncated(d: Column) -> Column:
    """A float truncated toward zero as decimal(38,0), as Python's ``int()`` does (a cast would round).

    Magnitudes too large for the decimal stay out of range rather than falling back to the default.
    """
    x = d.try_cast("decimal(38,6)")
    whole = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("decimal(38,0)")
    return F.when(F.abs(d) >= 1e30, F.lit(1000).cast("decimal(38,0)")).otherwise(whole)


def resolve_confidence_value(v: Column, default: Column) -> tuple[Column, Column]:
    """Python ``int()`` of a JSON value with the default as fallback; returns (value, valid).

    Integers as they are, floats truncated toward zero, booleans 1/0, strings
    only when they are an optional sign and digits (single underscores
    allowed between digits); anything else, or an absent field, takes the
    default.  valid is false outside 0..100.
    """
    k = _kind(v)
    s = py_strip(F.try_variant_get(v, "$", "string"))
    as_int_text = F.regexp_replace(s, "_", "")
    dec = "decimal(38,0)"
    parsed = (
        F.when(v.isNull(), F.lit(None).cast(dec))
        .when(k.isin(*_NUMERIC_KINDS), F.try_variant_get(v, "$", dec))
        .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), _truncated(F.try_variant_get(v, "$", "double")))
        .when(k == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast(dec))
        .when((k == "STRING") & s.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$"), as_int_text.try_cast(dec))
    )
    value = F.coalesce(parsed, default.cast(dec))
    valid = value.between(0, 100)
    return value, valid


def merge_tags(static_tags: Column, tv: Column) -> Column:
    """Static tags, then the record's (list elements as text, or comma-split string), first occurrence wins."""
    k = _kind(tv)
    from_list = F.transform(F.try_variant_get(tv, "$", "array<variant>"), lambda e: variant_text(e))
    from_str = F.filter(
        F.transform(F.split(F.try_variant_get(tv, "$", "string"), ",", -1), lambda t: py_strip(t)), lambda t: t != ""
    )
    extra = (
        F.when(tv.isNull(), F.array().cast("array<string>"))
        .when(k.startswith("ARRAY"), from_list)
        .when(k == "STRING", from_str)
        .otherwise(F.array().cast("array<string>"))
    )
    return F.array_distinct(F.concat(F.coalesce(static_tags, F.array().cast("array<string>")), extra))


def field(m: Column, name: Column) -> Column:
    return F.when(name.isNotNull(), F.try_element_at(m, name))


def mapped_fields(records: DataFrame) -> DataFrame:
    """Add the raw mapped fields of each record before any canonicalization.

    ``type`` is the record's type field lowered (or the source's fixed type),
    ``_raw_value`` the value field as text, plus the confidence and tags
    fields (as variants) and the flags for silently skipped records.
    """
    type_field = F.coalesce(F.col("type_field"), F.when(F.col("parser") == "txt", F.lit("type")))
    value_field = F.coalesce(F.col("value_field"), F.lit("value"))
    # Columns of their own, so that each field is looked up once and its kind is told once.
    d = records.withColumn("_m", F.from_json(F.col("raw"), "map<string,variant>")).select(
        "*",
        field(F.col("_m"), type_field).alias("_type_v"),
        field(F.col("_m"), value_field).alias("_value_v"),
        field(F.col("_m"), F.col("confidence_field")).alias("_cv"),
        field(F.col("_m"), F.col("tags_field")).alias("_tv"),
    )
    tv, vv = F.col("_type_v"), F.col("_value_v")
    d = d.select(
        "*",
        _kind(tv).alias("_type_kind"),
        F.try_variant_get(tv, "$", "string").alias("_type_text"),
        _kind(vv).alias("_value_kind"),
        F.try_variant_get(vv, "$", "string").alias("_value_text"),
    )
    kind, text = F.col("_value_kind"), F.col("_value_text")
    type_is_text = F.coalesce(F.col("_type_kind") == "STRING", F.lit(False))
    type_text = F.when(type_is_text, F.col("_type_text")).otherwise(F.to_json(tv))
    falsy_type = F.when(type_is_text, F.col("_type_text") == "").otherwise(is_falsy(tv))
    return d.select(
        *records.columns,
        F.when(type_field.isNotNull(), F.lower(type_text)).otherwise(F.col("indicator_type")).alias("type"),
        (F.when(type_field.isNotNull(), falsy_type).otherwise(F.col("indicator_type").isNull())).alias("_no_type"),
        F.when(kind == "STRING", text).otherwise(F.to_json(vv)).alias("_raw_value"),
        (vv.isNull() | (kind == "VOID") | ((kind == "STRING") & (text == ""))).alias("_no_value"),
        "_cv",
        "_tv",
    )


def raw_type_values(records: DataFrame) -> DataFrame:
    """(type, v) of every record as the feed wrote it, before canonicalization."""
    return mapped_fields(records).where(~F.col("_no_type") & ~F.col("_no_value")).select(
        "type", F.col("_raw_value").alias("v")
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Map records to sightings; every record keeps a row and rejected ones carry ``reason``.

    ``records`` needs payload columns plus the source settings and ``raw``
    (record JSON).  Output adds type, value (canonical), id, confidence,
    severity, tlp, tags and reason (NULL for a kept sighting).
    """
    d = mapped_fields(records)
    d = with_indicator_id(with_canonical(d, "type", "_raw_value", "value", "_why"), "type", "value")
    conf, conf_ok = resolve_confidence_value(F.col("_cv"), F.coalesce(F.col("confidence_default"), F.lit(50)))
    d = d.withColumn("_conf", conf).withColumn("_conf_ok", conf_ok)
    reason = (
        F.when(F.col("_no_type"), F.lit("missing_type"))
        .when(F.col("_no_value"), F.lit("missing_value"))
        .when(~F.col("type").isin(*INDICATOR_TYPES), F.lit("unknown_type"))
        .when(F.col("_why").isNotNull(), F.lit("invalid_value"))
        .when(~F.col("_conf_ok"), F.lit("confidence_out_of_range"))
    )
    d = d.withColumn("reason", reason)
    return d.select(
        *[c for c in records.columns],
        "type",
        "value",
        "id",
        F.col("_conf").try_cast("int").alias("confidence"),
        F.lit("info").alias("severity"),
        F.coalesce(F.col("tlp_default"), F.lit("AMBER")).alias("tlp"),
        merge_tags(F.col("static_tags"), F.col("_tv")).alias("tags"),
        "reason",
    )


def split_rejects(normalized: DataFrame, skip_on_error: bool = True) -> DataFrame:
    """Records normalization does not emit, with their reason; strict mode fails instead."""
    rejects = normalized.where(F.col("reason").isNotNull()).select("payload_id", "record_seq", "source_id", "reason")
    if not skip_on_error:
        hard = rejects.where(~F.col("reason").isin(*SILENT_REASONS)).limit(1).collect()
        if hard:
            raise ValueError(f"normalization rejected a record in strict mode: {hard[0].reason}")
    return rejects


def map_validity(
    records: DataFrame, valid_from_field: str | None = None, valid_until_field: str | None = "valid_until"
) -> DataFrame:
    """Source-claimed validity window from record fields; unparsable values give NULL."""
    m = F.from_json(F.col("raw"), "map<string,variant>")

    def ts(name: str | None) -> Column:
        if name is None:
            return F.lit(None).cast("timestamp")
        t = py_strip(variant_text(F.try_element_at(m, F.lit(name))))
        iso = F.regexp_replace(F.regexp_replace(t, "Z$", "+00:00"), r"(\.\d{6})\d+", "$1")
        return F.coalesce(
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
            F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?([+-]\d{2}:?\d{2})?$"), iso.try_cast("timestamp")),
        )

    return records.select("payload_id", "record_seq", ts(valid_from_field).alias("valid_from"), ts(valid_until_field).alias("valid_until"))


# ---------------------------------------------------------------- table jobs


def run_normalize_records(spark: SparkSession, root: str) -> DataFrame:
    from ioclake.plans.ingest import all_records

    n = normalize_records(all_records(spark, root))
    return n.where(F.col("reason").isNull()).select(
        "payload_id", "record_seq", "type", "value", "id", "confidence", "severity", "tlp", "tags"
    )


def run_split_rejects(spark: SparkSession, root: str, skip_on_error: bool = True) -> DataFrame:
    from ioclake.plans.ingest import all_records

    from ioclake.tables import stage_cut, write_table

    # Cut once with the runs, so that the records are neither normalized nor read again for the counts.
    rejected = normalize_records(all_records(spark, root)).where(F.col("reason").isNotNull())
    rejected = stage_cut(rejected.select("payload_id", "record_seq", "source_id", "reason", "run_id"))
    rejects = split_rejects(rejected, skip_on_error)
    write_table(rejected.groupBy("run_id", "reason").count(), "reject-counts")
    return rejects


def run_resolve_confidence(spark: SparkSession, root: str) -> DataFrame:
    from ioclake.plans.ingest import all_records

    r = all_records(spark, root).where(F.col("confidence_field").isNotNull())
    m = F.from_json(F.col("raw"), "map<string,variant>")
    value, valid = resolve_confidence_value(
        field(m, F.col("confidence_field")), F.coalesce(F.col("confidence_default"), F.lit(50))
    )
    return r.select("payload_id", "record_seq", value.try_cast("int").alias("confidence"), valid.alias("valid"))


def run_merge_tags(spark: SparkSession, root: str) -> DataFrame:
    from ioclake.plans.ingest import all_records

    r = all_records(spark, root)
    m = F.from_json(F.col("raw"), "map<string,variant>")
    return r.select("payload_id", "record_seq", merge_tags(F.col("static_tags"), field(m, F.col("tags_field"))).alias("tags"))


def run_map_validity(spark: SparkSession, root: str) -> DataFrame:
    from ioclake.plans.ingest import all_records

    return map_validity(all_records(spark, root).where(F.col("parser") == "ndjson"))
