"""Feed body parsers: CSV, JSON (dotted root path), NDJSON, paged JSON and text lines.

Bodies are decoded with built-in expressions (``is_valid_utf8`` for strict
feeds, ``make_valid_utf8`` for lenient text), split into lines with Python's
``splitlines`` boundaries and exploded.  Payload rows are hash-partitioned by
payload_id once, so every per-payload step afterwards (line order windows,
record grouping, header joins) reuses that partitioning instead of shuffling
again.  JSON records are re-serialized by Spark's JSON reader, which keeps
keys in their original order.
"""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterator
from itertools import chain, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake.functions.text import py_strip
from ioclake.sources.payloads import decompress_payloads
from ioclake.tables import broadcast_if_small, read, stage_cut

# Line boundaries of Python's str.splitlines().
LINE_BREAKS = "\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

SOURCE_CONFIG_COLUMNS = (
    "source_id",
    "enabled",
    "parser",
    "tlp_default",
    "confidence_default",
    "indicator_type",
    "type_field",
    "value_field",
    "tags_field",
    "confidence_field",
    "static_tags",
    "root_path",
    "delimiter",
    "has_header",
    "field_names",
    "comment_prefix",
    "extract_kinds",
    "expand_cidrs",
    "enrichers",
)


def with_source_config(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach each payload's source settings (the settings table is broadcast after a size check)."""
    cfg = broadcast_if_small(sources.select(*SOURCE_CONFIG_COLUMNS))
    return payloads.join(cfg, "source_id")


def decoded_payloads(payloads: DataFrame, sources: DataFrame, partitions: int | None = None) -> DataFrame:
    """Payload rows with a body, their source settings, plain ``data`` bytes and ``error``.

    Rows are hash-partitioned by payload_id so that all per-payload work
    downstream runs without another exchange.  ``body`` is kept only where
    it differs from ``data`` (compressed or unopenable bodies); for plain
    bodies it is NULL, so the stage holds each body's bytes once and the
    original is ``coalesce(body, data)``.
    """
    # An explicit count: parsing is CPU-bound, so partitions must not be merged by bytes.
    n = partitions or int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = payloads.where(F.col("body").isNotNull()).repartition(n, "payload_id")
    d = decompress_payloads(with_source_config(p, sources))
    compressed = F.lower(F.col("content_encoding")).isin("gzip", "zip")
    return d.withColumn("body", F.when(compressed | F.col("data").isNull(), F.col("body")))


def strict_text(df: DataFrame) -> DataFrame:
    """``text`` when the bytes are valid UTF-8 (BOM kept), else NULL with ``decode_ok`` false."""
    t = F.col("data").cast("string")
    ok = F.col("error").isNull() & F.coalesce(F.is_valid_utf8(t), F.lit(False))
    return df.withColumn("decode_ok", ok).withColumn("text", F.when(ok, t))


def lenient_text(df: DataFrame) -> DataFrame:
    """``text`` with each invalid UTF-8 sequence replaced by U+FFFD."""
    return df.withColumn("decode_ok", F.col("error").isNull()).withColumn(
        "text", F.make_valid_utf8(F.col("data").cast("string"))
    )


def split_lines(text: Column) -> Column:
    return F.split(text, LINE_BREAKS, -1)


def _not_comment(line: Column, prefix: Column) -> Column:
    return (prefix == "") | ~line.startswith(prefix)


# ------------------------------------------------------------------- text


def text_feed_lines(decoded: DataFrame) -> DataFrame:
    """Clean lines of text feeds: lenient decode, strip, drop blank and comment lines."""
    d = lenient_text(decoded.where(F.col("parser") == "txt"))
    prefix = F.coalesce(F.col("comment_prefix"), F.lit("#"))
    lines = F.filter(
        F.transform(split_lines(F.col("text")), lambda l: py_strip(l)),
        lambda l: (l != "") & _not_comment(l, prefix),
    )
    return d.select(
        "payload_id", "run_id", "source_id", "fetched_at", "extract_kinds", "expand_cidrs",
        F.posexplode(lines).alias("line_seq", "line"),
    ).withColumn("line_seq", F.col("line_seq").cast("bigint"))


# ------------------------------------------------------------------- csv

CSV_ARROW = pa.schema({"payload_id": pa.int64(), "record_seq": pa.int64(), "fields": pa.map_(pa.string(), pa.string())})
CSV_ROWS_A_BATCH = 5000


def csv_rows(text: str, delimiter: str, comment_prefix: str) -> Iterator[list[str]]:
    """Trimmed cells of each record; quoted cells may span lines, blank and comment lines don't count."""
    lines = [n for n in re.split(LINE_BREAKS, text) if n and not (comment_prefix and n.startswith(comment_prefix))]
    rows = csv.reader((f"{n}\n" for n in lines), delimiter=delimiter) if '"' in text else (n.split(delimiter) for n in lines)
    return ([cell.strip() for cell in row] for row in rows)


def _csv_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # One unclosed quote can make the rest of a feed a single cell.
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for payload in batch.to_pylist():
            rows = csv_rows(payload["text"], payload["delimiter"], payload["comment_prefix"])
            first = next(rows, None)
            if first is None:
                continue
            if payload["has_header"]:
                names = first
            else:
                names = payload["field_names"] or [f"col{i}" for i in range(len(first))]
                rows = chain([first], rows)
            seq = 0
            while found := [list(dict(zip(names, cells)).items()) for cells in islice(rows, CSV_ROWS_A_BATCH)]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([payload["payload_id"]] * len(found), pa.int64()), pa.array(range(seq, seq + len(found)), pa.int64()), pa.array(found, CSV_ARROW.field("fields").type)],
                    schema=CSV_ARROW,
                )
                seq += len(found)


def parse_csv(decoded: DataFrame) -> DataFrame:
    """One row per CSV data record: payload_id, record_seq, fields (name -> trimmed cell).

    Each payload is read once, record by record, in the task that holds it.
    """
    d = strict_text(decoded.where(F.col("parser") == "csv")).where("decode_ok").select(
        "payload_id",
        "text",
        F.coalesce("delimiter", F.lit(",")).alias("delimiter"),
        F.coalesce("comment_prefix", F.lit("#")).alias("comment_prefix"),
        F.coalesce("has_header", F.lit(True)).alias("has_header"),
        "field_names",
    )
    return d.mapInArrow(_csv_fields, "payload_id long, record_seq long, fields map<string,string>")


# ------------------------------------------------------------------- json

# Spark's variant holds documents of up to 128 MiB in a binary form that may be longer than the text.
VARIANT_BYTES = 48 << 20


def _path_schema(path: str) -> str:
    keys = path.split(".")
    ddl = "string"
    for key in reversed(keys):
        ddl = f"struct<`{key.replace('`', '``')}`:{ddl}>"
    return ddl


def _variant_path(path: str) -> str:
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in path.split("."))


def _long_json_records(text: str, root_path: str | None) -> list[str] | None:
    """Objects under ``root_path`` as compact JSON, or None when the text is no JSON document."""
    def reject(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        node = json.loads(text, parse_constant=reject)
    except (ValueError, RecursionError):
        return None
    for key in root_path.split(".") if root_path else []:
        node = node.get(key) if isinstance(node, dict) else None
    found = node if isinstance(node, list) else [node]
    return [json.dumps(r, ensure_ascii=False, separators=(",", ":")) for r in found if isinstance(r, dict)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def long_json_records_udf(texts: pd.Series, root_paths: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else _long_json_records(t, p) for t, p in zip(texts, root_paths)], dtype=object)


def with_json_document(df: DataFrame, variant_bytes: int = VARIANT_BYTES) -> DataFrame:
    """Add ``_doc`` (the parsed text), ``_long`` (records of texts too long for a variant) and ``parse_ok``."""
    too_long = F.octet_length("text") > variant_bytes
    d = df.withColumn("_doc", F.when(~too_long, F.try_parse_json(F.col("text"))))
    d = d.withColumn("_long", F.when(too_long, long_json_records_udf(F.when(too_long, F.col("text")), F.col("root_path"))))
    return d.withColumn("parse_ok", F.col("decode_ok") & (F.col("_doc").isNotNull() | F.col("_long").isNotNull()))


def json_records(decoded: DataFrame, root_paths: list[str | None], variant_bytes: int = VARIANT_BYTES) -> DataFrame:
    """Records of JSON bodies under each source's dotted root path.

    ``root_paths`` lists the distinct paths in the source settings (a
    configuration-sized list); each becomes one branch of the plan.
    """
    d = strict_text(decoded.where(F.col("parser") == "json"))
    d = with_json_document(d, variant_bytes)
    node_text, node_var = F.col("text"), F.col("_doc")
    rp = F.col("root_path")
    text_expr, var_expr = None, None
    for p in root_paths:
        if not p:
            continue
        t = F.from_json(F.col("text"), _path_schema(p))
        for key in p.split("."):
            t = t.getField(key)
        v = F.try_variant_get(F.col("_doc"), _variant_path(p), "variant")
        cond = rp == p
        text_expr = F.when(cond, t) if text_expr is None else text_expr.when(cond, t)
        var_expr = F.when(cond, v) if var_expr is None else var_expr.when(cond, v)
    whole = rp.isNull() | (rp == "")
    if text_expr is not None:
        node_text = F.when(whole, F.col("text")).otherwise(text_expr)
        node_var = F.when(whole, F.col("_doc")).otherwise(var_expr)
    d = d.where(F.col("parse_ok")).withColumn("_nt", node_text).withColumn("_nv", node_var)
    kind = F.schema_of_variant(F.col("_nv"))
    elems_text = F.from_json(F.col("_nt"), "array<string>")
    elems_var = F.try_variant_get(F.col("_nv"), "$", "array<variant>")
    pairs = F.arrays_zip(elems_text.alias("t"), elems_var.alias("v"))
    objs = F.filter(pairs, lambda e: F.schema_of_variant(e["v"]).startswith("OBJECT")).getField("t")
    one = F.from_json(F.concat(F.lit("["), F.col("_nt"), F.lit("]")), "array<string>")
    records = (
        F.when(F.col("_long").isNotNull(), F.col("_long"))
        .when(kind.startswith("ARRAY"), objs)
        .when(kind.startswith("OBJECT"), one)
        .otherwise(F.array().cast("array<string>"))
    )
    return d.select(
        "payload_id", "source_id", F.posexplode(records).alias("record_seq", "record")
    ).withColumn("record_seq", F.col("record_seq").cast("bigint"))


def ndjson_records(decoded: DataFrame) -> DataFrame:
    """One record per line that is a JSON object; other lines are skipped silently."""
    d = strict_text(decoded.where(F.col("parser") == "ndjson")).where(F.col("decode_ok"))
    lines = F.filter(
        F.transform(split_lines(F.col("text")), lambda l: py_strip(l)),
        lambda l: (l != "") & F.coalesce(F.schema_of_variant(F.try_parse_json(l)).startswith("OBJECT"), F.lit(False)),
    )
    recs = F.transform(lines, lambda l: F.from_json(F.concat(F.lit("["), l, F.lit("]")), "array<string>")[0])
    return d.select("payload_id", "source_id", F.posexplode(recs).alias("record_seq", "record")).withColumn(
        "record_seq", F.col("record_seq").cast("bigint")
    )


def distinct_root_paths(sources: DataFrame) -> list[str | None]:
    """Distinct root paths of the source settings (one small configuration table)."""
    return [r.root_path for r in sources.select("root_path").distinct().collect()]


def parse_paged(decoded: DataFrame, root_paths: list[str | None]) -> DataFrame:
    """Items of paged API responses plus each page's next cursor."""
    from ioclake.operators.normalize import resolve_confidence_value

    paged = decoded.where(F.col("root_path") == "items")
    recs = json_records(paged, root_paths)
    cursor = strict_text(paged).select(
        "payload_id", "confidence_default", F.get_json_object(F.col("text"), "$.next_cursor").alias("next_cursor")
    )
    m = F.from_json(F.col("record"), "map<string,variant>")
    otype = F.lower(F.try_variant_get(F.try_element_at(m, F.lit("observable_type")), "$", "string"))
    score, _ = resolve_confidence_value(F.try_element_at(m, F.lit("score")), F.coalesce("confidence_default", F.lit(50)))
    r = recs.join(cursor, "payload_id")
    return r.select(
        "payload_id",
        "record_seq",
        F.when(otype == "ip", F.lit("ipv4")).otherwise(otype).alias("observable_type"),
        F.try_variant_get(F.try_element_at(m, F.lit("value")), "$", "string").alias("value"),
        score.try_cast("int").alias("score"),
        F.from_json(F.col("record"), "struct<tags:array<string>>").getField("tags").alias("tags"),
        "next_cursor",
    )


# ------------------------------------------------------------------- table jobs


def _decoded(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    sources = read(spark, root, "feed_sources")
    return decoded_payloads(read(spark, root, "feed_payloads"), sources), sources


def _dead_letter(spark: SparkSession, root: str, decoded: DataFrame, parser: str) -> None:
    """Write the dead letters of one parser's payloads (bad encoding, bad JSON) to a new table."""
    from ioclake.plans.ingest import payload_failures
    from ioclake.tables import write_table

    payloads = read(spark, root, "feed_payloads")
    # HTTP-level failures are not this parser's; only decoding and JSON errors are passed on.
    failed = payload_failures(decoded.where(F.col("parser") == parser), payloads.where(F.lit(False)))
    write_table(failed, f"dead-letters-{parser}")


def run_parse_csv_feeds(spark: SparkSession, root: str) -> DataFrame:
    d, _ = _decoded(spark, root)
    d = stage_cut(d, keep_partitioning=True)
    _dead_letter(spark, root, d, "csv")
    return parse_csv(d)


def run_parse_json_feeds(spark: SparkSession, root: str) -> DataFrame:
    d, sources = _decoded(spark, root)
    d = stage_cut(d, keep_partitioning=True)
    _dead_letter(spark, root, d, "json")
    return json_records(d, distinct_root_paths(sources)).select("payload_id", "record_seq", "record")


def run_parse_ndjson_feeds(spark: SparkSession, root: str) -> DataFrame:
    d, _ = _decoded(spark, root)
    return ndjson_records(d).select("payload_id", "record_seq", "record")


def run_parse_paged_json(spark: SparkSession, root: str) -> DataFrame:
    d, sources = _decoded(spark, root)
    return parse_paged(d, distinct_root_paths(sources))


def run_text_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    d, _ = _decoded(spark, root)
    return text_feed_lines(d).select("payload_id", "line_seq", "line")
