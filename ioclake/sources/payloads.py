"""Fetched HTTP responses as a table: outcomes, decompression, duplicates and dead letters."""

from __future__ import annotations

import gzip
import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake.tables import read

MAX_BODY_BYTES = 268_435_456

DECODED_TYPE = T.StructType([T.StructField("data", T.BinaryType()), T.StructField("error", T.StringType())])


def fetch_outcomes(payloads: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """ok / unchanged / rate_limited / transient / permanent for every response."""
    s = F.col("http_status")
    outcome = (
        F.when(s.isNull(), F.lit("transient"))
        .when(s == 304, F.lit("unchanged"))
        .when(s == 429, F.lit("rate_limited"))
        .when((s >= 500) & (s <= 599), F.lit("transient"))
        .when((s < 200) | (s >= 300), F.lit("permanent"))
        .when(F.coalesce(F.octet_length("body"), F.lit(0)) > max_bytes, F.lit("permanent"))
        .otherwise(F.lit("ok"))
    )
    ra = F.regexp_replace(F.col("retry_after"), r"^ +| +$", "")
    retry = F.when((outcome == "rate_limited") & ra.rlike(r"^[0-9]+$"), ra.try_cast("bigint"))
    return payloads.select("payload_id", outcome.alias("outcome"), retry.alias("retry_after_seconds"))


def _open_body(encoding: str | None, member: str | None, body: bytes | None) -> tuple[bytes | None, str | None]:
    if body is None:
        return None, None
    enc = (encoding or "").lower()
    if enc == "gzip":
        try:
            return gzip.decompress(body), None
        except (OSError, EOFError, ValueError, zlib.error):
            return None, "bad_gzip"
    if enc == "zip":
        try:
            zf = zipfile.ZipFile(io.BytesIO(body))
            names = zf.namelist()
            if not names:
                return None, "empty_zip"
            name = member if member is not None else names[0]
            if name not in names:
                return None, "missing_member"
            return zf.read(name), None
        except (zipfile.BadZipFile, OSError, EOFError, ValueError, RuntimeError, zlib.error):
            # Encrypted members raise RuntimeError, unknown compression its NotImplementedError.
            return None, "bad_zip"
    return body, None


@F.pandas_udf(DECODED_TYPE)
def open_body_udf(encoding: pd.Series, member: pd.Series, body: pd.Series) -> pd.DataFrame:
    out = [_open_body(e, m, b) for e, m, b in zip(encoding, member, body)]
    return pd.DataFrame({"data": [o[0] for o in out], "error": [o[1] for o in out]})


def decompress_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``data`` (plain bytes) and ``error`` to payload rows with a body.

    Uncompressed bodies never leave the JVM; only gzip and zip bodies are
    handed to the vectorized Python helper.
    """
    p = payloads.where(F.col("body").isNotNull())
    enc = F.lower(F.col("content_encoding"))
    compressed = enc.isin("gzip", "zip")
    opened = open_body_udf(
        F.when(compressed, enc), F.when(compressed, F.col("zip_member")), F.when(compressed, F.col("body"))
    )
    p = p.withColumn("_opened", opened)
    return p.withColumn("data", F.when(compressed, F.col("_opened.data")).otherwise(F.col("body"))).withColumn(
        "error", F.when(compressed, F.col("_opened.error"))
    ).drop("_opened")


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Responses of a source whose stored body repeats, so unchanged feeds can be skipped."""
    p = payloads.where(F.col("body").isNotNull()).select(
        "source_id", F.sha2("body", 256).alias("body_sha"), "payload_id", "fetched_at"
    )
    g = p.groupBy("source_id", "body_sha").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.min(F.struct("fetched_at", "payload_id")).alias("first"),
        F.sort_array(F.collect_list("payload_id")).alias("payload_ids"),
    )
    return g.where(F.col("payloads") > 1).select(
        "source_id", "body_sha", "payloads", F.col("first.payload_id").alias("first_payload_id"), "payload_ids"
    )


def dead_letter_rows(failures: DataFrame) -> DataFrame:
    """Dead-letter rows from (payload_id, run_id, source_id, body, reason, error_msg, traceback)."""
    return failures.select(
        "payload_id",
        F.col("run_id").alias("feed_run_id"),
        "source_id",
        F.sha2(F.coalesce(F.col("body"), F.lit(b"").cast("binary")), 256).alias("payload_sha"),
        "reason",
        F.substring("error_msg", 1, 1000).alias("error_msg"),
        F.substring("traceback", 1, 8000).alias("traceback"),
    )


def run_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return fetch_outcomes(read(spark, root, "feed_payloads"))


def run_decompress_payloads(spark: SparkSession, root: str) -> DataFrame:
    return decompress_payloads(read(spark, root, "feed_payloads")).select("payload_id", "data", "error")


def run_duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_payloads(read(spark, root, "feed_payloads"))
