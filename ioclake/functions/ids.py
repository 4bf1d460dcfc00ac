"""Deterministic indicator ids (RFC 4122 version 5 UUIDs) as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.functions.text import col_of

# Namespace of every indicator id; changing it would change every id.
INDICATOR_NAMESPACE = "4f0c6c4a-2c8f-5f8e-9b3e-9c0a2c8f5f8e"


def uuid5(namespace: str, name: Column | str) -> Column:
    """UUIDv5 of a UTF-8 name: SHA-1 over namespace bytes + name, version and variant set."""
    return _uuid5_text(_digest(namespace, name))


def _digest(namespace: str, name: Column | str) -> Column:
    ns = F.unhex(F.lit(namespace.replace("-", "")))
    return F.sha1(F.concat(ns, F.encode(col_of(name), "UTF-8")))


def _uuid5_text(h: Column) -> Column:
    # Version nibble (hex digit 13) becomes 5; the variant nibble (hex digit 17)
    # keeps its two low bits and gets the high bits 10.
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def indicator_id(ind_type: Column | str, canonical_value: Column | str) -> Column:
    """Id of an indicator from its type and already-canonical value."""
    name = F.concat(col_of(ind_type), F.lit(":"), col_of(canonical_value))
    return F.when(col_of(canonical_value).isNotNull(), uuid5(INDICATOR_NAMESPACE, name))


def with_indicator_id(df: DataFrame, ind_type: str, canonical_value: str, out: str = "id") -> DataFrame:
    """Add the id of each row's indicator as ``out``.

    The digest is a column of its own, so that it is computed once a row and not once for each part of the id.
    """
    name = F.concat(F.col(ind_type), F.lit(":"), F.col(canonical_value))
    d = df.withColumn("_digest", _digest(INDICATOR_NAMESPACE, name))
    return d.withColumn(out, F.when(F.col(canonical_value).isNotNull(), _uuid5_text(F.col("_digest")))).drop("_digest")
