"""Vectorized Python helpers for the few conversions Spark has no function for.

Spark has no IPv6 parser and no IDNA codec.  These Arrow-batched pandas UDFs
are applied only to the rows that need them: callers pass NULL for every
other row (``F.when(needs_it, value)``), so the transfer cost of unrelated
rows is a null bit.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ipv6_text(v: str | None) -> str | None:
    if v is None:
        return None
    try:
        return str(ipaddress.IPv6Address(v.strip()))
    except ValueError:
        return None


def _ipv6_bits(v: str | None) -> str | None:
    """128-character 0/1 string of an IPv6 address (scope id ignored), or None."""
    if v is None:
        return None
    try:
        addr = ipaddress.IPv6Address(v)
    except ValueError:
        return None
    return format(int(addr), "0128b")


def _idna_ascii(name: str) -> str | None:
    """ASCII form of an internationalized name, or None where it has none."""
    try:
        return str(name.encode("idna"), "ascii")
    except UnicodeError:
        return None


@F.pandas_udf(T.StringType())
def ipv6_canonical_udf(s: pd.Series) -> pd.Series:
    return s.map(_ipv6_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def ipv6_bits_udf(s: pd.Series) -> pd.Series:
    return s.map(_ipv6_bits, na_action="ignore")


@F.pandas_udf(T.StringType())
def idna_ascii_udf(names: pd.Series) -> pd.Series:
    return names.map(_idna_ascii, na_action="ignore")


@F.pandas_udf(T.StringType())
def unicode_lower_udf(s: pd.Series) -> pd.Series:
    return s.map(str.lower, na_action="ignore")
