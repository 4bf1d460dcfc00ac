"""Canonical forms of indicator values.

Every function maps a string Column to its canonical string, or NULL when the
value is not valid for the type.  ``canonicalize`` dispatches on the type and
also returns the reason for a rejection.  All ASCII work is done with built-in
expressions; only IPv6 text and non-ASCII names go through the vectorized
Python helpers, whose input is NULL on every other row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake.functions.canonical_text import canonical_text
from ioclake.functions.pyhelpers import idna_ascii_udf, ipv6_canonical_udf, unicode_lower_udf
from ioclake.functions.text import col_of, py_strip, refang

# The twelve indicator types.
INDICATOR_TYPES = (
    "ipv4",
    "ipv6",
    "domain",
    "url",
    "sha256",
    "sha1",
    "md5",
    "email",
    "file_name",
    "mutex",
    "registry_key",
    "yara_rule",
)
HASH_LENGTHS = {"md5": 32, "sha1": 40, "sha256": 64}
LOWERED_TYPES = ("file_name", "mutex", "registry_key", "yara_rule")

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_RE = rf"^{_OCTET}(\.{_OCTET}){{3}}$"
_LABEL = r"[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?"
DOMAIN_RE = rf"^{_LABEL}(\.{_LABEL})*$"
_ASCII_RE = r"^[\x00-\x7f]*$"


def _is_ascii(c: Column) -> Column:
    return c.rlike(_ASCII_RE)


def _ascii_lower(c: Column, python: bool = True) -> Column:
    """Lower case for ASCII rows; Python's Unicode lower case for the rest."""
    if not python:
        return F.lower(c)
    return F.when(_is_ascii(c), F.lower(c)).otherwise(
        unicode_lower_udf(F.when(~_is_ascii(c), c))
    )


def canonical_ipv4(v: Column | str) -> Column:
    """Strict dotted quad without leading zeros, after stripping white space."""
    s = py_strip(col_of(v))
    return F.when(s.rlike(IPV4_RE), s)


def canonical_ipv6(v: Column | str) -> Column:
    """Compressed lower-case IPv6 text (scope id kept), or NULL."""
    c = col_of(v)
    # Only strings that contain a colon can be IPv6 addresses.
    return ipv6_canonical_udf(F.when(c.contains(":"), c))


def _domain_after_refang(d: Column, python: bool = True) -> Column:
    name = F.regexp_replace(F.lower(d), r"\.+$", "")
    if python:
        non_ascii = ~_is_ascii(d)
        name = F.when(non_ascii, idna_ascii_udf(F.when(non_ascii, name))).otherwise(name)
    return F.when(name.rlike(DOMAIN_RE), name)


def canonical_domain(v: Column | str, strip: bool = True, python: bool = True) -> Column:
    """Refang, lower, drop trailing dots, IDNA-encode, check labels.

    ``python=False`` builds the expression for ASCII input only, with no
    Python helper in the plan.
    """
    c = col_of(v)
    if strip:
        c = py_strip(c)
    return _domain_after_refang(refang(c), python)


def _url_prepared(v: Column) -> Column:
    """The URL text that is split into parts: refanged, stripped, inner tabs and newlines removed."""
    s = py_strip(refang(py_strip(v)))
    s = F.regexp_replace(s, r"[\t\r\n]", "")
    return F.regexp_replace(s, r"^[\x00-\x20]+", "")


def canonical_url(v: Column | str, python: bool = True) -> Column:
    """Canonical URL: scheme and authority lowered, default port and fragment dropped."""
    return _url_from_prepared(_url_prepared(col_of(v)), python)


def _url_from_prepared(s: Column, python: bool = True) -> Column:
    m = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$"
    scheme = F.lower(F.regexp_extract(s, m, 1))
    netloc = _ascii_lower(F.regexp_extract(s, m, 2), python)
    rest = F.regexp_extract(s, m, 3)
    rest = F.regexp_replace(rest, r"(?s)#.*$", "")
    path = F.regexp_extract(rest, r"(?s)^([^?]*)", 1)
    query = F.regexp_extract(rest, r"(?s)^[^?]*\?(.*)$", 1)
    # An empty ';params' on the last path segment disappears.
    path = F.regexp_replace(path, r"(?s)^((?:.*/)?[^/;]*);$", "$1")
    path = F.when(path == "", F.lit("/")).otherwise(path)
    netloc = (
        F.when((scheme == "http") & netloc.endswith(":80"), F.regexp_replace(netloc, r":80$", ""))
        .when((scheme == "https") & netloc.endswith(":443"), F.regexp_replace(netloc, r":443$", ""))
        .otherwise(netloc)
    )
    unbalanced = netloc.contains("[") != netloc.contains("]")
    out = F.concat(scheme, F.lit("://"), netloc, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))
    ok = s.rlike(m) & (F.regexp_extract(s, m, 2) != "") & ~unbalanced
    return F.when(ok, out)


def canonical_hash(hash_type: Column | str, v: Column | str) -> Column:
    """Lower-case hex of exactly the length of the declared hash type."""
    t = col_of(hash_type)
    s = F.lower(py_strip(col_of(v)))
    length = F.when(t == "md5", 32).when(t == "sha1", 40).when(t == "sha256", 64)
    return F.when((F.length(s) == length) & s.rlike(r"^[0-9a-f]+$"), s)


def canonical_email(v: Column | str, python: bool = True) -> Column:
    """Split at the last '@', canonical domain, everything lower case."""
    s = py_strip(col_of(v))
    local = F.regexp_extract(s, r"(?s)^(.*)@[^@]*$", 1)
    domain = canonical_domain(F.regexp_extract(s, r"(?s)@([^@]*)$", 1), strip=False, python=python)
    out = F.concat(_ascii_lower(local, python), F.lit("@"), domain)
    return F.when(s.contains("@"), out)


def _dispatch(t: Column, s: Column, python: bool = True) -> Column:
    """Canonical form of an already stripped value ``s`` of type ``t`` (NULL when invalid).

    With ``python=False`` the expression has no Python helper and is only
    right for ASCII values of types other than ipv6.
    """
    ipv6 = canonical_ipv6(F.when(t == "ipv6", s)) if python else F.lit(None).cast("string")
    return (
        F.when(t == "ipv4", canonical_ipv4(s))
        .when(t == "ipv6", ipv6)
        .when(t == "domain", canonical_domain(s, strip=False, python=python))
        .when(t == "url", canonical_url(s, python))
        .when(t.isin("md5", "sha1", "sha256"), canonical_hash(t, s))
        .when(t == "email", canonical_email(s, python))
        .when(t.isin(*LOWERED_TYPES), _ascii_lower(s, python))
    )


@F.pandas_udf(T.StringType())
def canonical_text_udf(types: pd.Series, values: pd.Series) -> pd.Series:
    return pd.Series([canonical_text(t, v) for t, v in zip(types, values)], dtype=object)


# Spark copies what a filter asks for to below the columns it was made from. A function that counts as
# nondeterministic stays where it is, so values are neither parsed nor converted again for each filter.
canonical_text_udf = canonical_text_udf.asNondeterministic()


def with_canonical(
    df: DataFrame, ind_type: str, v: str, out: str = "value", reason: str = "reason"
) -> DataFrame:
    """Add ``out`` (canonical value) and ``reason`` (why it was rejected) to ``df``, as ``canonicalize`` gives them.

    The twelve forms as one expression are too large to compile and take
    several times as long as one pass over the strings in Python.
    """
    t, s = F.col(ind_type), py_strip(F.col(v))
    d = df.withColumn(out, canonical_text_udf(t, F.col(v)))
    why = (
        F.when(F.col(out).isNotNull(), F.lit(None).cast("string"))
        .when(s.isNull() | (s == ""), F.lit("empty"))
        .when(~t.isin(*INDICATOR_TYPES) | t.isNull(), F.lit("unknown_type"))
        .otherwise(F.lit("invalid"))
    )
    return d.withColumn(reason, why)


def canonicalize(ind_type: Column | str, v: Column | str) -> tuple[Column, Column]:
    """Dispatch (type, value) to its canonical form; returns (value, reason).

    reason is 'empty' for a blank value, 'unknown_type' for a type outside the
    twelve indicator types, 'invalid' when the conversion fails, else NULL.
    """
    t = col_of(ind_type)
    raw = col_of(v)
    s = py_strip(raw)
    value = _dispatch(t, s)
    reason = (
        F.when(s.isNull() | (s == ""), F.lit("empty"))
        .when(~t.isin(*INDICATOR_TYPES) | t.isNull(), F.lit("unknown_type"))
        .when(value.isNull(), F.lit("invalid"))
    )
    return F.when(reason.isNull(), value), reason
