"""Column functions: canonical forms, ids, sharing levels and IP arithmetic."""

from ioclake.functions.canonical import (
    canonical_domain,
    canonical_email,
    canonical_hash,
    canonical_ipv4,
    canonical_ipv6,
    canonical_url,
    canonicalize,
    INDICATOR_TYPES,
)
from ioclake.functions.ids import indicator_id
from ioclake.functions.text import py_strip, refang

__all__ = [
    "INDICATOR_TYPES",
    "canonical_domain",
    "canonical_email",
    "canonical_hash",
    "canonical_ipv4",
    "canonical_ipv6",
    "canonical_url",
    "canonicalize",
    "indicator_id",
    "py_strip",
    "refang",
]
