"""String clean-up shared by every canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space plus the ASCII information
# separators 0x1c-0x1f; Java's (?U)\s lacks the separators, so add them.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"

# Defanging undone by canonicalization: literal, case-sensitive replacements
# applied in this order, then hxxp:// or hxxps:// in any case
# (written back in lower case).
REFANG_REPLACEMENTS = (
    ("[.]", "."),
    ("(.)", "."),
    ("[:]", ":"),
    ("[at]", "@"),
    ("[://]", "://"),
)

# The enricher's own refang rules, applied in this order (case-insensitive
# where marked): [.] (.) {dot}(i) [at](i) [://](i) hxxp(s):// (i) h[ttp](s):// (i).
ENRICH_REFANG_RULES = (
    (r"\[\.\]", "."),
    (r"\(\.\)", "."),
    (r"(?i)\{dot\}", "."),
    (r"(?i)\[at\]", "@"),
    (r"(?i)\[://\]", "://"),
    (r"(?iU)\bhxxps://", "https://"),
    (r"(?iU)\bhxxp://", "http://"),
    (r"(?iU)\bh\[ttp\]s://", "https://"),
    (r"(?iU)\bh\[ttp\]://", "http://"),
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Strip leading and trailing white space the way Python's ``str.strip`` does."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def refang(c: Column | str) -> Column:
    """Undo common defanging in the fixed order used by canonicalization."""
    out = col_of(c)
    for src, dst in REFANG_REPLACEMENTS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    out = F.regexp_replace(out, r"(?iU)\bhxxps://", "https://")
    return F.regexp_replace(out, r"(?iU)\bhxxp://", "http://")


def refang_enrich(c: Column | str) -> Column:
    """The defang enricher's broader rule set ({dot}, h[ttp], any-case [at])."""
    c = col_of(c)
    out = c
    for pattern, repl in ENRICH_REFANG_RULES:
        out = F.regexp_replace(out, pattern, repl)
    # Every rule needs a bracket or hxxp; the few values that have one are searched nine times, the others once.
    return F.when(c.rlike(r"[\[({]|(?i:hxxp)"), out).otherwise(c)
