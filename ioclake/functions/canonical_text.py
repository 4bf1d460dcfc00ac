"""Canonical form of one indicator value, by the same rules as the Column functions of ``canonical``."""

from __future__ import annotations

import re

from ioclake.functions.pyhelpers import _idna_ascii, _ipv6_text
from ioclake.functions.text import REFANG_REPLACEMENTS

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = re.compile(rf"{_OCTET}(?:\.{_OCTET}){{3}}")
_LABEL = "[a-z0-9](?:[a-z0-9-]{0,61}[a-z0-9])?"
_DOMAIN = re.compile(rf"{_LABEL}(?:\.{_LABEL})*")
_URL = re.compile(r"([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]+)([^?#]*)(?:\?([^#]*))?", re.DOTALL)
_HXXP = re.compile(r"\bhxxp(s?)://", re.IGNORECASE)
_HEX = {"md5": re.compile("[0-9a-f]{32}"), "sha1": re.compile("[0-9a-f]{40}"), "sha256": re.compile("[0-9a-f]{64}")}
_CONTROLS = "".join(map(chr, range(33)))
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def _refang(v: str) -> str:
    for defanged, plain in REFANG_REPLACEMENTS:
        v = v.replace(defanged, plain)
    return _HXXP.sub(lambda m: f"http{m[1].lower() and 's'}://", v) if "://" in v else v


def _domain(v: str) -> str | None:
    name = _refang(v).lower().rstrip(".")
    if not name.isascii():
        name = _idna_ascii(name)
    return name if name is not None and _DOMAIN.fullmatch(name) else None


def _url(v: str) -> str | None:
    v = _refang(v).strip().replace("\t", "").replace("\r", "").replace("\n", "").lstrip(_CONTROLS)
    parts = _URL.match(v)
    if parts is None:
        return None
    scheme, host, path, query = parts[1].lower(), parts[2].lower(), parts[3], parts[4]
    if ("[" in host) != ("]" in host):
        return None
    # An empty ';params' on the last path segment disappears.
    if path.endswith(";") and path.rfind(";", path.rfind("/") + 1, -1) < 0:
        path = path[:-1]
    host = host.removesuffix(_DEFAULT_PORTS.get(scheme, ""))
    return f"{scheme}://{host}{path or '/'}{'?' + query if query else ''}"


def canonical_text(kind: str | None, value: str | None) -> str | None:
    """Canonical form of ``value`` as an indicator of type ``kind``, or None when it has none."""
    v = value.strip() if value else None
    if not v:
        return None
    if kind == "ipv4":
        return v if _IPV4.fullmatch(v) else None
    if kind == "ipv6":
        return _ipv6_text(v) if ":" in v else None
    if kind == "domain":
        return _domain(v)
    if kind == "url":
        return _url(v)
    if kind in _HEX:
        v = v.lower()
        return v if _HEX[kind].fullmatch(v) else None
    if kind == "email":
        local, at, host = v.rpartition("@")
        host = _domain(host) if at else None
        return None if host is None else f"{local.lower()}@{host}"
    return v.lower() if kind in ("file_name", "mutex", "registry_key", "yara_rule") else None
