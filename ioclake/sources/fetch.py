"""Fetching feeds: conditional HTTP requests run inside the tasks, stored as payload rows.

Requests come from ``conditional_fetch_requests`` (the latest successful
cursor per enabled source); blocked URLs (plain http by default) are never
sent.  Rows are hash-partitioned by host so one host's requests share a task
(and its connection pool), and every task runs its requests through an
injected transport, so tests and replays can swap the network for a fake.
The HTTP transport contacts no internal address, neither directly nor through a
redirect, and reads no more of a body than its size limit allows.
The result has the payload table's schema, ready for the ingest job; it is
checkpointed once because fetching is a side effect that must not repeat.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import socket
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.operators.network import DENIED_NETWORKS
from ioclake.operators.runs import conditional_fetch_requests
from ioclake.sources.payloads import MAX_BODY_BYTES
from ioclake.tables import read, stage_cut

PAYLOAD_SCHEMA = (
    "payload_id bigint, run_id string, source_id string, fetched_at timestamp, http_status int, "
    "content_type string, content_encoding string, zip_member string, etag string, last_modified string, "
    "retry_after string, content_length bigint, body binary"
)

# A transport takes (url, request headers) and returns (status or None, response headers, body or None).
Transport = Callable[[str, dict], tuple]


REDIRECTS = (301, 302, 303, 307, 308)
MOST_REDIRECTS = 5
PIECE_BYTES = 1 << 20
# Statuses of responses that were not let through: an address that may not be contacted, a body over the limit.
FORBIDDEN, TOO_LARGE = 403, 413


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    """Leaves redirects to the caller, who checks where they lead."""

    def redirect_request(self, *args, **kwargs) -> None:
        return None


def open_without_redirects() -> Callable:
    return urllib.request.build_opener(_NoRedirect()).open


def host_addresses(host: str) -> list[str]:
    return [answer[4][0] for answer in socket.getaddrinfo(host, None, type=socket.SOCK_STREAM)]


def may_contact(url: str, allow_http: bool = False, resolve: Callable[[str], Iterable[str]] = host_addresses) -> bool:
    """Whether a URL has an allowed scheme and a host without any address in a denied network."""
    parts = urlsplit(url)
    if parts.scheme != "https" and not (allow_http and parts.scheme == "http") or not parts.hostname:
        return False
    addresses = [ipaddress.ip_address(a.partition("%")[0]) for a in resolve(parts.hostname)]
    addresses += [a.ipv4_mapped for a in addresses if a.version == 6 and a.ipv4_mapped]
    return not any(a in ipaddress.ip_network(n) for a in addresses for n in DENIED_NETWORKS)


def read_body(response, max_bytes: int) -> bytes | None:
    """The whole body, or None as soon as it is longer than ``max_bytes``."""
    pieces, size = [], 0
    while piece := response.read(PIECE_BYTES):
        pieces.append(piece)
        size += len(piece)
        if size > max_bytes:
            return None
    return b"".join(pieces)


def urllib_transport(
    timeout: float = 10.0,
    allow_http: bool = False,
    max_bytes: int = MAX_BODY_BYTES,
    resolve: Callable[[str], Iterable[str]] = host_addresses,
    open_url: Callable | None = None,
) -> Transport:
    """HTTP(S) transport that checks every address on the way to a body.

    Network failures and bodies that break off have no status, as timeouts.
    ``open_url`` opens a request without following redirects.
    """
    open_url = open_url or open_without_redirects()

    def send(url: str, headers: dict) -> tuple:
        code = None
        try:
            for _ in range(MOST_REDIRECTS + 1):
                if not may_contact(url, allow_http, resolve):
                    return FORBIDDEN, {}, None
                try:
                    with open_url(urllib.request.Request(url, headers=headers), timeout=timeout) as response:
                        body = read_body(response, max_bytes)
                        return TOO_LARGE if body is None else response.status, dict(response.headers), body
                except urllib.error.HTTPError as error:
                    code, found = error.code, error.headers or {}
                    if code not in REDIRECTS or "Location" not in found:
                        return code, dict(found), None
                    target = urljoin(url, found["Location"])
                    if urlsplit(target).netloc != urlsplit(url).netloc:
                        headers = {k: v for k, v in headers.items() if k != "Authorization"}
                    url = target
        except (HTTPException, OSError, ValueError):
            return None, {}, None
        return code, {}, None

    return send


def _fetcher(transport_factory: Callable[[], Transport], authorization: dict[str, str]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport_factory()
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                headers = {}
                if r.if_none_match is not None:
                    headers["If-None-Match"] = r.if_none_match
                if r.if_modified_since is not None:
                    headers["If-Modified-Since"] = r.if_modified_since
                if r.source_id in authorization:
                    headers["Authorization"] = authorization[r.source_id]
                status, resp_headers, body = send(r.url, headers)
                h = {k.lower(): v for k, v in resp_headers.items()}
                length = h.get("content-length")
                rows.append(
                    {
                        "payload_id": r.payload_id,
                        "run_id": r.run_id,
                        "source_id": r.source_id,
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                        "http_status": status,
                        "content_type": h.get("content-type"),
                        "content_encoding": h.get("content-encoding"),
                        "zip_member": None,
                        "etag": h.get("etag"),
                        "last_modified": h.get("last-modified"),
                        "retry_after": h.get("retry-after"),
                        "content_length": int(length) if length and length.isdigit() else None,
                        "body": None if status == 304 else body,
                    }
                )
            yield pd.DataFrame(rows, columns=[c.split(" ")[0] for c in PAYLOAD_SCHEMA.split(", ")])

    return fetch


def fetch_feeds(
    requests: DataFrame,
    transport_factory: Callable[[], Transport] = urllib_transport,
    partitions: int | None = None,
    authorization: dict[str, str] | None = None,
) -> DataFrame:
    """Run one conditional request per unblocked source row; returns payload rows (materialized).

    ``authorization`` holds the Authorization header of each source that needs one.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@]*(?:@[^/?#:]*)?)", 1))
    todo = requests.where(~F.col("blocked")).select(
        # A run id per fetch (UUIDv4 text) and a payload id derived from it.
        F.expr("uuid()").alias("run_id"),
        "source_id",
        "url",
        "if_none_match",
        "if_modified_since",
        host.alias("host"),
    )
    todo = stage_cut(todo.withColumn("payload_id", F.xxhash64("run_id")))
    by_host = todo.repartition(partitions, "host") if partitions else todo.repartition("host")
    fetched = by_host.mapInPandas(_fetcher(transport_factory, authorization or {}), PAYLOAD_SCHEMA)
    return stage_cut(fetched)


# ---------------------------------------------------------------- table jobs


def run_fetch_feeds(spark: SparkSession, root: str) -> DataFrame:
    requests = conditional_fetch_requests(read(spark, root, "feed_sources"), read(spark, root, "feed_runs"))
    return fetch_feeds(requests, lambda: urllib_transport(timeout=5.0))
