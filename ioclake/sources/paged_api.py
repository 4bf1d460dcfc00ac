"""Pulling cursor-paged APIs, each from where its last pull stopped.

Every page is stored as one row together with the cursor that leads on from it,
so an API's cursor can never run ahead of or behind its items: what is stored is
delivered, and the next pull goes on from the last stored page.  An API can only
be read page after page, so each has a task of its own and several are pulled
side by side.  A task hands over its pages after ``pages_per_step`` at most; if
it is lost, only these are asked for again.  Streams follow the stored pages as
they arrive.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.sources.fetch import Transport, urllib_transport

PAGE_SCHEMA = "api string, page long, cursor string, next_cursor string, fetched_at timestamp, body string"
PAGE_ARROW = pa.schema(
    {"api": pa.string(), "page": pa.int64(), "cursor": pa.string(), "next_cursor": pa.string(), "fetched_at": pa.timestamp("us", "UTC"), "body": pa.string()}
)
LONGEST_WAIT = 300.0

# Takes a cursor (None: from the beginning) and the most items wanted; returns (status or None, response headers, body).
PageCall = Callable[[str | None, int], tuple]


def http_api(url: str, headers: dict | None = None, open_transport: Callable[[], Transport] = urllib_transport) -> Callable[[], PageCall]:
    """An API that takes ``cursor`` and ``limit`` in its query string."""

    def open_api() -> PageCall:
        send = open_transport()

        def call(cursor: str | None, limit: int) -> tuple:
            query = {"limit": limit} if cursor is None else {"cursor": cursor, "limit": limit}
            return send(f"{url}{'&' if '?' in url else '?'}{urlencode(query)}", headers or {})

        return call

    return open_api


def call_page(call: PageCall, cursor: str | None, limit: int, attempts: int, wait: float) -> tuple[str, str | None] | None:
    """Body and next cursor of one page, or None if the API refuses it ``attempts`` times.

    Between calls it waits as long as the API asks for, else ``wait`` seconds, doubled each time.
    A body that is no page counts as a refusal; it may have been cut off.
    """
    for attempt in range(attempts):
        status, headers, body = call(cursor, limit)
        if status == 200:
            try:
                text = body.decode()
                following = json.loads(text)["next_cursor"]
                return text, None if following is None else str(following)
            except (AttributeError, KeyError, TypeError, ValueError):
                pass
        elif status is not None and status < 500 and status not in (408, 429):
            return None
        asked = {k.lower(): v for k, v in headers.items()}.get("retry-after", "")
        if attempt + 1 < attempts:
            time.sleep(min(float(asked) if asked.isdecimal() else wait * 2**attempt, LONGEST_WAIT))
    return None


def stored_pages(spark: SparkSession, store: str) -> DataFrame:
    """All pages pulled into the folder ``store``, which is made if it does not exist."""
    spark.createDataFrame([], PAGE_SCHEMA).write.mode("ignore").parquet(store)
    return spark.read.schema(PAGE_SCHEMA).parquet(store)


def follow_pages(spark: SparkSession, store: str) -> DataFrame:
    """The same pages as a stream, which goes on while pulls add to them."""
    stored_pages(spark, store)
    return spark.readStream.schema(PAGE_SCHEMA).parquet(store)


def pull(
    spark: SparkSession,
    apis: dict[str, Callable[[], PageCall]],
    store: str,
    start: dict[str, str] | None = None,
    limit: int = 500,
    pages_per_step: int = 1000,
    attempts: int = 6,
    wait: float = 1.0,
) -> DataFrame:
    """Pull every API to its last page and return the stored pages.

    ``apis`` opens each API inside a task.  An API without stored pages begins
    at its cursor in ``start``, or at the beginning; one whose last page is
    stored is left alone.  If an API keeps refusing a page, the others are still
    pulled to their end, then an error names it; the next pull asks for that
    page again.  Only one pull at a time may write to a store.
    """

    def pull_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for api, cursor, first in zip(*batch.to_pydict().values(), strict=True):
                call = apis[api]()
                for page in range(first, first + pages_per_step):
                    found = call_page(call, cursor, limit, attempts, wait)
                    if found is None:
                        break
                    row = {"api": api, "page": page, "cursor": cursor, "next_cursor": found[1], "fetched_at": dt.datetime.now(dt.timezone.utc), "body": found[0]}
                    yield pa.RecordBatch.from_pylist([row], PAGE_ARROW)
                    cursor = found[1]
                    if cursor is None:
                        break

    refused: set[str] = set()
    asked: dict[str, int] = {}
    while True:
        # One row for each API.
        last = stored_pages(spark, store).groupBy("api").agg(F.max_by(F.struct("next_cursor", "page"), "page").alias("last"))
        state = {r.api: (r.last.next_cursor, r.last.page + 1) for r in last.collect()}
        todo = []
        for api in apis:
            cursor, page = state.get(api, ((start or {}).get(api), 0))
            if asked.get(api) == page:
                refused.add(api)
            elif page == 0 or cursor is not None:
                todo.append((api, cursor, page))
        if not todo:
            break
        asked = {api: page for api, _, page in todo}
        tasks = spark.createDataFrame(todo, "api string, cursor string, page long").repartition(len(todo), "api")
        tasks.mapInArrow(pull_in_task, PAGE_SCHEMA).write.mode("append").parquet(store)
    if refused:
        raise RuntimeError(f"no answer to the next page of: {', '.join(sorted(refused))}")
    return stored_pages(spark, store).where(F.col("api").isin(*apis))


def page_items(pages: DataFrame, item_schema: str) -> DataFrame:
    """One row for each item of the pages, batch or stream, with the fields of ``item_schema`` as served."""
    items = F.from_json("body", f"items array<struct<{item_schema}>>").getField("items")
    return pages.select(F.explode(items).alias("item")).select("item.*")


def page_payloads(pages: DataFrame, run_id: str) -> DataFrame:
    """The pages as payloads of the source named like their API, for ingest."""
    none = F.lit(None).cast("string")
    return pages.select(
        F.xxhash64(F.lit(run_id), "api", "page").alias("payload_id"),
        F.lit(run_id).alias("run_id"),
        F.col("api").alias("source_id"),
        "fetched_at",
        F.lit(200).alias("http_status"),
        F.lit("application/json").alias("content_type"),
        *(none.alias(c) for c in ("content_encoding", "zip_member", "etag", "last_modified", "retry_after")),
        F.octet_length("body").cast("long").alias("content_length"),
        F.encode("body", "UTF-8").alias("body"),
    )
