"""Delivering batches to sinks until each is accepted.

Batches are sent from the tasks that hold them.  Every answer goes to a ledger,
and a batch counts as delivered only when a row there has a 2xx status.  What
was refused, or lost with its executor, is sent again, so a sink gets every
batch at least once; sinks tell repeats by the ids in the body.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.sources.fetch import FORBIDDEN, may_contact, open_without_redirects

LEDGER_SCHEMA = "sink_id string, batch_seq long, attempt int, status int"
LEDGER_ARROW = pa.schema({"sink_id": pa.string(), "batch_seq": pa.int64(), "attempt": pa.int32(), "status": pa.int32()})

# Takes (sink id, body, attempt from 1) and returns the HTTP status, or None if there was no answer.
Send = Callable[[str, str, int], int | None]


def http_sender(targets: dict[str, str], headers: dict[str, dict] | None = None, timeout: float = 10.0) -> Callable[[], Send]:
    """Posts JSON bodies to each sink's address; internal addresses are never contacted and redirects not followed."""

    def open_sender() -> Send:
        open_url = open_without_redirects()

        def send(sink: str, body: str, attempt: int) -> int | None:
            own = {"Content-Type": "application/json", "Delivery-Attempt": str(attempt)} | (headers or {}).get(sink, {})
            try:
                if not may_contact(targets[sink]):
                    return FORBIDDEN
                with open_url(urllib.request.Request(targets[sink], body.encode(), own, method="POST"), timeout=timeout) as response:
                    return response.status
            except urllib.error.HTTPError as error:
                return error.code
            except (HTTPException, OSError, ValueError):
                return None

        return send

    return open_sender


def deliver(batches: DataFrame, open_sender: Callable[[], Send], ledger: str, attempts: int = 3) -> DataFrame:
    """Send ``batches`` (sink_id, batch_seq, body) and return sink_id, batch_seq and whether it was ``accepted``.

    ``batches`` must give the same rows each time it is read, as a written table
    does.  ``ledger`` is the folder that keeps the answers to these batches: a
    later call with the same folder sends only those not accepted yet, each at
    most ``attempts`` times more.
    """
    spark = batches.sparkSession

    def answers() -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)

    def send_in_task(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = open_sender()
        for batch in rows:
            for sink, seq, body, attempt in zip(*batch.to_pydict().values(), strict=True):
                answer = {"sink_id": sink, "batch_seq": seq, "attempt": attempt, "status": send(sink, body, attempt)}
                yield pa.RecordBatch.from_pylist([answer], LEDGER_ARROW)

    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(ledger)
    keys = ["sink_id", "batch_seq"]
    for _ in range(attempts):
        so_far = answers().groupBy(*keys).agg(F.max("attempt").alias("sent"), F.bool_or(accepted()).alias("accepted"))
        left = batches.join(so_far, keys, "left").where("accepted is not true")
        if left.isEmpty():
            break
        todo = left.select(*keys, "body", (F.coalesce("sent", F.lit(0)) + 1).alias("attempt"))
        todo.mapInArrow(send_in_task, LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    taken = answers().where(accepted()).select(*keys, F.lit(True).alias("accepted")).distinct()
    return batches.select(*keys).join(taken, keys, "left").select(*keys, F.coalesce("accepted", F.lit(False)).alias("accepted"))


def accepted() -> F.Column:
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))
