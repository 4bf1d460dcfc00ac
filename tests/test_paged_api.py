"""Pulling paged APIs.  The APIs and their items are made up for the tests."""

import json
import os

import pytest

from ioclake.sources.paged_api import follow_pages, http_api, page_items, page_payloads, pull, stored_pages
from ioclake.sources.parsers import decoded_payloads, parse_paged

ITEM = "id long, value string"


def numbers(count, refused=(), down_at=None, log=None):
    """An API of ``count`` items that refuses the cursors in ``refused`` once and ``down_at`` always."""

    def open_api():
        left = set(refused)

        def call(cursor, limit):
            if log is not None:
                with open(log, "a") as f:
                    f.write(f"{cursor}\n")
            if cursor == down_at is not None:
                return 503, {}, None
            if cursor in left:
                left.remove(cursor)
                return 429, {"Retry-After": "0"}, None
            start = int(cursor or 0)
            items = [{"id": k, "value": f"é{k}", "more": [k]} for k in range(start, min(start + limit, count))]
            following = str(start + limit) if start + limit < count else None
            return 200, {}, json.dumps({"items": items, "next_cursor": following}).encode()

        return call

    return open_api


def ids(pages):
    return sorted(r.id for r in page_items(pages, ITEM).collect())


@pytest.mark.parametrize("limit", [1, 7, 23, 100])
def test_all_items_arrive_once_whatever_the_page_size(spark, workdir, limit):
    pages = pull(spark, {"a": numbers(23, {"7", None}), "b": numbers(0)}, os.path.join(workdir, "p"), limit=limit, pages_per_step=4, wait=0)
    assert ids(pages) == list(range(23))
    assert pages.where("api = 'b'").count() == 1


def test_a_pull_goes_on_from_the_last_stored_page(spark, workdir):
    store, log = os.path.join(workdir, "p"), os.path.join(workdir, "calls")
    with pytest.raises(RuntimeError, match="next page of: a"):
        pull(spark, {"a": numbers(30, down_at="20"), "b": numbers(5)}, store, limit=5, attempts=2, wait=0)
    assert ids(stored_pages(spark, store).where("api = 'a'")) == list(range(20))
    assert ids(stored_pages(spark, store).where("api = 'b'")) == list(range(5))
    pages = pull(spark, {"a": numbers(30, log=log)}, store, limit=5, wait=0)
    assert ids(pages) == list(range(30))
    assert open(log).read().split() == ["20", "25"]
    pull(spark, {"a": numbers(30, log=log)}, store, limit=5, wait=0)
    assert len(open(log).read().split()) == 2


def test_a_start_cursor_skips_what_lies_before_it(spark, workdir):
    assert ids(pull(spark, {"a": numbers(9)}, os.path.join(workdir, "p"), {"a": "6"}, limit=2)) == [6, 7, 8]


def test_a_stream_sees_every_page_once_across_restarts(spark, workdir):
    store, out, state = (os.path.join(workdir, n) for n in ("p", "out", "state"))

    def stream():
        items = page_items(follow_pages(spark, store), ITEM)
        items.writeStream.format("parquet").option("checkpointLocation", state).trigger(availableNow=True).start(out).awaitTermination()

    with pytest.raises(RuntimeError):
        pull(spark, {"a": numbers(30, down_at="20")}, store, limit=5, attempts=1)
    stream()
    pull(spark, {"a": numbers(30)}, store, limit=5)
    stream()
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(30))


def test_pages_feed_the_ingest_parsers(spark, workdir, make_feed):
    _, source = make_feed("json", ["{}"], root_path="items")
    pages = pull(spark, {"test_src": numbers(12)}, os.path.join(workdir, "p"), limit=5)
    found = parse_paged(decoded_payloads(page_payloads(pages, "run"), source), ["items"]).collect()
    assert sorted(r.value for r in found) == sorted(f"é{k}" for k in range(12))


def test_cursor_and_limit_go_into_the_address():
    calls = []
    call = http_api("https://feed.example/v1?kind=url", {"X": "1"}, lambda: lambda url, headers: calls.append((url, headers)) or (200, {}, b""))()
    call(None, 5), call("a b&c", 5)
    assert calls == [("https://feed.example/v1?kind=url&limit=5", {"X": "1"}), ("https://feed.example/v1?kind=url&cursor=a+b%26c&limit=5", {"X": "1"})]
