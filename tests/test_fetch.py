"""The HTTP transport with an opener and a resolver in place of the network.  Hosts, addresses and the token are made up."""

import io
import urllib.error
from email.message import Message
from http.client import IncompleteRead

import pytest

from ioclake.sources.fetch import may_contact, urllib_transport

ADDRESSES = {
    "feed.example": ["8.8.8.8"], "other.example": ["9.9.9.9"], "mixed.example": ["8.8.8.8", "10.0.0.1"], "meta.example": ["169.254.169.254"],
    "mapped.example": ["::ffff:127.0.0.1"], "local.example": ["::1"],
}


class Response(io.BytesIO):
    status, headers = 200, {"ETag": "x"}


class BrokenOff(Response):
    def read(self, size=-1):
        raise IncompleteRead(b"part")


def transport(pages, log=None, **settings):
    def open_url(request, timeout):
        if log is not None:
            log.append((request.full_url, request.get_header("Authorization")))
        page = pages[request.full_url]
        if isinstance(page, tuple):
            code, location = page
            headers = Message()
            if location:
                headers["Location"] = location
            raise urllib.error.HTTPError(request.full_url, code, "", headers, None)
        if isinstance(page, Exception):
            raise page
        return page

    return urllib_transport(resolve=ADDRESSES.__getitem__, open_url=open_url, **settings)


@pytest.mark.parametrize("host", ["mixed.example", "meta.example", "mapped.example", "local.example"])
def test_internal_addresses_are_never_contacted(host):
    log = []
    assert transport({}, log)(f"https://{host}/x", {}) == (403, {}, None)
    assert transport({"https://feed.example/": (302, f"https://{host}/x")}, log)("https://feed.example/", {}) == (403, {}, None)
    assert [url for url, _ in log] == ["https://feed.example/"]


def test_plain_http_needs_permission():
    assert not may_contact("http://feed.example/", resolve=ADDRESSES.__getitem__)
    assert may_contact("http://feed.example/", True, ADDRESSES.__getitem__)
    assert not may_contact("file:///etc/hosts", True, ADDRESSES.__getitem__)
    assert transport({"https://feed.example/": (301, "http://feed.example/")})("https://feed.example/", {}) == (403, {}, None)


def test_redirects_leave_the_credentials_behind():
    log = []
    pages = {"https://feed.example/a": (302, "/b"), "https://feed.example/b": (307, "https://other.example/c"), "https://other.example/c": Response(b"body")}
    assert transport(pages, log)("https://feed.example/a", {"Authorization": "Bearer made-up"}) == (200, {"ETag": "x"}, b"body")
    assert [token for _, token in log] == ["Bearer made-up", "Bearer made-up", None]
    assert transport({"https://feed.example/": (302, "/")})("https://feed.example/", {}) == (302, {}, None)


def test_bodies_too_long_or_cut_off():
    url = "https://feed.example/"
    assert transport({url: Response(b"x" * 11)}, max_bytes=10)(url, {})[::2] == (413, None)
    assert transport({url: Response(b"x" * 10)}, max_bytes=10)(url, {})[::2] == (200, b"x" * 10)
    assert transport({url: BrokenOff()})(url, {}) == (None, {}, None)
    assert transport({url: TimeoutError()})(url, {}) == (None, {}, None)
    assert transport({url: (404, None)})(url, {}) == (404, {}, None)
