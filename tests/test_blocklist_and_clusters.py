"""Blocklists and clusters against plain Python versions, on small invented rows and on the sample tables."""

import ipaddress
from collections import defaultdict
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from ioclake.operators.infrastructure import cluster_infrastructure
from ioclake.operators.network import DENIED_NETWORKS
from ioclake.plans.blocklist import  fewest_networks, network_text
from ioclake.tables import read


def test_networks_are_the_fewest_that_hold_exactly_the_addresses(spark):
    texts = [f"8.8.{k // 256}.{k % 256}" for k in range(3, 700)] + ["255.255.255.255", "0.0.0.0", "2001:db8::", "2001:db8::1", "2001:db8::2", "::5"]
    rows = [(name, format(int(a), f"0{a.max_prefixlen}b"), a.max_prefixlen, 1) for name in "ab" for a in map(ipaddress.ip_address, texts[: 50 if name == "b" else None])]
    found = fewest_networks(spark.createDataFrame(rows, "list string, bits string, width int, n long"))
    found = found.select("list", network_text(F.col("bits"), F.col("width")).alias("entry"), "n").collect()
    for name, part in (("a", texts), ("b", texts[:50])):
        addresses = [ipaddress.ip_address(t) for t in part]
        expected = {str(n) for v in (4, 6) for n in ipaddress.collapse_addresses(a for a in addresses if a.version == v)}
        mine = {r.entry: r.n for r in found if r.list == name}
        assert set(mine) == expected
        assert all(ipaddress.ip_network(e).num_addresses == n for e, n in mine.items())


def place(host, only_address=False):
    try:
        address = ipaddress.ip_address(host)
        return None if any(address in ipaddress.ip_network(n) for n in DENIED_NETWORKS) else address
    except ValueError:
        return None if only_address else host.lower() or None


def clusters(indicators, resolutions):
    above = {}

    def root(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for host, address in resolutions:
        a, b = place(host), address and place(address, True)
        if a and b:
            above[root(a)] = root(b)
    groups = defaultdict(set)
    for i, kind, value in indicators:
        if kind in ("url", "domain", "ipv4", "ipv6"):
            at = place(urlsplit(value).hostname or "" if kind == "url" else value, kind.startswith("ip"))
            if at:
                groups[root(at)].add(i)
    return {(i, min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_clusters_reach_through_hosts_and_addresses_that_are_not_stored(spark):
    indicators = [
        ("1", "url", "https://A.example/x"), ("2", "domain", "a.example"), ("3", "ipv4", "8.8.8.8"), ("4", "url", "http://[2001:4860::0:1]:8/"),
        ("5", "ipv6", "2001:4860:0::1"), ("6", "domain", "sub.a.example"), ("7", "ipv4", "10.0.0.1"), ("8", "url", "http://10.0.0.1/"),
        ("9", "domain", "c.example"), ("10", "md5", "a.example"), ("11", "ipv4", "no address"), ("12", "domain", "no address"), ("13", "url", "nothing"),
    ]
    resolutions = [("a.EXAMPLE", "9.9.9.9"), ("b.example", "9.9.9.9"), ("b.example", "8.8.8.8"), ("c.example", "10.0.0.1"), ("c.example", None), ("sub.a.example", "10.0.0.1"), ("c.example", "?")]
    frames = spark.createDataFrame(indicators, "id string, type string, value string"), spark.createDataFrame(resolutions, "host string, address string")
    found = {tuple(r) for r in cluster_infrastructure(*frames).collect()}
    assert found == clusters(indicators, resolutions) == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 2), ("5", "4", 2)}
    assert cluster_infrastructure(frames[0].limit(0), frames[1].limit(0)).count() == 0


def test_clusters_of_the_sample_tables(spark, data_root):
    root = f"{data_root}/odd"
    frames = read(spark, root, "indicators").select("id", "type", "value"), read(spark, root, "host_resolutions").select("host", "address")
    found = [tuple(r) for r in cluster_infrastructure(*frames).collect()]
    assert set(found) == clusters(*(f.collect() for f in frames))
    assert len(found) == len(set(found)) > 0
