"""Embedding and address operators against brute force, with odd rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ioclake.llm import hash_forest, url_rules, vector_links
from ioclake.operators.components import connected_components


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(300, 20))
    rows[100:160] = rows[0] + 0.05 * rng.normal(size=(60, 20))
    rows[160:170] = rows[1]
    rows[170] = 3 * rows[2]
    return [(k, v) for k, v in enumerate(rows.tolist())]


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1001, []), (1002, [0.0] * 20), (1003, [float("nan")] * 20), (1004, [None, *[1.0] * 19]), (1005, [1.0]), (1006, [float("inf")] * 20), (1050, None)]
    return spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("node", F.lit("clash"))


def unit(vectors):
    x = np.array([v for _, v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_links_equal_all_pairs(table, vectors, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", 25)
    x = unit(vectors)
    linked = x @ x.T >= 0.9
    group = np.arange(len(x))
    for a, b in np.argwhere(linked):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.vector_links(table, "vec_id", "embedding").collect()}
    assert len(found) == table.count()
    for k in range(len(x)):
        assert found[k] == (linked[k].sum() - 1, group[k], group[k] == k)
    assert all(found[k] == (0, k, True) for k in found if k >= 1000)
    assert vector_links.vector_links(table.where("false"), "vec_id", "embedding").count() == 0


def test_links_of_vectors_that_vary_in_few_directions(spark):
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(6, 48))
    x = rng.normal(size=(1500, 6)) @ directions
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=x.shape[:1] + (6,)) @ directions
    aside -= (aside * x).sum(1, keepdims=True) * x
    rows = list(enumerate(np.concatenate([x, x + 0.48 * aside / np.linalg.norm(aside, axis=1, keepdims=True)]).tolist()))
    linked = (unit(rows) @ unit(rows).T >= 0.9).sum(1) - 1
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding").collect()
    assert sum(r.n_links for r in found) >= 0.999 * linked.sum()
    assert all(r.n_links <= linked[r.vec_id] for r in found)


def test_nearest_vectors(table, vectors):
    x = unit(vectors)
    found = {}
    for r in hash_forest.nearest_vectors(table, table.where("vec_id % 10 = 0"), "vec_id", "embedding").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 10))
    hits = 0
    for q, near in found.items():
        cosine = x @ x[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(len(x)), -np.round(cosine, 12)))[:5]
        hits += len({*best.tolist()} & {i for i, _ in near})
        assert all(s == pytest.approx(cosine[i], abs=1e-12) for i, s in near) and len(near) == 5
    assert hits >= 0.9 * 5 * len(found)


def test_vectors_of_two_lengths_are_each_compared(spark):
    rng = np.random.default_rng(8)
    rows = [(k, v) for k, v in enumerate(rng.normal(size=(30, 12)).tolist() + rng.normal(size=(8, 7)).tolist())]
    rows += [(100, rows[0][1]), (101, rows[31][1]), (102, rows[31][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.vector_links(table, "vec_id", "embedding", cosine=0.99).collect()}
    assert found == {k: (0, k) for k in range(38)} | {0: (1, 0), 100: (1, 0), 31: (2, 31), 101: (2, 31), 102: (2, 31)}
    near = hash_forest.nearest_vectors(table, table.where("vec_id in (0, 31)"), "vec_id", "embedding", 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in near][0] == (0, 100) and [(r.query_id, r.vec_id) for r in near][2:] == [(31, 101), (31, 102)]


def test_few_vectors_are_all_found(table):
    few = table.where("vec_id < 3")
    found = hash_forest.nearest_vectors(few, few, "vec_id", "embedding").collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, k) for q in range(3) for k in (1, 2)]
    assert hash_forest.nearest_vectors(table.where("false"), few.where("false"), "vec_id", "embedding").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101), (101, 100)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 61)} | {100: 100, 101: 100}
    assert connected_components(links.where("false")).count() == 0


def judged(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, v) for h, p, v in url_rules.CRAWL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_longest_rule_decides(spark):
    urls = [
        None, "", "org", "http://org", "http://ORG/", "http://xorg/", "http://a.Example.ORG/es/1", "x://example.org/en/1?", "http://example.org/en/2#/en/1",
        "a://b://org/", "http://example.org?/es/", "http://.com/fr/", "http://com./de/", "http:///es/", "http://shop.com/de/x", "http://shop.com/fr/x",
    ]
    urls += [f"https://h{k}.example.{t}/{p}/{k}" for k in range(40) for t in ("org", "com", "net") for p in ("en", "es", "de", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "host string, path string, action string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == judged(urls[r.page_id]) for r in found)
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_cascade_is_exact(spark):
    listed, others = spark.range(500).select(F.xxhash64("id").alias("key")), spark.range(500, 20_000).select(F.xxhash64("id").alias("key"))
    levels = url_rules.build_cascade(listed, others)
    inside, outside = (np.array([r.key for r in side.collect()]) for side in (listed, others))
    assert url_rules.contains(levels, inside).all() and not url_rules.contains(levels, outside).any()
    assert sum(len(level.words) for level in levels) * 64 < 40 * 500
