"""Allow and block rules for page addresses, looked up in Bloom filter cascades.

A rule names a host and the beginning of a path.  It fits its host and all
subdomains, and the longest fitting rule decides.  For each address only the
keys that some rule's shape (labels in the host, characters in the path) allows
can match.  All such keys of a corpus are known before it is filtered, so
membership can be exact without a join: the first level of a cascade encodes
the listed keys, the second the other keys that the first lets through, the
third the listed keys that the second lets through, and so on until none is
left.  The first level that rejects a key tells on which side it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.text_bytes import mix
from ioclake.tables import read, write_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Host, beginning of the path, and whether such pages are kept.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


class Level(NamedTuple):
    """One Bloom filter."""

    words: np.ndarray
    hashes: int
    seed: int

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Bit numbers of each key, one hash function at a time."""
        first = mix(keys.astype(np.uint64) ^ mix(np.array([self.seed], np.uint64)))
        step = mix(first) | np.uint64(1)
        for _ in range(self.hashes):
            yield first % np.uint64(len(self.words) * 64)
            first = first + step

    def passes(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for bit in self.places(keys):
            out &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return out


def contains(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Exact membership of keys that belong to the corpus for which the cascade was built."""
    listed = np.zeros(len(keys), bool)
    undecided = np.arange(len(keys))
    for number, level in enumerate(levels):
        passed = level.passes(keys[undecided])
        listed[undecided[~passed]] = number % 2 == 1
        undecided = undecided[passed]
    listed[undecided] = len(levels) % 2 == 1
    return listed


def encode_level(keys: DataFrame, number: int, rate: float, seed: int) -> Level:
    """A filter of ``number`` keys that lets through about ``rate`` of all others; its bits are gathered by Spark."""
    size = max(1, math.ceil(number * -math.log(rate) / math.log(2) ** 2 / 64))
    level = Level(np.zeros(size, np.uint64), max(1, round(-math.log2(rate))), seed)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = Level(np.broadcast_to(np.uint64(0), size), *level[1:])
        for batch in batches:
            for bit in empty.places(np.asarray(batch.column(0))):
                mask = np.uint64(1) << (bit & np.uint64(63))
                yield pa.record_batch([pa.array((bit >> np.uint64(6)).astype(np.int64)), pa.array(mask.view(np.int64))], ["word", "mask"])

    found = keys.mapInArrow(bits, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    level.words[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return level


def build_cascade(listed: DataFrame, others: DataFrame) -> list[Level]:
    """Levels that tell the distinct 64-bit keys of ``listed`` from those of ``others``.

    All levels together take a few bits for each listed key, however many others there are.
    """
    spark = listed.sparkSession
    sides, levels = [write_table(listed, "listed-keys"), write_table(others, "other-keys")], []
    numbers = [side.count() for side in sides]
    while numbers[len(levels) % 2]:
        side = len(levels) % 2
        rate = 0.5 if levels else min(0.5, max(1e-6, numbers[0] / max(1, numbers[1])))
        levels.append(encode_level(sides[side], numbers[side], rate, len(levels) + 1))
        level = spark.sparkContext.broadcast(levels[-1])

        def passing(batches: Iterator[pa.RecordBatch], level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(level.value.passes(np.asarray(batch.column(0)))))

        sides[1 - side] = write_table(sides[1 - side].mapInArrow(passing, "key long"), "passing-keys")
        numbers[1 - side] = sides[1 - side].count()
    return levels


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path without query; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, HOST_AND_PATH, k), F.lit("")) for k in (1, 2))
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def possible_rules(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rules of the given shapes that would fit, longest first."""
    labels = F.size(F.split(host, r"\."))
    fitting = [
        F.when((labels >= n) & (F.length(path) >= k), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, k)))
        for n, k in shapes
    ]
    longest_first = lambda a, b: F.length(b) - F.length(a)
    return F.array_sort(F.array_compact(F.array(*fitting)), longest_first)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    ``rules`` has host, path and action (``allow`` or ``block``); each host and
    path occurs once.  Of equally long rules the one with more host labels
    decides.  Addresses that no rule fits are on no list and are allowed, as
    are null addresses, whose host and path are empty.
    """
    shape = (F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size"))
    shapes = [tuple(r) for r in rules.select(*shape).distinct().orderBy(F.desc("labels"), F.desc("size")).collect()]
    host, path = host_and_path(F.col(url_column))
    known = pages.select(id_column, host.alias("host"), path.alias("path"))
    known = known.withColumn("fitting", possible_rules(F.col("host"), F.col("path"), shapes) if shapes else F.array().cast("array<string>"))

    corpus = known.select(F.explode("fitting").alias("rule")).select(F.xxhash64("rule").alias("key")).distinct()
    keys = rules.select(F.xxhash64(F.concat("host", "path")).alias("key"), "action")
    corpus = write_table(corpus.join(keys, "key", "left"), "address-keys")
    cascades = {}
    for action in ("allow", "block"):
        is_listed = F.coalesce(F.col("action") == action, F.lit(False))
        cascades[action] = build_cascade(corpus.where(is_listed).select("key"), corpus.where(~is_listed).select("key"))
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.arrow_udf("struct<place: int, verdict: string>")
    def decide(keys: pa.Array) -> pa.Array:
        ends, flat = np.asarray(keys.offsets), np.asarray(keys.values)
        blocked, allowed = (contains(shared.value[a], flat) for a in ("block", "allow"))
        hits = np.append(np.flatnonzero(blocked | allowed), len(flat))
        first = hits[np.searchsorted(hits, ends[:-1])]
        found = first < ends[1:]
        verdict = np.where(found & np.append(blocked, False)[first], "block", "allow")
        place = pa.array((first - ends[:-1] + 1).astype(np.int32), mask=~found)
        return pa.StructArray.from_arrays([place, pa.array(verdict, pa.string())], ["place", "verdict"])

    judged = known.withColumn("found", decide(F.transform("fitting", lambda r: F.xxhash64(r))))
    return judged.select(id_column, "host", "path", F.get("fitting", F.col("found.place") - 1).alias("rule"), "found.verdict")


def run_url_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the crawl rules keep, and the rule that decides."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, action string")
    return judge_urls(read(spark, root, "pages"), rules)
