"""Groups of documents whose sets of word shingles overlap, by count-vector R-trees.

A document is the set of its distinct word shingles.  Hashing the shingles
into groups and counting each group makes it a point.  Two sets share at most
the sum of the smaller counts of each group, and a box of points gives the same
bound for all documents in it.  An R-tree over the points finds the pairs that
may overlap enough; their sets decide.

The trees work on bounded blocks of documents.  Rows with equal sets are one
node.  Sets that agree in at least one signature of ``BAND`` smallest hashes are
brought together.  There are as many signatures as it takes for sets at the
threshold to miss each other in all of them with a probability of at most
``MISSED``; more similar ones do so less often.  A large collection of them is dealt into blocks, and
every pair of blocks is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.operators.components import connected_components
from ioclake.llm.text_bytes import MULTIPLIER, mix, shingle_hashes, text_slices, word_hashes
from ioclake.tables import read, write_table

SHINGLE_WORDS = 4
PERCENT = 85
BAND = 4
MISSED = 1e-7
GROUPS = 64
LEAF, FANOUT = 16, 8
BLOCK_SETS = 1000


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set; 0 for the empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ MULTIPLIER))])
    size = np.diff(bounds)
    ids = mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64))
    return np.where(size > 0, ids, np.uint64(0)).view(np.int64)


def bands_for(percent: int) -> int:
    """How many signatures bring sets with this overlap together."""
    apart = 1 - (percent / 100) ** BAND
    return math.ceil(math.log(MISSED) / math.log(apart)) if apart > 0 else 1


def band_signatures(shingles: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """``bands`` hashes for each row, each of the smallest values of its shingles under ``BAND`` hash functions."""
    full = np.flatnonzero(np.diff(bounds) > 0)
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    if not len(full):
        return out.view(np.int64)
    starts = bounds[:-1][full]
    for band in range(bands):
        value = np.full(len(full), band, np.uint64)
        for k in range(BAND):
            seed = mix(np.array([band * BAND + k + 1], np.uint64))
            scrambled = (shingles ^ seed) * (seed | np.uint64(1))
            scrambled ^= scrambled >> np.uint64(32)
            value = mix(value * MULTIPLIER + np.minimum.reduceat(scrambled * MULTIPLIER, starts))
        out[full, band] = value
    return out.view(np.int64)


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each row: doc_id, a hash of its text, the size and id of its set, and its signatures."""
    number = bands_for(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for data, offsets in text_slices(batch.column(2)):
                shingles, bounds = shingle_hashes(*word_hashes(data, offsets), words)
                rows = len(bounds) - 1
                bands = band_signatures(shingles, bounds, number)
                ends = pa.array(np.arange(rows + 1) * number, pa.int32())
                yield pa.record_batch(
                    [*(c.slice(first, rows) for c in batch.columns[:2]), pa.array(np.diff(bounds)), pa.array(set_ids(shingles, bounds)), pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))],
                    ["doc_id", "text_key", "n_shingles", "set_id", "bands"],
                )
                first += rows

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>")


class Tree:
    """R-tree over count vectors; every node keeps the largest count of each group and its smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        # Similar sets have similar sizes and similar counts in every group.
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = []
        top, least, width = self.points, self.sizes, LEAF
        while len(top) > width:
            starts = np.arange(0, len(top), width)
            top, least = np.maximum.reduceat(top, starts), np.minimum.reduceat(least, starts)
            self.levels.append((top, least, width))
            width = FANOUT

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Numbers of the points whose sets may overlap enough with a set of this point and size."""
        nodes = np.arange(len(self.levels[-1][0]) if self.levels else len(self.points))
        for k in range(len(self.levels), -1, -1):
            top, least = self.levels[k - 1][:2] if k else (self.points, self.sizes)
            bound = np.minimum(top[nodes], point).sum(1)
            # With at most `bound` in common, the union has at least size + least - bound.
            nodes = nodes[100 * bound >= percent * np.maximum(size, size + least[nodes] - bound)]
            if not k or not len(nodes):
                break
            width, below = self.levels[k - 1][2], len(self.levels[k - 2][0]) if k > 1 else len(self.points)
            nodes = (nodes[:, None] * width + np.arange(width)).ravel()
            nodes = nodes[nodes < below]
        return self.order[nodes]


def root_of(parent: list[int], k: int) -> int:
    while parent[k] != k:
        parent[k] = parent[parent[k]]
        k = parent[k]
    return k


def linking_pairs(sets: list[np.ndarray], left: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what overlaps enough; ``left`` tells the two blocks apart.

    With two blocks only links between them are looked for.  Pairs that earlier
    links connect already are not verified again.
    """
    sizes = np.array([len(s) for s in sets])
    points = np.zeros((len(sets), GROUPS), np.int32)
    row = np.repeat(np.arange(len(sets)), sizes)
    np.add.at(points, (row, (np.concatenate(sets) >> np.uint64(58)).astype(np.int64)), 1)
    crossing = not left.all()
    inside = np.flatnonzero(~left) if crossing else np.arange(len(sets))
    tree = Tree(points[inside], sizes[inside])
    parent, links = list(range(len(sets))), []
    for a in np.flatnonzero(left):
        for b in inside[tree.near(points[a], int(sizes[a]), percent)]:
            if (crossing or b > a) and (x := root_of(parent, int(a))) != (y := root_of(parent, int(b))):
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    parent[x] = y
                    links.append((int(a), int(b)))
    return links


def search_blocks(words: int, percent: int):
    """Links within each block or pair of blocks, from rows sorted by it."""

    def links(rows: list[tuple[int, bool, str]]) -> Iterator[tuple[int, int]]:
        known: dict[int, tuple[np.ndarray, bool]] = {}
        texts = pa.array([r[2] for r in rows], pa.large_string())
        at = 0
        for piece in text_slices(texts):
            shingles, bounds = shingle_hashes(*word_hashes(*piece), words)
            for k, found in enumerate(set_ids(shingles, bounds).tolist()):
                set_id, left, _ = rows[at]
                if found == set_id:  # another text may have the same doc_id
                    known.setdefault(set_id, (shingles[bounds[k] : bounds[k + 1]].copy(), left))
                at += 1
        ids = list(known)
        left = np.array([known[i][1] for i in ids], bool)
        if len(ids) > 1 and left.any():
            for a, b in linking_pairs([known[i][0] for i in ids], left, percent):
                yield ids[a], ids[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, found = None, [], []
        for batch in batches:
            for *now, set_id, left, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != key:
                    found += links(held) if len(held) > 1 else []
                    key, held = now, []
                held.append((set_id, left, text))
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])
                found = []
        found += links(held) if len(held) > 1 else []
        if found:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    return run


def jaccard_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): text_key (a hash of the text), n_shingles, component_id and group.

    Two rows link when their common shingles are at least ``percent`` hundredths
    of all their shingles.  ``component_id`` is the smallest doc_id that links
    reach.  Rows without a word link with nothing, not even with each other.  ``group`` is
    the same for all rows of a group and null without a word; unlike
    component_id it tells groups apart when several texts have the same doc_id.
    """
    sets = write_table(describe_sets(docs, words, percent), "shingle-sets")
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    keys = distinct.select("set_id", F.posexplode("bands").alias("band", "signature"))
    # A signature's sets meet at its smallest one; signatures of one set fall away.
    meeting = keys.groupBy("band", "signature").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    together = keys.join(meeting, ["band", "signature"]).select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    near = write_table(connected_components(together), "near-sets")

    size = near.groupBy("component").agg(F.count("*").alias("n"))
    placed = near.join(size, "component").withColumn("blocks", F.ceil(F.col("n") / BLOCK_SETS).cast("int"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each block meets itself and all others: (own, other) has this set on the left, (other, own) on the right.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = placed.select("component", F.col("node").alias("set_id"), "block", other).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_id", (F.col("block") <= F.col("other")).alias("left")
    )
    rows = paired.join(distinct.select("set_id", "doc_id"), "set_id").join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    rows = rows.select("component", "i", "j", "set_id", "left", "text").repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    links = rows.mapInArrow(search_blocks(words, percent), "a long, b long")

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    members = distinct.select("set_id", "doc_id").join(groups, "set_id")
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = distinct.select("set_id", "doc_id").join(groups, "set_id", "left").join(least, "component", "left")
    found = found.select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("component", "set_id").alias("group"))
    named = sets.join(found, "set_id", "left")
    return named.select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The row with the smallest doc_id of each group, with all its columns, and all rows without a word."""
    groups = write_table(jaccard_groups(docs, words, percent), "groups")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    chosen = groups.where("group is not null").groupBy("group").agg(first).select("first.*")
    chosen = chosen.union(groups.where("group is null").select("doc_id", "text_key")).distinct()
    key = next(name for k in range(len(docs.columns) + 1) if (name := f"text_key_{k}") not in docs.columns)
    keyed = docs.withColumn(key, F.xxhash64("text"))
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
    same = keyed["doc_id"].cast("long").eqNullSafe(chosen["chosen_id"]) & (keyed[key] == chosen["chosen_key"])
    kept = keyed.join(chosen, same, "left_semi")
    repeated = groups.groupBy("doc_id", "text_key").count().where("count > 1").limit(1).count()
    return (kept.dropDuplicates(["doc_id", key]) if repeated else kept).drop(key)


def run_jaccard_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, as groups named by their smallest id."""
    return jaccard_groups(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
