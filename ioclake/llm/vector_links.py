"""Near-duplicate embeddings by inverted lists and product quantisation.

Centroids of a bounded sample divide the vectors into lists.  Each vector stays
in its own list and also visits the lists in which a vector that links with it
is likely to lie; of two lists, only one sends its vectors to the other.  Inside a list, residents are residual codes: one code for
each subspace.  A visitor looks up its distances to all codes once, sums them
for every resident, and adds the resident's own coding error as a bound.  Only
pairs that may still reach the threshold are compared exactly.

Equal vectors are one vector with a weight, and long lists are split into blocks,
so no task holds a whole group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.operators.components import connected_components
from ioclake.llm.vectors import comparable_vectors, matrix
from ioclake.tables import read, write_table

COSINE = 0.9
SAMPLE_VECTORS = 16_000
MOST_LISTS = 2048
CODES = 128
SUBSPACE = 8
BLOCK_VECTORS = 2000
VISITORS = 256
CERTAINTY = 3.4  # standard deviations
SPREAD_VECTORS = 256


class Quantizer(NamedTuple):
    centroids: np.ndarray
    books: list[np.ndarray]  # for each subspace: its codes' vectors
    reach: np.ndarray  # for each list and each other: by how much a visitor may prefer its own

    def lists(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and a mark for every list that it visits.

        A partner at the threshold differs from x as vectors near x differ from each
        other.  Its list is another one only if that difference outweighs x's own
        preference; lists for which this takes more than ``CERTAINTY`` standard deviations
        are not visited.  Of two
        lists, the lower visits the higher if their sum is even, else the higher the
        lower, so vectors of different lists meet once.
        """
        near = x @ self.centroids.T
        own = near.argmax(1)
        close = near[np.arange(len(x)), own][:, None] - near <= self.reach[own]
        home, other = own[:, None], np.arange(len(self.centroids))
        return own, close & ((home == other) | ((home < other) == ((home + other) % 2 == 0)))

    def encode(self, x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals and the length of what they leave out."""
        rest = x - self.centroids[own]
        codes, left = np.empty((len(x), len(self.books)), np.uint8), np.zeros(len(x))
        for s, book in enumerate(self.books):
            part = rest[:, s * SUBSPACE : (s + 1) * SUBSPACE]
            distance = (book**2).sum(1) - 2 * part @ book.T
            codes[:, s] = distance.argmin(1)
            left += ((part - book[codes[:, s]]) ** 2).sum(1)
        return codes, np.sqrt(left)

    def may_link(self, x: np.ndarray, at: int, codes: np.ndarray, error: np.ndarray, cosine: float) -> np.ndarray:
        """Visitor and resident numbers whose similarity, by table lookup, may reach ``cosine``."""
        bound = (x @ self.centroids[at])[:, None] + error[None, :] + 1e-9
        for s, book in enumerate(self.books):
            bound += (x[:, s * SUBSPACE : (s + 1) * SUBSPACE] @ book.T)[:, codes[:, s]]
        return np.argwhere(bound >= cosine)


def k_means(x: np.ndarray, k: int, rounds: int, unit: bool) -> np.ndarray:
    """Centroids of the rows of x; of length 1 if ``unit``."""
    rng = np.random.default_rng(3)
    centers = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = (x @ centers.T - (0 if unit else (centers**2).sum(1) / 2)).argmax(1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(x[order], starts)
        if unit:
            length = np.linalg.norm(sums, axis=1)
            used, sums, length = used[length > 1e-9], sums[length > 1e-9], length[length > 1e-9]
            centers[used] = sums / length[:, None]
        else:
            centers[used] = sums / np.diff(np.append(starts, len(x)))[:, None]
    return centers


def list_reach(sample: np.ndarray, centroids: np.ndarray, cosine: float) -> np.ndarray:
    """How far a difference at the threshold may shift a vector's preference from each list to each other.

    The spread along the line between two centroids is measured on differences
    between sample vectors around the first one.  It is taken to be at least that
    of differences in all directions alike, and no shift exceeds the difference's length.
    """
    reach = np.empty((len(centroids), len(centroids)), np.float32)
    number = min(SPREAD_VECTORS, len(sample))
    for k, center in enumerate(centroids):
        around = sample[np.argpartition(-(sample @ center), number - 1)[:number]]
        differences = around - np.roll(around, 1, axis=0)
        length = np.linalg.norm(differences, axis=1)
        differences = differences[length > 1e-9] / length[length > 1e-9, None]
        lines = centroids - center
        between = np.linalg.norm(lines, axis=1)
        spread = between / np.sqrt(sample.shape[1])
        if len(differences):
            spread = np.maximum(spread, np.sqrt(((differences @ lines.T) ** 2).mean(0)))
        reach[k] = np.minimum(CERTAINTY * spread, between)
    return reach * np.float32(np.sqrt(1 - cosine**2) / cosine) + np.float32(1e-6)


def fit_quantizer(sample: np.ndarray, lists: int, cosine: float) -> Quantizer:
    """Centroids and codes from a sample; ``lists`` and codes are fewer when it has fewer vectors."""
    centroids = k_means(sample, lists, 8, unit=True)
    rest = sample - centroids[(sample @ centroids.T).argmax(1)]
    books = [k_means(rest[:, s : s + SUBSPACE], CODES, 6, unit=False) for s in range(0, sample.shape[1], SUBSPACE)]
    return Quantizer(centroids, books, list_reach(sample, centroids, cosine))


ASSIGNED = "node long, weight long, vector array<double>, own int, visits array<int>"


def assign_lists(quantizer: Quantizer, dimension: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, visits = quantizer.lists(matrix(batch.column(2), dimension))
                ends = np.concatenate([[0], np.cumsum(visits.sum(1))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visits)[1], pa.int32()))
                yield pa.record_batch([*batch.columns, pa.array(own, pa.int32()), lists], ["node", "weight", "vector", "own", "visits"])

    return run


class Residents:
    """One block of a list."""

    def __init__(self, batches: list[pa.RecordBatch], quantizer: Quantizer, at: int, dimension: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.node, self.weight = (np.asarray(table[c]) for c in ("node", "weight"))
        self.vector = matrix(table["vector"].chunk(0), dimension)
        self.codes, self.error = quantizer.encode(self.vector, np.full(len(self.node), at))
        self.group = np.arange(len(self.node))


def search_lists(quantizer: Quantizer, dimension: int, cosine: float):
    """For each block, count its links with every visitor and return links that connect what they connect."""

    def search(block: Residents, at: int, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        node, weight, own = (np.asarray(batch.column(c)) for c in ("node", "weight", "own"))
        vector = matrix(batch.column("vector"), dimension)
        for k in range(0, len(node), VISITORS):
            pairs = quantizer.may_link(vector[k : k + VISITORS], at, block.codes, block.error, cosine)
            pairs[:, 0] += k
            exact = [np.einsum("ij,ij->i", vector[p[:, 0]], block.vector[p[:, 1]]) for p in np.array_split(pairs, len(pairs) // 50_000 + 1)]
            pairs = pairs[(np.concatenate(exact) >= cosine) & (node[pairs[:, 0]] != block.node[pairs[:, 1]])]
            visitor, resident = pairs[:, 0], pairs[:, 1]
            # Residents do not visit the lists that their visitors come from, and count those visitors here.
            guest = own[visitor] != at
            met = np.bincount(resident[guest], weight[visitor[guest]], len(block.node))
            for r in np.flatnonzero(met):
                yield int(block.node[r]), int(block.node[r]), int(met[r])
            starts = np.flatnonzero(np.diff(visitor, prepend=-1))
            for v, found in zip(visitor[starts], np.split(resident, starts[1:]) if len(starts) else []):
                groups = np.unique(block.group[found])
                yield int(node[v]), int(block.node[groups[0]]), int(block.weight[found].sum())
                for g in groups[1:]:
                    block.group[block.group == g] = groups[0]
                    yield int(block.node[g]), int(block.node[groups[0]]), 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, block = None, [], None
        for batch in batches:
            keys = np.column_stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("list", "block", "visitor")])
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)] if len(keys) else [0]
            found = []
            for a, b in zip(starts, starts[1:]):
                now, visitor = tuple(keys[a, :2]), keys[a, 2]
                if now != key:
                    key, waiting, block = now, [], None
                if not visitor:
                    waiting.append(batch.slice(a, b - a))
                elif waiting or block:
                    block = block or Residents(waiting, quantizer, int(now[0]), dimension)
                    waiting = []
                    found += search(block, int(now[0]), batch.slice(a, b - a))
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b", "links"])

    return run


def links_of_dimension(distinct: DataFrame, number: int, dimension: int, cosine: float) -> DataFrame:
    """For each of the distinct vectors (node, weight, vector, least), all of one dimension: node, n_links and component_id."""
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    lists = int(np.clip(2 ** round(np.log2(2 * np.sqrt(number))), 1, MOST_LISTS))  # many small lists: fewer comparisons, as safe
    quantizer = fit_quantizer(matrix(sample, dimension), lists, cosine)

    assigned = write_table(distinct.select("node", "weight", "vector").mapInArrow(assign_lists(quantizer, dimension), ASSIGNED), "assigned-vectors")
    blocks = assigned.groupBy(F.col("own").alias("list")).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # one row for each list, MOST_LISTS at most
    residents = assigned.withColumn("list", F.col("own")).join(blocks, "list").withColumn("block", F.pmod("node", "blocks").cast("int"))
    visitors = assigned.withColumn("list", F.explode("visits")).join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["list", "block", "visitor", "node", "weight", "own", "vector"]
    meeting = residents.withColumn("visitor", F.lit(False)).select(columns).union(visitors.withColumn("visitor", F.lit(True)).select(columns))
    meeting = meeting.repartition("list", "block").sortWithinPartitions("list", "block", "visitor")
    found = write_table(meeting.mapInArrow(search_lists(quantizer, dimension, cosine), "a long, b long, links long"), "vector-links")

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    members = distinct.select("node", "weight", "least").join(groups, "node", "left").join(counts, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    return members.join(least, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")


def vector_links(table: DataFrame, id_column: str, vector_column: str, cosine: float = COSINE) -> DataFrame:
    """For each row: n_links (other rows with a cosine of at least ``cosine``), component_id and kept.

    ``component_id`` is the smallest id that links reach; rows that have it
    themselves are kept.  Null and zero vectors and vectors with a null or
    non-finite component link with nothing, others with those of their own dimension.
    Links found are exact; a link at the very threshold is missed with a
    probability below one in a thousand, a closer one less often.
    """
    node = F.xxhash64("vector").alias("node")
    vectors, numbers = comparable_vectors(table, id_column, vector_column)
    own_id = F.col(id_column).cast("long").alias(id_column)
    numbers = {dimension: number for dimension, number in numbers.items() if number > 1}
    if not numbers:
        return table.select(own_id, F.lit(0).cast("long").alias("n_links"), own_id.alias("component_id"), F.lit(True).alias("kept"))
    distinct = write_table(vectors.groupBy(node).agg(F.count("*").alias("weight"), F.first("vector").alias("vector"), F.min("id").alias("least")), "vectors")
    found = [links_of_dimension(distinct.where(F.size("vector") == dimension), number, dimension, cosine) for dimension, number in numbers.items()]
    known = reduce(DataFrame.union, found)
    rows = table.select(own_id, node_of(vector_column).alias("node"))
    rows = rows.join(known, "node", "left").select(id_column, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", id_column).alias("component_id"))
    return rows.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def node_of(vector_column: str):
    """The key of a row's vector, as grouped above."""
    return F.xxhash64(F.col(vector_column).cast("array<double>"))


def run_vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings nearly repeat others, and the one to keep of each group."""
    return vector_links(read(spark, root, "embeddings"), "vec_id", "embedding")
