"""Nearest embeddings by a forest of hash prefixes.

In each tree a vector has a long string of bits, one for the side of each of
the tree's random planes on which it lies.  A tree is the sorted array of its
strings.  A query descends in every tree to the longest prefix that it shares
with a stored string.  Then all trees ascend together, one bit at a time, and
with each step more neighbours share the shorter prefix, until there are enough
candidates.  Those are ranked by their exact cosines.

The rows are dealt into blocks, each with a forest of its own, and the queries
meet every block; the best of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.llm.vectors import comparable_vectors, matrix
from ioclake.tables import read

NEAREST = 5
TREES = 64
BITS = 24
CANDIDATE_SHARE = 0.6
BLOCK_ROWS = 16_000
QUERY_ROWS = 4000


class Forest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rough = vectors.astype(np.float32)
        self.planes = np.random.default_rng(5).normal(size=(TREES, vectors.shape[1], BITS)).astype(np.float32)
        self.strings, self.order = [], []
        for planes in self.planes:
            strings = self.hash(self.rough, planes)
            order = np.argsort(strings, kind="stable")
            self.strings.append(strings[order])
            self.order.append(order)

    @staticmethod
    def hash(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def ranges(self, queries: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query and tree, the stored strings that share the prefix at which all trees have ``enough``."""
        strings = np.stack([self.hash(queries, p) for p in self.planes])
        low, high = np.zeros(strings.shape, np.int64), np.zeros(strings.shape, np.int64)
        rising = np.arange(len(queries))
        for free in range(BITS + 1):
            prefix = strings[:, rising] >> free << free
            for t, stored in enumerate(self.strings):
                low[t, rising] = np.searchsorted(stored, prefix[t])
                high[t, rising] = np.searchsorted(stored, prefix[t] + (1 << free))
            rising = rising[(high - low)[:, rising].sum(0) < enough]
            if not len(rising):
                break
        return low, high

    def nearest(self, ids: np.ndarray, queries: np.ndarray, number: int) -> Iterator[tuple[int, int, float]]:
        """(query number, id, cosine) of the nearest candidates; rows with the query's own id are none."""
        low, high = self.ranges(queries.astype(np.float32), max(number + 1, int(CANDIDATE_SHARE * len(self.ids))))
        for q, (own, query) in enumerate(zip(ids, queries, strict=True)):
            candidate = np.zeros(len(self.ids), bool)
            for t, order in enumerate(self.order):
                candidate[order[low[t, q] : high[t, q]]] = True
            if np.count_nonzero(candidate & (self.ids != own)) < number:
                candidate[:] = True
            rows = np.flatnonzero(candidate & (self.ids != own))
            if len(rows) > number:
                # Single precision only removes what is clearly farther than the last one wanted.
                rough = self.rough[rows] @ query.astype(np.float32)
                rows = rows[rough >= np.partition(rough, -number)[-number] - 1e-4]
            cosine = (self.vectors[rows] * query).sum(1)
            for k in np.lexsort((self.ids[rows], -cosine))[:number]:
                yield q, int(self.ids[rows[k]]), float(cosine[k])


def search_blocks(dimension: int, number: int):
    """Answers of each block to its queries, from rows sorted by block with the stored vectors first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, stored, forest = None, [], None
        for batch in batches:
            keys = np.column_stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("block", "part", "query")])
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)] if len(keys) else [0]
            for a, b in zip(starts, starts[1:]):
                now, rows = tuple(keys[a, :2]), batch.slice(a, b - a)
                ids, vectors = np.asarray(rows.column("id")), matrix(rows.column("vector"), dimension)
                if now != key:
                    key, stored, forest = now, [], None
                if not keys[a, 2]:
                    stored.append((ids, vectors))
                elif stored:
                    forest = forest or Forest(*(np.concatenate(x) for x in zip(*stored, strict=True)))
                    found = list(forest.nearest(ids, vectors, number))
                    if found:
                        query, near, score = zip(*found, strict=True)
                        columns = [rows.column("id").take(pa.array(query)), rows.column("node").take(pa.array(query)), pa.array(near, pa.int64()), pa.array(score)]
                        yield pa.record_batch(columns, ["query_id", "node", "id", "score"])

    return run


FOUND = "query_id long, node long, id long, score double"


def candidates_of_dimension(stored: DataFrame, size: int, asked: DataFrame, questions: int, dimension: int, number: int) -> DataFrame:
    """The nearest of each block of ``stored`` to each row of ``asked``, all of one dimension."""
    blocks, parts = -(-size // BLOCK_ROWS), -(-questions // QUERY_ROWS)
    spread = lambda n, seed: F.pmod(F.xxhash64("id", "vector", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["block", "part", "query", "id", "node", "vector"]
    rows = stored.withColumn("node", F.lit(0).cast("long")).withColumn("query", F.lit(False)).withColumn("block", spread(blocks, 1)).withColumn("part", every(parts))
    asking = asked.withColumn("query", F.lit(True)).withColumn("part", spread(parts, 2)).withColumn("block", every(blocks))
    meeting = rows.select(columns).union(asking.select(columns)).repartition(blocks * parts, "block", "part").sortWithinPartitions("block", "part", "query")
    return meeting.mapInArrow(search_blocks(dimension, number), FOUND)


def nearest_vectors(table: DataFrame, queries: DataFrame, id_column: str, vector_column: str, number: int = NEAREST) -> DataFrame:
    """The ``number`` rows of ``table`` with the largest cosine to each row of ``queries``.

    Returns query_id, rank (from 1), the id and the score; ties go to the smaller
    id.  Rows that share the query's id are its own and no candidates.  Null and
    zero vectors and vectors with a null or non-finite component neither ask nor
    answer; others are answered by those of their own dimension.
    """
    stored, sizes = comparable_vectors(table, id_column, vector_column)
    asked, asking = comparable_vectors(queries, id_column, vector_column)
    asked = asked.withColumn("node", F.xxhash64("vector")).dropDuplicates(["id", "node"])
    of = lambda rows, dimension: rows.where(F.size("vector") == dimension)
    found = [candidates_of_dimension(of(stored, d), sizes[d], of(asked, d), asking[d], d, number) for d in sizes if d in asking]
    found = reduce(DataFrame.union, found) if found else table.sparkSession.createDataFrame([], FOUND)
    order = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = read(spark, root, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 50 = 0"), "vec_id", "embedding")
