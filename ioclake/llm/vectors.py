"""Embedding columns as matrices, and the rules for which vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and all its components are finite numbers."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def comparable_vectors(table: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, dict[int, int]]:
    """Rows (``id``, ``vector`` of doubles) that can be compared, and how many there are of each dimension.

    Only vectors of the same dimension can be compared with each other.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(comparable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("dimension")).agg(F.count("*").alias("number")).collect()
    return rows, {r["dimension"]: r["number"] for r in sorted(sizes)}


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """The rows of a list column, as doubles of length 1."""
    out = np.asarray(column.flatten()).reshape(-1, dimension)
    out = out / np.abs(out).max(1, keepdims=True)  # very large and very small numbers would leave the range when squared
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]
