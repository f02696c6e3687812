"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the table's usual length, finite components and not only zeros."""
    size = rows.agg(F.mode(F.size(vector), True)).first()[0]
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) == F.lit(size)) & finite & F.exists(vector, lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One line in double precision for each vector of a column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def rotations(dim: int, count: int, seed: int) -> np.ndarray:
    """``count`` random rotations, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((count, dim, dim)))[0]
