"""Embedding vectors as whole numbers, for exact sums and distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole components stay below this, so that squared distances fit in a long.
LARGEST = 1 << 27
SCALE = 64


def whole_vectors(df: DataFrame, vector: str, dims: int) -> DataFrame:
    """``row`` (all other columns) and ``x``, floor(64 * component) of every usable vector.

    Left out are vectors that are null, hold null or non-finite components, have another
    length than ``dims``, or hold a component of two million or more.
    """
    parts = F.transform(F.col(vector), lambda c: F.floor(SCALE * c.cast("double")))
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST // SCALE, F.lit(False)))
    others = [F.col(f"`{c}`") for c in df.columns if c != vector]
    return df.where((F.size(vector) == dims) & usable).select(
        F.struct(*others or [F.lit(None).cast("string").alias("none")]).alias("row"), parts.alias("x"))


def column_sums(column: str, dims: int) -> Column:
    """Sum of each component of an array column, as an array."""
    return F.array(*[F.sum(F.col(column)[i]) for i in range(dims)])


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of an Arrow list column as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def list_column(values: np.ndarray) -> pa.Array:
    """A matrix as an Arrow list column."""
    n, dims = values.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * dims, np.ascontiguousarray(values).ravel())
