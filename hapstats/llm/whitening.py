"""Whitening of embeddings: centred, projected on principal components, scaled to unit variance.

1. Components become whole numbers (``vectors.whole_vectors``), and each distinct vector
   counts once, so that copies do not tilt the fit.
2. Tasks centre their vectors and add up products; Spark sums these into one covariance
   matrix, ``dims`` by ``dims`` whatever the number of vectors.
3. The driver finds its leading eigenvectors: Householder reflections make the matrix
   tridiagonal (:func:`tridiagonal`), Sturm counts bisect for the largest eigenvalues
   (:func:`leading_eigenvalues`), and inverse iteration gives their vectors, each kept
   orthogonal to the others of a cluster of near-equal eigenvalues (:func:`eigenvectors`).
4. The projection is broadcast and applied to every row.

Vectors that are null, incomplete, not finite, of another length or hold a component of two
million or more are left out; repeated rows are each returned.  Directions without variance
give no component: a table whose vectors are all equal returns rows without components,
an empty table returns no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from hapstats.llm.lineage import shared_folder
from hapstats.llm.vectors import column_sums, list_column, matrix, whole_vectors

#: Eigenvalues nearer than this share of the largest are orthogonalised together.
CLUSTERED = 1e-3
#: Variance below this share of all variance is rounding.
NO_VARIANCE = 1e-12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal Q with a = Q T Q' for a symmetric matrix."""
    a, n = a.astype(float), len(a)
    q = np.eye(n)
    for i in range(n - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
            q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def values_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point, by Sturm's sign count."""
    tiny = np.finfo(float).tiny ** 0.5 + np.finfo(float).eps * np.abs(diagonal).max(initial=0) * 1e-3
    pivot, count = np.ones_like(at), np.zeros(len(at), int)
    for d, squared in zip(diagonal, np.concatenate([[0.0], off ** 2])):
        pivot = d - at - squared / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, bisected until floating point ends."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(min(k, n), (diagonal - reach).min())
    high = np.full(min(k, n), (diagonal + reach).max())
    rank = n - 1 - np.arange(min(k, n))
    for _ in range(120):
        middle = (low + high) / 2
        above = values_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix as columns, for eigenvalues in falling order."""
    n = len(diagonal)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(t).max(initial=0) or 1.0
    out = np.zeros((n, len(values)))
    start, draw = 0, np.random.default_rng(1)
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTERED * scale:
            start = i
        # Equal eigenvalues are told apart a little, so that the solver never meets a singular matrix.
        shifted = t - (value + (i - start + 1) * 4 * np.finfo(float).eps * scale) * np.eye(n)
        v = draw.standard_normal(n)
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= out[:, start:i] @ (out[:, start:i].T @ v)
        out[:, i] = v / np.linalg.norm(v)
    return out


def principal_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` leading eigenvalues with variance, falling, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, k)
    values = values[values > NO_VARIANCE * np.trace(covariance)]
    return values, q @ eigenvectors(diagonal, off, values)


def covariance(points: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of ``(x - mean) @ basis`` over the vectors of a table, divisor ``n``."""
    dims, k = basis.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            centred = (matrix(batch.column("x"), dims) - mean) @ basis
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), list_column(total)], names=["i", "products"])

    rows = points.select("x").mapInArrow(products, "i int, products array<double>")
    out = np.zeros((k, k))
    for r in rows.groupBy("i").agg(column_sums("products", k).alias("sums")).collect():
        out[r.i] = r.sums
    return out / n


@dataclass(frozen=True)
class Whitening:
    """A fitted projection; ``scaled`` holds one column per component."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: list[float]
    identity_error: float


def fit(df: DataFrame, vector: str = "embedding", dims: int = 64, components: int = 16) -> Whitening:
    """Fit on the distinct vectors of a table; without any usable vector there are no components."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/distinct-vectors-{uuid.uuid4().hex}"
    whole_vectors(df, vector, dims).select("x").distinct().write.parquet(path)
    points = spark.read.schema("x array<long>").parquet(path)
    n, sums = points.agg(F.count("*"), column_sums("x", dims)).first()
    if not n:
        return Whitening(0, np.zeros(dims, np.int64), np.zeros((dims, 0)), [], 0.0)
    mean = np.array([s / n for s in sums])
    spread = covariance(points, n, mean, np.eye(dims))
    values, vectors = principal_components(spread, components)
    scaled = vectors / np.sqrt(values)
    error = np.abs(covariance(points, n, mean, scaled) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return Whitening(n, np.array(sums, np.int64), scaled, (values / np.trace(spread)).tolist() if len(values) else [], float(error))


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``row`` (the other columns), ``deviation`` and ``whitened`` of every usable vector.

    ``deviation`` is the exact sum of (n * x - sum)**2 over the components, null beyond a
    long.  ``whitened`` has one number per component of the model.
    """
    dims, k = model.scaled.shape
    shared = df.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            apart = m.n * matrix(batch.column("x"), dims) - m.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_arrays([batch.column("row"), deviation, list_column(apart / m.n @ m.scaled)],
                                             names=["row", "deviation", "whitened"])

    vectors = whole_vectors(df, vector, dims)
    found = StructType([vectors.schema["row"], StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])
    return vectors.mapInArrow(project, found)
