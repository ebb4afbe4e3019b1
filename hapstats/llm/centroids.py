"""Exact k-means that skips most distances by a geometric bound on centroid drift.

Components are whole numbers (``vectors.whole_vectors``), and so are centroids: each round
replaces a centroid by the floor of its vectors' mean.  Results are therefore exact and do
not depend on how Spark splits the rows.

After a scan, each vector keeps a lower bound on its distance to every centroid but its own.
When centroids move, that bound must be loosened.  The full drift would be safe but wasteful:
all vectors of a cluster lie in a sphere around its old centroid, and seen from the middle of
another centroid's path they lie within a cone.  A vector's distance to the moving centroid
shrinks by at most the drift times the cosine of its angle to the path, so the smallest angle
in the cone bounds the loss for the whole cluster (:func:`loosening`).  If the distance to
its own centroid is below the loosened bound, a vector stays where it is; all others are
compared with every centroid.

Each round is written as a table to the folder that the cluster shares.  Only ``k``
centroids with their sums reach the driver.

Vectors that are null, incomplete, not finite, of another length or hold a component of two
million or more are left out; repeated rows each count.  Ties go to the smaller cluster
number.  With fewer than ``k`` vectors there are fewer clusters; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.llm.lineage import shared_folder
from hapstats.llm.vectors import column_sums, matrix, whole_vectors

#: Room for the rounding of square roots and angles.
MARGIN = 1e-7


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer each centroid j can have come to any vector of cluster i, as matrix [i, j].

    ``radius`` is the greatest distance of a cluster's vectors to its old centroid.
    """
    path = (new - old).astype(float)
    drift = np.sqrt((path ** 2).sum(axis=1))
    away = old[:, None, :] - (old + new)[None, :, :] / 2.0
    distance = np.sqrt((away ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((away * path[None]).sum(axis=2) / (distance * drift), -1, 1))
        cone = np.arcsin(np.minimum(1, radius[:, None] / distance))
    nearest = np.cos(np.maximum(0, angle - cone))
    loss = np.where(distance > radius[:, None], np.clip(nearest + MARGIN, 0, 1), 1.0) * drift
    return np.where(drift > 0, loss, 0.0)


def assign(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, lower: np.ndarray):
    """Nearest centroid, squared distance and new lower bound of each vector, and which were scanned.

    ``lower`` must not exceed the distance to any centroid but the vector's own; a vector
    without cluster (-1) is always scanned.
    """
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    scan = (cluster < 0) | (np.sqrt(distance) * (1 + MARGIN) >= lower)
    cluster, lower = cluster.copy(), lower.copy()
    if scan.any():
        all_distances = np.stack([((x[scan] - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        cluster[scan] = all_distances.argmin(axis=1)
        distance[scan] = all_distances.min(axis=1)
        np.put_along_axis(all_distances, cluster[scan][:, None], np.iinfo(np.int64).max, axis=1)
        lower[scan] = np.sqrt(all_distances.min(axis=1)) * (1 - MARGIN)
    return cluster, distance, lower, scan


def _assigned(vectors: DataFrame, centroids: np.ndarray, loss: np.ndarray) -> DataFrame:
    """Every vector with its cluster; ``loss`` is what each cluster's lower bounds give up first."""
    dims = centroids.shape[1]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("cluster").to_numpy()
            cluster, distance, lower, _ = assign(
                matrix(batch.column("x"), dims), centroids, before, batch.column("lower").to_numpy() - loss[before])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("x"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(lower)],
                names=["row", "x", "cluster", "distance", "lower"])

    return vectors.select("row", "x", "cluster", "lower").mapInArrow(step, vectors.schema)


def k_means(df: DataFrame, first: Column, vector: str = "embedding", dims: int = 64, k: int = 16,
            rounds: int = 3) -> DataFrame:
    """``row``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector.

    The ``k`` vectors with the smallest ``first`` (an expression over the other columns; ties
    by components) are the first centroids.  After ``rounds`` rounds of assignment and update,
    vectors are assigned once more.  ``row`` holds the other columns.  ``centroid_sha256``
    names the final centroid: the hash of its components, joined by commas.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/clusters-{uuid.uuid4().hex}"
    keyed = whole_vectors(df.withColumn("_first", first), vector, dims)
    starts = keyed.select(F.col("row._first").alias("first"), "x").orderBy(F.col("first").asc_nulls_last(), "x").limit(k).collect()
    centroids = np.array([r.x for r in starts], np.int64).reshape(-1, dims)
    vectors = whole_vectors(df, vector, dims).select(
        "row", "x", F.lit(-1).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("lower"))
    loss = np.zeros(max(1, len(centroids)))
    for number in range(rounds + 1):
        _assigned(vectors, centroids, loss).write.parquet(f"{folder}/{number}")
        vectors = spark.read.schema(vectors.schema).parquet(f"{folder}/{number}")
        if number < rounds:
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for r in vectors.groupBy("cluster").agg(
                    F.count("*").alias("n"), F.max("distance").alias("far"), column_sums("x", dims).alias("sums")).collect():
                moved[r.cluster] = [s // r.n for s in r.sums]
                radius[r.cluster] = np.sqrt(r.far) * (1 + MARGIN)
            drops = loosening(centroids, moved, radius)
            np.fill_diagonal(drops, 0)
            loss, centroids = drops.max(axis=1, initial=0) * (1 + MARGIN), moved
    inertia = {r.cluster: r.total for r in vectors.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), names[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return vectors.join(F.broadcast(clusters), "cluster").select(
        "row", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
