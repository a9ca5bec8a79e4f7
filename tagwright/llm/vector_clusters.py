"""Clusters of vectors around centroids, found with a VA-file.

Each vector is also kept as a row of few-bit cells, one for each component. Tables
say how near to and how far from a centroid every cell can be, so the cells alone
give an interval for each distance. Where one centroid's interval lies below all
others, the vector itself isn't looked at; only where intervals overlap are exact
distances computed. Results equal those without cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.common import in_slices, materialize, read_table

WIDTH = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
CELL_BITS = 8
SAMPLE_ROWS = 4096  # vectors from which the limits of the cells are taken; all vectors get cells
LARGEST = 1 << 27  # with greater components a squared distance could exceed 64 bits


def whole_numbers(vector: Column, width: int = WIDTH) -> Column:
    """Components times 256, rounded down; null unless there are ``width`` of them, all finite and below 2**19."""
    usable = (F.size(vector) == width) & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) >= LARGEST / SCALE)
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of an array column, all of one length, without nulls."""
    vectors = vectors.drop_null()
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


class Cells:
    """Limits that cut each dimension into equally wide cells over the range of a sample, the outer ones without end."""

    def __init__(self, sample: np.ndarray, bits: int = CELL_BITS):
        steps = np.linspace(0, 1, (1 << bits) - 1)[:, None]
        first, end = sample.min(axis=0), sample.max(axis=0) + 1
        self.limits = np.ceil(first + steps * (end - first)).astype(np.int64).T

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """For each component, how many limits of its dimension it reaches."""
        found = [np.searchsorted(limits, x, side="right") for limits, x in zip(self.limits, vectors.T)]
        return np.stack(found, axis=1).astype(np.uint8)

    def distances(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each dimension adds to the squared distance, at least and at most, by dimension, cell and centroid.

        The square of the vector's own component is left out. It is the same for all
        centroids, and the intervals are much narrower without it.
        """
        lowest = np.insert(self.limits, 0, -LARGEST, axis=1)[:, :, None]
        highest = np.insert(self.limits - 1, self.limits.shape[1], LARGEST, axis=1)[:, :, None]
        at = centroids.T[:, None, :]
        ends = at * (at - 2 * lowest), at * (at - 2 * highest)
        return np.minimum(*ends), np.maximum(*ends)


def nearest_by_cells(cells: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The centroid that is nearest wherever in its cells a vector lies; -1 if the cells can't tell."""
    least = sum(table[of] for table, of in zip(near, cells.T))
    most = sum(table[of] for table, of in zip(far, cells.T))
    possible = least <= most.min(axis=1, keepdims=True)
    return np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid by exact distance; of equal ones the first."""
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def assign(vectors: DataFrame, limits: Cells, centroids: np.ndarray) -> DataFrame:
    """``vectors`` (with vector and cells) with the number of the nearest centroid as cluster."""

    @F.arrow_udf("int")
    def by_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        near, far = limits.distances(centroids)
        for batch in in_slices(batches):
            cells = np.frombuffer(b"".join(batch.to_pylist()), np.uint8).reshape(len(batch), -1)
            found = nearest_by_cells(cells, near, far)
            yield pa.array(found, pa.int32(), mask=found < 0)

    @F.arrow_udf("int")
    def by_distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_slices(batches):
            asked = batch.is_valid().to_numpy(zero_copy_only=False)
            found = np.zeros(len(batch), np.int32)
            if asked.any():
                found[asked] = nearest(as_matrix(batch), centroids)
            yield pa.array(found, mask=~asked)

    told = vectors.withColumn("told", by_cells("cells"))
    fetched = F.when(F.col("told").isNull(), F.col("vector"))
    return told.withColumn("cluster", F.coalesce("told", by_distance(fetched))).drop("told")


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving centroids to the means of their vectors.

    ``vectors`` needs vec_id and vector (whole numbers of equal length); rows with a
    null vector take no part, and repeated rows count as often as they occur. The
    first centroids are the vectors whose ids have the smallest hashes. A centroid
    without vectors stays where it is. Columns: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over all), and
    centroid_sha256, a digest of the final centroid. Equal distances go to the smaller number.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector")
    drawn = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    sample = vectors.select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(SAMPLE_ROWS).toArrow()
    sample = as_matrix(sample.column("vector").combine_chunks()) if len(sample) else np.zeros((1, 1), np.int64)
    limits, centroids = Cells(sample), sample[:clusters]

    @F.arrow_udf("binary")
    def cells(batch: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in limits.of(as_matrix(batch))] if len(batch) else [], pa.binary())

    vectors = materialize(vectors.withColumn("cells", cells("vector")))
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum{i}") for i in range(sample.shape[1])]
    for _ in range(rounds):
        # One row for each centroid comes back.
        for number, size, *total in assign(vectors, limits, centroids).groupBy("cluster").agg(F.count("*"), *sums).collect():
            centroids = centroids.copy()
            centroids[number] = [x // size for x in total]

    @F.arrow_udf("long")
    def distance(vector: pa.Array, number: pa.Array) -> pa.Array:
        away = as_matrix(vector) - centroids[number.to_numpy()] if len(vector) else np.zeros((0, 1), np.int64)
        return pa.array((away**2).sum(axis=1))

    assigned = assign(vectors, limits, centroids).select("vec_id", "vector", "cluster")
    assigned = materialize(assigned.select("vec_id", "cluster", distance("vector", "cluster").alias("distance")))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    about = [(n, own, sum(inertia.values()), digest(centroids[n])) for n, own in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 finite components in 40 clusters."""
    return cluster(read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector")))
