"""Clusters by cells against plain arithmetic on every vector, on vectors made up for the test."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tagwright.llm import vector_clusters

COLUMNS = "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"


def plain(rows, width, clusters, rounds):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and len(v) == width and None not in v and all(map(math.isfinite, v))}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        of = {i: min(range(len(centroids)), key=lambda n: (far(v, centroids[n]), n)) for i, v in kept.items()}
        if turn < rounds:
            groups = [[kept[i] for i in of if of[i] == n] for n in range(len(centroids))]
            centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    distance = {i: far(kept[i], centroids[n]) for i, n in of.items()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, distance[i], sum(distance[j] for j in of if of[j] == n), sum(distance.values()), digest[n]) for i, n in of.items()}


def run(spark, rows, width, clusters, rounds=3):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("taken")).repartition(3)
    vector = vector_clusters.whole_numbers(F.col("embedding"), width).alias("vector")
    found = vector_clusters.cluster(df.select("vec_id", vector, "cluster"), clusters, rounds).collect()
    assert len(found) == len({r["vec_id"] for r in found})
    return {tuple(r[c] for c in COLUMNS) for r in found}


def test_equal_plain_clusters(spark):
    draw = random.Random(3)
    near = lambda: [float(np.float32(draw.choice([-1, 0, 2]) + draw.gauss(0, 0.3))) for _ in range(8)]
    rows = [(i, near()) for i in range(400)]
    rows += [(1000 + i, rows[i % 7][1]) for i in range(30)]  # copies, so that starts and distances tie
    rows += [(2000, None), (2001, []), (2002, [1.0] * 7), (2003, [None] * 8), (2004, [math.nan] + [0.0] * 7), (2005, [math.inf] + [0.0] * 7)]
    rows += [(2006, [4096.0, -4096.0] * 4), (2007, [0.0] * 8)]
    for clusters in 12, 1:
        assert run(spark, rows, 8, clusters) == plain(rows, 8, clusters, 3)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 0.25]), (2, [-0.5, 1.0])]
    assert run(spark, rows, 2, 40) == plain(rows, 2, 40, 3)
    assert run(spark, [(1, None)], 2, 40) == set() == run(spark, [], 2, 40)


def test_cells_decide_only_what_is_certain():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-300, 300, (3000, 16)) + 900 * draw.integers(0, 3, (3000, 1))
    centroids, cells = vectors[:9], vector_clusters.Cells(vectors[:500])
    told = vector_clusters.nearest_by_cells(cells.of(vectors), *cells.distances(centroids))
    exact = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (told[told >= 0] == exact[told >= 0]).all() and (told >= 0).mean() > 0.3
