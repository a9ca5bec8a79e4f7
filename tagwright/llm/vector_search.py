"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are dealt into blocks, each with a list per dimension sorted by that
component. A query goes down all of a block's lists together, from the end that
its own component favours, and scores each vector when it first turns up. What the
components at the current depth add up to bounds every vector not yet met, so the
search ends once the kth best score exceeds that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwright.llm.common import materialize, read_table

SCALE = 1024
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
FIRST_DEPTH = 64  # list entries read before the bound is looked at; doubled each time


def whole_numbers(vector: Column) -> Column:
    """Components times 1024, rounded down; null if the vector or a component is null or not finite."""
    usable = vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


class SortedLists:
    """A block of vectors with the row numbers of each dimension in rising order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k vectors with the highest inner products; of equal ones the smallest ids."""
        rows, dims = self.vectors.shape
        lists = np.flatnonzero(query)  # a zero component adds nothing, whatever its list holds
        falling = query[lists] > 0
        met = np.zeros(rows, bool)
        ids, scores = self.ids[:0], self.vectors[:0, 0]
        depth, read = min(FIRST_DEPTH, rows), 0
        while True:
            if len(lists):
                down = np.where(falling, rows - 1 - np.arange(read, depth)[:, None], np.arange(read, depth)[:, None])
                turned_up = np.zeros(rows, bool)
                turned_up[self.rising[down, lists]] = True
                new = np.flatnonzero(turned_up & ~met)
                met |= turned_up
            else:
                new, depth = np.arange(rows), rows
            new = new[self.ids[new] != query_id]
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            if depth == rows:
                return ids, scores
            at = np.where(falling, rows - depth, depth - 1)
            bound = (self.vectors[self.rising[at, lists], lists] * query[lists]).sum()
            if len(ids) == k and scores[-1] > bound:
                return ids, scores
            read, depth = depth, min(2 * depth, rows)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself excluded.

    Both tables need vec_id and vector (whole numbers). Null and empty vectors take
    no part, and only vectors of equal length are compared. Columns: query_id, rank, vec_id, score; equal scores go to the
    smaller vec_id. Queries travel to the blocks of vectors in groups of bounded
    size, each block hands back k candidates for each query, and the best of those
    are ranked.
    """
    vectors = vectors.where("size(vector) > 0")
    queries = materialize(queries.where("size(vector) > 0").select("vec_id", "vector"))
    blocks = max(-(-vectors.count() // BLOCK_ROWS), 1)
    groups = max(-(-queries.count() // QUERY_ROWS), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")
    both = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)).cast("array<long>"))
    dealt = vectors.select(block, both(groups).alias("group"), F.size("vector").alias("width"), "vec_id", "vector")
    asked = queries.select(both(blocks).alias("block"), group, F.size("vector").alias("width"), "vec_id", "vector")

    def search(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[pa.Table] = []
        if len(rows) and len(asked):
            matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            lists = SortedLists(rows.column("vec_id").to_numpy(), matrix(rows))
            for query_id, query in zip(asked.column("vec_id").to_numpy(), matrix(asked)):
                ids, scores = lists.best(query, query_id, k)
                found.append(pa.table({"query_id": np.full(len(ids), query_id), "vec_id": ids, "score": scores}))
        empty = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()
        return pa.concat_tables([empty, *found])

    together = "block", "group", "width"
    pairs = dealt.groupBy(*together).cogroup(asked.groupBy(*together))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ten nearest vectors for every hundredth embedding. Columns: query_id, rank (from 1), vec_id, score."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest(rows, rows.where(F.col("vec_id") % every == 0), k)
