"""Connected components of a graph kept as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwright.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as columns node and root.

    ``links`` has two columns of comparable ids in any order; repeats and links of
    a node to itself do no harm. Each round hangs every node's neighbours under the
    smallest of them, first the larger neighbours, then the others, until nothing
    moves. The rounds grow with the logarithm of the longest path, and no step
    gathers the neighbours of a node in one place.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("upper"), F.least(a, b).alias("lower")).where("upper <> lower").distinct()
    links, mark = _settle(links)
    while True:
        both = links.union(links.select("lower", "upper"))
        least = both.groupBy(F.col("upper").alias("node")).agg(F.least(F.min("lower"), F.first("upper")).alias("root"))
        larger = both.where("lower > upper").join(least, F.col("upper") == F.col("node"))
        links = larger.select(F.col("lower").alias("upper"), F.col("root").alias("lower")).distinct()
        least = links.groupBy(F.col("upper").alias("node")).agg(F.min("lower").alias("root"))
        others = links.join(least, F.col("upper") == F.col("node")).select("lower", "root").where("lower <> root")
        links, after = _settle(least.union(others).toDF("upper", "lower").distinct())
        if after == mark:
            return links.select(F.col("upper").alias("node"), F.col("lower").alias("root")).union(
                links.select("lower", "lower").distinct()
            )
        mark = after


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The written links and a checksum that tells whether a round has changed them."""
    links = materialize(links)
    both = F.xxhash64("upper", "lower")
    return links, tuple(links.agg(F.count("*"), F.sum(both % (1 << 31)), F.bit_xor(both)).first())
