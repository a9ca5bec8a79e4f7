"""How far the sources of each language differ in their use of terms.

The common terms of a language are dealt into blocks. In each block every source
has a segment tree over its counts, built from the leaves up. Trees with equal parts
share the nodes, so a stretch of terms that two sources use equally often, or not at
all, is one node. Two sources are compared by going down both trees together: node
pairs that turn up many times are followed once and their price multiplied.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagwright.llm.common import materialize, read_table

MIN_DOCS = 30
SMOOTHING = 5
TOP_TERMS = 50
BLOCK_TERMS = 4096  # a power of two; a task holds the counts of so many terms for all sources of a language
PARTIAL_SCHEMA = "lang string, source string, part string, item string, value long"


@F.arrow_udf(StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(text)


def terms(text: Column) -> Column:
    """Runs of ASCII letters and characters beyond ASCII, with A to Z in lower case."""
    return F.array_remove(F.split(text, r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"), "")


def shares(counts: np.ndarray, total: np.ndarray | int, kinds: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / (total + 5 * kinds)), digit by digit so that no product overflows."""
    whole = np.asarray(total + SMOOTHING * kinds, np.int64)
    rest, share = counts.astype(np.int64) + SMOOTHING, np.int64(0)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


class SharedTrees:
    """Segment trees over the rows of a matrix of counts; equal subtrees are one node.

    ``levels[0]`` holds the different counts and ``levels[i]`` the two children of each
    node of height i; ``roots`` has the top node of every row.
    """

    def __init__(self, counts: np.ndarray):
        different, nodes = np.unique(counts, return_inverse=True)
        self.levels, nodes = [different], nodes.reshape(counts.shape)
        while nodes.shape[1] > 1:
            below = len(self.levels[-1])
            children, inverse = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
            self.levels.append(np.stack(np.divmod(children, below), axis=1))
            nodes = inverse.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def count_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of counts that rows a and b have at one place, and at how many places."""
        left, right, times = self.roots[a : a + 1], self.roots[b : b + 1], np.ones(1, np.int64)
        for level in reversed(range(1, len(self.levels))):
            children, below = self.levels[level], len(self.levels[level - 1])
            pairs, inverse = np.unique((children[left] * below + children[right]).ravel(), return_inverse=True)
            times = np.bincount(inverse, np.repeat(times, 2)).astype(np.int64)
            left, right = np.divmod(pairs, below)
        return self.levels[0][left], self.levels[0][right], times


def compare_block(groups: pa.Table, cells: pa.Table) -> pa.Table:
    """What one block of terms adds to the distances between sources, and its leading terms for each source.

    ``groups`` has every source of the language with its number of terms (total), and
    ``cells`` the terms of the block with their counts, leaving out zeros.
    """
    groups = groups.sort_by("source")
    lang, kinds, lang_total = (groups.column(c)[0].as_py() for c in ("lang", "kinds", "lang_total"))
    names, totals = groups.column("source").to_pylist(), groups.column("total").to_numpy()
    found = {"lang": [], "source": [], "part": [], "item": [], "value": []}

    def add(part: str, source: str, items: list, values: list) -> None:
        for column, more in zip(found.values(), ([lang], [source], [part])):
            column.extend(more * len(items))
        found["item"].extend(items)
        found["value"].extend(values)

    encoded = cells.column("term").combine_chunks().dictionary_encode()
    words = encoded.dictionary.to_pylist()
    width = 1 << max(len(words) - 1, 0).bit_length()
    counts = np.zeros((len(names), width), np.int64)
    place = {name: i for i, name in enumerate(names)}
    rows = np.fromiter((place[s] for s in cells.column("source").to_pylist()), np.int64, len(cells))
    counts[rows, encoded.indices.to_numpy()] = cells.column("n").to_numpy()

    padding = width - len(words)  # places behind the last term, where all counts are zero
    trees = SharedTrees(counts)
    for a in range(len(names)):
        for b in range(a):
            value = 0
            if kinds:
                ours, theirs, times = trees.count_pairs(a, b)
                times = times - padding * ((ours == 0) & (theirs == 0))
                value = int((np.abs(shares(ours, totals[a], kinds) - shares(theirs, totals[b], kinds)) * times).sum())
            add("pair", names[a], [names[b]], [value])
            add("pair", names[b], [names[a]], [value])
    if words:
        usual = shares(counts.sum(axis=0), lang_total, kinds)
        by_text = np.argsort(np.array([w.encode() for w in words], object), kind="stable")
        for a, name in enumerate(names):
            more = shares(counts[a], totals[a], kinds) - usual
            used = by_text[(counts[a][by_text] > 0) & (more[by_text] > 0)]
            top = used[np.argsort(-more[used], kind="stable")[:TOP_TERMS]]
            add("term", name, [words[i] for i in top], more[top].tolist())
    return pa.table(found, pa.schema([(c, pa.int64() if c == "value" else pa.string()) for c in found]))


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``docs`` needs text, lang and source; nulls count as empty text, and each row is a
    document of its own. A language keeps the terms found in ``min_docs`` documents.
    Every source is given a smoothed share of each kept term. Columns: lang, source,
    part, item, value, rank. Part ``pair`` has each other source of the language with
    the sum of all differences in shares, and part ``term`` the 50 terms whose share
    exceeds that in the whole language most. A language without kept terms has
    distances of zero; one with a single source has no pairs.
    """
    columns = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    docs = docs.select(*columns)
    words = docs.select("lang", "source", terms(ascii_lower("text")).alias("words"))
    both = F.array(F.struct(F.lit(0).alias("doc"), "words"), F.struct(F.lit(1).alias("doc"), F.array_distinct("words").alias("words")))
    found = words.select("lang", "source", F.inline(both)).select("lang", "source", "doc", F.explode("words").alias("term"))
    counts = found.groupBy("lang", "source", "term").agg(F.count_if(F.col("doc") == 0).alias("n"), F.sum("doc").alias("docs"))
    in_docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    cells = materialize(counts.withColumn("docs", in_docs).where(F.col("docs") >= min_docs).select("lang", "source", "term", "n"))

    kinds = cells.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("kinds"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(kinds, "lang", "left").fillna(0, ["kinds"])
    langs = materialize(langs.withColumn("blocks", F.greatest(F.ceil(F.col("kinds") / BLOCK_TERMS), F.lit(1))))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    dealt = cells.join(langs, "lang").select("lang", block, "source", "term", "n")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    asked = groups.join(langs, "lang").select("lang", every, "source", "total", "kinds", "lang_total")

    both = asked.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
    partial = both.applyInArrow(compare_block, PARTIAL_SCHEMA)
    whole = partial.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = whole.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of the documents table stand out in their language, and by which terms."""
    return divergence(read_table(spark, folder, "documents"))
