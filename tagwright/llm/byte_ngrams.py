"""Byte n-gram models that back off to shorter contexts, and their fast evaluation.

Such a model charges each byte its cost after the longest context in which it was
seen, plus an escape cost for every longer known context in which it was not.
Summed over a text, this equals a sum of one fixed weight per n-gram occurrence,
so a text is scored by following all of its positions through a trie at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwright.llm.common import utf8_bytes

BLOCK = 1 << 20  # positions scored at a time, which bounds memory for texts of any length


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Occurrences of every byte n-gram of 1 to ``order`` (at most 7) bytes.

    ``texts`` has columns model and text; the result model, size, gram (the bytes
    as one big-endian number) and n. No n-gram spans two texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for model in table.column("model").unique().to_pylist():
                own = table.filter(pa.compute.equal(table.column("model"), model)).column("text").combine_chunks()
                data, starts = utf8_bytes(own)
                for a in range(0, len(data), BLOCK):
                    for size, grams, n in block_ngrams(data, starts, a, min(a + BLOCK, len(data)), order):
                        yield pa.RecordBatch.from_pydict(
                            {"model": pa.array([model] * len(grams), pa.string()), "size": np.full(len(grams), size, np.int32), "gram": grams, "n": n}
                        )

    counted = texts.select("model", "text").where("model is not null").mapInArrow(
        count, "model string, size int, gram long, n long"
    )
    return counted.groupBy("model", "size", "gram").agg(F.sum("n").alias("n"))


def block_ngrams(data: np.ndarray, starts: np.ndarray, a: int, b: int, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, n-grams and counts of those that begin at positions ``a`` to ``b``, longest first.

    Only the longest are sorted: shorter ones are their beginnings, and what stands at the end of a text.
    """
    ends = starts[1:]
    whole = np.ones(b - a, bool)
    codes = np.zeros(b - a, np.int64)
    for i in range(order):
        ahead = data[a + i : b + i]
        codes = codes << 8
        codes[: len(ahead)] |= ahead
        if i:  # an n-gram that begins here would run into the next text
            over = ends - i
            whole[over[(over >= np.maximum(starts[:-1], a)) & (over < b)] - a] = False
    grams, n = np.unique(codes[whole], return_counts=True)
    for size in range(order, 0, -1):
        if size < order:
            last = ends - size
            last = last[(last >= np.maximum(starts[:-1], a)) & (last < b)]
            begin = np.concatenate([grams >> 8, codes[last - a] >> 8 * (order - size)])
            grams, row = np.unique(begin, return_inverse=True)
            n = np.bincount(row, np.concatenate([n, np.ones(len(last))]), len(grams)).astype(np.int64)
        yield size, grams, n


class NgramCounts:
    """Counts of training text as arrays: per size the sorted n-grams, and a column of counts per model."""

    def __init__(self, counts: DataFrame, order: int):
        table = counts.toArrow()
        names = np.array(table.column("model").to_pylist(), dtype=object)
        size, gram, n = (table.column(c).to_numpy() for c in ("size", "gram", "n"))
        self.models: list[str] = sorted(set(names))
        model = np.searchsorted(np.array(self.models, dtype=object), names) if len(names) else np.zeros(0, int)
        self.grams, self.counts = [np.zeros(1, np.int64)], [np.zeros((1, len(self.models)))]
        for k in range(1, order + 1):
            own = size == k
            grams, row = np.unique(gram[own], return_inverse=True)
            table_k = np.zeros((len(grams), len(self.models)))
            table_k[row, model[own]] = n[own]
            self.grams.append(grams)
            self.counts.append(table_k)

    def context(self, k: int) -> np.ndarray:
        """Row, one size shorter, of each n-gram without its last byte."""
        return np.searchsorted(self.grams[k - 1], self.grams[k] >> 8)

    def suffix(self, k: int) -> np.ndarray:
        """Row, one size shorter, of each n-gram without its first byte."""
        return np.searchsorted(self.grams[k - 1], self.grams[k] & ((1 << 8 * (k - 1)) - 1))


def sum_by(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Column sums of ``values`` by row number."""
    sums = np.zeros((n, values.shape[1]))
    for model in range(values.shape[1]):
        sums[:, model] = np.bincount(rows, values[:, model], n)
    return sums


class ByteTree:
    """The trie of a model's n-grams with the weights that add up to a text's cost.

    ``cost[k]`` has the cost of each n-gram's last byte after the others,
    ``escape[k]`` what it costs to leave the n-gram as a context; size 0 is the
    empty context, whose ``cost`` is that of a byte seen nowhere.
    """

    def __init__(self, counts: NgramCounts, cost: list[np.ndarray], escape: list[np.ndarray]):
        self.order = order = len(counts.grams) - 1
        first = np.cumsum([1, *map(len, counts.grams)])  # node 0 is the dead end, node 1 the root
        # The nodes after a context have successive numbers. Four words of 64 bits tell which bytes
        # may follow it, and with each word goes the node of its first byte.
        self.follow = np.zeros(first[order] * 4, np.uint64)
        self.node = np.zeros(first[order] * 4, np.int32)
        models = cost[0].shape[1]
        self.path = np.zeros((first[-1], models))  # summed weights from the root to each node
        self.leave = np.zeros((first[-1], models))
        self.per_byte = (cost[0] + escape[0])[0]
        for k in range(1, order + 1):
            context, suffix = counts.context(k), counts.suffix(k)
            nodes = first[k] + np.arange(len(context))
            if len(nodes):
                byte = counts.grams[k] & 255
                word = (first[k - 1] + context) * 4 + (byte >> 6)
                begin = np.flatnonzero(np.diff(word, prepend=-1))
                self.follow[word[begin]] = np.bitwise_or.reduceat(np.uint64(1) << (byte & 63).astype(np.uint64), begin)
                self.node[word[begin]] = nodes[begin]
            if k < order:
                self.leave[nodes] = escape[k]
            weight = cost[k] - escape[k - 1][context] - cost[k - 1][suffix] + self.leave[nodes]
            self.path[nodes] = self.path[first[k - 1] + context] + weight

    def costs(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The cost of every text (rows) under every model (columns); ``data`` and ``starts`` as from ``utf8_bytes``."""
        sizes, ends = np.diff(starts), starts[1:]
        total = sizes[:, None] * self.per_byte
        filled = np.flatnonzero(sizes)
        begin = starts[filled]
        for a in range(0, len(data), BLOCK):
            b = min(a + BLOCK, len(data))
            ahead = np.zeros(b - a + self.order, np.uint8)
            ahead[: len(data) - a] = data[a : b + self.order]
            word, bit = (ahead >> 6).astype(np.int32), np.uint64(1) << (ahead & 63).astype(np.uint64)
            node = np.ones(b - a, np.int32)
            deepest = node
            for k in range(1, self.order + 1):
                at, own = node * 4 + word[k - 1 : k - 1 + b - a], bit[k - 1 : k - 1 + b - a]
                follow = self.follow[at]
                node = np.where(follow & own, self.node[at] + np.bitwise_count(follow & (own - np.uint64(1))), 0)
                if k > 1:
                    over = ends - (k - 1)  # an n-gram that begins here would run into the next text
                    node[over[(over >= a) & (over < b)] - a] = 0
                deepest = np.where(node > 0, node, deepest)
                last = np.flatnonzero((sizes >= k) & (ends - k >= a) & (ends - k < b))
                total[last] -= self.leave[node[ends[last] - k - a]]  # no byte follows, so nothing leaves this context
            i, j = np.searchsorted(begin, a, "right") - 1, np.searchsorted(begin, b)
            total[filled[i:j]] += np.add.reduceat(self.path[deepest], np.maximum(begin[i:j], a) - a, axis=0)
        return total
