"""Find training documents that hold copies of benchmark items, edited ones included.

Three words in a row of an item are a seed if they are rarely found together by
chance, judged by how often each word occurs in the whole corpus. Since many copies
of an item make its own words look common, seeds are also kept all along the item,
however common their words. Where a document
holds a seed, the passage around it is aligned with the item word by word
(Smith-Waterman), which tells an edited copy from a shared phrase.

Many items may begin with the same phrase. A seed that many items share only counts:
it leads to an alignment only for items that have hardly any seeds of their own, and
only if the document holds a good part of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.common import read_table

WORDS = re.compile(r"\w+")
SEED_WORDS = 3
SEED_BITS = 24.0  # a seed occurs by chance at most once in 2**24 places
STRETCH = 2  # neighbouring seeds of which the rarest is kept even if all of its words are common
FEW_ITEMS = 20  # a seed of no more items than this is their own
OWN_SHARE = 1 / 4  # of an item's seeds; with fewer of its own, shared ones count
COUNTED_SHARE = 1 / 3  # of such an item's seeds that a document must hold
COPIED_SHARE = 0.35  # alignment score, per word of the item, that makes a copy
LEAST_WORDS = 8  # that any copy must score, or the whole of a shorter item
MOST_WORDS = 50  # a passage that scores this is a copy, however long the item
BLOCK_CHARS = 50_000_000  # of benchmark text held in memory at a time; more takes several passes over the documents


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


class WordNumbers:
    """Numbers from 1 for the words of the benchmark; any other word is 0."""

    def __init__(self, words: set[str]):
        self.number = {word: i for i, word in enumerate(sorted(words), 1)}

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score (1 a shared word, -1 a changed, added or missing one) and where it ends."""
    place = np.arange(len(passage) + 1)
    row, score, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        after = np.maximum(row - 1, 0)
        after[1:] = np.maximum(after[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(after + place) - place
        if row.max() > score:
            score, end = int(row.max()), int(row.argmax())
    return score, end


class BenchmarkItems:
    """Items as word numbers, and their seeds in a sorted table. Items with the same words are held once."""

    def __init__(self, ids: list, texts: list[str], numbers: WordNumbers, word_share: np.ndarray):
        self.numbers = numbers
        same: dict[tuple, list] = {}
        for item_id, text in zip(ids, texts):
            same.setdefault(tuple(numbers.of(words_of(text)).tolist()), []).append(item_id)
        self.short = {words: ids for words, ids in same.items() if 0 < len(words) < SEED_WORDS}
        same = {words: ids for words, ids in same.items() if len(words) >= SEED_WORDS}
        self.ids, self.items = list(same.values()), [np.array(words, np.int64) for words in same]
        self.base = len(numbers.number) + 1
        bits = -np.log2(np.maximum(word_share, 1e-12))
        self.places = []  # of the seeds in each item
        for item in self.items:
            rarity = sum(bits[item[k : len(item) - SEED_WORDS + 1 + k]] for k in range(SEED_WORDS))
            stretches = np.pad(rarity, (0, -len(rarity) % STRETCH), constant_values=-1).reshape(-1, STRETCH)
            rarest = np.arange(0, len(rarity), STRETCH) + stretches.argmax(axis=1)
            self.places.append(np.union1d(np.flatnonzero(rarity >= SEED_BITS), rarest))
        self.codes_of = [self.codes(item)[places] for item, places in zip(self.items, self.places)]
        self.enough = np.ones(len(self.items), np.int64)  # seeds that a document must hold to be aligned with the item
        codes, items = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.unique, self.codes_of)]), return_counts=True)
        for i, seeds in enumerate(self.codes_of):
            own = items[np.searchsorted(codes, seeds)] <= FEW_ITEMS
            if own.mean() < OWN_SHARE:
                self.enough[i] = np.ceil(COUNTED_SHARE * len(np.unique(seeds)))
            else:
                self.codes_of[i], self.places[i] = seeds[own], self.places[i][own]
        seeds = [np.unique(codes) for codes in self.codes_of]
        codes = np.concatenate([np.zeros(0, np.int64), *seeds])
        order = np.argsort(codes, kind="stable")
        self.seeds, self.holder = codes[order], np.repeat(np.arange(len(seeds)), np.array([len(x) for x in seeds], np.int64))[order]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """One number for each run of three words; negative where a word is not of the benchmark."""
        a, b, c = words[:-2], words[1:-1], words[2:]
        return np.where((a > 0) & (b > 0) & (c > 0), (a * self.base + b) * self.base + c, -1)

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """Items to align with a document that holds these seeds (sorted, each once)."""
        first, last = (np.searchsorted(self.seeds, codes, side) for side in ("left", "right"))
        n = last - first
        rows = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        items, held = np.unique(self.holder[rows], return_counts=True)
        return items[held >= self.enough[items]]

    def copies(self, text: str | None) -> list[dict]:
        """The items that a whole text holds copies of, with the score and the last word's place of the best one."""
        words = self.numbers.of(words_of(text))
        if len(words) < SEED_WORDS:
            return [{"item_id": i, "score": 1.0, "last_word": len(words) - 1} for i in self.short.get(tuple(words.tolist()), [])]
        if not len(self.seeds):
            return []
        codes = self.codes(words)
        at = np.flatnonzero(codes >= 0)
        at = at[self.seeds[np.minimum(np.searchsorted(self.seeds, codes[at]), len(self.seeds) - 1)] == codes[at]]
        at = at[np.argsort(codes[at], kind="stable")]
        codes = codes[at]
        found = []
        for i in self.candidates(np.unique(codes)).tolist():
            item, length = self.items[i], len(self.items[i])
            first, last = (np.searchsorted(codes, self.codes_of[i], side) for side in ("left", "right"))
            starts = np.unique(np.concatenate([at[a:b] - place for a, b, place in zip(first, last, self.places[i])]))
            spans = [[max(start - length // 4, 0), start + length + length // 4] for start in starts.tolist()]
            needed = min(max(COPIED_SHARE * length, min(length, LEAST_WORDS)), MOST_WORDS)
            best = max((score, start + end - 1) for start, stop in merged(spans) for score, end in [alignment(item, words[start:stop])])
            if best[0] >= needed:
                found += [{"item_id": item_id, "score": best[0] / length, "last_word": best[1]} for item_id in self.ids[i]]
        return found


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping spans joined."""
    joined: list[list[int]] = []
    for start, stop in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], stop)
        else:
            joined.append([start, stop])
    return joined


def word_shares(docs: DataFrame, numbers: WordNumbers) -> np.ndarray:
    """How large a share of all words in the corpus each numbered word is; at 0 all others."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.number) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(shared.value.of(words_of(text.as_py())), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": met, "n": total[met]})

    share = np.zeros(len(numbers.number) + 1)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        share[word] = n
    return share / max(share.sum(), 1)


def benchmark_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[BenchmarkItems]:
    """The benchmark in blocks that fit in memory, with seeds chosen by the words of all of ``docs``."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = [row["text"] for row in rows]
        numbers = WordNumbers({word for text in texts for word in words_of(text)})
        yield BenchmarkItems([row["item_id"] for row in rows], texts, numbers, word_shares(docs, numbers))


def copied_items(spark: SparkSession, text: Column, items: BenchmarkItems) -> Column:
    """For each whole text an array of item_id, score and last_word; empty for clean, null and empty texts."""
    shared = spark.sparkContext.broadcast(items)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())]))

    @F.arrow_udf("array<struct<item_id: long, score: double, last_word: long>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.copies(x.as_py()) for x in batch], kind)

    return find(text)


def find_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with the benchmark items that they hold copies of.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Columns: doc_id,
    item_id, score (1 for an exact copy), last_word (the place of the copy's last
    word in the document). An item of one or two words is found where it is the whole
    document, since any text may hold such words; an item without words never is.
    """
    found = None
    for items in benchmark_blocks(docs, benchmark):
        copies = docs.select("doc_id", F.explode(copied_items(docs.sparkSession, F.col("text"), items)).alias("copy"))
        copies = copies.select("doc_id", "copy.*")
        found = copies if found is None else found.union(copies)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a copy of any benchmark item, unchanged."""
    clean = docs
    for items in benchmark_blocks(docs, benchmark):
        clean = clean.where(F.size(copied_items(docs.sparkSession, F.col("text"), items)) == 0)
    return clean


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of benchmark items in all documents. Columns: doc_id, item_id, score, last_word."""
    return find_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
