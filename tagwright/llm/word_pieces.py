"""Token counts by greedy longest-match word pieces, in time linear in the text.

The vocabulary becomes a trie with failure links. A link says where matching goes
on when no longer piece fits, and how many tokens that settles, so counting walks
each word once and never goes back or builds a piece.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")  # runs of letters, single digits, runs of other visible characters
WORD_END = b"\xff"  # never occurs in UTF-8
CACHED_WORDS = 300_000
LONGEST_CACHED = 64


def byte_symbols() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabulary files write for the 256 bytes."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a byte-level vocabulary file; those that end a word end in ``WORD_END``."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    symbols, suffix = byte_symbols(), model["end_of_word_suffix"]
    pieces = []
    for piece in model["vocab"]:
        stem = piece.removesuffix(suffix)
        if all(c in symbols for c in stem):
            pieces.append(bytes(symbols[c] for c in stem) + WORD_END * (stem != piece))
    return pieces


class PieceAutomaton:
    """Trie of pieces with, for each node, its failure link and the tokens settled on the way there."""

    def __init__(self, pieces: Iterable[bytes]):
        self.step: dict[int, int] = {}  # node * 256 + byte to node; the root is 0
        self.link, self.settled = [-1], [0]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node * 256 + byte
                if key not in self.step:
                    self.step[key] = len(whole)
                    whole[len(whole)] = False
                node = self.step[key]
            whole[node] = node > 0
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.step.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        self.link += [-1] * (len(whole) - 1)
        self.settled += [0] * (len(whole) - 1)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if whole[node]:
                    self.link[node], self.settled[node] = 0, 1
                    continue
                at, tokens = self.link[parent], self.settled[parent]
                while at >= 0 and at * 256 + byte not in self.step:
                    at, tokens = self.link[at], tokens + self.settled[at]
                if at >= 0:
                    self.link[node], self.settled[node] = self.step[at * 256 + byte], tokens

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1, for an unknown word, if greedy matching gets stuck."""
        node = tokens = 0
        step, link, settled = self.step, self.link, self.settled
        for byte in word + WORD_END:
            while (after := step.get(node * 256 + byte)) is None:
                if link[node] < 0:
                    return 1
                tokens += settled[node]
                node = link[node]
            node = after
        while node:
            if link[node] < 0:
                return 1
            tokens += settled[node]
            node = link[node]
        return tokens


class WordCounts(dict):
    """Piece counts of the words met so far; forgets all when full."""

    def __init__(self, automaton: PieceAutomaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        count = self.automaton.count(word.encode())
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def token_count(spark: SparkSession, text: Column, pieces: Iterable[bytes]) -> Column:
    """Word-piece tokens of each whole text, lower-cased; null and empty texts have none.

    The automaton is built once and sent to the executors; its size is that of the vocabulary.
    """
    shared = spark.sparkContext.broadcast(PieceAutomaton(pieces))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordCounts(shared.value)
        for batch in batches:
            yield pa.array(
                (sum(map(known.__getitem__, WORDS.findall((x.as_py() or "").lower()))) for x in batch),
                pa.int64(), size=len(batch),
            )

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, for budgets and batch sizes. Columns: doc_id, n_tokens.

    ``vocabulary`` defaults to the word vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_count(spark, F.col("text"), read_pieces(path)).alias("n_tokens"))
