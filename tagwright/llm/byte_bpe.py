"""Byte-level BPE: encode texts to token ids and decode them back.

Splitting needs no regular expression. Every code point has one of four classes
(letter, number, white space, other), held in an array over all of Unicode. The
splitter is a finite automaton whose state after a character depends only on the
last few classes, so its transition functions compose to a look at neighbouring
array elements, and one pass of array operations finds every boundary of a text.
The slices between boundaries go through a cache to pair merging.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.common import in_slices

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")  # the endings that the split pattern cuts off after an apostrophe
NO_PAIR = 1 << 62
CACHED_PIECES = 300_000
LONGEST_CACHED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def code_point_classes() -> np.ndarray:
    """The class of every code point, by the same Unicode tables that the tiktoken library splits with."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        matcher = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        matched = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(text: str, classes: np.ndarray) -> np.ndarray:
    """Positions, in characters, at which the pieces of a non-empty text begin.

    A piece is a contraction ending, a run of letters, of numbers or of other
    characters with the single space before it, or white space. Of a run of white
    space before something else, the last character stands alone or, if it is a
    plain space, belongs to what follows.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = classes[points]
    white = kind == SPACE
    plain = points == 32
    starts = np.ones(len(points), bool)
    before, after = white[:-1], white[1:]
    last_of_run = np.zeros(len(points) - 1, bool)
    last_of_run[:-1] = ~white[2:]
    starts[1:] = np.where(after, ~before | last_of_run, np.where(before, ~plain[:-1], kind[1:] != kind[:-1]))
    # An apostrophe opens a contraction only where a piece of its own begins.
    quotes = np.flatnonzero(points == 39)
    quotes = quotes[starts[quotes]]
    for ending in CONTRACTIONS if len(quotes) else ():
        at = quotes[quotes + len(ending) < len(points)]
        for k, letter in enumerate(ending, 1):
            at = at[points[at + k] == ord(letter)]
        starts[at + 1] = False
        past = at + len(ending) + 1
        starts[past[past < len(points)]] = True
    return np.flatnonzero(starts)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the neighbouring pair of lowest rank, leftmost first, until no pair is a token."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 400:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i : i + 2], NO_PAIR) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) < NO_PAIR:
        i = pairs.index(best)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_PAIR)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_PAIR)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap of pairs, for pieces where a search of all pairs per merge would be slow."""
    end = [*range(1, len(piece) + 1)]  # of the part that begins here; 0 once it is joined to the part before it
    previous = [*range(-1, len(piece) - 1)]
    heap = [(rank, i, i + 2) for i in range(len(piece) - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[left], end[middle] = stop, 0
        if stop < len(piece):
            previous[stop] = left
            if (rank := ranks.get(piece[left : end[stop]])) is not None:
                heapq.heappush(heap, (rank, left, end[stop]))
        if (first := previous[left]) >= 0 and (rank := ranks.get(piece[first:stop])) is not None:
            heapq.heappush(heap, (rank, first, stop))
    ids, at = [], 0
    while at < len(piece):
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PieceCache(dict):
    """Packed ids of the pieces met so far; forgets all when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(merge_pairs(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def encode_text(text: str | None, classes: np.ndarray, cache: PieceCache) -> bytes:
    """Ids of one whole text as little-endian unsigned 32-bit integers."""
    if not text:
        return b""
    cuts = piece_starts(text, classes).tolist()
    cuts.append(len(text))
    return b"".join([cache[text[a:b]] for a, b in zip(cuts, cuts[1:])])


class ByteBpe:
    """Encoder and decoder columns for one rank file.

    The file is read where the session runs and sent to the executors; its size is
    that of a vocabulary, whatever the data.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self.shared = spark.sparkContext.broadcast((ranks, code_point_classes()))

    def encode(self, text: Column) -> Column:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers; null and empty give no ids."""
        shared = self.shared

        @F.arrow_udf("binary")
        def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ranks, classes = shared.value
            cache = PieceCache(ranks)
            for batch in in_slices(batches):
                yield pa.array((encode_text(x.as_py(), classes, cache) for x in batch), pa.binary(), size=len(batch))

        return ids_of(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for."""
        shared = self.shared

        @F.arrow_udf("binary")
        def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = {rank: token for token, rank in shared.value[0].items()}
            look = tokens.__getitem__
            for batch in in_slices(batches):
                yield pa.array(
                    (b"".join(map(look, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch),
                    pa.binary(), size=len(batch),
                )

        return bytes_of(ids)

    def offsets(self, ids: Column) -> Column:
        """For each token the byte at which it begins in the UTF-8 text, as an array; maps ids back to text spans."""
        shared = self.shared

        @F.arrow_udf("array<long>")
        def offsets_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ranks = shared.value[0]
            length = np.zeros(max(ranks.values()) + 1, np.int64)
            for token, rank in ranks.items():
                length[rank] = len(token)
            for batch in in_slices(batches):
                sizes = (length[np.frombuffer(x.as_py() or b"", "<u4")] for x in batch)
                yield pa.array([np.cumsum(s) - s for s in sizes], pa.list_(pa.int64()))

        return offsets_of(ids)


def encode_documents(docs: DataFrame, bpe: ByteBpe, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of every whole text in column ``out``; other columns stay as they are.

    A column already called ``out`` is replaced. Null texts have no tokens.
    """
    return docs.withColumn(out, bpe.encode(F.col(text)))


def encoding_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give the digests of both.

    ``ranks_path`` defaults to the multilingual rank file in the folder that the
    environment variable TOKENIZER_DIR names. Columns: doc_id, n_tokens,
    ids_sha256 (of the packed ids) and decoded_sha256 (of the decoded bytes).
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = ByteBpe(spark, path)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = F.col("token_ids")
    return encode_documents(docs, bpe).select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids), 256).alias("decoded_sha256"),
    )
