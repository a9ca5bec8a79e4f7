"""Score documents by cross-entropy difference between a target and a background language model.

Both are bigram models with the same vocabulary and smoothing. The background model
counts every document, the target model every document labelled as good. A document's score is its loss per token under the target model less that
under the background model: the lower, the more it reads like the target.

Every token and every pair of tokens is counted under its own text, so the models
grow with the corpus and are never held in one place. Documents are numbered in
blocks. A block asks for the counts of each of its different tokens and pairs once,
however often they occur, which also keeps frequent pairs from crowding one task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tagwright.llm.common import materialize_alone, read_table

TOKENS = re.compile(r"\w+|[^\w\s]+")
SMOOTHING = 50.0  # occurrences that the single-token model weighs in a pair's probability
BLOCK_CHARS = 1 << 24  # of text in a block of documents, and about as many for each part of the counts
BEFORE = ""  # stands before the first token of each text


def tokens_of(text: str | None) -> list[str]:
    return TOKENS.findall((text or "").lower())


def packed(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes; of numbers, all first bytes come first, then all second ones."""
    data = values if isinstance(values, bytes) else values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def unpacked_numbers(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(unpacked(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_lines(lines: pa.Array) -> bytes:
    """Texts without line breaks; none are packed like a single empty one."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines.cast(pa.large_string()))
    return packed(pc.binary_join(whole, pa.scalar("\n", pa.large_string()))[0].as_buffer().to_pybytes())


def unpacked_lines(data: bytes) -> pa.Array:
    return pc.split_pattern(pa.array([unpacked(data)], pa.large_binary()).cast(pa.large_string()), "\n").flatten()


class TextBlock:
    """The tokens of some documents as numbers, and their different tokens and pairs, each in one of several parts.

    ``tokens`` are places in ``names``, 0 being ``BEFORE``, which is ahead of each text. Rows of
    ``counts`` are the names and then the different pairs.
    """

    def __init__(self, names: pa.Array, tokens: np.ndarray, parts: int):
        self.names, self.tokens, self.parts = names, tokens, parts
        self.follows = np.flatnonzero(tokens)
        codes = tokens[self.follows - 1].astype(np.int64) * len(names) + tokens[self.follows]
        pairs, self.pair = np.unique(codes, return_inverse=True)
        self.first, self.second = pairs // len(names), pairs % len(names)
        checksum = np.array([zlib.crc32(name.encode()) for name in names.to_pylist()], np.uint64)
        mixed = (checksum[self.first] * np.uint64(0x9E3779B97F4A7C15) + checksum[self.second]) * np.uint64(0xC2B2AE3D27D4EB4F)
        part = np.concatenate([checksum, mixed >> np.uint64(32)]) % np.uint64(parts)
        self.order = np.argsort(part, kind="stable")
        self.bounds = np.searchsorted(part[self.order], np.arange(parts + 1))

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """Occurrences of each name and pair at the places in ``tokens`` that are ``chosen``."""
        singles = np.bincount(self.tokens[chosen], minlength=len(self.names))
        return np.concatenate([singles, np.bincount(self.pair[chosen[self.follows]], minlength=len(self.first))])

    def questions(self, target: np.ndarray) -> Iterator[dict]:
        """For each part the texts of its tokens and pairs with their counts in both models."""
        pairs = pc.binary_join_element_wise(self.names.take(pa.array(self.first)), self.names.take(pa.array(self.second)), " ")
        keys = pa.concat_arrays([self.names, pairs])
        counts = np.stack([self.counts(target), self.counts(np.ones(len(self.tokens), bool))])
        for part in range(self.parts):
            rows = self.order[self.bounds[part] : self.bounds[part + 1]]
            yield {"part": part, "n": len(rows), "keys": packed_lines(keys.take(pa.array(rows))), "counts": packed(counts[:, rows].ravel())}

    def losses(self, totals: np.ndarray, sums: np.ndarray, kinds: int) -> np.ndarray:
        """Nats of each token in ``follows`` under both models (rows), by the counts of the whole corpus in order of part."""
        counts = np.empty((2, len(self.order)))
        counts[:, self.order] = totals
        single, pair = counts[:, : len(self.names)], counts[:, len(self.names) :]
        chance = (single + 1) / (sums[:, None] + kinds)
        return -np.log((pair + SMOOTHING * chance[:, self.second]) / (single[:, self.first] + SMOOTHING))[:, self.pair]


def number_documents(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of documents as numbered tokens (``part`` is null), and what each asks of every part of the counts."""
    id_type, kind = to_arrow_type(docs.schema["doc_id"].dataType), docs.schema["doc_id"].dataType.simpleString()
    columns = pa.schema([
        ("block", pa.int64()), ("part", pa.int32()), ("n", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
        ("ids", pa.list_(id_type)), ("sizes", pa.list_(pa.int64())),
    ])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        ids, sizes, targets, texts, held = [], [], [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            found = pa.chunked_array([pa.array([BEFORE]), *texts], pa.string()).combine_chunks().dictionary_encode()
            numbered = TextBlock(found.dictionary, found.indices.to_numpy()[1:], parts)
            own = {"block": block, "n": len(numbered.tokens), "keys": packed_lines(numbered.names), "counts": packed(numbered.tokens), "ids": ids, "sizes": sizes}
            yield pa.RecordBatch.from_pylist([own], columns)
            target = np.repeat(np.array(targets, bool), [size + (size > 0) for size in sizes])
            for question in numbered.questions(target):
                yield pa.RecordBatch.from_pylist([{"block": block} | question], columns)

        for batch in batches:
            for doc_id, text, target in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("_target").to_pylist()):
                tokens = tokens_of(text.as_py())
                ids.append(doc_id)
                sizes.append(len(tokens))
                targets.append(bool(target))
                if tokens:
                    texts.append(pa.array([BEFORE, *tokens], pa.string()))
                    held += len(text.as_py())
                if held >= BLOCK_CHARS:
                    yield from finished()
                    block += 1
                    ids, sizes, targets, texts, held = [], [], [], [], 0
        if ids:
            yield from finished()

    return docs.mapInArrow(number, f"block long, part int, n long, keys binary, counts binary, ids array<{kind}>, sizes array<long>")


def add_up(asked: pa.Table) -> pa.Table:
    """Answer every block's question to one part with the counts of the whole corpus."""
    keys = pa.chunked_array([unpacked_lines(x) if n else pa.array([], pa.large_string()) for x, n in zip(asked.column("keys").to_pylist(), asked.column("n").to_pylist())])
    found = keys.combine_chunks().dictionary_encode()
    row, ends = found.indices.to_numpy(), np.cumsum(asked.column("n").to_numpy())
    counts = np.concatenate([unpacked_numbers(x, np.int64).reshape(2, -1) for x in asked.column("counts").to_pylist()], axis=1)
    totals = np.stack([np.bincount(row, own, len(found.dictionary)) for own in counts]).astype(np.int64)
    tokens = ~pc.match_substring(found.dictionary, " ").to_numpy(zero_copy_only=False) & (pc.binary_length(found.dictionary).to_numpy() > 0)
    sums = totals[:, tokens].sum(axis=1)
    n = len(asked)
    return pa.table({
        "block": asked.column("block"), "part": asked.column("part"),
        "totals": pa.array([packed(totals[:, own].ravel()) for own in np.split(row, ends[:-1])], pa.binary()),
        "kinds": np.full(n, tokens.sum()), "target": np.full(n, sums[0]), "background": np.full(n, sums[1]),
    })


def score_block(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The scores of one block's documents by the answers of all parts."""
    own, answers = blocks.to_pylist()[0], answers.sort_by("part")
    numbered = TextBlock(unpacked_lines(own["keys"]).cast(pa.string()), unpacked_numbers(own["counts"], np.int32), len(answers))
    totals = np.concatenate([unpacked_numbers(x, np.int64).reshape(2, -1) for x in answers.column("totals").to_pylist()], axis=1)
    sums = np.array([pc.sum(answers.column(c)).as_py() for c in ("target", "background")])
    sizes = np.array(own["sizes"], np.int64)
    document = np.repeat(np.arange(len(sizes)), sizes)
    losses = numbered.losses(totals, sums, pc.sum(answers.column("kinds")).as_py())
    target, background = (np.bincount(document, x, len(sizes)) / np.maximum(sizes, 1) for x in losses)
    columns = [pa.array(x, mask=sizes == 0) for x in (target, background, target - background)]
    return pa.table([blocks.column("ids").combine_chunks().flatten(), pa.array(sizes), *columns], ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])


def entropy_differences(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) by models of all of them and of those in ``target_ids`` (doc_id).

    Columns: doc_id, n_tokens, and target_loss, background_loss and score in nats
    per token, which are null if a text has no token.
    """
    targets = target_ids.select("doc_id", F.lit(True).alias("_target")).distinct()
    marked = docs.select("doc_id", "text").join(targets.hint("shuffle_hash"), "doc_id", "left")  # texts are not sorted for this
    parts = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    numbered = materialize_alone(number_documents(marked, parts))
    asked = numbered.where("part is not null").select("block", "part", "n", "keys", "counts")
    answers = asked.groupBy("part").applyInArrow(add_up, "block long, part int, totals binary, kinds long, target long, background long")
    answers = materialize_alone(answers)  # the questions are far larger and need not stay on disk beside the blocks
    blocks = numbered.where("part is null").select("block", "keys", "counts", "ids", "sizes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored against the text labelled as good.

    Columns: doc_id, n_tokens, target_loss, background_loss, score.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return entropy_differences(docs, good)
