"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each says whether most of a text's word shingles have
that bit set in their hash. Texts are linked when their fingerprints differ in at
most two bits. Such fingerprints agree in at least six of their eight bytes, so an
inverted index on the bytes at six positions finds every pair.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.common import materialize, read_table
from tagwright.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2  # the links below rest on this distance
BYTES = 8
SHARED_BYTES = BYTES - MAX_BITS  # that two linked fingerprints have in common at least
SEED = 42
BLOCK = 1 << 16  # shingles counted at a time
MOST_CROWDED = 1000  # fingerprints whose documents are not shuffled


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes for one whole text, A to Z in lower case; zeros if it has no word.

    Words are what stands between ASCII white space. Repeated shingles count as
    often as they occur, and a text of fewer words is one shingle.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return bytes(BYTES)
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest, seed = xxhash.xxh64_digest, SEED
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = [digest(line[a : b - 1], seed) for a, b in zip(starts, last)]
    ones = np.zeros(8 * BYTES, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes[i : i + BLOCK]), np.uint8))
        ones += bits.reshape(-1, 8 * BYTES).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as 64-bit integers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = b"".join(fingerprint(x.as_py(), shingle_words) for x in texts)
        return pa.array(np.frombuffer(found, ">i8").astype(np.int64))

    return of(text)


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join every two fingerprints of at most two differing bits, directly or over others.

    ``distinct`` has each value of ``fingerprint`` once. Two values alone in a
    posting list are a pair; the bytes that they share are tallied and the bits
    that differ counted. The values of longer lists, which come from large groups
    of near copies, are not paired: two values differ in at most two bits just if
    some value differs from each in at most one. Each such middle value links the
    few around it, 65 at most.
    """
    value = F.col("fingerprint")
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(BYTES), SHARED_BYTES)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("positions"), value.bitwiseAND(F.lit(m)).alias("held")) for i, m in enumerate(signed)]))
    postings = distinct.select("fingerprint", keys.alias("key")).select("fingerprint", "key.positions", "key.held")
    lists = materialize(
        postings.groupBy("positions", "held")
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.count("*").alias("n"))
        .where("n > 1")
    )
    differs = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftrightunsigned(differs, 8 * p).bitwiseAND(F.lit(0xFF)) == 0).cast("int") for p in range(BYTES))
    pairs = lists.where("n = 2").where((shared >= SHARED_BYTES) & (F.bit_count(differs) <= MAX_BITS)).select("a", "b")
    crowded = postings.join(lists.where("n > 2").select("positions", "held"), ["positions", "held"], "left_semi")
    flips = [0, *(1 << bit for bit in range(63)), -(1 << 63)]
    around = crowded.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*[value.bitwiseXOR(F.lit(f).cast("long")) for f in flips])).alias("middle")
    )
    near = around.groupBy("middle").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    stars = near.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id that it is linked to, directly or over others.

    ``docs`` needs doc_id and text. Columns: doc_id, fingerprint (64-bit integer),
    component_id. Texts without words share the fingerprint zero and are linked.
    """
    marked = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    linked = connected_components(link_fingerprints(distinct.select("fingerprint")))
    linked = linked.withColumnRenamed("node", "fingerprint")
    firsts = linked.join(distinct, "fingerprint").groupBy("root").agg(F.min("first_doc").alias("group_doc"))
    groups = distinct.join(linked.join(firsts, "root").select("fingerprint", "group_doc"), "fingerprint", "left")
    component = materialize(groups.select("fingerprint", "n", F.coalesce("group_doc", "first_doc").alias("component_id")))
    # Fingerprints with more than a thousandth of all documents are fewer than a thousand. They are broadcast, so that
    # their documents stay where they are; no other fingerprint is large enough to fill a task.
    crowded = F.broadcast(component.where(F.col("n") * MOST_CROWDED > marked.count()))
    spread = marked.join(crowded.select("fingerprint"), "fingerprint", "left_anti").join(component, "fingerprint")
    return marked.join(crowded, "fingerprint").union(spread).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, unchanged."""
    groups = near_duplicates(docs, shingle_words)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents. Columns: doc_id, fingerprint (16 hexadecimal digits), component_id."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
