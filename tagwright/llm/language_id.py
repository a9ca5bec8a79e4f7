"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts of several lengths with counts frozen
after training. A text's exact code length under a language is what an arithmetic
coder would need: each byte is predicted by the longest context in which it was
seen, after an escape from every longer one. The shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.byte_ngrams import ByteTree, NgramCounts, count_ngrams, sum_by
from tagwright.llm.common import read_table, utf8_bytes

ORDER = 4  # the byte predicted and up to three before it
UNKNOWN = "und"
SAMPLE_DOCS = 600  # training documents per language, on average
SAMPLE_CHARS = 50_000  # longer documents are not used for training
MAX_LANGUAGES = 200  # the most frequent languages learned
FREE_BITS = 64.0  # of a text's code length that don't count against it, as very short texts can't be told
LIMIT_QUANTILE = 0.99  # of the labelled documents of a language that are within its limit


def sample_by_language(labelled: DataFrame, docs_per_language: int, max_languages: int = MAX_LANGUAGES) -> DataFrame:
    """About ``docs_per_language`` rows of each language, chosen by a hash of doc_id, as columns model and text."""
    usable = labelled.where(F.col("lang").isNotNull() & F.length("text").between(1, SAMPLE_CHARS))
    sizes = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return usable.select(F.col("lang").alias("model"), "text")
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], docs_per_language / r["count"])])
    draw = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return usable.where(draw < F.try_element_at(shares, F.col("lang"))).select(F.col("lang").alias("model"), "text")


class LanguageModels:
    """Code lengths in bits under every learned language."""

    def __init__(self, counts: NgramCounts):
        self.languages = counts.models
        order = len(counts.grams) - 1
        cost, escape = [np.full((1, len(self.languages)), 8.0)], []
        for k in range(1, order + 1):
            n, context = counts.counts[k], counts.context(k)
            contexts = len(counts.grams[k - 1])
            total, kinds = sum_by(context, n, contexts), sum_by(context, (n > 0) * 1.0, contexts)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape.append(np.where(total > 0, np.log2((total + kinds) / kinds), 0.0))
                own = np.log2((total + kinds)[context] / n)
            cost.append(np.where(n > 0, own, escape[-1][context] + cost[k - 1][counts.suffix(k)]))
        self.tree = ByteTree(counts, cost, escape)

    def bits(self, texts: pa.Array) -> np.ndarray:
        return self.tree.costs(*utf8_bytes(texts))


def learn_languages(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> LanguageModels:
    """Train on documents with columns doc_id, text and lang; the sample, and so the model, is bounded."""
    return LanguageModels(NgramCounts(count_ngrams(sample_by_language(labelled, docs_per_language), ORDER), ORDER))


def predict_language(spark: SparkSession, text: Column, models: LanguageModels) -> Column:
    """A struct of lang, score and bits, the code length in that language, for each whole text.

    ``score`` is the probability of the language given the code lengths, all
    languages being equally likely before. A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned. Equal
    lengths go to the alphabetically first language.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double, bits double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(shared.value.languages, dtype=object)
        for batch in batches:
            bits = shared.value.bits(batch)
            best = bits.argmin(axis=1)
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(1 / odds.sum(axis=1)), pa.array(bits.min(axis=1))], names=["lang", "score", "bits"]
            )

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"))
    if not models.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by checksum of the id, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def excess(text: Column, bits: Column) -> Column:
    """Code length in bits per byte, less what is free."""
    return (bits - FREE_BITS) / F.greatest(F.octet_length(text), F.lit(1))


def length_limits(labelled: DataFrame, models: LanguageModels) -> dict[str, float]:
    """The most bits per byte that text of each language takes, by all of ``labelled``, which ``models`` was not trained on."""
    known = labelled.where(F.col("lang").isin(models.languages) & (F.length("text") > 0)).select(F.col("lang").alias("model"), "text")
    found = known.select("model", "text", predict_language(labelled.sparkSession, F.col("text"), models).alias("found"))
    right = found.where("found.lang = model").groupBy("model")
    most = right.agg(F.percentile_approx(excess(F.col("text"), F.col("found.bits")), F.lit(LIMIT_QUANTILE), F.lit(10_000)).alias("most"))
    return {row["model"]: row["most"] for row in most.collect()}


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Columns: doc_id, held_out (the document is in the quarter left for measuring
    accuracy), lang_pred, score.
    """
    docs = read_table(spark, folder, "documents")
    models = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", predict_language(spark, F.col("text"), models).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_known_languages(
    docs: DataFrame, models: LanguageModels, limits: dict[str, float] | None = None, least_score: float = 0.5
) -> DataFrame:
    """The documents whose text is in a learned language, unchanged.

    The score only compares the learned languages with each other. Text in any other
    language is told by its code length, which is over the ``limits`` from ``length_limits``.
    """
    found = predict_language(docs.sparkSession, F.col("text"), models)
    known = found["score"] >= least_score
    if limits:
        most = F.try_element_at(F.create_map(*[F.lit(x) for limit in limits.items() for x in limit]), found["lang"])
        known &= excess(F.col("text"), found["bits"]) <= F.coalesce(most, F.lit(max(limits.values())))
    return docs.where(known)
