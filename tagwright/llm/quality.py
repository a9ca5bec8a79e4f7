"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes, trained on all
documents labelled as good. Perplexity thresholds are set per language, at the
quantile of the trusted documents which best tells them from the documents labelled
as bad. For that, each half of the trusted documents is read with a model of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.byte_ngrams import ByteTree, NgramCounts, count_ngrams, sum_by
from tagwright.llm.common import materialize, read_table, utf8_bytes

ORDER = 4  # the byte predicted and up to three before it
QUANTILES = [0.98, 0.985, 0.99, 0.995, 0.999]  # of the trusted documents of a language that may pass
PRIOR_BYTES = 200  # bytes of average text that every document is taken to have besides its own
BROADCAST_IDS = 20_000_000  # up to so many trusted ids are sent to the texts; beyond, the texts are shuffled to them
MAX_LANGUAGES = 200  # with thresholds of their own; others share the overall one


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many n-grams have counts 1 to 4."""
    n1, n2, n3, n4 = ((counts == c).sum() for c in (1, 2, 3, 4))
    if not n1 or not n2 or not n3:
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


class KneserNey:
    """Costs in nats per byte of interpolated modified Kneser-Ney models, one for each column of counts."""

    def __init__(self, counts: NgramCounts):
        order = len(counts.grams) - 1
        models = counts.counts[0].shape[1]
        chance, cost, escape = np.full((1, models), 1 / 256), [np.full((1, models), np.log(256))], []
        for k in range(1, order + 1):
            n = counts.counts[k]
            if k < order:  # shorter n-grams count the different bytes before them, not their occurrences
                n = sum_by(counts.suffix(k + 1), (counts.counts[k + 1] > 0) * 1.0, len(n))
            context, contexts = counts.context(k), len(counts.grams[k - 1])
            less = np.column_stack([discounts(own)[np.minimum(own, 3).astype(int)] for own in n.T])
            total, taken = sum_by(context, n, contexts), sum_by(context, less, contexts)
            rest = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
            chance = (n - less) / np.maximum(total, 1)[context] + rest[context] * chance[counts.suffix(k)]
            cost.append(-np.log(chance))
            escape.append(-np.log(rest))
        self.tree = ByteTree(counts, cost, escape)

    def nats(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Summed cost under every model, and bytes, of each text."""
        data, starts = utf8_bytes(texts)
        return self.tree.costs(data, starts), np.diff(starts)


def half(doc_id: Column) -> Column:
    """0 or 1, by a hash of the id."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2))


def train_on_trusted(docs: DataFrame, trusted: DataFrame) -> KneserNey | None:
    """Models of all documents whose doc_id is in ``trusted``, of half 0 and of half 1; None if a half has no text."""
    ids = F.broadcast(trusted) if trusted.count() <= BROADCAST_IDS else trusted
    texts = docs.where(F.length("text") > 0).join(ids, "doc_id", "left_semi")
    counts = NgramCounts(count_ngrams(texts.select(half(F.col("doc_id")).cast("string").alias("model"), "text"), ORDER), ORDER)
    if len(counts.models) < 2:
        return None
    counts.counts = [np.column_stack([n.sum(axis=1), n]) for n in counts.counts]
    return KneserNey(counts)


def text_cost(spark: SparkSession, text: Column, model: KneserNey) -> Column:
    """A struct for each whole text: nats under the model of all trusted text, by_half under those of its halves, and bytes."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("nats double, by_half array<double>, bytes long")
    def cost(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            nats, sizes = shared.value.nats(batch)
            by_half = pa.ListArray.from_arrays(np.arange(0, 2 * len(nats) + 1, 2, dtype=np.int32), nats[:, 1:].ravel())
            yield pa.StructArray.from_arrays([pa.array(nats[:, 0]), by_half, pa.array(sizes)], names=["nats", "by_half", "bytes"])

    return cost(text)


class QualityClassifier:
    """A trained model with what an average byte costs, and the most it may cost, in each language."""

    def __init__(self, model: KneserNey | None, limits: dict[str | None, tuple[float, float]]):
        self.model, self.limits = model, limits

    def _by_language(self, lang: Column, which: int) -> Column:
        own = [F.lit(x) for name, limit in self.limits.items() if name is not None for x in (name, limit[which])]
        overall = F.lit(self.limits[None][which])
        return F.coalesce(F.try_element_at(F.create_map(*own), lang), overall) if own else overall

    def loss(self, cost: Column, lang: Column) -> Column:
        """Nats per byte, drawn towards the average of the language for short texts."""
        return (cost["nats"] + PRIOR_BYTES * self._by_language(lang, 0)) / (cost["bytes"] + PRIOR_BYTES)

    def limit(self, lang: Column) -> Column:
        return self._by_language(lang, 1)


def fit_classifier(docs: DataFrame, labels: DataFrame) -> tuple[QualityClassifier, DataFrame | None]:
    """Train on all trusted documents and set thresholds by what each would cost if it had not been among them.

    ``docs`` needs doc_id, text and lang; ``labels`` needs doc_id and quality, where
    1 marks trusted text and 0 bad text. Also returns the cost of every document, which the
    thresholds needed anyway: doc_id, lang and cost. With too little
    trusted text there is no model, and everything that has text passes.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    model = train_on_trusted(docs, trusted)
    if model is None:
        return QualityClassifier(None, {}), None
    costs = materialize(docs.select("doc_id", "lang", text_cost(docs.sparkSession, F.col("text"), model).alias("cost")))
    unseen = F.col("cost.by_half")[1 - half(F.col("doc_id"))]
    known = costs.join(trusted, "doc_id").where("cost.bytes > 0").withColumn("cost", F.struct(unseen.alias("nats"), "cost.bytes"))
    mean = F.sum("cost.nats") / F.sum("cost.bytes")
    means = known.rollup("lang").agg(mean.alias("mean"), F.count("*").alias("n"), F.grouping("lang").alias("all"))
    # Row by row: the overall figures, then those of the most frequent languages.
    rows = means.where("all = 1 or lang is not null").orderBy(F.desc("all"), F.desc("n"), "lang").limit(MAX_LANGUAGES + 1).collect()
    if not rows:
        return QualityClassifier(None, {}), None
    first = QualityClassifier(model, {None if r["all"] else r["lang"]: (r["mean"], 0.0) for r in rows})
    loss = first.loss(F.col("cost"), F.col("lang"))
    quantiles = F.percentile_approx(loss, F.array(*map(F.lit, QUANTILES)), F.lit(100_000))
    most = known.rollup("lang").agg(quantiles.alias("most"), F.grouping("lang").alias("all"))
    names = [name for name in first.limits if name is not None]
    listed = F.col("all").eqNullSafe(1) | F.col("lang").isin(names)
    most = {None if r["all"] else r["lang"]: r["most"] for r in most.where(listed).collect()}

    # The share of bad documents that each quantile lets pass, by language and overall.
    choices = [QualityClassifier(model, {name: (limit[0], most[name][i]) for name, limit in first.limits.items()}) for i in range(len(QUANTILES))]
    bad = costs.join(labels.where("quality = 0").select("doc_id").distinct(), "doc_id").where("cost.bytes > 0")
    passing = F.array(*[F.avg((loss <= choice.limit(F.col("lang"))).cast("double")) for choice in choices])
    passed = bad.rollup("lang").agg(passing.alias("passed"), F.grouping("lang").alias("all")).where(listed)
    passed = {None if r["all"] else r["lang"]: r["passed"] for r in passed.collect() if r["passed"][0] is not None}
    unknown = passed.get(None, [0.0] * len(QUANTILES))
    gain = lambda name, i: QUANTILES[i] - passed.get(name, unknown)[i]
    best = {name: max(range(len(QUANTILES)), key=lambda i: gain(name, i)) for name in first.limits}
    return QualityClassifier(model, {name: choices[best[name]].limits[name] for name in first.limits}), costs


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that read like trusted text of their language, unchanged; those without text go."""
    classifier, _ = fit_classifier(docs, labels)
    filled = docs.where(F.length("text") > 0)
    if classifier.model is None:
        return filled
    cost = text_cost(docs.sparkSession, F.col("text"), classifier.model)
    return filled.where(classifier.loss(cost, F.col("lang")) <= classifier.limit(F.col("lang")))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that pass the classifier. Columns: doc_id, lang, perplexity (per byte), limit."""
    docs = read_table(spark, folder, "documents")
    classifier, costs = fit_classifier(docs, read_table(spark, folder, "labels"))
    if costs is None:
        nothing = F.lit(None).cast("double")
        return docs.where(F.length("text") > 0).select("doc_id", "lang", nothing.alias("perplexity"), nothing.alias("limit"))
    loss, limit = classifier.loss(F.col("cost"), F.col("lang")), classifier.limit(F.col("lang"))
    return costs.where("cost.bytes > 0").where(loss <= limit).select(
        "doc_id", "lang", F.exp(loss).alias("perplexity"), F.exp(limit).alias("limit")
    )
