"""The training-text pipeline: from raw documents to token ids in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. All but the last return documents with their columns
unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagwright.llm import byte_bpe, decontamination, language_id, quality, simhash
from tagwright.llm.common import read_table
from tagwright.operators.sinks import new_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the corpus declares, or have no words at all."""
    unseen = language_id.held_out(docs["doc_id"])
    limits = language_id.length_limits(docs.where(unseen), language_id.learn_languages(docs.where(~unseen)))
    return language_id.keep_known_languages(docs, language_id.learn_languages(docs), limits)


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't read like the text labelled as good."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item, edited ones included."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of every text, for training."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, byte_bpe.ByteBpe(spark, ranks))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_languages),
    ("quality", good_text),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the documents table through all stages; each result is written to the shared folder before the next begins."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
