"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tagwright.operators.sinks import shared_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and go on from there.

    Used where a result is read more than once or a loop would grow the plan.
    The files survive lost executors; Spark's cleaner may remove them when the
    returned DataFrame is no longer in use.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_alone(df: DataFrame) -> DataFrame:
    """As :func:`materialize`, and the shuffle files behind ``df`` are deleted as soon as it is written.

    For steps whose shuffles are much larger than their result. ``df`` itself should not be used again.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df.select("*"))  # the setting holds for what is planned from here on
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column back to back, and where each row begins (one entry more than rows).

    A null counts as an empty text. Nothing is copied but the offsets.
    """
    large = pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()
    texts = pc.fill_null(texts, pa.scalar("", texts.type)).cast(large)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def in_slices(batches: Iterator[pa.Array], rows: int = 512) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that a column function holds few results at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
