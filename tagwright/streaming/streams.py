"""Structured Streaming forms of the fact, metric, tag and bitmap jobs.

Facts arrive as files in any order and batches. Running aggregates per (entity,
name) live in Spark's state store. Every micro-batch adds what changed to a store
on the shared folder, keyed so that replaying a batch after a failure writes the
same rows again.
Progress is checkpointed under the shared folder, so a restarted query
resumes without losing or double counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.functions.exprs import value_text
from tagwright.operators import metrics as M
from tagwright.operators import profiles as P
from tagwright.operators import sinks as S
from tagwright.operators import tags as T
from tagwright.operators.reports import FACT_KEY, RAW_FACT_COLUMNS, dedupe_fact_restatements
from tagwright.sources.tables import FACT_MEASURES, scan_facts

METRIC_SCHEMA = "entity_id bigint, name string, value string"
TAG_SCHEMA = "entity_id bigint, tag_name string, tag_value string, status string"
BATCH_BYTES = 4 << 30  # of fact files in a batch
DEDUPE_COLUMNS = ("statt_dt", "gu_indv_id", "prod_grp_id", "statt_indx_id", "data_dt", "day_indx_val")


def metric_store(spark: SparkSession, root: str) -> S.ChangeStore:
    """Where :func:`stream_fact_metrics` keeps the metric set."""
    return S.ChangeStore(spark, root, METRIC_SCHEMA, ["entity_id", "name"])


class FactVersionStore(S.ChangeStore):
    """Where :func:`stream_dedupe_facts` keeps facts: of the versions of a fact the current one counts, not the last to arrive."""

    def __init__(self, spark: SparkSession, root: str):
        schema = ", ".join(f"{c} {'decimal(18,2)' if c in FACT_MEASURES else 'string'}" for c in RAW_FACT_COLUMNS)
        super().__init__(spark, root, schema, FACT_KEY)

    def combine(self, rows: DataFrame) -> DataFrame:
        return dedupe_fact_restatements(rows)


class TagCountStores:
    """What :func:`stream_tag_counts` keeps: the metrics, the tags made from them, and their counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.metrics = metric_store(spark, f"{root}/metrics")
        self.tags = S.ChangeStore(spark, f"{root}/tags", TAG_SCHEMA, ["entity_id", "tag_name"])
        self.counts = S.SnapshotStore(spark, f"{root}/counts", "tag_value string, n bigint")


def fact_stream(
    spark: SparkSession, folder: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    """Raw facts read as a stream of the Parquet files in ``folder``, whatever their names.

    Every batch updates the stored tables, so a batch takes files up to ``BATCH_BYTES`` and
    not a fixed number of them, unless ``files_per_batch`` says so. A backlog of many
    small files is then caught up in few batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(folder)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _upsert_into(store: S.ChangeStore) -> Callable[[DataFrame, int], None]:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch)

    return upsert


def _run_until_caught_up(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def metric_state(raw_stream: DataFrame, resolved: DataFrame, as_of, hint=lambda d: d) -> DataFrame:
    """Streaming per-(entity, name) aggregates of the metric set at ``as_of``.

    Rows outside every window are filtered before the state store, so state
    holds one aggregate per (customer, metric name), whatever arrives.
    """
    as_of = M.as_date(as_of)
    lo, hi = M.scan_window(as_of, as_of)
    facts = scan_facts(M.stat_text_range(raw_stream, lo, hi))
    rules = (
        M.rule_side(resolved)
        .where(F.col("mode").isin(*M.EMITTING_MODES))
        .withColumn("name", M.metric_name(F.col("dim_id"), F.col("metric_id"), F.col("measure"), F.col("mode")))
        .withColumn("n_days", M.lookback_days(F.col("mode")))
    )
    ruled = M.select_measure(facts.join(hint(rules), ["dim_id", "metric_id"])).where(
        (F.col("stat_date") > F.date_sub(F.lit(as_of), F.col("n_days"))) & (F.col("stat_date") <= F.lit(as_of))
    )
    agg = ruled.groupBy("entity_id", "name", "mode").agg(
        F.max(F.struct("data_date", "v")).alias("latest"), F.sum("v").alias("total")
    )
    value = F.when(F.col("mode") == M.CURRENT_MODE, F.col("latest.v")).otherwise(F.col("total"))
    return agg.select("entity_id", "name", value_text(value).alias("value"))


def stream_fact_metrics(
    raw_stream: DataFrame, resolved: DataFrame, as_of, store: S.ChangeStore, checkpoint: str, hint=lambda d: d
) -> DataFrame:
    """Keep the metric set at ``as_of`` current as facts stream in; returns the stored set."""
    _run_until_caught_up(
        metric_state(raw_stream, resolved, as_of, hint), checkpoint, _upsert_into(store)
    )
    return store.read()


def stream_dedupe_facts(raw_stream: DataFrame, store: FactVersionStore, checkpoint: str) -> DataFrame:
    """Keep the current version of each fact key as rows and restatements arrive.

    Each batch adds its own best version of every key it holds, and the store
    picks the best of all batches when it is read. Nothing about earlier facts has to
    be remembered between batches, however late a restatement comes.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        store.upsert(dedupe_fact_restatements(batch))

    _run_until_caught_up(raw_stream, checkpoint, add)
    return store.read().select(*DEDUPE_COLUMNS)


def stream_tag_counts(
    raw_stream: DataFrame,
    resolved: DataFrame,
    attrs: DataFrame,
    tag_rules: T.TagRules,
    as_of,
    stores: TagCountStores,
    checkpoint: str,
    hint=lambda d: d,
) -> DataFrame:
    """Keep per-value tag counts current as facts stream in.

    Starts from the tags that profile attributes alone give. Each batch
    upserts the changed metrics, re-merges and re-tags only the customers
    they touch and upserts those customers' tags (metrics only ever come or
    change, so no tag disappears); the counts are then taken
    from the committed tag table, so a batch replayed after a failure between
    two commits still leaves counts that match the tags.
    """
    metrics_store, tags_store, counts_store = stores.metrics, stores.tags, stores.counts
    attrs = attrs.select("entity_id", "name", "value", "priority")
    empty_metrics = raw_stream.sparkSession.createDataFrame([], METRIC_SCHEMA)

    def tags_for(metrics: DataFrame, attr_rows: DataFrame) -> DataFrame:
        merged = P.merge_metrics(
            metrics.withColumn("run_segment", F.lit("")).withColumn("as_of", F.lit(M.as_date(as_of))),
            attr_rows.withColumn("run_segment", F.lit("")),
            [M.as_date(as_of)],
        ).drop("run_segment", "as_of")
        return T.assign_tags(T.tag_candidates(merged, tag_rules, hint), keys=("entity_id",))

    if tags_store.is_empty():
        initial = tags_store.upsert(tags_for(empty_metrics, attrs))
        counts_store.commit(initial.groupBy("tag_value").agg(F.count(F.lit(1)).alias("n")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = batch.select("entity_id").distinct()
        metrics = metrics_store.upsert(batch).join(touched, "entity_id", "left_semi")
        written = tags_store.upsert(tags_for(metrics, attrs.join(touched, "entity_id", "left_semi")))
        counts_store.commit(written.groupBy("tag_value").agg(F.count(F.lit(1)).alias("n")))
        batch.unpersist()

    _run_until_caught_up(metric_state(raw_stream, resolved, as_of, hint), checkpoint, handle)
    return counts_store.read()


def stream_bitmap_updates(tag_stream: DataFrame, prefix: str, store: S.BitmapStore, checkpoint: str) -> DataFrame:
    """Set tag bitmap bits as tag rows stream in: each batch's words are or-ed in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.set_bits(S.build_tag_bitmaps(batch, prefix))

    query = (
        tag_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read()

