"""Streams over facts split into several files and batches equal the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tagwright.operators import sinks as S
from tagwright.plans import jobs
from tagwright.plans.daily import Run
from tagwright.streaming import streams as ST


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The sf0.01 facts rewritten as six files in hashed order, to arrive in several batches."""
    facts = spark.read.parquet(os.path.join(sf001, "indx_facts.parquet"))
    folder = S.new_folder(spark, "test-landing")
    facts.repartition(6, F.xxhash64(*facts.columns)).write.parquet(folder)
    return folder, facts.schema


def test_stream_metrics_equal_batch(spark, sf001, landing):
    folder, schema = landing
    run = Run.from_folder(spark, sf001)
    root = S.new_folder(spark, "test-stream-metrics")
    raw = ST.fact_stream(spark, folder, schema, files_per_batch=2)
    store = ST.metric_store(spark, f"{root}/out")
    got = ST.stream_fact_metrics(raw, run.resolved("0", "2000"), "2026-12-28", store, f"{root}/cp", run.hint)
    assert rows(got, "entity_id", "name", "value") == rows(jobs.compute_metrics(spark, sf001), "entity_id", "name", "value")
    # A restart finds every file already committed and changes nothing.
    raw2 = ST.fact_stream(spark, folder, schema, files_per_batch=2)
    again = ST.stream_fact_metrics(raw2, run.resolved("0", "2000"), "2026-12-28", store, f"{root}/cp", run.hint)
    assert rows(again, "entity_id", "name", "value") == rows(got, "entity_id", "name", "value")


def test_small_files_update_the_metrics_once(spark, sf001, landing):
    folder, schema = landing
    run, store = Run.from_folder(spark, sf001), ST.metric_store(spark, S.new_folder(spark, "test-small-metrics"))
    ST.stream_fact_metrics(ST.fact_stream(spark, folder, schema), run.resolved("0", "2000"), "2026-12-28", store, f"{store.root}/cp", run.hint)
    assert len(store.log.read()) == 1


def test_stream_dedupe_equals_batch(spark, sf001, landing):
    folder, schema = landing
    root = S.new_folder(spark, "test-stream-dedupe")
    store = ST.FactVersionStore(spark, f"{root}/out")
    got = ST.stream_dedupe_facts(ST.fact_stream(spark, folder, schema, files_per_batch=2), store, f"{root}/cp")
    want = jobs.dedupe_fact_restatements(spark, sf001).select(*ST.DEDUPE_COLUMNS)
    assert rows(got, *ST.DEDUPE_COLUMNS) == rows(want, *ST.DEDUPE_COLUMNS)


def test_many_small_files_arrive_in_one_batch(spark, landing):
    folder, schema = landing
    batches = []
    stream = ST.fact_stream(spark, folder, schema).writeStream.foreachBatch(lambda batch, number: batches.append(number))
    checkpoint = S.new_folder(spark, "test-small-files")
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    assert batches == [0]


def test_small_files_update_the_facts_once(spark, landing):
    folder, schema = landing
    store = ST.FactVersionStore(spark, S.new_folder(spark, "test-small-facts"))
    ST.stream_dedupe_facts(ST.fact_stream(spark, folder, schema), store, f"{store.root}/cp")
    assert len(store.log.read()) == 1


def test_stream_bitmaps_equal_batch(spark, sf001):
    tags = jobs.assign_tags(spark, sf001)
    root = S.new_folder(spark, "test-stream-bits")
    tags.repartition(5, F.xxhash64("entity_id", "tag_name")).write.parquet(f"{root}/landing")
    stream = spark.readStream.schema(tags.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    got = ST.stream_bitmap_updates(stream, "tt_test:", S.BitmapStore(spark, f"{root}/bits"), f"{root}/cp")
    want = S.build_tag_bitmaps(tags, "tt_test:")
    assert rows(got, "key", "word_idx", "word") == rows(want, "key", "word_idx", "word")


def test_stream_tag_counts_equal_batch(spark, sf001, landing):
    folder, schema = landing
    run = Run.from_folder(spark, sf001)
    resolved = run.resolved("0", "2000")
    root = S.new_folder(spark, "test-stream-counts")
    from tagwright.operators import profiles as P

    got = ST.stream_tag_counts(
        ST.fact_stream(spark, folder, schema, files_per_batch=3),
        resolved,
        P.flatten_attributes(run.read, resolved, run.hint, distinct=False),
        run.tag_rules(),
        "2026-12-28",
        ST.TagCountStores(spark, root),
        f"{root}/cp",
        run.hint,
    )
    assert rows(got, "tag_value", "n") == rows(jobs.tag_counts(spark, sf001), "tag_value", "n")
