"""Cells, bitmaps, stores and batched export."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tagwright.operators import profiles as P
from tagwright.operators import sinks as S
from tagwright.operators import tags as T
from tagwright.plans import daily as D


def test_row_key_is_big_endian_hex(spark):
    df = spark.createDataFrame([(258, "n", "v"), (0, "n", "v")], "entity_id bigint, name string, value string")
    cells = S.to_cells(df, "name", "value")
    assert rows(cells, "row_key") == [("0000000000000000",), ("0000000000000102",)]
    assert rows(S.cells_to_long(cells), "entity_id") == [(0,), (258,)]


def test_upsert_replaces_and_keeps(spark):
    old = S.to_cells(spark.createDataFrame([(1, "a", "1"), (1, "b", "2")], "entity_id bigint, name string, value string"), "name", "value")
    new = S.to_cells(spark.createDataFrame([(1, "b", "3")], "entity_id bigint, name string, value string"), "name", "value")
    once = S.upsert_cells(old, new)
    assert rows(once, "qualifier", "value") == [("a", "1"), ("b", "3")]
    assert rows(S.upsert_cells(once, new), "qualifier", "value") == [("a", "1"), ("b", "3")]


def test_bitmap_words_and_round_trip(spark):
    tags = spark.createDataFrame([(0, "v"), (1, "v"), (9, "v"), (33, "w")], "entity_id bigint, tag_value string")
    bm = S.build_tag_bitmaps(tags, "p:")
    assert rows(bm, "key", "word_idx", "word") == [("p:v", 0, 3225419776), ("p:w", 1, 1073741824)]
    assert rows(S.bitmap_members(bm), "key", "entity_id") == [("p:v", 0), ("p:v", 1), ("p:v", 9), ("p:w", 33)]
    assert rows(S.bitmap_cardinality(bm), "key", "members") == [("p:v", 3), ("p:w", 1)]


def test_negative_id_fails(spark):
    tags = spark.createDataFrame([(-1, "v")], "entity_id bigint, tag_value string")
    with pytest.raises(Exception):
        S.build_tag_bitmaps(tags, "p:").collect()


def test_bitmap_store_accumulates_and_clears(spark):
    store = S.BitmapStore(spark, S.new_folder(spark, "test-bitmaps"))
    a = S.build_tag_bitmaps(spark.createDataFrame([(0, "v")], "entity_id bigint, tag_value string"), "p:")
    b = S.build_tag_bitmaps(spark.createDataFrame([(1, "v")], "entity_id bigint, tag_value string"), "p:")
    keep = S.build_tag_bitmaps(spark.createDataFrame([(5, "v")], "entity_id bigint, tag_value string"), "keep:")
    store.set_bits(a.unionByName(keep))
    store.set_bits(b)
    assert rows(store.read(), "key", "word") == [("keep:v", 1 << 26), ("p:v", 3 << 30)]
    assert rows(store.clear("p:"), "key", "word") == [("keep:v", 1 << 26)]


def test_cell_store_upsert_is_idempotent(spark):
    store = S.CellStore(spark, S.new_folder(spark, "test-cells"))
    df = spark.createDataFrame([(1, "a", "1"), (2, "b", "2")], "entity_id bigint, name string, value string")
    store.upsert(S.to_cells(df, "name", "value"))
    first = rows(store.read(), "row_key", "qualifier", "value")
    store.upsert(S.to_cells(df, "name", "value"))
    assert rows(store.read(), "row_key", "qualifier", "value") == first


def test_export_writes_every_cell_once(spark):
    df = spark.range(0, 2000).select(
        F.col("id").alias("entity_id"), F.concat(F.lit("n"), (F.col("id") % 3).cast("string")).alias("name"),
        F.lit("x").alias("value"),
    )
    cells = S.to_cells(df, "name", "value")
    target = S.new_folder(spark, "test-export")
    stats = S.export_batched(cells, S.parquet_writer_factory(target), batch_size=97, max_writers=3)
    assert rows(stats, "n_entities", "n_entries") == [(2000, 2000)]
    stats.collect()  # a second evaluation rewrites the same files
    written = spark.read.parquet(target.replace("file:", ""))
    assert written.count() == 2000
    assert written.select("row_key", "qualifier").distinct().count() == 2000
    assert len([f for f in os.listdir(target.replace("file:", "")) if f.endswith(".parquet")]) >= 3


def test_rows_are_sorted_by_what_tells_customers_apart(spark, tmp_path):
    long = "run_segment string, as_of date, entity_id bigint, name string, value string"
    day = dt.date(2026, 12, 28)
    metrics = spark.createDataFrame([("2000", day, 1, "n", "v")], long)
    merged = P.merge_metrics(metrics, metrics.drop("as_of").withColumn("priority", F.lit(2)), [day])
    tags = T.assign_tags(merged.selectExpr("*", "name as tag_name", "value as tag_value", "'ok' as status"))
    cells = D.cells_later_wins(merged, "name", "value", "run_segment")
    store = S.CellStore(spark, f"{tmp_path}/cells")
    cell = spark.createDataFrame([("000000000000000A", "cf", "q", "v")], S.CELL_SCHEMA)
    store.upsert(cell)
    for df, first in (merged, "entity_id"), (tags, "entity_id"), (cells, "entity_id"), (store.upsert(cell), "substring"):
        orders = re.findall(r"Sort \[(\w+)", df._jdf.queryExecution().executedPlan().toString())
        assert orders and all(order in (first, "_groupingexpression") for order in orders)


def test_cells_of_several_writes_are_sorted_once(spark, tmp_path):
    store = S.CellStore(spark, f"{tmp_path}/cells")
    for value in "old", "new":
        cells = store.upsert(spark.createDataFrame([("000000000000000A", "cf", "q", value)], S.CELL_SCHEMA))
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert rows(cells, "row_key", "qualifier", "value") == [("000000000000000A", "q", "new")]
