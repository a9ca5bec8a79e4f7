"""Whole jobs: multi-date and multi-segment runs equal runs applied in turn."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import fact, facts_df, rows, rule, rule_tables
from tagwright.operators import profiles as P
from tagwright.operators import sinks as S
from tagwright.operators.audiences import audience_sizes
from tagwright.plans import daily as D
from tagwright.plans import jobs

CELL = ("row_key", "family", "qualifier", "value")
BITS = ("key", "word_idx", "word")


def test_backfill_equals_daily_runs_in_order(spark, sf001):
    run = D.Run.from_folder(spark, sf001)
    one = D.Stores.fresh(spark, "test-backfill")
    D.backfill_work_dates(run, "2026-12-26", "2026-12-28", "0", "2000", one)
    steps = D.Stores.fresh(spark, "test-daily")
    for day in ("2026-12-26", "2026-12-27", "2026-12-28"):
        D.refresh_segment_profiles(run, day, "0", "2000", steps)
    assert rows(one.all_cells(), *CELL) == rows(steps.all_cells(), *CELL)
    assert rows(one.bitmaps.read(), *BITS) == rows(steps.bitmaps.read(), *BITS)


def test_all_segments_equals_segments_in_turn(spark, sf001):
    run = D.Run.from_folder(spark, sf001)
    together = D.Stores.fresh(spark, "test-all")
    tag_cells = D.refresh_all_segments(run, "2026-12-28", "0", ["1100", "2000", "3110"], together)
    apart = D.Stores.fresh(spark, "test-apart")
    for seg in ("1100", "2000", "3110"):
        D.refresh_segment_profiles(run, "2026-12-28", "0", seg, apart)
    assert rows(tag_cells, *CELL) == rows(apart.tag_cells.read(), *CELL)
    assert rows(together.metric_cells.read(), *CELL) == rows(apart.metric_cells.read(), *CELL)
    assert rows(together.bitmaps.read(), *BITS) == rows(apart.bitmaps.read(), *BITS)


def test_refresh_writes_what_it_returns(spark, sf001):
    run = D.Run.from_folder(spark, sf001)
    stores = D.Stores.fresh(spark, "test-refresh")
    result = D.refresh_segment_profiles(run, "2026-12-28", "0", "2000", stores)
    assert rows(stores.tag_cells.read(), *CELL) == rows(S.to_cells(result.tags, "tag_name", "tag_value"), *CELL)
    assert rows(S.bitmap_members(stores.bitmaps.read()), "key", "entity_id") == sorted(
        set(rows(result.tags.select(F.concat(F.lit("tt_test:"), "tag_value").alias("k"), "entity_id"), "k", "entity_id"))
    )
    dry = D.refresh_segment_profiles(run, "2026-12-28", "0", "2000", None, dry_run=True)
    assert rows(dry.tags, "entity_id", "tag_name", "tag_value") == rows(result.tags, "entity_id", "tag_name", "tag_value")


def test_rerun_after_partial_write_is_a_clean_run(spark, sf001):
    run = D.Run.from_folder(spark, sf001)
    clean = D.Stores.fresh(spark, "test-clean")
    D.refresh_segment_profiles(run, "2026-12-21", "0", "2000", clean)
    D.refresh_segment_profiles(run, "2026-12-28", "0", "2000", clean)
    broken = D.Stores.fresh(spark, "test-broken")
    D.refresh_segment_profiles(run, "2026-12-21", "0", "2000", broken)
    partial = D.refresh_segment_profiles(run, "2026-12-28", "0", "2000", None, dry_run=True)
    broken.tag_cells.upsert(S.to_cells(partial.tags, "tag_name", "tag_value").where(F.col("row_key") < "00000000200"))
    D.rerun_work_date(run, "2026-12-28", "0", "2000", broken)
    assert rows(broken.all_cells(), *CELL) == rows(clean.all_cells(), *CELL)
    assert rows(broken.bitmaps.read(), *BITS) == rows(clean.bitmaps.read(), *BITS)


def test_incremental_trailing_sums_equal_batch(spark, sf001):
    assert rows(jobs.incremental_trailing_sums(spark, sf001), "entity_id", "name", "value") == rows(
        jobs.metric_trailing_sum(spark, sf001), "entity_id", "name", "value"
    )


def test_daily_trailing_sums_equal_single_dates(spark, sf001):
    multi = jobs.daily_trailing_sums(spark, sf001, first="2026-12-20", last="2026-12-28")
    for day in ("2026-12-20", "2026-12-28"):
        one = jobs.metric_trailing_sum(spark, sf001, as_of=day)
        got = multi.where(F.col("as_of") == F.lit(day).cast("date"))
        assert rows(got, "entity_id", "name", "value") == rows(one, "entity_id", "name", "value")


def test_refresh_publishes_tag_counts(spark, sf001):
    run = D.Run.from_folder(spark, sf001)
    stores = D.Stores.fresh(spark, "test-counts")
    result = D.refresh_segment_profiles(run, "2026-12-28", "0", "2000", stores)
    assert rows(stores.tag_counts.read(), "tag_value", "n") == rows(jobs.tag_counts(spark, sf001), "tag_value", "n")
    assert rows(result.counts, "tag_value", "n") == rows(stores.tag_counts.read(), "tag_value", "n")


def test_segments_refreshed_at_once_leave_the_index_of_a_refresh_in_turn(spark, sf001):
    run, segments = D.Run.from_folder(spark, sf001), ["1100", "2000", "3110"]
    turn, once = D.Stores.fresh(spark, "test-turn"), D.Stores.fresh(spark, "test-once")
    D.refresh_all_segments(run, "2026-12-28", "0", segments, turn)
    index = D.refresh_segments_concurrently(run, "2026-12-28", "0", segments, once)
    assert rows(index, *BITS) == rows(turn.bitmaps.read(), *BITS)
    for a, b in ((once.metric_cells, turn.metric_cells), (once.tag_cells, turn.tag_cells)):
        assert rows(a.read(), *CELL[:3]) == rows(b.read(), *CELL[:3])
    assert rows(once.tag_counts.read(), "run_segment", "tag_value", "n") == rows(turn.tag_counts.read(), "run_segment", "tag_value", "n")


def test_published_days_equal_refreshes_in_turn_and_exports_hold_every_cell(spark, sf001):
    run, segments, days = D.Run.from_folder(spark, sf001), ["1100", "2000"], ("2026-12-27", "2026-12-28")
    published, turn = D.Stores.fresh(spark, "test-published"), D.Stores.fresh(spark, "test-turn")
    exports = S.ExportFolder(S.new_folder(spark, "test-exports"))
    counts = D.publish_daily_runs(run, *days, "0", segments, published, exports)
    for day in days:
        D.refresh_all_segments(run, day, "0", segments, turn)
    assert rows(published.all_cells(), *CELL) == rows(turn.all_cells(), *CELL)
    assert rows(published.bitmaps.read(), *BITS) == rows(turn.bitmaps.read(), *BITS)
    # The external store holds one value for each cell, the latest, and the last date's index.
    assert rows(exports.bitmaps(spark), *BITS) == rows(turn.bitmaps.read(), *BITS)
    for name, store in ("metric_cells", turn.metric_cells), ("tag_cells", turn.tag_cells):
        columns = "row_key", "qualifier", "value"
        assert rows(exports.cells(spark, name), *columns) == rows(store.read(), *columns)
    trend = jobs.tag_count_trend(spark, sf001, *days)
    assert rows(counts.where("segment = '2000'"), "as_of", "tag_value", "n") == rows(trend, "as_of", "tag_value", "n")


def test_a_repaired_index_matches_the_tag_cells(spark, sf001):
    run, stores = D.Run.from_folder(spark, sf001), D.Stores.fresh(spark, "test-repair")
    for day in ("2026-12-01", "2026-12-28"):
        D.refresh_segment_profiles(run, day, "0", "2000", stores)
    report = rows(D.repair_tag_index(stores), "tag_value", "members", "stale", "missing")
    assert sum(stale for _, _, stale, _ in report) > 0
    sizes = {k.removeprefix("tt_test:"): n for k, n in rows(S.bitmap_cardinality(stores.bitmaps.read()), "key", "members")}
    assert {v: members - stale + missing for v, members, stale, missing in report if members - stale + missing} == sizes
    assert {r[2:] for r in rows(D.repair_tag_index(stores), "tag_value", "members", "stale", "missing")} == {(0, 0)}


def test_expiry_leaves_the_cells_of_a_single_run(spark, sf001):
    run, days = D.Run.from_folder(spark, sf001), ("2026-12-01", "2026-12-20", "2026-12-28")
    stores, backfilled, clean = (D.Stores.fresh(spark, f"test-{name}") for name in ("expiry", "backfilled", "clean"))
    written = {}
    for day in days:
        result = D.refresh_segment_profiles(run, day, "0", "2000", stores)
        for cells in (S.to_cells(result.merged, "name", "value"), S.to_cells(result.tags, "tag_name", "tag_value")):
            written |= {(r["row_key"], r["qualifier"]): (r["value"], day) for r in cells.collect()}
    D.refresh_segment_profiles(run, days[-1], "0", "2000", clean)
    columns = "row_key", "qualifier", "value"
    stale = D.expire_stale_cells(stores, days[-1])
    want = sorted((*key, value, day) for key, (value, day) in written.items() if day != days[-1])
    assert want and rows(stale.withColumn("last_written", F.col("last_written").cast("string")), *columns, "last_written") == want
    assert rows(stores.all_cells(), *CELL) == rows(clean.all_cells(), *CELL)
    assert D.expire_stale_cells(stores, days[-1]).count() == 0
    # A cell that is written again comes back; a month done in one pass knows the dates too.
    stores.tag_cells.upsert(clean.tag_cells.read().limit(1).withColumn("qualifier", F.lit("again")))
    assert stores.tag_cells.read().where("qualifier = 'again'").count() == 1
    D.backfill_work_dates(run, "2026-12-20", "2026-12-28", "0", "2000", backfilled)
    assert D.expire_stale_cells(backfilled, "2026-12-28").count() > 0
    assert rows(backfilled.all_cells(), *CELL) == rows(clean.all_cells(), *CELL)


def test_audience_changes_lead_from_one_delivery_to_the_next(spark, sf001):
    """Sizes on both dates differ by those who joined and those who left."""
    terms, sizes = spark.read.parquet(f"{sf001}/audience_terms.parquet"), []
    for day in ("2026-12-21", "2026-12-28"):
        stores = D.Stores.fresh(spark, "test-audiences")
        D.refresh_all_segments(D.Run.from_folder(spark, sf001), day, "0", ["1100", "2000", "3110"], stores)
        sizes.append(dict(rows(audience_sizes(stores.bitmaps.read(), terms, "tt_test:"), "audience_id", "customers")))
    balance = dict.fromkeys(sizes[0], 0)
    for audience, change, n in rows(jobs.deliver_audience_changes(spark, sf001).groupBy("audience_id", "change").count(), "audience_id", "change", "count"):
        balance[audience] += n if change == "joined" else -n
    assert any(balance.values())
    assert {a: sizes[0][a] + n for a, n in balance.items()} == sizes[1]
    profile = jobs.audience_profile(spark, sf001).collect()
    assert {r["audience_id"] for r in profile} <= {a for a, n in sizes[1].items() if n}
    assert all(abs(r["share"] - r["customers"] / sizes[1][r["audience_id"]]) < 1e-12 for r in profile)


@pytest.mark.parametrize("table, column", [("profile", "town"), ("metric", "g.k.day_indx_val.current")])
def test_merged_values_equal_a_merge_of_all_rows(spark, table, column):
    """Customers have repeated and partly empty profile rows; in the second case a column is named like a metric."""
    registry = [("0", "facts", "", s, "20", "prod_grp_id") for s in ("1100", "2000")]
    registry += [("0", table, "", "1100", "10", None), ("0", "common", "", "", "10", None)]
    rules = [rule("day_indx_val", "k", "g", "10", segment=s) for s in ("1100", "2000")]
    rules += [rule(column, "", "", "10", table), rule("n", "", "", "10", "common", ""), rule("absent", "", "", "10", "common", "")]
    tables = {
        "facts": facts_df(spark, [fact("2026-12-28", "1", "g", "k", "5"), fact("2026-12-28", "4", "g", "k", "6")]),
        table: spark.createDataFrame([("1", "b"), ("1", "a"), ("2", ""), ("2", None), (None, "c")], f"gu_indv_id string, `{column}` string"),
        "common": spark.createDataFrame([("1", 9), ("1", 10), ("3", None)], "gu_indv_id string, n int"),
    }
    run = D.Run(spark, tables.__getitem__, rule_tables(spark, rules, registry), facts_table="facts")
    segments, day = ["1100", "2000"], dt.date(2026, 12, 28)
    columns = ("run_segment", "as_of", "entity_id", "name", "value")
    expected = P.merge_metrics(D.metric_set(run, "0", segments, day), D.attribute_set(run, "0", segments), [day])
    found = rows(D.merged_set(run, "0", segments, day), *columns)
    assert found == rows(expected, *columns)
    assert ("1100", day, 1, f"{table}.{column}", "b") in found and ("2000", day, 1, "common.n", "9") in found
    rivals = P.names_collide(P.attribute_routes(run.resolved("0", segments)))
    greatest = D.attribute_set(run, "0", segments, greatest=True)
    assert rows(P.merge_metrics(D.metric_set(run, "0", segments, day), greatest, [day], rivals), *columns) == found


@pytest.fixture
def counted_run(spark):
    """A run over small tables of two segments, and the number of rows read of each table so far."""
    registry = [("0", "facts", "", s, "20", "prod_grp_id") for s in ("1100", "2000")]
    registry += [("0", "profile", "", "1100", "10", None), ("0", "common", "", "", "10", None)]
    rules = [rule("day_indx_val", "k", "g", "10", segment=s) for s in ("1100", "2000")]
    rules += [rule("town", "", "", "10", "profile"), rule("n", "", "", "10", "common", "")]
    mapping = [("t", "profile.town", 1, "R"), ("t", "common.n", 1, "R"), ("t", "common.n", 2, "R")]
    tables = {
        "facts": facts_df(spark, [fact("2026-12-28", "1", "g", "k", "5"), fact("2026-12-28", "4", "g", "k", "6")]),
        "profile": spark.createDataFrame([("1", "b"), ("1", "a"), ("2", ""), ("2", None), (None, "c")], "gu_indv_id string, town string"),
        "common": spark.createDataFrame([("1", 9), ("1", 10), ("3", None)], "gu_indv_id string, n int"),
    }
    read = {name: spark.sparkContext.accumulator(0) for name in tables}

    def source(name):
        def count(batches):
            for batch in batches:
                read[name].add(batch.num_rows)
                yield batch

        return tables[name].mapInArrow(count, tables[name].schema)

    rule_side = rule_tables(spark, rules, registry, mapping, [("R", "", "10")], [("R", 1, "0"), ("R", 2, "9")])
    return D.Run(spark, source, rule_side, facts_table="facts"), read


READ_ONCE = {"facts": 2, "profile": 5, "common": 3}


def test_a_refresh_reads_each_table_once(spark, counted_run):
    run, read = counted_run
    stores = D.Stores.fresh(spark, "test-read-once")
    D.refresh_segment_profiles(run, "2026-12-28", "0", "1100", stores).release()
    assert {name: n.value for name, n in read.items()} == READ_ONCE
    assert rows(S.cells_to_long(stores.all_cells()), "entity_id", "name", "value") == [
        (1, "common.n", "9"), (1, "ctgy_1", "Not numeric -> b"), (1, "ctgy_2", "201"),
        (1, "metric.g.k.day_indx_val.current", "5.00"), (1, "profile.town", "b"),
        (3, "common.n", "0"), (3, "ctgy_1", "102"), (3, "ctgy_2", "202"), (4, "metric.g.k.day_indx_val.current", "6.00"),
    ]


def test_segments_refreshed_at_once_read_each_table_once(spark, counted_run):
    run, read = counted_run
    once, turn = D.Stores.fresh(spark, "test-shared"), D.Stores.fresh(spark, "test-turn")
    D.refresh_segments_concurrently(run, "2026-12-28", "0", ["1100", "2000"], once)
    assert {name: n.value for name, n in read.items()} == READ_ONCE
    for segment in "1100", "2000":
        D.refresh_segment_profiles(run, "2026-12-28", "0", segment, turn).release()
    assert rows(once.metric_cells.read(), *CELL) == rows(turn.metric_cells.read(), *CELL)
    assert rows(once.bitmaps.read(), *BITS) == rows(turn.bitmaps.read(), *BITS)
