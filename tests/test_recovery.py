"""Stores, streams and jobs keep their data when inputs change form, reads fail or rules change."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from helpers import rows
from tagwright import cli
from tagwright.operators import sinks as S
from tagwright.plans import daily as D
from tagwright.plans import jobs


@pytest.fixture(scope="module")
def folder_tables(spark, sf001):
    """The input tables with the facts as a folder of several files."""
    target = S.new_folder(spark, "test-tables").removeprefix("file:")
    os.makedirs(target)
    for name in os.listdir(sf001):
        if name != "indx_facts.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(target, name))
    spark.read.parquet(f"{sf001}/indx_facts.parquet").repartition(3).write.parquet(f"{target}/indx_facts.parquet")
    return target


def test_streams_read_a_file_or_a_folder(spark, sf001, folder_tables):
    want = rows(jobs.compute_metrics(spark, sf001), "entity_id", "name", "value")
    assert want
    for source in (sf001, folder_tables):
        assert rows(jobs.stream_fact_metrics(spark, source), "entity_id", "name", "value") == want


def test_streams_read_files_of_any_name(spark, sf001, tmp_path):
    """Facts in files named as Hive names them, without an ending."""
    for name in os.listdir(sf001):
        if name != "indx_facts.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    os.makedirs(tmp_path / "indx_facts.parquet")
    os.symlink(os.path.join(sf001, "indx_facts.parquet"), tmp_path / "indx_facts.parquet" / "000000_0")
    want = rows(jobs.compute_metrics(spark, sf001), "entity_id", "name", "value")
    assert rows(jobs.stream_fact_metrics(spark, str(tmp_path)), "entity_id", "name", "value") == want


def test_streams_fail_without_facts(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_dedupe_facts(spark, S.new_folder(spark, "test-nothing"))


def _cells(spark, *keys):
    return spark.createDataFrame([(k, "cf", "q", "v") for k in keys], S.CELL_SCHEMA)


def test_unreadable_manifest_is_an_error_and_a_missing_one_an_empty_store(spark):
    root = S.new_folder(spark, "test-store")
    store = S.CellStore(spark, root)
    assert store.read().count() == 0
    store.upsert(_cells(spark, "a", "b", "c"))
    manifest = f"{root}/_manifest".removeprefix("file:")
    with open(os.path.join(manifest, "part-damaged.json"), "w") as file:
        file.write("{damaged for this test")
    with pytest.raises(Exception):
        S.CellStore(spark, root).upsert(_cells(spark, "d"))


def test_a_second_writer_of_whole_snapshots_is_refused(spark):
    root = S.new_folder(spark, "test-writers")
    first, second = (S.SnapshotStore(spark, root, S.CELL_SCHEMA) for _ in range(2))
    assert first.read().count() == second.read().count() == 0
    first.commit(_cells(spark, "a"))
    with pytest.raises(RuntimeError, match="another writer"):
        second.commit(_cells(spark, "b"))
    second.commit(_cells(spark, "b"))
    assert rows(S.SnapshotStore(spark, root, S.CELL_SCHEMA).read(), "row_key") == [("b",)]


def test_writers_at_the_same_time_keep_each_others_cells(spark):
    root = S.new_folder(spark, "test-writers")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda key: S.CellStore(spark, root).upsert(_cells(spark, key, "shared")), "abcd"))
    assert rows(S.CellStore(spark, root).read(), "row_key") == [("a",), ("b",), ("c",), ("d",), ("shared",)]


def test_a_write_stores_only_its_own_rows_and_many_are_combined(spark):
    store = S.CellStore(spark, S.new_folder(spark, "test-changes"))
    store.max_changes = 3
    for n in range(3):
        store.upsert(spark.createDataFrame([("k", "cf", "q", str(n)), (f"k{n}", "cf", "q", "v")], S.CELL_SCHEMA))
    assert store.replaced_folders() == []
    parts = f"{store.root}/changes".removeprefix("file:")
    assert [spark.read.parquet(f"{parts}/{name}").count() for name in sorted(os.listdir(parts))] == [2, 2, 2]
    store.upsert(_cells(spark, "k3"))
    want = [("k", "2"), ("k0", "v"), ("k1", "v"), ("k2", "v"), ("k3", "v")]
    assert rows(store.read(), "row_key", "value") == want
    assert len(store.replaced_folders()) == 4
    store.upsert(spark.createDataFrame([("k", "cf", "q", "new")], S.CELL_SCHEMA))
    assert rows(store.read(), "row_key", "value") == [("k", "new"), *want[1:]]


def test_changed_rules_count_from_the_next_job(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name != "flat_rules.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    rules = spark.read.parquet(f"{sf001}/flat_rules.parquet")
    rules.write.parquet(f"{tmp_path}/flat_rules.parquet")
    assert jobs.resolve_metric_rules(spark, str(tmp_path)).count() > 0
    rules.selectExpr(*[c if c != "active_ind" else "'0' as active_ind" for c in rules.columns]).write.mode("overwrite").parquet(
        f"{tmp_path}/flat_rules.parquet"
    )
    assert jobs.resolve_metric_rules(spark, str(tmp_path)).count() == 0


def test_bad_facts_are_set_apart_and_good_ones_passed_on(spark, sf001, tmp_path):
    facts = spark.read.parquet(f"{sf001}/indx_facts.parquet").limit(1).where("gu_indv_id is not null")
    ids = {"7": None, None: "null_id", "12\n": "bad_id", "": "bad_id", "x": "bad_id", "9" * 19: "bad_id"}
    dates = {("2026-12-01", "2026-12-01\n"): "bad_date", ("2026-02-30", "2026-12-01"): "bad_date", ("2026-12-02", "2026-12-01"): "load_before_stat"}
    base = dict(facts.first().asDict(), statt_dt="2026-12-01", data_dt="2026-12-02", gu_indv_id="7")
    made = [base | {"gu_indv_id": i} for i in ids] + [base | {"statt_dt": a, "data_dt": b} for a, b in dates]
    spark.createDataFrame(made, facts.schema).write.parquet(f"{tmp_path}/in/indx_facts.parquet")
    bad = jobs.quarantine_bad_facts(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(r["reason"] for r in bad.collect()) == sorted([r for r in ids.values() if r] + [*dates.values()])
    assert [r.asDict() for r in spark.read.parquet(f"{tmp_path}/out/usable").collect()] == [base]


def test_every_run_publishes_its_tag_counts(spark, sf001):
    run, days = D.Run.from_folder(spark, sf001), ("2026-12-27", "2026-12-28")
    columns = ("run_segment", "as_of", "tag_value", "n")
    stores = D.Stores.fresh(spark, "test-counts")
    want = []
    for day in days:
        D.refresh_segment_profiles(run, day, "0", "2000", stores)
        want += [r for r in rows(stores.tag_counts.read(), *columns) if str(r[1]) == day]
    D.backfill_work_dates(run, *days, "0", "2000", stores)
    assert rows(stores.tag_counts.read(), *columns) == sorted(want)
    D.refresh_all_segments(run, days[1], "0", ["1100", "2000"], stores)
    both = rows(stores.tag_counts.read(), *columns)
    assert {r[0] for r in both} == {"1100", "2000"}
    assert [r for r in both if r[0] == "2000"] == sorted(want)


def test_command_line_prints_the_counts_of_the_run(spark, sf001, capsys, monkeypatch):
    monkeypatch.setattr(cli, "builder", lambda name: SparkSession.builder)  # the test session keeps its own settings
    root = S.new_folder(spark, "test-cli")
    common = ["--source", sf001, "--stores", root]
    assert cli.main(["refresh", *common, "--as-of", "2026-12-28", "--segment", "2000"]) == 0
    printed = [tuple(line.split("\t")) for line in capsys.readouterr().out.splitlines() if line.startswith("2000\t")]
    want = rows(jobs.tag_counts(spark, sf001), "tag_value", "n")
    assert sorted((v, int(n)) for _, _, v, n in printed) == want
    assert cli.main(["refresh", *common, "--as-of", "2026-12-27", "--segment", "2000", "--exports", f"{root}/exports"]) == 0
    assert {line.split("\t")[1] for line in capsys.readouterr().out.splitlines() if line.startswith("2000\t")} == {"2026-12-27"}
    stores, exports = D.Stores.at(spark, root), S.ExportFolder(f"{root}/exports")
    exported = S.bitmap_cardinality(exports.bitmaps(spark))
    assert rows(exported, "key") and {k for k, in rows(exported, "key")} <= {k for k, in rows(stores.bitmaps.read(), "key")}
    assert cli.main(["clear", "--stores", root]) == 0
    assert stores.bitmaps.read().isEmpty() and not stores.metric_cells.read().isEmpty()


def test_command_line_reads_catalog_tables(spark, sf001, capsys, monkeypatch):
    monkeypatch.setattr(cli, "builder", lambda name: SparkSession.builder)  # the test session keeps its own settings
    for file in os.listdir(sf001):
        if file.endswith(".parquet"):
            spark.read.parquet(os.path.join(sf001, file)).createOrReplaceGlobalTempView(file.removesuffix(".parquet"))
    arguments = ["--database", "global_temp", "--as-of", "2026-12-28", "--segment", "2000", "--dry-run"]
    assert cli.main(["refresh", *arguments]) == 0
    printed = [tuple(line.split("\t")) for line in capsys.readouterr().out.splitlines() if "\t" in line]
    assert sorted((v, int(n)) for v, n in printed) == rows(jobs.tag_counts(spark, sf001), "tag_value", "n")


def fail(*_):
    raise OSError("no space left, says this test")


@pytest.mark.parametrize("table", ["metric_cells", "tag_cells", "bitmaps", "tag_counts", None])
def test_a_run_stopped_at_any_write_changes_nothing(spark, table):
    def publish(stores, value):
        cells = spark.createDataFrame([("k", "cf", "q", value), (value, "cf", "q", "v")], S.CELL_SCHEMA)
        bits = spark.createDataFrame([(f"p:{value}", 0, 1)], S.BITMAP_SCHEMA)
        counts = [("2000", None, value, 1), ("2000", None, None, 0)]
        stores.publish(cells, cells, bits, spark.createDataFrame(counts, S.RUN_COUNT_SCHEMA), clear="p:")

    def found(stores):
        now = stores.read()
        tables = (now.metric_cells, "value"), (now.tag_cells, "value"), (now.bitmaps, "key"), (now.tag_counts, "tag_value")
        return [rows(df, column) for df, column in tables]

    before = [[("old",), ("v",)], [("old",), ("v",)], [("p:old",)], [("old",)]]
    after = [[("new",), ("v",), ("v",)], [("new",), ("v",), ("v",)], [("p:new",)], [("new",)]]
    root = S.new_folder(spark, "test-together")
    publish(D.Stores.at(spark, root), "old")
    stopped = D.Stores.at(spark, root)
    if table is None:  # all files are written, but not the log entry
        stopped.bitmaps.log.enter = fail
    else:
        getattr(stopped, table).folder = fail
    with pytest.raises(OSError):
        publish(stopped, "new")
    assert found(D.Stores.at(spark, root)) == before
    publish(D.Stores.at(spark, root), "new")
    assert found(D.Stores.at(spark, root)) == after


def test_every_process_keeps_its_tag_counts_and_a_rerun_replaces_them(spark):
    root = S.new_folder(spark, "test-run-counts")
    count = lambda segment, *values: spark.createDataFrame(
        [(segment, None, v, 1) for v in values] + [(segment, None, None, 0)], S.RUN_COUNT_SCHEMA
    )
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda s: S.RunCountStore(spark, root).upsert(count(s, "a", "b")), ["1100", "2000", "3110"]))
    store = S.RunCountStore(spark, root)
    assert len(rows(store.read(), "run_segment", "tag_value")) == 6
    store.upsert(count("1100", "c"))
    store.upsert(count("2000"))
    assert rows(store.read(), "run_segment", "tag_value") == [("1100", "c"), ("3110", "a"), ("3110", "b")]


def test_stores_without_a_common_log_are_refused(spark):
    stores = {S.CellStore(spark, S.new_folder(spark, "test-apart")): _cells(spark, "a") for _ in range(2)}
    with pytest.raises(ValueError, match="common log"):
        S.publish(stores)
