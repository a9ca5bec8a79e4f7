"""Reports without an exact statement: error bounds and brute-force checks."""

import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import rule, rule_tables, rows
from tagwright.operators import reports as RP
from tagwright.operators import rules as R
from tagwright.plans import daily as D
from tagwright.plans import jobs


def test_quantiles_within_rank_bound(spark, sf001):
    got = {r["name"]: r for r in jobs.metric_value_quantiles(spark, sf001).collect()}
    values = defaultdict(list)
    for r in jobs.compute_metrics(spark, sf001).collect():
        try:
            values[r["name"]].append(float(Decimal(r["value"])))
        except ArithmeticError:
            continue
    assert set(got) == set(values)
    for name, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[name]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[name][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["tag_value"]: r["customers"] for r in jobs.approx_distinct_per_tag(spark, sf001).collect()}
    run = D.Run.from_folder(spark, sf001)
    tags = D.tag_set(run, D.merged_set(run, "0", "2000", "2026-12-01", "2026-12-28"))
    exact = {r["tag_value"]: r["n"] for r in tags.groupBy("tag_value").agg(F.count_distinct("entity_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for v, n in exact.items():
        assert abs(got[v] - n) <= 0.05 * n


def test_coverage_by_segment_equals_single_segments(spark, sf001):
    got = {(r["segment"], r["tag_name"]): r for r in jobs.tag_coverage_by_segment(spark, sf001).collect()}
    common = jobs.scan_profile_common(spark, sf001)
    for seg in ("1100", "2000", "3110"):
        tags = jobs.assign_tags(spark, sf001, segment=seg)
        members = common.where(RP.membership(seg)).select("entity_id").distinct().count()
        for r in tags.groupBy("tag_name").agg(
            F.count_distinct("entity_id").alias("tagged"),
            F.count_distinct(F.when(F.col("status") == "ok", F.col("entity_id"))).alias("ok"),
        ).collect():
            row = got[(seg, r["tag_name"])]
            assert (row["tagged"], row["ok"], row["members"]) == (r["tagged"], r["ok"], members)
            assert row["coverage"] == (r["ok"] / members if members else None)


def test_validate_metric_rules_first_reason(spark):
    rules = [
        rule("day_indx_val", "M", "D", "10"),
        rule("day_indx_val", "M", "D", "20", active="0"),
        rule("day_indx_val", "M", "D", "30"),
        rule("day_indx_val", "M", "D", "10", table="nowhere"),
        rule("wk_indx_val", "M", "D", "10"),
        rule("Age", "", "", "10", table="profile"),
        rule("Shoe_Size", "", "", "10", table="profile"),
    ]
    rt = rule_tables(spark, rules)
    profile = spark.createDataFrame([("1", 30)], "gu_indv_id string, age int")

    def read(name):
        if name == "profile":
            return profile
        raise KeyError(name)

    got = rows(R.validate_metric_rules(spark, rt, read), "indx_tbl_nm", "indx_clmn_nm", "indx_calc_mode_cd", "reason")
    assert got == [
        ("facts", "day_indx_val", "20", "inactive"),
        ("facts", "day_indx_val", "30", "unknown_mode"),
        ("facts", "wk_indx_val", "10", "unknown_measure"),
        ("nowhere", "day_indx_val", "10", "unregistered"),
        ("profile", "Shoe_Size", "10", "unknown_column"),
    ]


def test_fill_defaults_leaves_no_nulls_and_keeps_values(spark, sf001):
    raw = jobs.scan_profile_hotel(spark, sf001)
    filled = jobs.fill_defaults(spark, sf001)
    assert filled.columns == raw.columns
    for c in raw.columns:
        assert filled.where(F.col(c).isNull()).count() == 0
    want = raw.select(
        "entity_id",
        F.coalesce("room_typ_cd", F.lit("")).alias("room_typ_cd"),
        F.coalesce("point_bal", F.lit(0)).alias("point_bal"),
        F.coalesce("mem_crd_bal", F.lit(0).cast("decimal(18,2)")).alias("mem_crd_bal"),
    )
    cols = ("entity_id", "room_typ_cd", "point_bal", "mem_crd_bal")
    assert rows(filled, *cols) == rows(want, *cols)


def test_top_k_with_one_hot_group(spark):
    # One group holds almost every row; the salted ranking must still return its exact top 3.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 4990, F.lit("hot")).otherwise(F.lit("cold")).alias("name"),
        F.col("id").alias("entity_id"),
        (F.col("id") % 97).cast("decimal(28,2)").alias("value"),
    )
    top = RP.top_per_group(df, "name", [F.col("value").desc(), F.col("entity_id").asc()], 3)
    got = rows(top, "name", "rank", "entity_id")
    hot = sorted(((i % 97, i) for i in range(4990)), key=lambda t: (-t[0], t[1]))[:3]
    assert [r for r in got if r[0] == "hot"] == [("hot", k + 1, e) for k, (_, e) in enumerate(hot)]


def test_tags_of_many_dates_keep_all_partitions(spark, sf001):
    tags = D.tags_by_date(D.Run.from_folder(spark, sf001), "0", "2000", "2026-12-27", "2026-12-28")
    assert tags.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_pooled_tags_keep_all_partitions(spark, sf001):
    tags = jobs._dated_tags(spark, sf001, "2026-12-27", "2026-12-28", "2000")
    assert tags.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_metrics_of_many_dates_keep_all_partitions(spark, sf001):
    metrics = D.metric_set(D.Run.from_folder(spark, sf001), "0", "2000", "2026-12-27", "2026-12-28")
    assert metrics.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
