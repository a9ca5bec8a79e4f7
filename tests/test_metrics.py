"""Metric golden case, window edges and the decisions on duplicates and sums."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import fact, facts_df, rule, rule_tables, rows
from tagwright.operators import metrics as M
from tagwright.operators import rules as R
from tagwright.sources.tables import scan_facts

RULES = [
    rule("Day_Indx_Val", "IDX000002", "PRD000002", "21"),
    rule("Rec_90d_Indx_Val", "IDX000001", "PRD000002", "10"),
    rule("Rec_60d_Indx_Val", "IDX000001", "PRD000002", "10"),
    rule("Day_Indx_Val", "IDX000001", "PRD000001", "10"),
    rule("Day_Indx_Val", "IDX000001", "PRD000001", "20"),
]
FACTS = [
    fact("2016-04-20", "2", "PRD000002", "IDX000002", 100),
    fact("2016-05-10", "2", "PRD000002", "IDX000001", 100),
    fact("2016-05-10", "1", "PRD000001", "IDX000001", 100),
    fact("2016-05-09", "1", "PRD000001", "IDX000001", 101),
    fact("2016-05-09", "1", "PRD000003", "IDX000001", 101),
    fact("2016-04-09", "1", "PRD000001", "IDX000001", 101),
]


def metric_rows(spark, facts, rules, as_of="2016-05-10"):
    rt = rule_tables(spark, rules)
    resolved = R.resolve_metric_rules(rt, "0", "1100")
    out = M.compute_metrics(scan_facts(facts_df(spark, facts)), resolved, as_of, hint=rt.hint)
    return rows(out, "entity_id", "name", "value")


def test_golden_metrics(spark):
    assert metric_rows(spark, FACTS, RULES) == [
        (1, "metric.prd000001.idx000001.day_indx_val.current", "100.00"),
        (1, "metric.prd000001.idx000001.day_indx_val.sum7d", "201.00"),
        (2, "metric.prd000002.idx000001.rec_60d_indx_val.current", "100000.00"),
        (2, "metric.prd000002.idx000001.rec_90d_indx_val.current", "200000.00"),
        (2, "metric.prd000002.idx000002.day_indx_val.sum30d", "100.00"),
    ]


def test_window_edges(spark):
    rules = [rule("day_indx_val", "M", "D", "20"), rule("day_indx_val", "M", "D", "21")]
    facts = [
        fact("2016-05-03", "1", "D", "M", 1),  # out of 7 days
        fact("2016-05-04", "1", "D", "M", 2),  # in 7 days
        fact("2016-04-10", "1", "D", "M", 4),  # out of 30 days
        fact("2016-04-11", "1", "D", "M", 8),  # in 30 days
        fact("2016-05-11", "1", "D", "M", 16),  # after the work date
    ]
    got = dict((n, v) for _, n, v in metric_rows(spark, facts, rules))
    assert got == {"metric.d.m.day_indx_val.sum7d": "2.00", "metric.d.m.day_indx_val.sum30d": "11.00"}


def test_current_takes_latest_load_then_greatest_value(spark):
    rules = [rule("day_indx_val", "M", "D", "10")]
    facts = [
        fact("2016-05-10", "1", "D", "M", 5, data="2016-05-10"),
        fact("2016-05-10", "1", "D", "M", 3, data="2016-05-12"),
        fact("2016-05-10", "1", "D", "M", 2, data="2016-05-12"),
        fact("2016-05-09", "2", "D", "M", 9),  # no fact on the work date: no metric
    ]
    assert metric_rows(spark, facts, rules) == [(1, "metric.d.m.day_indx_val.current", "3.00")]


def test_sums_count_repeats_nulls_and_negatives(spark):
    rules = [rule("day_indx_val", "M", "D", "20"), rule("wk_indx_val", "M", "D", "20"), rule("day_indx_val", "M", "D", "99")]
    facts = [
        fact("2016-05-10", "1", "D", "M", "1.25"),
        fact("2016-05-10", "1", "D", "M", "1.25"),
        fact("2016-05-09", "1", "D", "M", None),
        fact("2016-05-08", "1", "D", "M", "-0.50"),
        fact("2016-05-08", None, "D", "M", 7),  # no customer id: ignored
    ]
    assert metric_rows(spark, facts, rules) == [
        (1, "metric.d.m.day_indx_val.sum7d", "2.00"),
        (1, "metric.d.m.wk_indx_val.sum7d", "0.00"),
    ]


def test_result_independent_of_partitioning(spark):
    rt = rule_tables(spark, RULES)
    resolved = R.resolve_metric_rules(rt, "0", "1100")
    facts = scan_facts(facts_df(spark, FACTS * 3))
    a = rows(M.compute_metrics(facts, resolved, "2016-05-10"), "entity_id", "name", "value")
    b = rows(M.compute_metrics(facts.repartition(7, F.rand(3)), resolved, "2016-05-10"), "entity_id", "name", "value")
    assert a == b


def test_multi_date_equals_single_dates(spark):
    rules = [rule("day_indx_val", "M", "D", m) for m in ("10", "20", "21")]
    facts = [fact(f"2016-05-{d:02d}", str(d % 3), "D", "M", d) for d in range(1, 29)]
    rt = rule_tables(spark, rules)
    resolved = R.resolve_metric_rules(rt, "0", "1100")
    scanned = scan_facts(facts_df(spark, facts))
    multi = M.compute_metrics(scanned, resolved, "2016-05-05", "2016-05-20")
    for day in (dt.date(2016, 5, 5), dt.date(2016, 5, 12), dt.date(2016, 5, 20)):
        one = M.compute_metrics(scanned, resolved, day)
        assert rows(multi.where(F.col("as_of") == day), "entity_id", "name", "value") == rows(
            one, "entity_id", "name", "value"
        )


def test_incremental_state_matches_batch(spark):
    rules = [rule("day_indx_val", "M", "D", "20"), rule("day_indx_val", "M", "D", "21")]
    facts = [fact(f"2016-05-{d:02d}", str(d % 2), "D", "M", d) for d in range(1, 31)]
    rt = rule_tables(spark, rules)
    resolved = R.resolve_metric_rules(rt, "0", "1100")
    scanned = scan_facts(facts_df(spark, facts))
    prev = M.trailing_sum_state(scanned, resolved, "2016-05-20")
    new_day = M.trailing_sum_state(scanned, resolved, "2016-05-21", first_day="2016-05-21")
    state = M.advance_trailing_state(prev, new_day, "2016-05-21")
    inc = M.trailing_sums_from_state(state, "2016-05-21")
    batch = M.compute_metrics(scanned, resolved, "2016-05-21", modes=M.SUM_MODES)
    assert rows(inc, "entity_id", "name", "value") == rows(batch, "entity_id", "name", "value")


def test_inactive_unregistered_and_other_segment_rules_drop_out(spark):
    rules = [
        rule("day_indx_val", "M", "D", "10"),
        rule("day_indx_val", "M", "D", "20", active="0"),
        rule("day_indx_val", "M", "D", "21", active=None),
        rule("day_indx_val", "M", "D", "10", table="other"),
        rule("day_indx_val", "M2", "D", "10", segment="2000"),
        rule("day_indx_val", "M3", "D", "10", category="1"),
        rule("day_indx_val", "M4", "D", "30"),
    ]
    rt = rule_tables(spark, rules)
    got = rows(R.resolve_metric_rules(rt, "0", "1100"), "metric_id", "mode")
    assert got == [("M", "10")]


def test_non_numeric_customer_id_fails(spark):
    # Made-up id text for the test: not a number.
    facts = [fact("2016-05-10", "12x", "D", "M", 1)]
    rt = rule_tables(spark, [rule("day_indx_val", "M", "D", "10")])
    resolved = R.resolve_metric_rules(rt, "0", "1100")
    import pytest

    with pytest.raises(Exception, match="non-numeric customer id"):
        M.compute_metrics(scan_facts(facts_df(spark, facts)), resolved, "2016-05-10").collect()


def test_window_is_longest_lookback_of_the_pair(spark):
    rules = [rule("day_indx_val", "M", "D", m) for m in ("10", "99", "21")] + [rule("day_indx_val", "N", "D", "20")]
    rt = rule_tables(spark, rules)
    got = rows(R.resolve_rule_windows(R.resolve_metric_rules(rt, "0", "1100")), "metric_id", "dim_id", "n_days")
    assert got == [("M", "D", 30), ("N", "D", 7)]
