"""Plan shape: broadcast rule sides, pushed date filters, no Python in the hot path."""

import contextlib
import io

from tagwright.operators import profiles as P
from tagwright.plans import daily as D
from tagwright.plans import jobs


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_metric_plan(spark, sf001):
    plan = _plan(jobs.compute_metrics(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(statt_dt), GreaterThanOrEqual(statt_dt," in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tag_plan_has_no_python_and_one_rule_join(spark, sf001):
    plan = _plan(jobs.assign_tags(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan


def test_all_metrics_come_from_one_fact_scan_and_hash_aggregation(spark, sf001):
    for job in (jobs.compute_metrics, jobs.daily_trailing_sums, jobs.late_fact_impact):
        plan = _plan(job(spark, sf001))
        assert plan.count("FileScan parquet") == 1
        assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_the_merge_sorts_profile_rows_and_not_their_attributes(spark, sf001):
    plan = _plan(jobs.merge_metrics(spark, sf001))
    assert "Sort" not in plan[: plan.index("Generate")]
    assert "SortAggregate" in plan[plan.index("Generate") :]


def test_attributes_without_rivals_are_merged_unsorted(spark, sf001):
    run, days = D.Run.from_folder(spark, sf001), ["2026-12-21", "2026-12-28"]
    attributes = D.attribute_set(run, "0", jobs.SEGMENTS_ALL, greatest=True)
    plan = _plan(P.merge_metrics(D.metric_set(run, "0", jobs.SEGMENTS_ALL, *days), attributes, days, rivals=False))
    assert "Sort" not in plan[: plan.index("Generate")]
    assert "SortAggregate" in plan[plan.index("Generate") :]
