"""Fact metrics: windows, rule join, measure selection, current and trailing sums.

Facts are joined to a broadcast rule side by (dim_id, metric_id), so no fact
row is shuffled to meet its rules; the only shuffle is the final aggregation
by (run_segment, as_of, entity_id, name), which combines partially on the map
side. A customer holding a large share of the rows therefore costs one partial
aggregate per task, not one oversized task.

Several work dates can be computed in one pass: each day's sum of a customer
and name fans out to the work dates whose window contains it (at most 30), so a
backfill scans the facts once instead of once per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwright.functions.exprs import (
    MODE_LOOKBACK_DAYS,
    lookback_days,
    measure_value,
    metric_name,
    value_text,
)
from tagwright.operators.rules import fact_rules
from tagwright.sources.tables import FACT_MEASURES

MAX_LOOKBACK_DAYS = max(MODE_LOOKBACK_DAYS.values())
EMITTING_MODES = tuple(MODE_LOOKBACK_DAYS)
SUM_MODES = tuple(m for m, n in MODE_LOOKBACK_DAYS.items() if n > 1)
CURRENT_MODE = "10"
DATE_UNIT = Decimal(10**20)  # one day in a number that holds a date and a value
BEFORE_ALL_DATES = -1_000_000  # days since 1970, for rows without a load date

Hint = Callable[[DataFrame], DataFrame]


def _no_hint(df: DataFrame) -> DataFrame:
    return df


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def stat_text_range(raw: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Keep raw fact rows whose ``statt_dt`` text lies in [first, last].

    Stored dates are ``yyyy-MM-dd`` text, whose text order is date order, so
    this literal range reaches the Parquet scan as a pushed filter (and prunes
    ``statt_dt`` partitions). It only narrows; exact date bounds follow.
    """
    lo, hi = as_date(first).isoformat(), as_date(last).isoformat()
    stat = next(c for c in raw.columns if c.lower() == "statt_dt")
    return raw.where(F.col(stat).between(lo, hi))


def scan_window(first: str | dt.date, last: str | dt.date, max_days: int = MAX_LOOKBACK_DAYS):
    """Stat-date range [first - max_days + 1, last] that work dates in [first, last] read."""
    return as_date(first) - dt.timedelta(days=max_days - 1), as_date(last)


def filter_rule_windows(facts: DataFrame, windows: DataFrame, as_of: str | dt.date, hint: Hint = _no_hint) -> DataFrame:
    """Facts that some fact rule can use: pair matches, within its look-back."""
    day = F.lit(as_date(as_of))
    w = hint(windows.select(F.col("metric_id").alias("w_metric"), F.col("dim_id").alias("w_dim"), "n_days"))
    cond = (
        (facts["metric_id"] == w["w_metric"])
        & (facts["dim_id"] == w["w_dim"])
        & (facts["stat_date"] > F.date_sub(day, w["n_days"]))
        & (facts["stat_date"] <= day)
    )
    lo, _ = scan_window(as_of, as_of)
    return facts.where(F.col("stat_date").between(F.lit(lo), day)).join(w, cond, "left_semi")


def rule_side(resolved: DataFrame) -> DataFrame:
    """Fact rules as the join side: measure, mode, run segment and metric name.

    A rule that comes with two registrations of its table counts once.
    """
    return fact_rules(resolved).select(
        "dim_id",
        "metric_id",
        F.col("column_name").alias("measure"),
        "mode",
        "run_segment",
    ).distinct()


def join_metric_rules(facts: DataFrame, resolved: DataFrame, hint: Hint = _no_hint) -> DataFrame:
    """Every fact row with every fact rule of its (dim_id, metric_id), exact text."""
    return facts.join(hint(rule_side(resolved)), ["dim_id", "metric_id"])


def select_measure(ruled: DataFrame) -> DataFrame:
    """Add ``v``: the measure column the rule names (NULL or unknown name -> 0)."""
    return ruled.withColumn("v", measure_value(F.col("measure"), FACT_MEASURES))


def name_metrics(facts: DataFrame, resolved: DataFrame, hint: Hint = _no_hint) -> DataFrame:
    """Metric names of the fact rules that match at least one fact row."""
    rules = rule_side(resolved).where(F.col("mode").isin(*EMITTING_MODES))
    pairs = rules.select("dim_id", "metric_id").distinct()
    seen = facts.select("dim_id", "metric_id").join(hint(pairs), ["dim_id", "metric_id"], "left_semi").distinct()
    return (
        rules.join(seen, ["dim_id", "metric_id"], "left_semi")
        .select("dim_id", "metric_id", "measure", "mode")
        .distinct()
        .withColumn("name", metric_name(F.col("dim_id"), F.col("metric_id"), F.col("measure"), F.col("mode")))
    )


def _metric_inputs(
    facts: DataFrame,
    resolved: DataFrame,
    first: dt.date,
    last: dt.date,
    modes: Iterable[str],
    hint: Hint,
) -> DataFrame:
    """Rule-joined facts inside the union of windows, with v, name and n_days."""
    lo, hi = scan_window(first, last)
    rules = (
        rule_side(resolved)
        .where(F.col("mode").isin(*modes))
        .withColumn("name", metric_name(F.col("dim_id"), F.col("metric_id"), F.col("measure"), F.col("mode")))
        .withColumn("n_days", lookback_days(F.col("mode")))
    )
    ruled = facts.where(F.col("stat_date").between(F.lit(lo), F.lit(hi))).join(
        hint(rules), ["dim_id", "metric_id"]
    )
    ruled = ruled.where(
        (F.col("stat_date") > F.date_sub(F.lit(first), F.col("n_days"))) & (F.col("stat_date") <= F.lit(last))
    )
    return select_measure(ruled)


def _work_dates(first: dt.date, last: dt.date) -> Column:
    """The work dates in [first, last] whose window holds the row's stat_date."""
    start = F.greatest(F.col("stat_date"), F.lit(first))
    end = F.least(F.date_add(F.col("stat_date"), F.col("n_days") - 1), F.lit(last))
    return F.sequence(start, end)


def _dated(value: Column, date: Column) -> Column:
    """A load date and a value as one number, ordered by date and then by value.

    The greatest of them can be kept in a hash aggregation, which a struct can't.
    """
    days = F.coalesce(F.unix_date(date), F.lit(BEFORE_ALL_DATES))
    return (days.cast("decimal(10,0)") * F.lit(DATE_UNIT) + value).cast("decimal(38,2)")


def _undated(dated: Column) -> Column:
    """The value in a number made by :func:`_dated`; values are far smaller than half a date unit."""
    days = F.round(dated.cast("double") / float(DATE_UNIT)).cast("decimal(10,0)")
    return (dated - days * F.lit(DATE_UNIT)).cast("decimal(18,2)")


METRIC_KEY = ("run_segment", "entity_id", "name")


def _reduced() -> list[Column]:
    return [F.sum("total").alias("total"), F.max("latest").alias("latest")]


def _measured(facts, resolved, first, last, modes, hint) -> DataFrame:
    """Rule-joined facts with what they add to a sum (``total``) or offer as current value (``latest``)."""
    current = F.col("mode") == CURRENT_MODE
    return _metric_inputs(facts, resolved, first, last, modes, hint).select(
        *METRIC_KEY, "n_days", "stat_date", "data_date",
        F.when(~current, F.col("v")).alias("total"),
        F.when(current, _dated(F.col("v"), F.col("data_date"))).alias("latest"),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to all shuffle partitions.

    For rows that grow many times once they are read: partitions joined by their packed
    size would take too much memory when sorted.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _per_work_date(rows: DataFrame, first: dt.date, last: dt.date, *more_keys: str) -> DataFrame:
    """Reduce rows to one per customer, name and day, then repeat these for the work dates that use them.

    The copies are made after the last shuffle, which places all days of a customer and name together.
    """
    days = rows.groupBy(*METRIC_KEY, "n_days", "stat_date", *more_keys).agg(*_reduced())
    return spread(days, *METRIC_KEY).withColumn("as_of", F.explode(_work_dates(first, last)))


def _metric_text(total: str, latest: str) -> Column:
    return value_text(F.coalesce(total, _undated(F.col(latest))))


def compute_metrics(
    facts: DataFrame,
    resolved: DataFrame,
    first: str | dt.date,
    last: str | dt.date | None = None,
    modes: Iterable[str] = EMITTING_MODES,
    hint: Hint = _no_hint,
) -> DataFrame:
    """The metric set for every work date in [first, last] (default: one date).

    Mode 10 gives the measure on the work date (latest ``data_date``, then the
    greatest value); modes 20 and 21 give exact decimal sums over the 7- and
    30-day windows ending on the work date. An empty window gives no row; any
    other mode emits nothing. Columns: run_segment, as_of, entity_id, name,
    value (text with the measure's two decimals). Facts are read once.
    """
    first = as_date(first)
    last = as_date(last) if last is not None else first
    rows = _measured(facts, resolved, first, last, [m for m in modes if m in EMITTING_MODES], hint)
    rows = rows.withColumn("as_of", F.lit(first)) if first == last else _per_work_date(rows, first, last)
    return rows.groupBy(*METRIC_KEY, "as_of").agg(*_reduced()).select(
        "run_segment", "as_of", "entity_id", "name", _metric_text("total", "latest").alias("value")
    )


def metrics_with_evidence(facts: DataFrame, resolved: DataFrame, as_of: str | dt.date, hint: Hint = _no_hint) -> DataFrame:
    """The metric set of one work date with the facts behind each value.

    Adds to each metric ``fact_rows``, the stored rows in its window, repeats and
    restatements included, and ``last_loaded``, their latest load date.
    """
    day = as_date(as_of)
    return _measured(facts, resolved, day, day, EMITTING_MODES, hint).groupBy(*METRIC_KEY).agg(
        *_reduced(), F.count(F.lit(1)).alias("fact_rows"), F.max("data_date").alias("last_loaded")
    ).select(*METRIC_KEY, _metric_text("total", "latest").alias("value"), "fact_rows", "last_loaded")


def late_fact_impact(
    facts: DataFrame, resolved: DataFrame, first: str | dt.date, last: str | dt.date, grace_days: int = 1,
    hint: Hint = _no_hint,
) -> DataFrame:
    """Per work date and metric name: customers whose metric a rerun would add or change.

    The first run of a work date saw the facts loaded up to ``grace_days`` after
    it; a rerun sees all. Both are worked out in one pass over the facts.
    """
    first, last = as_date(first), as_date(last)
    rows = _per_work_date(_measured(facts, resolved, first, last, EMITTING_MODES, hint), first, last, "data_date")
    seen = F.col("data_date") <= F.date_add("as_of", grace_days)
    both = rows.groupBy(*METRIC_KEY, "as_of").agg(
        *_reduced(),
        F.sum(F.when(seen, F.col("total"))).alias("old_total"),
        F.max(F.when(seen, F.col("latest"))).alias("old_latest"),
    )
    old, new = _metric_text("old_total", "old_latest"), _metric_text("total", "latest")
    return (
        both.groupBy("as_of", "name")
        .agg(F.count_if(old.isNull()).alias("added"), F.count_if(old != new).alias("changed"))
        .where("added > 0 or changed > 0")
    )


def metric_current(facts: DataFrame, resolved: DataFrame, as_of, hint: Hint = _no_hint) -> DataFrame:
    """Mode-10 metrics: each customer's measure on the work date."""
    return compute_metrics(facts, resolved, as_of, modes=(CURRENT_MODE,), hint=hint)


def metric_trailing_sum(facts: DataFrame, resolved: DataFrame, as_of, hint: Hint = _no_hint) -> DataFrame:
    """Mode-20 and 21 metrics: exact 7- and 30-day sums ending on the work date."""
    return compute_metrics(facts, resolved, as_of, modes=SUM_MODES, hint=hint)


def pivot_metrics(metrics: DataFrame, keys: Iterable[str] = ("entity_id",)) -> DataFrame:
    """One sparse row per customer: a name -> value map and its size.

    A customer's map holds at most one entry per rule-defined name, so the
    collected list is bounded by the rule count, not by the data.
    """
    return metrics.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("name", "value")))).alias("metrics"),
        F.count(F.lit(1)).cast("int").alias("n_metrics"),
    )


# ---------------------------------------------------------------------------
# Incremental trailing sums
# ---------------------------------------------------------------------------

def trailing_sum_state(
    facts: DataFrame, resolved: DataFrame, as_of, hint: Hint = _no_hint, first_day=None
) -> DataFrame:
    """Per-day partial sums that the trailing-sum metrics at ``as_of`` read.

    One row per (run_segment, entity_id, name, n_days, stat_date) with the
    day's exact sum; ``first_day`` restricts the days to those from it on
    (used to add a single new day to an existing state).
    """
    as_of = as_date(as_of)
    rows = _metric_inputs(facts, resolved, as_of, as_of, SUM_MODES, hint)
    if first_day is not None:
        rows = rows.where(F.col("stat_date") >= F.lit(as_date(first_day)))
    return rows.groupBy("run_segment", "entity_id", "name", "n_days", "stat_date").agg(
        F.sum("v").alias("day_sum")
    )


def advance_trailing_state(state: DataFrame, new_days: DataFrame, as_of) -> DataFrame:
    """Drop days that left every window at ``as_of`` and add the new days."""
    as_of = as_date(as_of)
    kept = state.where(F.col("stat_date") > F.date_sub(F.lit(as_of), F.col("n_days")))
    return kept.unionByName(new_days)


def trailing_sums_from_state(state: DataFrame, as_of) -> DataFrame:
    """Trailing-sum metrics at ``as_of`` from per-day partial sums."""
    as_of = as_date(as_of)
    live = state.where(
        (F.col("stat_date") > F.date_sub(F.lit(as_of), F.col("n_days"))) & (F.col("stat_date") <= F.lit(as_of))
    )
    return live.groupBy("run_segment", "entity_id", "name").agg(
        value_text(F.sum("day_sum").cast("decimal(28,2)")).alias("value")
    )

