"""Ready-to-run jobs over a folder of Parquet tables, one per report or stage.

Each job takes ``(spark, source_dir)`` plus keyword parameters whose defaults
are the standard daily run: work date 2026-12-28 (previous run 2026-12-21),
category '0', segment '2000', bitmap prefix 'tt_test:'. Jobs that publish
write to fresh folders under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.operators import activity as AC
from tagwright.operators import audiences as AU
from tagwright.operators import metrics as M
from tagwright.operators import profiles as P
from tagwright.operators import reports as RP
from tagwright.operators import rules as R
from tagwright.operators import sinks as S
from tagwright.operators import tags as T
from tagwright.plans import daily as D
from tagwright.sources import tables as TB

AS_OF = "2026-12-28"
PREVIOUS = "2026-12-21"
CATEGORY = "0"
SEGMENT = "2000"
PREFIX = "tt_test:"
SEGMENTS_ALL = ("1100", "2000", "3110")
PROFILE_TABLES = ("cust_common", "cust_estate", "cust_hotel", "cust_soccer")

METRIC_COLUMNS = ("entity_id", "name", "value")
TAG_COLUMNS = ("entity_id", "tag_name", "tag_value", "status")


def _run(spark: SparkSession, source_dir: str) -> D.Run:
    """A run over ``source_dir`` with the rule tables as they are now, so changed rules count from the next job on."""
    return D.Run.from_folder(spark, source_dir)


def _stored(df: DataFrame) -> DataFrame:
    """A set that a report reads more than once, worked out once and kept in the shared folder."""
    S.shared_folder(df.sparkSession)
    return df.checkpoint()


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------

def scan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return TB.scan_facts(TB.parquet_folder(spark, source_dir)(D.FACTS_TABLE))


def _scan_profile(spark, source_dir, table):
    return TB.scan_profile(TB.parquet_folder(spark, source_dir)(table))


def scan_profile_common(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan_profile(spark, source_dir, "cust_common")


def scan_profile_estate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan_profile(spark, source_dir, "cust_estate")


def scan_profile_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan_profile(spark, source_dir, "cust_hotel")


def scan_profile_soccer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan_profile(spark, source_dir, "cust_soccer")


def scan_rule_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return TB.scan_rule_table(spark, f"{source_dir.rstrip('/')}/flat_rules.parquet")


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    return TB.fill_defaults(scan_profile_hotel(spark, source_dir))


def filter_segment(spark: SparkSession, source_dir: str, segment: str = "1100") -> DataFrame:
    return P.filter_segment(scan_profile_common(spark, source_dir), segment).select("entity_id", "data_dt")


# ---------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------

def resolve_metric_rules(spark: SparkSession, source_dir: str, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    return _run(spark, source_dir).resolved(category, segment).select(*R.RESOLVED_COLUMNS)


def resolve_rule_windows(spark: SparkSession, source_dir: str, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    return R.resolve_rule_windows(_run(spark, source_dir).resolved(category, segment))


def resolve_tag_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.resolve_tag_rules(_run(spark, source_dir).rules)


def validate_metric_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return R.validate_metric_rules(spark, run.rules, run.read)


def validate_tag_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.validate_tag_rules(_run(spark, source_dir).rules)


# ---------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------

def filter_rule_windows(
    spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment="3110"
) -> DataFrame:
    run = _run(spark, source_dir)
    windows = R.resolve_rule_windows(run.resolved(category, segment))
    return M.filter_rule_windows(run.facts(as_of), windows, as_of, run.hint)


def scan_rule_facts(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    return filter_rule_windows(spark, source_dir, as_of, category, segment)


def join_metric_rules(spark: SparkSession, source_dir: str, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    return M.join_metric_rules(run.facts(), run.resolved(category, segment), run.hint).select(
        "entity_id", "stat_date", "data_date", "dim_id", "metric_id", "measure", "mode"
    )


def select_measure(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    facts = run.facts(as_of).where(F.col("stat_date") == F.lit(M.as_date(as_of)))
    ruled = M.join_metric_rules(facts, run.resolved(category, segment), run.hint)
    return M.select_measure(ruled).select("entity_id", "dim_id", "metric_id", "measure", "mode", "v")


def name_metrics(spark: SparkSession, source_dir: str, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    return M.name_metrics(run.facts(), run.resolved(category, segment), run.hint)


def metric_current(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    return D.metric_set(run, category, segment, as_of, modes=(M.CURRENT_MODE,)).select(*METRIC_COLUMNS)


def metric_trailing_sum(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    return D.metric_set(run, category, segment, as_of, modes=M.SUM_MODES).select(*METRIC_COLUMNS)


def compute_metrics(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    return D.metric_set(_run(spark, source_dir), category, segment, as_of).select(*METRIC_COLUMNS)


def pivot_metrics(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    return M.pivot_metrics(compute_metrics(spark, source_dir, as_of, category, segment))


def preview_stage(spark: SparkSession, source_dir: str, n: int = 100, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    return RP.preview_stage(_stored(compute_metrics(spark, source_dir, as_of, CATEGORY, segment)), n, ["entity_id", "name"])


def unused_metric_rules(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    rules = (
        M.rule_side(run.resolved(category, segment))
        .where(F.col("mode").isin(*M.EMITTING_MODES))
        .select("dim_id", "metric_id", "measure", "mode")
        .distinct()
        .withColumn("name", M.metric_name(F.col("dim_id"), F.col("metric_id"), F.col("measure"), F.col("mode")))
    )
    used = D.metric_set(run, category, segment, as_of).select("name").distinct()
    return rules.join(used, "name", "left_anti").select(
        "dim_id", "metric_id", "measure", "mode", "name"
    )


def top_customers_per_metric(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    return RP.top_customers_per_metric(compute_metrics(spark, source_dir, as_of, CATEGORY, segment))


def metric_value_quantiles(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    return RP.metric_value_quantiles(compute_metrics(spark, source_dir, as_of, CATEGORY, segment))


def daily_trailing_sums(
    spark: SparkSession, source_dir: str, first="2026-10-01", last="2026-12-31", category=CATEGORY, segment=SEGMENT
) -> DataFrame:
    run = _run(spark, source_dir)
    return D.metric_set(run, category, segment, first, last, modes=M.SUM_MODES).select(
        "as_of", "entity_id", "name", "value"
    )


def incremental_trailing_sums(
    spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT
) -> DataFrame:
    """Advance the trailing-sum state of the day before ``as_of`` by one day.

    The state (per-day partial sums) of the previous day is written to the
    shared folder; the new day's facts alone are scanned and added, days
    that left every window are dropped, and the new state is written for
    the next day.
    """
    import datetime as dt

    run = _run(spark, source_dir)
    resolved = run.resolved(category, segment)
    day = M.as_date(as_of)
    prev = day - dt.timedelta(days=1)
    folder = S.new_folder(spark, "trailing-state")
    state_prev = M.trailing_sum_state(run.facts(prev), resolved, prev, run.hint)
    state_prev.write.parquet(f"{folder}/{prev.isoformat()}")
    stored = spark.read.parquet(f"{folder}/{prev.isoformat()}")
    new_day = M.trailing_sum_state(run.facts_on(day, day), resolved, day, run.hint, first_day=day)
    state = M.advance_trailing_state(stored, new_day, day)
    state.write.parquet(f"{folder}/{day.isoformat()}")
    current = spark.read.parquet(f"{folder}/{day.isoformat()}")
    return M.trailing_sums_from_state(current, day).select(*METRIC_COLUMNS)


# ---------------------------------------------------------------------------
# Profiles and the merge
# ---------------------------------------------------------------------------

def flatten_common_attributes(spark: SparkSession, source_dir: str, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    attrs = P.flatten_attributes(run.read, run.resolved(category, segment), run.hint, tables=[D.COMMON_TABLE])
    return attrs.select(*METRIC_COLUMNS).distinct()


def flatten_segment_attributes(spark: SparkSession, source_dir: str, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    resolved = run.resolved(category, segment).where(F.col("segment") == F.col("run_segment"))
    attrs = P.flatten_attributes(run.read, resolved, run.hint)
    return attrs.select(*METRIC_COLUMNS).distinct()


def merge_metrics(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    return D.merged_set(_run(spark, source_dir), category, segment, as_of).select(*METRIC_COLUMNS)


def metric_coverage(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    return RP.metric_coverage(merge_metrics(spark, source_dir, as_of, CATEGORY, segment))


def segment_overlap(spark: SparkSession, source_dir: str, segments=("1100", "2000", "3110", "7020")) -> DataFrame:
    return RP.segment_overlap(scan_profile_common(spark, source_dir), segments)


def metric_changes(spark: SparkSession, source_dir: str, old=PREVIOUS, new=AS_OF, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    both = D.merged_set(run, CATEGORY, segment, old, new).where(F.col("as_of").isin(M.as_date(old), M.as_date(new)))
    return RP.diff_sets(both, M.as_date(old), M.as_date(new), ["entity_id", "name"], "value")


# ---------------------------------------------------------------------------
# Tags
# ---------------------------------------------------------------------------

def _tagged(spark, source_dir, as_of=AS_OF, segment=SEGMENT):
    run = _run(spark, source_dir)
    merged = D.merged_set(run, CATEGORY, segment, as_of)
    return run, merged


def _tags_of_type(spark, source_dir, alg_type):
    run, merged = _tagged(spark, source_dir)
    cands = T.tag_candidates(D.single(merged), run.tag_rules(), run.hint)
    return T.tags_of_type(cands, alg_type)


def tag_by_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tags_of_type(spark, source_dir, T.RANGES)


def tag_by_step(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tags_of_type(spark, source_dir, T.STEPS)


def tag_by_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tags_of_type(spark, source_dir, T.LOOKUP)


def tag_rule_usage(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    run, merged = _tagged(spark, source_dir, as_of, segment)
    return RP.tag_rule_usage(T.tag_candidates(D.single(merged), run.tag_rules(), run.hint))


def assign_tags(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    run, merged = _tagged(spark, source_dir, as_of, segment)
    return D.single(D.tag_set(run, merged)).select(*TAG_COLUMNS)


def tag_counts(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    return RP.tag_counts(assign_tags(spark, source_dir, as_of, segment))


def explain_tags(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    """For audits and complaints: the value and the facts from which each of a customer's tags was derived."""
    return D.explained_tags(_run(spark, source_dir), CATEGORY, segment, as_of)


def tag_failures(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    return RP.tag_failures(assign_tags(spark, source_dir, as_of, segment))


def tag_counts_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.tag_counts_by_name(_stored(assign_tags(spark, source_dir)))


def tag_value_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.tag_value_collisions(assign_tags(spark, source_dir))


def tag_coverage_by_segment(spark: SparkSession, source_dir: str, as_of=AS_OF, segments=SEGMENTS_ALL) -> DataFrame:
    run = _run(spark, source_dir)
    tags = D.tag_set(run, D.merged_set(run, CATEGORY, segments, as_of))
    members = RP.segment_members(TB.scan_profile(run.read(D.COMMON_TABLE)), segments)
    return RP.tag_coverage_by_segment(tags, members)


def customer_profile_wide(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    run, merged = _tagged(spark, source_dir, as_of, segment)
    merged = _stored(merged)
    return RP.customer_profile_wide(D.single(merged), D.single(D.tag_set(run, merged)))


def audience_and(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.audience_and(_stored(assign_tags(spark, source_dir)))


def tag_cross_tab(
    spark: SparkSession, source_dir: str, name_a="cust_common.gender_cd", name_b="cust_hotel.room_typ_cd"
) -> DataFrame:
    run = _run(spark, source_dir)
    mapping = run.rules.tag_mapping.select(F.lower("flat_clmn_nm").alias("name"), "tag_ctgy_id")
    ids = {
        n: [f"ctgy_{r[0]}" for r in mapping.where(F.col("name") == n).select("tag_ctgy_id").distinct().collect()]
        for n in (name_a, name_b)
    }
    return RP.tag_cross_tab(_stored(assign_tags(spark, source_dir)), ids[name_a], ids[name_b])


def tag_changes(spark: SparkSession, source_dir: str, old=PREVIOUS, new=AS_OF, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    dates = [M.as_date(old), M.as_date(new)]
    merged = D.merged_set(run, CATEGORY, segment, old, new).where(F.col("as_of").isin(*dates))
    tags = D.tag_set(run, merged)
    return RP.diff_sets(tags, *dates, ["entity_id", "tag_name"], "tag_value")


def _dated_tags(spark, source_dir, first, last, segment) -> DataFrame:
    """The tags of all work dates as rows (entity_id, tag_name, as_of, tag_value, status)."""
    tags = D.tags_by_date(_run(spark, source_dir), CATEGORY, segment, first, last)
    return tags.select("entity_id", "tag_name", F.inline("days")).where("as_of is not null")


def tag_count_trend(spark: SparkSession, source_dir: str, first="2026-12-22", last=AS_OF, segment=SEGMENT) -> DataFrame:
    tags = _dated_tags(spark, source_dir, first, last, segment)
    return tags.groupBy("as_of", "tag_value").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_per_tag(spark: SparkSession, source_dir: str, first="2026-12-01", last=AS_OF, segment=SEGMENT) -> DataFrame:
    return RP.approx_distinct_per_tag(_dated_tags(spark, source_dir, first, last, segment))


def tag_history(spark: SparkSession, source_dir: str, first="2026-12-01", last="2026-12-31", segment=SEGMENT) -> DataFrame:
    """Each customer's tags as periods of work dates with an unchanged value."""
    return RP.tag_periods(D.tags_by_date(_run(spark, source_dir), CATEGORY, segment, first, last))


def tag_by_equal_frequency(spark: SparkSession, source_dir: str, as_of=AS_OF, segment="3110") -> DataFrame:
    """Tags that put the customers of a metric into bands of equal size."""
    run, merged = _tagged(spark, source_dir, as_of, segment)
    S.shared_folder(spark)  # the bands are worked out from stored values
    return T.tag_by_equal_frequency(merged, R.resolve_tag_rules(run.rules), run.hint)


def preview_rule_activation(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT) -> DataFrame:
    """Per tag, how many customers would gain or change it if all inactive metric rules were switched on.

    The present and the future rules go through one pass as if they were two
    segments. Nothing is written.
    """
    run = _run(spark, source_dir)
    all_active = replace(run.rules, digest=None, flat_rules=run.rules.flat_rules.withColumn("active_ind", F.lit("1")))
    resolved = R.resolve_metric_rules(run.rules, CATEGORY, segment).withColumn("run_segment", F.lit("old")).unionByName(
        R.resolve_metric_rules(all_active, CATEGORY, segment).withColumn("run_segment", F.lit("new"))
    )
    metrics = M.compute_metrics(run.facts(as_of), resolved, as_of, hint=run.hint)
    attributes = P.flatten_attributes(run.read, resolved, run.hint, distinct=False)
    tags = D.tag_set(run, P.merge_metrics(metrics, attributes, [M.as_date(as_of)]))
    return RP.tag_gains(tags)


def late_fact_impact(spark: SparkSession, source_dir: str, first="2026-12-01", last="2026-12-31", segment=SEGMENT) -> DataFrame:
    """Metrics of past work dates that a rerun would add or change because facts came late."""
    run = _run(spark, source_dir)
    return M.late_fact_impact(run.facts(first, last), run.resolved(CATEGORY, segment), first, last, hint=run.hint)


def segment_metric_overlap(
    spark: SparkSession, source_dir: str, as_of=AS_OF, segments=("1100", "2000", "3110", "7020")
) -> DataFrame:
    """Members per segment with metrics, with profile attributes only, and with neither."""
    run = _run(spark, source_dir)
    members = RP.segment_members(TB.scan_profile(run.read(D.COMMON_TABLE)), segments)
    metrics = D.metric_set(run, CATEGORY, segments, as_of)
    return RP.segment_metric_overlap(members, metrics, D.attribute_set(run, CATEGORY, segments), segments)


# ---------------------------------------------------------------------------
# Audiences and win-back
# ---------------------------------------------------------------------------

def _audience_terms(spark, source_dir) -> DataFrame:
    return TB.parquet_folder(spark, source_dir)("audience_terms")


def _tags_of_segments(spark, source_dir, segments, *dates) -> DataFrame:
    """The tag sets of all segments on the given work dates, stored as several steps read them."""
    run, days = _run(spark, source_dir), [M.as_date(d) for d in dates]
    metrics = D.metric_set(run, CATEGORY, segments, min(days), max(days)).where(F.col("as_of").isin(*days))
    attributes = D.attribute_set(run, CATEGORY, segments, greatest=True)
    rivals = P.names_collide(P.attribute_routes(run.resolved(CATEGORY, segments)))
    return _stored(D.tag_set(run, P.merge_metrics(metrics, attributes, days, rivals)))


def audience_profile(spark: SparkSession, source_dir: str, as_of=AS_OF, segments=SEGMENTS_ALL) -> DataFrame:
    """Which tag values set each audience apart from all customers, to choose offers and channels."""
    tags = _tags_of_segments(spark, source_dir, segments, as_of)
    index = _stored(S.build_tag_bitmaps(tags, PREFIX))
    values = tags.where(F.col("status") == T.OK).select("tag_value")
    return AU.audience_profile(index, _audience_terms(spark, source_dir), values, PREFIX)


def deliver_audience_changes(spark: SparkSession, source_dir: str, old=PREVIOUS, new=AS_OF, segments=SEGMENTS_ALL) -> DataFrame:
    """Customers who joined or left each audience since the last delivery, so that nobody reloads whole audiences."""
    tags = _tags_of_segments(spark, source_dir, segments, old, new)
    before, after = (
        _stored(S.build_tag_bitmaps(tags.where(F.col("as_of") == F.lit(M.as_date(day))), PREFIX)) for day in (old, new)
    )
    return AU.audience_changes(before, after, _audience_terms(spark, source_dir), PREFIX)


def predict_inactive_customers(spark: SparkSession, source_dir: str, as_of="2026-12-01") -> DataFrame:
    """How likely each customer is to have no activity in the next 30 days, and whether they had none."""
    return AC.inactivity_risk(scan_facts(spark, source_dir), as_of)


# ---------------------------------------------------------------------------
# Sinks and whole jobs
# ---------------------------------------------------------------------------

def _cells_of(df: DataFrame, qualifier: str, value: str) -> DataFrame:
    return S.to_cells(df, qualifier, value)


def upsert_cells(spark: SparkSession, source_dir: str, old=PREVIOUS, new=AS_OF, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    store = S.CellStore(spark, S.new_folder(spark, "metric-cells"))
    for day in (old, new):
        store.upsert(_cells_of(D.single(D.merged_set(run, CATEGORY, segment, day)), "name", "value"))
    return store.read()


def upsert_tag_cells(spark: SparkSession, source_dir: str, old=PREVIOUS, new=AS_OF, segment=SEGMENT) -> DataFrame:
    run = _run(spark, source_dir)
    store = S.CellStore(spark, S.new_folder(spark, "tag-cells"))
    for day in (old, new):
        tags = D.single(D.tag_set(run, D.merged_set(run, CATEGORY, segment, day)))
        store.upsert(_cells_of(tags, "tag_name", "tag_value"))
    return store.read()


def read_cells_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.cells_to_long(upsert_cells(spark, source_dir))


def build_tag_bitmaps(spark: SparkSession, source_dir: str, as_of=AS_OF, segment=SEGMENT, prefix=PREFIX) -> DataFrame:
    return S.build_tag_bitmaps(assign_tags(spark, source_dir, as_of, segment), prefix)


def bitmap_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.bitmap_members(build_tag_bitmaps(spark, source_dir))


def bitmap_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.bitmap_cardinality(build_tag_bitmaps(spark, source_dir))


def export_batched(
    spark: SparkSession, source_dir: str, batch_size: int = 1_000_000, max_writers: int = 16
) -> DataFrame:
    """Push the merged metric cells to a file-backed store and report the totals."""
    cells = _cells_of(merge_metrics(spark, source_dir), "name", "value")
    target = S.new_folder(spark, "export")
    return S.export_batched(cells, S.parquet_writer_factory(target), batch_size, max_writers)


def refresh_segment_profiles(
    spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT, dry_run: bool = False
) -> DataFrame:
    run = _run(spark, source_dir)
    stores = None if dry_run else D.Stores.fresh(spark, f"refresh-{segment}")
    result = D.refresh_segment_profiles(run, as_of, category, segment, stores, PREFIX, dry_run)
    return result.tags.select(*TAG_COLUMNS)


def refresh_all_segments(spark: SparkSession, source_dir: str, as_of=AS_OF, segments=SEGMENTS_ALL) -> DataFrame:
    run = _run(spark, source_dir)
    stores = D.Stores.fresh(spark, "refresh-all")
    return D.refresh_all_segments(run, as_of, CATEGORY, segments, stores, PREFIX)


def backfill_work_dates(
    spark: SparkSession, source_dir: str, first="2026-12-01", last="2026-12-31", segment=SEGMENT
) -> DataFrame:
    run = _run(spark, source_dir)
    stores = D.Stores.fresh(spark, "backfill")
    return D.backfill_work_dates(run, first, last, CATEGORY, segment, stores, PREFIX)


# ---------------------------------------------------------------------------
# Fact and profile quality
# ---------------------------------------------------------------------------

def _raw(spark, source_dir, table):
    return TB.parquet_folder(spark, source_dir)(table)


def dedupe_fact_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.dedupe_fact_restatements(_raw(spark, source_dir, D.FACTS_TABLE))


def fact_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.fact_daily_volume(_raw(spark, source_dir, D.FACTS_TABLE))


def fact_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    fact_tables = run.rules.tbl_info.where(F.col("flat_mode_cd") == R.FACT_LAYOUT).select(
        F.lower("indx_tbl_nm").alias("t")
    ).distinct()
    pairs = run.rules.flat_rules.join(run.hint(fact_tables), F.lower("indx_tbl_nm") == F.col("t"), "left_semi")
    return RP.fact_quality_report(run.raw_facts(), pairs, run.hint)


def late_fact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.late_fact_report(_raw(spark, source_dir, D.FACTS_TABLE))


def profile_duplicate_ids(spark: SparkSession, source_dir: str, tables=PROFILE_TABLES) -> DataFrame:
    parts = [RP.profile_duplicate_ids(_raw(spark, source_dir, t), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_facts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Split the facts into two tables under ``target`` (default: a fresh shared folder) and return the bad ones.

    ``usable`` has the good rows unchanged for the jobs that follow, ``quarantine``
    the others with the reason.
    """
    target = target or S.new_folder(spark, "checked-facts")
    good, bad = RP.quarantine_bad_facts(_raw(spark, source_dir, D.FACTS_TABLE))
    good.write.parquet(f"{target}/usable")
    bad.write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------

def _fact_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table, one file or a folder of them, as a stream of its files; fails if there is none."""
    from tagwright.streaming import streams as ST

    schema = _raw(spark, source_dir, D.FACTS_TABLE).schema
    # Streams take a single file only by a pattern; this one matches just the table's own name.
    return ST.fact_stream(spark, f"{source_dir.rstrip('/')}/{{{D.FACTS_TABLE}.parquet}}", schema)


def stream_fact_metrics(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    """The metric set maintained from the facts read as a stream of files."""
    from tagwright.streaming import streams as ST

    run = _run(spark, source_dir)
    root = S.new_folder(spark, "stream-metrics")
    raw = _fact_stream(spark, source_dir)
    store = ST.metric_store(spark, f"{root}/metrics")
    return ST.stream_fact_metrics(raw, run.resolved(category, segment), as_of, store, f"{root}/_checkpoint", run.hint)


def stream_dedupe_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current fact versions maintained from the facts read as a stream of files."""
    from tagwright.streaming import streams as ST

    root = S.new_folder(spark, "stream-dedupe")
    raw = _fact_stream(spark, source_dir)
    store = ST.FactVersionStore(spark, f"{root}/facts")
    return ST.stream_dedupe_facts(raw, store, f"{root}/_checkpoint")


def stream_tag_counts(spark: SparkSession, source_dir: str, as_of=AS_OF, category=CATEGORY, segment=SEGMENT) -> DataFrame:
    """Tag counts kept current while the facts are read as a stream of files."""
    from tagwright.streaming import streams as ST

    run = _run(spark, source_dir)
    root = S.new_folder(spark, "stream-tag-counts")
    raw = _fact_stream(spark, source_dir)
    resolved = run.resolved(category, segment)
    attrs = P.flatten_attributes(run.read, resolved, run.hint, distinct=False)
    return ST.stream_tag_counts(
        raw, resolved, attrs, run.tag_rules(), as_of, ST.TagCountStores(spark, root), f"{root}/_checkpoint", run.hint
    )
