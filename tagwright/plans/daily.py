"""The daily profile-and-tag job and its multi-segment and multi-date forms.

A run is (category, work date(s), segment(s)) plus the rule tables. The job
is one lazy plan: facts are scanned once (a literal stat-date range reaches
the Parquet scan), joined to broadcast fact rules, aggregated per
(run_segment, as_of, entity_id, name); profile attributes are flattened from
just the rule-selected columns. Only values and tags that have rivals are
compared; all others go on as they are. Segments and work dates are grouping keys, so refreshing
three segments or backfilling a month still scans the facts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagwright.operators import metrics as M
from tagwright.operators import profiles as P
from tagwright.operators import rules as R
from tagwright.operators import sinks as S
from tagwright.operators import tags as T
from tagwright.functions.exprs import row_key
from tagwright.operators.reports import tag_counts
from tagwright.sources.tables import (
    RuleTables,
    TableSource,
    load_rule_tables,
    parquet_folder,
    scan_facts,
)

FACTS_TABLE = "indx_facts"
COMMON_TABLE = "cust_common"
DEFAULT_PREFIX = "tt_test:"
RUN_KEYS = ("run_segment", "as_of")
MAX_RESOLVED = 64
_resolved: dict[tuple, pa.Table] = {}  # rule sides by the contents of the rule tables, for later runs of this process


def date_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    a, b = M.as_date(first), M.as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


@dataclass
class Run:
    """Where a job reads its inputs and the rule tables it was given.

    Resolved rule sides are derived from the small rule tables only. A run works
    each out once and goes on with its rows as a constant table, since one job
    joins against it several times (metrics, windows, attributes, tags). Later runs
    use the same rows as long as the rule tables read the same.
    """

    spark: SparkSession
    read: TableSource
    rules: RuleTables
    facts_table: str = FACTS_TABLE
    _memo: dict = field(default_factory=dict, repr=False)

    def _cached(self, key, build):
        if key not in self._memo:
            df = build()
            self._memo[key] = self._as_constant(key, df) if self.rules.small else df
        return self._memo[key]

    def _as_constant(self, key, df: DataFrame) -> DataFrame:
        rows = _resolved.get((self.rules.digest, key))
        if rows is None:
            rows = df.toArrow()
            if self.rules.digest is not None:
                if len(_resolved) >= MAX_RESOLVED:
                    _resolved.pop(next(iter(_resolved)), None)
                _resolved[self.rules.digest, key] = rows
        return self.spark.createDataFrame(rows, df.schema)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Run":
        read = parquet_folder(spark, folder)
        return cls(spark, read, load_rule_tables(read))

    @classmethod
    def from_source(cls, spark: SparkSession, read: TableSource) -> "Run":
        return cls(spark, read, load_rule_tables(read))

    def hint(self, df: DataFrame) -> DataFrame:
        return self.rules.hint(df)

    def raw_facts(self) -> DataFrame:
        return self.read(self.facts_table)

    def facts(self, first=None, last=None) -> DataFrame:
        """Scanned facts; with work dates, only the stat dates their windows read."""
        raw = self.raw_facts()
        if first is not None:
            lo, hi = M.scan_window(first, last if last is not None else first)
            raw = M.stat_text_range(raw, lo, hi)
        return scan_facts(raw)

    def facts_on(self, first, last) -> DataFrame:
        """Scanned facts whose stat date is one of the work dates in [first, last]."""
        return scan_facts(M.stat_text_range(self.raw_facts(), first, last))

    def resolved(self, category: str, segments: str | Iterable[str]) -> DataFrame:
        key = ("resolved", category, (segments,) if isinstance(segments, str) else tuple(segments))
        return self._cached(key, lambda: R.resolve_metric_rules(self.rules, category, segments))

    def tag_rules(self) -> T.TagRules:
        prepared = T.prepare_tag_rules(R.resolve_tag_rules(self.rules), self.rules.lookups)
        return T.TagRules(
            self._cached("tag_rules", lambda: prepared.rules), self._cached("lookups", lambda: prepared.lookups)
        )


def metric_set(run: Run, category: str, segments, first, last=None, modes=M.EMITTING_MODES) -> DataFrame:
    """Fact metrics (run_segment, as_of, entity_id, name, value) for the work dates."""
    resolved = run.resolved(category, segments)
    last = last if last is not None else first
    return M.compute_metrics(run.facts(first, last), resolved, first, last, modes=modes, hint=run.hint)


def attribute_set(run: Run, category: str, segments, distinct: bool = False, greatest: bool = False) -> DataFrame:
    """Rule-selected profile attributes (run_segment, entity_id, name, value, priority)."""
    return P.flatten_attributes(run.read, run.resolved(category, segments), run.hint, distinct=distinct, greatest=greatest)


class Kept:
    """Sets that several steps read. Each is held in memory and on disk from its first use until all are released."""

    def __init__(self):
        self.sets: list[DataFrame] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        self.sets.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def fill(self) -> None:
        """Work the sets out now. Jobs that start together would each do it."""
        for df in self.sets:
            df.count()

    def release(self) -> None:
        """Free the sets; they are worked out again if used later."""
        for df in self.sets:
            df.unpersist()


def merged_parts(
    run: Run, category: str, segments, first, last=None, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> tuple[DataFrame, DataFrame]:
    """The merged set in two parts: what segments share, and what each has for itself.

    Shared rows have ``run_segments`` in place of ``run_segment`` and are the only ones of
    their customer and name on a work date. They are the profile attributes, whose names
    no fact metric has. Where rules make names collide, all rows are in the second part.
    With a :class:`Kept` as ``keep``, facts and profiles are read once however often the parts are used.
    """
    days = date_range(first, last if last is not None else first)
    metrics = metric_set(run, category, segments, days[0], days[-1])
    routes = P.attribute_routes(run.resolved(category, segments))
    if P.names_collide(routes):
        shared = P.customer_attributes(run.read, run.spark, {})
        own = P.merge_metrics(metrics, attribute_set(run, category, segments), days)
    else:
        shared, own = P.customer_attributes(run.read, run.spark, routes, keep), metrics
    return P.attach_dates(shared, days), keep(own)


def whole(shared: DataFrame, own: DataFrame) -> DataFrame:
    """Both parts as one set with a row per segment."""
    return own.unionByName(P.per_segment(shared))


def merged_set(run: Run, category: str, segments, first, last=None) -> DataFrame:
    """The merged set per (run_segment, as_of, entity_id, name)."""
    return whole(*merged_parts(run, category, segments, first, last))


def tag_candidates(run: Run, merged: DataFrame) -> DataFrame:
    return T.tag_candidates(merged, run.tag_rules(), run.hint)


def uncontested(candidates: DataFrame) -> DataFrame:
    """Candidates that are tags at once: their tag has one rule, and the merged set has one value per name."""
    return candidates.where("not contested").drop("name", "alg_type", "contested")


def winning_tags(candidates: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The tag set of the candidates. Only those of tags with several rules are compared; ``keep`` may persist their winners."""
    return uncontested(candidates).unionByName(keep(T.assign_tags(candidates.where("contested"))))


def tag_set(run: Run, merged: DataFrame) -> DataFrame:
    """The tag set per (run_segment, as_of, entity_id, tag_name)."""
    return winning_tags(tag_candidates(run, merged))


def tags_by_date(run: Run, category: str, segment: str, first, last) -> DataFrame:
    """The tag sets of all work dates in [first, last], one row per customer and tag.

    ``days`` has an element per work date: its (as_of, tag_value, status), or NULL
    if the customer has no such tag then. Profile attributes are tagged once, not
    per date; on each date the greater (name, tag value) of the best attribute
    and the best metric wins, as in a run of that date alone.
    """
    rules, best = run.tag_rules(), F.max(F.struct("name", "tag_value", "status"))
    metrics = T.tag_candidates(metric_set(run, category, segment, first, last), rules, run.hint)
    attributes = attribute_set(run, category, segment).join(run.hint(rules.rules.select("name").distinct()), "name", "left_semi")
    attributes = (
        M.spread(attributes.select("entity_id", "name", "value", "priority"), "entity_id")
        .groupBy("entity_id", "name")
        .agg(F.max_by("value", F.struct("priority", "value")).alias("value"))
    )
    attributes = T.tag_candidates(attributes, rules, run.hint).withColumn("as_of", F.lit(None).cast("date"))
    columns = ["entity_id", "tag_name", "as_of", "name", "tag_value", "status"]
    winners = (
        M.spread(metrics.select(*columns).unionByName(attributes.select(*columns)), "entity_id")
        .groupBy("entity_id", "tag_name", "as_of").agg(best.alias("w"))
    )
    per_tag = winners.groupBy("entity_id", "tag_name").agg(
        F.max(F.when(F.col("as_of").isNull(), F.col("w"))).alias("attribute"),
        F.map_from_entries(F.collect_list(F.when(F.col("as_of").isNotNull(), F.struct("as_of", "w")))).alias("dated"),
    )

    def on(day):
        winner = F.greatest(F.try_element_at("dated", day), F.col("attribute"))
        return F.when(winner.isNotNull(), F.struct(
            day.alias("as_of"), winner["tag_value"].alias("tag_value"), winner["status"].alias("status")))

    dates = F.sequence(F.lit(M.as_date(first)), F.lit(M.as_date(last)))
    return per_tag.select("entity_id", "tag_name", F.transform(dates, on).alias("days"))


def single(df: DataFrame) -> DataFrame:
    """Drop the run keys of a one-segment, one-date result."""
    return df.drop("run_segment", "as_of")


# ---------------------------------------------------------------------------
# Stores and the daily job
# ---------------------------------------------------------------------------

@dataclass
class Stores:
    """Where a job publishes: metric cells, tag cells, tag bitmaps and the tag counts of every run.

    They share a log, and every job changes all of them with one entry. A run that is
    stopped leaves all of them as they were.
    """

    metric_cells: S.CellStore
    tag_cells: S.CellStore
    bitmaps: S.BitmapStore
    tag_counts: S.RunCountStore

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Stores":
        root = root.rstrip("/")
        log = S.ChangeLog(spark, f"{root}/_log")
        return cls(
            S.CellStore(spark, f"{root}/metric_cells", log),
            S.CellStore(spark, f"{root}/tag_cells", log),
            S.BitmapStore(spark, f"{root}/bitmaps", log),
            S.RunCountStore(spark, f"{root}/tag_counts", log),
        )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Stores":
        return cls.at(spark, S.new_folder(spark, label))

    def read(self) -> "StoredTables":
        """All tables as of one moment, whatever is published while they are in use."""
        return self.tables(self.metric_cells.log.read())

    def tables(self, log: Sequence[Row]) -> "StoredTables":
        return StoredTables(*(s.at(log) for s in (self.metric_cells, self.tag_cells, self.bitmaps, self.tag_counts)))

    def publish(
        self, metric_cells: DataFrame, tag_cells: DataFrame, bitmaps: DataFrame, counts: DataFrame, clear: str | None = None
    ) -> "StoredTables":
        """Publish a job's results together; ``clear`` empties the tag index under a prefix at the same moment."""
        rows = {self.metric_cells: metric_cells, self.tag_cells: tag_cells, self.bitmaps: bitmaps, self.tag_counts: counts}
        return self.tables(S.publish(rows, clear=None if clear is None else {self.bitmaps: clear}))

    def all_cells(self) -> DataFrame:
        return self.read().all_cells()


@dataclass
class StoredTables:
    """What readers of the stores find at one moment."""

    metric_cells: DataFrame
    tag_cells: DataFrame
    bitmaps: DataFrame
    tag_counts: DataFrame

    def all_cells(self) -> DataFrame:
        return self.metric_cells.unionByName(self.tag_cells)

    def members_and_holders(self, prefix: str = DEFAULT_PREFIX) -> DataFrame:
        """For each tag value in the index or in a tag cell: customers with their bit set, and customers with such a cell."""
        index = self.bitmaps.where(F.startswith(F.col("key"), F.lit(prefix)))
        value = F.substring("key", len(prefix) + 1, 2**31 - 1)
        members = S.bitmap_cardinality(index).select(value.alias("tag_value"), "members", F.lit(0).cast("bigint").alias("holders"))
        holders = self.tag_cells.groupBy(F.col("value").alias("tag_value")).agg(F.count(F.lit(1)).alias("holders"))
        both = members.unionByName(holders.withColumn("members", F.lit(0).cast("bigint")))
        return both.groupBy("tag_value").agg(F.sum("members").alias("members"), F.sum("holders").alias("holders"))


@dataclass
class DailyResult:
    """A run's merged set, tag set and tag counts, and what is kept of them until released."""

    merged: DataFrame
    tags: DataFrame
    counts: DataFrame
    kept: Kept = field(default_factory=Kept)

    def release(self) -> None:
        """Free what is kept of the sets; they are worked out again if used later."""
        self.kept.release()


def refresh_segment_profiles(
    run: Run,
    as_of,
    category: str,
    segment: str,
    stores: Stores | None = None,
    prefix: str = DEFAULT_PREFIX,
    dry_run: bool = False,
    parts: tuple[DataFrame, DataFrame] | None = None,
) -> DailyResult:
    """The daily job for one work date and segment.

    Computes metrics, attributes, the merged set and the tag set; unless
    ``dry_run``, upserts the merged set and the tag set as cells, sets the
    tag bitmaps and stores the run's tag counts, all at once. Metrics and profile rows are
    kept until then, so that cells and tags come from one reading of the tables. Tags are
    kept until the result is released. ``parts`` are this segment's :func:`merged_parts`, if
    the caller keeps them for several runs.
    """
    if dry_run or stores is None:
        merged = merged_set(run, category, segment, as_of)
        tags = single(tag_set(run, merged))
        return DailyResult(single(merged), tags, tag_counts(tags))
    kept, kept_tags = Kept(), Kept()
    merged = whole(*(parts or merged_parts(run, category, segment, as_of, keep=kept)))
    tags = winning_tags(kept_tags(tag_candidates(run, merged)), kept_tags)
    stored = stores.publish(
        S.to_cells(merged, "name", "value", "as_of"),
        S.to_cells(tags, "tag_name", "tag_value", "as_of"),
        S.build_tag_bitmaps(tags, prefix),
        counts_per_run(tags, [segment], [M.as_date(as_of)]),
    )
    kept.release()
    own_run = (F.col("run_segment") == segment) & (F.col("as_of") == F.lit(M.as_date(as_of)))
    return DailyResult(single(merged), single(tags), single(stored.tag_counts.where(own_run)), kept_tags)


def counts_per_run(
    tags: DataFrame, segments: Sequence[str], days: Sequence[dt.date], shared: DataFrame | None = None
) -> DataFrame:
    """Customers per tag value of every segment and work date, and for each of these runs a row that it took place.

    ``shared`` are tags that segments have in common, with ``run_segments`` in place of ``run_segment``.
    """
    counts = tags.groupBy(*RUN_KEYS, "tag_value").agg(F.count(F.lit(1)).alias("n"))
    if shared is not None:
        common = P.per_segment(shared.groupBy("run_segments", "as_of", "tag_value").agg(F.count(F.lit(1)).alias("n")))
        counts = counts.unionByName(common).groupBy(*RUN_KEYS, "tag_value").agg(F.sum("n").alias("n"))
    return counts.unionByName(_runs(tags.sparkSession, segments, days))


def _runs(spark: SparkSession, segments: Sequence[str], days: Sequence[dt.date]) -> DataFrame:
    return spark.createDataFrame([(s, day, None, 0) for s in segments for day in days], S.RUN_COUNT_SCHEMA)


def cells_later_wins(df: DataFrame, qualifier: str, value: str, order: str) -> DataFrame:
    """Cells of a long-form set, resolved per (row_key, qualifier) by the greatest ``order``, with their latest work date."""
    cells = df.select(
        "entity_id",
        F.col(qualifier).alias("qualifier"),
        F.col(value).alias("value"),
        F.col(order).alias("_order"),
        "as_of",
    )
    return (
        cells.groupBy("entity_id", "qualifier")
        .agg(F.max_by("value", F.col("_order")).alias("value"), F.max("as_of").alias("as_of"))
        .select(row_key(F.col("entity_id")).alias("row_key"), F.lit(S.FAMILY).alias("family"), "qualifier", "value", "as_of")
    )


def refresh_all_segments(
    run: Run,
    as_of,
    category: str,
    segments: Sequence[str],
    stores: Stores,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Clear the tag index, then refresh every segment in order for one work date.

    The facts are read in a single pass. What segments share is tagged and written
    once; the rest is merged and tagged for each segment on its own (run_segment is a
    key), and for its cells the later segment wins. Bitmaps are the union over segments.
    Returns the tag cells as stored.
    """
    order = F.array_position(F.array(*[F.lit(s) for s in segments]), F.col("run_segment"))
    kept = Kept()
    shared, own = merged_parts(run, category, segments, as_of, keep=kept)
    candidates = kept(tag_candidates(run, shared))
    rivals = P.per_segment(candidates.where("contested"))
    shared_tags = uncontested(candidates)
    own_tags = kept(T.assign_tags(tag_candidates(run, own).unionByName(rivals)))

    def cells(shared: DataFrame, own: DataFrame, qualifier: str, value: str) -> DataFrame:
        latest = cells_later_wins(own.withColumn("seg_order", order), qualifier, value, "seg_order")
        return S.to_cells(shared, qualifier, value, "as_of").unionByName(latest)

    members = [part.select("entity_id", "tag_value") for part in (shared_tags, own_tags)]
    stored = stores.publish(
        cells(shared, own, "name", "value"),
        cells(shared_tags, own_tags, "tag_name", "tag_value"),
        S.build_tag_bitmaps(members[0].unionByName(members[1]), prefix),
        counts_per_run(own_tags, segments, [M.as_date(as_of)], shared_tags),
        clear=prefix,
    )
    kept.release()
    return stored.tag_cells


def refresh_segments_concurrently(
    run: Run, as_of, category: str, segments: Sequence[str], stores: Stores, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Clear the tag index once, then refresh all segments at the same time into the same stores.

    Facts and profiles are read once for all runs. No run's cells or bits are lost; where
    two runs write the same cell, either value may stand. Returns the tag index.
    """
    stores.bitmaps.clear(prefix)
    kept = Kept()
    shared, own = merged_parts(run, category, segments, as_of, keep=kept)
    kept.fill()

    def refresh(segment: str) -> DailyResult:
        parts = P.of_segment(shared, segment), own.where(F.col("run_segment") == segment)
        return refresh_segment_profiles(run, as_of, category, segment, stores, prefix, parts=parts)

    with ThreadPoolExecutor(len(segments)) as pool:
        for result in pool.map(refresh, segments):
            result.release()
    kept.release()
    return stores.bitmaps.read()


def export_runs(merged: DataFrame, tags: DataFrame, open_writers: S.ExportTarget, label: str, prefix: str = DEFAULT_PREFIX) -> None:
    """Push the metric cells, tag cells and tag bitmaps of one date's runs to an external store.

    Both sets carry ``seg_order``, the place of the run's segment. Every run's own rows
    are written, those of a later segment after those of an earlier one. A customer's
    cells go through one writer; bitmaps are spread by customer range, so a tag that
    most customers carry keeps all writers busy. A failed export fails the job.
    """
    cells = lambda df, name, value: S.to_cells(df, name, value, "seg_order")
    for name, rows, key in (
        ("metric_cells", cells(merged, "name", "value"), (*S.CELL_KEY, "seg_order")),
        ("tag_cells", cells(tags, "tag_name", "tag_value"), (*S.CELL_KEY, "seg_order")),
        ("bitmaps", S.build_tag_bitmaps(tags, prefix), ("word_idx", "key")),
    ):
        S.export_batched(rows, open_writers(name, label), key=key).collect()


def publish_daily_runs(
    run: Run,
    first,
    last,
    category: str,
    segments: Sequence[str],
    stores: Stores,
    open_writers: S.ExportTarget,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """The whole daily batch for every work date in [first, last], in order.

    Each date clears the tag index, updates the stores with all segments (the
    later segment wins a cell) and exports what every run made, see :func:`export_runs`.
    All dates are worked out in one pass over the facts before the first is
    published. Returns the tag counts of every date and segment, as stored.
    """
    order = F.array_position(F.array(*[F.lit(s) for s in segments]), F.col("run_segment"))
    merged = merged_set(run, category, segments, first, last).withColumn("seg_order", order).persist(StorageLevel.MEMORY_AND_DISK)
    tags = tag_set(run, merged.drop("seg_order")).withColumn("seg_order", order).persist(StorageLevel.MEMORY_AND_DISK)
    days = date_range(first, last)
    for day in days:
        merged_today, tags_today = (df.where(F.col("as_of") == F.lit(day)) for df in (merged, tags))
        stored = stores.publish(
            cells_later_wins(merged_today, "name", "value", "seg_order"),
            cells_later_wins(tags_today, "tag_name", "tag_value", "seg_order"),
            S.build_tag_bitmaps(tags_today, prefix),
            counts_per_run(tags_today, segments, [day]),
            clear=prefix,
        )
        export_runs(merged_today, tags_today, open_writers, str(day), prefix)
    merged.unpersist()
    tags.unpersist()
    published = stored.tag_counts.where(F.col("as_of").between(days[0], days[-1]) & F.col("run_segment").isin(*segments))
    return published.select("as_of", F.col("run_segment").alias("segment"), "tag_value", "n")


def repair_tag_index(stores: Stores, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Make the tag index under ``prefix`` match the stored tag cells and report what was wrong.

    Bits are only ever set by daily runs, so a customer whose tag has changed
    stays in the old value's bitmap until this job runs. One row per tag value:
    members before the repair, stale ones among them, and missing ones.
    """
    found = stores.read()
    right = S.build_tag_bitmaps(S.cells_to_long(found.tag_cells), prefix, "value")
    stored = found.bitmaps.where(F.startswith(F.col("key"), F.lit(prefix)))
    report = S.index_differences(stored, right)
    S.publish({stores.bitmaps: right}, clear={stores.bitmaps: prefix})
    return report.select(F.substring("key", len(prefix) + 1, 2**31 - 1).alias("tag_value"), "members", "stale", "missing")


def expire_stale_cells(stores: Stores, as_of) -> DataFrame:
    """Remove the metric and tag cells that no run of ``as_of`` or later wrote, and return them.

    Runs only add and replace cells, so a customer without recent facts keeps old values
    until this job runs. Both stores change at the same moment. Run it after all segments
    of the work date and not beside them: a cell written while it runs may be lost.
    Columns: row_key, qualifier, value, last_written (the latest work date that wrote it).
    """
    log = stores.metric_cells.log.read()
    stale = {store: store.written_before(as_of, log) for store in (stores.metric_cells, stores.tag_cells)}
    S.publish({store: S.removal(cells) for store, cells in stale.items()})
    metrics, tags = stale.values()
    return metrics.unionByName(tags).select("row_key", "qualifier", "value", F.col("as_of").alias("last_written"))


def explained_tags(run: Run, category: str, segment: str, as_of) -> DataFrame:
    """The tag set with the merged value that each tag was made from and the facts behind that value.

    The evidence travels with the values through the merge and the tagging, so this costs
    one pass like the tag set itself. Columns: entity_id, tag_name, tag_value, name, value,
    fact_rows (0 for profile attributes), last_loaded.
    """
    resolved = run.resolved(category, segment)
    evidence = ["fact_rows", "last_loaded"]
    metrics = M.metrics_with_evidence(run.facts(as_of), resolved, as_of, run.hint)
    attributes = attribute_set(run, category, segment).select(
        "entity_id", "name", "value", "priority", F.lit(0).cast("bigint").alias("fact_rows"), F.lit(None).cast("date").alias("last_loaded")
    )
    merged = (
        metrics.select("entity_id", "name", "value", F.lit(P.PRIORITY_FACTS).alias("priority"), *evidence)
        .unionByName(attributes)
        .groupBy("entity_id", "name")
        .agg(F.max_by(F.struct("value", *evidence), F.struct("priority", "value")).alias("m"))
        .select("entity_id", "name", "m.*", F.col("m.value").alias("from_value"))
    )
    candidates = T.tag_candidates(merged, run.tag_rules(), run.hint)
    winner = F.max_by(F.struct("tag_value", "name", F.col("from_value").alias("value"), *evidence), F.struct("name", "tag_value"))
    return candidates.groupBy("entity_id", "tag_name").agg(winner.alias("t")).select("entity_id", "tag_name", "t.*")


def backfill_work_dates(
    run: Run,
    first,
    last,
    category: str,
    segment: str,
    stores: Stores,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Run the daily job for every work date in [first, last], in date order.

    Upserting each date's cells in turn leaves, per (row_key, qualifier), the
    value of the latest date that wrote it, and bitmaps accumulate every
    date's winners. Both are computed in one pass over all dates:

    * fact metrics carry their work date; profile attributes, identical on
      every date, are taken once at the last date, so a cell's final value is
      the greatest (date, merge priority, value) of its rows;
    * a tag's final value is the greatest (date, name, tag_value) of its
      candidates, on the same reasoning;
    * the bitmap bits are the union over dates of each date's winner, which
      per (customer, tag) is the better of the best attribute candidate and
      that date's best metric candidate, plus the attribute candidate alone
      when some date has no metric candidate.

    Profile rows are therefore never repeated per date. Returns all cells.
    """
    days = date_range(first, last)
    last_day = days[-1]
    resolved = run.resolved(category, segment)
    if resolved.where((F.col("layout") == R.ATTRIBUTE_LAYOUT) & (F.col("table") == "metric")).limit(1).count():
        return _backfill_by_date(run, first, last, category, segment, stores, prefix)
    metrics = metric_set(run, category, segment, first, last).persist(StorageLevel.MEMORY_AND_DISK)
    attrs = (
        attribute_set(run, category, segment)
        .groupBy("run_segment", "entity_id", "name")
        .agg(F.max_by("value", F.struct("priority", "value")).alias("value"), F.max("priority").alias("priority"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    rules = run.tag_rules()

    cell_rows = metrics.withColumn("priority", F.lit(P.PRIORITY_FACTS)).unionByName(
        attrs.withColumn("as_of", F.lit(last_day))
    )
    metric_cells = (
        cell_rows.groupBy("entity_id", "name")
        .agg(F.max_by("value", F.struct("as_of", "priority", "value")).alias("value"), F.max("as_of").alias("as_of"))
    )

    m_cands = T.tag_candidates(metrics, rules, run.hint)
    a_cands = T.tag_candidates(attrs.drop("priority"), rules, run.hint)
    tag_final = (
        m_cands.select("as_of", "entity_id", "name", "tag_name", "tag_value")
        .unionByName(a_cands.select(F.lit(last_day).alias("as_of"), "entity_id", "name", "tag_name", "tag_value"))
        .groupBy("entity_id", "tag_name")
        .agg(F.max_by("tag_value", F.struct("as_of", "name", "tag_value")).alias("tag_value"), F.max("as_of").alias("as_of"))
    )

    m_best = m_cands.groupBy("as_of", "entity_id", "tag_name").agg(F.max(F.struct("name", "tag_value")).alias("w"))
    a_best = a_cands.groupBy("entity_id", "tag_name").agg(F.max(F.struct("name", "tag_value")).alias("a"))
    per_day = m_best.join(a_best, ["entity_id", "tag_name"], "left").select(
        "entity_id", F.greatest("w", "a")["tag_value"].alias("tag_value")
    )
    m_days = m_best.groupBy("entity_id", "tag_name").agg(F.count(F.lit(1)).alias("n_days"))
    attr_days = (
        a_best.join(m_days, ["entity_id", "tag_name"], "left")
        .where(F.coalesce(F.col("n_days"), F.lit(0)) < len(days))
        .select("entity_id", F.col("a")["tag_value"].alias("tag_value"))
    )
    stored = stores.publish(
        S.to_cells(metric_cells, "name", "value", "as_of"),
        S.to_cells(tag_final, "tag_name", "tag_value", "as_of"),
        S.build_tag_bitmaps(per_day.unionByName(attr_days), prefix),
        _backfill_counts(m_best, a_best, segment, days).unionByName(_runs(run.spark, [segment], days)),
    )
    metrics.unpersist()
    attrs.unpersist()
    return stored.all_cells()


def _backfill_counts(m_best: DataFrame, a_best: DataFrame, segment: str, days: list[dt.date]) -> DataFrame:
    """Tag counts of every work date from the best metric and attribute candidates.

    On each date every attribute candidate counts, but where the customer also has
    a metric candidate for the tag, the better of the two counts in its place.
    """
    attribute = a_best.groupBy(F.col("a")["tag_value"].alias("tag_value")).agg(F.count(F.lit(1)).alias("n"))
    daily = attribute.select(F.explode(F.array(*[F.lit(d) for d in days])).alias("as_of"), "tag_value", "n")
    both = m_best.join(a_best, ["entity_id", "tag_name"], "left").select(
        "as_of",
        F.explode(
            F.array(
                F.struct(F.greatest("w", "a")["tag_value"].alias("tag_value"), F.lit(1).cast("bigint").alias("n")),
                F.struct(F.col("a")["tag_value"].alias("tag_value"), F.lit(-1).cast("bigint").alias("n")),
            )
        ).alias("c"),
    )
    changes = both.select("as_of", "c.tag_value", "c.n").where("n > 0 or tag_value is not null")
    total = daily.unionByName(changes).groupBy("as_of", "tag_value").agg(F.sum("n").alias("n")).where("n > 0")
    return total.select(F.lit(segment).alias("run_segment"), "as_of", "tag_value", "n")


def _backfill_by_date(run, first, last, category, segment, stores, prefix) -> DataFrame:
    """Backfill with every date merged on its own (used when names could collide)."""
    merged = merged_set(run, category, segment, first, last).persist(StorageLevel.MEMORY_AND_DISK)
    tags = tag_set(run, merged).persist(StorageLevel.MEMORY_AND_DISK)
    stored = stores.publish(
        cells_later_wins(merged, "name", "value", "as_of"),
        cells_later_wins(tags, "tag_name", "tag_value", "as_of"),
        S.build_tag_bitmaps(tags, prefix),
        counts_per_run(tags, [segment], date_range(first, last)),
    )
    merged.unpersist()
    tags.unpersist()
    return stored.all_cells()


def rerun_work_date(
    run: Run, as_of, category: str, segment: str, stores: Stores, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Rerun a work date over stores that may hold a partial write of it.

    Cell upserts replace by (row_key, qualifier) and bitmap writes only set
    bits, so a rerun converges to the stores of one clean run. Returns all cells.
    """
    refresh_segment_profiles(run, as_of, category, segment, stores, prefix).release()
    return stores.all_cells()
