"""Reports over facts, profiles, metric sets and tag sets.

All reports are aggregations that combine partially before their shuffle.
Per-group results that could grow with the data (top customers per metric)
are reduced in salted sub-groups first, so no single task has to hold a whole
group; maps and lists that are collected are bounded by the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwright.functions.exprs import parse_number
from tagwright.operators.profiles import SEGMENT_FLAGS, membership
from tagwright.operators.tags import FAILURE_STATUSES, OK
from tagwright.sources.tables import FACT_MEASURES, bind_lower, parse_date

TOP_K_SALTS = 64


# ---------------------------------------------------------------------------
# Run summaries
# ---------------------------------------------------------------------------

def tag_counts(tags: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per tag value (not per tag name), errors included, ordered by value."""
    return tags.groupBy(*keys, "tag_value").agg(F.count(F.lit(1)).alias("n")).orderBy(*keys, "tag_value")


def tag_rule_usage(candidates: DataFrame) -> DataFrame:
    """Per (metric name, tag): customers the rule evaluated and how each outcome occurred.

    Counts every evaluated candidate, before several names feeding one tag
    are resolved, so a rule that never wins still shows its use.
    """
    statuses = ("ok", "out_of_bound", "missing_key", "missing_class", "unknown_type", "not_numeric")
    per_customer = candidates.groupBy("name", "tag_name", "entity_id").agg(
        *[F.max(F.col("status") == s).alias(s) for s in statuses]
    )
    return per_customer.groupBy("name", "tag_name").agg(
        F.count(F.lit(1)).alias("evaluated"), *[F.count_if(F.col(s)).alias(s) for s in statuses]
    )


def tag_failures(tags: DataFrame) -> DataFrame:
    """Distinct failed lookups, unknown types and non-numbers per tag name."""
    return tags.where(F.col("status").isin(*FAILURE_STATUSES)).select("tag_name", "tag_value").distinct()


def preview_stage(stage: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows of a stage in a repeatable order, with its row count."""
    total = stage.select(F.count(F.lit(1))).scalar()
    return stage.orderBy(*order_by).limit(n).withColumn("total_rows", total)


def tag_counts_by_name(tags: DataFrame) -> DataFrame:
    """Customers per (tag_name, tag_value) and their share of tagged customers."""
    total = tags.select(F.count_distinct("entity_id")).scalar()
    return (
        tags.groupBy("tag_name", "tag_value")
        .agg(F.count_distinct("entity_id").alias("n"))
        .withColumn("share", F.col("n") / total.cast("double"))
    )


def tag_value_collisions(tags: DataFrame) -> DataFrame:
    """Tag values produced by two or more tag names (they share counts and bitmaps)."""
    return (
        tags.groupBy("tag_value")
        .agg(F.sort_array(F.collect_set("tag_name")).alias("tag_names"))
        .withColumn("n_tags", F.size("tag_names").cast("bigint"))
        .where(F.col("n_tags") >= 2)
        .select("tag_value", "n_tags", "tag_names")
    )


def metric_coverage(merged: DataFrame) -> DataFrame:
    """Per name: customers, numeric values and their min and max."""
    num = parse_number(F.col("value"))
    return merged.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count(num).alias("n_numeric"),
        F.min(num).cast("decimal(38,2)").alias("min_value"),
        F.max(num).cast("decimal(38,2)").alias("max_value"),
    )


def segment_members(common: DataFrame, segments: Iterable[str], flags: Mapping = SEGMENT_FLAGS) -> DataFrame:
    """(segment, entity_id) for each customer with a profile row passing the segment."""
    segs = list(segments)
    per_row = common.select(
        "entity_id",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("segment"), membership(s, flags).alias("member")) for s in segs])
        ).alias("m"),
    )
    return per_row.where(F.col("m.member")).select(F.col("m.segment").alias("segment"), "entity_id").distinct()


def segment_overlap(common: DataFrame, segments: Sequence[str], flags: Mapping = SEGMENT_FLAGS) -> DataFrame:
    """Customers in both segments of every pair (seg_a <= seg_b as text)."""
    segs = sorted(segments)
    flags_per_customer = common.groupBy("entity_id").agg(
        *[F.max(membership(s, flags).cast("int")).alias(f"m{i}") for i, s in enumerate(segs)]
    )
    pairs = [(i, j) for i in range(len(segs)) for j in range(i, len(segs))]
    counts = flags_per_customer.agg(
        *[F.sum(F.col(f"m{i}") * F.col(f"m{j}")).alias(f"p{i}_{j}") for i, j in pairs]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(segs[i]).alias("seg_a"),
                        F.lit(segs[j]).alias("seg_b"),
                        F.coalesce(F.col(f"p{i}_{j}"), F.lit(0)).cast("bigint").alias("customers"),
                    )
                    for i, j in pairs
                ]
            )
        )
    )


def tag_coverage_by_segment(tags: DataFrame, members: DataFrame) -> DataFrame:
    """Per (segment, tag_name): tagged, ok, segment members and ok coverage."""
    per_tag = tags.groupBy(F.col("run_segment").alias("segment"), "tag_name").agg(
        F.count_distinct("entity_id").alias("tagged"),
        F.count_distinct(F.when(F.col("status") == OK, F.col("entity_id"))).alias("ok"),
    )
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("members"))
    return (
        per_tag.join(sizes, "segment", "left")
        .withColumn("members", F.coalesce("members", F.lit(0)).cast("bigint"))
        .withColumn(
            "coverage",
            F.when(F.col("members") > 0, F.col("ok") / F.col("members").cast("double")),
        )
        .select("segment", "tag_name", "tagged", "ok", "members", "coverage")
    )


def customer_profile_wide(merged: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per customer: all merged values and all tags as two maps.

    Both long forms meet in one aggregation by customer (a single shuffle);
    each map is bounded by the number of rule-defined names.
    """
    long = merged.select(
        "entity_id", F.lit("m").alias("kind"), F.col("name").alias("k"), F.col("value").alias("v")
    ).unionByName(
        tags.select("entity_id", F.lit("t").alias("kind"), F.col("tag_name").alias("k"), F.col("tag_value").alias("v"))
    )
    entry = F.struct(F.col("k"), F.col("v"))
    return long.groupBy("entity_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.when(F.col("kind") == "m", entry)))).alias("metrics"),
        F.map_from_entries(F.sort_array(F.collect_list(F.when(F.col("kind") == "t", entry)))).alias("tags"),
    )


def diff_sets(sets: DataFrame, old, new, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose value differs between the work dates ``old`` and ``new``: added, removed or changed."""

    def at(day):
        return F.max(F.when(F.col("as_of") == F.lit(day), F.col(value)))

    j = sets.groupBy(*keys).agg(at(old).alias("old_value"), at(new).alias("new_value"))
    change = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .when(F.col("old_value") != F.col("new_value"), "changed")
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull())


def top_per_group(df: DataFrame, group: str, order: Sequence, k: int, salts: int = TOP_K_SALTS) -> DataFrame:
    """Top ``k`` rows per group by ``order``, with ``rank`` 1..k.

    Rows are first ranked inside (group, salt) sub-groups and cut to ``k``,
    then ranked once more per group over at most ``k * salts`` rows, so a
    group holding a large share of the data never lands in one task whole.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(salts)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def top_customers_per_metric(metrics: DataFrame, suffix: str = ".sum30d", k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest value of each metric ending in ``suffix``."""
    rows = metrics.where(F.col("name").endswith(suffix)).select(
        "name", "entity_id", F.col("value").try_cast("decimal(28,2)").alias("value")
    )
    top = top_per_group(rows, "name", [F.col("value").desc(), F.col("entity_id").asc()], k)
    return top.select("name", F.col("rank").cast("int"), "entity_id", "value")


def metric_value_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per numeric metric name.

    ``percentile_approx`` keeps a bounded sketch per name (rank error at most
    n / accuracy), so a name carried by most customers costs no more memory.
    """
    num = parse_number(F.col("value")).cast("double")
    return (
        metrics.withColumn("num", num)
        .where(F.col("num").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("num", [0.5, 0.9, 0.99], accuracy).alias("q"))
        .select("name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_per_tag(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per tag value over pooled tag sets (HyperLogLog++)."""
    return tags.groupBy("tag_value").agg(
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("customers")
    )


def audience_and(tags: DataFrame) -> DataFrame:
    """Customers carrying both of the two most common ok values of distinct tags.

    value_a is the ok (tag_name, tag_value) with the most customers; value_b
    the most common among the other tag names; ties by tag_value, then name.
    """
    ok = tags.where(F.col("status") == OK)
    counts = ok.groupBy("tag_name", "tag_value").agg(F.count_distinct("entity_id").alias("n"))
    order = [F.col("n").desc(), F.col("tag_value").asc(), F.col("tag_name").asc()]
    first = counts.orderBy(*order).limit(1).select(F.lit("a").alias("role"), "tag_name", "tag_value")
    second = (
        counts.join(first.select(F.col("tag_name").alias("a_name")), F.col("tag_name") == F.col("a_name"), "left_anti")
        .orderBy(*order)
        .limit(1)
        .select(F.lit("b").alias("role"), "tag_name", "tag_value")
    )
    chosen = F.broadcast(first.unionByName(second))
    hits = ok.join(chosen, ["tag_name", "tag_value"])
    return (
        hits.groupBy("entity_id")
        .agg(
            F.max(F.when(F.col("role") == "a", F.col("tag_value"))).alias("value_a"),
            F.max(F.when(F.col("role") == "b", F.col("tag_value"))).alias("value_b"),
        )
        .where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
    )


def tag_periods(tags: DataFrame) -> DataFrame:
    """Unbroken runs of work dates with the same tag value, from one ``days`` array per customer and tag."""
    days = F.col("days")

    def value(i):
        return F.get(days, i)["tag_value"]

    # A NULL element (no tag on that date) is a run of its own, dropped at the end.
    starts = F.filter(F.sequence(F.lit(0), F.size(days) - 1), lambda i: (i == 0) | ~value(i).eqNullSafe(value(i - 1)))
    runs = F.transform("starts", lambda start, k: F.struct(
        F.get(days, start)["tag_value"].alias("tag_value"),
        F.get(days, start)["status"].alias("status"),
        F.get(days, start)["as_of"].alias("valid_from"),
        F.get(days, F.coalesce(F.get(F.col("starts"), k + 1), F.size(days)) - 1)["as_of"].alias("valid_to"),
    ))
    rows = tags.withColumn("starts", starts).select("entity_id", "tag_name", F.inline(runs))
    return rows.where("valid_from is not null")


def tag_gains(tags: DataFrame) -> DataFrame:
    """Per tag: customers who gain or change it from run 'old' to run 'new', and those who then get an error."""
    both = tags.groupBy("entity_id", "tag_name").agg(
        F.max(F.when(F.col("run_segment") == "old", F.col("tag_value"))).alias("old"),
        F.max(F.when(F.col("run_segment") == "new", F.struct("tag_value", "status"))).alias("new"),
    )
    gained = F.col("old").isNull()
    differs = gained | (F.col("old") != F.col("new.tag_value"))
    return both.where(differs).groupBy("tag_name").agg(
        F.count_if(gained).alias("gained"), F.count_if(~gained).alias("changed"),
        F.count_if(F.col("new.status") != OK).alias("failed"),
    )


def segment_metric_overlap(members: DataFrame, metrics: DataFrame, attributes: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Per segment: members, and how many have a metric, only profile attributes, or neither."""
    kinds = ((members, "segment", "member"), (metrics, "run_segment", "metric"), (attributes, "run_segment", "attribute"))
    parts = [df.select(F.col(c).alias("segment"), "entity_id", F.lit(kind).alias("kind")) for df, c, kind in kinds]

    def has(kind):
        return F.max(F.col("kind") == kind).alias(kind)

    customers = reduce(DataFrame.unionByName, parts).groupBy("segment", "entity_id").agg(*map(has, ("member", "metric", "attribute")))
    counts = customers.where("member").groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("metric")).alias("with_metric"),
        F.count_if(~F.col("metric") & F.col("attribute")).alias("attributes_only"),
        F.count_if(~F.col("metric") & ~F.col("attribute")).alias("neither"),
    )
    every = members.sparkSession.createDataFrame([(s,) for s in segments], "segment string")
    return every.join(F.broadcast(counts), "segment", "left").fillna(0)


def tag_cross_tab(tags: DataFrame, tag_a: Iterable[str], tag_b: Iterable[str]) -> DataFrame:
    """Customers per (value of tag A, value of tag B) over customers with both."""
    a = tags.where(F.col("tag_name").isin(*list(tag_a))).select("entity_id", F.col("tag_value").alias("value_a"))
    b = tags.where(F.col("tag_name").isin(*list(tag_b))).select("entity_id", F.col("tag_value").alias("value_b"))
    return a.join(b, "entity_id").groupBy("value_a", "value_b").agg(F.count_distinct("entity_id").alias("customers"))


# ---------------------------------------------------------------------------
# Fact and profile quality
# ---------------------------------------------------------------------------

RAW_FACT_COLUMNS = (
    "statt_dt", "statt_dt_typ_cd", "gu_indv_id", "prod_grp_id", "statt_indx_id",
    "day_indx_val", "month_indx_val", "quarter_indx_val", "year_indx_val", "accm_indx_val",
    "data_dt", "rec_60d_indx_val", "rec_90d_indx_val", "rec_180d_indx_val", "rec_360d_indx_val",
    "inds_cls_cd",
)
FACT_KEY = ("statt_dt", "gu_indv_id", "prod_grp_id", "statt_indx_id")
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ID_PATTERN = r"\A[0-9]{1,19}\z"


def fact_daily_volume(raw: DataFrame) -> DataFrame:
    """Rows, distinct customers and exact day-value total per (statt_dt, prod_grp_id)."""
    df = bind_lower(raw)
    return df.groupBy("statt_dt", "prod_grp_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("gu_indv_id").alias("customers"),
        F.sum(F.coalesce("day_indx_val", F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias("day_total"),
    )


def fact_quality_report(raw: DataFrame, rule_pairs: DataFrame, hint=F.broadcast) -> DataFrame:
    """Daily data-quality counts: NULL ids, exact repeats, NULL or negative day values, unmatched pairs.

    Identical rows are first counted once per distinct row (one shuffle), so
    repeats fall out of the same pass that counts everything else.
    """
    df = bind_lower(raw).select(*RAW_FACT_COLUMNS)
    distinct_rows = df.groupBy(*RAW_FACT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    pairs = rule_pairs.select(
        F.col("statt_indx_id").alias("r_metric"), F.col("dim_id").alias("r_dim")
    ).distinct().withColumn("matched", F.lit(True))
    j = distinct_rows.join(
        hint(pairs),
        (F.col("statt_indx_id") == F.col("r_metric")) & (F.col("prod_grp_id") == F.col("r_dim")),
        "left",
    )
    c = F.col("c")
    return j.groupBy("statt_dt").agg(
        F.sum(c).alias("rows"),
        F.sum(F.when(F.col("gu_indv_id").isNull(), c).otherwise(0)).alias("null_ids"),
        F.sum(c - 1).alias("exact_repeats"),
        F.sum(F.when(F.col("day_indx_val").isNull(), c).otherwise(0)).alias("null_day"),
        F.sum(F.when(F.col("day_indx_val") < 0, c).otherwise(0)).alias("negative_day"),
        F.sum(F.when(F.col("matched").isNull(), c).otherwise(0)).alias("unmatched"),
    ).select(
        "statt_dt", *[F.col(x).cast("bigint").alias(x) for x in
                      ("rows", "null_ids", "exact_repeats", "null_day", "negative_day", "unmatched")]
    )


def late_fact_report(raw: DataFrame) -> DataFrame:
    """Rows per (stat date, load delay in days) and whether the date needs a rerun."""
    df = bind_lower(raw)
    lag = F.datediff(parse_date(F.col("data_dt")), parse_date(F.col("statt_dt")))
    counts = df.groupBy(parse_date(F.col("statt_dt")).alias("statt_dt"), lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    late = counts.groupBy("statt_dt").agg(F.max(F.col("lag_days") > 1).alias("rerun_needed"))
    return counts.join(late, "statt_dt", "left").select(
        "statt_dt", F.col("lag_days").cast("int"), "rows", F.coalesce("rerun_needed", F.lit(False)).alias("rerun_needed")
    )


def profile_duplicate_ids(raw: DataFrame, table: str, id_col: str = "gu_indv_id") -> DataFrame:
    """Ids that occur more than once in a profile, plus one row counting NULL ids."""
    df = bind_lower(raw)
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    per_id = distinct_rows.groupBy(id_col).agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("data_dt").alias("latest_data_dt"),
    )
    dup = per_id.where(F.col(id_col).isNotNull() & (F.col("n_rows") >= 2))
    nulls = per_id.where(F.col(id_col).isNull()).select(
        id_col, "n_rows", F.lit(None).cast("bigint").alias("n_distinct"),
        F.lit(None).cast("string").alias("latest_data_dt"),
    )
    return dup.unionByName(nulls).select(
        F.lit(table).alias("table"), F.col(id_col).alias("gu_indv_id"),
        F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"), "latest_data_dt",
    )


def _valid_date(text):
    return text.rlike(DATE_PATTERN) & parse_date(text).isNotNull()


def quarantine_reason(df: DataFrame):
    """The first reason a raw fact row cannot be processed, or NULL."""
    gid = F.col("gu_indv_id")
    return (
        F.when(gid.isNull(), "null_id")
        .when(~gid.rlike(ID_PATTERN) | gid.try_cast("bigint").isNull(), "bad_id")
        .when(~_valid_date(F.col("statt_dt")) | ~_valid_date(F.col("data_dt")), "bad_date")
        .when(parse_date(F.col("data_dt")) < parse_date(F.col("statt_dt")), "load_before_stat")
    )


def quarantine_bad_facts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw facts into (good rows unchanged, bad rows with their first reason)."""
    df = bind_lower(raw).withColumn("_reason", quarantine_reason(bind_lower(raw)))
    good = df.where(F.col("_reason").isNull()).drop("_reason")
    bad = df.where(F.col("_reason").isNotNull()).select(
        "gu_indv_id", "statt_dt", "data_dt", "prod_grp_id", "statt_indx_id", F.col("_reason").alias("reason")
    )
    return good, bad


def dedupe_fact_restatements(raw: DataFrame) -> DataFrame:
    """One current version per fact key: latest data_dt, then greatest measures.

    Ties after data_dt go to the greatest measures in column order (NULL
    lowest), then statt_dt_typ_cd, then inds_cls_cd; identical rows count once.
    """
    df = bind_lower(raw).where(F.col("gu_indv_id").isNotNull())
    order = F.struct("data_dt", *FACT_MEASURES, "statt_dt_typ_cd", "inds_cls_cd")
    row = F.struct(*[F.col(c) for c in RAW_FACT_COLUMNS])
    return df.groupBy(*FACT_KEY).agg(F.max_by(row, order).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in RAW_FACT_COLUMNS]
    )
