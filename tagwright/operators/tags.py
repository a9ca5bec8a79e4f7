"""Discretization: values to tags by ranges (10), fixed steps (40) or lookups (30).

Everything that depends only on a rule (parsed bounds, the pairs of a range
rule) is computed once on the small rule side. The merged set meets the rules in
an equi-join on the metric name and the lookup values in one on (class, value);
one ``when`` chain then evaluates every rule type per row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwright.functions.exprs import parse_number, two_digit

RANGES, LOOKUP, STEPS, EQUAL_FREQUENCY = "10", "30", "40", "41"

# Tag status codes; errors are ordinary tag values and flow on.
OK, OUT_OF_BOUND, MISSING_KEY, MISSING_CLASS, UNKNOWN_TYPE, NOT_NUMERIC = (
    "ok", "out_of_bound", "missing_key", "missing_class", "unknown_type", "not_numeric",
)
FAILURE_STATUSES = (MISSING_KEY, MISSING_CLASS, UNKNOWN_TYPE, NOT_NUMERIC)

Hint = Callable[[DataFrame], DataFrame]


class TagRules(NamedTuple):
    """Tag rules ready for evaluation, and what each value of a lookup class maps to."""

    rules: DataFrame
    lookups: DataFrame


def prepare_tag_rules(tag_rules: DataFrame, lookups: DataFrame) -> TagRules:
    """Tag rules with everything the per-row evaluation needs precomputed.

    Adds ``tag_name``, the parsed ``ranges`` (code, lo, hi) of type-10 rules,
    ``lo``/``hi``/``step`` of type-40 rules and, for type-30 rules, the
    ``lookup_class`` and whether that class exists. ``contested`` tells whether other
    rules give the same tag. The lookups stay a table of their own, one row per class
    and value, however many rules use a class.
    """
    nums = F.transform("params", lambda p: parse_number(p))
    n_pairs = F.floor(F.size("params") / 2).cast("int")
    ranges = F.when(
        n_pairs >= 1,
        F.transform(
            F.sequence(F.lit(1), n_pairs),
            lambda i: F.struct(
                i.alias("code"),
                F.element_at(nums, 2 * i - 1).alias("lo"),
                F.element_at(nums, 2 * i).alias("hi"),
            ),
        ),
    )
    lookups = lookups.groupBy(
        F.col("dsps_mapping_para_class").alias("lookup_class"), F.col("dsps_mapping_para_key").alias("value")
    ).agg(F.max("dsps_mapping_para_value").alias("mapped")).withColumn("has_key", F.lit(True))
    classes = lookups.select("lookup_class", F.lit(True).alias("class_known")).distinct()
    prepared = tag_rules.select(
        "name",
        "tag_id",
        "alg_id",
        "alg_type",
        F.concat(F.lit("ctgy_"), F.col("tag_id").cast("string")).alias("tag_name"),
        F.when(F.col("alg_type") == RANGES, ranges).alias("ranges"),
        F.when(F.col("alg_type") == RANGES, n_pairs).alias("n_pairs"),
        F.when(F.col("alg_type") == STEPS, F.try_element_at(nums, F.lit(1))).alias("lo"),
        F.when(F.col("alg_type") == STEPS, F.try_element_at(nums, F.lit(2))).alias("hi"),
        F.when(F.col("alg_type") == STEPS, F.try_element_at(nums, F.lit(3))).alias("step"),
        F.when(F.col("alg_type") == LOOKUP, F.try_element_at("params", F.lit(1))).alias("lookup_class"),
    )
    prepared = prepared.join(classes, "lookup_class", "left")
    rivals = F.count(F.lit(1)).over(Window.partitionBy("tag_name"))
    prepared = prepared.withColumn("class_known", F.col("class_known").isNotNull()).withColumn("contested", rivals > 1)
    return TagRules(prepared, lookups)


def tag_candidates(merged: DataFrame, tag_rules: TagRules, hint: Hint) -> DataFrame:
    """One candidate tag per (merged row, tag rule of its name).

    Keeps the merged set's key columns and adds name, tag_name, tag_value,
    status, alg_type and ``contested``, whether other rules give the same tag.
    """
    numeric = F.col("alg_type").isin(RANGES, STEPS)
    j = (
        merged.join(hint(tag_rules.rules), "name")
        .join(hint(tag_rules.lookups), ["lookup_class", "value"], "left")
        .withColumn("num", F.when(numeric, parse_number(F.col("value"))))
    )
    value = F.col("value")
    num = F.col("num")
    tag_id = F.col("tag_id").cast("string")

    last_hit = F.try_element_at(
        F.filter("ranges", lambda r: (r["lo"] < num) & (num <= r["hi"])), F.lit(-1)
    )
    range_code = F.coalesce(last_hit["code"], F.col("n_pairs") + 1)

    in_bounds = (num >= F.col("lo")) & (num <= F.col("hi")) & (F.col("step") > 0)
    step_code = F.when(in_bounds, F.expr("(num - lo) div step"))

    has_key = F.col("has_key").isNotNull()
    not_numeric = F.concat(F.lit("Not numeric -> "), value)
    typ = F.col("alg_type")

    tag_value = (
        F.when(numeric & num.isNull(), not_numeric)
        .when(typ == RANGES, F.concat(tag_id, two_digit(range_code)))
        .when(typ == STEPS, F.when(in_bounds, F.concat(tag_id, two_digit(step_code))).otherwise(
            F.concat(F.lit("Out of bound -> "), value)))
        .when(typ == LOOKUP, F.when(~F.col("class_known"), F.concat(
            F.lit("Missing mapping class "), F.coalesce(F.col("lookup_class"), F.lit("null"))))
            .when(~has_key, F.concat(F.lit("Missing value for key "), value))
            .otherwise(F.concat(tag_id, F.coalesce("mapped", F.lit("null")))))
        .otherwise(F.concat(F.lit("Unknown dsps type of "), F.coalesce(typ, F.lit("null"))))
    )
    status = (
        F.when(numeric & num.isNull(), NOT_NUMERIC)
        .when(typ == RANGES, OK)
        .when(typ == STEPS, F.when(in_bounds, OK).otherwise(OUT_OF_BOUND))
        .when(typ == LOOKUP, F.when(~F.col("class_known"), MISSING_CLASS).when(~has_key, MISSING_KEY).otherwise(OK))
        .otherwise(UNKNOWN_TYPE)
    )
    keys = [c for c in merged.columns if c not in ("name", "value")]
    return j.select(*keys, "name", "tag_name", tag_value.alias("tag_value"), status.alias("status"), "alg_type", "contested")


def tags_of_type(candidates: DataFrame, alg_type: str, keys=("entity_id",)) -> DataFrame:
    """Candidates of one algorithm type, one row per (keys, name, tag_name)."""
    return (
        candidates.where(F.col("alg_type") == alg_type)
        .groupBy(*keys, "name", "tag_name")
        .agg(F.max_by(F.struct("tag_value", "status"), F.col("tag_value")).alias("t"))
        .select(*keys, "name", "tag_name", "t.tag_value", "t.status")
    )


def assign_tags(candidates: DataFrame, keys=("run_segment", "as_of", "entity_id")) -> DataFrame:
    """The tag set: one value per (keys, tag_name); greatest (name, tag_value) wins."""
    by_customer = sorted(keys, key=lambda key: key != "entity_id")  # sorts faster, as customers differ most
    return (
        candidates.groupBy(*by_customer, "tag_name")
        .agg(F.max_by(F.struct("tag_value", "status"), F.struct("name", "tag_value")).alias("t"))
        .select(*keys, "tag_name", "t.tag_value", "t.status")
    )


def equal_frequency_bands(values: DataFrame, rules: DataFrame, hint: Hint) -> DataFrame:
    """Where the bands of each equal-frequency rule begin, so that they hold equally many customers.

    ``values`` has one number per customer and name (``name``, ``num``), ``rules``
    the number of bands ``k`` per name. A value with ``b`` of ``n`` customers
    below it is in band 1 + the whole part of k * b / n. Distinct values are
    counted first and then spread by range, so no task has to sort a whole metric.
    Returns name, k and ``bands``, an array of (lo, code) with at most ``k`` entries.
    """
    counts = values.groupBy("name", "num").agg(F.count(F.lit(1)).alias("n"))
    # Written once, because a repeated range partitioning may draw other borders.
    counts = counts.repartitionByRange("name", "num").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = counts.groupBy("name", "part").agg(F.sum("n").alias("part_n"))
    in_order = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "name", "part",
        F.coalesce(F.sum("part_n").over(in_order), F.lit(0)).alias("before"),
        F.sum("part_n").over(Window.partitionBy("name")).alias("total"),
    )
    in_part = Window.partitionBy("name", "part").orderBy("num").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("below", F.coalesce(F.sum("n").over(in_part), F.lit(0))).join(parts, ["name", "part"])
    code = F.expr("1 + (cast(k as decimal(19, 0)) * (before + below)) div total")
    return (
        below.join(hint(rules), "name")
        .groupBy("name", "k", code.alias("code"))
        .agg(F.min("num").alias("lo"))
        .groupBy("name", "k")
        .agg(F.sort_array(F.collect_list(F.struct("lo", "code"))).alias("bands"))
    )


def tag_by_equal_frequency(merged: DataFrame, tag_rules: DataFrame, hint: Hint) -> DataFrame:
    """Tags of the equal-frequency rules, one row per (entity_id, name, tag_name).

    The first parameter of a rule is its number of bands; a rule where this is not
    a whole number above 0 gives no tags. Equal values share a band.
    """
    k = parse_number(F.try_element_at("params", F.lit(1)))
    rules = (
        tag_rules.where(F.col("alg_type") == EQUAL_FREQUENCY)
        .select("name", F.col("tag_id").cast("string").alias("tag_id"), F.when(k == F.floor(k), k).try_cast("bigint").alias("k"))
        .where("k > 0")
        .distinct()
    )
    rows = (
        merged.join(hint(rules.select("name").distinct()), "name", "left_semi")
        .select("entity_id", "name", "value", parse_number(F.col("value")).alias("num"))
        .checkpoint()
    )
    bands = equal_frequency_bands(rows.where("num is not null"), rules.select("name", "k").distinct(), hint)
    banded = rows.join(hint(rules.join(bands, ["name", "k"], "left")), "name")
    code = F.try_element_at(F.filter("bands", lambda band: band["lo"] <= F.col("num")), F.lit(-1))["code"]
    numeric = F.col("num").isNotNull()
    tags = banded.select(
        "entity_id", "name", F.concat(F.lit("ctgy_"), "tag_id").alias("tag_name"),
        F.when(numeric, F.concat("tag_id", two_digit(code))).otherwise(
            F.concat(F.lit("Not numeric -> "), "value")).alias("tag_value"),
        F.when(numeric, OK).otherwise(NOT_NUMERIC).alias("status"),
    )
    best = F.max(F.struct("tag_value", "status")).alias("t")
    return tags.groupBy("entity_id", "name", "tag_name").agg(best).select("entity_id", "name", "tag_name", "t.*")
