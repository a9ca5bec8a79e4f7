"""Rule resolution and validation.

The rule tables are small and fixed in size. They are joined here into three
rule sides that the heavy operators join against by equality:

* resolved metric rules, one row per (rule, run segment), split by layout
  into fact rules ('20') and attribute rules ('10');
* scan windows, the longest look-back per (metric, product group);
* tag rules, one row per (name, tag, algorithm) with ordered parameters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.functions.exprs import lookback_days, parse_number
from tagwright.sources.tables import FACT_MEASURES, RuleTables, TableSource

FACT_LAYOUT = "20"
ATTRIBUTE_LAYOUT = "10"
IMPLEMENTED_TAG_TYPES = ("10", "30", "40")

RESOLVED_COLUMNS = ("table", "segment", "column_name", "metric_id", "dim_id", "mode", "layout")
RULE_KEY = (
    "indx_cat_cd", "indx_tbl_nm", "inds_cls_cd", "indx_clmn_nm", "statt_indx_id", "dim_id",
    "indx_calc_mode_cd",
)


def _segments(segments: str | Iterable[str]) -> list[str]:
    return [segments] if isinstance(segments, str) else list(segments)


def resolve_metric_rules(rules: RuleTables, category: str, segments: str | Iterable[str]) -> DataFrame:
    """Active rules of ``category`` that apply to each requested run segment.

    A rule applies when its mode is known and its (category, table, segment)
    is registered with registry segment '' (all segments) or the run segment.
    Table and column names are lower-cased; ids keep their stored case. The
    ``run_segment`` column tells which requested segment a row belongs to.
    """
    segs = _segments(segments)
    active = rules.flat_rules.where((F.col("active_ind") == "1") & (F.col("indx_cat_cd") == category))
    modes = rules.calc_modes.select("indx_calc_mode_cd").distinct()
    registry = (
        rules.tbl_info.select(
            "indx_cat_cd", "indx_tbl_nm", "inds_cls_cd", F.col("flat_mode_cd").alias("layout")
        )
        .withColumn("run_segment", F.explode(F.array(*[F.lit(s) for s in segs])))
        .where((F.col("inds_cls_cd") == "") | (F.col("inds_cls_cd") == F.col("run_segment")))
    )
    joined = active.join(modes, "indx_calc_mode_cd").join(
        registry, ["indx_cat_cd", "indx_tbl_nm", "inds_cls_cd"]
    )
    return joined.select(
        F.lower("indx_tbl_nm").alias("table"),
        F.col("inds_cls_cd").alias("segment"),
        F.lower("indx_clmn_nm").alias("column_name"),
        F.col("statt_indx_id").alias("metric_id"),
        F.col("dim_id"),
        F.col("indx_calc_mode_cd").alias("mode"),
        F.col("layout"),
        F.col("run_segment"),
    ).distinct()


def fact_rules(resolved: DataFrame) -> DataFrame:
    """Resolved rules that read the metric facts."""
    return resolved.where(F.col("layout") == FACT_LAYOUT)


def attribute_rules(resolved: DataFrame) -> DataFrame:
    """Resolved rules that copy profile columns."""
    return resolved.where(F.col("layout") == ATTRIBUTE_LAYOUT)


def resolve_rule_windows(resolved: DataFrame) -> DataFrame:
    """Longest look-back in days per (metric_id, dim_id) over the fact rules."""
    return (
        fact_rules(resolved)
        .groupBy("metric_id", "dim_id")
        .agg(F.max(lookback_days(F.col("mode"))).alias("n_days"))
    )


def resolve_tag_rules(rules: RuleTables) -> DataFrame:
    """Tag mappings joined to algorithm type and parameters in sequence order.

    Mappings to unknown algorithms, or algorithms without parameters, drop
    out. Every distinct (name, tag, algorithm) is kept; names are lower-cased.
    """
    params = rules.params.groupBy("dsps_alg_id").agg(
        F.sort_array(F.collect_list(F.struct("rule_para_seq", "rule_para_value"))).alias("p")
    )
    return (
        rules.tag_mapping.join(rules.algs, "dsps_alg_id")
        .join(params, "dsps_alg_id")
        .select(
            F.lower("flat_clmn_nm").alias("name"),
            F.col("tag_ctgy_id").cast("int").alias("tag_id"),
            F.col("dsps_alg_id").alias("alg_id"),
            F.col("dsps_alg_type_cd").alias("alg_type"),
            F.col("p.rule_para_value").alias("params"),
        )
        .distinct()
    )


def _profile_columns(spark: SparkSession, read: TableSource, tables: list[str]) -> DataFrame:
    """(table, column) pairs, lower-cased, from the schemas of profile tables."""
    rows = []
    for name in tables:
        try:
            cols = read(name).columns
        except KeyError:  # how a source kept in a dictionary says that it has no such table
            cols = []
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
            cols = []  # a table that does not exist has no columns to offer
        rows.extend((name.lower(), c.lower()) for c in cols)
    return spark.createDataFrame(rows, "table string, column_name string")


def validate_metric_rules(spark: SparkSession, rules: RuleTables, read: TableSource) -> DataFrame:
    """Every metric rule that cannot take effect, with its first failing reason.

    Checks in order: inactive, unknown_mode, unregistered, unknown_column
    (attribute rule naming no column of its profile), unknown_measure (fact
    rule naming none of the nine measures).
    """
    registry = rules.tbl_info.select(
        "indx_cat_cd", "indx_tbl_nm", "inds_cls_cd", F.col("flat_mode_cd").alias("layout")
    ).dropDuplicates(["indx_cat_cd", "indx_tbl_nm", "inds_cls_cd"])
    profile_tables = [
        r[0]
        for r in registry.where(F.col("layout") == ATTRIBUTE_LAYOUT)
        .select("indx_tbl_nm").distinct().collect()
    ]
    known_cols = _profile_columns(spark, read, profile_tables).withColumn("col_known", F.lit(True))
    modes = rules.calc_modes.select("indx_calc_mode_cd").distinct().withColumn("mode_known", F.lit(True))
    measures = F.array(*[F.lit(m) for m in FACT_MEASURES])
    checked = (
        rules.flat_rules.join(modes, "indx_calc_mode_cd", "left")
        .join(rules.hint(registry), ["indx_cat_cd", "indx_tbl_nm", "inds_cls_cd"], "left")
        .join(
            rules.hint(known_cols),
            (F.lower(F.col("indx_tbl_nm")) == known_cols["table"])
            & (F.lower(F.col("indx_clmn_nm")) == known_cols["column_name"]),
            "left",
        )
    )
    reason = (
        F.when(F.coalesce(F.col("active_ind") != "1", F.lit(True)), "inactive")
        .when(F.col("mode_known").isNull(), "unknown_mode")
        .when(F.col("layout").isNull(), "unregistered")
        .when((F.col("layout") == ATTRIBUTE_LAYOUT) & F.col("col_known").isNull(), "unknown_column")
        .when(
            (F.col("layout") == FACT_LAYOUT)
            & ~F.array_contains(measures, F.lower(F.col("indx_clmn_nm"))),
            "unknown_measure",
        )
    )
    return (
        checked.select(*RULE_KEY, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def validate_tag_rules(rules: RuleTables) -> DataFrame:
    """Tag mappings that cannot produce tags or would fail a run, first reason.

    Checks in order: unknown_algorithm, no_parameters, null_parameter,
    unknown_type, then per type: bad_range (type 10: fewer than two
    parameters or a non-number), bad_step (type 40: not exactly three numbers
    with step > 0 and lo <= hi), missing_class (type 30: class not loaded).
    """
    params = rules.params.groupBy("dsps_alg_id").agg(
        F.sort_array(F.collect_list(F.struct("rule_para_seq", "rule_para_value"))).alias("p")
    ).select("dsps_alg_id", F.col("p.rule_para_value").alias("params"))
    classes = (
        rules.lookups.select(F.col("dsps_mapping_para_class").alias("lookup_class"))
        .distinct()
        .withColumn("class_known", F.lit(True))
    )
    algs = rules.algs.select("dsps_alg_id", "dsps_alg_type_cd").withColumn("alg_known", F.lit(True))
    df = (
        rules.tag_mapping.join(algs, "dsps_alg_id", "left")
        .join(params, "dsps_alg_id", "left")
        .withColumn("first_param", F.try_element_at(F.col("params"), F.lit(1)))
        .join(rules.hint(classes), F.col("first_param") == F.col("lookup_class"), "left")
    )
    n = F.coalesce(F.size("params"), F.lit(0))
    nums = F.transform("params", lambda p: parse_number(p))
    all_numeric = F.forall(nums, lambda x: x.isNotNull())
    lo, hi, step = (F.try_element_at(nums, F.lit(i)) for i in (1, 2, 3))
    typ = F.col("dsps_alg_type_cd")
    reason = (
        F.when(F.col("alg_known").isNull(), "unknown_algorithm")
        .when(n == 0, "no_parameters")
        .when(F.exists("params", lambda p: p.isNull()), "null_parameter")
        .when(~typ.isin(*IMPLEMENTED_TAG_TYPES) | typ.isNull(), "unknown_type")
        .when((typ == "10") & ((n < 2) | ~all_numeric), "bad_range")
        .when(
            (typ == "40") & ~((n == 3) & all_numeric & (step > 0) & (lo <= hi)),
            "bad_step",
        )
        .when((typ == "30") & F.col("class_known").isNull(), "missing_class")
    )
    return (
        df.select(
            "flat_clmn_nm", F.col("tag_ctgy_id").cast("int").alias("tag_ctgy_id"),
            "dsps_alg_id", reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )
