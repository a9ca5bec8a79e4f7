"""Profile attributes: segment membership, long-form flattening and the merge.

Attribute rules name profile columns. Only those columns are read (the list
of names is the one thing collected to the driver, so that Parquet reads just
them), rendered as text and turned into (entity_id, name, value) rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwright.operators.rules import attribute_rules
from tagwright.sources.tables import TableSource, scan_profile

# Membership flags of each segment in the cross-segment profile: a customer is
# a member when any of the segment's flags is 1. Other codes keep everyone.
SEGMENT_FLAGS = {
    "1100": ("estate_purc_inte_ind", "estate_purc_ind"),
    "2000": ("lodger_ind",),
    "3110": ("sport_user_ind",),
    "7020": ("hd_fax_usr_ind",),
}

# Merge priority by source: common profile over segment profile over facts.
PRIORITY_FACTS, PRIORITY_SEGMENT, PRIORITY_COMMON = 1, 2, 3

LONG_SCHEMA = "run_segment string, entity_id bigint, name string, value string, priority int"
SHARED_SCHEMA = "run_segments array<string>, entity_id bigint, name string, value string"

Hint = Callable[[DataFrame], DataFrame]


def membership(segment: str, flags: Mapping[str, tuple[str, ...]] = SEGMENT_FLAGS) -> Column:
    """Predicate of segment membership; NULL flags count as not 1."""
    names = flags.get(segment)
    if not names:
        return F.lit(True)
    cond = None
    for n in names:
        c = F.coalesce(F.col(n) == 1, F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def filter_segment(profile: DataFrame, segment: str, flags: Mapping[str, tuple[str, ...]] = SEGMENT_FLAGS) -> DataFrame:
    """Rows of the cross-segment profile whose customer belongs to ``segment``."""
    return profile.where(membership(segment, flags))


def render_attribute(c: Column, dtype: T.DataType) -> Column:
    """Attribute text: numbers with NULL as 0 (decimals keep their scale), other values as stored."""
    if isinstance(dtype, T.NumericType):
        return F.coalesce(c, F.lit(0).cast(dtype)).cast("string")
    return c.cast("string")


def flatten_table(profile: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Long form (entity_id, name, value) of the chosen columns of one profile.

    ``columns`` are matched case-insensitively; unknown ones are ignored.
    NULL and empty strings give no row; NULL numbers give 0.
    """
    by_lower = {f.name.lower(): f for f in profile.schema.fields}
    chosen = sorted({c.lower() for c in columns if c.lower() in by_lower and c.lower() != "entity_id"})
    if not chosen:
        return profile.sparkSession.createDataFrame([], "entity_id bigint, name string, value string")
    pairs = [
        F.struct(
            F.lit(f"{table}.{c}").alias("name"),
            render_attribute(F.col(f"`{by_lower[c].name}`"), by_lower[c].dataType).alias("value"),
        )
        for c in chosen
    ]
    return (
        profile.select("entity_id", F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
    )


def greatest_texts(profile: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per customer with the chosen columns as text; of repeated rows, the greatest text of each column."""
    wanted = {c.lower() for c in columns}
    texts = [
        F.max(render_attribute(F.col(f"`{f.name}`"), f.dataType)).alias(f.name)
        for f in profile.schema.fields
        if f.name.lower() in wanted and f.name != "entity_id"
    ]
    return profile.groupBy("entity_id").agg(*texts) if texts else profile.select("entity_id")


def flatten_attributes(
    read: TableSource,
    resolved: DataFrame,
    hint: Hint,
    tables: Iterable[str] | None = None,
    distinct: bool = True,
    greatest: bool = False,
) -> DataFrame:
    """Long-form attributes of every run segment from the attribute rules.

    Each rule applies to the table it names. Rules whose registry segment is
    '' come from the common profile (merge priority 3), the rest from the
    segment's own profile (priority 2). Output: run_segment, entity_id, name,
    value, priority. With ``greatest``, only the row that :func:`merge_metrics` would
    choose of a customer's values of one column; profile rows are reduced for it before
    they are flattened.
    """
    rules = attribute_rules(resolved)
    if tables is not None:
        rules = rules.where(F.col("table").isin(*list(tables)))
    wanted: dict[str, set[str]] = {}
    for r in rules.select("table", "column_name").distinct().collect():
        wanted.setdefault(r["table"], set()).add(r["column_name"])
    spark = resolved.sparkSession
    if not wanted:
        return spark.createDataFrame([], LONG_SCHEMA)
    reduce_rows = greatest_texts if greatest else lambda profile, columns: profile
    parts = [flatten_table(reduce_rows(scan_profile(read(t)), cols), t, cols) for t, cols in sorted(wanted.items())]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    routes = rules.select(
        F.concat("table", F.lit("."), "column_name").alias("name"),
        "run_segment",
        F.when(F.col("segment") == "", PRIORITY_COMMON).otherwise(PRIORITY_SEGMENT).alias("priority"),
    ).distinct()
    if greatest:
        routes = routes.groupBy("name", "run_segment").agg(F.max("priority").alias("priority"))
    out = long.join(hint(routes), "name").select(
        "run_segment", "entity_id", "name", "value", F.col("priority").cast("int")
    )
    return out.distinct() if distinct else out


def attribute_routes(resolved: DataFrame) -> dict[tuple[str, str], list[str]]:
    """The profile columns of the attribute rules, as (table, column), with the run segments that read them."""
    routes: dict[tuple[str, str], list[str]] = {}
    for r in attribute_rules(resolved).select("table", "column_name", "run_segment").distinct().collect():
        routes.setdefault((r["table"], r["column_name"]), []).append(r["run_segment"])
    return routes


def names_collide(routes: Iterable[tuple[str, str]]) -> bool:
    """Whether two columns, or a column and a fact metric, may give values of one name."""
    names = [f"{table}.{column}" for table, column in routes]
    return len(set(names)) < len(names) or any(name.startswith("metric.") for name in names)


def customer_attributes(
    read: TableSource, spark: SparkSession, routes: Mapping[tuple[str, str], list[str]], keep: Hint = lambda df: df
) -> DataFrame:
    """One row per customer and attribute: run_segments, entity_id, name, value.

    All segments that read a column share its row. Of a customer's repeated profile rows
    the greatest value text wins. They are reduced before they are flattened, so there is
    one row to sort for each profile row and not one for each attribute. ``keep`` may
    persist these reduced rows, which take far less room than the attributes.
    """
    parts = []
    for table in sorted({table for table, _ in routes}):
        profile = scan_profile(read(table))
        types = {f.name: f.dataType for f in profile.schema.fields if f.name != "entity_id"}
        chosen = sorted(column for t, column in routes if t == table and column in types)
        if not chosen:
            continue
        texts = [F.max(render_attribute(F.col(f"`{c}`"), types[c])).alias(c) for c in chosen]
        pairs = [
            F.struct(
                F.array(*[F.lit(s) for s in sorted(routes[table, c])]).alias("run_segments"),
                F.lit(f"{table}.{c}").alias("name"),
                F.col(f"`{c}`").alias("value"),
            )
            for c in chosen
        ]
        long = keep(profile.groupBy("entity_id").agg(*texts)).select("entity_id", F.inline(F.array(*pairs)))
        parts.append(long.where(F.col("value") != "").select("run_segments", "entity_id", "name", "value"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], SHARED_SCHEMA)


def per_segment(shared: DataFrame) -> DataFrame:
    """Rows that segments share, repeated for each of their ``run_segments``."""
    return shared.withColumn("run_segment", F.explode("run_segments")).drop("run_segments")


def of_segment(shared: DataFrame, segment: str) -> DataFrame:
    """The shared rows of one segment, as if no other had them."""
    return shared.where(F.array_contains("run_segments", segment)).withColumn("run_segments", F.array(F.lit(segment)))


def common_attributes(attrs: DataFrame) -> DataFrame:
    return attrs.where(F.col("priority") == PRIORITY_COMMON)


def segment_attributes(attrs: DataFrame) -> DataFrame:
    return attrs.where(F.col("priority") == PRIORITY_SEGMENT)


def attach_dates(df: DataFrame, dates: Iterable) -> DataFrame:
    """Repeat date-independent rows for each work date (``as_of`` column)."""
    ds = list(dates)
    if len(ds) == 1:
        return df.withColumn("as_of", F.lit(ds[0]))
    return df.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in ds])))


def merge_metrics(metrics: DataFrame, attrs: DataFrame, dates: Iterable, rivals: bool = True) -> DataFrame:
    """One value per (run_segment, as_of, entity_id, name) over all sources.

    Customers found in only one input survive. On equal keys the common
    profile beats the segment profile, which beats fact metrics; within one
    source the greatest value text wins. Rows are sorted by the customer first,
    which tells most of them apart at once. Without ``rivals``, that is if no two rows
    can have the same keys, nothing is compared and so nothing is sorted.
    """
    facts_part = metrics.select(
        "run_segment", "as_of", "entity_id", "name", "value", F.lit(PRIORITY_FACTS).alias("priority")
    )
    attr_part = attach_dates(attrs, dates).select(
        "run_segment", "as_of", "entity_id", "name", "value", "priority"
    )
    both = facts_part.unionByName(attr_part)
    if not rivals:
        return both.drop("priority")
    return (
        both.groupBy("entity_id", "as_of", "name", "run_segment")
        .agg(F.max_by("value", F.struct("priority", "value")).alias("value"))
        .select("run_segment", "as_of", "entity_id", "name", "value")
    )
