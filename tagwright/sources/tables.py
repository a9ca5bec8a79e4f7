"""Scans of the raw inputs: metric facts, wide profiles and rule tables.

Inputs are bound by column name, ignoring case, so stored column order and
capitalisation do not matter. Customer ids are stored as text and parsed to
64-bit integers; a non-numeric id fails the job instead of silently becoming
another customer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TableSource = Callable[[str], DataFrame]

# The nine upstream measures of a metric fact, in stored column order.
FACT_MEASURES = (
    "day_indx_val",
    "month_indx_val",
    "quarter_indx_val",
    "year_indx_val",
    "accm_indx_val",
    "rec_60d_indx_val",
    "rec_90d_indx_val",
    "rec_180d_indx_val",
    "rec_360d_indx_val",
)

# Output column order of a fact scan.
FACT_COLUMNS = (
    "entity_id",
    "stat_date",
    "statt_dt_typ_cd",
    "dim_id",
    "metric_id",
    *FACT_MEASURES,
    "data_date",
    "segment",
)

DATE_FORMAT = "yyyy-MM-dd"

# Rule tables a job reads, by role.
RULE_TABLE_NAMES = {
    "flat_rules": "flat_rules",
    "calc_modes": "calc_modes",
    "tbl_info": "indx_tbl_info",
    "tag_mapping": "tag_mapping",
    "algs": "dsps_algs",
    "params": "dsps_params",
    "lookups": "dsps_lookups",
}

# A rule table larger than this is not broadcast; joins fall back to shuffles.
MAX_BROADCAST_RULE_ROWS = 200_000


def parquet_folder(spark: SparkSession, folder: str) -> TableSource:
    """Table source reading ``<folder>/<name>.parquet``."""

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return read


def catalog_source(spark: SparkSession, database: str | None = None) -> TableSource:
    """Table source reading catalog tables, optionally from one database."""

    def read(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}" if database else name)

    return read


def bind_lower(df: DataFrame) -> DataFrame:
    """Rename every column to lower case so later code binds by name only."""
    names = df.columns
    lowered = [c.lower() for c in names]
    return df if lowered == names else df.toDF(*lowered)


def parse_customer_id(id_col: Column, label: str = "customer id") -> Column:
    """Parse an id stored as text to bigint; non-numeric text fails the job."""
    parsed = id_col.try_cast("bigint")
    return F.when(id_col.isNull(), F.lit(None).cast("bigint")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"non-numeric {label}: '"), id_col, F.lit("'"))),
    ).otherwise(parsed)


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; unparseable text becomes NULL."""
    return F.try_to_date(text, DATE_FORMAT)


def scan_facts(raw: DataFrame) -> DataFrame:
    """Typed metric facts with a parsed customer id.

    Drops rows without an id, parses ``statt_dt``/``data_dt`` to dates and
    renames the keys to ``dim_id``/``metric_id``/``segment``. Measures keep
    their values, NULLs included; exact repeats are kept.
    """
    df = bind_lower(raw)
    return df.where(F.col("gu_indv_id").isNotNull()).select(
        parse_customer_id(F.col("gu_indv_id")).alias("entity_id"),
        parse_date(F.col("statt_dt")).alias("stat_date"),
        F.col("statt_dt_typ_cd"),
        F.col("prod_grp_id").alias("dim_id"),
        F.col("statt_indx_id").alias("metric_id"),
        *[F.col(m) for m in FACT_MEASURES],
        parse_date(F.col("data_dt")).alias("data_date"),
        F.col("inds_cls_cd").alias("segment"),
    )


def scan_profile(raw: DataFrame, id_col: str = "gu_indv_id") -> DataFrame:
    """A wide profile keyed by parsed ``entity_id``; rows without id dropped.

    Every other column keeps its stored type and value (NULLs, empty strings,
    blanks and Unicode unchanged); repeated ids are kept.
    """
    df = bind_lower(raw)
    key = id_col.lower()
    return (
        df.where(F.col(key).isNotNull())
        .select(parse_customer_id(F.col(key)).alias("entity_id"), "*")
        .drop(key)
    )


def default_for(dtype: T.DataType) -> Column | None:
    """The fill value for a NULL of ``dtype``: 0 for numbers, '' for text."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.NumericType,)):
        return F.lit(0).cast(dtype)
    return None


def fill_defaults(df: DataFrame, exclude: Iterable[str] = ("entity_id",)) -> DataFrame:
    """Replace NULL numbers by 0 of their own type and NULL strings by ''."""
    skip = {c.lower() for c in exclude}
    cols = []
    for field in df.schema.fields:
        fill = None if field.name.lower() in skip else default_for(field.dataType)
        c = F.col(f"`{field.name}`")
        cols.append(F.coalesce(c, fill).alias(field.name) if fill is not None else c)
    return df.select(cols)


def scan_rule_table(
    spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Load a rule table from any Spark source (file path, or JDBC via options).

    With ``fmt='jdbc'`` the options carry ``url``, ``dbtable`` and credentials;
    otherwise ``source`` is a path. Columns come back lower-cased and unchanged.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load() if fmt == "jdbc" else reader.load(source)
    return bind_lower(df)


@dataclass(frozen=True)
class RuleTables:
    """The seven rule tables of a run, lower-cased, with a broadcast decision.

    ``small`` is established once when the tables are read: all later rule
    sides (resolved rules, windows, tag rules, lookups) are bounded by their
    sizes, so they may be broadcast without further checks. ``digest`` stands for
    the contents of all tables; tables changed afterwards must not keep it.
    """

    flat_rules: DataFrame
    calc_modes: DataFrame
    tbl_info: DataFrame
    tag_mapping: DataFrame
    algs: DataFrame
    params: DataFrame
    lookups: DataFrame
    small: bool = True
    digest: str | None = None

    def hint(self, df: DataFrame) -> DataFrame:
        """Broadcast a rule-derived side when the rule tables are proven small."""
        return F.broadcast(df) if self.small else df


def load_rule_tables(
    read: TableSource,
    names: dict[str, str] | None = None,
    max_rows: int = MAX_BROADCAST_RULE_ROWS,
) -> RuleTables:
    """Read the rule tables through ``read``, all at the same time.

    Their rows are kept in memory, unless one of them has more than ``max_rows``. Then all
    stay as they are stored, and joins with them are planned as with any other table.
    """
    names = {**RULE_TABLE_NAMES, **(names or {})}

    def fetch(name: str) -> tuple[DataFrame, pa.Table]:
        df = bind_lower(read(name))
        return df, df.limit(max_rows + 1).toArrow()

    with ThreadPoolExecutor(len(names)) as pool:
        fetched = dict(zip(names, pool.map(fetch, names.values())))
    if any(len(rows) > max_rows for _, rows in fetched.values()):
        return RuleTables(small=False, **{role: df for role, (df, _) in fetched.items()})
    tables = {role: df.sparkSession.createDataFrame(rows, df.schema) for role, (df, rows) in fetched.items()}
    digest = hashlib.sha256()
    for role, (_, rows) in fetched.items():
        digest.update(role.encode())
        for batch in rows.to_batches():
            digest.update(batch.serialize())
    return RuleTables(small=True, digest=digest.hexdigest(), **tables)
