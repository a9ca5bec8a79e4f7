"""Scalar expressions: metric naming, value rendering, numeric parsing, keys.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Calculation modes: 10 value on the work date, 20 seven-day sum, 21 thirty-day sum.
MODE_SUFFIX = {"10": "current", "20": "sum7d", "21": "sum30d"}
# Days a mode looks back, the work date included; any other mode reads one day.
MODE_LOOKBACK_DAYS = {"10": 1, "20": 7, "21": 30}

# Values are parsed into this type before tagging. Scale 10 keeps every
# stored decimal exact; precision 38 leaves 28 integer digits.
NUMBER_TYPE = T.DecimalType(38, 10)


def _case(key: Column, mapping: dict, default) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def mode_suffix(mode: Column) -> Column:
    """Name suffix of a calculation mode; NULL for modes that emit nothing."""
    return _case(mode, MODE_SUFFIX, None)


def lookback_days(mode: Column) -> Column:
    """Scan look-back of a mode in days (1 for modes without a window)."""
    return _case(mode, MODE_LOOKBACK_DAYS, 1).cast("int")


def metric_name(dim_id: Column, metric_id: Column, measure: Column, mode: Column) -> Column:
    """``metric.<dim>.<metric>.<measure>.<suffix>`` in lower case."""
    return F.lower(
        F.concat(
            F.lit("metric."), dim_id, F.lit("."), metric_id, F.lit("."), measure,
            F.lit("."), mode_suffix(mode),
        )
    )


def measure_value(measure: Column, measures: Iterable[str], out_type: str = "decimal(18,2)") -> Column:
    """The fact column named by ``measure``; NULL and unknown names give 0."""
    expr = None
    for m in measures:
        hit = F.col(m)
        expr = F.when(measure == m, hit) if expr is None else expr.when(measure == m, hit)
    picked = expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)
    return F.coalesce(picked.cast(out_type), F.lit(0).cast(out_type))


def value_text(c: Column) -> Column:
    """Render a value as text: decimals keep their scale, integers no point."""
    return c.cast("string")


def parse_number(text: Column) -> Column:
    """Exact decimal value of text, or NULL when the text is not a number."""
    return text.try_cast(NUMBER_TYPE)


def two_digit(n: Column) -> Column:
    """An integer code with at least two digits ('01', '07', '100')."""
    digits = n.cast("string")  # formatting takes much longer
    return F.when(n >= 10, digits).when(n >= 0, F.concat(F.lit("0"), digits)).otherwise(F.format_string("%02d", n))


def row_key(entity_id: Column) -> Column:
    """16 upper-case hex digits of the id's 64-bit big-endian value."""
    return F.lpad(F.upper(F.hex(entity_id)), 16, "0")


def entity_from_row_key(key: Column) -> Column:
    """Inverse of :func:`row_key`: the signed 64-bit id of a hex row key."""
    return F.conv(key, 16, -10).cast("bigint")


def bit_of(entity_id: Column) -> Column:
    """The id's bit inside its 32-bit word, counted from the most significant bit."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.lit(31) - F.pmod(entity_id, F.lit(32)).cast("int")
    )
