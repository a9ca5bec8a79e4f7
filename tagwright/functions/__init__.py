"""Column expressions shared by the operators (all built-in, JVM-side)."""

from tagwright.functions.exprs import (
    MODE_LOOKBACK_DAYS,
    MODE_SUFFIX,
    NUMBER_TYPE,
    bit_of,
    entity_from_row_key,
    lookback_days,
    measure_value,
    metric_name,
    mode_suffix,
    parse_number,
    row_key,
    two_digit,
    value_text,
)

__all__ = [
    "MODE_LOOKBACK_DAYS",
    "MODE_SUFFIX",
    "NUMBER_TYPE",
    "bit_of",
    "entity_from_row_key",
    "lookback_days",
    "measure_value",
    "metric_name",
    "mode_suffix",
    "parse_number",
    "row_key",
    "two_digit",
    "value_text",
]
