"""Readers for facts, profiles and rule tables."""

from tagwright.sources.tables import (
    FACT_MEASURES,
    RuleTables,
    TableSource,
    bind_lower,
    catalog_source,
    fill_defaults,
    load_rule_tables,
    parquet_folder,
    scan_facts,
    scan_profile,
    scan_rule_table,
)

__all__ = [
    "FACT_MEASURES",
    "RuleTables",
    "TableSource",
    "bind_lower",
    "catalog_source",
    "fill_defaults",
    "load_rule_tables",
    "parquet_folder",
    "scan_facts",
    "scan_profile",
    "scan_rule_table",
]
