"""tagwright: rule-driven customer metrics, profiles and tags on Spark.

From daily metric facts, wide customer profiles and a handful of rule tables,
tagwright computes current and trailing 7- and 30-day metrics, merges them with
rule-selected profile attributes into one long-form value set per customer,
turns values into tags (ranges, fixed steps, lookups) and publishes the result
as upsertable wide-column cells, per-tag-value bitmaps and reports.

Every operator is a plain function from DataFrames to DataFrames; rules are
data, the work date is an argument, and nothing about a particular segment,
table or column list is built in.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
