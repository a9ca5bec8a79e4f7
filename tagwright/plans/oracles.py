"""DuckDB statements that state what the standard jobs return, to test them.

Each ``*_SQL`` constant is a complete statement over the source tables
registered as views under their own names, for the standard parameters of
:mod:`tagwright.plans.jobs` (work date 2026-12-28, category '0', segment
'2000'). They are written independently of the Spark code: plain joins,
window functions and list lambdas, with decimals scaled to integers where
DuckDB would otherwise divide in floating point.
"""

from __future__ import annotations

_RESOLVED = """
resolved AS (
  SELECT DISTINCT lower(r.indx_tbl_nm) AS tbl, r.inds_cls_cd AS segment, lower(r.indx_clmn_nm) AS column_name,
         r.statt_indx_id AS metric_id, r.dim_id, r.indx_calc_mode_cd AS mode, t.flat_mode_cd AS layout
  FROM flat_rules r
  JOIN (SELECT DISTINCT indx_calc_mode_cd FROM calc_modes) m ON m.indx_calc_mode_cd = r.indx_calc_mode_cd
  JOIN indx_tbl_info t ON t.indx_cat_cd = r.indx_cat_cd AND t.indx_tbl_nm = r.indx_tbl_nm
                      AND t.inds_cls_cd = r.inds_cls_cd
  WHERE r.active_ind = '1' AND r.indx_cat_cd = '0' AND t.inds_cls_cd IN ('', '2000')
)"""

_FACTS = """
facts AS (
  SELECT CAST(gu_indv_id AS BIGINT) AS entity_id, CAST(statt_dt AS DATE) AS stat_date,
         CAST(data_dt AS DATE) AS data_date, prod_grp_id AS dim_id, statt_indx_id AS metric_id, *
  FROM indx_facts WHERE gu_indv_id IS NOT NULL
)"""

_JOINED = """
fact_rules AS (
  SELECT DISTINCT dim_id, metric_id, column_name AS measure, mode FROM resolved
  WHERE layout = '20' AND mode IN ('10', '20', '21')
),
joined AS (
  SELECT f.entity_id, f.stat_date, f.data_date, r.mode,
         lower('metric.' || r.dim_id || '.' || r.metric_id || '.' || r.measure || '.' ||
               CASE r.mode WHEN '10' THEN 'current' WHEN '20' THEN 'sum7d' ELSE 'sum30d' END) AS name,
         COALESCE(CASE r.measure
           WHEN 'day_indx_val' THEN f.day_indx_val WHEN 'month_indx_val' THEN f.month_indx_val
           WHEN 'quarter_indx_val' THEN f.quarter_indx_val WHEN 'year_indx_val' THEN f.year_indx_val
           WHEN 'accm_indx_val' THEN f.accm_indx_val WHEN 'rec_60d_indx_val' THEN f.rec_60d_indx_val
           WHEN 'rec_90d_indx_val' THEN f.rec_90d_indx_val WHEN 'rec_180d_indx_val' THEN f.rec_180d_indx_val
           WHEN 'rec_360d_indx_val' THEN f.rec_360d_indx_val END, CAST(0 AS DECIMAL(18,2))) AS v
  FROM facts f JOIN fact_rules r ON f.dim_id = r.dim_id AND f.metric_id = r.metric_id
)"""

def _dates(*days: str) -> str:
    rows = ", ".join(f"(DATE '{d}')" for d in days)
    return f"\ndates AS (SELECT * FROM (VALUES {rows}) t(as_of))"


_METRICS = """
current_rows AS (
  SELECT as_of, entity_id, name, CAST(v AS VARCHAR) AS value FROM (
    SELECT d.as_of, j.*, row_number() OVER (PARTITION BY d.as_of, entity_id, name ORDER BY data_date DESC, v DESC) AS rn
    FROM joined j JOIN dates d ON j.stat_date = d.as_of WHERE mode = '10') WHERE rn = 1
),
sum_rows AS (
  SELECT d.as_of, entity_id, name, CAST(SUM(v) AS VARCHAR) AS value FROM joined j JOIN dates d
    ON j.stat_date <= d.as_of AND j.stat_date > d.as_of - CASE j.mode WHEN '20' THEN 7 ELSE 30 END
  WHERE mode IN ('20', '21')
  GROUP BY d.as_of, entity_id, name
),
metrics AS (SELECT * FROM current_rows UNION ALL SELECT * FROM sum_rows)"""


def _flatten(table: str) -> str:
    return f"""
long_{table} AS (
  UNPIVOT (
    SELECT CAST(gu_indv_id AS BIGINT) AS entity_id,
           COALESCE(CAST(COLUMNS(* EXCLUDE (gu_indv_id)) AS VARCHAR),
                    CASE WHEN typeof(COLUMNS(* EXCLUDE (gu_indv_id))) LIKE 'DECIMAL%' THEN '0.00'
                         WHEN typeof(COLUMNS(* EXCLUDE (gu_indv_id))) IN ('TINYINT','SMALLINT','INTEGER','BIGINT')
                         THEN '0' END)
    FROM {table} WHERE gu_indv_id IS NOT NULL
  ) ON COLUMNS(* EXCLUDE (entity_id)) INTO NAME col VALUE value
),
attr_{table} AS (
  SELECT DISTINCT l.entity_id, '{table}.' || lower(l.col) AS name, l.value
  FROM long_{table} l
  JOIN (SELECT DISTINCT column_name FROM resolved WHERE layout = '10' AND tbl = '{table}'
        AND segment = CASE WHEN '{table}' = 'cust_common' THEN '' ELSE '2000' END) r
    ON lower(l.col) = r.column_name
  WHERE l.value <> ''
)"""


_MERGED = (
    _flatten("cust_common")
    + ","
    + _flatten("cust_hotel")
    + """,
merged AS (
  SELECT as_of, entity_id, name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, entity_id, name ORDER BY priority DESC, value DESC) AS rn FROM (
      SELECT as_of, entity_id, name, value, 1 AS priority FROM metrics
      UNION ALL SELECT d.as_of, entity_id, name, value, 2 FROM attr_cust_hotel, dates d
      UNION ALL SELECT d.as_of, entity_id, name, value, 3 FROM attr_cust_common, dates d)) WHERE rn = 1
)"""
)
_TAGS = """
params AS (
  SELECT dsps_alg_id, list(rule_para_value ORDER BY rule_para_seq) AS params FROM dsps_params GROUP BY dsps_alg_id
),
tag_rules AS (
  SELECT DISTINCT lower(m.flat_clmn_nm) AS name, m.tag_ctgy_id AS tag_id, m.dsps_alg_id AS alg_id,
         a.dsps_alg_type_cd AS alg_type, p.params
  FROM tag_mapping m JOIN dsps_algs a ON a.dsps_alg_id = m.dsps_alg_id
  JOIN params p ON p.dsps_alg_id = m.dsps_alg_id
),
classes AS (SELECT DISTINCT dsps_mapping_para_class AS cls FROM dsps_lookups),
cand AS (
  SELECT g.as_of, g.entity_id, g.name, 'ctgy_' || CAST(r.tag_id AS VARCHAR) AS tag_name, r.alg_type, r.tag_id, r.params,
         g.value, TRY_CAST(g.value AS DECIMAL(38,10)) AS num
  FROM merged g JOIN tag_rules r ON r.name = g.name
),
evaluated AS (
  SELECT c.as_of, c.entity_id, c.name, c.tag_name, c.alg_type,
    CASE
      WHEN c.alg_type IN ('10', '40') AND c.num IS NULL THEN 'Not numeric -> ' || c.value
      WHEN c.alg_type = '10' THEN CAST(c.tag_id AS VARCHAR) || printf('%02d', COALESCE(
          list_max(list_filter(range(1, len(c.params) // 2 + 1),
            lambda i: TRY_CAST(c.params[2 * i - 1] AS DECIMAL(38,10)) < c.num
                 AND c.num <= TRY_CAST(c.params[2 * i] AS DECIMAL(38,10)))),
          len(c.params) // 2 + 1))
      WHEN c.alg_type = '40' THEN
        CASE WHEN c.num >= TRY_CAST(c.params[1] AS DECIMAL(38,10)) AND c.num <= TRY_CAST(c.params[2] AS DECIMAL(38,10))
                  AND TRY_CAST(c.params[3] AS DECIMAL(38,10)) > 0
             THEN CAST(c.tag_id AS VARCHAR) || printf('%02d',
                  CAST((c.num - TRY_CAST(c.params[1] AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)
                  // CAST(TRY_CAST(c.params[3] AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))
             ELSE 'Out of bound -> ' || c.value END
      WHEN c.alg_type = '30' THEN
        CASE WHEN k.cls IS NULL THEN 'Missing mapping class ' || COALESCE(c.params[1], 'null')
             WHEN l.dsps_mapping_para_key IS NULL THEN 'Missing value for key ' || c.value
             ELSE CAST(c.tag_id AS VARCHAR) || COALESCE(l.dsps_mapping_para_value, 'null') END
      ELSE 'Unknown dsps type of ' || c.alg_type
    END AS tag_value,
    CASE
      WHEN c.alg_type IN ('10', '40') AND c.num IS NULL THEN 'not_numeric'
      WHEN c.alg_type = '10' THEN 'ok'
      WHEN c.alg_type = '40' THEN
        CASE WHEN c.num >= TRY_CAST(c.params[1] AS DECIMAL(38,10)) AND c.num <= TRY_CAST(c.params[2] AS DECIMAL(38,10))
                  AND TRY_CAST(c.params[3] AS DECIMAL(38,10)) > 0 THEN 'ok' ELSE 'out_of_bound' END
      WHEN c.alg_type = '30' THEN
        CASE WHEN k.cls IS NULL THEN 'missing_class' WHEN l.dsps_mapping_para_key IS NULL THEN 'missing_key' ELSE 'ok' END
      ELSE 'unknown_type'
    END AS status
  FROM cand c
  LEFT JOIN classes k ON c.alg_type = '30' AND k.cls = c.params[1]
  LEFT JOIN dsps_lookups l ON c.alg_type = '30' AND l.dsps_mapping_para_class = c.params[1]
                          AND l.dsps_mapping_para_key = c.value
),
tags AS (
  SELECT as_of, entity_id, tag_name, tag_value, status FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, entity_id, tag_name ORDER BY name DESC, tag_value DESC) AS rn
    FROM evaluated) WHERE rn = 1
)"""



def _with(*days: str, merged: bool = False, tags: bool = False) -> str:
    """The shared CTEs for the given work dates, up to the merged or tag set."""
    parts = [_RESOLVED, _FACTS, _JOINED, _dates(*days), _METRICS]
    if merged or tags:
        parts.append(_MERGED)
    if tags:
        parts.append(_TAGS)
    return "WITH " + ",".join(parts)


_NEW, _OLD = "2026-12-28", "2026-12-21"
_ONE = _with(_NEW)
_ONE_MERGED = _with(_NEW, merged=True)
_ONE_TAGS = _with(_NEW, tags=True)

RESOLVE_METRIC_RULES_SQL = (
    "WITH " + _RESOLVED + """
SELECT tbl AS "table", segment, column_name, metric_id, dim_id, mode, layout FROM resolved"""
)

RESOLVE_RULE_WINDOWS_SQL = (
    "WITH " + _RESOLVED + """
SELECT metric_id, dim_id, CAST(max(CASE mode WHEN '21' THEN 30 WHEN '20' THEN 7 ELSE 1 END) AS INTEGER) AS n_days
FROM resolved WHERE layout = '20' GROUP BY metric_id, dim_id"""
)

_SCANNED_COLUMNS = """f.entity_id, f.stat_date, f.statt_dt_typ_cd, f.dim_id, f.metric_id, f.day_indx_val,
       f.month_indx_val, f.quarter_indx_val, f.year_indx_val, f.accm_indx_val, f.rec_60d_indx_val,
       f.rec_90d_indx_val, f.rec_180d_indx_val, f.rec_360d_indx_val, f.data_date, f.inds_cls_cd AS segment"""

SCAN_RULE_FACTS_SQL = (
    "WITH " + _RESOLVED + "," + _FACTS + """,
windows AS (
  SELECT metric_id, dim_id, max(CASE mode WHEN '21' THEN 30 WHEN '20' THEN 7 ELSE 1 END) AS n_days
  FROM resolved WHERE layout = '20' GROUP BY metric_id, dim_id
)
SELECT """ + _SCANNED_COLUMNS + """
FROM facts f
WHERE EXISTS (SELECT 1 FROM windows w WHERE w.metric_id = f.metric_id AND w.dim_id = f.dim_id
              AND f.stat_date > DATE '2026-12-28' - CAST(w.n_days AS INTEGER) AND f.stat_date <= DATE '2026-12-28')"""
)

SCAN_FACTS_SQL = "WITH " + _FACTS + "\nSELECT " + _SCANNED_COLUMNS + " FROM facts f"

SCAN_RULE_TABLE_SQL = "SELECT * FROM flat_rules"


def _scan_profile_sql(table: str) -> str:
    return f"SELECT CAST(gu_indv_id AS BIGINT) AS entity_id, * EXCLUDE (gu_indv_id) FROM {table} WHERE gu_indv_id IS NOT NULL"


SCAN_PROFILE_COMMON_SQL = _scan_profile_sql("cust_common")
SCAN_PROFILE_ESTATE_SQL = _scan_profile_sql("cust_estate")
SCAN_PROFILE_HOTEL_SQL = _scan_profile_sql("cust_hotel")
SCAN_PROFILE_SOCCER_SQL = _scan_profile_sql("cust_soccer")

FILTER_SEGMENT_SQL = """
SELECT CAST(gu_indv_id AS BIGINT) AS entity_id, data_dt FROM cust_common
WHERE gu_indv_id IS NOT NULL AND (estate_purc_inte_ind = 1 OR estate_purc_ind = 1)"""

JOIN_METRIC_RULES_SQL = (
    "WITH " + _RESOLVED + "," + _FACTS + """
SELECT f.entity_id, f.stat_date, f.data_date, f.dim_id, f.metric_id, r.column_name AS measure, r.mode
FROM facts f JOIN (SELECT DISTINCT dim_id, metric_id, column_name, mode FROM resolved WHERE layout = '20') r
  ON f.dim_id = r.dim_id AND f.metric_id = r.metric_id"""
)

SELECT_MEASURE_SQL = (
    "WITH " + _RESOLVED + "," + _FACTS + """
SELECT f.entity_id, f.dim_id, f.metric_id, r.column_name AS measure, r.mode,
       COALESCE(CASE r.column_name
         WHEN 'day_indx_val' THEN f.day_indx_val WHEN 'month_indx_val' THEN f.month_indx_val
         WHEN 'quarter_indx_val' THEN f.quarter_indx_val WHEN 'year_indx_val' THEN f.year_indx_val
         WHEN 'accm_indx_val' THEN f.accm_indx_val WHEN 'rec_60d_indx_val' THEN f.rec_60d_indx_val
         WHEN 'rec_90d_indx_val' THEN f.rec_90d_indx_val WHEN 'rec_180d_indx_val' THEN f.rec_180d_indx_val
         WHEN 'rec_360d_indx_val' THEN f.rec_360d_indx_val END, CAST(0 AS DECIMAL(18,2))) AS v
FROM facts f JOIN (SELECT DISTINCT dim_id, metric_id, column_name, mode FROM resolved WHERE layout = '20') r
  ON f.dim_id = r.dim_id AND f.metric_id = r.metric_id
WHERE f.stat_date = DATE '2026-12-28'"""
)

NAME_METRICS_SQL = (
    "WITH " + _RESOLVED + "," + _FACTS + "," + _JOINED + """
SELECT DISTINCT r.dim_id, r.metric_id, r.measure, r.mode,
       lower('metric.' || r.dim_id || '.' || r.metric_id || '.' || r.measure || '.' ||
             CASE r.mode WHEN '10' THEN 'current' WHEN '20' THEN 'sum7d' ELSE 'sum30d' END) AS name
FROM fact_rules r WHERE EXISTS (SELECT 1 FROM facts f WHERE f.dim_id = r.dim_id AND f.metric_id = r.metric_id)"""
)

COMPUTE_METRICS_SQL = _ONE + "\nSELECT entity_id, name, value FROM metrics"
METRIC_CURRENT_SQL = _ONE + "\nSELECT entity_id, name, value FROM current_rows"
METRIC_TRAILING_SUM_SQL = _ONE + "\nSELECT entity_id, name, value FROM sum_rows"
INCREMENTAL_TRAILING_SUMS_SQL = METRIC_TRAILING_SUM_SQL
STREAM_FACT_METRICS_SQL = COMPUTE_METRICS_SQL
PIVOT_METRICS_SQL = _ONE + """
SELECT entity_id, map_from_entries(list(struct_pack(k := name, v := value))) AS metrics,
       CAST(count(*) AS INTEGER) AS n_metrics
FROM metrics GROUP BY entity_id"""
PREVIEW_STAGE_SQL = _ONE + """
SELECT entity_id, name, value, (SELECT count(*) FROM metrics) AS total_rows
FROM metrics ORDER BY entity_id, name LIMIT 100"""
TOP_CUSTOMERS_PER_METRIC_SQL = _ONE + """
SELECT name, CAST(rank AS INTEGER) AS rank, entity_id, value FROM (
  SELECT name, entity_id, CAST(value AS DECIMAL(28,2)) AS value,
         row_number() OVER (PARTITION BY name ORDER BY CAST(value AS DECIMAL(28,2)) DESC, entity_id) AS rank
  FROM metrics WHERE name LIKE '%.sum30d') WHERE rank <= 10"""
UNUSED_METRIC_RULES_SQL = _ONE + """
SELECT DISTINCT dim_id, metric_id, measure, mode,
       lower('metric.' || dim_id || '.' || metric_id || '.' || measure || '.' ||
             CASE mode WHEN '10' THEN 'current' WHEN '20' THEN 'sum7d' ELSE 'sum30d' END) AS name
FROM fact_rules r
WHERE lower('metric.' || dim_id || '.' || metric_id || '.' || measure || '.' ||
            CASE mode WHEN '10' THEN 'current' WHEN '20' THEN 'sum7d' ELSE 'sum30d' END)
      NOT IN (SELECT name FROM metrics)"""
DAILY_TRAILING_SUMS_SQL = (
    "WITH " + ",".join([_RESOLVED, _FACTS, _JOINED]) + """,
dates AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2026-10-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d))
SELECT d.as_of, entity_id, name, CAST(SUM(v) AS VARCHAR) AS value FROM joined j JOIN dates d
  ON j.stat_date <= d.as_of AND j.stat_date > d.as_of - CASE j.mode WHEN '20' THEN 7 ELSE 30 END
WHERE mode IN ('20', '21') GROUP BY d.as_of, entity_id, name"""
)

FLATTEN_COMMON_ATTRIBUTES_SQL = (
    "WITH " + _RESOLVED + "," + _flatten("cust_common") + "\nSELECT entity_id, name, value FROM attr_cust_common"
)
FLATTEN_SEGMENT_ATTRIBUTES_SQL = (
    "WITH " + _RESOLVED + "," + _flatten("cust_hotel") + "\nSELECT entity_id, name, value FROM attr_cust_hotel"
)
MERGE_METRICS_SQL = _ONE_MERGED + "\nSELECT entity_id, name, value FROM merged"
METRIC_COVERAGE_SQL = _ONE_MERGED + """
SELECT name, count(DISTINCT entity_id) AS n_customers, count(TRY_CAST(value AS DECIMAL(38,10))) AS n_numeric,
       CAST(min(TRY_CAST(value AS DECIMAL(38,10))) AS DECIMAL(38,2)) AS min_value,
       CAST(max(TRY_CAST(value AS DECIMAL(38,10))) AS DECIMAL(38,2)) AS max_value
FROM merged GROUP BY name"""
EXPORT_BATCHED_SQL = _ONE_MERGED + "\nSELECT count(DISTINCT entity_id) AS n_entities, count(*) AS n_entries FROM merged"

_ROW_KEY = "lpad(upper(to_hex(entity_id)), 16, '0')"
UPSERT_CELLS_SQL = _with(_OLD, _NEW, merged=True) + f"""
SELECT {_ROW_KEY} AS row_key, 'cf' AS family, name AS qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, name ORDER BY as_of DESC) AS rn FROM merged) WHERE rn = 1"""
READ_CELLS_PROFILE_SQL = _with(_OLD, _NEW, merged=True) + """
SELECT entity_id, name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, name ORDER BY as_of DESC) AS rn FROM merged) WHERE rn = 1"""
UPSERT_TAG_CELLS_SQL = _with(_OLD, _NEW, tags=True) + f"""
SELECT {_ROW_KEY} AS row_key, 'cf' AS family, tag_name AS qualifier, tag_value AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, tag_name ORDER BY as_of DESC) AS rn FROM tags) WHERE rn = 1"""
METRIC_CHANGES_SQL = _with(_OLD, _NEW, merged=True) + f"""
SELECT COALESCE(o.entity_id, n.entity_id) AS entity_id, COALESCE(o.name, n.name) AS name,
       o.value AS old_value, n.value AS new_value,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT * FROM merged WHERE as_of = DATE '{_OLD}') o
FULL JOIN (SELECT * FROM merged WHERE as_of = DATE '{_NEW}') n ON o.entity_id = n.entity_id AND o.name = n.name
WHERE o.value IS DISTINCT FROM n.value"""
TAG_CHANGES_SQL = _with(_OLD, _NEW, tags=True) + f"""
SELECT COALESCE(o.entity_id, n.entity_id) AS entity_id, COALESCE(o.tag_name, n.tag_name) AS tag_name,
       o.tag_value AS old_value, n.tag_value AS new_value,
       CASE WHEN o.tag_value IS NULL THEN 'added' WHEN n.tag_value IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT * FROM tags WHERE as_of = DATE '{_OLD}') o
FULL JOIN (SELECT * FROM tags WHERE as_of = DATE '{_NEW}') n ON o.entity_id = n.entity_id AND o.tag_name = n.tag_name
WHERE o.tag_value IS DISTINCT FROM n.tag_value"""
TAG_COUNT_TREND_SQL = _with(*[f"2026-12-{d}" for d in range(22, 29)], tags=True) + """
SELECT as_of, tag_value, count(*) AS n FROM tags GROUP BY as_of, tag_value"""

ASSIGN_TAGS_SQL = _ONE_TAGS + "\nSELECT entity_id, tag_name, tag_value, status FROM tags"
REFRESH_SEGMENT_PROFILES_SQL = ASSIGN_TAGS_SQL
TAG_COUNTS_SQL = _ONE_TAGS + "\nSELECT tag_value, count(*) AS n FROM tags GROUP BY tag_value ORDER BY tag_value"
STREAM_TAG_COUNTS_SQL = TAG_COUNTS_SQL
EXPLAIN_TAGS_SQL = _ONE_TAGS + """,
winners AS (
  SELECT entity_id, tag_name, tag_value, name, row_number() OVER (PARTITION BY entity_id, tag_name ORDER BY name DESC, tag_value DESC) AS rn
  FROM evaluated
),
evidence AS (
  SELECT entity_id, name, count(*) AS fact_rows, max(data_date) AS last_loaded FROM joined
  WHERE stat_date <= DATE '2026-12-28'
    AND stat_date > DATE '2026-12-28' - CASE mode WHEN '10' THEN 1 WHEN '20' THEN 7 ELSE 30 END
  GROUP BY entity_id, name
)
SELECT w.entity_id, w.tag_name, w.tag_value, w.name, m.value, COALESCE(e.fact_rows, 0), e.last_loaded
FROM winners w JOIN merged m USING (entity_id, name) LEFT JOIN evidence e USING (entity_id, name) WHERE rn = 1"""
TAG_FAILURES_SQL = _ONE_TAGS + """
SELECT DISTINCT tag_name, tag_value FROM tags
WHERE status IN ('missing_key', 'missing_class', 'unknown_type', 'not_numeric')"""
TAG_COUNTS_BY_NAME_SQL = _ONE_TAGS + """
SELECT tag_name, tag_value, count(DISTINCT entity_id) AS n,
       count(DISTINCT entity_id) / (SELECT CAST(count(DISTINCT entity_id) AS DOUBLE) FROM tags) AS share
FROM tags GROUP BY tag_name, tag_value"""
TAG_VALUE_COLLISIONS_SQL = _ONE_TAGS + """
SELECT tag_value, count(DISTINCT tag_name) AS n_tags, list_sort(list(DISTINCT tag_name)) AS tag_names
FROM tags GROUP BY tag_value HAVING count(DISTINCT tag_name) >= 2"""
CUSTOMER_PROFILE_WIDE_SQL = _ONE_TAGS + """,
ids AS (SELECT entity_id FROM merged UNION SELECT entity_id FROM tags)
SELECT i.entity_id,
       COALESCE((SELECT map_from_entries(list(struct_pack(k := name, v := value))) FROM merged m
                 WHERE m.entity_id = i.entity_id), MAP {}) AS metrics,
       COALESCE((SELECT map_from_entries(list(struct_pack(k := tag_name, v := tag_value))) FROM tags t
                 WHERE t.entity_id = i.entity_id), MAP {}) AS tags
FROM ids i"""
TAG_CROSS_TAB_SQL = _ONE_TAGS + """
SELECT a.tag_value AS value_a, b.tag_value AS value_b, count(DISTINCT a.entity_id) AS customers
FROM tags a JOIN tags b ON a.entity_id = b.entity_id
WHERE a.tag_name IN (SELECT 'ctgy_' || tag_ctgy_id FROM tag_mapping WHERE lower(flat_clmn_nm) = 'cust_common.gender_cd')
  AND b.tag_name IN (SELECT 'ctgy_' || tag_ctgy_id FROM tag_mapping WHERE lower(flat_clmn_nm) = 'cust_hotel.room_typ_cd')
GROUP BY 1, 2"""


def _tags_of_type(alg_type: str) -> str:
    return _ONE_TAGS + f"""
SELECT entity_id, name, tag_name, tag_value, status FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, name, tag_name ORDER BY tag_value DESC) AS rn
  FROM evaluated WHERE alg_type = '{alg_type}') WHERE rn = 1"""


TAG_BY_RANGES_SQL = _tags_of_type("10")
TAG_BY_STEP_SQL = _tags_of_type("40")
TAG_BY_LOOKUP_SQL = _tags_of_type("30")

_BITMAP_OF_TAGS = """
SELECT 'tt_test:' || tag_value AS key, entity_id // 32 AS word_idx,
       CAST(bit_or(CAST(1 AS BIGINT) << CAST(31 - entity_id % 32 AS INTEGER)) AS BIGINT) AS word
FROM tags GROUP BY 1, 2"""
BUILD_TAG_BITMAPS_SQL = _ONE_TAGS + _BITMAP_OF_TAGS
STREAM_BITMAP_UPDATES_SQL = BUILD_TAG_BITMAPS_SQL
BITMAP_MEMBERS_SQL = _ONE_TAGS + "\nSELECT DISTINCT 'tt_test:' || tag_value AS key, entity_id FROM tags"
BITMAP_CARDINALITY_SQL = _ONE_TAGS + """
SELECT 'tt_test:' || tag_value AS key, count(DISTINCT entity_id) AS members FROM tags GROUP BY 1"""
CLEAR_TAG_INDEX_SQL = _with(_OLD, tags=True) + _BITMAP_OF_TAGS.replace("'tt_test:'", "'keep:'")

RESOLVE_TAG_RULES_SQL = """
WITH params AS (
  SELECT dsps_alg_id, list(rule_para_value ORDER BY rule_para_seq) AS params FROM dsps_params GROUP BY dsps_alg_id
)
SELECT DISTINCT lower(m.flat_clmn_nm) AS name, m.tag_ctgy_id AS tag_id, m.dsps_alg_id AS alg_id,
       a.dsps_alg_type_cd AS alg_type, p.params
FROM tag_mapping m JOIN dsps_algs a ON a.dsps_alg_id = m.dsps_alg_id JOIN params p ON p.dsps_alg_id = m.dsps_alg_id"""

FACT_DAILY_VOLUME_SQL = """
SELECT statt_dt, prod_grp_id, count(*) AS rows, count(DISTINCT gu_indv_id) AS customers,
       CAST(sum(COALESCE(day_indx_val, 0)) AS DECIMAL(28,2)) AS day_total
FROM indx_facts GROUP BY statt_dt, prod_grp_id"""

DEDUPE_FACT_RESTATEMENTS_SQL = """
SELECT statt_dt, statt_dt_typ_cd, gu_indv_id, prod_grp_id, statt_indx_id, day_indx_val, month_indx_val,
       quarter_indx_val, year_indx_val, accm_indx_val, data_dt, rec_60d_indx_val, rec_90d_indx_val,
       rec_180d_indx_val, rec_360d_indx_val, inds_cls_cd
FROM (SELECT *, row_number() OVER (PARTITION BY statt_dt, gu_indv_id, prod_grp_id, statt_indx_id
        ORDER BY data_dt DESC, day_indx_val DESC NULLS LAST, month_indx_val DESC NULLS LAST,
                 quarter_indx_val DESC NULLS LAST, year_indx_val DESC NULLS LAST, accm_indx_val DESC NULLS LAST,
                 rec_60d_indx_val DESC NULLS LAST, rec_90d_indx_val DESC NULLS LAST,
                 rec_180d_indx_val DESC NULLS LAST, rec_360d_indx_val DESC NULLS LAST,
                 statt_dt_typ_cd DESC NULLS LAST, inds_cls_cd DESC NULLS LAST) AS rn
      FROM indx_facts WHERE gu_indv_id IS NOT NULL) WHERE rn = 1"""

SEGMENT_OVERLAP_SQL = """
WITH c AS (
  SELECT CAST(gu_indv_id AS BIGINT) AS id,
    max(CASE WHEN estate_purc_inte_ind = 1 OR estate_purc_ind = 1 THEN 1 ELSE 0 END) AS s1100,
    max(CASE WHEN lodger_ind = 1 THEN 1 ELSE 0 END) AS s2000,
    max(CASE WHEN sport_user_ind = 1 THEN 1 ELSE 0 END) AS s3110,
    max(CASE WHEN hd_fax_usr_ind = 1 THEN 1 ELSE 0 END) AS s7020
  FROM cust_common WHERE gu_indv_id IS NOT NULL GROUP BY 1
), m AS (
  UNPIVOT c ON s1100, s2000, s3110, s7020 INTO NAME seg VALUE member
)
SELECT substr(a.seg, 2) AS seg_a, substr(b.seg, 2) AS seg_b,
       CAST(count(*) FILTER (WHERE a.member = 1 AND b.member = 1) AS BIGINT) AS customers
FROM m a JOIN m b ON a.id = b.id AND a.seg <= b.seg
GROUP BY 1, 2"""

LATE_FACT_REPORT_SQL = """
WITH c AS (
  SELECT CAST(statt_dt AS DATE) AS statt_dt,
         CAST(date_diff('day', CAST(statt_dt AS DATE), CAST(data_dt AS DATE)) AS INTEGER) AS lag_days,
         count(*) AS rows
  FROM indx_facts GROUP BY 1, 2
)
SELECT statt_dt, lag_days, rows, bool_or(lag_days > 1) OVER (PARTITION BY statt_dt) AS rerun_needed FROM c"""

QUARANTINE_BAD_FACTS_SQL = """
SELECT gu_indv_id, statt_dt, data_dt, prod_grp_id, statt_indx_id, reason FROM (
  SELECT *, CASE
    WHEN gu_indv_id IS NULL THEN 'null_id'
    WHEN NOT regexp_full_match(gu_indv_id, '[0-9]{1,19}') OR TRY_CAST(gu_indv_id AS BIGINT) IS NULL THEN 'bad_id'
    WHEN NOT regexp_full_match(statt_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(statt_dt AS DATE) IS NULL
      OR NOT regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(data_dt AS DATE) IS NULL
      THEN 'bad_date'
    WHEN CAST(data_dt AS DATE) < CAST(statt_dt AS DATE) THEN 'load_before_stat'
  END AS reason FROM indx_facts) WHERE reason IS NOT NULL"""

FACT_QUALITY_REPORT_SQL = """
WITH pairs AS (
  SELECT DISTINCT r.statt_indx_id, r.dim_id FROM flat_rules r
  WHERE lower(r.indx_tbl_nm) IN (SELECT lower(indx_tbl_nm) FROM indx_tbl_info WHERE flat_mode_cd = '20')
), d AS (SELECT statt_dt, count(*) AS n FROM (SELECT DISTINCT * FROM indx_facts) GROUP BY statt_dt)
SELECT f.statt_dt, count(*) AS rows,
       count(*) FILTER (WHERE gu_indv_id IS NULL) AS null_ids,
       count(*) - any_value(d.n) AS exact_repeats,
       count(*) FILTER (WHERE day_indx_val IS NULL) AS null_day,
       count(*) FILTER (WHERE day_indx_val < 0) AS negative_day,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.statt_indx_id = f.statt_indx_id
                                          AND p.dim_id = f.prod_grp_id)) AS unmatched
FROM indx_facts f JOIN d ON d.statt_dt = f.statt_dt GROUP BY f.statt_dt"""


def all_sql() -> dict[str, str]:
    """Every statement, keyed by job name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }

FILTER_RULE_WINDOWS_SQL = SCAN_RULE_FACTS_SQL.replace("IN ('', '2000')", "IN ('', '3110')")

STREAM_DEDUPE_FACTS_SQL = (
    "SELECT statt_dt, gu_indv_id, prod_grp_id, statt_indx_id, data_dt, day_indx_val FROM ("
    + DEDUPE_FACT_RESTATEMENTS_SQL
    + ")"
)

VALIDATE_TAG_RULES_SQL = """
WITH params AS (
  SELECT dsps_alg_id, list(rule_para_value ORDER BY rule_para_seq) AS params FROM dsps_params GROUP BY dsps_alg_id
), classes AS (SELECT DISTINCT dsps_mapping_para_class AS cls FROM dsps_lookups),
checked AS (
  SELECT m.flat_clmn_nm, m.tag_ctgy_id, m.dsps_alg_id, a.dsps_alg_type_cd AS t, p.params,
         len(list_filter(p.params, lambda x: TRY_CAST(x AS DECIMAL(38,10)) IS NULL)) AS n_bad,
         a.dsps_alg_id IS NOT NULL AS known
  FROM tag_mapping m LEFT JOIN dsps_algs a ON a.dsps_alg_id = m.dsps_alg_id
  LEFT JOIN params p ON p.dsps_alg_id = m.dsps_alg_id
)
SELECT DISTINCT flat_clmn_nm, tag_ctgy_id, dsps_alg_id, reason FROM (
  SELECT *, CASE
    WHEN NOT known THEN 'unknown_algorithm'
    WHEN params IS NULL OR len(params) = 0 THEN 'no_parameters'
    WHEN len(list_filter(params, lambda x: x IS NULL)) > 0 THEN 'null_parameter'
    WHEN t IS NULL OR t NOT IN ('10', '30', '40') THEN 'unknown_type'
    WHEN t = '10' AND (len(params) < 2 OR n_bad > 0) THEN 'bad_range'
    WHEN t = '40' AND NOT (len(params) = 3 AND n_bad = 0 AND TRY_CAST(params[3] AS DECIMAL(38,10)) > 0
                           AND TRY_CAST(params[1] AS DECIMAL(38,10)) <= TRY_CAST(params[2] AS DECIMAL(38,10)))
      THEN 'bad_step'
    WHEN t = '30' AND params[1] NOT IN (SELECT cls FROM classes) THEN 'missing_class'
  END AS reason FROM checked) WHERE reason IS NOT NULL"""


def _duplicates(table: str) -> str:
    return f"""
SELECT '{table}' AS "table", gu_indv_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       max(data_dt) AS latest_data_dt
FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) WHERE gu_indv_id IS NOT NULL
GROUP BY gu_indv_id HAVING sum(c) >= 2
UNION ALL
SELECT '{table}', NULL, count(*), NULL, NULL FROM {table} WHERE gu_indv_id IS NULL HAVING count(*) > 0"""


PROFILE_DUPLICATE_IDS_SQL = "\nUNION ALL\n".join(
    _duplicates(t) for t in ("cust_common", "cust_estate", "cust_hotel", "cust_soccer")
)

AUDIENCE_AND_SQL = _ONE_TAGS + """,
ok AS (SELECT * FROM tags WHERE status = 'ok'),
counts AS (SELECT tag_name, tag_value, count(DISTINCT entity_id) AS n FROM ok GROUP BY tag_name, tag_value),
a AS (SELECT * FROM counts ORDER BY n DESC, tag_value, tag_name LIMIT 1),
b AS (SELECT * FROM counts WHERE tag_name <> (SELECT tag_name FROM a) ORDER BY n DESC, tag_value, tag_name LIMIT 1)
SELECT DISTINCT x.entity_id, x.tag_value AS value_a, y.tag_value AS value_b
FROM ok x JOIN ok y ON x.entity_id = y.entity_id
WHERE x.tag_name = (SELECT tag_name FROM a) AND x.tag_value = (SELECT tag_value FROM a)
  AND y.tag_name = (SELECT tag_name FROM b) AND y.tag_value = (SELECT tag_value FROM b)"""


def _latest_cells(days: list[str]) -> str:
    return _with(*days, tags=True) + f"""
SELECT {_ROW_KEY} AS row_key, 'cf' AS family, name AS qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, name ORDER BY as_of DESC) AS rn FROM merged) WHERE rn = 1
UNION ALL
SELECT {_ROW_KEY}, 'cf', tag_name, tag_value FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, tag_name ORDER BY as_of DESC) AS rn FROM tags) WHERE rn = 1"""


RERUN_WORK_DATE_SQL = _latest_cells([_OLD, _NEW])
BACKFILL_WORK_DATES_SQL = _latest_cells([f"2026-12-{d:02d}" for d in range(1, 32)])

VALIDATE_METRIC_RULES_SQL = """
WITH reg AS (
  SELECT DISTINCT indx_cat_cd, indx_tbl_nm, inds_cls_cd, flat_mode_cd AS layout FROM indx_tbl_info
), cols AS (
  SELECT DISTINCT lower(table_name) AS t, lower(column_name) AS c FROM duckdb_columns()
  WHERE table_name IN (SELECT indx_tbl_nm FROM indx_tbl_info WHERE flat_mode_cd = '10')
)
SELECT DISTINCT r.indx_cat_cd, r.indx_tbl_nm, r.inds_cls_cd, r.indx_clmn_nm, r.statt_indx_id, r.dim_id,
       r.indx_calc_mode_cd, CASE
  WHEN r.active_ind IS DISTINCT FROM '1' THEN 'inactive'
  WHEN r.indx_calc_mode_cd NOT IN (SELECT indx_calc_mode_cd FROM calc_modes) THEN 'unknown_mode'
  WHEN g.layout IS NULL THEN 'unregistered'
  WHEN g.layout = '10' AND NOT EXISTS (SELECT 1 FROM cols WHERE t = lower(r.indx_tbl_nm) AND c = lower(r.indx_clmn_nm))
    THEN 'unknown_column'
  WHEN g.layout = '20' AND lower(r.indx_clmn_nm) NOT IN ('day_indx_val', 'month_indx_val', 'quarter_indx_val',
       'year_indx_val', 'accm_indx_val', 'rec_60d_indx_val', 'rec_90d_indx_val', 'rec_180d_indx_val',
       'rec_360d_indx_val') THEN 'unknown_measure'
  END AS reason
FROM flat_rules r LEFT JOIN reg g
  ON g.indx_cat_cd = r.indx_cat_cd AND g.indx_tbl_nm = r.indx_tbl_nm AND g.inds_cls_cd = r.inds_cls_cd
WHERE reason IS NOT NULL"""

# Columns of the hotel profile after its id, in stored order, and which of them hold text.
_HOTEL_COLUMNS = (
    "hotel_mem_ind", "lodger_ind", "bevrg_cust_ind", "rest_mem_ind", "recrn_cust_ind", "sport_mem_ind",
    "memb_crd_qty", "point_bal", "accm_point", "mem_crd_bal", "mem_crd_accm_rec_amt", "mem_crd_accm_consm_amt",
    "hotel_urbn_qty", "room_bookn_ttl_cnt", "live_ttl_cnt", "bookn_live_ttl_days", "live_ttl_days",
    "avg_live_days", "max_live_days", "max_live_in_cnt", "live_consm_amt", "rest_consm_amt", "met_consm_amt",
    "spa_consm_amt", "sport_consm_amt", "ent_consm_amt", "oth_consm_amt", "consm_totl_amt", "hyear_total_amt",
    "mon_total_amt", "wek_total_amt", "avg_consm_amt", "with_child_ind", "ear_live_dt", "rec_live_dt",
    "rec_hyear_live_cnt", "rec_mon_live_cnt", "rec_wek_live_cnt", "room_typ_cd", "com_bookn_chnl", "com_pay_typ",
    "com_bookn_cust_typ_cd", "now_diff_ear", "now_diff_rec", "rec_diff_ear", "ear_week_day", "ear_mon", "data_dt",
)
_HOTEL_TEXT_COLUMNS = (
    "ear_live_dt", "rec_live_dt", "room_typ_cd", "com_bookn_chnl", "com_pay_typ", "com_bookn_cust_typ_cd",
    "ear_week_day", "ear_mon", "data_dt",
)

FILL_DEFAULTS_SQL = (
    "SELECT CAST(gu_indv_id AS BIGINT) AS entity_id, "
    + ", ".join(
        f"COALESCE({c}, {chr(39) * 2 if c in _HOTEL_TEXT_COLUMNS else 0}) AS {c}" for c in _HOTEL_COLUMNS
    )
    + " FROM cust_hotel WHERE gu_indv_id IS NOT NULL"
)

# Each segment's own profile table.
_SEGMENT_PROFILE = {"1100": "cust_estate", "2000": "cust_hotel", "3110": "cust_soccer"}


def _segment_tags(segment: str) -> str:
    """The tag set of one segment at the standard work date, as a subquery."""
    text = (_ONE_TAGS + "\nSELECT entity_id, tag_name, tag_value, status FROM tags")
    text = text.replace("'2000'", f"'{segment}'").replace("cust_hotel", _SEGMENT_PROFILE[segment])
    return f"({text})"


_ALL_SEGMENT_TAGS = "\nUNION ALL\n".join(
    f"SELECT '{seg}' AS segment, {i} AS seg_order, * FROM {_segment_tags(seg)}"
    for i, seg in enumerate(("1100", "2000", "3110"))
)

TAG_COVERAGE_BY_SEGMENT_SQL = f"""
WITH t AS ({_ALL_SEGMENT_TAGS}),
c AS (SELECT * FROM cust_common WHERE gu_indv_id IS NOT NULL),
m AS (
  SELECT '1100' AS segment, count(DISTINCT gu_indv_id) AS n FROM c WHERE estate_purc_inte_ind = 1 OR estate_purc_ind = 1
  UNION ALL SELECT '2000', count(DISTINCT gu_indv_id) FROM c WHERE lodger_ind = 1
  UNION ALL SELECT '3110', count(DISTINCT gu_indv_id) FROM c WHERE sport_user_ind = 1
)
SELECT t.segment, t.tag_name, count(DISTINCT t.entity_id) AS tagged,
       count(DISTINCT t.entity_id) FILTER (WHERE t.status = 'ok') AS ok, any_value(m.n) AS members,
       CASE WHEN any_value(m.n) > 0
            THEN count(DISTINCT t.entity_id) FILTER (WHERE t.status = 'ok') / CAST(any_value(m.n) AS DOUBLE) END
         AS coverage
FROM t JOIN m ON m.segment = t.segment GROUP BY t.segment, t.tag_name"""

REFRESH_ALL_SEGMENTS_SQL = f"""
WITH t AS ({_ALL_SEGMENT_TAGS})
SELECT {_ROW_KEY} AS row_key, 'cf' AS family, tag_name AS qualifier, tag_value AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, tag_name ORDER BY seg_order DESC) AS rn FROM t) WHERE rn = 1"""

TAG_RULE_USAGE_SQL = _ONE_TAGS + """
SELECT name, tag_name, count(DISTINCT entity_id) AS evaluated,
       count(DISTINCT entity_id) FILTER (WHERE status = 'ok') AS ok,
       count(DISTINCT entity_id) FILTER (WHERE status = 'out_of_bound') AS out_of_bound,
       count(DISTINCT entity_id) FILTER (WHERE status = 'missing_key') AS missing_key,
       count(DISTINCT entity_id) FILTER (WHERE status = 'missing_class') AS missing_class,
       count(DISTINCT entity_id) FILTER (WHERE status = 'unknown_type') AS unknown_type,
       count(DISTINCT entity_id) FILTER (WHERE status = 'not_numeric') AS not_numeric
FROM evaluated GROUP BY name, tag_name"""

_MONTH = [f"2026-12-{d:02d}" for d in range(1, 32)]

TAG_HISTORY_SQL = _with(*_MONTH, tags=True) + """,
numbered AS (
  SELECT *, as_of - CAST(row_number() OVER (PARTITION BY entity_id, tag_name, tag_value ORDER BY as_of) AS INTEGER) AS period
  FROM tags
)
SELECT entity_id, tag_name, tag_value, min(status) AS status, min(as_of) AS valid_from, max(as_of) AS valid_to
FROM numbered GROUP BY entity_id, tag_name, tag_value, period"""

_METRICS_AS_FIRST_RUN = (
    _with(*_MONTH)
    .replace("ON j.stat_date = d.as_of", "ON j.data_date <= d.as_of + 1 AND j.stat_date = d.as_of")
    .replace("ON j.stat_date <= d.as_of", "ON j.data_date <= d.as_of + 1 AND j.stat_date <= d.as_of")
)
LATE_FACT_IMPACT_SQL = f"""
WITH first_run AS ({_METRICS_AS_FIRST_RUN} SELECT * FROM metrics),
rerun AS ({_with(*_MONTH)} SELECT * FROM metrics)
SELECT as_of, name, count(*) FILTER (WHERE f.value IS NULL) AS added, count(*) FILTER (WHERE f.value IS NOT NULL) AS changed
FROM rerun r LEFT JOIN first_run f USING (as_of, entity_id, name)
WHERE f.value IS DISTINCT FROM r.value GROUP BY as_of, name"""

PREVIEW_RULE_ACTIVATION_SQL = f"""
WITH present AS ({_ONE_TAGS} SELECT * FROM tags),
future AS ({_ONE_TAGS.replace("r.active_ind = '1' AND", "")} SELECT * FROM tags)
SELECT tag_name, count(*) FILTER (WHERE p.tag_value IS NULL) AS gained,
       count(*) FILTER (WHERE p.tag_value IS NOT NULL) AS changed, count(*) FILTER (WHERE f.status <> 'ok') AS failed
FROM future f LEFT JOIN present p USING (entity_id, tag_name)
WHERE p.tag_value IS DISTINCT FROM f.tag_value GROUP BY tag_name"""

TAG_BY_EQUAL_FREQUENCY_SQL = _ONE_TAGS.replace("'2000'", "'3110'").replace("cust_hotel", "cust_soccer") + """,
ranked AS (
  SELECT *, TRY_CAST(params[1] AS DECIMAL(38,10)) AS k, count(num) OVER same_rule AS n,
         rank() OVER (same_rule ORDER BY num NULLS LAST) - 1 AS below
  FROM cand WHERE alg_type = '41' WINDOW same_rule AS (PARTITION BY name, tag_id, params)
)
SELECT entity_id, name, tag_name,
       max(CASE WHEN num IS NULL THEN 'Not numeric -> ' || value
                ELSE CAST(tag_id AS VARCHAR) || printf('%02d', 1 + CAST(k AS BIGINT) * below // n) END) AS tag_value,
       max(CASE WHEN num IS NULL THEN 'not_numeric' ELSE 'ok' END) AS status
FROM ranked WHERE k > 0 AND k = floor(k) GROUP BY entity_id, name, tag_name"""


def _segment_reach(segment: str, member: str) -> str:
    text = _ONE_MERGED + f""",
members AS (SELECT DISTINCT CAST(gu_indv_id AS BIGINT) AS entity_id FROM cust_common WHERE gu_indv_id IS NOT NULL AND ({member})),
reach AS (
  SELECT entity_id IN (SELECT entity_id FROM metrics) AS m,
         entity_id IN (SELECT entity_id FROM attr_cust_common UNION ALL SELECT entity_id FROM attr_cust_hotel) AS a
  FROM members
)
SELECT '2000' AS segment, count(*) AS members, count(*) FILTER (WHERE m) AS with_metric,
       count(*) FILTER (WHERE NOT m AND a) AS attributes_only, count(*) FILTER (WHERE NOT m AND NOT a) AS neither FROM reach"""
    return text.replace("'2000'", f"'{segment}'").replace("cust_hotel", _SEGMENT_PROFILE.get(segment, "cust_hotel"))


SEGMENT_METRIC_OVERLAP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_segment_reach(segment, member)})"
    for segment, member in (
        ("1100", "estate_purc_inte_ind = 1 OR estate_purc_ind = 1"),
        ("2000", "lodger_ind = 1"),
        ("3110", "sport_user_ind = 1"),
        ("7020", "hd_fax_usr_ind = 1"),
    )
)
