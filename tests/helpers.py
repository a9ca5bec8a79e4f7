"""Small rule and fact tables built by the tests themselves."""

from decimal import Decimal


from tagwright.sources.tables import RuleTables

FACT_SCHEMA = (
    "statt_dt string, statt_dt_typ_cd string, gu_indv_id string, prod_grp_id string, statt_indx_id string, "
    "day_indx_val decimal(18,2), month_indx_val decimal(18,2), quarter_indx_val decimal(18,2), "
    "year_indx_val decimal(18,2), accm_indx_val decimal(18,2), data_dt string, rec_60d_indx_val decimal(18,2), "
    "rec_90d_indx_val decimal(18,2), rec_180d_indx_val decimal(18,2), rec_360d_indx_val decimal(18,2), "
    "inds_cls_cd string"
)
RULE_SCHEMA = (
    "indx_cat_cd string, indx_tbl_nm string, inds_cls_cd string, indx_clmn_nm string, statt_indx_id string, "
    "dim_id string, indx_calc_mode_cd string, flat_tbl_nm string, flat_clmn_nm string, active_ind string"
)
REGISTRY_SCHEMA = (
    "indx_cat_cd string, indx_tbl_nm string, indx_tbl_desc string, inds_cls_cd string, "
    "flat_mode_cd string, dim_clmn_nm string"
)


def _dec(v):
    return None if v is None else Decimal(v)


def fact(stat, uid, dim, metric, day, data="2016-05-10", seg="00"):
    d = _dec
    return (stat, "00", uid, dim, metric, d(day), d(200), d(300), d(400), d(500), data,
            d(100000), d(200000), d(300000), d(400000), seg)


def rule(column, metric, dim, mode, table="facts", segment="1100", active="1", category="0"):
    return (category, table, segment, column, metric, dim, mode, "", "", active)


def rule_tables(spark, rules, registry=None, tag_mapping=(), algs=(), params=(), lookups=()):
    registry = registry or [
        ("0", "facts", "fact table", "1100", "20", "prod_grp_id"),
        ("0", "profile", "segment profile", "1100", "10", None),
        ("0", "common", "common profile", "", "10", None),
    ]
    return RuleTables(
        flat_rules=spark.createDataFrame(rules, RULE_SCHEMA),
        calc_modes=spark.createDataFrame([("10",), ("20",), ("21",), ("99",)], "indx_calc_mode_cd string"),
        tbl_info=spark.createDataFrame(registry, REGISTRY_SCHEMA),
        tag_mapping=spark.createDataFrame(list(tag_mapping), "flat_tbl_nm string, flat_clmn_nm string, tag_ctgy_id int, dsps_alg_id string"),
        algs=spark.createDataFrame(list(algs), "dsps_alg_id string, dsps_alg_desc string, dsps_alg_type_cd string"),
        params=spark.createDataFrame(list(params), "dsps_alg_id string, rule_para_seq int, rule_para_value string"),
        lookups=spark.createDataFrame(
            list(lookups), "dsps_mapping_para_class string, dsps_mapping_para_key string, dsps_mapping_para_value string"
        ),
        small=True,
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def facts_df(spark, facts):
    return spark.createDataFrame(facts, FACT_SCHEMA)

