"""Scans bind columns by name ignoring case, drop NULL ids and keep stored values."""

from decimal import Decimal

from helpers import rows
from tagwright.sources.tables import fill_defaults, scan_profile


def test_profile_binds_by_name_ignoring_case(spark):
    raw = spark.createDataFrame(
        [("7", " Li ", None, Decimal("1.50")), (None, "x", 3, None), ("7", "", 4, Decimal("0.00"))],
        "GU_INDV_ID string, Cust_Nm string, Cust_Age int, Score decimal(18,2)",
    )
    df = scan_profile(raw)
    assert df.columns == ["entity_id", "cust_nm", "cust_age", "score"]
    assert rows(df, "entity_id", "cust_nm", "cust_age", "score") == [
        (7, "", 4, Decimal("0.00")),
        (7, " Li ", None, Decimal("1.50")),
    ]


def test_fill_defaults_by_type(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", 5, 2, Decimal("3.25"))],
        "entity_id bigint, s string, i int, t smallint, d decimal(18,2)",
    )
    out = fill_defaults(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "int", "smallint", "decimal(18,2)"]
    assert rows(out, "entity_id", "s", "i", "t", "d") == [(1, "", 0, 0, Decimal("0.00")), (2, "", 5, 2, Decimal("3.25"))]
