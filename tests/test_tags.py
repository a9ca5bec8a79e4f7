"""Discretization golden cases: ranges, steps, lookups and unknown types."""

import pytest

from helpers import rule_tables, rows
from tagwright.operators import rules as R
from tagwright.operators import tags as T

ALGS = [("R1", "", "10"), ("R4", "", "10"), ("S2", "", "40"), ("L3", "", "30"), ("L5", "", "30"),
        ("U6", "", "41"), ("NOP", "", "10")]
PARAMS = (
    [("R1", i + 1, v) for i, v in enumerate("0,1000,1000,5000,5000,10000".split(","))]
    + [("R4", i + 1, v) for i, v in enumerate("0,10,5,20,99".split(","))]
    + [("S2", 3, "1000"), ("S2", 1, "0"), ("S2", 2, "100000")]
    + [("L3", 1, "02"), ("L5", 1, "77"), ("U6", 1, "4")]
)
LOOKUPS = [("01", k, v) for k, v in (("00", "0"), ("01", "0"), ("02", "0"), ("10", "1"), ("11", "2"))] + [
    ("02", "0", "F")] + [("02", str(k), "T") for k in range(1, 9)]
MAPPING = [("t", "Range1", 1, "R1"), ("t", "Range4", 4, "R4"), ("t", "Step2", 2, "S2"), ("t", "Look3", 3, "L3"),
           ("t", "Look5", 5, "L5"), ("t", "Unknown6", 6, "U6"), ("t", "NoParams", 9, "NOP")]

CASES = [
    ("range1", "0", "104", "ok"),
    ("range1", "1000", "101", "ok"),
    ("range1", "1000.01", "102", "ok"),
    ("range1", "10000", "103", "ok"),
    ("range1", "10001", "104", "ok"),
    ("range4", "7", "402", "ok"),
    ("range4", "100", "403", "ok"),
    ("step2", "0", "200", "ok"),
    ("step2", "999.99", "200", "ok"),
    ("step2", "1000", "201", "ok"),
    ("step2", "100000", "2100", "ok"),
    ("step2", "-1", "Out of bound -> -1", "out_of_bound"),
    ("look3", "0", "3F", "ok"),
    ("look3", "8", "3T", "ok"),
    ("look3", "9", "Missing value for key 9", "missing_key"),
    ("look3", "1.00", "Missing value for key 1.00", "missing_key"),
    ("look5", "1", "Missing mapping class 77", "missing_class"),
    ("unknown6", "1", "Unknown dsps type of 41", "unknown_type"),
    ("range1", "abc", "Not numeric -> abc", "not_numeric"),
    ("step2", "", "Not numeric -> ", "not_numeric"),
    ("noparams", "1", None, None),
]


@pytest.fixture(scope="module")
def tagged(spark):
    rt = rule_tables(spark, [], tag_mapping=MAPPING, algs=ALGS, params=PARAMS, lookups=LOOKUPS)
    prepared = T.prepare_tag_rules(R.resolve_tag_rules(rt), rt.lookups)
    merged = spark.createDataFrame(
        [(i, name, value) for i, (name, value, _, _) in enumerate(CASES)], "entity_id bigint, name string, value string"
    )
    out = T.tag_candidates(merged, prepared, rt.hint)
    return {r["entity_id"]: (r["tag_value"], r["status"]) for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(tagged, i):
    name, value, tag_value, status = CASES[i]
    assert tagged.get(i, (None, None)) == (tag_value, status)


def test_several_names_feeding_one_tag_greatest_name_wins(spark):
    cands = spark.createDataFrame(
        [(1, "a.x", "ctgy_7", "701", "ok"), (1, "b.y", "ctgy_7", "702", "ok"), (1, "b.y", "ctgy_8", "Out", "out_of_bound")],
        "entity_id bigint, name string, tag_name string, tag_value string, status string",
    )
    got = rows(T.assign_tags(cands, keys=("entity_id",)), "entity_id", "tag_name", "tag_value", "status")
    assert got == [(1, "ctgy_7", "702", "ok"), (1, "ctgy_8", "Out", "out_of_bound")]
