"""Randomized cases against plain-Python brute force, and invariance properties."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import rule_tables, rows
from tagwright.operators import rules as R
from tagwright.operators import tags as T
from tagwright.plans import daily as D
from tagwright.operators import metrics as M
from tagwright.sources.tables import scan_facts


def _range_code(params, v):
    pairs = [(Decimal(params[2 * i]), Decimal(params[2 * i + 1])) for i in range(len(params) // 2)]
    hits = [i + 1 for i, (lo, hi) in enumerate(pairs) if lo < v <= hi]
    return hits[-1] if hits else len(pairs) + 1


def _step_value(tag_id, params, v, text):
    lo, hi, step = (Decimal(p) for p in params)
    if lo <= v <= hi:
        return f"{tag_id}{int((v - lo) // step):02d}", "ok"
    return f"Out of bound -> {text}", "out_of_bound"


def test_random_ranges_and_steps_match_brute_force(spark):
    rnd = random.Random(7)
    algs, params, mapping, cases = [], [], [], []
    for k in range(40):
        tag_id = 500 + k
        if k % 2 == 0:
            n = rnd.randint(1, 7)  # odd counts leave a dangling last parameter
            ps = [str(Decimal(rnd.randint(-2000, 2000)) / 4) for _ in range(n)]
            algs.append((f"A{k}", "", "10"))
        else:
            lo = Decimal(rnd.randint(-1000, 1000)) / 8
            ps = [str(lo), str(lo + Decimal(rnd.randint(0, 4000)) / 8), str(Decimal(rnd.randint(1, 400)) / 8)]
            algs.append((f"A{k}", "", "40"))
        params += [(f"A{k}", i + 1, p) for i, p in enumerate(ps)]
        mapping.append(("t", f"n{k}", tag_id, f"A{k}"))
        for _ in range(12):
            v = Decimal(rnd.randint(-3000, 3000)) / 4
            cases.append((f"n{k}", format(v, "f"), tag_id, ps, k % 2 == 0))
    rt = rule_tables(spark, [], tag_mapping=mapping, algs=algs, params=params)
    prepared = T.prepare_tag_rules(R.resolve_tag_rules(rt), rt.lookups)
    merged = spark.createDataFrame(
        [(i, name, text) for i, (name, text, *_rest) in enumerate(cases)], "entity_id bigint, name string, value string"
    )
    got = {r["entity_id"]: (r["tag_value"], r["status"]) for r in T.tag_candidates(merged, prepared, rt.hint).collect()}
    for i, (name, text, tag_id, ps, is_range) in enumerate(cases):
        v = Decimal(text)
        if is_range:
            want = (f"{tag_id}{_range_code(ps, v):02d}", "ok")
        else:
            want = _step_value(tag_id, ps, v, text)
        assert got[i] == want, (name, text, ps)


def test_scan_prefilter_never_changes_a_metric(spark, sf001):
    run = D.Run.from_folder(spark, sf001)
    resolved = run.resolved("0", "2000")
    filtered = M.compute_metrics(run.facts("2026-12-28"), resolved, "2026-12-28")
    unfiltered = M.compute_metrics(scan_facts(run.raw_facts()), resolved, "2026-12-28")
    cols = ("entity_id", "name", "value")
    assert rows(filtered, *cols) == rows(unfiltered, *cols)


def test_metrics_independent_of_row_order(spark, sf001):
    run = D.Run.from_folder(spark, sf001)
    resolved = run.resolved("0", "2000")
    facts = scan_facts(run.raw_facts())
    shuffled = facts.orderBy(F.rand(11)).repartition(13)
    cols = ("entity_id", "name", "value")
    assert rows(M.compute_metrics(facts, resolved, "2026-12-28"), *cols) == rows(
        M.compute_metrics(shuffled, resolved, "2026-12-28"), *cols
    )
