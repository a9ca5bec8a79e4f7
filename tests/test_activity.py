"""The risk of inactivity ranks customers by their past and knows nothing of their future."""

import datetime as dt
import random

from tagwright.operators.activity import inactivity_risk

SCHEMA = "entity_id bigint, stat_date date, data_date date"
NOW = dt.date(2026, 12, 1)


def _facts(rate, first, last, rng, who):
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    return [(who, day, day) for day in days if rng.random() < rate]


def test_rare_customers_have_the_greater_risk_and_the_future_has_no_part_in_it(spark):
    """Made-up customers who are active on 2 to 40 percent of days."""
    rng = random.Random(3)
    facts = [f for who in range(300) for f in _facts(0.02 if who % 2 else 0.4, dt.date(2026, 9, 1), dt.date(2026, 12, 31), rng, who)]
    rows = inactivity_risk(spark.createDataFrame(facts, SCHEMA), NOW).collect()
    assert {r["entity_id"] for r in rows} == {who for who, day, _ in facts if day <= NOW}
    future = {who for who, day, _ in facts if NOW < day <= dt.date(2026, 12, 31)}
    assert all(r["inactive"] == (r["entity_id"] not in future) and 0 <= r["risk"] <= 1 for r in rows)
    silent, active = ([r["risk"] for r in rows if r["inactive"] == x] for x in (True, False))
    assert sum((s > a) + (s == a) / 2 for s in silent for a in active) > 0.8 * len(silent) * len(active)
    # Neither later facts nor facts that were loaded late change any risk.
    known = [f for f in facts if f[1] <= NOW] + [(7, dt.date(2026, 11, 5), dt.date(2026, 12, 20)), (999, NOW, None)]
    again = {r["entity_id"]: r["risk"] for r in inactivity_risk(spark.createDataFrame(known, SCHEMA), NOW).collect()}
    assert again.keys() == {r["entity_id"] for r in rows}
    assert all(abs(again[r["entity_id"]] - r["risk"]) < 1e-6 for r in rows)


def test_a_past_without_two_outcomes(spark):
    new = spark.createDataFrame([(1, NOW, NOW), (2, None, NOW)], SCHEMA)
    assert [tuple(r) for r in inactivity_risk(new, NOW).collect()] == [(1, 0.5, True)]
    assert inactivity_risk(new.limit(0), NOW).count() == 0
