"""Audiences over the tag bitmaps equal customers looked at one by one."""

import random

import pytest

from helpers import rows
from tagwright.operators import audiences as A
from tagwright.operators import sinks as S

TERMS = "audience_id bigint, clause_no int, tag_value string, exclude_ind int"


@pytest.fixture(scope="module")
def case(spark):
    """Made-up audiences over every mix of wanted and excluded values, and customers on two dates."""
    rng = random.Random(5)
    customers = rng.sample(range(200), 60)
    dates = [{c: {v for v in "abcd" if rng.random() < 0.4} for c in customers} for _ in range(2)]
    terms = {
        (audience, clause, value): rng.choice([0, 1, 1, None])
        for audience in range(40) for clause in range(rng.randint(1, 3)) for value in rng.sample("abcdx", rng.randint(1, 3))
    }

    def meets(values, audience, clause):
        wanted = {(v, out == 1) for (a, c, v), out in terms.items() if (a, c) == (audience, clause)}
        return all((v in values) != out for v, out in wanted)

    def members(carried, audience):
        clauses = {c for a, c, _ in terms if a == audience}
        return {who for who, values in carried.items() if values and any(meets(values, audience, c) for c in clauses)}

    def index(carried):
        tags = spark.createDataFrame([(c, v) for c, vs in carried.items() for v in vs], "entity_id bigint, tag_value string")
        return S.build_tag_bitmaps(tags, "p:").unionByName(S.build_tag_bitmaps(tags, "other:"))

    table = spark.createDataFrame([(*key, out) for key, out in terms.items()], TERMS)
    return dates, [index(d) for d in dates], table, [[members(d, a) for a in range(40)] for d in dates]


def test_sizes(case):
    _, (index, _), terms, (members, _) = case
    assert rows(A.audience_sizes(index, terms, "p:"), "audience_id", "customers") == [(a, len(m)) for a, m in enumerate(members)]
    assert {n for _, n in rows(A.audience_sizes(index.limit(0), terms, "p:"), "audience_id", "customers")} == {0}


def test_changes(case):
    _, (before, after), terms, (old, new) = case
    want = sorted(
        [(a, who, "joined") for a in range(40) for who in new[a] - old[a]] + [(a, who, "left") for a in range(40) for who in old[a] - new[a]]
    )
    columns = "audience_id", "entity_id", "change"
    assert rows(A.audience_changes(before, after, terms, "p:"), *columns) == want
    swap = {"joined": "left", "left": "joined"}
    assert rows(A.audience_changes(after, before, terms, "p:"), *columns) == sorted((a, who, swap[c]) for a, who, c in want)
    assert rows(A.audience_changes(before, before, terms, "p:"), *columns) == []
    everyone = rows(A.audience_changes(before.limit(0), after, terms, "p:"), *columns)
    assert everyone == sorted((a, who, "joined") for a in range(40) for who in new[a])


def test_profile(spark, case):
    (carried, _), (index, _), terms, (members, _) = case
    population = [values for values in carried.values() if values]
    want = {}
    for a, who in enumerate(members):
        for value in "abc":  # d is not among the reported values
            n = sum(value in carried[c] for c in who)
            if n:
                share, base = n / len(who), sum(value in v for v in population) / len(population)
                want[a, value] = (n, pytest.approx(share), pytest.approx(base), pytest.approx(100 * share / base))
    reported = spark.createDataFrame([(v,) for v in "aabcx"], "tag_value string")
    got = A.audience_profile(index, terms, reported, "p:").collect()
    assert {(r["audience_id"], r["tag_value"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
