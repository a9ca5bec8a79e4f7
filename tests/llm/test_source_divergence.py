"""Source distances against a plain version with exact fractions, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagwright.llm import source_divergence

COLUMNS = "lang", "source", "part", "item", "value", "rank"
ODD = [
    (None, None, None), ("", "en", "a"), (" \n 12", "en", "b"), ("Été 漢字 \U0001f600x\x7fA", "en", "a"), ("aa " * 3000, "en", "b"),
    ("one source only", "fr", "a"), ("", "xx", "a"), (None, "xx", None), ("A a É é", "en", None),
]


def plain(docs, min_docs):
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts[lang or "", source or ""].update(words)
        found_in[lang or ""].update(set(words))
    rows = set()
    for lang, source in counts:
        kept = [t for t, n in found_in[lang].items() if n >= min_docs]
        groups = {s: {t: c[t] for t in kept} for (l, s), c in counts.items() if l == lang}
        total = {t: sum(c[t] for c in groups.values()) for t in kept}
        share = lambda c, t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept))
        own = groups[source]
        pairs = [(s, sum(abs(share(own, t) - share(c, t)) for t in kept)) for s, c in groups.items() if s != source]
        more = [(t, share(own, t) - share(total, t)) for t in kept if own[t]]
        for part, found, most in ("pair", pairs, None), ("term", [x for x in more if x[1] > 0], 50):
            ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
            rows.update((lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1))
    return rows


@pytest.mark.parametrize("block_terms", [4096, 16])
def test_distances_and_leading_terms(spark, monkeypatch, block_terms):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
    draw = random.Random(1)
    words = [f"{a}{b}" for a in "aBcdéfgh" for b in "xyzUVWäöüß"]
    docs = ODD + [
        (" ".join(draw.choices(words, k=draw.randrange(60))), draw.choice(["en", "de"]), draw.choice("abbbbc"))
        for _ in range(300)
    ]
    df = spark.createDataFrame([(*d, 7, "x") for d in docs], "text string, lang string, source string, value int, term string")
    found = [tuple(r[c] for c in COLUMNS) for r in source_divergence.divergence(df.repartition(3), 3).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(docs, 3)


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_huge_counts_are_exact():
    count, total, kinds = 10**14 + 3, 9 * 10**14, 10**6
    expected = 1 + 10**9 * (count + 5) // (total + 5 * kinds)
    assert source_divergence.shares(np.array([count]), total, kinds).tolist() == [expected]


def test_equal_parts_share_nodes():
    trees = source_divergence.SharedTrees(np.array([[1, 0, 1, 0, 1, 0, 1, 0]] * 3))
    assert [len(level) for level in trees.levels] == [2, 1, 1, 1]
    ours, theirs, times = trees.count_pairs(0, 1)
    assert list(zip(ours, theirs, times)) == [(0, 0, 4), (1, 1, 4)]
