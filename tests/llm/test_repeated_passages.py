"""Removal of repeated passages against a plain version, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagwright.llm import repeated_passages as rp


def plain(docs):
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i : i + 50]
            first[s] = min(first.get(s, doc_id), doc_id)
    result = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i + 1 : i + 51] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        result.setdefault(doc_id, []).append((edges, kept))
    return {i: sorted(r) for i, r in result.items()}


def made_up_texts(count, letters="abcdé \0"):
    draw = random.Random(count)
    prose = lambda n: "".join(draw.choices(letters, k=n))
    shared = [prose(n) for n in (30, 49, 50, 51, 70, 200, 900)]
    texts = [None, "", "short", "a" * 300, "b" + "a" * 400, "ab" * 200, "x" * 49, "x" * 50, "x" * 50, "\0" * 120, "\0" * 60]
    for _ in range(count):
        parts = [draw.choice(shared) if draw.random() < 0.5 else prose(draw.randrange(80)) for _ in range(draw.randrange(6))]
        text = "".join(parts)
        if text and draw.random() < 0.3:
            at = draw.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    draw.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_removal(spark, monkeypatch, small):
    if small:  # many shards, reached in several steps
        for name, value in {"SHARD_BYTES": 900, "FAN_OUT": 4}.items():
            monkeypatch.setattr(rp, name, value)
    docs = made_up_texts(150)
    docs += [(7, "one id, two texts " * 9), (7, "one id, two texts " * 8)]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("kept", F.lit(1)).withColumn("a.b", F.lit(2))
    found = {}
    for r in rp.without_repeats(df.repartition(3)).collect():
        assert r["a.b"] == 2
        found.setdefault(r["doc_id"], []).append(([[s["start"], s["end"]] for s in r["removed"]], bytes(r["kept"])))
    assert {i: sorted(r) for i, r in found.items()} == plain(docs)


def test_no_documents_and_missing_ids(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "said before, word for word, by somebody who has an id"
    found = rp.without_repeats(spark.createDataFrame([(None, text), (3, text)], "doc_id long, text string")).collect()
    assert {(r["doc_id"], len(r["kept"])) for r in found} == {(3, len(text)), (None, 0)}


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_suffixes_are_in_order(letters):
    drawn = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8).tobytes()
    runs, starts = [drawn[:400], drawn[:400], drawn[400:]], [0, 408, 816]
    text = np.frombuffer(b"".join(run + bytes(8) for run in runs), np.uint8)
    suffixes = sorted((run[i:], n, start + i) for n, (run, start) in enumerate(zip(runs, starts)) for i in range(len(run)))
    assert rp.suffix_order(text, np.array([400, 400, 300])).tolist() == [place for _, _, place in suffixes]


def test_small_slices_runs_and_merged_blocks(monkeypatch):
    for name, value in {"SLICE": 700, "RUN_STARTS": 5, "BLOCK_BYTES": 600}.items():
        monkeypatch.setattr(rp, name, value)
    docs = made_up_texts(300)
    ids = np.array([i for i, _ in docs])
    data, offsets = rp.utf8_bytes(pa.array([t for _, t in docs]))
    packages = [rp.packed(*runs, 1, 1) for runs in rp.cut_runs(ids, 10 * ids, data, offsets)]
    spans = rp.repeats_in_shard(pa.Table.from_batches(packages)).to_pylist()
    expected = plain(docs)
    assert all(s["mark"] == 10 * s["doc_id"] for s in spans)
    for doc_id, text in docs:
        own = [{"start": s["start"], "end": s["end"]} for s in spans if s["doc_id"] == doc_id]
        found = rp.take_out((text or "").encode(), own)
        assert [([[s["start"], s["end"]] for s in found["removed"]], found["kept"])] == expected[doc_id]


def test_only_runs_that_several_documents_share_are_dealt():
    draw = random.Random(5)
    passage, *own = ("".join(draw.choices("abcdefgh ", k=n)) for n in (200, 5000, 5000, 5000))
    texts = [own[0] + passage, passage + own[1], own[2]]  # made up for the test
    units, ids = np.array([0, 1, 1]), np.arange(3)
    data, offsets = rp.utf8_bytes(pa.array(texts))
    packages = pa.Table.from_batches([rp.packed(*seeds, 1, 1) for seeds in rp.seeds_by_unit(units, data, offsets)])
    by_unit = {r["unit"]: r["package"] for r in rp.shared_seeds(packages, 2).to_pylist()}
    assert set(by_unit) == {0, 1}
    shared = np.sort(pa.ipc.open_stream(by_unit[1]).read_all().column("seed").to_numpy())
    runs = pa.concat_tables([runs for runs, _ in rp.cut_runs(ids, ids, data, offsets, shared)])
    assert set(runs.column("doc_id").to_pylist()) == {0, 1}
    strings = sum(s for s, i in zip(runs.column("starts").to_pylist(), runs.column("doc_id").to_pylist()) if i == 1)
    assert 151 <= strings < 300
