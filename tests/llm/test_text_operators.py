"""Each text operator against a plain version or a round trip, on small rows made up for the tests."""

import base64
import hashlib
import os
import re
from collections import Counter
from itertools import product
from math import log, log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagwright.llm import (
    byte_bpe,
    byte_ngrams,
    components,
    decontamination,
    language_id,
    lm_selection,
    quality,
    simhash,
    url_filter,
    vector_search,
    warc,
    word_pieces,
)
from tagwright.llm.byte_ngrams import NgramCounts, count_ngrams

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n", "a", "It's  we'll '' 'sabc x'd\n", "été 漢字 \U0001f600 12٣½", "'" * 9, "a" * 5000, "x y " * 4000]


def docs_of(spark, texts, **more):
    """Documents with ids in reverse order and a column whose name clashes with the operators' own."""
    rows = [(len(texts) - i, t, more.get("lang", "en"), "taken") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_bpe_equals_tiktoken_and_decodes(spark, ranks_path):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    mixed = ["".join(x) for x in product(["'", "s", " ", "\n", "ll", "1", "!"], repeat=4)]
    docs, bpe = docs_of(spark, ODD_TEXTS + mixed), byte_bpe.ByteBpe(spark, ranks_path)
    encoded = byte_bpe.encode_documents(docs, bpe)
    rows = encoded.select("text", "token_ids", bpe.decode(encoded.token_ids).alias("b"), bpe.offsets(encoded.token_ids).alias("o")).collect()
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(r["text"] or "") and bytes(r["b"]) == (r["text"] or "").encode()
        assert r["o"] == np.cumsum([0, *(len(library.decode_single_token_bytes(i)) for i in ids)])[:-1].tolist()
    assert byte_bpe.encode_documents(docs.limit(0), bpe).count() == 0


def test_word_pieces_equal_greedy_matching(spark):
    end = word_pieces.WORD_END
    pieces = [b"a", b"b", b"ab", b"abc", b"c", b"bcd" + end, b"d", b"a" + end, b"b" + end, b"cd", end]

    def greedy(word):
        word, n = word.encode() + end, 0
        while word:
            best = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            if best is None:
                return 1
            word, n = word[len(best):], n + 1
        return n

    words = ["".join(w) for n in range(1, 6) for w in product("abcdz", repeat=n)]
    automaton = word_pieces.PieceAutomaton(pieces)
    assert [automaton.count(w.encode()) for w in words] == [greedy(w) for w in words]
    docs = docs_of(spark, [None, "", "ab  ABC!", " ".join(words)])
    got = by_id(docs.select("doc_id", word_pieces.token_count(spark, docs.text, pieces).alias("n")), "n")
    assert got == {4: (0,), 3: (0,), 2: (greedy("ab") + greedy("abc") + 1,), 1: (sum(map(greedy, words)),)}


def test_url_rules_and_terms(spark):
    cases = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no-scheme.com/": ("", "", None, "allow"),
        "http://A.Example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "http://x.com": ("x.com", "", None, "allow"),
        "x://b.net/fr/#a": ("b.net", "/fr/", "net/fr/", "block"), "http://b.org/xxx/1": ("b.org", "/xxx/1", None, "block"),
        "http://b.org/sussex/poker": ("b.org", "/sussex/poker", None, "allow"), "http://b.org/poker-poker": ("b.org", "/poker-poker", None, "allow"),
        "http://casino.b.org/free": ("casino.b.org", "/free", None, "block"),
        "http://b.org/?free%20casino": ("b.org", "/", None, "block"), "http://b.org/%78xx": ("b.org", "/%78xx", None, "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.PAGE_RULES).collect()}
    assert got == cases


def test_code_lengths_equal_plain_prediction(spark):
    texts = {"en": ["the cat sat", "the hat"], "fr": ["le chat été", "", "l"]}
    rows = spark.createDataFrame([(k, t) for k, v in texts.items() for t in v], "model string, text string")
    models = language_id.LanguageModels(NgramCounts(count_ngrams(rows, 4), 4))

    def bits(text, trained, order=4):
        data, total = text.encode(), 0.0
        for i in range(len(data)):
            for k in range(min(order - 1, i), -1, -1):
                after = [t.encode()[j + k] for t in trained for j in range(len(t.encode()) - k) if t.encode()[j : j + k] == data[i - k : i]]
                if not after:
                    continue
                n, kinds = after.count(data[i]), len(set(after))
                total += log2((len(after) + kinds) / (n or kinds))
                if n:
                    break
            else:
                total += 8
        return total

    asked = ["the chat", "", "zz", "x", "t", "hat hat été the", "q" * 40]
    want = [[bits(t, texts[m]) for m in models.languages] for t in asked]
    assert np.allclose(models.bits(pa.array(asked)), want)


def test_languages_of_odd_texts_and_held_out_accuracy(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held = found.where("held_out and lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.98 * held.count() > 0
    docs = docs_of(spark, ["hello there", None, "12 !?", ""])
    models = language_id.learn_languages(docs)
    assert by_id(docs.select("doc_id", language_id.predict_language(spark, docs.text, models)["lang"].alias("l")), "l") == {
        4: ("en",), 3: ("und",), 2: ("und",), 1: ("und",)}
    assert [r["doc_id"] for r in language_id.keep_known_languages(docs, models).collect()] == [4]
    nothing = language_id.learn_languages(docs.limit(0))
    assert language_id.keep_known_languages(docs, nothing).count() == 0


def test_languages_that_nobody_labelled_go(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("length(text) > 100")
    unlabelled = docs.withColumn("lang", F.expr("nullif(lang, 'es')"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, "").select("doc_id")
    left = {r["lang"]: r["count"] for r in docs.join(kept, "doc_id").groupBy("lang").count().collect()}
    every = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    assert left.get("es", 0) < 0.01 * every["es"] and all(left[k] > 0.97 * every[k] for k in ("en", "fr", "de"))


def test_kneser_ney_sums_to_one_and_tells_junk(spark, sf001):
    texts = spark.createDataFrame([("t", "abracadabra"), ("t", "cabbage and a bad cab")], "model string, text string")
    model = quality.KneserNey(NgramCounts(count_ngrams(texts, 3), 3))
    for context in ("", "a", "ab", "zz", "ca"):
        # Over all single bytes that can follow, the probabilities add up to one.
        nats = lambda data: model.tree.costs(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0, 0]
        start = context.encode()
        chances = [np.exp(nats(start) - nats(start + bytes([b]))) for b in range(256)]
        assert sum(chances) == pytest.approx(1, abs=1e-6)
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    kept = quality.keep_good(docs, labels).join(labels, "doc_id").groupBy("quality").count().collect()
    share = {r["quality"]: r["count"] / labels.where(f"quality = {r['quality']}").count() for r in kept}
    assert share[1] > 0.97 and share.get(0, 0) < 0.25
    assert quality.keep_good(docs_of(spark, ["a", None, ""]), labels.limit(0)).count() == 1


def test_quality_model_counts_every_trusted_document(spark):
    # Made-up texts, more of them than any bound on training documents, and a long one.
    docs = spark.range(7000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text")).unionByName(docs_of(spark, ["xy" * 30_000]).selectExpr("-1L doc_id", "text"))
    model = quality.train_on_trusted(docs, docs.select("doc_id"))
    counts = NgramCounts(count_ngrams(docs.select(F.lit("all").alias("model"), "text"), quality.ORDER), quality.ORDER)
    assert counts.counts[1][:, 0].tolist() == [7000, 7000, 30_000, 30_000]
    asked = pa.array(["abab", "xyxy", "ba", "q"])
    assert np.allclose(model.nats(asked)[0][:, 0], quality.KneserNey(counts).nats(asked)[0][:, 0])


def test_ngrams_across_blocks_are_counted_once():
    texts = ["abcabcab", "", "a", "bc", "été abc"]
    data, starts = byte_ngrams.utf8_bytes(pa.array(texts))
    found = Counter()
    for a in range(0, len(data), 3):
        for size, grams, n in byte_ngrams.block_ngrams(data, starts, a, min(a + 3, len(data)), 4):
            found.update({(size, int(g)): int(c) for g, c in zip(grams, n)})
    want = Counter((k, int.from_bytes(t.encode()[i : i + k])) for t in texts for k in range(1, 5) for i in range(len(t.encode()) - k + 1))
    assert found == want


def test_limits_let_little_labelled_junk_pass(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    kept = quality.keep_good(docs, labels).join(labels, "doc_id").groupBy("quality").count().collect()
    share = {r["quality"]: r["count"] / labels.where(f"quality = {r['quality']}").count() for r in kept}
    assert share[1] > 0.97 and share.get(0, 0) < 0.05


def plain_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)).to_bytes(8, "big")


@pytest.mark.parametrize("most_crowded", [1000, 4])
def test_simhash_and_its_groups(spark, monkeypatch, most_crowded):
    monkeypatch.setattr(simhash, "MOST_CROWDED", most_crowded)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "ONE", "one", "É é", *ODD_TEXTS[4:], *(" ".join(words[:i] + ["x"] + words[i + 1 :]) for i in range(60)), " ".join(words)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    docs = docs_of(spark, texts)
    groups = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    parent = {i: i for i in groups}
    for a in sorted(groups):  # smallest ids spread until nothing changes
        for _ in range(2):
            near = [b for b in groups if (groups[a][0] ^ groups[b][0]) % (1 << 64) in range(1 << 64) and ((groups[a][0] ^ groups[b][0]) & (1 << 64) - 1).bit_count() <= 2]
            least = min(parent[b] for b in near)
            old = {parent[b] for b in near}
            parent = {b: least if p in old else p for b, p in parent.items()}
    assert {i: g[1] for i, g in groups.items()} == parent
    assert sorted(r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()) == sorted(set(parent.values()))


def test_crowded_fingerprints_lose_no_link(spark):
    flipped = [0, *(1 << b for b in range(20)), *(3 << b for b in range(30, 50)), 7 << 60]
    near = spark.createDataFrame([(f - (1 << 64) if f >> 63 else f,) for f in flipped], "fingerprint long")
    found = {r["node"]: r["root"] for r in components.connected_components(simhash.link_fingerprints(near)).collect()}
    assert len(found) == 41 and len(set(found.values())) == 1


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (91, 90)], "a long, b long").repartition(4)
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_decontamination_finds_edited_copies(spark):
    item = "seven quick brown foxes jumped over the lazy sleeping dog near an old river bank".split()
    edited = [w if i % 5 else "changed" for i, w in enumerate(item)]
    filler = "one two three four five six seven eight nine ten".split() * 30
    texts = [None, "", " ".join(item), " ".join(filler + item + filler), " ".join(filler + edited), " ".join(filler + item[:4] + filler), "over the"]
    benchmark = spark.createDataFrame([(5, " ".join(item).upper()), (6, None), (7, ""), (8, "Over the")], "item_id long, text string")
    docs = docs_of(spark, texts)
    found = by_id(decontamination.find_copies(docs, benchmark), "item_id", "score", "last_word")
    assert found.keys() == {5, 4, 3, 1} and found[1] == (8, 1.0, 1) and found[5] == (5, 1.0, 14) and found[4] == (5, 1.0, 314)
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [2, 6, 7]
    assert decontamination.find_copies(docs, benchmark.limit(0)).count() == 0


def test_edited_copies_are_found_beside_many_exact_ones(spark):
    rng = np.random.default_rng(4)
    item = [f"w{i}" for i in range(40)]
    edited = [" ".join(w if keep else f"x{i}" for w, keep in zip(item, rng.random(40) > 0.25)) for i in range(300)]
    docs = docs_of(spark, edited + [" ".join(item)] * 700)
    found = decontamination.find_copies(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    number = decontamination.WordNumbers(set(item))
    aligned = [decontamination.alignment(number.of(item), number.of(text.split()))[0] >= 0.35 * 40 for text in edited]
    assert found.where("doc_id > 700").count() == sum(aligned) > 280 and found.where("doc_id <= 700").count() == 700


def test_a_phrase_that_many_items_share_is_not_aligned_with_each(monkeypatch):
    """Made-up questions with one beginning, and questions that differ in a single word."""
    rng = np.random.default_rng(2)
    phrase = "which of the following is the best answer to this"
    questions = [f"{phrase} {' '.join(f'w{w}' for w in rng.integers(0, 3000, 12))}" for _ in range(2000)]
    alike = [f"how much is the sum of all the numbers from one up to number{i}" for i in range(100)]
    texts = questions + alike + questions[:5]
    numbers = decontamination.WordNumbers({w for t in texts for w in decontamination.words_of(t)})
    items = decontamination.BenchmarkItems(list(range(len(texts))), texts, numbers, np.full(len(numbers.number) + 1, 1e-3))
    aligned, alignment = [], decontamination.alignment
    monkeypatch.setattr(decontamination, "alignment", lambda *a: aligned.append(1) or alignment(*a))
    clean = f"so {phrase} question " * 50
    assert items.copies(clean) == [] and not aligned
    for i in range(20):
        words = questions[i].split()
        words[rng.integers(10, 22)] = words[3] = "edited"
        assert i in {c["item_id"] for c in items.copies(f"{clean} {' '.join(words)} {clean}")}
    assert {c["item_id"] for c in items.copies(questions[0])} >= {0, 2100}
    assert {c["item_id"] for c in items.copies(alike[7])} == set(range(2000, 2100))


def test_alignment_equals_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 4, 8), rng.integers(0, 4, 12)
        table = np.zeros((9, 13), int)
        for i, j in product(range(8), range(12)):
            table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontamination.alignment(a, b)[0] == table.max()


def test_cross_entropy_difference_prefers_the_target(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = lm_selection.entropy_differences(docs, labels.where("quality = 1 and doc_id % 2 = 0")).select("doc_id", F.col("score").alias("s"))
    unseen = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").avg("s").collect()
    mean = {r["quality"]: r["avg(s)"] for r in unseen}
    assert mean[1] < mean[0]
    odd = docs_of(spark, ["the", None, ""])
    assert [v[0] is None for _, v in sorted(by_id(lm_selection.entropy_differences(odd, odd.select("doc_id")), "score").items())] == [True, True, False]
    assert lm_selection.entropy_differences(odd.limit(0), odd.select("doc_id")).count() == 0


def test_every_good_document_is_in_the_target_model(spark, tmp_path):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word w"), F.col("id") % 500).alias("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    assert lm_selection.document_scores(spark, str(tmp_path)).where("score <> 0").count() == 0


def test_length_limits_use_all_documents(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    models = language_id.learn_languages(docs)
    monkeypatch.setattr(language_id, "SAMPLE_DOCS", 0)
    assert set(language_id.length_limits(docs, models)) == set(models.languages)


def test_losses_equal_exact_counts_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lm_selection, "BLOCK_CHARS", 9000)
    rng = np.random.default_rng(3)
    texts = [None, "", *(" ".join(f"w{w}" for w in rng.integers(0, 60_000, 2000)) for _ in range(40)), "w1 w2, w1 w2!", *ODD_TEXTS]
    docs = docs_of(spark, texts)
    tokens = {len(texts) - i: ["", *lm_selection.tokens_of(t)] for i, t in enumerate(texts)}
    kinds = len({t for own in tokens.values() for t in own[1:]})
    want = {i: [] for i in tokens}
    for chosen in ([i for i in tokens if i % 3 == 0], list(tokens)):
        single = Counter(t for i in chosen if len(tokens[i]) > 1 for t in tokens[i])
        pairs = Counter(p for i in chosen for p in zip(tokens[i], tokens[i][1:]))
        total = sum(single.values()) - single[""]
        for i, own in tokens.items():
            nats = [-log((pairs[a, b] + 50 * (single[b] + 1) / (total + kinds)) / (single[a] + 50)) for a, b in zip(own, own[1:])]
            want[i].append(sum(nats) / len(nats) if nats else None)
    got = by_id(lm_selection.entropy_differences(docs, docs.where("doc_id % 3 = 0")), "n_tokens", "target_loss", "background_loss")
    assert got == {i: (len(tokens[i]) - 1, *(x if x is None else pytest.approx(x) for x in want[i])) for i in tokens}


def test_archives_round_trip(spark):
    from tagwright.operators.sinks import new_folder

    pages = {1: "same", 2: "<p>é</p>", 3: None, 4: "same", 5: "", 9: "same", 7: "x" * 70_000}
    rows = spark.createDataFrame([(i, f"http://a/{i}\r\nX: 1" if i != 2 else None, h, "z") for i, h in pages.items()], "page_id long, url string, html string, shard string")
    folder = new_folder(spark, "test-archives")
    manifest = warc.write_archives(rows.drop("shard"), folder, shard_bytes=1500, file_bytes=200)
    assert manifest.count() > 2
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    first = {"same": 1, "": 3}
    for i, html in pages.items():
        payload, r = (html or "").encode(), got[i]
        refers = first.get(html or "", i)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if refers == i else ("revisit", refers))
        assert r["payload"] == (payload if refers == i else None)
    again = new_folder(spark, "test-archives")
    assert sorted(warc.write_archives(rows, again, shard_bytes=1500, file_bytes=200).collect()) == sorted(manifest.collect())
    empty = new_folder(spark, "test-archives")
    warc.write_archives(rows.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_threshold_search_equals_full_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(2)
    vectors = [rng.integers(-3, 4, 3) / 1024 for _ in range(300)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [1.0, None, 0.0]), (1200, [float("nan")] * 3), (1300, [float("inf")] * 3), (1400, []), (1500, [0.5])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    frame = frame.select("vec_id", vector_search.whole_numbers(frame.embedding).alias("vector"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.nearest(frame, frame.where("vec_id % 100 = 0"), 10).collect()}
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(int)
    want = {}
    for q in (0, 100, 200):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-int(whole[i] @ whole[q]), i))[:10]
        want |= {(q, n): (i, int(whole[i] @ whole[q])) for n, i in enumerate(order, 1)}
    assert got == want


def test_archives_keep_every_payload_of_a_repeated_id(spark):
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "other"), (2, "u", "third"), (3, "u", "third"), (4, "u", "new"), (4, "u", "new")]
    folder = warc.new_folder(spark, "repeated-ids")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = sorted((r["page_id"], bytes(r["payload"] or b"").decode(), r["refers_to"] or 0) for r in warc.read_archives(spark, folder).collect())
    assert got == [(1, "same", 0), (2, "", 1), (2, "other", 0), (2, "third", 0), (3, "", 2), (4, "new", 0), (4, "new", 0)]


def test_questions_to_the_counts_are_not_kept_beside_the_blocks(spark, monkeypatch):
    alone, written = lm_selection.materialize_alone, []
    monkeypatch.setattr(lm_selection, "materialize_alone", lambda df: written.append(df.columns) or alone(df))
    docs = spark.createDataFrame([(1, "one two"), (2, "two three")], "doc_id long, text string")
    assert lm_selection.entropy_differences(docs, docs.where("doc_id = 1")).count() == 2
    assert any("totals" in columns for columns in written)
