"""Removes passages that an earlier document already has, byte by byte.

A passage counts from 50 bytes on. Each 50-byte string belongs to the seed in it whose
hash is smallest, so equal strings have equal seeds wherever they stand. The seeds alone
are compared first. Texts are then cut into runs of neighbouring strings with one seed,
and runs whose seed several documents have are dealt by seed to shards of bounded size.
A shard sorts their strings with suffix arrays; common prefixes of neighbours then tell
which strings are equal. If one seed has more runs than an array holds, they are sorted
in blocks that are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.common import materialize_alone, read_table, utf8_bytes

PASSAGE = 50
SEED = 16
SLICE = 1 << 21  # bytes of text looked at together
RUN_STARTS = 64  # strings in a run at most
UNIT_BYTES = 1 << 24  # bytes of text whose runs are cut and dealt together
SEED_SHARD_BYTES = 1 << 26  # bytes of text whose seeds are compared together
SEED_BITS = 40  # bits of a seed that are compared first; a chance match only costs the sorting of its runs
SHARD_BYTES = 1 << 23  # bytes of runs for each shard
FAN_OUT = 4096  # packages that one task makes from a unit; more shards are reached in several steps
BLOCK_BYTES = 1 << 18  # bytes of runs in one suffix array
GAP = 8  # zeros behind each run in a suffix array
LAST_ID = (1 << 63) - 1
RUN_BYTES = 67  # bytes of a run on average: 18 strings of 50 bytes that begin side by side
RUNS = pa.schema([
    ("doc_id", pa.int64()), ("mark", pa.int64()), ("start", pa.int64()), ("starts", pa.int64()), ("text", pa.binary()),
])
NO_PACKAGES = pa.table({"shard": pa.array([], pa.int64()), "runs": pa.array([], pa.binary())})
CUT_OUT = pa.struct([("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each string of 16 bytes."""
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    mixed = eight[: 8 - SEED] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += eight[SEED - 8 :]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def seeds_of(texts: pa.Array) -> np.ndarray:
    """The seed of each run; zero where its text is null."""
    data, offsets = utf8_bytes(texts)
    seeds = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        hashes = np.append(seed_hashes(data), np.uint64(0))
        between = np.stack([offsets[filled], offsets[filled + 1] - SEED + 1], axis=1)
        seeds[filled] = np.minimum.reduceat(hashes, between.ravel())[::2]
    return seeds


def seed_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of neighbouring strings with one seed, a slice of the texts at a time.

    Gives where the slice begins, its bytes, and for each run its start in the slice, its number of strings and its seed.
    """
    for begin in range(0, len(data) - PASSAGE + 1, SLICE):
        part = data[begin : begin + SLICE + PASSAGE - 1]
        least, width = seed_hashes(part), 1
        while width < PASSAGE - SEED + 1:
            step = min(width, PASSAGE - SEED + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        ends = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, begin + len(part), "left")] - begin
        inside = np.ones(len(least), bool)
        across = (ends[:, None] - np.arange(1, PASSAGE)).ravel()
        inside[across[(across >= 0) & (across < len(least))]] = False
        new = np.flatnonzero((least[1:] != least[:-1]) | (inside[1:] != inside[:-1])) + 1
        starts = np.concatenate([[0], new])
        lengths = np.diff(starts, append=len(least))
        starts, lengths = starts[inside[starts]], lengths[inside[starts]]
        yield begin, part, starts, lengths, least[starts]


def short_seeds(seeds: np.ndarray) -> np.ndarray:
    return seeds >> np.uint64(64 - SEED_BITS)


def seeds_by_unit(units: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The short seeds of some texts, a slice at a time, with the numbers that deal them to shards.

    A seed is given once for each text, with the text's unit and whether another text of the
    slice has it. These are shared already: only the first goes where all equal seeds meet.
    """
    for begin, _, starts, _, seeds in seed_runs(data, offsets):
        row, seeds = np.searchsorted(offsets, begin + starts, "right") - 1, short_seeds(seeds)
        order = np.lexsort([row, seeds])
        row, seeds = row[order], seeds[order]
        new = np.append(True, (row[1:] != row[:-1]) | (seeds[1:] != seeds[:-1]))[: len(row)]
        unit, seeds = units[row[new]], seeds[new]
        same = seeds[1:] == seeds[:-1]
        again, ahead = np.append(False, same)[: len(seeds)], np.append(same, False)[: len(seeds)]
        dealt_by = np.where(again, unit.astype(np.uint64), seeds)
        by_unit = np.argsort(unit, kind="stable")  # packages are smaller for it
        yield pa.table({"unit": unit, "seed": seeds, "shared": again | ahead}).take(by_unit), dealt_by[by_unit]


def cut_runs(
    ids: np.ndarray, marks: np.ndarray, data: np.ndarray, offsets: np.ndarray, shared: np.ndarray | None = None
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The runs of some documents' texts, a slice at a time, with the numbers that deal them to shards.

    These are the seeds. With ``shared``, some short seeds in ascending order, only runs with
    one of these are cut. A run that an earlier document of the slice has too needs no
    search, as all of it is to go; it is passed on without its text, to any shard.
    """
    for begin, part, starts, lengths, seeds in seed_runs(data, offsets):
        if shared is not None:
            short = short_seeds(seeds)
            wanted = shared[np.minimum(np.searchsorted(shared, short), len(shared) - 1)] == short
            starts, lengths, seeds = starts[wanted], lengths[wanted], seeds[wanted]
        pieces = -(-lengths // RUN_STARTS)
        before = RUN_STARTS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        starts, lengths = np.repeat(starts, pieces) + before, np.minimum(np.repeat(lengths, pieces) - before, RUN_STARTS)
        if not len(starts):
            continue
        raw = part.tobytes()
        texts = pa.array([raw[a:b] for a, b in zip(starts.tolist(), (starts + lengths + PASSAGE - 1).tolist())], pa.binary())
        row = np.searchsorted(offsets, begin + starts, "right") - 1
        known = ids[row] > first_ids(texts, ids[row])
        texts = pc.if_else(pa.array(known), pa.scalar(None, pa.binary()), texts)
        runs = pa.table([ids[row], marks[row], begin + starts - offsets[row], lengths, texts], RUNS)
        yield runs, np.where(known, marks[row].astype(np.uint64), np.repeat(seeds, pieces))


def first_ids(texts: pa.Array, ids: np.ndarray) -> np.ndarray:
    """For each text the smallest id that any equal text has."""
    same = texts.dictionary_encode().indices.to_numpy()
    least = np.full(same.max(initial=-1) + 1, LAST_ID)
    np.minimum.at(least, same, ids)
    return least[same]


def packed(runs: pa.Table, dealt_by: np.ndarray, shards: int, step: int) -> pa.RecordBatch:
    """Compressed packages of runs, or of seeds, one for each group of ``step`` shards."""
    group = dealt_by % np.uint64(shards) // np.uint64(step)
    order = np.argsort(group, kind="stable")
    groups, firsts = np.unique(group[order], return_index=True)
    runs, packages = runs.take(order), []
    for a, b in zip(firsts, [*firsts[1:], len(runs)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, runs.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
            out.write_table(runs.slice(a, b - a).combine_chunks())
        packages.append(sink.getvalue().to_pybytes())
    return pa.record_batch({"shard": groups.astype(np.int64) * step, "runs": pa.array(packages, pa.binary())})


def unpacked(packages: pa.Table | pa.RecordBatch, column: str = "runs") -> Iterator[pa.Table]:
    for package in packages.column(column):
        yield pa.ipc.open_stream(package.as_buffer()).read_all()


def suffix_order(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs in ``text``, sorted by what follows them in their run.

    Each run is followed by eight zeros. These places have ranks of their own below all
    others, the last ones the lowest, so suffixes that end are told apart there and no
    comparison goes on into the next run. After a first
    sort by eight bytes, only groups of still equal suffixes are sorted on, each time by
    the ranks of the suffixes that begin where the known order ends.
    """
    run, sorted_by = np.repeat(np.arange(len(sizes)), sizes + GAP), 8
    before_next = np.cumsum(sizes + GAP)[run] - 1 - np.arange(len(text))
    order, ranks = np.flatnonzero(before_next >= GAP), before_next * len(sizes) + run
    keys = np.ndarray(len(text) - 7, ">u8", np.ascontiguousarray(text), strides=(1,))[order].astype(np.uint64)
    by_key = np.argsort(keys, kind="stable")
    order, keys, places = order[by_key], keys[by_key], np.arange(len(order))
    while len(places):
        # A suffix ranks by the place where its group begins.
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + GAP * len(sizes)
        places = places[~(new & np.append(new[1:], True))]
        equal = order[places]
        keys = ranks[equal] * (len(text) + GAP * len(sizes)) + ranks[equal + sorted_by]
        by_key = np.argsort(keys, kind="stable")
        order[places], keys, sorted_by = equal[by_key], keys[by_key], 2 * sorted_by
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix in ``order`` shares with the one before it.

    ``order`` has the first ``lengths`` suffixes of each run at ``starts``, and ``most`` bytes
    follow each. All runs are walked at the same time. A step ahead costs one shared byte
    at most, so the comparison goes on from there, unless the partner's run has ended.
    """
    place = np.full(len(text) + 1, -1)
    place[order] = np.arange(len(order))
    shared, length = np.zeros(len(order), np.int64), np.zeros(len(starts), np.int64)
    for ahead in range(lengths.max(initial=0)):
        going = np.flatnonzero(lengths > ahead)
        here = starts[going] + ahead
        partner = order[place[here] - 1]
        now = np.maximum(length[going] - 1, 0)
        growing = np.flatnonzero(place[here] > 0)
        while len(growing):
            growing = growing[now[growing] < most]
            growing = growing[text[here[growing] + now[growing]] == text[partner[growing] + now[growing]]]
            now[growing] += 1
        shared[place[here]] = np.where(place[here] > 0, now, 0)
        length[going] = np.where((place[here] > 0) & (place[partner + 1] >= 0), now, 0)
    return shared


def earliest_owners(texts: pa.Array, owners: np.ndarray) -> np.ndarray:
    """For each 50-byte string of each run, one after another, the smallest owner of any run that holds it."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    block_of = np.cumsum(sizes) // (2 * BLOCK_BYTES)
    blocks, strings, least = [], np.zeros(0, f"S{PASSAGE + 1}"), np.zeros(0, np.int64)
    for block in np.unique(block_of):
        inside = block_of == block
        starts, lengths = np.cumsum(sizes[inside] + GAP) - sizes[inside] - GAP, sizes[inside] - PASSAGE + 1
        begins = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        text = np.frombuffer(b"".join(t + bytes(GAP) for t in texts.filter(pa.array(inside)).to_pylist()), np.uint8)
        owner = np.full(len(text), -1)
        owner[begins] = np.arange(len(begins))
        order = suffix_order(text, sizes[inside])
        order = order[owner[order] >= 0]
        firsts = np.flatnonzero(common_prefixes(text, order, starts, lengths, PASSAGE) < PASSAGE)
        number = np.zeros(len(begins), np.int64)
        number[owner[order]] = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(order)))
        own = np.minimum.reduceat(np.repeat(owners[inside], lengths)[owner[order]], firsts)
        if block_of[0] == block_of[-1]:
            return own[number]
        # A last byte that is never zero, as numpy ignores zeros at the end.
        found = np.ones((len(firsts), PASSAGE + 1), np.uint8)
        found[:, :PASSAGE] = text[order[firsts][:, None] + np.arange(PASSAGE)]
        found = found.view(strings.dtype).ravel()
        at = np.searchsorted(strings, found)
        old = at < len(strings)
        old[old] = strings[at[old]] == found[old]
        least[at[old]] = np.minimum(least[at[old]], own[old])
        strings, least = np.insert(strings, at[~old], found[~old]), np.insert(least, at[~old], own[~old])
        blocks.append((found, number))
    return np.concatenate([least[np.searchsorted(strings, found)][number] for found, number in blocks])


def shared_seeds(packages: pa.Table, units: int) -> pa.Table:
    """The seeds of this shard that several texts have, in a package for each unit where they occur."""
    seeds = pa.concat_tables(unpacked(packages))
    unit, seed, shared = (seeds.column(c).to_numpy() for c in ("unit", "seed", "shared"))
    order = np.lexsort([unit, seed])
    unit, seed, shared = unit[order], seed[order], shared[order]
    same = seed[1:] == seed[:-1]
    shared = shared | np.append(False, same) | np.append(same, False)
    unit, seed = unit[shared], seed[shared]
    new = np.append(True, (unit[1:] != unit[:-1]) | (seed[1:] != seed[:-1]))[: len(unit)]
    made = packed(pa.table({"seed": seed[new]}), unit[new].astype(np.uint64), units, 1)
    sizes = np.bincount(unit[new], minlength=units)[made.column("shard").to_numpy()]
    return pa.table([made.column("shard"), pa.array(sizes, pa.int64()), made.column("runs")], ["unit", "seeds", "package"])


def repeats_in_shard(packages: pa.Table) -> pa.Table:
    """The spans of each document that an earlier one has, as far as their runs are in this shard."""
    runs, spans = pa.concat_tables(unpacked(packages)), []

    def whole(which: np.ndarray) -> None:
        gone = runs.filter(pa.array(which))
        start, starts = gone.column("start").to_numpy(), gone.column("starts").to_numpy()
        spans.append((gone.column("doc_id").to_numpy(), gone.column("mark").to_numpy(), start, start + starts + PASSAGE - 1))

    whole(runs.column("text").is_null().to_numpy())
    runs = runs.filter(runs.column("text").is_valid())
    runs = runs.take(np.argsort(seeds_of(runs.column("text").combine_chunks()), kind="stable"))
    if len(runs):
        texts, ids = runs.column("text").combine_chunks(), runs.column("doc_id").to_numpy()
        later = ids > first_ids(texts, ids)
        whole(later)
        runs, texts, ids = runs.filter(pa.array(~later)), texts.filter(pa.array(~later)), ids[~later]
        texts = texts.dictionary_encode()
        same, different = texts.indices.to_numpy(), texts.dictionary
        owners = np.zeros(len(different), np.int64)
        owners[same] = ids
        lengths = pc.binary_length(different).to_numpy().astype(np.int64) - PASSAGE + 1
        text_of, ends = np.repeat(np.arange(len(different)), lengths), np.cumsum(lengths)
        # Texts stand in the order of their seeds. Equal strings have one seed, so parts between seeds need no merging.
        seeds = seeds_of(different)
        last_of_seed = np.flatnonzero(np.append(seeds[1:] != seeds[:-1], True))
        part = np.cumsum(lengths + PASSAGE - 1)[last_of_seed] // BLOCK_BYTES
        cuts = [0, *(last_of_seed[np.flatnonzero(np.diff(part))] + 1), len(different)]
        earliest = [earliest_owners(different.slice(a, b - a), owners[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
        gone = np.flatnonzero(np.concatenate(earliest) < owners[text_of])
        # Neighbouring strings of one text make a span; each row with that text gets all its spans.
        new = np.flatnonzero((np.diff(gone, prepend=-2) > 1) | (np.diff(text_of[gone], prepend=-1) > 0))
        last = gone[np.append(new[1:], len(gone)) - 1] if len(new) else gone
        first, of = gone[new], text_of[gone[new]]
        offset = (ends - lengths)[of]
        count = np.bincount(of, minlength=len(different))
        rows = np.repeat(np.arange(len(same)), count[same])
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(count[same]) - count[same], count[same])
        span = (np.cumsum(count) - count)[same[rows]] + nth
        marks, start = runs.column("mark").to_numpy()[rows], runs.column("start").to_numpy()[rows]
        spans.append((ids[rows], marks, start + (first - offset)[span], start + (last - offset)[span] + PASSAGE))
    return pa.table([np.concatenate(c) for c in zip(*spans)], ["doc_id", "mark", "start", "end"])


def take_out(text: bytes, spans: list[dict]) -> dict:
    """The spans, with those that touch or overlap joined, and the bytes outside them."""
    joined, kept, end = [], [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if joined and span["start"] <= end:
            joined[-1]["end"] = end = max(end, span["end"])
        else:
            kept.append(text[end : span["start"]])
            joined.append(dict(span))
            end = span["end"]
    return {"removed": joined, "kept": b"".join([*kept, text[end:]])}


def repeated_spans(texts: DataFrame) -> DataFrame:
    """All spans that a text shares with one of a smaller doc_id; they may overlap.

    ``texts`` has doc_id, mark (to tell texts of one id apart) and text, none null.
    Columns: doc_id, mark, start, end.
    """
    texts = texts.where(F.octet_length("text") >= PASSAGE)
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    units, seed_shards = (max(-(-size // most), 1) for most in (UNIT_BYTES, SEED_SHARD_BYTES))
    texts = texts.select("doc_id", "mark", "text", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(units)).alias("unit"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, dealt_by in seeds_by_unit(batch.column("unit").to_numpy(), *utf8_bytes(batch.column("text"))):
                yield packed(found, dealt_by, seed_shards, 1)

    def compare(packages: pa.Table) -> pa.Table:
        return shared_seeds(packages, units)

    shared = texts.select("unit", "text").mapInArrow(seeds, "shard long, runs binary")
    shared = materialize_alone(shared.groupBy("shard").applyInArrow(compare, "unit long, seeds long, package binary"))
    found = shared.agg(F.sum("seeds")).first()[0] or 0
    shards, step = max(-(-found * RUN_BYTES // SHARD_BYTES), 1), 1
    while step * FAN_OUT < shards:
        step *= FAN_OUT

    def cut(texts: pa.Table, packages: pa.Table) -> pa.Table:
        wanted = [table.column("seed").to_numpy() for table in unpacked(packages, "package")]
        if not wanted or not len(texts):
            return NO_PACKAGES
        ids, marks = texts.column("doc_id").to_numpy(), texts.column("mark").to_numpy()
        data, offsets = utf8_bytes(texts.column("text").cast(pa.large_string()).combine_chunks())
        parts = list(cut_runs(ids, marks, data, offsets, np.sort(np.concatenate(wanted))))
        if not parts:
            return NO_PACKAGES
        runs, dealt_by = zip(*parts)
        return pa.Table.from_batches([packed(pa.concat_tables(runs), np.concatenate(dealt_by), shards, step)])

    packages = texts.groupBy("unit").cogroup(shared.groupBy("unit")).applyInArrow(cut, "shard long, runs binary")
    while step > 1:
        step //= FAN_OUT

        def deal(batches: Iterator[pa.RecordBatch], step: int = step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    runs = pa.concat_tables(unpacked(batch.slice(start, 256)))
                    texts, marks = runs.column("text").combine_chunks(), runs.column("mark").to_numpy().astype(np.uint64)
                    dealt_by = np.where(texts.is_null().to_numpy(zero_copy_only=False), marks, seeds_of(texts))
                    yield packed(runs, dealt_by, shards, step)

        packages = packages.repartition("shard").sortWithinPartitions("shard").mapInArrow(deal, "shard long, runs binary")
    return packages.groupBy("shard").applyInArrow(repeats_in_shard, "doc_id long, mark long, start long, end long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id has too.

    ``docs`` needs doc_id (a whole number) and text. Every byte goes that lies in a
    string of 50 bytes of an earlier document, as the texts are given. Adds, or replaces,
    the columns removed (start and end of each span, in bytes) and kept (the other bytes;
    a cut may fall inside a character). Rows that share a doc_id count as one document,
    a null id counts as the largest, and a null text as empty.
    """

    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), spans)
        return pa.array([take_out(t.as_py(), s.as_py() or []) for t, s in rows], CUT_OUT)

    given = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("given")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id")
    rows = docs.select(given, doc_id, F.xxhash64("text").alias("mark"))
    text = F.coalesce("given.text", F.lit(""))
    spans = materialize_alone(repeated_spans(rows.select("doc_id", "mark", text.alias("text"))))
    spans = spans.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = rows.join(spans, ["doc_id", "mark"], "left").select("given", cut_out(text, F.col("spans")).alias("cut"))
    others = [F.col(f"given.`{c}`") for c in docs.columns if c not in ("removed", "kept")]
    return cut.select(*others, "cut.removed", "cut.kept")


def remaining_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document. Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    docs = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.octet_length("kept").cast("long")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - kept).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
