"""Sinks: wide-column cells, tag bitmaps and batched export to external stores.

Cells are (row_key, family, qualifier, value) rows; an upsert replaces cells
with the same (row_key, qualifier) and keeps the rest. Bitmaps are stored as
(key, word_idx, word) rows of 32-bit words held in a bigint, with the bit of
customer ``id`` at position ``id mod 32`` from the most significant bit of
word ``id div 32``. Both are plain DataFrames, so the stores below are just
Parquet files on a shared folder: every write adds files and never overwrites
those being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tagwright.functions.exprs import bit_of, entity_from_row_key, row_key

FAMILY = "cf"
CELL_KEY = ("row_key", "qualifier")
BITMAP_KEY = ("key", "word_idx")
WORD_BITS = 32


def to_cells(df: DataFrame, qualifier: str, value: str, *more: str, family: str = FAMILY) -> DataFrame:
    """Cells of a long-form set: row key from ``entity_id``, one cell per row, and ``more`` columns as they are."""
    return df.select(
        row_key(F.col("entity_id")).alias("row_key"),
        F.lit(family).alias("family"),
        F.col(qualifier).alias("qualifier"),
        F.col(value).alias("value"),
        *more,
    )


def upsert_cells(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """New cells plus the existing cells whose (row_key, qualifier) is not rewritten."""
    if existing is None:
        return new
    kept = existing.join(new.select(*CELL_KEY), list(CELL_KEY), "left_anti")
    return kept.unionByName(new)


def cells_to_long(cells: DataFrame) -> DataFrame:
    """Stored cells back as (entity_id, name, value)."""
    return cells.select(
        entity_from_row_key(F.col("row_key")).alias("entity_id"),
        F.col("qualifier").alias("name"),
        "value",
    )


def build_tag_bitmaps(tags: DataFrame, prefix: str, key_col: str = "tag_value") -> DataFrame:
    """One bitmap per ``prefix + key`` with a set bit per customer carrying it.

    Aggregates by (key, word_idx), so even a value that a third of all
    customers carry spreads over one group per 32 ids. A negative id fails.
    """
    eid = F.col("entity_id")
    checked = F.when(eid < 0, F.raise_error(F.concat(F.lit("negative customer id "), eid.cast("string")))).otherwise(eid)
    return (
        tags.select(F.concat(F.lit(prefix), F.col(key_col)).alias("key"), checked.alias("entity_id"))
        .select("key", F.floor(F.col("entity_id") / WORD_BITS).cast("bigint").alias("word_idx"),
                bit_of(F.col("entity_id")).alias("bit"))
        .groupBy(*BITMAP_KEY)
        .agg(F.bit_or("bit").alias("word"))
    )


def merge_bitmaps(*bitmaps: DataFrame) -> DataFrame:
    """Union of bitmaps: words of equal (key, word_idx) combined by bitwise or."""
    parts = [b for b in bitmaps if b is not None]
    out = parts[0]
    for b in parts[1:]:
        out = out.unionByName(b)
    return out.groupBy(*BITMAP_KEY).agg(F.bit_or("word").alias("word"))


def index_differences(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Per bitmap key: members stored, those that ``right`` lacks (stale) and those that only ``right`` has (missing)."""
    words = (
        stored.select(*BITMAP_KEY, F.col("word").alias("stored"), F.lit(0).cast("bigint").alias("right"))
        .unionByName(right.select(*BITMAP_KEY, F.lit(0).cast("bigint").alias("stored"), F.col("word").alias("right")))
        .groupBy(*BITMAP_KEY)
        .agg(F.bit_or("stored").alias("stored"), F.bit_or("right").alias("right"))
    )
    both = F.bit_count(F.col("stored").bitwiseAND(F.col("right")))
    return words.groupBy("key").agg(
        F.sum(F.bit_count("stored")).alias("members"),
        F.sum(F.bit_count("stored") - both).alias("stale"),
        F.sum(F.bit_count("right") - both).alias("missing"),
    )


def bitmap_members(bitmaps: DataFrame) -> DataFrame:
    """Decode bitmaps into (key, entity_id), one row per set bit."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)),
        lambda p: F.call_function("shiftright", F.col("word"), F.lit(WORD_BITS - 1) - p).bitwiseAND(F.lit(1)) == 1,
    )
    return bitmaps.select("key", "word_idx", F.explode(positions).alias("pos")).select(
        "key", (F.col("word_idx") * WORD_BITS + F.col("pos")).cast("bigint").alias("entity_id")
    )


def bitmap_cardinality(bitmaps: DataFrame) -> DataFrame:
    """Members per key: the set bits over all of its words."""
    return bitmaps.groupBy("key").agg(F.sum(F.bit_count("word")).cast("bigint").alias("members"))


# ---------------------------------------------------------------------------
# Snapshot stores on a shared folder
# ---------------------------------------------------------------------------

def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's checkpoint directory.

    On a local master with none configured, a fresh local folder is created
    and set; on a cluster an unset checkpoint directory is an error, since a
    machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagwright-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


class SnapshotStore:
    """A table kept as numbered Parquet snapshots plus a manifest.

    ``commit`` writes a new snapshot folder and only then appends its entry
    to the manifest, so a run that dies mid-write leaves the previous
    snapshot current. Snapshots are never overwritten. A store takes one writer
    at a time: a commit fails if another has been made since this writer last
    read the store, so no update is lost silently.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.manifest = f"{self.root}/_manifest"
        self._latest: tuple[int, str] | None | bool = False

    def _read_latest(self) -> tuple[int, str] | None:
        if self._latest is False:
            self._latest = self._stored_latest()
        return self._latest

    def _stored_latest(self) -> tuple[int, str] | None:
        """The manifest's last entry; None if there is no manifest yet. Any other failure to read it is an error."""
        try:
            entries = self.spark.read.schema("seq long, path string").option("mode", "FAILFAST").json(self.manifest)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        top = entries.orderBy(F.col("seq").desc()).limit(1).collect()
        return (top[0]["seq"], top[0]["path"]) if top else None

    def current(self) -> DataFrame | None:
        latest = self._read_latest()
        if latest is None:
            return None
        return self.spark.read.schema(self.schema).parquet(latest[1])

    def read(self) -> DataFrame:
        cur = self.current()
        return cur if cur is not None else self.spark.createDataFrame([], self.schema)

    def commit(self, df: DataFrame) -> DataFrame:
        latest = self._read_latest()
        seq = 0 if latest is None else latest[0] + 1
        path = f"{self.root}/snapshot-{seq:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        if self._stored_latest() != latest:
            self._latest = False
            raise RuntimeError(f"another writer has changed the store {self.root}; run the job again")
        self.spark.createDataFrame([(seq, path)], "seq long, path string").coalesce(1).write.mode(
            "append"
        ).json(self.manifest)
        self._latest = (seq, path)
        return self.spark.read.schema(self.schema).parquet(path)


class ChangeLog:
    """What was written to one or several stores, in order.

    An entry is a single file and may change several stores. It appears as a whole or
    not at all, so readers find all of these stores as before or all as after it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self) -> list[Row]:
        """All changes in order; none if there is no log yet. Any other failure to read it is an error."""
        try:
            changes = self.spark.read.schema(LOG_SCHEMA).option("mode", "FAILFAST").json(f"{self.folder}/*")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted(changes.collect(), key=lambda e: e["change"])

    def enter(self, entry: str, changes: Sequence[Row]) -> None:
        self.spark.createDataFrame(changes, LOG_SCHEMA).coalesce(1).write.json(f"{self.folder}/{entry}")


def change(store: str, name: str, cleared: str | None = None, replaces: Sequence[str] = ()) -> Row:
    """A change of one store, as the log keeps it."""
    return Row(change=name, cleared=cleared, replaces=list(replaces), store=store)


class ChangeStore:
    """A table kept as change sets: a write adds only its own rows, and a read combines the sets by key.

    A change set is stored in a folder of its own and then entered in the log, so
    a write that dies midway leaves the table as it was, and writers at the same
    time keep each other's rows. Where several sets hold a key, the latest counts;
    of two writers at the same time either may be the later one. Stores that are given
    one log can be changed together with :func:`publish`.

    When a write finds more than ``max_changes`` sets, it also stores the combined
    table as one set in their place. The replaced folders stay, since readers may
    still use them; ``replaced_folders`` names them for clearing up.
    """

    max_changes = 16

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], log: ChangeLog | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = self.root.rsplit("/", 1)[-1]
        self.schema = schema
        self.keys = list(keys)
        self.log = log or ChangeLog(spark, f"{self.root}/_manifest")

    def combine(self, rows: DataFrame) -> DataFrame:
        """One row per key from the rows of several change sets, told apart by ``change``."""
        values = [c for c in rows.columns if c not in (*self.keys, "change")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "change").alias("latest"))
        return latest.select(*self.keys, "latest.*")

    def live(self, log: Sequence[Row]) -> list[Row]:
        """This store's changes that still count. A change without a store's name is from a log of this store alone."""
        own = [e for e in log if e["store"] in (None, self.name)]
        replaced = {name for e in own for name in e["replaces"]}
        return [e for e in own if e["change"] not in replaced]

    def folder(self, name: str) -> str:
        return f"{self.root}/changes/change={name}"

    def at(self, log: Sequence[Row]) -> DataFrame:
        """The table as the given log entries leave it."""
        return self.rows(log)

    def rows(self, log: Sequence[Row]) -> DataFrame:
        """The table with all stored columns, also those that readers don't see."""
        live = self.live(log)
        sets = [self.folder(e["change"]) for e in live if e["cleared"] is None]
        if not sets:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, change string").option("basePath", f"{self.root}/changes")
        rows = reader.parquet(*sets)
        for e in live:
            if e["cleared"] is not None:
                gone = (F.col("change") < e["change"]) & F.startswith(F.col(self.keys[0]), F.lit(e["cleared"]))
                rows = rows.where(~gone)
        columns = [c for c in rows.columns if c != "change"]
        return (self.combine(rows) if len(sets) > 1 else rows).select(*columns)

    def read(self) -> DataFrame:
        return self.at(self.log.read())

    def is_empty(self) -> bool:
        """Whether nothing has been written yet."""
        return not self.live(self.log.read())

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Add ``rows``, which take the place of older ones with their keys; returns the table."""
        return self.at(publish({self: rows}))

    def replaced_folders(self) -> list[str]:
        """Folders that no new reader uses any more."""
        log = self.log.read()
        live = {e["change"] for e in self.live(log)}
        own = [e for e in log if e["store"] in (None, self.name)]
        return [self.folder(e["change"]) for e in own if e["change"] not in live and e["cleared"] is None]


def publish(rows: dict[ChangeStore, DataFrame], clear: dict[ChangeStore, str] | None = None) -> list[Row]:
    """Change several stores of one log together; returns the log as it is then.

    ``clear`` names key prefixes whose older rows go at the same moment. The change sets
    are stored first, one after another, and a single log entry then makes them count.
    A run stopped at any point before that has changed nothing that readers can find.
    """
    stores = [*rows, *(s for s in clear or {} if s not in rows)]
    shared = stores[0].log
    if any(s.log is not shared for s in stores):
        raise ValueError("stores without a common log can't be changed together")
    log = shared.read()
    number = int(log[-1]["change"].split("-")[0]) + 1 if log else 0
    entry = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    changes = [change(store.name, entry, cleared=prefix) for store, prefix in (clear or {}).items()]
    for store, new in rows.items():
        name = f"{entry}-rows"  # sorts behind the clearing, which spares it
        new.write.parquet(store.folder(name))
        changes.append(change(store.name, name))
    shared.enter(entry, changes)
    log = sorted([*log, *changes], key=lambda e: e["change"])
    for store in rows:
        live = store.live(log)
        if len(live) > store.max_changes:
            # This name sorts right behind the last set that it covers, so sets written meanwhile stay later.
            whole = f"{live[-1]['change']}-{uuid.uuid4().hex[:8]}"
            store.rows(log).write.parquet(store.folder(whole))
            combined = change(store.name, whole, replaces=[e["change"] for e in live])
            shared.enter(whole, [combined])
            log.append(combined)
    return sorted(log, key=lambda e: e["change"])


LOG_SCHEMA = "change string, cleared string, replaces array<string>, store string"
CELL_SCHEMA = "row_key string, family string, qualifier string, value string"
BITMAP_SCHEMA = "key string, word_idx bigint, word bigint"
RUN_COUNT_SCHEMA = "run_segment string, as_of date, tag_value string, n bigint"


class CellStore(ChangeStore):
    """Wide-column cells with upsert semantics.

    Cells may be written with ``as_of``, the work date of their run. The latest one is
    kept with each cell, for :meth:`written_before`. A removed cell is stored as a row
    without a family, so that removing costs what it removes.
    """

    def __init__(self, spark: SparkSession, root: str, log: ChangeLog | None = None):
        super().__init__(spark, root, f"{CELL_SCHEMA}, as_of date", CELL_KEY, log)

    def combine(self, rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("family", "value"), "change").alias("latest")
        # Dealt before they are grouped, rows are sorted once and not on both sides of the shuffle. A hash of the
        # key sorts fastest, as it tells all cells apart.
        rows = rows.repartition("row_key")
        return rows.groupBy(F.xxhash64(*CELL_KEY), *CELL_KEY).agg(latest, F.max("as_of").alias("as_of")).select(*CELL_KEY, "latest.*", "as_of")

    def rows(self, log: Sequence[Row]) -> DataFrame:
        return super().rows(log).where("family is not null").select("row_key", "family", "qualifier", "value", "as_of")

    def at(self, log: Sequence[Row]) -> DataFrame:
        return self.rows(log).drop("as_of")

    def written_before(self, as_of, log: Sequence[Row]) -> DataFrame:
        """Cells that no run of ``as_of`` or a later work date wrote. Cells without a known date are not among them."""
        return self.rows(log).where(F.col("as_of") < F.lit(as_of).cast("date"))


def removal(cells: DataFrame) -> DataFrame:
    """The rows that remove ``cells`` from a :class:`CellStore` when written to it."""
    gone = F.lit(None).cast("string")
    return cells.select("row_key", gone.alias("family"), "qualifier", gone.alias("value"))


class BitmapStore(ChangeStore):
    """Tag bitmaps whose bits are only ever set, until a prefix is cleared."""

    def __init__(self, spark: SparkSession, root: str, log: ChangeLog | None = None):
        super().__init__(spark, root, BITMAP_SCHEMA, BITMAP_KEY, log)

    def combine(self, rows: DataFrame) -> DataFrame:
        return merge_bitmaps(rows)

    def set_bits(self, bitmaps: DataFrame) -> DataFrame:
        return self.upsert(bitmaps)

    def clear(self, prefix: str) -> DataFrame:
        """Drop all keys that start with ``prefix``: a log entry that hides what was written before it."""
        return self.at(publish({}, clear={self: prefix}))


class RunCountStore(ChangeStore):
    """Tag counts of every run, that is segment and work date. A run done again replaces all counts of its earlier one.

    A row without tag value says that the run took place, so that a run without tags
    replaces counts too. Reading leaves these rows out.
    """

    def __init__(self, spark: SparkSession, root: str, log: ChangeLog | None = None):
        super().__init__(spark, root, RUN_COUNT_SCHEMA, ("run_segment", "as_of", "tag_value"), log)

    def combine(self, rows: DataFrame) -> DataFrame:
        latest = F.max("change").over(Window.partitionBy("run_segment", "as_of"))
        return rows.withColumn("latest", latest).where("change = latest")

    def at(self, log: Sequence[Row]) -> DataFrame:
        return super().at(log).where("tag_value is not null")


# ---------------------------------------------------------------------------
# Batched export to an external store
# ---------------------------------------------------------------------------

class ParquetBatchWriter:
    """A file-backed store client: each flushed batch becomes one Parquet file.

    File names are fixed by (partition, batch number) and partitions are
    sorted, so a retried or speculative task rewrites identical files and
    every cell lands exactly once.
    """

    def __init__(self, root: str, partition: int):
        self.root = root.rstrip("/")
        self.partition = partition
        self.batches = 0

    def write(self, table) -> None:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        fs, base = pafs.FileSystem.from_uri(self.root)
        fs.create_dir(base, recursive=True)
        pq.write_table(table, f"{base}/part-{self.partition:05d}-{self.batches:06d}.parquet", filesystem=fs)
        self.batches += 1

    def close(self) -> None:
        pass


def parquet_writer_factory(root: str) -> Callable[[int], ParquetBatchWriter]:
    def open_writer(partition: int) -> ParquetBatchWriter:
        return ParquetBatchWriter(root, partition)

    return open_writer


# Opens the writers of an export: gets the name of a table and a label of the run, which begins with its work date.
ExportTarget = Callable[[str, str], Callable[[int], object]]


class ExportFolder:
    """A file-backed external store. Every run adds its own files; a run exported again replaces them."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, name: str, label: str) -> Callable[[int], ParquetBatchWriter]:
        return parquet_writer_factory(f"{self.root}/{name}/run={label}")

    def _rows(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{name}").withColumn("run", F.col("run").cast("string"))

    def cells(self, spark: SparkSession, name: str) -> DataFrame:
        """Every cell as the latest run that wrote it left it; within a run the later segment counts."""
        latest = F.max_by("value", F.struct("run", "seg_order")).alias("value")
        return self._rows(spark, name).groupBy(*CELL_KEY).agg(latest)

    def bitmaps(self, spark: SparkSession) -> DataFrame:
        """The tag index of the latest work date; each date begins an index of its own."""
        rows = self._rows(spark, "bitmaps").withColumn("day", F.substring("run", 1, 10))
        return merge_bitmaps(rows.where(F.col("day") == rows.agg(F.max("day")).scalar()).select(*BITMAP_KEY, "word"))


def export_batched(
    cells: DataFrame,
    open_writer: Callable[[int], object],
    batch_size: int = 1_000_000,
    max_writers: int = 16,
    key: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Push cells with one writer per partition, flushing every ``batch_size``.

    Rows are hash-partitioned by the first column of ``key`` (a cell's customer)
    into at most ``max_writers`` partitions (so at most that many concurrent
    connections) and sorted by ``key``, which makes every task's batches
    deterministic. Returns one row with n_entities (distinct customers written)
    and n_entries (cells written); writer errors fail the task and, after
    retries, the job.
    """
    entity_col = key[0]
    parts = cells.repartition(max_writers, entity_col).sortWithinPartitions(*key)

    def run(batches: Iterator):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        writer = open_writer(TaskContext.get().partitionId())
        pending, n_pending, entries, entities, last_key = [], 0, 0, 0, None
        try:
            for rb in batches:
                if rb.num_rows == 0:
                    continue
                keys = rb.column(entity_col)
                entities += pc.sum(pc.not_equal(keys[1:], keys[:-1])).as_py() or 0
                entities += keys[0].as_py() != last_key
                last_key = keys[-1].as_py()
                start = 0
                while start < rb.num_rows:
                    take = min(batch_size - n_pending, rb.num_rows - start)
                    pending.append(rb.slice(start, take))
                    n_pending += take
                    start += take
                    if n_pending >= batch_size:
                        writer.write(pa.Table.from_batches(pending))
                        entries += n_pending
                        pending, n_pending = [], 0
            if pending:
                writer.write(pa.Table.from_batches(pending))
                entries += n_pending
        finally:
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {"n_entities": [entities], "n_entries": [entries]},
            schema=pa.schema([("n_entities", pa.int64()), ("n_entries", pa.int64())]),
        )

    stats = parts.mapInArrow(run, "n_entities bigint, n_entries bigint")
    return stats.agg(
        F.coalesce(F.sum("n_entities"), F.lit(0)).cast("bigint").alias("n_entities"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"),
    )
