"""Write web pages to WARC archives and read them back.

Pages are split into ranges of ids that hold about the same number of bytes; each
range is sorted and written by one task, which starts a new file whenever the
compressed size reaches a limit. Names, headers and record order follow from the
pages alone, so a repeated task or run writes the same bytes. A file is written
under a temporary name and then renamed, and only files listed in the manifest
count, so what a lost task leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwright.llm.common import materialize, read_table
from tagwright.operators.sinks import new_folder

SHARD_BYTES = 64 << 20  # of records in each id range, about, before compression
HEADER_BYTES = 500  # of a record besides its payload, about
FILE_BYTES = 256 << 20  # compressed size at which a new file begins
CELLS = 10_000  # of ids, in which bytes are counted to find even ranges
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long, first_id long, last_id long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with its headers made anew; a revisit keeps the HTTP headers and leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveFile:
    """One archive in the making; it takes its final name when closed."""

    def __init__(self, folder: str, name: str, attempt: int):
        from pyarrow import fs

        self.files, base = fs.FileSystem.from_uri(folder)
        self.final, self.temporary = f"{base}/{name}", f"{base}/_temporary/{name}.{attempt}"
        self.files.create_dir(f"{base}/_temporary", recursive=True)
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.name, self.records, self.bytes, self.first = name, 0, 0, None

    def add(self, page_id: int, record: bytes) -> None:
        member = zlib.compress(record, 6, wbits=31)  # each record is a gzip member of its own, as readers expect
        self.out.write(member)
        self.first = page_id if self.first is None else self.first
        self.last, self.records, self.bytes = page_id, self.records + 1, self.bytes + len(member)

    def close(self) -> dict:
        self.out.close()
        self.files.move(self.temporary, self.final)
        return {"file": self.name, "records": self.records, "bytes": self.bytes, "first_id": self.first, "last_id": self.last}


def id_ranges(sizes: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """The number of the id range that page_id falls in, and how many ranges there are; each holds about ``shard_bytes``.

    ``sizes`` has page_id and bytes. There are at most ``CELLS`` ranges; for more data they grow.
    """
    least, most = sizes.agg(F.min("page_id"), F.max("page_id")).first()
    if least is None:
        return F.lit(0), 1
    cell = F.expr(f"cast((page_id - {least}) div {(most - least) // CELLS + 1} as int)")
    held = dict(sizes.groupBy(cell.alias("cell")).agg(F.sum(F.col("bytes") + HEADER_BYTES)).collect())
    shards, shard, filled = [], 0, 0
    for number in range(max(held) + 1):
        if filled and filled + held.get(number, 0) > shard_bytes:
            shard, filled = shard + 1, 0
        filled += held.get(number, 0)
        shards.append(shard)
    return F.from_json(F.lit(json.dumps(shards)), "array<int>")[cell], shard + 1


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write each page as a record in archives under ``folder`` and return the manifest.

    ``pages`` needs page_id, url and html; the payload is the html in UTF-8, null
    counting as empty. Of pages with equal payloads of at least ``revisit_bytes``
    the one with the smallest id is stored and the others refer to it. Rows that repeat
    an id each become a record, and every payload is stored.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = materialize(pages.select("page_id", F.octet_length(html).cast("long").alias("bytes"), F.sha1(html).alias("digest")))
    repeated = keys.where(F.col("bytes") >= revisit_bytes).groupBy("digest")
    firsts = repeated.agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    shard, shards = id_ranges(keys, shard_bytes)

    # The note that a page is a revisit sorts right before the page itself, so one shuffle brings both together.
    # It has the payload's digest in place of html, since an id may occur with several payloads.
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "refers_to")
    records = pages.select("page_id", "url", "html", F.lit(None).cast("long").alias("refers_to")).withColumn("is_page", F.lit(1))
    both = records.union(notes.withColumn("is_page", F.lit(0))).withColumn("shard", shard)
    sorted_records = both.repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "is_page", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        attempt, done = TaskContext.get().taskAttemptId(), []
        archive, at, number, noted, originals = None, None, 0, None, {}
        for batch in batches:
            columns = [batch.column(c) for c in ("shard", "page_id", "url", "html", "refers_to", "is_page")]
            for row in zip(*columns):
                shard, page_id, url, html, refers_to, is_page = (x.as_py() for x in row)
                if page_id != noted:
                    noted, originals = page_id, {}
                if not is_page:
                    originals[html] = refers_to
                    continue
                if archive and (shard != at or archive.bytes >= file_bytes):
                    done.append(archive.close())
                    archive, number = None, number + 1 if shard == at else 0
                if archive is None:
                    at = shard
                    archive = ArchiveFile(folder, f"pages-{shard:05d}-{number:05d}.warc.gz", attempt)
                payload = (html or "").encode()
                original = originals.get(hashlib.sha1(payload).hexdigest()) if originals else None
                archive.add(page_id, warc_record(page_id, url, payload, original, date))
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    sorted_records.mapInArrow(write, MANIFEST).write.json(f"{folder}/_manifest")
    return pages.sparkSession.read.schema(MANIFEST).json(f"{folder}/_manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that the manifest lists.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to
    and payload, which is null for revisits and where ``payloads`` is false. A
    stored payload is measured and hashed anew; a mismatch with its header fails
    the job.
    """
    manifest = spark.read.schema(MANIFEST).json(f"{folder}/_manifest").select("file")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    kinds = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def parse(headers: dict[str, str], block: bytes) -> dict:
        number = lambda name: int(headers[name].rpartition(":")[2].rstrip(">")) if name in headers else None
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(http.rpartition(b":")[2]), headers["warc-payload-digest"].removeprefix("sha1:")
        stored = headers["warc-type"] == "response"
        if stored and (len(payload), payload_digest(payload)) != (size, digest):
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        return {
            "page_id": number("warc-record-id"), "url": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["warc-type"], "refers_to": number("warc-refers-to"), "payload": payload if stored and payloads else None,
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in read_records(stream):
                        rows.append(parse(headers, block))
                        held += len(block) if payloads else 200
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read, schema)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the cluster's shared folder and list the records read back.

    Columns: page_id, payload_bytes, payload_digest (base32 SHA-1 of the full
    payload), record_type, refers_to (the stored page that a revisit repeats).
    """
    archives = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, payloads=False).drop("url", "payload")
