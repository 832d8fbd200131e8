"""Web archives: pages written as compressed WARC files and read back, in chunks.

A page travels as rows of one chunk each, so neither the writer nor the reader holds a large record
whole. Digests are carried on from chunk to chunk. A page whose payload equals that of one with a
smaller id is written as a revisit of it, without the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from gzip import GzipFile
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import scratch_path

CHUNK = 256 * 1024
#: Payloads shorter than this are always written in full.
LEAST_REVISIT = 100
ARCHIVE_BYTES = 1_000_000_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_chunks(pages: DataFrame) -> DataFrame:
    """The payload of each page in rows of at most ``CHUNK`` bytes, in order.

    Columns ``page_id, url, size, digest, refers_to, last, chunk``; ``refers_to`` names the page that a
    revisit repeats, and such a page has one row without a chunk. A null html is an empty payload. Rows
    repeated with their id are written as often as they occur, also if their html differs.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = pages.where(F.octet_length("payload") >= LEAST_REVISIT).select("page_id", F.sha2("payload", 256).alias("digest"))
    heads = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("latest")).where("latest > refers_to")
    revisits = digests.join(heads, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    full = pages.withColumn("digest", F.sha2("payload", 256)).join(revisits, ["page_id", "digest"], "left")
    count = F.when(F.col("refers_to").isNotNull(), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / CHUNK)))
    chunk = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("at") * CHUNK + 1, F.lit(CHUNK)))
    return (full.select("*", count.cast("int").alias("chunks"), F.octet_length("payload").alias("size"))
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("page_id", "url", F.col("size").cast("long").alias("size"), "digest", "refers_to", (F.col("at") == F.col("chunks") - 1).alias("last"), chunk.alias("chunk")))


def _record_id(page) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _heading(row: dict, date: str) -> bytes:
    """The WARC header and the HTTP header of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(row['page_id'])}", f"WARC-Date: {date}"]
    lines += [f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}"] if row["url"] else []
    lines += [f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http; msgtype=response"]
    lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(row['refers_to'])}"] if revisit else []
    return "\r\n".join([*lines, f"Content-Length: {len(http) + (0 if revisit else row['size'])}", "", ""]).encode() + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write records to ``folder``, any that pyarrow can open, and return the archives' paths and records.

    A task that is repeated writes files of other names; only those of finished tasks are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, name, records, begun, done = None, "", 0, False, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if out is None:
                    store.create_dir(root)
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                if not begun:
                    packer = zlib.compressobj(1, wbits=31)
                    out.write(packer.compress(_heading(row, date)))
                    begun = True
                out.write(packer.compress(row["chunk"] or b""))
                if row["last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    records, begun = records + 1, False
                    if out.tell() > ARCHIVE_BYTES:
                        out.close()
                        out, done = None, [*done, (name, records)]
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.RecordBatch.from_pydict({"archive": pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), "records": pa.array([r for _, r in done], pa.int64())})

    return chunks.mapInArrow(run, "archive string, records long")


def _records(file: GzipFile) -> Iterator[tuple[dict[str, str], dict[str, str], int]]:
    """WARC header, HTTP header and payload length of each record; the caller reads the payload."""
    def fields() -> dict[str, str]:
        found = {}
        while line := file.readline().rstrip(b"\r\n"):
            key, _, value = line.partition(b": ")
            found[key.decode().lower()] = value.decode()
        return found

    while line := file.readline():
        if line.startswith(b"WARC/"):
            head = fields()
            before = file.tell()
            http = fields()
            yield head, http, int(head["content-length"]) - (file.tell() - before)


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of all archives, in rows of one chunk each.

    Columns ``page_id, chunk`` (from 0), ``last, payload_bytes`` and ``payload_digest`` up to and with this
    chunk, ``record_type, refers_to`` and, if asked for, ``data``. A revisit has one row, with the size and
    digest of the payload that it repeats. No archives give no rows.
    """
    names = ["page_id", "chunk", "last", "payload_bytes", "payload_digest", "record_type", "refers_to", *["data"] * with_data]
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.binary()] * with_data]

    def number(record: str | None) -> int | None:
        digits = (record or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def rows(path: str) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name, compression=None) as raw, GzipFile(fileobj=raw) as file:
            for head, http, left in _records(file):
                page, kind, other = number(head["warc-record-id"]), head["warc-type"], number(head.get("warc-refers-to"))
                if kind == "revisit":
                    yield page, 0, True, int(http["content-length"]), head["warc-payload-digest"].partition(":")[2], kind, other, None
                    continue
                digest, size, at = hashlib.sha256(), 0, 0
                while True:
                    data = file.read(min(CHUNK, left))
                    digest.update(data)
                    size, left = size + len(data), left - len(data)
                    yield page, at, left == 0, size, digest.hexdigest(), kind, other, data
                    at += 1
                    if not left:
                        break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                ready, size = [], 0
                for row in rows(path):
                    ready.append(row[: len(names)])
                    size += 100 + len(row[7] or b"") * with_data
                    if size > 32 * CHUNK:
                        yield _batch(ready, names, kinds)
                        ready, size = [], 0
                if ready:
                    yield _batch(ready, names, kinds)

    schema = "page_id long, chunk int, last boolean, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("archive").mapInArrow(run, schema + ", data binary" * with_data)


def _batch(rows: list[tuple], names: list[str], kinds: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder, read them back, and report each record."""
    folder, listing = scratch_path(spark, "archives"), scratch_path(spark, "archive-list")
    write_archives(page_chunks(spark.read.parquet(f"{sf_dir}/pages.parquet")), folder).write.parquet(listing)
    archives = spark.read.parquet(listing)
    each = read_archives(archives.repartition(max(1, archives.count()), "archive"), with_data=False)
    return each.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
