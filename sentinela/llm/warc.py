"""Web archives as a table of chunks, for reading and for writing.

A record is any number of rows (record_id, chunk_no, data, ...), each with at
most ``chunk_bytes`` of payload.  Payloads are cut where they are read, so joins,
sorts, writers and readers hold a chunk at a time, never a whole record.  Each row
carries the SHA-1 and the length of the payload up to its end; the last row of a
record has the digest and length of it all.

Files are gzip members, one per record, as archive tools expect.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.store import new_file, open_store
from sentinela.sources.tables import read_table, scratch_path

CHUNK_BYTES = 1 << 20
REVISIT_BYTES = 1000
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CHUNKS = (
    "record_id string, record_type string, uri string, refers_to string, chunk_no long, last boolean,"
    " bytes_so_far long, sha1_so_far string, payload_bytes long, payload_digest string, data binary"
)


def chunked(records: DataFrame, payload: Column, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per ``chunk_bytes`` of ``payload``, at least one, with chunk_no from 0; other columns repeat."""
    size = F.octet_length(payload)
    number = F.sequence(F.lit(0), F.greatest(F.ceil(size / chunk_bytes) - 1, F.lit(0)).cast("int"))
    rows = records.withColumn("_payload", payload).withColumn("chunk_no", F.explode(number))
    data = F.substring("_payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    return rows.withColumn("data", data).drop("_payload")


def _head(row: dict, date: str) -> bytes:
    """WARC header of a record, and the HTTP header that starts its block."""
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:record:{row['record_id']}>"]
    lines.append(f"WARC-Date: {date}")
    if row["uri"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["uri"]))
    if row["payload_digest"]:
        digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
        lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if row["record_type"] == "revisit":
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:record:{row['refers_to']}>"]
        lines.append(f"X-Payload-Length: {row['payload_bytes']}")
        length = len(HTTP)
    else:
        length = len(HTTP) + row["payload_bytes"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {length}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + HTTP


def _write(folder: str, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the task's chunks, which come record by record, to one file."""
    n = 0
    with new_file(folder, ".warc.gz") as (out, uri):
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(member.compress(_head(row, date)))
                    n += 1
                if row["record_type"] != "revisit":
                    out.write(member.compress(row["data"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([n])], ["path", "n_records"])


def write_archives(chunks: DataFrame, folder: str, date: str) -> DataFrame:
    """Write chunk rows, sorted by record within each partition, to one archive per task; returns path, n_records.

    Needs record_id, record_type, uri, refers_to, payload_bytes, payload_digest,
    chunk_no, last and data.
    """
    columns = ["record_id", "record_type", "uri", "refers_to", "payload_bytes", "payload_digest", "chunk_no", "last", "data"]
    chunks.select(*columns).mapInArrow(partial(_write, folder, date), "path string, n_records long").write.parquet(
        f"{folder}/archives"
    )
    return chunks.sparkSession.read.parquet(f"{folder}/archives")


class _Stream:
    """Bytes of a gzip file with many members, read in small pieces."""

    def __init__(self, file):
        self.file, self.member, self.ready = file, zlib.decompressobj(31), b""

    def fill(self) -> bool:
        """Decompress some more; False at the end of the file."""
        raw = self.member.unconsumed_tail or self.member.unused_data
        if self.member.eof:
            self.member = zlib.decompressobj(31)
        raw = raw or self.file.read(1 << 16)
        if not raw:
            return False
        self.ready += self.member.decompress(raw, 1 << 18)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to and with ``mark``; None at the end of the file."""
        while (at := self.ready.find(mark)) < 0:
            if not self.fill():
                return None
        found, self.ready = self.ready[: at + len(mark)], self.ready[at + len(mark) :]
        return found

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes."""
        while len(self.ready) < n:
            if not self.fill():
                raise EOFError("the archive ends within a record")
        found, self.ready = self.ready[:n], self.ready[n:]
        return found


def _record_name(fields: dict[str, str], field: str) -> str | None:
    return fields.get(field, "").strip("<>").removeprefix("urn:record:") or None


def _records(stream: _Stream, chunk_bytes: int) -> Iterator[dict]:
    while (head := stream.until(b"\r\n\r\n")) is not None:
        lines = head.decode("utf-8", "replace").strip().split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        left = int(fields["content-length"])
        if "application/http" in fields.get("content-type", ""):
            left -= len(stream.until(b"\r\n\r\n") or b"")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        row = {
            "record_id": _record_name(fields, "warc-record-id"),
            "record_type": fields["warc-type"],
            "uri": fields.get("warc-target-uri"),
            "refers_to": _record_name(fields, "warc-refers-to"),
            "payload_bytes": int(fields.get("x-payload-length", left)),
            "payload_digest": base64.b32decode(digest).hex() if digest else None,
        }
        sha, done, number = hashlib.sha1(), 0, 0
        while number == 0 or left:
            data = stream.take(min(left, chunk_bytes))
            sha.update(data)
            done, left = done + len(data), left - len(data)
            so_far = row["payload_digest"] if revisit else sha.hexdigest()
            yield row | {"chunk_no": number, "last": not left, "bytes_so_far": done, "sha1_so_far": so_far, "data": data}
            number += 1
        stream.take(4)


def _read(chunk_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in CHUNKS.split(",")]
    types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in CHUNKS.split(",")])
    for batch in batches:
        for uri in batch["path"].to_pylist():
            store, path = open_store(uri)
            rows, size = [], 0
            with store.open_input_file(path) as file:
                for row in _records(_Stream(file), chunk_bytes):
                    rows.append({n: row[n] for n in names})
                    size += len(row["data"]) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(paths: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of the gzip archives in column ``path``.

    A revisit has one row without data and the digest its header states.
    """
    return paths.select("path").repartition(max(1, paths.count()), "path").mapInArrow(partial(_read, chunk_bytes), CHUNKS)


def revisited(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Pages to archive as revisits: page_id, payload_digest, and refers_to, the page they revisit.

    Of pages with equal payloads of ``revisit_bytes`` or more, those with the
    largest page_id are responses and the others revisit it.  Pages without
    an id are always responses; rows that repeat the largest id are too.
    """
    large = pages.where((F.col("payload_bytes") >= revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "payload_digest")
    copies = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
    copies = copies.where(F.col("_least") < F.col("refers_to")).drop("_least")
    return large.distinct().join(copies, "payload_digest").where(F.col("page_id") < F.col("refers_to"))


def page_chunks(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows to archive for each page, sorted for ``write_archives``.

    A null html is an empty payload.  Revisits have one row without data.  Only
    the small table of ``revisited`` is matched by digest, so pages with equal
    html never meet in one task.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = {"payload_digest": F.sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")}
    again = revisited(pages.select("page_id", "html").withColumns(sized).drop("html"), revisit_bytes)
    # rows may share an id, so each has a number that keeps its chunks together
    rows = pages.select("page_id", "url", "html").withColumns(sized | {"_row": F.monotonically_increasing_id()})
    chunks = chunked(rows, payload, chunk_bytes).drop("html").join(again, ["page_id", "payload_digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    chunks = chunks.where(~revisit | (F.col("chunk_no") == 0)).select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("record_id"),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        F.col("url").alias("uri"),
        F.col("refers_to").cast("string").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "chunk_no",
        (revisit | ((F.col("chunk_no") + 1) * chunk_bytes >= F.col("payload_bytes"))).alias("last"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("data")).alias("data"),
        "_row",
    )
    return chunks.sortWithinPartitions("_row", "chunk_no").drop("_row")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and return what they say about each page."""
    folder = scratch_path(spark, "warc")
    archives = write_archives(page_chunks(read_table(spark, root, "pages")), folder, "2026-01-01T00:00:00Z")
    ends = read_archives(archives).where("last")
    return ends.select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"),
        "payload_bytes",
        F.col("sha1_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
