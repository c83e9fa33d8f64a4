"""WARC archives: one gzip member per record, written and read sequentially.

Pages with equal payloads are stored once. The one with the smallest page_id is
a response, the others are revisits that keep its headers and refer to it.

Archives are written by Spark's text writer, one file per row, so they can go
to any file system that Spark reaches. The writer must end a row with
something: it is an empty gzip member, which decompresses to nothing.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import lookup_side, table
from amaka.session import materialize, run_folder

#: Compressed bytes after which an archive is closed.
ARCHIVE_BYTES = 32 << 20

#: Bytes that the reader decompresses at a time.
CHUNK = 1 << 16

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LINE = "\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str) -> int | None:
    number = record.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers: bool, first_id: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit without one."""
    http = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: {len(payload)}{LINE * 2}"
    block = http.encode() if refers else http.encode() + payload
    headers = {
        "WARC-Type": "revisit" if refers else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        # a header is one line
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers:
        headers |= {"WARC-Refers-To": record_id(first_id), "WARC-Profile": PROFILE}
    head = "WARC/1.1" + LINE + "".join(f"{k}: {v}{LINE}" for k, v in headers.items() if v) + LINE
    return head.encode() + block + (LINE * 2).encode()


def members(archive: memoryview) -> Iterator[bytes]:
    """The content of each gzip member of an archive, decompressed a chunk at a time."""
    at = 0
    while at < len(archive):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = archive[at : at + CHUNK]
            if not len(chunk):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
        yield b"".join(parts)


def _split_head(data: bytes) -> tuple[str, dict[str, str], int]:
    """First line and headers of ``data``, and where the rest begins."""
    end = data.index(b"\r\n\r\n")
    first, *lines = data[:end].decode().split(LINE)
    return first, dict(line.split(": ", 1) for line in lines), end + 4


def read_records(archive: memoryview) -> Iterator[Record]:
    """The records of an archive in order, framed by their content length."""
    for data in members(archive):
        if not data:  # the closing member
            continue
        version, headers, start = _split_head(data)
        end = start + int(headers["Content-Length"])
        if not version.startswith("WARC/") or data[end:] != b"\r\n\r\n":
            raise ValueError("a record isn't framed as its headers say")
        yield Record(headers, data[start:end])


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Rows whose payload has at least ``least_revisit`` bytes and was seen with a
    smaller page_id become revisits. Null html is an empty payload, a null url
    leaves the header out, rows with a null page_id revisit but are never
    referred to unless all rows of a payload are. Rows that repeat the smallest
    page_id are all responses. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    firsts = (
        rows.filter(F.octet_length("html") >= least_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter((F.col("n") > 1) & F.col("first_id").isNotNull())
        .drop("n")
    )
    planned = rows.join(lookup_side(materialize(firsts)), "digest", "left")
    refers = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        archive = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["value"])
        for batch in batches:
            for page_id, url, html, digest, revisit, first_id in zip(*batch.columns, strict=True):
                record = page_record(
                    page_id.as_py(), url.as_py(), html.as_py(), base64.b32encode(digest.as_py()).decode(), revisit.as_py(), first_id.as_py(), date
                )
                parts.append(gzip_member(record))
                size += len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    parts, size = [], 0
        if parts:
            yield archive()

    closing = zlib.compressobj(6, zlib.DEFLATED, 31).flush().decode("latin-1")
    (
        planned.select("page_id", "url", F.col("html").cast("binary"), "digest", refers.alias("revisit"), "first_id")
        .mapInArrow(run, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", closing)
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", 1)
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record: page_id, url, payload, its length and digest, type and reference.

    A revisit has no payload; length and digest are those of the page. A
    response whose payload doesn't have the digest that its header names fails the job.
    """

    def fields(record: Record) -> tuple:
        _, http, start = _split_head(record.block)
        payload = record.block[start:]
        digest = record.headers["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = record.headers["WARC-Type"] == "revisit"
        if not revisit and (base32_sha1(payload) != digest or len(payload) != int(http["Content-Length"])):
            raise ValueError(f"the payload of {record.headers['WARC-Record-ID']} is damaged")
        first = page_of(record.headers["WARC-Refers-To"]) if revisit else None
        return (
            page_of(record.headers["WARC-Record-ID"]),
            record.headers.get("WARC-Target-URI"),
            None if revisit else payload,
            int(http["Content-Length"]),
            digest,
            record.headers["WARC-Type"],
            first,
        )

    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in read_records(memoryview(content.as_buffer())):
                    rows.append(fields(record))
                    size += len(record.block)
                    if size >= ARCHIVE_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, schema)


def pages_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    archives = run_folder(spark, "warc")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).drop("url", "payload")
