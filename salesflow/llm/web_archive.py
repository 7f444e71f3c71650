"""Web archives packed in ZIP files: write them, and read single records back.

An archive holds its WARC records in one stored (uncompressed) member,
each record a gzip member of its own, and an index of them in another.
The reader finds both members through the central directory, ZIP64
included, and then reads just the byte ranges it needs; nothing is
extracted.  Files are opened where they lie, through the file system
their path names (local, HDFS, S3 or GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored
from salesflow.session import work_dir

RECORDS_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_SCHEMA = (
    "page_id long, url string, payload binary, payload_bytes long, "
    "payload_digest string, record_type string, refers_to long"
)
_BATCH = 256


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Reading ZIP directories.


@dataclass(frozen=True)
class Member:
    """A file inside a ZIP file; ``offset`` is that of its local header."""

    name: str
    method: int
    size: int
    packed_size: int
    offset: int


class ZipDirectory:
    """The members of a ZIP file, read from the end of it."""

    TAIL = 22 + 65535 + 20

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        tail = self._read(max(0, size - self.TAIL), min(size, self.TAIL))
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file: it has no end record")
        count, length, start = struct.unpack_from("<10xHII", tail, end)
        locator = end - 20
        if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
            (at,) = struct.unpack_from("<8xQ", tail, locator)
            count, length, start = struct.unpack("<32xQQQ", self._read(at, 56))
        self.members = dict(self._entries(self._read(start, length), count))

    def _read(self, start: int, length: int) -> bytes:
        return self.source.read_at(length, start)

    @staticmethod
    def _entries(directory: bytes, count: int) -> Iterator[tuple[str, Member]]:
        at = 0
        for _ in range(count):
            method, packed, size, n_name, n_extra, n_comment, offset = struct.unpack_from(
                "<10xH8xIIHHH8xI", directory, at
            )
            name = directory[at + 46 : at + 46 + n_name].decode()
            extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
            size, packed, offset = _wide(extra, [size, packed, offset])
            yield name, Member(name, method, size, packed, offset)
            at += 46 + n_name + n_extra + n_comment

    def start(self, name: str) -> int:
        """Where the bytes of a stored member begin."""
        member = self.members[name]
        if member.method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed, so ranges of it can't be read")
        n_name, n_extra = struct.unpack("<26xHH", self._read(member.offset, 30))
        return member.offset + 30 + n_name + n_extra

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """A range of a stored member, the whole of it by default."""
        length = self.members[name].size - offset if length is None else length
        return self._read(self.start(name) + offset, length)


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that do not fit 32 bits taken from the ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + length
    return values


# WARC records.


def _lines(*lines: str | None) -> bytes:
    return "".join(f"{x}\r\n" for x in lines if x is not None).encode() + b"\r\n"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the page it repeats."""
    revisit = refers_to is not None
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}")
    block = http if revisit else http + payload
    address = None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    return _lines(
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        None if address is None else f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Profile: {REVISIT_PROFILE}" if revisit else None,
        f"WARC-Refers-To: <urn:page:{refers_to}>" if revisit else None,
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ) + block + b"\r\n\r\n"


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:] if ": " in line)


def _page(urn: str | None) -> int | None:
    found = urn and re.fullmatch(r"<urn:page:(-?\d+)>", urn)
    return int(found[1]) if found else None


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS_SCHEMA``; a damaged payload is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"]
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} does not have its digest")
    return (
        _page(warc["WARC-Record-ID"]),
        warc.get("WARC-Target-URI"),
        payload if kind == "response" else None,
        int(_headers(http)["Content-Length"]),
        digest,
        kind,
        _page(warc.get("WARC-Refers-To")),
    )


# Spark jobs.


def find_revisits(pages: DataFrame, revisit_min_bytes: int = 0) -> DataFrame:
    """``page_id, refers_to`` of every page whose payload an earlier page has.

    Of pages with equal payloads of at least ``revisit_min_bytes`` bytes,
    the one with the smallest id keeps the payload.  Only digests and ids
    are shuffled, and copies are combined before that.
    """
    html = F.coalesce("html", F.lit(""))
    payloads = pages.filter(F.octet_length(html) >= revisit_min_bytes).select("page_id", F.sha1(html).alias("sha1"))
    first = payloads.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    repeated = first.filter("n > 1").select(F.col("sha1").alias("repeated"), "refers_to")
    return (
        payloads.join(repeated, F.col("sha1") == F.col("repeated"))
        .filter("page_id > refers_to")
        .select("page_id", "refers_to")
        .distinct()
    )


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write every row of ``pages`` to archives in ``folder``; return their paths.

    ``pages`` has ``page_id, url, html``; a null html is an empty payload, a
    null url is left out, and repeated rows give repeated records.  A new
    archive begins after ``archive_bytes`` compressed bytes.  Archives are
    streamed to files named for the task attempt that writes them, and only
    those of successful attempts are returned, so a lost executor leaves
    no archive that is read in part or twice.

    Columns: ``path, records``.
    """
    revisits = find_revisits(pages).withColumnRenamed("page_id", "revisit_id")
    records = pages.join(revisits, F.col("page_id") == F.col("revisit_id"), "left").select(
        F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_file_system(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        name, number = TaskContext.get().taskAttemptId(), 0
        row = next(rows, None)
        while row is not None:
            file = f"part-{name}-{number}.wacz"
            index, at = [], 0
            with files.open_output_stream(f"{root}/{file}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < archive_bytes:
                        page_id, url, html, refers_to = (x.as_py() for x in row)
                        record = gzip.compress(
                            warc_record(page_id, url, (html or "").encode(), refers_to, date), 4, mtime=0
                        )
                        member.write(record)
                        index.append(json.dumps({"url": url, "offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX_MEMBER, "\n".join(index))
            number += 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{file}"], "records": [len(index)]})

    return stored(records.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in the column ``path``.

    Each archive is read by one task, record by record.  A revisit has no
    payload of its own, but the size and digest of the one it repeats.
    """
    arrow = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = open_file_system(path)
            with files.open_input_file(name) as source:
                archive = ZipDirectory(source)
                entries = [json.loads(x) for x in archive.read(INDEX_MEMBER).splitlines()]
                start = archive.start(RECORDS_MEMBER)
                for k in range(0, len(entries), _BATCH):
                    rows = [
                        parse_record(gzip.decompress(source.read_at(e["length"], start + e["offset"])))
                        for e in entries[k : k + _BATCH]
                    ]
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, RECORDS_SCHEMA)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` and return the records as read back from the archives.

    Without a ``folder``, the archives go to the shared work folder.
    """
    return read_archives(write_archives(pages, folder or work_dir(pages.sparkSession, "web-archives")))
