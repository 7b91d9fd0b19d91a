"""Web archives packaged as ZIP files: WARC records in a stored member, found
through a stored index and read in place.

A reader parses the ZIP directory at the end of a file (ZIP64 included), reads the
index member, and then reads single records by their byte ranges.  Nothing is
extracted, and an index can be filtered before any record is read."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import map_arrow, written
from quarry.session import run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ID = "<urn:page:%d>"


class Member(NamedTuple):
    """A file inside a ZIP archive; ``start`` is where its bytes begin."""

    name: str
    stored: bool
    start: int
    size: int


def members(file: pa.NativeFile) -> list[Member]:
    """The members of an open ZIP archive, from its central directory."""
    length = file.size()
    tail_start = max(0, length - 65_557)  # the end record and its longest comment
    tail = _range(file, tail_start, length - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        locator = _range(file, tail_start + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator")
        record = _range(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = _range(file, start, size), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, unpacked, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode("utf-8", "replace")
        wide = _wide_numbers(directory[at + 46 + names:at + 46 + names + extras])
        if unpacked == 0xFFFFFFFF:
            unpacked = next(wide)
        if packed == 0xFFFFFFFF:
            packed = next(wide)
        if header == 0xFFFFFFFF:
            header = next(wide)
        local = struct.unpack("<HH", _range(file, header + 26, 4))  # its name and extra lengths can differ
        found.append(Member(name, method == 0, header + 30 + sum(local), packed))
        at += 46 + names + extras + comments
    return found


def _wide_numbers(extra: bytes) -> Iterator[int]:
    """The 64-bit numbers of a ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return iter(())


def _range(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _open(path: str) -> pa.NativeFile:
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a page that refers to another is a revisit,
    which keeps the payload's length and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": ID % page_id,
              "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + digest(payload)}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": ID % refers_to,
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives in the shared folder and
    return their paths, ``(archive, records)``.

    The payload is the html in UTF-8, empty when null.  Of pages with equal payloads
    of at least ``least_bytes`` the one with the largest id is a response, and the
    others revisit it.  Rows without an id are left out, since no record could name
    them; an empty table gives no archive.  A task that runs again writes a new
    file, and only the files of finished tasks are returned.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha": F.unhex(F.sha1("payload")), "bytes": F.length("payload")})
    shared = (keyed.where(F.col("bytes") >= least_bytes).groupBy("sha", "bytes")
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    refers = F.when(F.col("latest") != F.col("page_id"), F.col("latest"))
    ready = keyed.join(shared, ["sha", "bytes"], "left").select("page_id", "url", "payload", refers.alias("refers_to"))
    folder = run_dir(pages.sparkSession, "archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = fs.FileSystem.from_uri(folder)
        path = archive = member = None
        index, at = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if archive is None:
                    name = f"part-{TaskContext.get().partitionId():05d}-{TaskContext.get().taskAttemptId()}"
                    path = f"{folder}/{name}.wacz"
                    system.create_dir(inner, recursive=True)
                    stream = system.open_output_stream(f"{inner}/{name}.wacz")
                    archive = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    member = archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)
                data = record(page_id, url, html, refers_to, date)
                index.append(json.dumps({"id": page_id, "url": url, "offset": at, "length": len(data)}))
                member.write(data)
                at += len(data)
        if archive is not None:
            member.close()
            archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            archive.close()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["archive", "records"])

    return written(map_arrow(ready, run, "archive string, records long"), "archive-list")


def archive_index(archives: DataFrame) -> DataFrame:
    """``(archive, page_id, url, start, length)``: where each record's bytes lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with _open(path) as file:
                inside = {m.name: m for m in members(file)}
                if not inside[RECORDS].stored or not inside[INDEX].stored:
                    raise ValueError(f"{path}: the records and their index must be stored, not compressed")
                lines = _range(file, inside[INDEX].start, inside[INDEX].size).decode().split("\n")
            rows = [json.loads(line) for line in lines if line]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(rows)), pa.array([r["id"] for r in rows], pa.int64()),
                 pa.array([r["url"] for r in rows], pa.string()),
                 pa.array([inside[RECORDS].start + r["offset"] for r in rows], pa.int64()),
                 pa.array([r["length"] for r in rows], pa.int64())], ["archive", "page_id", "url", "start", "length"])

    return map_arrow(archives.select("archive"), run, "archive string, page_id long, url string, start long, length long")


def parse(data: bytes) -> dict:
    """The fields and payload of one compressed WARC record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    named = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    full = fields["WARC-Type"] == "response"
    if full and digest(payload) != named:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    number = lambda field: int(field.rpartition(":")[2][:-1]) if field else None
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
            "payload_digest": named, "payload_bytes": int(told["Content-Length"]), "payload": payload if full else None}


KINDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read by range: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and the
    ``payload``, which is null for a revisit.

    Tasks read neighbouring records of about 32 MB."""
    spark = index.sparkSession
    size = index.agg(F.sum("length")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, size >> 25)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            rows = []
            for archive, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != path:
                    path, file = archive, _open(archive)
                rows.append(parse(_range(file, start, length)))
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, KINDS)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, KINDS)

    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
    ranges = index.select("archive", "start", "length").repartitionByRange(parts, "archive", "start")
    return map_arrow(ranges.sortWithinPartitions("archive", "start"), run, schema)
