"""Web archives (WARC files) as a Spark data source, and pages archived without repeats.

Reading plans one task per archive file. A record's headers are read first; filters on
header columns are pushed down to this point, and the body of a record that is filtered out
is skipped, not unpacked. Bodies are also left alone when the requested schema has no
``payload`` column. Writing gives every task its own files; a run counts only once its
manifest is written, so tasks can be repeated after losing an executor.

Every record is a gzip member of its own that carries its packed length, so a reader can
jump to the next one. Members without that field, and uncompressed archives, are read too.

Pages with equal payloads are stored once: the smallest id is the response, the others are
revisits that refer to it. Null payloads count as empty ones. Rows of the same id and
payload are all responses when that id is the smallest; rows without an id are revisits if
an equal payload has an id. Control characters in a URL are percent-encoded. No rows give an
archive without records. Only the id, URL and payload columns are read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import sys
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
    WriterCommitMessage)
from pyspark.sql.types import StructType

MANIFEST = "_manifest.json"
# Column -> header that holds it.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
CHUNK = 1 << 16


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(row: dict) -> bytes:
    """One packed record from the columns of :data:`HEADERS` and ``payload``."""
    response = row["record_type"] == "response"
    payload = (row["payload"] or b"") if response else b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if response:
        http += b"Content-Length: %d\r\n" % len(payload)
    block = http + b"\r\n" + payload
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row.get(column) is not None:
            value = str(row[column])
            value = f"sha1:{value}" if column == "payload_digest" else value
            lines.append(f"{header}: " + "".join(
                c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value))
    if not response:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    whole = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = pack.compress(whole) + pack.flush()
    size = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(whole))
    return head + body + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)


class Member:
    """A record at the current place of a file: packed or plain, read as far as asked."""

    def __init__(self, file, at: int):
        file.seek(at)
        first = file.read(CHUNK)
        self.file, self.at, self.end, self.plain, self.unpack = file, at, None, bytearray(), None
        self.done = not first
        if first[:2] == b"\x1f\x8b":
            if first[3] & 4 and first[12:14] == b"sl":
                self.end = at + struct.unpack("<I", first[16:20])[0]
            self.unpack = zlib.decompressobj(31)
        self._take(first)

    def _take(self, data: bytes) -> None:
        self.done = self.done or not data
        if self.unpack is None:
            self.plain += data
        elif data:
            self.plain += self.unpack.decompress(data)
            if self.unpack.eof:
                self.done = True
                self.end = self.file.tell() - len(self.unpack.unused_data)

    def headers(self) -> dict[str, str] | None:
        """The record's headers; None at the end of the file."""
        while (size := self.plain.find(b"\r\n\r\n")) < 0 and not self.done:
            self._take(self.file.read(CHUNK))
        if size < 0:
            return None
        head = self.plain[:size]
        self.body = len(head) + 4
        fields = dict(x.split(": ", 1) for x in head.decode().strip().split("\r\n")[1:])
        self.length = int(fields["Content-Length"])
        return fields

    def payload(self) -> bytes:
        """The body behind its HTTP headers."""
        end = self.body + self.length
        while len(self.plain) < end and not self.done:
            self._take(self.file.read(CHUNK))
        blank = self.plain.find(b"\r\n\r\n", self.body, end)
        return bytes(memoryview(self.plain)[blank + 4:end]) if blank >= 0 else b""

    def next(self) -> int:
        """Where the next record begins, without unpacking this one if it can be helped."""
        if self.unpack is None:
            return self.at + self.body + self.length + 4
        while self.end is None and not self.done:
            self._take(self.file.read(CHUNK))
            self.plain = self.plain[:self.body]
        return self.end


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path, self.columns = options["path"], schema.names
        self.verify = options.get("verify", "false").lower() == "true"
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column in HEADERS and column != "payload_bytes":
                self.wanted.append((column, {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = fs.FileSystem.from_uri(self.path)
        if files.get_file_info(f"{root}/{MANIFEST}").type == fs.FileType.File:
            with files.open_input_stream(f"{root}/{MANIFEST}") as f:
                names = [f"{root}/{n}" for n in json.loads(f.read())]
        else:
            names = [i.path for i in files.get_file_info(fs.FileSelector(root))
                     if ".warc" in i.base_name]
        return [ArchiveFile(n) for n in sorted(names)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(partition.path) as file:
            at = 0
            while (fields := (member := Member(file, at)).headers()) is not None:
                row = {c: fields.get(h) for c, h in HEADERS.items()}
                row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
                if all(row[c] in values for c, values in self.wanted):
                    row["payload_bytes"] = row["payload_bytes"] and int(row["payload_bytes"])
                    self._body(row, member)
                    yield tuple(row[c] for c in self.columns)
                at = member.next()

    def _body(self, row: dict, member: Member) -> None:
        response = row["record_type"] == "response"
        if "payload" in self.columns or self.verify and response:
            row["payload"] = member.payload() if response else None
        if self.verify and response:
            found = digest_of(row["payload"])
            if found != row["payload_digest"]:
                raise ValueError(f"{row['record_id']}: payload digest is {found}, "
                                 f"the header says {row['payload_digest']}")
            row["payload_bytes"] = len(row["payload"])


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root)
        names, out, size = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                record = record_bytes({c: batch[c][i].as_py() for c in batch.schema.names})
                if out is None or size + len(record) > FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = files.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                out.write(record)
                size += len(record)
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root)
        with files.open_output_stream(f"{root}/{MANIFEST}") as f:
            f.write(json.dumps([n for m in messages if m for n in m.files]).encode())


class WarcSource(DataSource):
    """``format("warc")``: options ``path`` and ``verify`` (recompute payload digests)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ("record_type string, record_id string, target_uri string, date string, "
                "refers_to string, payload_digest string, payload_bytes long, payload binary")

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filter pushdown."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, least_revisit_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    Payloads of fewer than ``least_revisit_bytes`` bytes are stored each time.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = rows.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    joined = rows.join(repeated, "sha1", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(
        F.col(c).cast("string"), F.lit("")), F.lit(">"))
    joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name("page_id").alias("record_id"), F.col("url").alias("target_uri"),
        F.lit(date).alias("date"), F.when(revisit, name("first")).alias("refers_to"),
        base32(F.col("sha1")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").option("path", path).save()


def base32(hexadecimal: F.Column) -> F.Column:
    """A hex digest of 20 bytes in base 32: each 5 bytes are 8 digits of 5 bits."""
    digits = F.array(*[F.lit(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"])
    groups = [F.conv(F.substring(hexadecimal, 1 + 10 * g, 10), 16, 10).cast("long")
              for g in range(4)]
    return F.concat(*[F.get(digits, F.shiftright(g, 35 - 5 * k).bitwiseAND(F.lit(31)).cast("int"))
                      for g in groups for k in range(8)])


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) read from archives
    of pages, with every stored payload checked against its digest."""
    register(spark)
    records = spark.read.format("warc").schema(
        "record_type string, record_id string, refers_to string, payload_digest string, "
        "payload_bytes long").option("verify", "true").load(path)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1)
    return records.select(
        F.nullif(number("record_id"), F.lit("")).cast("long").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type",
        F.nullif(number("refers_to"), F.lit("")).cast("long").alias("refers_to"))
