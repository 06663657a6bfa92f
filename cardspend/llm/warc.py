"""Web archives (WARC 1.1) as a Spark data source.

``pages.write.format("warc")`` stores one record per row; ``spark.read.format("warc")``
reads them, and any other ``.warc`` and ``.warc.gz`` files of the folder, with one task
per file. Filters on record type and other header columns are pushed into the reader,
which parses a record's headers first and skips its payload when they don't match or
when ``payload`` is ``false``. In archives written here each record is compressed by
itself and tells its length, so that a skipped payload isn't even decompressed.

Payloads repeated among pages are stored once: other records revisit the one with
the largest page id.

* A null or empty payload is an empty body. Repeated rows are repeated records.
* Extra columns are left out; a null page id or address is an absent header.
* Of the files written here, a folder holds those that committed writes list; files of failed tasks are ignored.
* Records of other archives have null in the columns that their headers don't state. Payloads
  are those of HTTP responses, resources and conversions, without transfer and gzip coding.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, WriterCommitMessage)
from pyspark.sql.types import Row

from cardspend.llm.storage import stored

SCHEMA = ("record_type string, page_id bigint, url string, payload_digest string, payload_bytes bigint, "
          "refers_to bigint, payload binary")
HEADER_COLUMNS = ["record_type", "page_id", "url", "payload_digest", "payload_bytes", "refers_to"]
FILE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"  # of records without a fetch time
MEMBER_HEAD = 24  # bytes before the data of a compressed record written here
OWN_SUFFIX = ".part.warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record_bytes(row: Row) -> bytes:
    """One compressed WARC record: headers, then an HTTP response, without a body if it is a revisit."""
    headers = {
        "WARC-Type": row.record_type, "WARC-Date": DATE, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": row.url and row.url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.payload_digest)).decode(),
        "X-Payload-Length": row.payload_bytes, "X-Page-ID": row.page_id, "X-Refers-To-Page": row.refers_to,
        "Content-Type": "application/http;msgtype=response"}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if row.record_type == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
    else:
        block += bytes(row.payload or b"")
    headers["Content-Length"] = len(block)
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return member(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")


def member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and its full length."""
    coder = zlib.compressobj(4, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = coder.compress(data) + coder.flush()
    number = lambda n: n.to_bytes(4, "little")
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + b"\x0c\x00" + b"sl\x08\x00" + number(MEMBER_HEAD + len(packed) + 8)
            + number(len(data)) + packed + number(zlib.crc32(data)) + number(len(data)))


def read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Headers of the next record by lower-case name; none at the end of the stream."""
    line = stream.readline()
    while line and not line.strip():
        line = stream.readline()
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n"):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:  # goes on with the header before
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def scan(raw: io.RawIOBase, wanted: Callable[[dict[str, str]], bool], blocks: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers of the wanted records of an archive, plain or compressed, and their blocks unless ``blocks`` is false."""
    source, start = io.BufferedReader(raw, 1 << 16), 0
    while head := source.read(MEMBER_HEAD):
        source.seek(start)
        length = int.from_bytes(head[16:20], "little") if head[:4] == b"\x1f\x8b\x08\x04" and head[12:16] == b"sl\x08\x00" else 0
        stream = gzip.GzipFile(fileobj=io.BytesIO(source.read(length)) if length else source) if head[:2] == b"\x1f\x8b" else source
        while headers := read_headers(stream):
            size = int(headers["content-length"])
            taken = wanted(headers)
            block = stream.read(size) if taken and blocks else None
            if taken:
                yield headers, block
            if block is None:
                if length:
                    break
                stream.seek(size, io.SEEK_CUR)
        if not length:
            return
        start += length
        source.seek(start)


def payload_of(headers: dict[str, str], block: bytes) -> bytes | None:
    """The payload of a response, resource or conversion, without its transfer and gzip coding."""
    if headers["warc-type"] not in ("response", "resource", "conversion"):
        return None
    if "application/http" not in headers.get("content-type", ""):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    head = head.lower()
    coding = lambda name: next((line.partition(b":")[2] for line in head.split(b"\r\n") if line.startswith(name + b":")), b"")
    if b"chunked" in coding(b"transfer-encoding"):
        parts, at = [], 0
        while (end := body.find(b"\r\n", at)) > 0 and (size := int(body[at:end].partition(b";")[0], 16)):
            parts.append(body[end + 2:end + 2 + size])
            at = end + 4 + size
        body = b"".join(parts)
    return gzip.decompress(body) if b"gzip" in coding(b"content-encoding") and body[:2] == b"\x1f\x8b" else body


def header_values(headers: dict[str, str]) -> tuple:
    """The header columns of a record; SHA-1 digests in hex, others as they stand."""
    number = lambda name: int(headers[name]) if name in headers else None
    digest = headers.get("warc-payload-digest")
    if digest and digest.lower().startswith("sha1:"):
        digest = digest[5:]
        digest = base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()
    url = headers.get("warc-target-uri")
    return (headers["warc-type"], number("x-page-id"), url and url.removeprefix("<").removesuffix(">"), digest,
            number("x-payload-length"), number("x-refers-to-page"))


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[Row]) -> Written:
        files, out, system, folder = [], None, *_location(self.path)
        system.create_dir(folder, recursive=True)
        for row in iterator:
            if out is None or out.tell() >= FILE_BYTES:
                if out:
                    out.close()
                files.append(f"{uuid.uuid4().hex}{OWN_SUFFIX}")
                out = system.open_output_stream(f"{folder}/{files[-1]}", compression=None)
            out.write(record_bytes(row))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _location(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{uuid.uuid4().hex}.files.json") as out:
            out.write(json.dumps([name for m in messages if m for name in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = _location(self.path)
        for name in [name for m in messages if m for name in m.files]:
            system.delete_file(f"{folder}/{name}")


@dataclass
class File(InputPartition):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.wanted = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keeps equality, membership and presence of header columns; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull)) and f.attribute[0] in HEADER_COLUMNS:
                self.wanted.append((HEADER_COLUMNS.index(f.attribute[0]),
                                    None if isinstance(f, IsNotNull) else {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[File]:
        system, folder = _location(self.path)
        found = [f.base_name for f in system.get_file_info(fs.FileSelector(folder)) if f.is_file]
        names = [name for name in found if name.endswith((".warc", ".warc.gz")) and not name.endswith(OWN_SUFFIX)]
        for name in found:
            if name.endswith(".files.json"):
                with system.open_input_stream(f"{folder}/{name}") as source:
                    names += json.loads(source.read())
        return [File(name) for name in sorted(names)] or [File("")]

    def read(self, partition: File) -> Iterator[tuple]:
        if not partition.name:
            return
        system, folder = _location(self.path)

        def matches(headers: dict[str, str]) -> bool:
            values = header_values(headers)
            return not any(values[i] is None or wanted is not None and values[i] not in wanted for i, wanted in self.wanted)
        with system.open_input_file(f"{folder}/{partition.name}") as raw:
            for headers, block in scan(raw, matches, self.payload):
                yield *header_values(headers), None if block is None else payload_of(headers, block)


class WarcSource(DataSource):
    """Options: ``path``, and ``payload`` (``true`` by default)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with filters pushed into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def records(pages: DataFrame) -> DataFrame:
    """One record per page (page_id, url, html): repeated payloads revisit that of the largest page id.

    The repeated payloads' digests are stored first, so that Spark knows their size and shuffles
    pages by digest only if there are too many of them to broadcast."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                          F.octet_length(payload).cast("long").alias("payload_bytes"))
    last = stored(hashed.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest") \
        .agg(F.count("*").alias("n"), F.max("page_id").alias("last")).where("n > 1").drop("n"), "repeated-payloads")
    revisits = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))
    return hashed.join(last, "payload_digest", "left").select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), "page_id", "url", "payload_digest",
        "payload_bytes", F.when(revisits, F.col("last")).alias("refers_to"), F.when(~revisits, F.col("payload")).alias("payload"))
