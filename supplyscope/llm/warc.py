"""Web archives (WARC) as a Spark data source.

``spark.read.format("warc")`` plans partitions over the archive files, takes
filters on header columns, reads each record's headers first and passes over
the payload of records that a filter drops.  Gzip members written here carry
their length in the ``sl`` field that the format provides for skipping;
members of other writers are decompressed to find their end.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import Row, StructType

from supplyscope.session import fresh_folder

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are archived again rather than referred to.
LEAST_SHARED = 100


def gzip_member(content: bytes) -> bytes:
    """One gzip member that states its own length."""
    packer = zlib.compressobj(5, zlib.DEFLATED, -15)
    packed = packer.compress(content) + packer.flush()
    length = 24 + len(packed) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(content) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record(row: Row, date: str) -> bytes:
    """The WARC record of one row; a revisit keeps only the HTTP headers."""
    clean = lambda value: re.sub(r"[\r\n]+", " ", value)
    payload = bytes(row.payload or b"")
    size = len(payload) if row.payload_bytes is None else row.payload_bytes
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if row.record_type != "revisit":
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {row.record_type}", f"WARC-Record-ID: <{clean(row.record_id)}>", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    if row.target_uri is not None:
        lines.append(f"WARC-Target-URI: {clean(row.target_uri)}")
    if row.payload_digest is not None:
        lines.append(f"WARC-Payload-Digest: sha256:{row.payload_digest}")
    if row.record_type == "revisit":
        lines += [f"WARC-Refers-To: <{clean(row.refers_to)}>", f"WARC-Profile: {REVISIT}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return head + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceWriter):
    """Files grow to ``max_bytes``; only those of successful tasks are moved
    out of the staging folder, so repeated tasks leave no record twice."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        self.max_bytes = int(options.get("max_bytes", 1 << 30))
        self.date = options.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[Row]) -> Written:
        files, out = [], None
        store, folder = fs.FileSystem.from_uri(self.staging)
        store.create_dir(folder, recursive=True)
        try:
            for row in iterator:
                if out is None or out.tell() >= self.max_bytes:
                    if out:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(gzip_member(record(row, self.date)))
        finally:
            if out:
                out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, staging = fs.FileSystem.from_uri(self.staging)
        folder = fs.FileSystem.from_uri(self.path)[1]
        for message in messages:
            for name in message.files if message else []:
                store.move(f"{staging}/{name}", f"{folder}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        store, staging = fs.FileSystem.from_uri(self.staging)
        if store.get_file_info(staging).type == fs.FileType.Directory:
            store.delete_dir(staging)


@dataclass
class Files(InputPartition):
    paths: list[str]


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def stream_records(source: io.BufferedReader, wanted: Callable[[dict[str, str]], bool]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and block of every record; the block is None, and is not kept,
    where ``wanted(headers)`` is false.

    A compressed record that names its length, as those written here do, is then
    not even unpacked.  Other compressed archives are read as one stream, however
    their records are packed.  An archive that ends within a record raises EOFError."""
    while start := source.peek(1)[:1]:
        if start == b"\x1f":
            at = source.tell()
            first = source.read(24)
            source.seek(at)
            if first[3:4] != b"\x04" or first[12:14] != b"sl":
                yield from plain_records(io.BufferedReader(gzip.GzipFile(fileobj=source)), wanted)
                return
            yield packed_record(source, wanted)
            source.seek(at + struct.unpack("<I", first[16:20])[0])
        else:
            yield from plain_records(source, wanted)


def packed_record(source: io.BufferedReader, wanted: Callable[[dict[str, str]], bool]) -> tuple[dict[str, str], bytes | None]:
    """The one record of a compressed member; its block is only unpacked if wanted."""
    unpacker, content, block_at = zlib.decompressobj(31), b"", -1
    while block_at < 0:
        data = source.read(2048)
        if not data:
            raise EOFError("the archive ends within a record")
        content += unpacker.decompress(data)
        block_at = content.find(b"\r\n\r\n")
    headers = fields(content[:block_at])
    if not wanted(headers):
        return headers, None
    parts = [content[block_at + 4 :]]
    while not unpacker.eof and (data := source.read(1 << 16)):
        parts.append(unpacker.decompress(data))
    if not unpacker.eof:
        raise EOFError("the archive ends within a record")
    return headers, b"".join(parts)[: int(headers.get("content-length", 0))]


def plain_records(source: io.BufferedReader, wanted: Callable[[dict[str, str]], bool]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """The records of an unpacked stream, up to its end or a compressed one."""
    while (start := source.peek(1)[:1]) and start != b"\x1f":
        head = []
        while (line := source.readline()) not in (b"\r\n", b"\n", b""):
            head.append(line)
        if not head:
            continue
        headers = fields(b"".join(head))
        size = int(headers.get("content-length", 0))
        if wanted(headers):
            block = source.read(size)
            complete = len(block) == size
        else:
            block = None
            source.seek(max(0, size - 1), io.SEEK_CUR)
            complete = not size or source.read(1)
        if not complete or not line:
            raise EOFError("the archive ends within a record")
        yield headers, block


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.payload = options.get("payload", "true").lower() == "true"
        self.partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                self.tests.append((column, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files are put together up to ``partition_bytes``."""
        store, folder = fs.FileSystem.from_uri(self.path)
        found = [x for x in store.get_file_info(fs.FileSelector(folder, recursive=True)) if re.search(r"\.warc(\.gz)?$", x.path) and "/_staging-" not in x.path]
        groups, size = [Files([])], 0
        for x in sorted(found, key=lambda x: x.path):
            if groups[-1].paths and size + x.size > self.partition_bytes:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(x.path)
            size += x.size
        return groups

    def columns(self, headers: dict[str, str]) -> dict[str, str | None]:
        out = {name: headers.get(key) for name, key in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            out[name] = out[name].strip("<>") if out[name] else None
        out["payload_digest"] = out["payload_digest"].partition(":")[2] if out["payload_digest"] else None
        return out

    def passes(self, headers: dict[str, str]) -> bool:
        row = self.columns(headers)
        check = {"EqualTo": lambda x, v: x == v, "In": lambda x, v: x in v, "StringStartsWith": lambda x, v: x.startswith(v), "IsNotNull": lambda x, v: True}
        return all(row[column] is not None and check[kind](row[column], value) for column, kind, value in self.tests)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(self.path)[0]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        rows, size = [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
        for path in partition.paths:
            with store.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 18) as source:
                for headers, block in stream_records(source, self.passes):
                    if block is None:
                        continue
                    http, payload = b"", block
                    if headers.get("content-type", "").startswith("application/http"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers.get("warc-type") == "revisit"
                    stated = fields(http).get("content-length") if revisit else None
                    rows.append((*self.columns(headers).values(), int(stated) if stated else len(payload), payload if self.payload and not revisit else None))
                    size += len(payload)
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()


class WarcSource(DataSource):
    """Options: ``path``; reading: ``payload`` (false leaves payloads out),
    ``partition_bytes``; writing: ``max_bytes`` per file, ``date``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write with mode append")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the ``warc`` format known and lets it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """One archive record per row of (page_id, url, html).

    A null html is an empty payload.  Of rows with equal payloads of at least
    100 bytes, the smallest page_id is archived as a response and the others
    as revisits that refer to it; rows that repeat that page_id, or have none,
    stay responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    shared = rows.where(F.length("payload") >= LEAST_SHARED).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    known = rows.join(shared.where(F.col("n") > 1).drop("n"), "payload_digest", "left")
    again = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    named = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    return known.select(
        named("page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(again, named("first_id")).alias("refers_to"),
        "payload_digest",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` as archives, reads them back and describes each record.

    Size and digest of a response are taken from the payload that was read;
    those of a revisit from its headers.
    """
    spark = pages.sparkSession
    register(spark)
    folder = fresh_folder(spark, "archives")
    folder = folder if "://" in folder else folder.replace("file:", "", 1)
    page_records(pages).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    number = lambda column: F.substring_index(column, ":", -1).try_cast("bigint")
    revisit = F.col("record_type") == "revisit"
    return read.select(
        number("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page through an archive and back."""
    return archived_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
