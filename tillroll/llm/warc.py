"""WARC archives as a Spark data source, and pages stored in them once per payload.

``spark.read.format("warc").schema(...).load(folder)`` plans one partition per
archive.  Filters on the record type and on header columns are pushed into the
reader, which inflates a record's headers first; payloads of unwanted records,
or of all if the schema has no ``payload``, are skipped undecoded.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tillroll.session import checkpoint, new_table_path
from tillroll.sources.tables import read_table

SCHEMA = (
    "record_type string, page_id long, url string, payload_digest string, payload_bytes long, refers_to long, payload binary"
)
_PAGE = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20


def payload_digest(sha1: bytes) -> str:
    """The form WARC headers give a SHA-1: upper-case base 32."""
    return base64.b32encode(sha1).decode()


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def encode_record(row: dict, date: str) -> bytes:
    """One record as a gzip member whose ``sl`` field gives its stored and its plain length.

    A revisit keeps the HTTP headers, which give the payload's length, but not
    the payload.  Control characters in a URL are percent-encoded.
    """
    revisit = row["record_type"] == "revisit"
    payload = b"" if revisit else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    id_of = lambda page: f"<{_PAGE}{'' if page is None else page}>"
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "")
    headers = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {id_of(row['page_id'])}", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {url}"] if url else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(row['sha1'])}",
        *([f"WARC-Refers-To: {id_of(row['refers_to'])}", f"WARC-Profile: {_REVISIT_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}",
    ]
    plain = "\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(plain) + deflate.flush()
    lengths = struct.pack("<II", 24 + len(body) + 8, len(plain) & 0xFFFFFFFF)
    start = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8) + lengths
    return start + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


def _stored_length(start: bytes) -> int | None:
    """The stored length that a gzip member's ``sl`` field gives, if it has one."""
    if len(start) >= 24 and start[3] & 4 and start[12:14] == b"sl":
        return struct.unpack("<I", start[16:20])[0]
    return None


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(file: pa.NativeFile, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """Records whose header values are ``wanted``, from a file of one gzip member per record.

    A response's payload is checked against its digest when it is decoded.
    """
    size, at = file.size(), 0
    while at < size:
        file.seek(at)
        fed = file.read(_READ_BYTES)
        known = _stored_length(fed)
        inflate = zlib.decompressobj(31)
        plain, used, rest = b"", len(fed), fed

        def more(until: int) -> bool:
            nonlocal plain, used, rest
            if inflate.eof:
                return False
            if not rest:
                rest = file.read(_READ_BYTES)
                used += len(rest)
                if not rest:
                    raise EOFError("an archive ends inside a record")
            plain += inflate.decompress(rest, until)
            rest = inflate.unconsumed_tail
            return True

        while plain.count(b"\r\n\r\n") < 2 and more(1024):  # the record's headers, then those of HTTP
            pass
        head, _, block = plain.partition(b"\r\n\r\n")
        warc, http = _fields(head), _fields(block.partition(b"\r\n\r\n")[0])
        row = {
            "record_type": warc.get("warc-type"), "page_id": _page(warc.get("warc-record-id")),
            "url": warc.get("warc-target-uri"),
            "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(http.get("content-length", 0)), "refers_to": _page(warc.get("warc-refers-to")),
        }
        take = wanted(row)
        if take and with_payload and row["record_type"] == "response":
            parts, plain = [plain], b""
            while more(_BATCH_BYTES):
                parts.append(plain)
                plain = b""
            whole = b"".join(parts)
            begin = len(head) + 4
            payload = whole[begin : begin + int(warc["content-length"])].partition(b"\r\n\r\n")[2]
            if payload_digest(hashlib.sha1(payload).digest()) != row["payload_digest"]:
                raise ValueError(f"page {row['page_id']}: the payload does not match its digest")
            row["payload"] = payload
        if take:
            yield row
        if known is None:
            while more(_BATCH_BYTES):
                plain = b""
            known = used - len(inflate.unused_data) - len(rest)
        at += known


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.columns, self.tests = folder, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and membership tests on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] != "payload":
                self.tests.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, folder = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(folder, recursive=True))
        return [Archive(f.path) for f in found if f.path.endswith(".warc.gz")] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if not partition.path:
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        wanted = lambda row: all(row[name] in values for name, values in self.tests)
        with files.open_input_file(partition.path) as file:
            for row in read_records(file, wanted, "payload" in self.columns):
                yield tuple(row.get(name) for name in self.columns)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name, which the commit makes visible."""

    def __init__(self, folder: str):
        self.folder = folder
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder, recursive=True)
        path = f"{folder}/.{uuid.uuid4().hex}.warc.gz.part"
        with files.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for k in range(batch.num_rows):
                    out.write(encode_record(batch.slice(k, 1).to_pylist()[0], self.date))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.folder)
        for message in filter(None, messages):
            parent, _, name = message.path.rpartition("/")
            files.move(message.path, f"{parent}/{name.removeprefix('.').removesuffix('.part')}")

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.folder)
        for message in filter(None, messages):
            files.delete_file(message.path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(_uri(self.options["path"]), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; use mode append")
        return WarcWriter(_uri(self.options["path"]))


def _uri(path: str) -> str:
    return path if ":/" in path else f"file://{path}"


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write a record per page; of equal payloads only the one with the largest ``page_id`` is stored.

    The others become revisits of it.  A null ``html`` is an empty payload.
    Repeated rows of the largest ``page_id`` are all stored.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    # Stored first, so that the join is free to split a payload that many pages share.
    newest = checkpoint(sized.groupBy("sha1").agg(F.max("page_id").alias("_newest")))
    stored = F.col("page_id").eqNullSafe(F.col("_newest"))
    sized.join(newest, "sha1").select(
        F.when(stored, "response").otherwise("revisit").alias("record_type"), "page_id", "url", "sha1",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~stored, F.col("_newest")).alias("refers_to"), F.when(stored, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new archives and read every record back, checking the payloads."""
    archives = new_table_path(spark, "archives")
    archive_pages(read_table(spark, folder, "pages"), archives)
    return spark.read.format("warc").schema(SCHEMA).load(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
