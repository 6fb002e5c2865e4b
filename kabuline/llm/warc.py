"""WARC archives whose records can be read one by one.

Many archives are a single gzip stream, which must be inflated from its start
to reach any record.  ``normalise`` inflates each such file once, rewrites every
record as a gzip member of its own, and writes beside it an index of where each
member starts and ends.  ``read`` then opens records by their offsets.

Pages with equal payloads are stored once: the page with the largest id is the
response, and the others are revisit records that refer to it.

A null payload is an empty one.  Rows that repeat a page id get a record each;
they are responses if the page is, and refer to no other row of the same id.
An empty table gives no archives.  Files go to the session's shared folder and
take their final name only when complete, so tasks may run again.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.llm.tables import load, ready, saved
from kabuline.workspace import fresh_location

READ_BYTES = 1 << 20
LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return b32encode(sha1(payload).digest()).decode()


def write_record(page_id: object, url: str | None, payload: bytes, refers_to: object) -> bytes:
    """A response record, or a revisit record if the page refers to another.
    A revisit keeps the HTTP headers, which tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    return Record(headers, rest[:int(headers["content-length"])])


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The plain bytes of a gzip file of one member or of several."""
    stream = zlib.decompressobj(31)
    while data := source.read(READ_BYTES):
        while data:
            yield stream.decompress(data)
            data = stream.unused_data
            if stream.eof and data:
                stream = zlib.decompressobj(31)
    if not stream.eof:
        raise ValueError("the gzip stream ends early")


def raw_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records cut from plain bytes, by the length each one states."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while len(held) >= need:
            end = held.find(b"\r\n\r\n")
            if end < 0:
                break
            need = end + 4 + int(parse_headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


class NewFile:
    """A file of the shared folder, on any store that Arrow can write to.  It
    is written under a name of its own and renamed once complete."""

    def __init__(self, location: str):
        self.store, self.path = fs.FileSystem.from_uri(location)
        self.attempt = f"{self.path}.{uuid.uuid4().hex}"

    def __enter__(self) -> BinaryIO:
        self.stream = self.store.open_output_stream(self.attempt, compression=None)
        return self.stream

    def __exit__(self, kind, *_) -> None:
        self.stream.close()
        if kind is None:
            self.store.move(self.attempt, self.path)


def opened(location: str) -> BinaryIO:
    store, path = fs.FileSystem.from_uri(location)
    return store.open_input_file(path)


def _uri(location: str) -> str:
    """Arrow wants ``file:///x`` or ``/x`` where Hadoop writes ``file:/x``."""
    return re.sub(r"^file:/+", "file:///", location)


def _payload_key(payload_col: str) -> Column:
    return F.sha2(F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary")), 256)


def shared_payloads(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages that revisit
    another: of pages with equal payloads, all but that with the largest id."""
    keys = pages.select(F.col(id_col).cast("long").alias("page_id"), _payload_key(payload_col).alias("digest"))
    kept = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    return keys.join(kept.drop("least"), "digest").where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write each partition as one archive in a single gzip stream.  Returns
    the ``archive`` locations."""
    ready(pages)
    folder = _uri(fresh_location(pages.sparkSession, "archives"))
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                          F.col(payload_col).cast("binary").alias("payload"), _payload_key(payload_col).alias("digest"))
    referring = source.join(shared_payloads(pages, id_col, payload_col), ["page_id", "digest"], "left")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))))
        first = next(rows, None)
        if first is None:
            return
        location = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        stream = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        with NewFile(location) as out:
            for page_id, url, payload, refers_to in (row for part in ([first], rows) for row in part):
                out.write(stream.compress(write_record(page_id, url, payload or b"", refers_to)))
            out.write(stream.flush())
        yield pa.RecordBatch.from_arrays([pa.array([location])], names=["archive"])

    return saved(referring.mapInArrow(run, "archive string"), "archive-list")


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite each ``archive`` with a gzip member for every record.  The new
    file is named ``.records.warc.gz``, and beside it ``.index.jsonl`` lists
    offset, length and record id.  Returns ``archive`` (the new file),
    ``offset`` and ``length`` of every record."""
    ready(archives)
    files = archives.select("archive").distinct()
    files = files.repartition(max(1, files.count()))  # a task for each archive

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (x for batch in batches for x in batch.column("archive").to_pylist()):
            stem = location.removesuffix(".gz").removesuffix(".warc")
            offset, entries = 0, []
            with opened(location) as source, NewFile(f"{stem}.records.warc.gz") as out, NewFile(f"{stem}.index.jsonl") as index:
                for record in raw_records(inflated(source)):
                    stream = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                    member = stream.compress(record) + stream.flush()
                    out.write(member)
                    entry = {"offset": offset, "length": len(member), "record": parse_record(record).headers["warc-record-id"]}
                    index.write(json.dumps(entry).encode() + b"\n")
                    entries.append((offset, len(member)))
                    offset += len(member)
            if entries:
                offsets, lengths = zip(*entries)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{stem}.records.warc.gz"] * len(entries)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["archive", "offset", "length"])

    return saved(files.mapInArrow(run, "archive string, offset long, length long"), "record-index")


def read(index: DataFrame) -> DataFrame:
    """One row per record of the ``index``: page id, payload length and digest,
    record type, and the page that a revisit refers to.  A response's length
    and digest are taken from its payload, which must match its headers."""
    ready(index)

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            entries = zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")))
            for location, members in groupby(entries, key=lambda e: e[0]):
                with opened(location) as source:
                    for _, offset, length in members:
                        source.seek(offset)
                        headers, block = parse_record(zlib.decompress(source.read(length), 31))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        size = int(parse_headers(http)["content-length"])
                        if headers["warc-type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                            raise ValueError(f"damaged record at {offset} of {location}")
                        rows.append((page(headers["warc-record-id"]), size, digest, headers["warc-type"], page(headers.get("warc-refers-to"))))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    archives = index.select("archive").distinct().count()
    return index.select("archive", "offset", "length").repartitionByRange(max(1, archives), "archive", "offset").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back."""
    return read(normalise(write_archives(load(spark, tables_dir, "pages"))))
