"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding a run of
whole WARC records, and a seek table in a skippable frame at its end, so any
Zstandard tool can unpack it and one frame can be read alone. Writing returns
an index that maps each record to its bundle, frame and offset in the frame.

A payload that occurs several times is stored once, in the response record of
the smallest page id; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import join_split, materialize, scratch, shared_uri
from overage_audit.llm.membership import split_possible

# Numbers of the public seekable format: the skippable frame that holds the
# seek table, and the mark that ends a file which has one.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
# Compressed bytes that one task reads back.
READ_BYTES = 1 << 25
INDEX = "page_id long, bundle string, frame long, frame_at long, frame_bytes long, record_at long, record_bytes long"
RECORDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the length
    of the payload it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(header, payload length, payload) of each record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        body = data[end + 4:end + 4 + int(head["Content-Length"])]
        http, _, payload = body.partition(b"\r\n\r\n")
        yield head, int(http.rpartition(b"Content-Length: ")[2]), payload
        at = end + 8 + len(body)


class BundleWriter:
    """Writes records to one bundle and keeps the index entries of each frame."""

    def __init__(self, uri: str):
        self.uri = uri
        files, path = fs.FileSystem.from_uri(uri)
        files.create_dir(path.rpartition("/")[0])
        self.out = files.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.at = 0
        self.waiting: list[tuple[int, bytes]] = []
        self.waiting_bytes = 0

    def add(self, page_id: int, data: bytes) -> list[tuple]:
        self.waiting.append((page_id, data))
        self.waiting_bytes += len(data)
        return self.end_frame() if self.waiting_bytes >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        if not self.waiting:
            return []
        packed = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(b"".join(d for _, d in self.waiting))
        self.out.write(packed)
        entries, offset = [], 0
        for page_id, data in self.waiting:
            entries.append((page_id, self.uri, len(self.frames), self.at, len(packed), offset, len(data)))
            offset += len(data)
        self.frames.append((len(packed), self.waiting_bytes))
        self.at += len(packed)
        self.waiting, self.waiting_bytes = [], 0
        return entries

    def close(self) -> list[tuple]:
        entries = self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()
        return entries


def seek_table(uri: str) -> list[tuple[int, int]]:
    """(offset, compressed size) of each frame, from the end of the bundle."""
    files, path = fs.FileSystem.from_uri(uri)
    size = files.get_file_info(path).size
    with files.open_input_file(path) as f:
        f.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", f.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        f.seek(size - 9 - 8 * frames)
        sizes = [a for a, _ in struct.iter_unpack("<II", f.read(8 * frames))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def _batches(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` to bundles in ``folder`` (a URI
    that every executor can write to) and return the index.

    A null page is an empty payload. Payloads below ``min_revisit_bytes`` are
    always stored. Rows that repeat a page id give a record each. A task that
    is run again writes a new bundle; only bundles in the index count.
    """
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha1(html).alias("digest"))
    stored = materialize(
        rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"),
        "stored-payloads",
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in INDEX.split(", ")]
        types = [pa.int64(), pa.string(), *[pa.int64()] * 5]
        bundle = None
        for batch in batches:
            for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                for row in part.to_pylist():
                    if bundle is None:
                        bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    first = row["first"] if row["first"] != row["id"] else None
                    if done := bundle.add(row["id"], record(row["id"], row["url"], row["html"], digest, first, date)):
                        yield _batches(done, names, types)
                    if bundle.at >= BUNDLE_BYTES:
                        yield _batches(bundle.close(), names, types)
                        bundle = None
        if bundle is not None:
            yield _batches(bundle.close(), names, types)

    # Only pages that may repeat are joined; the others are written where they are read.
    repeated, single = split_possible(rows, "digest", stored.select("digest"))
    known = join_split(repeated, stored, "digest", "n", "left").unionByName(single.withColumn("first", F.lit(None).cast("long")))
    return materialize(known.mapInArrow(write, INDEX), "warc-index")


def _read_frames(frames: DataFrame, with_payload: bool) -> DataFrame:
    """Records of ``frames`` (``bundle``, ``frame_at``, ``frame_bytes``), dealt
    to tasks by the bytes they name, not by the size of their rows."""
    frames = materialize(frames.select("bundle", "frame_at", "frame_bytes"), "frames")
    total = frames.agg(F.coalesce(F.sum("frame_bytes"), F.lit(0)).alias("size"), F.count(F.lit(1)).alias("n")).first()
    cores = frames.sparkSession.sparkContext.defaultParallelism
    tasks = max(-(-total["size"] // READ_BYTES), min(total["n"], cores), 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn else None
        for batch in batches:
            for row in batch.to_pylist():
                files, path = fs.FileSystem.from_uri(row["bundle"])
                with files.open_input_file(path) as f:
                    f.seek(row["frame_at"])
                    data = zstandard.ZstdDecompressor().decompress(f.read(row["frame_bytes"]))
                out = []
                for head, size, payload in parse_records(data):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response":
                        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if (found, len(payload)) != (digest, size):
                            raise ValueError(f"{row['bundle']}: damaged record {head['WARC-Record-ID']}")
                    out.append((number(head["WARC-Record-ID"]), head["WARC-Type"], number(head.get("WARC-Refers-To")),
                                head.get("WARC-Target-URI"), size, digest, payload if with_payload else None))
                yield _batches(out, names, types)

    return frames.repartition(tasks, "bundle", "frame_at").mapInArrow(read, RECORDS)


def read_archives(bundles: DataFrame, with_payload: bool = False) -> DataFrame:
    """All records of the files named in column ``bundle``, found through their
    seek tables and checked against their digests."""

    def list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(uri, at, size) for uri in batch.column(0).to_pylist() for at, size in seek_table(uri)]
            yield _batches(rows, ["bundle", "frame_at", "frame_bytes"], [pa.string(), pa.int64(), pa.int64()])

    frames = bundles.select("bundle").distinct().mapInArrow(list_frames, "bundle string, frame_at long, frame_bytes long")
    return _read_frames(frames, with_payload)


def fetch_records(index: DataFrame, page_ids: DataFrame) -> DataFrame:
    """The records, with payloads, of the pages in column ``page_id``: only the
    frames that hold them are read."""
    wanted = index.join(page_ids.select("page_id").distinct(), "page_id", "left_semi")
    frames = wanted.select("bundle", "frame_at", "frame_bytes").distinct()
    return _read_frames(frames, True).join(page_ids.select("page_id").distinct(), "page_id", "left_semi")


def archive_round_trip(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to archives in the shared checkpoint folder and return
    what the archives hold: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``."""
    index = write_archives(pages, shared_uri(pages.sparkSession, scratch(pages.sparkSession, "warc")), **options)
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
