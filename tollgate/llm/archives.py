"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that are compressed independently.  A bundle
ends with a seek table in a skippable frame (the Zstandard seekable format), so
any reader of .warc.zst files can read it whole, and a reader of the table can
fetch a single frame.  The index tells in which frame, and where in it, each
record lies.

Pages with equal payloads are stored once: the one with the largest id as a
response, the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import read, saved
from tollgate.llm.wordhash import slices
from tollgate.session import fresh_dir

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PAGE = "urn:page:"
INDEX = "page_id string, file string, frame_at long, frame_bytes long, record_at long, record_bytes long"
RECORDS = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_RECORDS = pa.schema([
    ("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if there is an original."""
    name = lambda x: f"<{_PAGE}{quote(x)}>" if x is not None else f"<urn:uuid:{uuid.uuid4()}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if original is not None else "response",
        "WARC-Record-ID": name(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]|"),
        "WARC-Refers-To": None if original is None else name(original),
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = http if original is not None else http + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


class _Bundle:
    """A bundle that is being written."""

    def __init__(self, folder: str):
        self.file = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = pafs.FileSystem.from_uri(self.file)
        system.create_dir(path.rpartition("/")[0])
        self.out, self.at, self.frames = system.open_output_stream(path, compression=None), 0, []

    def add(self, records: list[bytes]) -> tuple[int, int]:
        """Write one frame; returns where it begins and its size."""
        data = b"".join(records)
        frame = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(frame)
        self.frames.append((len(frame), len(data)))
        self.at += len(frame)
        return self.at - len(frame), len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def write_archives(
    pages: DataFrame, folder: str, *, least_bytes: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 30, date: str | None = None
) -> DataFrame:
    """Write pages (page_id, url, html) as WARC bundles under a shared folder; returns the saved index.

    A null html is an empty payload.  Payloads under ``least_bytes`` are never
    stored as revisits.  A null url gives a record without target; a null
    page_id gives a record that the index lists with a null id.  Rows that
    repeat a whole page give a record each.  A frame closes once it holds
    ``frame_bytes``; a larger record has a frame of its own.  Each attempt of
    a task writes files of its own, and the index names only those of the
    attempts that counted.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"))
    equal = own.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"), F.max(F.octet_length("html")).alias("size"))
    equal = saved(equal.where((F.col("copies") > 1) & (F.col("size") >= least_bytes)).select("sha1", "original"), "equal-payloads")
    own = own.join(equal, "sha1", "left").select(
        F.col("page_id").cast("string").alias("page_id"), F.col("url").cast("string").alias("url"), "html",
        F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).cast("string").alias("original"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, held, places = None, [], []

        def frame() -> pa.RecordBatch:
            at, size = bundle.add(held)
            starts = [0]
            for r in held:
                starts.append(starts[-1] + len(r))
            rows = [(p, bundle.file, at, size, s, len(r)) for p, s, r in zip(places, starts, held)]
            held.clear()
            places.clear()
            names = ["page_id", "file", "frame_at", "frame_bytes", "record_at", "record_bytes"]
            types = [pa.string(), pa.string(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        size = 0
        for batch in batches:
            for part in slices(batch, "html"):
                for page, url, html, original in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "original"))):
                    bundle = bundle or _Bundle(folder)
                    held.append(_record(page, url, html.encode(), original, date))
                    places.append(page)
                    size += len(held[-1])
                    if size >= frame_bytes:
                        yield frame()
                        size = 0
                        if bundle.at >= bundle_bytes:
                            bundle.close()
                            bundle = None
        if held:
            yield frame()
        if bundle:
            bundle.close()

    return saved(own.mapInArrow(write, INDEX), "archive-index")


def _seek_table(file: str) -> list[tuple[int, int]]:
    """Where the frames of a bundle begin, and their sizes, from its last bytes."""
    system, path = pafs.FileSystem.from_uri(file)
    with system.open_input_file(path) as f:
        n, _, magic = struct.unpack("<IBI", f.read_at(9, f.size() - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{file} has no seek table")
        entries = struct.unpack(f"<{2 * n}I", f.read_at(8 * n, f.size() - 9 - 8 * n))
    at, frames = 0, []
    for size in entries[::2]:
        frames.append((at, size))
        at += size
    return frames


def _parse(record: bytes) -> dict[str, object]:
    """The parts of one record; a response's payload must match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda x: unquote(x[1 + len(_PAGE) : -1]) if x and x.startswith(f"<{_PAGE}") else None
    size, digest = int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (_digest(payload) != digest or len(payload) != size):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": name(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": name(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest, "payload": payload if response else None,
    }


def _read_frame(file: str, at: int, size: int) -> bytes:
    system, path = pafs.FileSystem.from_uri(file)
    with system.open_input_file(path) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(size, at))


def read_archives(files: DataFrame, tasks: int) -> DataFrame:
    """Every record of the named bundles (column ``file``), found by their seek tables and read frame by frame.

    Revisits come without a payload but with the size and digest of the full one.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                at, size = zip(*_seek_table(file))
                yield pa.record_batch({"file": [file] * len(at), "at": pa.array(at, pa.int64()), "size": pa.array(size, pa.int64())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, at, rows = _read_frame(row["file"], row["at"], row["size"]), 0, []
                while at < len(data):
                    block = data.index(b"\r\n\r\n", at) + 4
                    length = int(data[data.rindex(b"\r\nContent-Length: ", at, block) + 18 : block - 4])
                    rows.append(_parse(data[at : block + length]))
                    at = block + length + 4
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return files.select("file").distinct().mapInArrow(frames, "file string, at long, size long").repartition(tasks, "file", "at").mapInArrow(records, RECORDS)


def fetch_records(index: DataFrame) -> DataFrame:
    """The records that rows of the index point to; only the frames that hold them are read."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = _read_frame(row["file"], row["frame_at"], row["frame_bytes"])
                record = _parse(data[row["record_at"] : row["record_at"] + row["record_bytes"]])
                yield pa.RecordBatch.from_pylist([record], _RECORDS)

    return index.mapInArrow(fetch, RECORDS)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all web pages, read the archives back and tell how each page is stored."""
    pages = read(spark, tables, "pages")
    index = write_archives(pages, fresh_dir(spark, "archives"))
    size = index.agg(F.sum("record_bytes")).first()[0] or 0
    records = read_archives(index, max(spark.sparkContext.defaultParallelism, math.ceil(size / (64 << 20))))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url")
