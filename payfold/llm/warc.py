"""Web archives in seekable Zstandard bundles.

Pages are written as WARC records. Records are grouped into frames that are compressed on their
own, and a bundle ends with a table of its frames' sizes in a skippable frame, so any
Zstandard tool still reads the whole file. An index maps each record to its bundle, its frame
and its place in the unpacked frame: one record is read by unpacking one frame.

A payload that several pages share is stored once, with the largest page id; the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.session import ensure_checkpoint_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Payloads from this size on are stored once.
SHARED_FROM = 1000
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_LEVEL = 3
_INDEX = "page_id {kind}, bundle string, frame int, start int, length int"


def page_record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Payload-Digest: sha1:{sha1}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block += payload if refers_to is None else b""
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record in an unpacked frame.

    A response whose payload differs from its header in length or SHA-1 is an error.
    """
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(fields["Content-Length"])]
        payload = block[block.index(b"\r\n\r\n") + 4:]
        found = str(len(payload)), f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        if fields["WARC-Type"] == "response" and found != (fields["X-Payload-Length"], fields["WARC-Payload-Digest"]):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        yield fields, payload
        at = end + 8 + len(block)


class BundleWriter:
    """Writes records into frames of one file, and the seek table at its end."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0])
        # By its name the stream would compress the file once more.
        self.out = system.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=_LEVEL)
        self.frame, self.size, self.frames, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Place of the record: bundle, frame, start in the unpacked frame, and length."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self._end_frame()
        place = self.path, len(self.frames), self.size, len(record)
        self.frame.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.frame))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.frame, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads frames of a bundle by its seek table."""

    def __init__(self, path: str):
        system, path = FileSystem.from_uri(path)
        self.file = system.open_input_file(path)
        size = self.file.size()
        self.file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, unpacked in struct.iter_unpack("<II", self.file.read(8 * count)):
            self.frames.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, unpacked = self.frames[number]
        self.file.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=unpacked)


def read_record(path: str, frame: int, start: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record, by its place in the index."""
    return next(parse_records(BundleReader(path).frame(frame)[start:start + length]))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url",
                  html: str = "html") -> DataFrame:
    """Write every page to bundles in ``folder`` and return the index.

    The folder must be one that all executors reach. The payload is the page in UTF-8 (null:
    empty). Of equal payloads of SHARED_FROM bytes or more the largest id holds the response;
    rows that repeat that id are responses too, and null ids are revisits if another id is
    there. A task that is run again writes new files, and the index names only those of the run
    that counted.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(pages[html], F.lit("")).cast("binary")
    rows = pages.select(pages[id_col].alias("id"), pages[url].alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= SHARED_FROM).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
              .select("digest", "first").checkpoint())
    typed = rows.join(shared, "digest", "left").select(
        "id", "url", "payload", "digest",
        F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for page, address, data, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None or bundle.written > BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(folder)
                places.append(bundle.add(page_record(page, address, data, digest, refers)))
            columns = list(zip(*places)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()),
                 *(pa.array(c, pa.int32()) for c in columns[1:])], ["page_id", "bundle", "frame", "start", "length"])
        if bundle:
            bundle.close()

    kind = pages.schema[id_col].dataType.simpleString()
    return typed.mapInArrow(write, _INDEX.format(kind=kind)).checkpoint()


def read_archive(spark: SparkSession, index: DataFrame) -> DataFrame:
    """All records of the bundles that the index names, read frame by frame.

    ``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)``; the size
    and digest are those of the full payload, which a revisit itself leaves out. A damaged payload
    is an error.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    bundles = index.select("bundle").distinct().checkpoint()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                bundle = BundleReader(path)
                for number in range(len(bundle.frames)):
                    records = list(parse_records(bundle.frame(number)))
                    page = lambda field: [f[field][10:-1] or None if field in f else None for f, _ in records]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(page("WARC-Record-ID"), pa.string()),
                        pa.array([f.get("WARC-Target-URI") for f, _ in records], pa.string()),
                        pa.array([int(f["X-Payload-Length"]) for f, _ in records], pa.int64()),
                        pa.array([base64.b32decode(f["WARC-Payload-Digest"][5:]).hex() for f, _ in records]),
                        pa.array([f["WARC-Type"] for f, _ in records]),
                        pa.array(page("WARC-Refers-To"), pa.string()),
                        pa.array([p for _, p in records], pa.binary())],
                        ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    read_rows = bundles.repartition(max(1, bundles.count()), "bundle").mapInArrow(
        read, "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to string, payload binary")
    return (read_rows.withColumn("page_id", F.col("page_id").cast(kind))
            .withColumn("refers_to", F.col("refers_to").cast(kind)))
