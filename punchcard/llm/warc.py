"""Web archives as seekable Zstandard bundles.

Each page becomes a WARC record. Records are packed into frames that can be
decompressed on their own, frames into bundles of a few megabytes, and each
bundle ends with a seek table in the seekable Zstandard format. A record is found
by its bundle, its frame and its offset inside the frame, so reading one record
unpacks one frame.

Pages with equal payloads are stored once: the one with the least id as a
response, the others as revisits that name it.

Bundles are rows of a table with a binary column. Spark writes them to any store
and commits only the files of finished tasks; a bundle's bytes are a valid
``.warc.zst`` file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import record_batch, text_slices

FRAME_BYTES = 256_000
BUNDLE_BYTES = 16_000_000
LEVEL = 3

# Numbers that the Zstandard format fixes.
SKIPPABLE_FRAME = 0x184D2A5E
SEEK_TABLE_END = 0x8F92EAB1

RECORD_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: int, url: str | None, payload: bytes, first_id: int | None) -> bytes:
    """One WARC record: a response, or a revisit of ``first_id``, which holds the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if first_id is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{first_id}>", f"WARC-Profile: {IDENTICAL}"]
        payload = b""
    lines += [f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode("utf-8") + payload + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle: packed and unpacked size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEK_TABLE_END)
    return struct.pack("<II", SKIPPABLE_FRAME, len(entries) + len(footer)) + entries + footer


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Start and length of each frame, read from the end of the bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEK_TABLE_END:
        raise ValueError("the bundle has no seek table")
    places, start = [], 0
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        places.append((start, packed))
        start += packed
    return places


class Bundle:
    """A bundle in the making."""

    def __init__(self) -> None:
        self.packer = zstandard.ZstdCompressor(level=LEVEL)
        self.packed, self.frames, self.index = bytearray(), [], []
        self.frame = bytearray()

    def add(self, record_id: int, record: bytes) -> None:
        self.index.append((record_id, len(self.frames), len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.frames.append((len(packed), len(self.frame)))
            self.packed += packed
            self.frame.clear()

    def close(self) -> tuple:
        """The bundle's bytes and its index as parallel lists."""
        self.end_frame()
        return (bytes(self.packed) + seek_table(self.frames), *map(list, zip(*self.index, strict=True)))


def write_bundles(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", page_html: str = "html"
) -> DataFrame:
    """Pack pages into bundles, one row each.

    Columns: ``bundle`` (the bytes) and the index of its records in four parallel
    arrays: ``record_ids``, ``frames``, ``offsets`` (inside the frame) and
    ``lengths``. A null html is an empty payload. Of repeated rows with the least
    id each is a response. Rows without a ``page_id`` can't be referred to and are
    left out.
    """
    stored = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).cast("long").alias("id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(page_html, F.lit("")).alias("html"),
    ).withColumn("digest", F.unhex(F.sha1(F.encode("html", "UTF-8"))))
    first = stored.groupBy("digest").agg(F.min("id").alias("first_id"))
    joined = stored.join(first, "digest").select("html", "id", "url", "first_id")
    names = ["bundle", "record_ids", "frames", "offsets", "lengths"]
    types = [pa.binary(), *[pa.list_(pa.int64())] * 4]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()
        for batch in batches:
            for part in text_slices(batch, 0):
                for html, page, address, least in zip(*map(pa.Array.to_pylist, part.columns), strict=True):
                    record = warc_record(page, address, html.encode(), None if page == least else least)
                    bundle.add(page, record)
                    if len(bundle.packed) >= BUNDLE_BYTES:
                        yield record_batch([bundle.close()], names, types)
                        bundle = Bundle()
        if bundle.index:
            yield record_batch([bundle.close()], names, types)

    lists = ", ".join(f"{name} array<long>" for name in names[1:])
    return joined.mapInArrow(pack, f"bundle binary, {lists}")


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record in an unpacked frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        lines = frame[at:end].decode("utf-8").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(headers["Content-Length"])
        yield headers, frame[start:at]
        at += 4


def read_record(bundle: bytes, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record, unpacking only its frame."""
    start, packed = frame_places(bundle)[frame]
    unpacked = zstandard.ZstdDecompressor().decompress(bundle[start : start + packed])
    return next(parse_records(unpacked[offset : offset + length]))


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles: ids, payload facts, kind, reference and payload.

    The payload of a response is checked against its digest; a revisit has none.
    """
    names = [
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload",
    ]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def page_of(reference: str | None) -> int | None:
        return None if reference is None else int(reference[1 + len(RECORD_ID) : -1])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for cell in batch.column(0):
                bundle = cell.as_py()
                for start, packed in frame_places(bundle):
                    rows = []
                    frame = unpacker.decompress(bundle[start : start + packed])
                    for headers, payload in parse_records(frame):
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = headers["WARC-Type"]
                        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if kind == "response" and found != digest:
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                        rows.append(
                            (
                                page_of(headers["WARC-Record-ID"]),
                                int(headers["X-Payload-Length"]),
                                digest,
                                kind,
                                page_of(headers.get("WARC-Refers-To")),
                                payload if kind == "response" else None,
                            )
                        )
                    yield record_batch(rows, names, types)

    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, payload binary"
    )
    return bundles.select("bundle").mapInArrow(unpack, schema)
