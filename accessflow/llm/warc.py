"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own. A bundle
ends with a seek table in a skippable frame: the compressed and plain size of
each frame. An index maps a record to its frame and its place inside, so one
record costs one frame.

Bundles are rows of a Parquet table, each with the bytes of one ``.warc.zst``
file. So they are written by Spark's own commit: a task that is repeated after a
lost executor leaves no half bundle, and any store that Spark reaches will do.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20
REVISIT_FROM = 100
# Magic numbers and layout of the seekable Zstandard format.
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_DATE = "1970-01-01T00:00:00Z"
BUNDLES = "bundle binary, records array<struct<page_id: long, frame: int, offset: long, length: long>>"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string, payload binary")


def with_revisits(pages: DataFrame, key: str = "page_id", url: str = "url",
                  payload: str = "html") -> DataFrame:
    """Digest payloads and point repeats at their first copy.

    Returns ``page_id, url, payload, digest, refers_to``. Among records with
    equal payloads of at least ``REVISIT_FROM`` bytes the one with the least key
    is kept in full. Only digests that occur twice meet the pages again, in a
    join whose page side adaptive execution can split when a payload is very
    common.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(payload, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= REVISIT_FROM).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").select("digest", "first"))
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def format_record(page_id: int, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None) -> bytes:
    """One WARC record; a revisit has HTTP headers but no payload."""
    # A header value cannot hold control characters or line ends.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {ARCHIVE_DATE}",
               f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer with the compressed and plain size of every frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body += struct.pack("<IBI", len(frames), 0, SEEK_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def frame_borders(bundle: bytes) -> list[int]:
    """Start of every frame and the end of the last, read from the footer."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEK_MAGIC:
        raise ValueError("the bundle has no seek table")
    borders = [0]
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        borders.append(borders[-1] + packed)
    return borders


def read_frame(bundle: bytes, frame: int) -> bytes:
    borders = frame_borders(bundle)
    return zstandard.ZstdDecompressor().decompress(bundle[borders[frame]:borders[frame + 1]])


def write_bundles(records: DataFrame) -> DataFrame:
    """Turn rows of ``with_revisits`` into bundles of about ``BUNDLE_BYTES``.

    Each task writes its own bundles and holds one at a time, so neither a common
    payload nor a long page needs more memory than itself.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        done: list[bytes] = []
        frames: list[tuple[int, int]] = []
        index: list[dict] = []
        plain = bytearray()

        def close_frame() -> None:
            if plain:
                done.append(compressor.compress(bytes(plain)))
                frames.append((len(done[-1]), len(plain)))
                plain.clear()

        def close_bundle() -> pa.RecordBatch:
            close_frame()
            batch = pa.RecordBatch.from_pylist(
                [{"bundle": b"".join(done) + seek_table(frames), "records": list(index)}],
                schema=pa.schema([("bundle", pa.binary()), ("records", pa.list_(pa.struct([
                    ("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64()),
                    ("length", pa.int64())])))]))
            done.clear(), frames.clear(), index.clear()
            return batch

        for batch in batches:
            for row in range(batch.num_rows):
                record = format_record(*(column[row].as_py() for column in batch.columns))
                index.append({"page_id": batch.column(0)[row].as_py(), "frame": len(frames),
                              "offset": len(plain), "length": len(record)})
                plain += record
                if len(plain) >= FRAME_BYTES:
                    close_frame()
                if sum(packed for packed, _ in frames) >= BUNDLE_BYTES:
                    yield close_bundle()
        if index:
            yield close_bundle()

    return records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(bundle, BUNDLES)


HEADER_ID = re.compile(rb"<urn:page:(-?\d+)>")


def parse_records(plain: bytes) -> Iterator[dict]:
    """The records of one plain frame, in order."""
    at = 0
    while at < len(plain):
        head_end = plain.index(b"\r\n\r\n", at)
        headers = dict(line.split(b": ", 1) for line in plain[at:head_end].split(b"\r\n")[1:])
        end = head_end + 4 + int(headers[b"Content-Length"])
        http_end = plain.index(b"\r\n\r\n", head_end + 4) + 4
        http = dict(line.split(b": ", 1) for line in plain[head_end + 4:http_end - 4].split(b"\r\n")[1:])
        kind = headers[b"WARC-Type"].decode()
        refers = headers.get(b"WARC-Refers-To")
        payload = plain[http_end:end] if kind == "response" else None
        yield {"page_id": int(HEADER_ID.fullmatch(headers[b"WARC-Record-ID"])[1]),
               "payload_bytes": int(http[b"Content-Length"]) if payload is None else len(payload),
               "payload_digest": headers[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
               if payload is None else hashlib.sha256(payload).hexdigest(),
               "record_type": kind, "refers_to": refers and int(HEADER_ID.fullmatch(refers)[1]),
               "url": headers[b"WARC-Target-URI"].decode(), "payload": payload}
        at = end + 4


def read_bundles(bundles: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read every record back; digests of responses are computed from what was read."""
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    if not with_payload:
        names, kinds = names[:-1], kinds[:-1]
    schema = pa.schema(list(zip(names, kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                bundle = value.as_py()
                for frame in range(len(frame_borders(bundle)) - 1):
                    rows = [{name: record[name] for name in names}
                            for record in parse_records(read_frame(bundle, frame))]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return bundles.select("bundle").mapInArrow(
        read, ", ".join(RECORDS.split(", ")[:len(names)]))


def read_record(bundles: DataFrame, page_id: int) -> bytes:
    """One record by its page, through the index: a single frame is decompressed."""
    row = (bundles.select("bundle", F.explode("records").alias("r"))
           .where(F.col("r.page_id") == page_id).select("bundle", "r.*").first())
    if row is None:
        raise KeyError(page_id)
    return read_frame(bytes(row["bundle"]), row["frame"])[row["offset"]:row["offset"] + row["length"]]
