"""Write pages as dictionary-compressed WARC archives and read them back.

Each archive begins with a skippable Zstandard frame that holds a dictionary
built from the archive's own first records.  Every record is a frame of its
own, compressed with it, so a reader can start at any record.  Spark's text
writer stores each archive as a file: the bytes it puts behind a row are an
empty skippable frame, so the files stay valid streams, and a lost task is
repeated as for any table.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads below this many bytes are always stored in full.
SMALLEST_SHARED = 100
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on the records that begin an archive, up to this many bytes.
TRAINING_BYTES = 4 << 20
# An archive is complete with the record that takes it to this many compressed bytes.
ARCHIVE_BYTES = 64 << 20
# A reader takes so many bytes at a time; what lies behind a record is copied.
READ_BYTES = 4 << 10
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
DATE = "1970-01-01T00:00:00Z"


def record(page_id: int, url: str | None, payload: bytes, first_id: int | None) -> bytes:
    """A response record, or a revisit record if ``first_id`` names the page
    whose equal payload is stored already."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first_id is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha256:{digest}"]
    if first_id is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{first_id}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary, or from too few records the records themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def archives(records: Iterator[bytes], archive_bytes: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """The records as whole archives, each with a dictionary and at least one record."""
    while True:
        first, size = [], 0
        for r in records:
            first.append(r)
            size += len(r)
            if size >= min(TRAINING_BYTES, archive_bytes):
                break
        if not first:
            return
        dictionary = _dictionary(first)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary, *map(compressor.compress, first)]
        size = sum(map(len, frames))
        while size < archive_bytes and (r := next(records, None)) is not None:
            frames.append(compressor.compress(r))
            size += len(frames[-1])
        yield b"".join(frames)


def records_of(content: bytes) -> Iterator[bytes]:
    """The records of an archive."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
    at = 8 + size
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the archive's last record is cut off")
            part = content[at:at + READ_BYTES]
            parts.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``path``, in files
    of about ``archive_bytes`` at most.  Of equal payloads of at least SMALLEST_SHARED bytes,
    that with the smallest page id is stored and others refer to it.  A null
    html is an empty payload; rows that repeat the smallest id are stored."""
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                            F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur twice need to know the first of them.
    firsts = (payloads.where(F.octet_length("payload") >= SMALLEST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
              .where("first_id < last_id").drop("last_id"))
    known = payloads.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(*(v.as_py() for v in row)) for batch in batches for row in zip(*batch.columns))
        for whole in archives(rows, archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], names=["archive"])

    (known.mapInArrow(write, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload``, which
    is null for a revisit.  A stored payload must match its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for r in records_of(content.as_py()):
                    rows.append(parse(r))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary"))


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])


def parse(r: bytes) -> dict:
    """The fields of a record."""
    head, _, block = r.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, refers = fields["WARC-Type"], fields.get("WARC-Refers-To")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda urn: int(urn.removeprefix("<urn:page:").rstrip(">"))
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": kind,
            "refers_to": number(refers) if refers else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
            "payload": payload if kind == "response" else None}
