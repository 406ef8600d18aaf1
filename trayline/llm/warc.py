"""Web archives in the WARC format, compressed with a dictionary of their own.

Every archive begins with a skippable Zstandard frame that holds a dictionary
built from the archive's first records; each record is a frame of its own and
can be read alone.  Pages with the same payload are stored once, the others as
revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm.raw_files import read_files, write_parts
from trayline.llm.texts import text_bytes

DICTIONARY_FRAME, SKIPPED_FRAME = 0x184D2A5D, 0x184D2A50
DICTIONARY_BYTES = 64 << 10
# Bytes and records that a writer holds to build its archive's dictionary.
SAMPLE_BYTES, SAMPLE_RECORDS = 8 << 20, 2000
# Compressed size from which on a new archive begins: writers and readers hold a whole one.
ARCHIVE_BYTES = 32 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A one-byte skippable frame: its content is the line break that the writer adds.
LINE_BREAK = struct.pack("<II", SKIPPED_FRAME, 1)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or 'about:blank', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(body)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def archives(records: Iterator[bytes], size: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """Whole archives of about ``size`` bytes: a dictionary frame, then a frame per record.

    The last frame lacks its one byte of content, the line break that the writer adds."""
    while True:
        first, held = [], 0
        for data in records:
            first.append(data)
            held += len(data)
            if held >= SAMPLE_BYTES or len(first) >= SAMPLE_RECORDS:
                break
        if not first:
            return
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
        except zstandard.ZstdError:  # too few records for a trained one: the records themselves serve
            dictionary = zstandard.ZstdCompressionDict(b"".join(first)[-DICTIONARY_BYTES:],
                                                       dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary)
        frames = [struct.pack("<II", DICTIONARY_FRAME, len(data)) + data, *map(compressor.compress, first)]
        held = sum(map(len, frames))
        while held < size and (data := next(records, None)) is not None:
            frames.append(compressor.compress(data))
            held += len(frames[-1])
        yield b"".join([*frames, LINE_BREAK])


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 1000,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of the pages that share a payload of at least ``least_bytes`` bytes, the one
    with the largest id is stored, the others revisit it.  A null page is an
    empty payload.  Pages without an id are always stored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", text_bytes("html").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id") < F.col("stored_id"), F.col("stored_id"))
    rows = rows.join(stored, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(i, url, payload, digest, other, date) for batch in batches
                   for i, url, payload, digest, other in zip(*(c.to_pylist() for c in batch.columns)))
        for part in archives(records, archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], names=["part"])

    write_parts(rows.mapInArrow(archived, "part binary"), path, per_file=1)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and body of each record of an archive."""
    kind, size = struct.unpack_from("<II", data)
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with its dictionary")
    dictionary = zstandard.ZstdCompressionDict(bytes(data[8:8 + size]))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data, read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 20)
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        yield fields, stream.read(int(fields["content-length"]))
        stream.read(4)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.  A stored payload is measured and hashed
    again, and must match its record."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def page(uri: str | None) -> int | None:
        number = uri[len("<urn:x-page:"):-1] if uri else ""
        return int(number) if number else None

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, body in read_records(content.as_buffer()):
                    head, _, payload = body.partition(b"\r\n\r\n")
                    size, digest = int(head.rpartition(b": ")[2]), fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged record {fields['warc-record-id']}")
                    rows.append((page(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                 page(fields.get("warc-refers-to"))))
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return read_files(spark, path).select("content").mapInArrow(
        listed, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
