"""WARC archives with one Zstandard frame per record and a dictionary of their own.

Each archive starts with a skippable frame that holds a compression dictionary built from the
archive's first records; every record follows as a frame of its own, so a reader can start at any
record. Pages whose payload equals an earlier one's are stored as ``revisit`` records that name
the ``response`` they repeat.

Every task writes its own archives straight to shared storage under names that no other attempt
uses, and reports them as rows. Only reported archives are read, so retried tasks do no harm. An
archive ends at ``ARCHIVE_BYTES``; a record is held in memory whole.

A null page counts as empty. Rows that repeat a ``page_id`` are archived each. An empty table
gives no archives.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.session import cut_lineage, new_location

ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 32_768
TRAINING_BYTES = 1_000_000
LONGEST_SAMPLE = 65_536
READ_BYTES = 131_072
DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
PAGES = "page_id {id}, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to {id}"


def with_originals(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: of equal payloads of at least ``least_bytes``
    all but the smallest ``page_id`` refer to that one."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_ones = rows.filter(F.octet_length("payload") >= least_bytes)
    repeated = long_ones.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    return rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC/1.1 record of an HTTP response, or of a revisit without its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {RECORD_ID.format(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]):
    """A trained dictionary, or none if the samples are too few or too alike to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _write(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to archives of bounded size; gives each one's path and number of records."""
    import zstandard

    filesystem, base = _filesystem(folder)
    current = next(records, None)
    while current is not None:
        first, size = [], 0
        while current is not None and size < TRAINING_BYTES:
            first.append(current)
            size += len(current)
            current = next(records, None)
        dictionary = build_dictionary([r for r in first if len(r) <= LONGEST_SAMPLE])
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(f"{base}/{name}", compression=None) as out:
            if dictionary:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for r in first:
                out.write(compressor.compress(r))
            count = len(first)
            while current is not None and out.tell() < ARCHIVE_BYTES:
                out.write(compressor.compress(current))
                count, current = count + 1, next(records, None)
        yield f"{folder}/{name}", count


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 100) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) below ``folder``, which defaults to a new one in
    the warehouse. Returns ``path, records`` of the archives written."""
    folder = folder or new_location(pages.sparkSession, "archives")
    filesystem, base = _filesystem(folder)
    filesystem.create_dir(base, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(*(c[n].as_py() for c in batch.columns), date) for batch in batches for n in range(batch.num_rows))
        for path, count in _write(rows, folder):
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    return cut_lineage(with_originals(pages, least_bytes).mapInArrow(written, "path string, records bigint"))


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive."""
    import zstandard

    start, dictionary = stream.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", start)[1]))
    else:
        stream.seek(0)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts, data = decompressor.decompressobj(), [], stream.read(READ_BYTES)
    while data:
        parts.append(frame.decompress(data))
        data = frame.unused_data
        if frame.eof:
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]
            frame, parts = decompressor.decompressobj(), []
        data = data or stream.read(READ_BYTES)


def _page_id(record_id: str | None, number: bool):
    name = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return None if name in ("", "None") else int(name) if number else name


def read_archives(archives: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per record of the archives at ``path``: ``page_id, url, payload`` (null for
    revisits), ``payload_bytes, payload_digest, record_type, refers_to``. A payload that doesn't
    have its digest fails the job."""
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    arrow_id = pa.string() if id_type == "string" else pa.int64()
    kinds = [arrow_id, pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), arrow_id]

    def rows(path: str) -> Iterator[tuple]:
        filesystem, name = _filesystem(path)
        with filesystem.open_input_file(name) as stream:
            for headers, block in read_records(stream):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest, whole = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "response"
                if whole and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                ids = [_page_id(headers.get(h), id_type != "string") for h in ("WARC-Record-ID", "WARC-Refers-To")]
                yield ids[0], headers.get("WARC-Target-URI"), payload if whole else None, size, digest, headers["WARC-Type"], ids[1]

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row[2] or b"") + 200
                    if size > 8_000_000:
                        yield _batch(held, kinds, names)
                        held, size = [], 0
                if held:
                    yield _batch(held, kinds, names)

    return archives.select("path").mapInArrow(batched, PAGES.format(id=id_type))


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
