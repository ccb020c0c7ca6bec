"""Web pages as sorted WARC archives, each payload stored once.

Records are range-sorted by key into shards; each shard rolls to a new file
when the compressed size reaches a limit.  All headers and digests are made
anew from the payload, so the same pages always give the same bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import shards
from tidemark.llm.skew import spread_join

# Payloads below this size are stored again: a revisit record would be no smaller.
SHARED_FROM_BYTES = 1000
# Payload of a shard, about, and the compressed size at which one of its files ends and the next begins.
SHARD_BYTES = 128 << 20
FILE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(kind: str, headers: dict[str, object], block: bytes, date: str, name: str) -> bytes:
    """One WARC/1.1 record as a gzip member of its own."""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
        "WARC-Date": date,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        **headers,
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, repeat: int, date: str) -> bytes:
    """A response with its payload, or a revisit that names the page holding an equal one."""
    digest = hashlib.sha1(payload).digest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda k, n: f"page:{k}:{digest.hex()}:{n}"
    headers = {
        "WARC-Target-URI": quote(url or "urn:unknown", safe="%/:=&?~#+!$,;'@()*[]-._"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-Key": key,
    }
    if refers_to is None:
        return record("response", headers, http + payload, date, name(key, repeat))
    headers |= {
        "WARC-Profile": PROFILE,
        "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name(refers_to, 0))}>",
        "Refers-To-Page-Key": refers_to,
    }
    return record("revisit", headers, http, date, name(key, repeat))


def revisits(records: DataFrame, shared_from: int) -> DataFrame:
    """``key``, ``digest`` and ``refers_to`` of records whose payload a record of larger key also has."""
    digests = records.select("key", F.unhex(F.sha1("payload")).alias("digest"), F.length("payload").alias("size"))
    long_ones = digests.where(F.col("size") >= shared_from).select("key", "digest")
    holders = long_ones.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    holders = holders.where("copies > 1").drop("copies")
    return spread_join(long_ones, holders, "digest", "key").where("key < refers_to")


def write_archive(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    shared_from: int = SHARED_FROM_BYTES,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write a record per row of ``pages`` to ``folder``; returns the manifest.

    Of equal payloads of at least ``shared_from`` bytes the one with the
    largest key is stored and the others refer to it.  Null payloads are
    empty; rows with a null key come first and are always stored; rows equal
    in key and payload all count as the record of that key.  ``date`` is the
    capture time written to the records, as the table has none.
    """
    records = pages.select(
        F.col(key).cast("long").alias("key"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    )
    rows, size = records.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("payload")), F.lit(0))).first()
    cuts = shards.range_cuts(records, "key", rows, -(-size // shard_bytes))
    nothing = F.lit(None)
    # What a record refers to travels as a row of its own that sorts before it,
    # so that payloads are moved once.
    notes = revisits(records, shared_from).select(
        "key", F.lit(0).alias("part"), nothing.cast("string").alias("url"), nothing.cast("binary").alias("payload"), "digest", "refers_to"
    )
    rows_and_notes = notes.union(
        records.select("key", F.lit(1), "url", "payload", nothing.cast("binary"), nothing.cast("long"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, files, key_now, known, seen = None, 0, None, {}, {}

        def close() -> pa.RecordBatch:
            out.close()
            row = {"file_no": shard * 100_000 + files, "temporary_name": out.name, "file_name": f"pages-{shard:06d}-{files:05d}.warc.gz", "records": count, "bytes": out.size}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for key, part, url, payload, digest, refers_to, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != key_now or key is None:
                    key_now, known, seen = key, {}, {}
                if part == 0:
                    known[digest] = refers_to
                    continue
                if out is None:
                    out, count = shards.TemporaryFile(folder, ".warc.gz"), 0
                    out.write(record("warcinfo", {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n", date, f"info:{shard}:{files}"))
                digest = hashlib.sha1(payload).digest()
                repeat = seen[digest] = seen.get(digest, -1) + 1
                out.write(page_record(key, url, payload, known.get(digest), repeat, date))
                count += 1
                if out.size >= file_bytes:
                    yield close()
                    out, files = None, files + 1
        if out is not None:
            yield close()

    sorted_rows = shards.in_shards(rows_and_notes, "key", cuts, "part", "url", "payload")
    written = sorted_rows.mapInArrow(write, "file_no long, temporary_name string, file_name string, records long, bytes long")
    return shards.publish(written, folder)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in an uncompressed WARC stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The page records published in ``folder``; a revisit's payload is null.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are those of the full
    payload.  A stored payload that does not match its digest fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with filesystem.open_input_stream(posixpath.join(root, name), compression=None) as source:
                    rows, held = [], 0
                    for headers, block in read_records(gzip.GzipFile(fileobj=source)):
                        if "Page-Key" not in headers and headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                        stored = headers["WARC-Type"] == "response"
                        if stored and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"{name}: a payload differs from its digest")
                        size = int(http.rpartition(b":")[2])
                        number = lambda field: int(headers[field]) if field in headers else None
                        rows.append((number("Page-Key"), headers["WARC-Target-URI"], headers["WARC-Type"], number("Refers-To-Page-Key"), size, digest.hex(), payload if stored and with_payload else None))
                        held += len(payload) * with_payload + 200
                        if held > 8 << 20:
                            yield as_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return shards.one_task_per_file(shards.manifest_of(spark, folder)).mapInArrow(read, RECORD_FIELDS)
