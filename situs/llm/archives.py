"""Conversion of legacy ARC web archives to WARC files.

An ARC file starts with a version block, whose second line names the version of
the format. Each record is a header line of space-separated fields followed by
as many bytes as its last field declares:

    version 1    URL IP-address date content-type length
    version 2    URL IP-address date content-type result-code checksum
                 location offset file-name length

A converted record gets an identifier made from its key and content, an ISO
timestamp, SHA-1 digests in base 32, and a type. Of records with equal payloads
the one with the least key is a response, the others are revisits that refer to
it and carry no payload. Records are compressed one by one, so that each can be
read from its offset.

Every task writes files of its own name and reports them; only reported files
are read, so a task that is repeated after a lost executor does no harm.

Odd input: a null archive has no records. An empty payload is a payload like
any other. Missing header fields (written as ``-``) are left out. Rows that
repeat the least key of a payload are all responses. A damaged header or a
length beyond the archive's end raises an error that names the record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from situs.sources.text_files import open_store

FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "file_name", "length"),
}
# Equal payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 0
FILE_BYTES = 256 << 20
_BATCH_BYTES = 8 << 20


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC file, without its version block."""
    fields, at, number = FIELDS[b"1"], 0, 0
    while at < len(archive):
        if archive[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = archive.find(b"\n", at)
        line = archive[at : end if end >= 0 else len(archive)].rstrip(b"\r")
        parts = line.split(b" ")
        if not parts[-1].isdigit() or end < 0 or end + 1 + int(parts[-1]) > len(archive):
            raise ValueError(f"record {number} has a damaged header: {line[:200]!r}")
        content = archive[end + 1 : end + 1 + int(parts[-1])]
        at = end + 1 + len(content)
        if number == 0 and line.startswith(b"filedesc://"):
            fields = FIELDS.get(content.split(b" ", 1)[0], fields)
        elif len(parts) != len(fields):
            raise ValueError(f"record {number} has {len(parts)} header fields instead of {len(fields)}")
        else:
            yield {k: v.decode("utf-8", "replace") for k, v in zip(fields, parts) if v != b"-"}, content
        number += 1


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload. Content without a header is all payload."""
    end = content.find(b"\r\n\r\n") if content.startswith(b"HTTP/") else -1
    return (content[: end + 4], content[end + 4 :]) if end >= 0 else (b"", content)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(key: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}:{digest}').urn}>"


def warc_record(key: int, fields: dict[str, str], content: bytes, digest: str, first: int) -> bytes:
    """A WARC record; a revisit if ``first``, the key of its payload's response, is another one."""
    http, payload = split_http(content)
    revisit = first != key
    block = http if revisit else content
    d = fields["date"]
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(key, digest),
        "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        "WARC-Target-URI": fields.get("url"),
        "WARC-IP-Address": fields.get("ip"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "WARC-Refers-To": record_id(first, digest) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "X-Key": key,
        "X-Refers-To-Key": first if revisit else None,
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response" if http else fields.get("content_type"),
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def warc_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        block = file.read(int(head["Content-Length"]))
        if head["WARC-Block-Digest"] != f"sha1:{sha1(block)}" or file.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        yield head, block


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, str], bytes, str]]:
    for batch in batches:
        for key, archive in zip(batch.column("key"), batch.column("archive")):
            for fields, content in arc_records(archive.as_py() or b""):
                yield key.as_py(), fields, content, sha1(split_http(content)[1])


def _batched(rows: Iterator[dict], schema: pa.Schema, size: str | None = None) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[size]) if size else 100
        if total > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


_LINKS = pa.schema([("key", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])
_CONTENTS = pa.schema([("key", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("content", pa.binary()), ("digest", pa.string())])
_HEADS = pa.schema(
    [("key", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("uri", pa.string()), ("date", pa.string())]
)


def convert_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``archives(key, archive)`` as WARC files into ``folder``; returns the table of files.

    ``archive`` is the content of an ARC file and ``key`` the number that its
    records are known by. The table, ``path`` and ``n_records``, is kept in
    ``folder/files``.
    """
    archives = archives.select(F.col("key").cast("long").alias("key"), "archive").where("key IS NOT NULL")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ({"key": k, "digest": d, "size": len(split_http(c)[1])} for k, _, c, d in _records(batches))
        return _batched(rows, _LINKS)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ({"key": k, "fields": f, "content": c, "digest": d} for k, f, c, d in _records(batches))
        return _batched(rows, _CONTENTS, "content")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        attempt, out, size, count, files = uuid.uuid4().hex, None, 0, 0, 0
        for row in (r for batch in batches for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
            if out is None:
                name, size, count = f"{attempt}-{files:05d}.warc.gz", 0, 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            first = row["key"] if row["first"] is None else row["first"]
            record = gzip.compress(warc_record(row["key"], dict(row["fields"]), row["content"], row["digest"], first), 6, mtime=0)
            out.write(record)
            size, count = size + len(record), count + 1
            if size >= FILE_BYTES:
                out.close()
                yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "n_records": count}])
                out, files = None, files + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "n_records": count}])

    firsts = (
        archives.mapInArrow(digests, "key long, digest string, size long")
        .where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    files = (
        archives.mapInArrow(contents, "key long, fields map<string, string>, content binary, digest string")
        .join(firsts, "digest", "left")
        .mapInArrow(write, "path string, n_records long")
    )
    files.write.parquet(f"{folder}/files")
    return archives.sparkSession.read.parquet(f"{folder}/files")


def read_warc_files(files: DataFrame) -> DataFrame:
    """Per record of the WARC files: key, payload size and digest, type, and the key it refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for path in (p for batch in batches for p in batch.column("path").to_pylist()):
                store, name = open_store(path)
                with store.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for head, block in warc_records(file):
                        digest, refers = head["WARC-Payload-Digest"].removeprefix("sha1:"), head.get("X-Refers-To-Key")
                        if head["WARC-Type"] == "response" and sha1(split_http(block)[1]) != digest:
                            raise ValueError(f"record {head['WARC-Record-ID']} has a damaged payload")
                        yield {
                            "key": int(head["X-Key"]),
                            "payload_bytes": int(head["X-Payload-Length"]),
                            "payload_digest": digest,
                            "record_type": head["WARC-Type"],
                            "refers_to": refers and int(refers),
                            "uri": head.get("WARC-Target-URI"),
                            "date": head["WARC-Date"],
                        }

        return _batched(rows(), _HEADS)

    schema = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long, uri string, date string"
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)
