"""WARC archives: one gzip member per record, written and read in parallel.

Archives are split by byte ranges.  A task looks for gzip magic in its range,
accepts a place if the member there starts with a WARC header, and reads the
records that start inside the range, the last one beyond its end if need be.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

MAGIC = b"\x1f\x8b\x08"
SCAN_BYTES = 1 << 20
MEMBER_BYTES = 1 << 15
BATCH_BYTES = 8 << 20
SPLIT_BYTES = 32 << 20
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_bytes bigint,"
    " payload_digest string, refers_to string, payload binary"
)


def with_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``refers_to``: the record that holds an equal payload.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one
    with the largest ``id`` holds the payload.  It and all others without an
    equal have null.  ``records`` has columns ``id``, ``uri`` and ``payload``.
    """
    hashed = records.withColumn("digest", F.sha1("payload"))
    long = hashed.where(F.octet_length("payload") >= min_bytes)
    holders = long.groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    holders = stored(holders.select("digest", "holder"), "payload-holders")
    return hashed.join(holders, "digest", "left").select(
        "id", "uri", "payload", F.when(F.col("holder") != F.col("id"), F.col("holder")).alias("refers_to")
    )


def _urn(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def _record(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(record_id)}",
        f"WARC-Date: {DATE}",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        headers.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str) -> list[str]:
    """Write a record per row into archives under ``path``; returns their paths.

    ``records`` has columns ``id`` (bigint), ``uri``, ``payload`` (binary) and
    ``refers_to``.  ``path`` is a new folder that all executors share.  Each
    attempt of a task writes a file of its own; only the files of successful
    attempts are returned.  A null payload is written as an empty one.
    """
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz", None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store, folder = fs.FileSystem.from_uri(path)
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                record_id, uri, payload, refers_to = row
                out.write(zlib.compress(_record(record_id, uri, payload or b"", refers_to), wbits=31))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    rows = records.select("id", "uri", "payload", "refers_to").mapInArrow(write, "name string").collect()
    return sorted(f"{path}/{r.name}" for r in rows)


def _starts_record(file: pa.NativeFile, at: int) -> bool:
    """Whether a gzip member with a WARC header starts at this byte."""
    try:
        return zlib.decompressobj(31).decompress(file.read_at(4096, at), 5) == b"WARC/"
    except zlib.error:
        return False


def _first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """The first record that starts in a byte range."""
    while start < end:
        # Magic may begin at the last byte of the range.
        data = file.read_at(min(SCAN_BYTES, end - start) + len(MAGIC) - 1, start)
        found = data.find(MAGIC)
        while found >= 0:
            if _starts_record(file, start + found):
                return start + found
            found = data.find(MAGIC, found + 1)
        start += SCAN_BYTES
    return None


def _read_member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """A member's content, and where the next member starts."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        data = file.read_at(MEMBER_BYTES, at)
        if not data:
            raise EOFError("the archive ends within a record")
        parts.append(member.decompress(data))
        at += len(data) - len(member.unused_data)
    return b"".join(parts), at


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    whole = fields["warc-type"] != "revisit"
    digest = hashlib.sha1(payload).digest() if whole else base64.b32decode(fields["warc-payload-digest"].partition(":")[2])
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": len(payload) if whole else int(_fields(http)["content-length"]),
        "payload_digest": digest.hex(),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload if whole else None,
    }


def records_between(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Every record that starts in a byte range of an archive."""
    at = _first_record(file, start, end)
    while at is not None and at < end:
        record, after = _read_member(file, at)
        yield _parsed(record)
        at = after if after < end and _starts_record(file, after) else _first_record(file, after, end)


def read_warc(spark: SparkSession, paths: list[str], split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All response and revisit records of gzip-compressed archives.

    For a revisit, ``payload`` is null while ``payload_bytes`` and
    ``payload_digest`` are those of the payload it refers to.
    """
    splits = []
    for path in paths:
        store, name = fs.FileSystem.from_uri(path)
        size = store.get_file_info(name).size
        splits += [(path, a, min(size, a + split_bytes)) for a in range(0, size, split_bytes)]
    if not splits:
        return spark.createDataFrame([], SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("payload_bytes", pa.int64()) if n == "payload_bytes" else (n, pa.binary() if n == "payload" else pa.string()) for n in names]
        )
        for path, start, end in (r.values() for b in batches for r in b.to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_file(name) as file:
                for record in records_between(file, start, end):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = [c.split()[0] for c in SCHEMA.split(",")]
    rows = spark.createDataFrame(splits, "path string, start bigint, end bigint").repartition(len(splits))
    return rows.mapInArrow(read, SCHEMA)
