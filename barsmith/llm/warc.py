"""Web archives as a table of record chunks.

A row holds one chunk of a WARC record: the first has the record's headers and
the start of its payload, the others go on with the payload.  The chunks'
``data`` joined in order is the record as a WARC file has it.  Each chunk also
carries the digest of the payload up to its end, so that damage is found where
it is, and no record is ever put together in memory.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.words import slices

CHUNK_BYTES = 1 << 16
REVISIT_FROM_BYTES = 0
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = "part int, record long, record_id string, chunk int, n_chunks int, data binary, digest string"
_CHUNKS = pa.schema([
    ("part", pa.int32()), ("record", pa.int64()), ("record_id", pa.string()), ("chunk", pa.int32()),
    ("n_chunks", pa.int32()), ("data", pa.binary()), ("digest", pa.string()),
])
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])


def _base32(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>"


def _headers(page_id: int | None, url: str | None, refers_to: int | None, size: int, digest: str, date: str) -> bytes:
    """WARC and HTTP headers of one record; a revisit has no payload after them."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    length = len(http) + (size if refers_to is None else 0)
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {length}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _chunks(payload: memoryview) -> Iterator[memoryview]:
    for at in range(0, max(1, len(payload)), CHUNK_BYTES):
        yield payload[at : at + CHUNK_BYTES]


def write_archive(pages: DataFrame, path: str, least: int = REVISIT_FROM_BYTES, date: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each page.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest id is stored as ``response``; the others are ``revisit`` records
    that refer to it.  Rows that repeat both id and payload of a response are
    responses too.  A null payload counts as empty, a null URL is left out.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"))
    originals = (
        rows.where(F.octet_length("html") >= least).groupBy("sha1")
        .agg(F.max("id").alias("original"), F.min("id").alias("smallest"))
        .where(F.col("original") > F.col("smallest")).select("sha1", "original")
    )
    linked = rows.join(originals, "sha1", "left").select("id", "url", "html", F.when(F.col("id") < F.col("original"), F.col("original")).alias("refers_to"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, record = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "html"):
            out = []
            for row in zip(*(batch.column(name) for name in ("id", "url", "refers_to", "html")), strict=True):
                own, address, refers_to = (value.as_py() for value in row[:3])
                body = memoryview(row[3].as_buffer())
                full = hashlib.sha1()
                for piece in _chunks(body):
                    full.update(piece)
                head = _headers(own, address, refers_to, len(body), _base32(full), date)
                pieces = list(_chunks(body if refers_to is None else body[:0]))
                so_far = hashlib.sha1()
                for k, piece in enumerate(pieces):
                    so_far.update(piece)
                    data = b"".join([head if k == 0 else b"", piece, b"\r\n\r\n" if k == len(pieces) - 1 else b""])
                    out.append((part, record, _record_id(own), k, len(pieces), data, _base32(so_far)))
                record += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _CHUNKS, strict=True)], schema=_CHUNKS)

    linked.mapInArrow(records, CHUNKS).write.parquet(path)


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return None if number == "None" else int(number)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through the chunks of each record in order, keeping only its headers and running digest."""
    fields: dict[str, str] = {}
    size, running = 0, hashlib.sha1()
    for batch in batches:
        out = []
        for chunk, n_chunks, data, expected in zip(*(batch.column(name) for name in ("chunk", "n_chunks", "data", "digest")), strict=True):
            body, number, last = memoryview(data.as_buffer()), chunk.as_py(), chunk.as_py() == n_chunks.as_py() - 1
            if number == 0:
                text = bytes(body)
                http = text.index(b"\r\n\r\n") + 4
                start = text.index(b"\r\n\r\n", http) + 4
                fields = dict(line.split(": ", 1) for line in text[:http].decode().split("\r\n") if ": " in line)
                size = int(text[http:start].decode().partition("Content-Length: ")[2])
                body, running, seen = body[start:], hashlib.sha1(), 0
            body = body[:-4] if last else body
            running.update(body)
            seen += len(body)
            if _base32(running) != expected.as_py():
                raise ValueError(f"record {fields['WARC-Record-ID']}, chunk {number}: payload digest differs")
            if last:
                kept = fields["WARC-Type"] == "response"
                refers_to = fields.get("WARC-Refers-To")
                out.append({
                    "page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": seen if kept else size,
                    "payload_digest": _base32(running) if kept else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "record_type": fields["WARC-Type"], "refers_to": _page(refers_to) if refers_to else None,
                })
        yield pa.RecordBatch.from_pylist(out, schema=_RECORDS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Type, size and digest of every record's full payload.

    Responses are measured from their chunks, revisits from their headers.
    Only the chunks of records that have several are brought together.
    """
    stored = spark.read.schema(CHUNKS).parquet(path)
    kind = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    columns = ["chunk", "n_chunks", "data", "digest"]
    small = stored.where("n_chunks = 1").select(columns)
    large = stored.where("n_chunks > 1").repartition("part", "record").sortWithinPartitions("part", "record", "chunk").select(columns)
    return small.mapInArrow(_read, kind).union(large.mapInArrow(_read, kind))
