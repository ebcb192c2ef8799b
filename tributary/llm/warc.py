"""Web archives (WARC 1.1) in which every payload is stored once.

Headers, not payloads, are shuffled by payload digest to find the record that
keeps each payload; all others become ``revisit`` records that refer to it.
Archives are written with Spark's text writer: records are its lines and
``CRLF CRLF``, which ends a WARC record, is its line separator.  So they can be
written to any storage Spark knows, and a task that fails leaves no half file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.rows import KEY, key_columns, utf8
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import checkpoint_dir, staged

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payload bytes that one archive holds, about.
ARCHIVE_BYTES = 32 << 20

RECORDS = ("page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
           "refers_to bigint, payload binary")


def digests(pages: DataFrame) -> DataFrame:
    """``payload_digest`` (base32 SHA-1) and ``payload_bytes`` per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [x.as_py() for x in batch.column("payload")]
            found = [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
            keys = [batch.column(k) for k in ("page_id", *KEY)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(found, pa.string()), pa.array(map(len, payloads), pa.int64())],
                                             ["page_id", *KEY, "payload_digest", "payload_bytes"])

    return pages.select("page_id", *KEY, utf8("text").alias("payload")).mapInArrow(
        run, f"page_id bigint, {KEY[0]} bigint, {KEY[1]} bigint, payload_digest string, payload_bytes bigint"
    )


def resolved(headers: DataFrame, least_bytes: int) -> DataFrame:
    """``refers_to`` for every header: the largest page_id with the same
    payload, or null for the record that keeps it."""
    keepers = staged(
        headers.filter((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("keeper"))
    )
    found = F.when((F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return headers.join(keepers, "payload_digest", "left").select(
        *KEY, "payload_digest", "payload_bytes", found.alias("refers_to")
    )


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def record_text(captured: str) -> Column:
    """A whole record, without the line breaks that end it.  A revisit has the
    HTTP header of the full payload but not the payload."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _field("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("text", F.lit(""))))
    digest = F.concat(F.lit("sha1:"), F.col("payload_digest"))
    # A line break or other control character in an address would end its header line.
    address = F.regexp_replace("url", r"[\x00-\x1F\x7F]", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(revisit, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        _field("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", digest),
        _field("WARC-Refers-To", _record_id(F.col("refers_to").cast("string"))),
        F.when(revisit, f"WARC-Profile: {PROFILE}\r\n").otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``)
    to compressed archives in the new folder ``path``.

    Of the records with equal payloads of at least ``least_bytes`` the one
    with the largest page_id is a response, the others revisit it.  Null html
    is an empty payload.  A repeated row is written as often as it comes in,
    each time with the same type; a row without page_id revisits a record that
    has one.  Other columns of ``pages`` are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.col("html").alias("text"),
        *key_columns("page_id", "html"),
    )
    headers = staged(digests(rows))
    size = headers.agg(F.avg(F.col("payload_bytes") + 500)).first()[0] or 1
    decided = resolved(headers, least_bytes).distinct()
    rows.join(decided, list(KEY)).select(record_text(captured).alias("value")).write.option("lineSep", END).option(
        "maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / size))
    ).option("compression", "gzip").text(path)


def parsed(archive: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive."""
    at = 0
    while at < len(archive):
        split = archive.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in archive[at:split].decode().split("\r\n")[1:])
        start, end = split + 4, split + 4 + int(head["Content-Length"])
        body = archive.index(b"\r\n\r\n", start) + 4
        http = dict(line.split(": ", 1) for line in archive[start : body - 4].decode().split("\r\n")[1:])
        page_id, refers_to = (head.get(name, "")[len("<urn:page:") : -1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield {
            "page_id": int(page_id) if page_id else None,
            "url": head.get("WARC-Target-URI"),
            "record_type": head["WARC-Type"],
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http["Content-Length"]),
            "refers_to": int(refers_to) if refers_to else None,
            "payload": archive[body:end] if head["WARC-Type"] == "response" else None,
        }
        at = end + len(END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.  A revisit tells the
    length and digest of the full payload, and has a null ``payload``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                records = list(parsed(zlib.decompress(content.as_py(), wbits=31)))
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to deduplicated archives and read back from them."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), path)
    return read_archives(spark, path).drop("payload", "url")
