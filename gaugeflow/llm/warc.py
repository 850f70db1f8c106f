"""WARC archives: write captures of web pages, and assemble transactions from archives.

A capture is three records: the request, the response (or a revisit of an
equal payload archived elsewhere) and metadata.  Request and metadata name
the response in ``WARC-Concurrent-To``; reading joins the three by it again.
"""

from __future__ import annotations

import base64
import hashlib
import io
import gzip
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import session
from gaugeflow.llm.common import map_batches, may_be_in, prepare, read, save

LEAST_REVISIT_BYTES = 0
# Captures per archive file: a file is read by one task, one record at a time.
CAPTURES_PER_FILE = 5_000
END = "\r\n\r\n"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(kind: str, page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{kind}:{page_id}'.encode()).digest())}>"


def _record(kind: str, page_id: int, uri: str, date: str, mime: str, block: bytes, **more: str) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id("response" if kind == "revisit" else kind, page_id),
              "WARC-Date": date, "WARC-Target-URI": uri, **{k.replace("_", "-"): v for k, v in more.items()},
              "Content-Type": mime, "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block


def capture(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The three records of a capture; a revisit of ``refers_to`` leaves its payload out."""
    uri = _CONTROL.sub(lambda m: f"%{ord(m.group()):02X}", url or "") or "about:blank"
    try:
        parts = urlsplit(uri)
        host, target = parts.netloc, (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        host, target = "", "/"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    more = {"WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        more |= {"WARC_Refers_To": record_id("response", refers_to),
                 "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    with_response = {"WARC_Concurrent_To": record_id("response", page_id)}
    return END.encode().join([
        _record("request", page_id, uri, date, "application/http; msgtype=request",
                f"GET {target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(), **with_response),
        _record("response" if refers_to is None else "revisit", page_id, uri, date, "application/http; msgtype=response",
                http + (payload if refers_to is None else b""), **more),
        _record("metadata", page_id, uri, date, "application/warc-fields", f"pageId: {page_id}\r\n".encode(),
                **with_response)])


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z",
                   least_revisit: int = LEAST_REVISIT_BYTES) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files under ``folder``.

    The payload is the UTF-8 ``html``, empty for NULL.  Among equal payloads
    of at least ``least_revisit`` bytes the page with the largest id holds the
    response and the others revisit it.  Rows without an id are not archived.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    prints = save(pages.select("page_id", F.sha1("payload").alias("sha"), F.length("payload").alias("size")), "warc")
    firsts = prints.where(F.col("size") >= least_revisit).groupBy("sha", "size").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = save(prints.join(firsts, ["sha", "size"]).where("page_id <> refers_to").select(
        "page_id", "refers_to").distinct(), "warc")

    def records(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")))
        return pa.record_batch([pa.array([capture(*row, date) for row in rows], pa.binary())], ["value"])

    maybe = may_be_in(revisits, "page_id")
    joined = pages.where(maybe).join(revisits, "page_id", "left").unionByName(
        pages.where(~maybe).withColumn("refers_to", F.lit(None).cast("long")))
    map_batches(joined, records, "value binary").select(F.col("value").cast("string")).write.option(
        "compression", "gzip").option("lineSep", END).option("maxRecordsPerFile", CAPTURES_PER_FILE).text(folder)


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


_RECORD = ("kind string, id string, concurrent_to string, refers_to string, uri string, date string, "
           "digest string, bytes bigint, page_id bigint, payload binary")


def read_records(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives; ``payload`` is kept only with ``payloads``.

    Size and digest are those of the full payload: measured for responses,
    as declared for revisits.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split(" ") for c in _RECORD.split(", "))])
        for batch in batches:
            for content in batch.column(0).to_pylist():
                rows = []
                for fields, block in _parse(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    kind, payload, size, digest, page = fields.get("warc-type"), None, None, None, None
                    if kind in ("response", "revisit"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        declared = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
                        size, digest = len(payload), payload_digest(payload)
                        if kind == "revisit":
                            size = int(declared[1]) if declared else None
                            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    elif kind == "metadata" and (found := re.search(rb"(?m)^pageId:\s*(-?\d+)", block)):
                        page = int(found[1])
                    rows.append((kind, fields.get("warc-record-id"), fields.get("warc-concurrent-to"),
                                 fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields.get("warc-date"),
                                 digest, size, page, payload if payloads else None))
                    if len(rows) == 1000:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content").mapInArrow(
        parse, _RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``(capture_id, request, response, metadata)``.

    Records belong to the response they name in concurrent-to; a part that
    no record gives is NULL.  Of repeated records one is taken.
    """
    part = F.struct("id", "uri", "date", "kind", "refers_to", "digest", "bytes", "page_id", "payload")
    of = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    return records.groupBy(F.coalesce("concurrent_to", "id").alias("capture_id")).agg(
        *[F.max(F.when(F.col("kind").isin(kinds), part)).alias(name) for name, kinds in of.items()])


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archives back and report each page's capture."""
    prepare(spark)
    folder = session.run_dir(spark, "warc_archives")
    write_archives(read(spark, root, "pages"), folder)
    captures = save(assemble(read_records(spark, folder)).select(
        "capture_id", "metadata.page_id", F.col("response.bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.kind").alias("record_type"),
        F.col("response.refers_to").alias("target"), F.col("request.uri").alias("uri")), "warc")
    referred = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("target"), F.col("page_id").alias("refers_to"))
    return captures.join(referred, "target", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")
