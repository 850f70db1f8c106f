"""Archives: exact round trip of awkward payloads and addresses."""

from __future__ import annotations

import base64
import hashlib

from gaugeflow import session
from gaugeflow.llm import common, warc

PAGES = [(1, "http://a.example/x?y=1", "<p>é</p>"), (2, "http://b.example/\r\nWARC-Type: x", "WARC/1.1\r\n\r\n<p>\r\n\r\nWARC/1.1"),
         (3, None, None), (4, "not an [address", ""), (5, "http://a.example/", "<p>é</p>"), (6, "", "é" * 200_000),
         (9, "http://c.example/", "<p>é</p>"), (9, "http://c.example/", "<p>é</p>")]


def _expected(pages):
    rows = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        top = max(p for p, _, h in pages if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows[page] = (len(payload), digest, "response" if top == page else "revisit", None if top == page else top)
    return rows


def test_round_trip(spark, tmp_path):
    common.prepare(spark)
    pages = spark.createDataFrame(PAGES + [(None, "http://no.id/", "x")], "page_id long, url string, html string")
    pages.selectExpr("*", "1 AS refers_to", "2 AS payload").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:5] for r in warc.archive_pages_job(spark, str(tmp_path)).collect()}
    assert got == _expected(PAGES)
    folder = session.run_dir(spark, "test_warc")
    warc.write_archives(pages, folder, least_revisit=100)
    rows = warc.assemble(warc.read_records(spark, folder, payloads=True)).collect()
    assert {(r.metadata.page_id, r.response.kind, bytes(r.response.payload).decode()) for r in rows} == {
        (p, "response", h or "") for p, _, h in PAGES}
    assert all(r.request.kind == "request" and r.request.uri == r.response.uri for r in rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_pages_job(spark, str(tmp_path)).count() == 0
