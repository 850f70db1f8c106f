"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import os
import re

from gaugeflow.llm import common, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _brute(docs, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                got = windows.get(tuple(words[i:i + size]))
                if got:
                    hit |= set(range(i, i + size))
                    found |= got
        out[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    bool(hit))
    return out


ITEMS = [(1, "The quick brown fox jumps over the lazy dog near the old É bridge today"), (20, "short Item 7"),
         (3, ""), (4, None), (5, "over the lazy dog near the old É bridge today again"), (6, "...")]
DOCS = [(1, None), (2, ""), (3, "so THE QUICK-brown fox jumps over the lazy dog. Near the old É bridge today again!"),
        (4, "a short\nitem 7 short item 7 item"), (5, "the quick brown fox jumps over the lazy dog"),
        (6, "x " * 50_000 + "short item 7"), (7, "É é É"), (8, "the quick brown fox jumps over the lazy dog near x")]


def test_matches_plain_search_also_in_blocks(spark, monkeypatch):
    common.prepare(spark)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'?' AS item_id", "1 AS window")
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string")
    for limit in (decontaminate.BLOCK_WINDOWS, 4):
        monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", limit)
        got = {r[0]: tuple(r)[1:6] for r in decontaminate.contamination_report(docs, items).collect()}
        assert got == _brute(DOCS, ITEMS)


def test_removes_documents_or_passages(spark):
    common.prepare(spark)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "doc_id AS n_words")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    clean = decontaminate.remove_contamination(docs, items)
    assert clean.columns == ["doc_id", "text", "n_words"]
    assert {(r.doc_id, r.n_words) for r in clean.collect()} == {(1, 1), (2, 2), (5, 5), (7, 7)}
    cut = {r.doc_id: r.text for r in decontaminate.remove_contamination(docs, items, spans=True).collect()}
    assert cut[3] == "so !" and cut[4] == "a  item" and cut[1] is None and cut[5] == DOCS[4][1]
    longer = decontaminate.remove_contamination(docs, items, min_words=10)
    assert {r.doc_id for r in longer.collect()} == {1, 2, 4, 5, 6, 7}


def test_empty_tables(spark):
    common.prepare(spark)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert not [r for r in decontaminate.contamination_report(docs, none).collect() if r.contaminated]
    assert decontaminate.contamination_report(docs.limit(0), none).count() == 0


def test_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = [(r.doc_id, r.text) for r in common.read(spark, folder, "documents").collect()]
    items = [(r.item_id, r.text) for r in common.read(spark, folder, "benchmark").collect()]
    got = {r[0]: tuple(r)[1:6] for r in decontaminate.contamination_report_job(spark, folder).collect()}
    assert got == _brute(docs, items)
    assert any(v[-1] for v in got.values())
