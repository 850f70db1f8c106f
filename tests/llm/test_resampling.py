"""Importance resampling against a plain computation of weights, scores and ranks."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from gaugeflow.llm import common, resampling as rs


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def brute_force(docs, target, percent=25, least=20):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([x for _, x in docs], target))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10000)}
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((n_words >= least, doc_id, len(found), weight, score))
    order = sorted((r for r in rows if r[0]), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    drawn = len(order) * percent // 100
    return sorted([(*r[1:], k if k <= drawn else None) for k, r in enumerate(order, 1)] + [(*r[1:], None) for r in rows if not r[0]],
                  key=str)


def made_up(n):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(50)] + ["É", "x-y", "A1", "_"]
    return [(i, " ".join(draw.choices(words, k=draw.randrange(60)))) for i in range(n)]


ODD = [(10**12, None), (10**12 + 1, ""), (None, "no id " * 20), (None, "no id " * 20), (7, "again " * 30), (7, "again " * 30)]


def test_matches_plain_computation(spark):
    common.prepare(spark)
    docs, target = made_up(3000) + ODD, ["w1 w2 w3 " * 30, None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS rank").repartition(5)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted((tuple(r) for r in rs.draw(frame, benchmark).collect()), key=str)
    assert got == brute_force(docs, target)
    drawn = sorted((r.doc_id, r.text) for r in rs.drawn_documents(frame, benchmark).collect())
    texts = dict(docs)
    assert drawn == sorted((r[0], texts[r[0]]) for r in got if r[4])


def test_ranks_with_many_ties(spark):
    common.prepare(spark)
    draw = random.Random(4)
    rows = [(draw.randrange(500), draw.choice([5, 5, 5, 5, 5, 5, draw.randrange(-9, 9)])) for _ in range(4000)]
    got = [(r.doc_id, r.score) for r in
           rs.ranked(spark.createDataFrame(rows, "doc_id long, score long").repartition(7)).orderBy("rank").collect()]
    assert got == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_stored_documents(spark, data_dir):
    common.prepare(spark)
    docs, target = (common.read(spark, os.path.join(data_dir, "sf0.001"), name) for name in ("documents", "benchmark"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert sorted((tuple(r) for r in rs.draw(docs, target).collect()), key=str) == expected


def test_empty_tables(spark):
    common.prepare(spark)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rs.draw(none, none).count() == 0 and rs.drawn_documents(none, none).count() == 0
