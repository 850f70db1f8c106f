"""Nearest codes against a comparison with every code."""

from __future__ import annotations

import random

from gaugeflow.llm import common, hamming


def _brute(codes, queries, k):
    out = {}
    for q, a in queries.items():
        near = sorted((bin(int.from_bytes(a) ^ int.from_bytes(b)).count("1"), i) for i, b in codes.items()
                      if i != q and len(a) == len(b))
        out.update({(q, n + 1): (i, d) for n, (d, i) in enumerate(near[:k])})
    return out


def test_matches_all_comparisons(spark, monkeypatch):
    common.prepare(spark)
    rng = random.Random(2)
    centre = [rng.gauss(0, 1) for _ in range(40)]
    rows = [(i, [rng.gauss(0, 1) for _ in range(40)]) for i in range(300)]
    rows += [(300 + i, [c + rng.gauss(0, 0.4) for c in centre]) for i in range(200)]
    rows += [(500 + i, centre) for i in range(60)] + [(600, None), (601, []), (602, [1.0]), (603, [None, 2.0]), (5, rows[5][1])]
    df = spark.createDataFrame(rows, "id long, embedding array<double>").selectExpr("*", "1 AS distance")
    codes = hamming.sign_codes(df)
    held = {r.id: bytes(r.code) for r in codes.collect()}
    assert len(held) == 562
    wanted = {i: c for i, c in held.items() if i % 25 == 0 or i > 600}
    for block in (hamming.BLOCK_CODES, 100):
        monkeypatch.setattr(hamming, "BLOCK_CODES", block)
        monkeypatch.setattr(hamming, "BLOCK_QUERIES", max(7, block // 10))
        got = hamming.nearest_codes(codes, codes.where("id % 25 = 0 or id > 600"), 5).collect()
        assert {(r.query_id, r.rank): (r.neighbour_id, r.distance) for r in got} == _brute(held, wanted, 5)
    assert hamming.nearest_codes(codes.limit(0), codes.limit(0)).count() == 0
