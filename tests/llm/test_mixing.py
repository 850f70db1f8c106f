"""Mixing: targets by hand, taken words near them, limits and repeatability."""

from __future__ import annotations

import random

import pytest

from gaugeflow.llm import common, mixing


def _targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share >= 2 * sizes[s]}
        if not full:
            return out | {s: weights[s] * share for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_meets_targets_within_limits(spark):
    common.prepare(spark)
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 400)), rng.choice(["b", "a", "é", "Z", None, "hot", "hot", "hot"]))
            for i in range(1500)]
    rows += [(2001, None, "a"), (2002, "", "only empty"), (2003, "x " * 30_000, "b"), (7, rows[7][1], rows[7][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS target", "2 AS row")
    got = mixing.mix(docs).collect()
    again = mixing.mix(docs).collect()
    assert sorted(got, key=str) == sorted(again, key=str)
    assert sorted(r.size for r in got) == sorted(len((t or "").split()) for _, t, _ in rows)
    source_of = {i: s for i, _, s in rows}
    sizes, taken = {}, {}
    for r in got:
        s = source_of[r.doc_id]
        sizes[s], taken[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size) and 0 <= r.rate <= 2
    expected = _targets(sizes)
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(expected[s])
    for s, target in expected.items():
        assert taken[s] == pytest.approx(target, rel=0.01), s


def test_few_documents_and_empty_table(spark):
    common.prepare(spark)
    docs = spark.createDataFrame([(1, "a b c", "s"), (2, "a", "s"), (3, "a b", "t")],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert got[1].target == pytest.approx(6.75) and got[3].target == pytest.approx(2.25)
    assert got[1].taken + got[2].taken == 8 and got[3].taken == 2
    assert mixing.mix(docs.limit(0)).count() == 0
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == 10


def test_same_mix_however_the_rows_are_split(spark):
    common.prepare(spark)
    rows = [(i, "word " * (1 + i * 7 % 90), f"s{i % 7 % 3}") for i in range(3000)] + 5 * [(7, "again and again", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one, other = (sorted(mixing.mix(docs.repartition(n, "text" if n == 4 else "doc_id")).select("doc_id", "size", "taken").collect())
                  for n in (4, 64))
    assert one == other


def test_applied_mix_has_each_row_as_often_as_it_is_taken(spark):
    common.prepare(spark)
    rows = [(i, None if i == 5 else "a\x0bb\x1c c d\n" * (i % 40), None if i % 5 == 0 else f"s{i % 3}", i) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(6)
    copies = {r.doc_id: r.copies for r in mixing.mix(docs).collect() if r.copies}
    applied = mixing.apply_mix(docs)
    assert applied.columns == docs.columns
    assert {r.doc_id: r["count"] for r in applied.groupBy("doc_id").count().collect()} == copies
