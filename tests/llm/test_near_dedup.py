"""Near-duplicates against a brute-force comparison of every pair."""

from __future__ import annotations

import os
import random

import numpy as np

from gaugeflow.llm import common, near_dedup


def _set(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute(rows):
    sets = {i: _set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
    return " ".join(words)


def test_matches_brute_force_on_copies_with_edits(spark, monkeypatch):
    common.prepare(spark)
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\ttwo "), (6, "ONE two three")]
    for family in range(3):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        rows += [(100 * (family + 1) + k, _edited(rng, words, rng.randrange(5))) for k in range(40)]
    rows += [(900, " ".join(["same"] * 3000)), (901, " ".join(["same"] * 9))]
    expected = _brute(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS label", "'x' AS key")
    for block in (near_dedup.BLOCK_SHINGLES, 800):
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(df).collect()}
        assert got == expected


def test_group_links_join_what_all_pairs_join():
    rng = np.random.default_rng(3)
    for case in range(60):
        centres = [rng.choice(2000, 60, replace=False) for _ in range(4)]
        sets = []
        for _ in range(40):
            own = centres[rng.integers(4)].copy()
            own[rng.integers(60, size=rng.integers(7))] = rng.integers(2000, 4000)
            sets.append(np.unique(own[:rng.integers(50, 61)]).astype(np.uint64))
        labels, sides = [i // 3 if case % 3 else i for i in range(40)], [int(i) for i in rng.integers(2, size=40)]
        cross = case % 2 == 1
        pairs = [(i, j) for i in range(40) for j in range(i) if not (cross and sides[i] == sides[j]) and 100 * len(
            np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
        links = near_dedup.link_group(list(range(40)), sets, labels, sides, cross)
        assert {tuple(sorted(p)) for p in links} <= {tuple(sorted(p)) for p in pairs}

        def components(edges, labels=labels):
            of = list(labels)
            for a, b in edges:
                of = [of[a] if c == of[b] else c for c in of]
            return {frozenset(i for i in range(40) if of[i] == c) for c in of}

        assert components(links) == components(pairs)
        assert len(links) == len(set(labels)) - len(components(pairs))


def test_repeated_rows_missing_ids_and_empty_table(spark):
    common.prepare(spark)
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (None, "q r s t u v"), (3, "A b c d e f")]
    got = sorted((tuple(r) for r in near_dedup.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(7, 2, 3, False), (7, 2, 3, False), (None, 2, 3, False), (None, 2, None, True),
                          (3, 2, 3, True)], key=str)
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(r.doc_id, r.text) for r in common.read(spark, folder, "documents").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_dedup.near_duplicates_job(spark, folder).collect()}
    assert got == _brute(rows)


def test_threshold_decides_which_copies_are_linked(spark):
    common.prepare(spark)
    words = [f"w{i}" for i in range(104)]
    rows = []
    for family in range(40):
        own = [f"{w}f{family}" for w in words]
        # 100 shingles each, of which 90 are shared: a similarity of 90 / 110.
        rows += [(2 * family, " ".join(own)), (2 * family + 1, " ".join(own[:94] + [f"x{i}f{family}" for i in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_dedup.near_duplicates(docs).where("kept").count() == 80
    assert near_dedup.near_duplicates(docs, 80).where("kept").count() == 40
