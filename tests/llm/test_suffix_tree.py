"""Suffix-tree scores: exact word-frequency score, a proper distribution, and better held-out predictions."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow import session
from gaugeflow.llm import common, suffix_tree as st


def _brute(rows):
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total, low = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    return {i: (held[i], len(ws), sum(counts[w] > 0 for w in ws), total,
                sum(math.log10((counts[w] + 0.5) / low) for w in ws)) for i, ws in tokens.items()}


@pytest.mark.parametrize("bucket", [st.BUCKET_SEQUENCES, 50_000])
def test_stored_documents(spark, data_dir, monkeypatch, bucket):
    monkeypatch.setattr(st, "BUCKET_SEQUENCES", bucket)
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(r.doc_id, r.text) for r in common.read(spark, folder, "documents").collect()]
    got = st.score_documents_job(spark, folder).collect()
    expected = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:5] == expected[r.doc_id][:4] and r.base_score == pytest.approx(expected[r.doc_id][4])


def test_held_out_texts_cost_little_more_than_by_word_frequencies(spark, data_dir):
    # Half a count for every possible new word is no distribution, so it can look cheaper than a model that is one.
    got = st.score_documents_job(spark, os.path.join(data_dir, "sf0.01")).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 1.05 * got[1]


def _model(items, known, longest, first):
    """Chance of a symbol after those before it, by hand: ``known`` gives that of the shortest sequences."""
    counts = Counter()
    for item in items:
        for end in range(1, len(item)):
            counts.update(item[end + 1 - n:end + 1] for n in range(1, longest + 1) if end + 1 >= n)
    counts[()] = sum(n for s, n in counts.items() if len(s) == 1)
    nexts = {}
    for s, n in counts.items():
        if n >= 2 and len(s) >= first:
            nexts.setdefault(s[:-1], {})[s[-1]] = n

    def chance(before, symbol):
        if len(before) < first - 1:
            return known(symbol)
        shorter = chance(before[1:], symbol) if len(before) >= first else known(symbol)
        after = nexts.get(before)
        if not after:
            return shorter
        total, left = counts[before], 1 - sum(n - st.DISCOUNT for n in after.values()) / counts[before]
        less = {s: chance(before[1:], s) if len(before) >= first else known(s) for s in after}
        gain = sum(n * math.log((n - st.DISCOUNT) / total / less[s] + left) for s, n in after.items())
        if gain + (total - sum(after.values())) * math.log(left) <= len(after) + 5:
            return shorter
        return max(after.get(symbol, 0) - st.DISCOUNT, 0) / total + left * shorter

    return lambda item: math.prod(chance(item[max(0, i + 1 - longest):i], item[i]) for i in range(1, len(item))), chance


def test_scores_are_those_of_a_distribution_worked_by_hand(spark):
    common.prepare(spark)
    texts = ["a b c a b d"] * 60 + ["b c", "c b a", ""] * 20 + ["abba baab"] * 3
    held_out = ["a b c", "b d d", "new a b", "", "a b c a b d"]
    end = "\n"
    tokens = [(end, *t.split(), end) for t in texts]
    counts = Counter(w for t in tokens for w in t[1:])
    letters, next_letter = _model([(32, *w.encode(), 32) for w in counts], lambda _: 1 / 256, st.LETTERS, 1)
    total, distinct = sum(counts.values()), len(counts)
    text, next_word = _model(tokens, lambda w: (counts[w] + distinct * letters((32, *w.encode(), 32))) / (total + distinct),
                             st.WORDS, 2)
    for before in ((), (32,), (32, 97), (97, 98)):
        assert sum(next_letter(before, s) for s in range(256)) == pytest.approx(1)
    _, frequency = _model(tokens, lambda w: counts[w] / total, st.WORDS, 2)
    for before in ((), ("a",), ("a", "b"), ("c", "a"), ("d", end), ("new", "b"), ("new",)):
        assert sum(frequency(before, w) for w in counts) == pytest.approx(1)
    # Both words before tell "c" or "d" apart better than the last one does.
    assert next_word(("a", "b"), "d") > counts["d"] / counts["b"]
    rows = [(i, t) for i, t in enumerate(texts + held_out)]
    got = {r.doc_id: r.score for r in st.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < len(texts)).collect()}
    for i, t in rows:
        assert got[i] == pytest.approx(math.log10(text((end, *t.split(), end))))


def test_odd_rows(spark):
    common.prepare(spark)
    rows = [(1, "aa ab aba abab abba " * 50), (2, None), (3, ""), (4, "zz \0 é"), (None, "aa"), (1, "aa ab"), (7, "a" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS word")
    got = st.score_texts(docs, F.lit(True)).collect()
    assert len(got) == len(rows) and all(r.score < 0 and r.base_score < 0 for r in got)
    assert st.score_texts(docs, F.lit(False)).where("n_known > 0 or train_tokens > 0").count() == 0
    assert st.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_sequences_are_kept_in_many_texts(spark):
    common.prepare(spark)
    docs = spark.range(0, 40).selectExpr("id AS doc_id", "repeat('x ', 100000) AS text").unionByName(
        spark.createDataFrame([(100 + i, "p q r") for i in range(3)] + [(200, "p q r"), (201, "r q p")], "doc_id long, text string"))
    got = {r.doc_id: r.score for r in st.score_texts(docs, F.col("doc_id") < 200).where("held_out").collect()}
    assert got[200] > got[201] + 5


def test_scores_do_not_depend_on_the_values_at_hand(spark, monkeypatch):
    common.prepare(spark)
    docs = spark.createDataFrame([(i, "a b c a b d " * 20 + f"w{i}") for i in range(20)], "doc_id long, text string")
    scores = []
    for held in (st.HELD_VALUES, 3):
        monkeypatch.setattr(st, "HELD_VALUES", held)
        scores.append({r.doc_id: r.score for r in st.score_texts(docs, F.col("doc_id") < 15).collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_marks_of_frequent_parts_lose_no_frequent_sequence(spark):
    # Made-up texts with repeated and single phrases.
    texts = ["a b c d", "a b c e", "x a b", "c d once only", None, ""] * 2 + ["quite different words", "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    one, two, three = (st.count_sequences(docs, st.symbols_of_texts, range(n, n + 1), 1) for n in (1, 2, 3))
    for shorter, longer in ((one, two), (two, three)):
        length = longer.first().length
        marked = st.count_sequences(docs, st.symbols_of_texts, range(length, length + 1), 1, st._key_marks(shorter))
        assert sorted(marked.collect()) == sorted(longer.collect())


def test_tables_of_growing_trees_are_removed(spark):
    folder = session.work_dir(spark, "suffix_tree")
    # Made-up texts.
    docs = spark.createDataFrame([(n, f"the gauge {n % 3} rises and the gauge {n % 5} falls") for n in range(40)], "doc_id long, text string")
    before = set(os.listdir(folder))
    scores = st.score_texts(docs, F.col("doc_id") % 5 != 1)
    # Texts, words, the letters' sequences, values and sums, and the words' values are left, with sums for each part.
    assert len(set(os.listdir(folder)) - before) == 6 + st.PARTS
    assert scores.count() == 40 and scores.where("score < 0").count() == 40
