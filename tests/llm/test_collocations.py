"""Collocations against a direct count of every phrase."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from gaugeflow.llm import collocations as co
from gaugeflow.llm import common


def words_in(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def brute_force(rows, longest=3, least=10, covered=50, most=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for words in words_in(text):
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = [p for p, n in f.items() if len(p) > 1 and n >= least]
        top = Counter()
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    top[p[i:i + size]] = max(top[p[i:i + size]], f[p])
        rows = []
        for p in candidates:
            if top[p] and 100 * top[p] >= covered * f[p]:
                continue
            score, _, left, right = min((int(Fraction(10**6 * f[p] ** 2, f[p[:k]] * f[p[k:]])), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS string", "3 AS phrase")
    return sorted(tuple(r) for r in co.collocations(docs.repartition(3), **options).collect())


def made_up(seed, n, vocabulary=12):
    draw = random.Random(seed)
    names = [f"w{i}" for i in range(vocabulary)] + ["É", "Über", "a\x00b", "x\x1cy"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! "]
    return [(draw.choice(["en", "de", None]), "".join(draw.choice(names) + draw.choice(marks) for _ in range(draw.randrange(60))))
            for _ in range(n)]


def test_chunks_hold_every_phrase_once():
    for _, text in made_up(1, 300):
        expected = Counter(" ".join(w[i:i + size]).encode() for w in words_in(text) for size in (1, 2, 3)
                           for i in range(len(w) - size + 1))
        chunks = list(co.chunks_of(text.encode(), every=3))
        assert Counter(p for size in (1, 2, 3) for p in co.phrases_in(chunks, size)[0]) == expected


def test_equal_text_gives_equal_chunks():
    shared = " ".join(f"s{i}" for i in range(900))
    one, two = (set(co.chunks_of(f"{before} {shared} end".encode())) for before in ("a b c", "quite another start"))
    assert len(one & two) >= len(one) - 2 > 10


def test_words_are_counted_with_the_chunks(spark):
    common.prepare(spark)
    docs = spark.createDataFrame([("en", "New York, new"), ("en", "New"), (None, None)], "lang string, text string")
    words = {(r.lang, bytes(r.string)[1:]): r.n for r in co.chunk_counts(docs).collect() if bytes(r.string).startswith(co.BREAK)}
    assert words == {("en", b"new"): 3, ("en", b"york"): 1, ("en", b""): 4, ("und", b""): 0}


def test_matches_direct_count(spark):
    common.prepare(spark)
    rows = made_up(2, 400) + [("en", None), ("en", ""), (None, "..."), ("fr", "one two")] + 30 * [("en", "New York City. New York")]
    expected = brute_force(rows)
    assert len(expected) > 100 and found(spark, rows) == expected
    assert found(spark, rows, longest=4, least=3, most=7) == brute_force(rows, 4, 3, 50, 7)


def test_stored_documents(spark, data_dir):
    common.prepare(spark)
    docs = common.read(spark, os.path.join(data_dir, "sf0.001"), "documents")
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(tuple(r) for r in co.collocations(docs).collect()) == brute_force(rows)


def test_products_past_64_bits(spark):
    big = 4 * 10**12
    row = spark.createDataFrame([(big, big + 1, big + 2)], "a long, l long, r long").select(
        (co._exact("a") * co._exact("a") * 1_000_000).alias("over"), (co._exact("l") * co._exact("r")).alias("under")
    ).selectExpr("over div under AS score").first()
    assert row.score == 10**6 * big**2 // ((big + 1) * (big + 2))


def test_empty_table(spark):
    common.prepare(spark)
    assert found(spark, []) == []
