"""Personal data: patterns against plain searches, the field against enumeration.  All addresses and numbers are made up."""

from __future__ import annotations

import os
import re

import numpy as np

from gaugeflow.llm import common, personal_data as pd_

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _plain(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and pd_._luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), order, kind, m.end()))
    return [(a, k, b) for a, _, k, b in sorted(out)]


TEXTS = ["a@b.com.c@d.org x@@y.z a@b@c.de é.f@g-h.io.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3", "4111 1111-1111 1111 2",
         "4111111111111111 +1 (171) 555-2028. +49-30 123456 +1 (", "+" * 50 + "1" * 400 + "@", "", "@", "٣٣٣@٣.com"]


def test_patterns_match_plain_search(spark, data_dir):
    stored = [r.text for r in common.read(spark, os.path.join(data_dir, "sf0.01"), "documents").collect()]
    for text in TEXTS + [t or "" for t in stored]:
        assert pd_.pattern_spans(text) == _plain(text), text[:80]


def test_posteriors_and_best_split_match_enumeration():
    rng = np.random.default_rng(4)
    spans = [(i, j, rng.normal(size=4)) for i in range(4) for j in range(i + 1, min(5, i + 4))]

    def splits(at):
        if at == 4:
            yield []
            return
        yield from splits(at + 1)
        for n, (i, j, _) in enumerate(spans):
            if i == at:
                yield from ([(n, k), *rest] for k in range(4) for rest in splits(j))

    every = [(sum(spans[n][2][k] for n, k in s), s) for s in splits(0)]
    expected = np.zeros((len(spans), 4))
    for score, chosen in every:
        for n, k in chosen:
            expected[n, k] += np.exp(score)
    np.testing.assert_allclose(pd_.span_posteriors(4, spans), expected / sum(np.exp(s) for s, _ in every))
    best = max(every, key=lambda e: e[0])[1]
    assert pd_.best_spans(4, spans) == [(*spans[n][:2], k) for n, k in best]


def test_adds_unusual_numbers_and_leaves_other_text_alone(spark):
    common.prepare(spark)
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + i} or mail u{i}@mail.example.com about {i} of 1200 cases") for i in range(60)]
    rows += [(100, "call (312) 555-1234 today"), (101, "no data 12 34 and version 1.2.3"), (102, None), (103, ""), (104, "9 " * 60_000),
             (None, "x@y.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")
    got = {r.doc_id: r for r in pd_.find_personal_data(docs).collect()}
    assert len(got) == len(rows) and got[5].n_phone == got[5].n_email == 1
    assert got[100].spans == "phone:5:19" and got[100].n_phone == 0
    assert [got[i].spans for i in (101, 102, 103, 104)] == [""] * 4
    assert pd_.find_personal_data(docs.limit(0)).count() == 0
