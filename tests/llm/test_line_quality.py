"""Line chains against enumeration of all labellings, and held-out accuracy."""

from __future__ import annotations

import os
from itertools import product

import numpy as np

from gaugeflow.llm import common, line_quality as lq


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    odds, links = [rng.normal(size=n) for n in (4, 0, 1, 6, 4)], rng.normal(size=(2, 2))
    got, moves = lq.marginals(odds, links)
    expected_moves = np.zeros((2, 2))
    for chain, found in zip(odds, got):
        sums, total, steps = np.zeros(len(chain)), 0.0, np.zeros((2, 2))
        for states in product((0, 1), repeat=len(chain)):
            pairs = list(zip(states, states[1:]))
            p = np.exp(np.dot(chain, states) + sum(links[a, b] for a, b in pairs))
            total += p
            sums += p * np.array(states)
            for a, b in pairs:
                steps[a, b] += p
        np.testing.assert_allclose(found, sums / total)
        expected_moves += steps / total
    np.testing.assert_allclose(moves, expected_moves)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in common.read(spark, folder, "labels").collect()}
    got = lq.score_documents_job(spark, folder).collect()
    assert len(got) == common.read(spark, folder, "documents").count()
    judged = [(r.predicted, labels[r.doc_id]) for r in got if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in judged) >= 0.9 * len(judged) > 40


def test_odd_rows(spark):
    common.prepare(spark)
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "A fine line of words.\n" * 5000), (5, "$$ ## !!"), (None, "A fine line."), (4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS label", "2 AS score")
    labels = spark.createDataFrame([(5, 0), (4, 1), (1, None), (99, 1)], "doc_id long, label int")
    got = lq.score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert lq.score_quality(docs, labels.limit(0)).count() == len(rows)
    assert lq.score_quality(docs.limit(0), labels).count() == 0
