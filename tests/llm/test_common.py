"""Helpers of the corpus operators."""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import functions as F

from gaugeflow.llm import common


def test_rows_without_listed_ids(spark, monkeypatch):
    common.prepare(spark)
    rows = spark.range(20000).selectExpr("IF(id % 10 = 0, NULL, id) AS doc_id", "id AS text")
    ids = spark.range(0, 30000, 3).selectExpr("id AS doc_id", "1 AS text")
    expected = [i for i in range(20000) if i % 10 == 0 or i % 3]
    # With few bits, many ids that are not listed pass the first look.
    for bits in (common.FILTER_BITS, 1 << 15):
        monkeypatch.setattr(common, "FILTER_BITS", bits)
        assert sorted(r.text for r in common.without(rows, ids, "doc_id").collect()) == expected
    assert common.without(rows, ids.limit(0), "doc_id").count() == 20000


def test_a_table_with_few_marks_is_sent_small(spark):
    table = common.marks(spark.range(1000), F.col("id") * 1000)
    sent = pickle.dumps(table)
    assert len(sent) < 1_000_000 and np.array_equal(pickle.loads(sent), table)
    assert np.flatnonzero(common.marked(table, np.arange(5000))).tolist() == [0, 1000, 2000, 3000, 4000]
