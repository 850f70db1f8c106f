"""Token shards: exact round trip, order and encoding."""

from __future__ import annotations

import os

import numpy as np

from gaugeflow import session
from gaugeflow.llm import common, token_shards as ts

TEXTS = [(1, "Hello world, it's  two  spaces"), (2, None), (3, ""), (4, " lead and trail "), (5, "é\nü  \n\nx\0y z"),
         (6, "word " * 5000), (6, "word " * 5000), (None, "no id"), (8, "a b c  d")]


def test_permutation_is_complete_and_keyed():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(ts.slots(np.arange(size), size, 1)) == list(range(size))
    assert list(ts.slots(np.arange(1000), 1000, 1)) != list(ts.slots(np.arange(1000), 1000, 2))


def test_words_encode_as_in_the_whole_text(spark, data_dir):
    encode = ts.Tokenizer(ts.load_ranks(ts.default_tokenizer()))
    stored = [r.text for r in common.read(spark, os.path.join(data_dir, "sf0.001"), "documents").collect()]
    for text in [t for _, t in TEXTS] + stored:
        plain = encode.encoding.encode_ordinary(text or "")
        assert np.frombuffer(encode(text or ""), "<u2").tolist() == plain
        assert np.frombuffer(encode(text or ""), "<u2").tolist() == plain


def test_round_trip(spark):
    common.prepare(spark)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 AS slot", "2 AS ids").repartition(3)
    folder = session.run_dir(spark, "test_shards")
    index = {r.slot: r for r in ts.write_shards(docs, folder, ts.default_tokenizer(), length=64, per_shard=10).collect()}
    read = {r.slot: r.ids for r in ts.read_shards(spark, folder, 64, 10).collect()}
    assert sorted(read) == sorted(index) == list(range(len(index)))
    encode = ts.Tokenizer(ts.load_ranks(ts.default_tokenizer()))
    expected = sorted(str((i, encode.encoding.encode_ordinary(t or "") + [encode.end])) for i, t in TEXTS if i != 6)
    parts = {}
    for slot, row in index.items():
        assert row.shard == slot // 10 and row.byte_offset == slot % 10 * 130
        at = 0
        for piece in row.pieces:
            parts.setdefault(piece.doc_id, []).append((piece.first_token, read[slot][at:at + piece.tokens]))
            at += piece.tokens
        assert at == row.n_tokens and set(read[slot][at:]) <= {encode.end}
    twice = parts.pop(6)
    assert sum(len(ids) for _, ids in twice) == 2 * (len(encode.encoding.encode_ordinary("word " * 5000)) + 1)
    got = [str((i, [x for _, ids in sorted(p) for x in ids])) for i, p in parts.items()]
    assert sorted(got) == expected
    assert min(r.slot for r in ts.read_shards(spark, folder, 64, 10, first_slot=25).collect()) == 25


def test_empty_table(spark):
    common.prepare(spark)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ts.write_shards(docs, session.run_dir(spark, "test_shards"), ts.default_tokenizer()).count() == 0
