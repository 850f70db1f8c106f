"""Packing: whole-text encoding, exact round trip, gapless sequences and their number."""

from __future__ import annotations

import bisect
import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from gaugeflow.llm import common, packing as pk

TEXTS = [(1, "Hello WORLD, it's  two  spaces"), (2, None), (3, ""), (4, " lead and trail "), (5, "é\nü  \n\nx\0y z\x1cw　v É"),
         (6, "word " * 5000), (6, "word " * 5000), (None, "no id"), (8, "a b c  d " + "x" * 200), (9, "<|endoftext|> H̱ ΣΑΣ")]


def plain_encoder():
    tokenizer = Tokenizer.from_file(pk.default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_words_encode_as_in_the_whole_text(spark, data_dir):
    with open(pk.default_tokenizer(), encoding="utf-8") as file:
        encode = pk.WordEncoder(file.read())
    plain = plain_encoder()
    stored = [r.text for r in common.read(spark, os.path.join(data_dir, "sf0.001"), "documents").collect()]
    odd = ["naïve, É. É. e\u0301, word?! word... 'sample don't. a.b U.S. ß ŉ ǅ x\u0301. ªb, 日本。 Ωmega, \u00a0end", "¡Hola! ¿qué? (Was), \"so\"."]
    texts = [t or "" for _, t in TEXTS] + odd + stored
    for _ in range(2):
        assert [unpack(ids) + [0] for ids in encode(texts)] == [plain(t) for t in texts]


def test_fullest_combination_is_the_fullest():
    draw = random.Random(1)
    for _ in range(200):
        pieces = [draw.randrange(1, 40) for _ in range(draw.randrange(1, 9))]
        room = draw.randrange(0, 80)
        best = max(sum(c) for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n) if sum(c) <= room)
        chosen = pk.fullest(room, {p: pieces.count(p) for p in pieces})
        assert sum(length * n for length, n in chosen.items()) == best
        assert all(n <= pieces.count(length) for length, n in chosen.items())


def best_fit(counts, size):
    """Sequences that best-fit decreasing needs."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect.bisect_left(rooms, length)
            room = (rooms.pop(at) if at < len(rooms) else size) - length
            bisect.insort(rooms, room)
    return len(rooms)


def test_combinations_use_every_piece_and_few_sequences():
    draw = random.Random(2)
    counts = {length: draw.randrange(1, 50) for length in range(1, 2049, 3)}
    used, sequences = dict.fromkeys(counts, 0), 0
    for uses, chosen in pk.combinations(counts):
        assert sum(length * n for length, n in chosen.items()) <= 2048
        sequences += uses
        for length, n in chosen.items():
            used[length] += uses * n
    assert used == counts
    assert sequences <= best_fit(counts, 2048)
    # With enough short pieces nothing but the last sequence has room.
    counts = {length: 1 + 90_000 // length ** 2 for length in range(1, 2049)}
    needed = -(-sum(length * n for length, n in counts.items()) // 2048)
    assert sum(uses for uses, _ in pk.combinations(counts)) <= max(needed, sum(n for length, n in counts.items() if length > 1024))


def test_round_trip(spark):
    common.prepare(spark)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS length", "3 AS piece")
    sequences = pk.pack_documents(docs.repartition(3), pk.default_tokenizer(), 64).collect()
    parts, plain = {}, plain_encoder()
    for row in sequences:
        ids, at = unpack(row.ids), 0
        assert len(ids) == row.n_tokens <= 64
        for piece in row.pieces:
            assert piece.offset == at and piece.start == 64 * piece.piece
            parts.setdefault((piece.doc_id, piece.start), []).append(ids[at:at + piece.length])
            at += piece.length
        assert at == len(ids)
    expected = {}
    for doc_id, text in TEXTS:
        ids = plain(text)
        for start in range(0, len(ids), 64):
            expected.setdefault((doc_id, start), []).append(ids[start:start + 64])
    assert parts == expected
    assert len(sequences) == -(-sum(len(plain(t)) for _, t in TEXTS) // 64)


def test_empty_table(spark):
    common.prepare(spark)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pk.pack_documents(docs, pk.default_tokenizer()).count() == 0
