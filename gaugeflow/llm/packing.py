"""Pack documents into as few training sequences of fixed length as possible.

A text is encoded and cut only where it is longer than a sequence.  The pieces
are then packed by minimum bin slack: each sequence starts with the longest
piece left, and a subset-sum over a bit set of the lengths still available finds
the combination that fills it best.  Pieces of one length are interchangeable,
so a combination is used for as many sequences as the remaining counts allow.
The packing therefore needs the number of pieces per length only, never more
numbers than a sequence has tokens, whatever the size of the corpus.

To carry it out, Spark sorts the pieces by length; each combination owns ranges
of that order, and a piece finds its sequence and place from its number.

A NULL or empty text is a piece of the end id alone.  Repeated rows and rows
without an id are packed like any other.  Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeflow.llm.common import numbered, prepare, read, save

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END = np.zeros(1, "<u4").tobytes()

# Words whose ids a Python worker remembers, and the longest such word: some 200 MB.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 40

MARKS = ".,;:!?"
WORD_END = "</w>"


class WordEncoder:
    """Texts to little-endian 32-bit ids, word by word, each new word once.

    For tokenizers that drop white space, tell runs of letters from marks and
    close every run with a token that ends in ``</w>``.  New words of Latin
    letters, nearly all there are, are encoded together without the pattern
    that finds runs in a text; the token ends tell them apart again.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.letters = Tokenizer.from_str(json.dumps({**json.loads(tokenizer), "added_tokens": [], "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, to_bytes]}}))
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _learn_letters(self, words: list[str]) -> None:
        ids = np.array(self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
        packed = ids.tobytes()
        self.known.update(zip(words, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def _learn(self, words: set[str]) -> None:
        letters, others, marked = set(), set(), {}
        for word in words:
            body = word.rstrip(MARKS)
            if not body.isalpha() or max(body) > "\u024f":
                others.add(word)
                continue
            letters.add(body)
            if body != word:
                marked[word] = body, word[len(body):]
                others.add(word[len(body):])
        letters, others = list(letters.difference(self.known)), list(others.difference(self.known))
        if letters:
            self._learn_letters(letters)
        if others:
            found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            self.known.update(zip(others, (np.array(e.ids, "<u4").tobytes() for e in found)))
        for word, (body, marks) in marked.items():
            self.known[word] = self.known[body] + self.known[marks]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words, ends = [], [0]
        for text in texts:
            words += text.replace("\n", " ").split(" ")
            ends.append(len(words))
        found = list(map(self.known.get, words))
        unknown = [at for at, ids in enumerate(found) if ids is None]
        new = {words[at] for at in unknown}
        self._learn(new)
        for at in unknown:
            found[at] = self.known[words[at]]
        ids = [b"".join(found[start:end]) for start, end in pairwise(ends)]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                self.known.pop(word, None)
                self.known.pop(word.rstrip(MARKS), None)
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer)


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encoded documents, each with an end id, in pieces of at most ``length`` ids.

    Columns ``doc_id, piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (little-endian 32-bit).
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, size = _encoder(model.value), 4 * length
        for batch in batches:
            rows = []
            texts = encode([text or "" for text in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                ids += END
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            if rows:
                doc_ids, pieces, starts, lengths, parts = zip(*rows)
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()),
                                       pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                                       pa.array(parts, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(room: int, counts: dict[int, int]) -> Counter[int]:
    """The available lengths that fill ``room`` best, long ones first: ``{length: copies}``.

    Bit ``n`` of ``reached`` is set when some of the lengths seen so far add up
    to ``n``.  Copies of a length are tried in doubling packets.
    """
    reached, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        copies, packet = min(counts[length], room // length), 1
        while copies:
            packet = min(packet, copies)
            steps.append((length, packet, reached))
            reached |= reached << length * packet & within
            copies, packet = copies - packet, 2 * packet
        if reached >> room:
            break
    left, chosen = reached.bit_length() - 1, Counter()
    for length, packet, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] += packet
            left -= length * packet
    return chosen


def combinations(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, dict[int, int]]]:
    """``(sequences, {length: copies in each})`` until every piece is packed."""
    left = {length: n for length, n in counts.items() if n}
    while left:
        longest = max(left)
        others = {length: n - (length == longest) for length, n in left.items() if n > (length == longest)}
        chosen = fullest(size - longest, others) + Counter([longest])
        uses = min(left[length] // copies for length, copies in chosen.items())
        yield uses, dict(chosen)
        for length, copies in chosen.items():
            left[length] -= uses * copies
            if not left[length]:
                del left[length]


def _places(counts: dict[int, int], size: int) -> np.ndarray:
    """Ranges of pieces numbered by length: first number, first sequence, copies in each, offset of the first."""
    at, number = {}, 0
    for length in sorted(counts):
        at[length], number = number, number + counts[length]
    rows, sequence = [], 0
    for uses, chosen in combinations(counts, size):
        offset = 0
        for length, copies in chosen.items():
            rows.append((at[length], sequence, copies, offset))
            at[length] += uses * copies
            offset += length * copies
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; needs ``doc_id``, ``piece`` and ``length``.

    ``pieces`` should be a written table: it is read for its lengths, for the
    bounds of the sort and for the sort.  Whole rows are sorted, so leave out
    ids that are not needed.
    """
    counts = dict(pieces.groupBy("length").count().collect())
    by_length = ["length", "doc_id", "piece"]
    ordered = numbered(pieces.repartitionByRange(*by_length).sortWithinPartitions(*by_length), "packing", "_number")
    first, sequence, copies, offset = _places(counts, size)

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series, length: pd.Series) -> pd.DataFrame:
        numbers = number.to_numpy()
        at = np.searchsorted(first, numbers, "right") - 1
        uses, copy = np.divmod(numbers - first[at], copies[at])
        return pd.DataFrame({"sequence_id": sequence[at] + uses, "offset": offset[at] + copy * length.to_numpy()})

    return ordered.withColumn("_place", place("_number", "length")).select(*pieces.columns, "_place.*")


def _joined(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packed sequences: ``sequence_id, n_tokens, ids`` (little-endian 32-bit) and the ``pieces`` in each."""
    placed = place_pieces(save(cut_pieces(docs, tokenizer, length), "packing"), length)
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select(
        "sequence_id", "n_tokens", _joined(F.col("parts")).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table lies, with a checksum of its ids."""
    prepare(spark)
    pieces = cut_pieces(read(spark, root, "documents"), default_tokenizer())
    placed = place_pieces(save(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "packing"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
