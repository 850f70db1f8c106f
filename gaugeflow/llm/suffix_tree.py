"""Language-model scores from probabilistic suffix trees.

One tree predicts the next letter of a word from up to five letters before
it, another the next word of a text from up to two words before it.  A
sequence of symbols enters a tree when it occurs at least twice, and a context
is kept when its next symbols diverge from what its own suffix predicts by
more than chance explains; its distribution is smoothed by that suffix's.
Single words are smoothed by the letters' prediction, which alone stands for
unseen ones.  Letters are therefore counted once per distinct word: they have
to predict new words.  A text's probability is the product of its words'.

The trees grow with the texts, so they are stored tables.  Each sequence has
one value there, made so that the sum over all sequences of a text is the log
probability of the text.  Sequences are counted and looked up in buckets of
their hashes: a task packs what it has for a bucket into one row.  The values
of the most frequent sequences are added up where the texts are, and sequences
without a value are left out there, so that few have to be looked up.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import FILTER_BITS, map_batches, marked, marks, prepare, read, save, saved_for_now, texts_of

# Symbols of the longest sequences: the predicted one and those before it.
LETTERS, WORDS = 6, 3
LEAST_COUNT = 2
DISCOUNT = 0.7
END_OF_TEXT = b"\n"
HELD_WORDS = 500_000
SUMS = ("value", "base", "known", "tokens")
# Sequences in a bucket, and those packed at once by a task.
BUCKET_SEQUENCES, PACKED = 2_000_000, 4_000_000
# Sequences whose values every task has at hand: some 8 MB.
HELD_VALUES = 200_000
# Texts are looked up in so many parts, one after the other: what has to be moved at once is a part of it.
PARTS = 4

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Symbols of some items one after the other, each item between two end symbols, and the items' sizes with both.
Symbols = tuple[np.ndarray, np.ndarray]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word binary, n, seen)``: occurrences in the ``training`` texts and in all, with one end token per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = Counter(), Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            for training, words in enumerate(held):
                n = pa.array(list(words.values()), pa.int64())
                yield pa.record_batch([pa.array(list(words), pa.binary()), n if training else pa.array(np.zeros(len(n), np.int64)), n],
                                      ["word", "n", "seen"])
                words.clear()

        for batch in batches:
            for text, training in zip(texts_of(batch), batch.column("training").to_pylist()):
                held[training].update(text.lower().split())
                held[training][END_OF_TEXT] += 1
            if len(held[0]) + len(held[1]) > HELD_WORDS:
                yield from flush()
        yield from flush()

    return docs.select("text", "training").mapInArrow(count, "word binary, n long, seen long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def symbols_of_texts(batch: pa.RecordBatch) -> Symbols:
    places: defaultdict[bytes, int] = defaultdict(itertools.count(1).__next__, {END_OF_TEXT: 0})
    at, sizes = [], []
    for text in texts_of(batch):
        words = text.lower().split()
        at.append(0)
        at.extend(map(places.__getitem__, words))
        at.append(0)
        sizes.append(len(words) + 2)
    return np.fromiter(map(word_key, places), np.uint64, len(places))[np.array(at, np.int64)], np.array(sizes, np.int64)


def symbols_of_words(batch: pa.RecordBatch) -> Symbols:
    words = batch.column("word").to_pylist()
    letters = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8)
    return (letters.astype(np.uint64) + np.uint64(1)) * _FACTOR, np.fromiter(map(len, words), np.int64, len(words)) + 2


def sequences(symbols: Symbols, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By length: place of the last symbol, and keys of the sequence, of it without its last and without its first symbol."""
    own, sizes = symbols
    place = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = own
    for length in range(1, longest + 1):
        at = np.flatnonzero(place >= max(1, length - 1))
        if length == 1:
            yield at, keys[at], np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
            continue
        longer = np.zeros_like(keys)
        mixed = (keys[at - 1] ^ (keys[at - 1] >> np.uint64(29))) * _FACTOR
        longer[at] = (mixed ^ (mixed >> np.uint64(32))) * _FACTOR + own[at]
        yield at, longer[at], keys[at - 1], keys[at]
        keys = longer


def _packed(keys: np.ndarray, bits: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Bucket (the first ``bits`` of the keys), keys and columns of each bucket, for sorted keys."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    edges = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    for bucket, (start, end) in enumerate(itertools.pairwise(edges)):
        if end > start:
            yield bucket, *(c[start:end].tobytes() for c in (keys, *columns))


def bucket_bits(n: int | None) -> int:
    """So many that a bucket of ``n`` sequences is of bounded size."""
    return max(1, math.ceil(math.log2(max(n or 0, 1) / BUCKET_SEQUENCES)))


def _chunks(batches: Iterator[pa.RecordBatch], symbols_of: Callable, longest: int) -> Iterator[tuple[Symbols, np.ndarray]]:
    """Symbols of many batches together, and the ``row`` of each item."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((*symbols_of(batch), batch.column("row").to_numpy()))
            n += len(held[-1][0]) * longest
        if n > PACKED:
            yield (np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])), np.concatenate([h[2] for h in held])
            held, n = [], 0
    if held:
        yield (np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])), np.concatenate([h[2] for h in held])


def _key_marks(sequences: DataFrame) -> Broadcast:
    """Bits that tell which keys may be in ``sequences``; see :func:`marked`."""
    return sequences.sparkSession.sparkContext.broadcast(marks(sequences, F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))))


def count_sequences(items: DataFrame, symbols_of: Callable, lengths: range, bits: int, often: Broadcast | None = None) -> DataFrame:
    """``(length, key, before, shorter, n)`` of all sequences of these lengths that occur often enough.

    ``often`` marks those one symbol shorter that do: no other can be a part
    of one.  Longer sequences need not be counted then.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, _ in _chunks(batches, symbols_of, lengths[-1]):
            for length, (_, keys, before, shorter) in enumerate(sequences(symbols, lengths[-1]), 1):
                if length not in lengths:
                    continue
                if often is not None:
                    may = marked(often.value, before) & marked(often.value, shorter)
                    keys, before, shorter = keys[may], before[may], shorter[may]
                distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
                rows = list(_packed(distinct, bits, before[first], shorter[first], n.astype(np.uint32)))
                if rows:
                    yield pa.record_batch([pa.array([length] * len(rows), pa.int32()), *map(pa.array, zip(*rows))],
                                          ["length", "bucket", "keys", "before", "shorter", "n"])

    def add_up(table: pa.Table) -> pa.Table:
        keys, before, shorter = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("keys", "before", "shorter"))
        n = np.frombuffer(b"".join(table.column("n").to_pylist()), np.uint32)
        distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.bincount(at, n).astype(np.int64)
        often = sums >= LEAST_COUNT
        first = first[often]
        return pa.table({"length": np.full(len(first), table.column("length")[0].as_py(), np.int32), "key": distinct[often],
                         "before": before[first], "shorter": shorter[first], "n": sums[often]})

    return items.mapInArrow(pack, "length int, bucket long, keys binary, before binary, shorter binary, n binary").groupBy(
        "length", "bucket").applyInArrow(add_up, "length int, key long, before long, shorter long, n long")


def grow(found: DataFrame, known: DataFrame, lengths: range, save_values: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(key, n, value)`` of a tree: ``known`` has ``(key, n, chance)`` of the sequences one symbol shorter than the first length."""
    values = known.select("key", "n", F.log10("chance").alias("value"))
    own = (F.col("n") - DISCOUNT) / F.col("total")
    with saved_for_now(found.sparkSession, "suffix_tree") as hold:
        for length in lengths:
            with saved_for_now(found.sparkSession, "suffix_tree") as hold_rows:
                rows = hold_rows(found.where(F.col("length") == length)
                                 .join(known.select(F.col("key").alias("before"), F.col("n").alias("total")), "before")
                                 .join(known.select(F.col("key").alias("shorter"), F.col("chance").alias("less")), "shorter")
                                 .select("key", "before", "n", "total", "less"))
                left = rows.groupBy("before").agg((1 - F.sum(own)).alias("left"))
                gain = F.sum(F.col("n") * F.log(own / F.col("less") + F.col("left"))) + (
                    F.first("total") - F.sum("n")) * F.log(F.first("left"))
                kept = hold(rows.join(left, "before").groupBy("before").agg(
                    gain.alias("gain"), F.count("*").alias("nexts"), F.first("left").alias("left"))
                    .where("gain > nexts + 5").select("before", "left"))
                known = hold(rows.join(kept, "before", "left").select(
                    "key", "n", F.when(F.col("left").isNull(), F.col("less")).otherwise(
                        own + F.col("left") * F.col("less")).alias("chance"), "less", "left"))
            values = values.unionByName(kept.select(F.col("before").alias("key"), F.lit(0).cast("long").alias("n"), F.log10("left").alias("value"))).unionByName(
                known.where("left is not null").select("key", "n", F.log10(F.col("chance") / F.col("left") / F.col("less")).alias("value")))
        return save_values(values.groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value")))


def _by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys in order and the ``SUMS`` of each, with zeros for a last one that stands for all others."""
    order = np.argsort(table.column("key").to_numpy())
    return (np.append(table.column("key").to_numpy()[order], 0),
            np.array([np.append(table.column(c).to_numpy()[order], 0.0) for c in SUMS]))


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = np.searchsorted(known[:-1], keys)
    at[known[at] != keys] = len(known) - 1
    return at


def _place_type(n: int) -> type:
    """The smaller type for places among ``n`` items."""
    return np.uint16 if n <= 1 << 16 else np.uint32


def _added(items: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.array([np.bincount(items, column, minlength=n) for column in values], np.float64)


def add_values(items: DataFrame, symbols_of: Callable, longest: int, bits: int, values: DataFrame, parts: int = 1) -> DataFrame:
    """``row`` of each item with the sums of the columns ``SUMS`` of ``values`` (``key``, ``n``, ...) over its sequences."""
    often = items.sparkSession.sparkContext.broadcast(_by_key(values.orderBy(F.desc("n"), "key").limit(HELD_VALUES).toArrow()))
    there = _key_marks(values)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, columns = often.value
        for symbols, rows in _chunks(batches, symbols_of, longest):
            item = np.repeat(np.arange(len(rows), dtype=np.uint32), symbols[1])
            sums = np.zeros((len(SUMS), len(rows)))
            for at, keys, _, _ in sequences(symbols, longest):
                valued = marked(there.value, keys)
                keys, of = keys[valued], item[at[valued]]
                places = _places(known, keys.view(np.int64))
                sums += _added(of, columns[:, places], len(rows))
                rare = places == len(known) - 1
                keys, of = keys[rare], of[rare]
                order = np.argsort(keys)
                packed = []
                for bucket, own, part in _packed(keys[order], bits, of[order]):
                    present, part = np.unique(np.frombuffer(part, np.uint32), return_inverse=True)
                    packed.append((bucket, own, part.astype(_place_type(len(present))).tobytes(), rows[present].tobytes(), b""))
                if packed:
                    yield pa.record_batch([*map(pa.array, zip(*packed))], ["bucket", "keys", "items", "rows", "sums"])
            bucket = int((rows[:1].astype(np.uint64) * _FACTOR >> np.uint64(64 - bits))[0])
            yield pa.record_batch([*map(pa.array, ([bucket], [b""], [b""], [rows.tobytes()], [sums.tobytes()]))],
                                  ["bucket", "keys", "items", "rows", "sums"])

    def look_up(packed: pa.Table, table: pa.Table) -> pa.Table:
        known, columns = _by_key(table)
        rows, sums = [np.empty(0, np.int64)], [np.empty((len(SUMS), 0))]
        for keys, items, of, added in zip(*(packed.column(c) for c in ("keys", "items", "rows", "sums"))):
            keys, of, added = (np.frombuffer(value.as_py(), kind) for value, kind in (
                (keys, np.int64), (of, np.int64), (added, np.float64)))
            items = np.frombuffer(items.as_py(), _place_type(len(of)))
            rows.append(of)
            sums.append(added.reshape(len(SUMS), -1) if len(added) else _added(items, columns[:, _places(known, keys)], len(of)))
        distinct, at = np.unique(np.concatenate(rows), return_inverse=True)
        return pa.table({"row": distinct, **dict(zip(SUMS, _added(at, np.concatenate(sums, axis=1), len(distinct))))})

    buckets = values.select("key", *SUMS, F.shiftrightunsigned("key", 64 - bits).alias("bucket")).groupBy("bucket")

    def sums_of(some: DataFrame) -> DataFrame:
        packed = some.mapInArrow(pack, "bucket long, keys binary, items binary, rows binary, sums binary").groupBy("bucket")
        return packed.cogroup(buckets).applyInArrow(look_up, "row long, " + ", ".join(f"{c} double" for c in SUMS)).groupBy(
            "row").agg(*[F.sum(c).alias(c) for c in SUMS])

    return reduce(DataFrame.unionByName, [save(sums_of(items.where(F.pmod("row", F.lit(parts)) == part)), "suffix_tree")
                                          for part in range(parts)])


def score_letters(words: DataFrame) -> DataFrame:
    """``(row, letters)``: log10 probability of each word (``row``, ``word``, ``n``) by its letters; those with ``n`` train."""
    spark, training = words.sparkSession, words.where("n > 0")
    letters = training.agg(F.sum(F.length("word") + 1)).first()[0] or 1
    start = spark.createDataFrame([(0, letters, 1 / 256)], "key long, n long, chance double")
    found = save(count_sequences(training, symbols_of_words, range(1, LETTERS + 1), bucket_bits(letters)), "suffix_tree")
    values = grow(found, start, range(1, LETTERS + 1), partial(save, job="suffix_tree"))
    each = values.where("key = 0").first().value
    most = words.agg(F.sum(F.length("word") + 1)).first()[0]
    sums = add_values(words, symbols_of_words, LETTERS, bucket_bits(LETTERS * (most or 0)), values.select(
        "key", "n", "value", *[F.lit(0.0).alias(c) for c in SUMS[1:]]))
    return words.select("row", (F.length("word") + 1).alias("size")).join(sums, "row", "left").select(
        "row", (F.coalesce("value", F.lit(0.0)) + F.col("size") * each).alias("letters"))


def _with_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.fromiter(map(word_key, batch.column("word").to_pylist()), np.uint64, batch.num_rows).astype(np.int64)
    return pa.record_batch([pa.array(keys), *batch.columns], ["row", *batch.schema.names])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all texts of ``docs`` (``doc_id``, ``text``), learning from those where ``training`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: log10 probabilities of the text by word frequencies (half a count
    added) and by the suffix trees.  NULL and empty texts are an end token
    alone.  Without training texts every letter is equally likely.
    """
    docs = save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"),
                            F.coalesce(training, F.lit(False)).alias("training")), "suffix_tree")
    words = save(map_batches(count_words(docs), _with_keys, "row long, word binary, n long, seen long"), "suffix_tree")
    total, distinct, seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.sum("seen")).first()
    # Weight of the letters' prediction against the counts: one for each distinct word.
    unseen = max(distinct, 1)
    with saved_for_now(docs.sparkSession, "suffix_tree") as hold:
        known = hold(words.join(score_letters(words), "row").select(F.col("row").alias("key"), "n", (
            (F.col("n") + unseen * F.pow(F.lit(10.0), "letters")) / (total + unseen)).alias("chance")))
        levels = [known]
        for length in range(2, WORDS + 1):
            often = _key_marks(levels[-1].where(F.col("n") >= LEAST_COUNT))
            levels.append(hold(count_sequences(docs.where("training"), symbols_of_texts, range(length, length + 1),
                                               bucket_bits(total), often)))
        tree = grow(reduce(DataFrame.unionByName, levels[1:]), known, range(2, WORDS + 1), hold)
        values = save(tree.join(known.select(
            "key", F.log10(F.col("n") + 0.5).alias("base"), (F.col("n") > 0).cast("double").alias("known"),
            F.lit(1.0).alias("tokens")), "key", "left").na.fill(0.0), "suffix_tree")
    sums = add_values(docs, symbols_of_texts, WORDS, bucket_bits(WORDS * (seen or 0)), values, PARTS)
    least = math.log10(total + 0.5 * (distinct + 1))
    return docs.drop("text").join(sums, "row").select(
        "doc_id", (~F.col("training")).alias("held_out"), F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * least).alias("base_score"), F.col("value").alias("score"))


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a fifth of the ids is held out of training."""
    prepare(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read(spark, root, "documents"), ~held_out)
