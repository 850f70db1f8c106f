"""Phrases whose words occur together more often than their parts explain.

Texts are split at punctuation into pieces, and pieces into words.  Counting
goes by prefix-free parsing: a piece is cut wherever the checksum of two
consecutive words triggers it, and both neighbours keep these two words.  Equal
text is so cut into equal chunks wherever it stands, and each distinct chunk is
searched for phrases only once, whatever its number of occurrences.  A phrase
inside the shared words counts for the chunk that ends with them.

Everything is counted per language.  A phrase's score is the least, over all
cuts of it in two, of ``1,000,000 * a * a / (l * r)`` with ``a``, ``l`` and
``r`` the occurrences of the phrase, its first part and its rest.

NULL and empty texts have no words; a NULL language is ``und``; repeated rows
count each time.  Columns other than ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, reduce
from itertools import compress, islice, repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.common import FILTER_BITS, marked, marks, prepare, read, save, texts_of

LONGEST_PHRASE = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
MOST_PHRASES = 2000
NO_LANGUAGE = "und"

# A chunk has about this many words, unless its piece ends before.
TRIGGER_EVERY = 32
# An odd factor that carries every bit of a checksum to the upper half of 64.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Distinct strings that a task adds up before it hands them on: some 100 MB.
HELD_STRINGS = 500_000
# Keys of phrases that a task adds up before it hands them on: some 50 MB.
HELD_KEYS = 2_000_000

# No UTF-8 text has this byte: it stands for the punctuation between pieces, and marks a chunk that starts a piece.
BREAK = b"\xff"
# Lower-cases A-Z and turns punctuation and line ends into breaks.
PIECE_BYTES = bytes(255 if b in b".,;:!?\n\v\f\r" else b for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, with a break after every piece."""
    return text.translate(PIECE_BYTES).replace(BREAK, b" \xff ").split() + [BREAK]


def chunks_of(text: bytes, overlap: int = LONGEST_PHRASE - 1, every: int = TRIGGER_EVERY) -> Iterator[bytes]:
    """The chunks of a text; see :func:`joined`."""
    return joined(words_of(text), overlap, every)


def joined(words: list[bytes], overlap: int, every: int) -> Iterator[bytes]:
    """The chunks of the words of a text, joined by spaces; one that starts a piece has a tab before it."""
    sums = np.array(list(map(crc32, words)), np.uint64)
    breaks = sums == crc32(BREAK)
    # Positions after the last of `overlap` words whose mixed checksum is a trigger.
    mixed = sums[:max(0, len(sums) - overlap + 1)].copy()
    whole = ~breaks[:len(mixed)]
    for k in range(1, overlap):
        mixed = mixed * SPREAD + sums[k:k + len(mixed)]
        whole &= ~breaks[k:k + len(mixed)]
    triggers = np.flatnonzero(whole & ((mixed * SPREAD >> np.uint64(32)) % np.uint64(every) == 0)) + overlap
    start, opens = 0, True
    for end in np.union1d(triggers, np.flatnonzero(breaks)).tolist():
        closes = words[end] == BREAK
        # The rest of a piece after a trigger at its end holds nothing new.
        if end > start + (0 if opens else overlap):
            yield (b"\t" if opens else b"") + b" ".join(words[start:end])
        start, opens = (end + 1, True) if closes else (end - overlap, False)


class Searched:
    """The words of some chunks, one after the other, and the phrases from each word on."""

    def __init__(self, chunks: list[bytes], overlap: int = LONGEST_PHRASE - 1) -> None:
        self.words = b" ".join(chunks).split()
        lengths = np.array([chunk.count(b" ") + 1 for chunk in chunks], np.int64)
        # Phrases that end within the words shared with the chunk before count there.
        shared = np.array([0 if chunk.startswith(b"\t") else overlap for chunk in chunks], np.int64)
        self.chunk = np.repeat(np.arange(len(chunks)), lengths)
        place = np.arange(len(self.words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.left, self.shared = lengths[self.chunk] - place, shared[self.chunk] - place

    def counts(self, size: int) -> np.ndarray:
        """Whether the phrase of ``size`` words from each word on counts for its chunk."""
        return (size <= self.left) & (size > self.shared)

    @cached_property
    def following(self) -> list[bytes]:
        return [b" " + word for word in self.words]

    def phrases(self, size: int, counts: np.ndarray) -> list[bytes]:
        """The phrases of ``size`` words from the words on that ``counts`` tells."""
        at = counts.tolist()
        parts = [compress(self.words, at), *(compress(self.following[k:], at) for k in range(1, size))]
        return list(reduce(lambda left, right: map(add, left, right), parts))

    def keys(self, lang: str) -> Iterator[np.ndarray]:
        """By size, keys of the phrases in ``lang`` from each word on; few different phrases have the same."""
        following = keys = np.fromiter(map(crc32, self.words, repeat(crc32(lang.encode()))), np.uint64, len(self.words))
        while True:
            yield keys
            following = np.append(following[1:], np.uint64(0))
            keys = (keys * SPREAD + following) * SPREAD
            keys ^= keys >> np.uint64(32)


def phrases_in(chunks: list[bytes], size: int, overlap: int = LONGEST_PHRASE - 1) -> tuple[list[bytes], np.ndarray]:
    """The phrases of ``size`` words that count for each chunk, and the position of its chunk for each."""
    searched = Searched(chunks, overlap)
    counts = searched.counts(size)
    return searched.phrases(size, counts), searched.chunk[counts]


def _both_marked(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether ``frequent`` marks the phrase from each word on and the one from the next word on."""
    may = marked(frequent, keys)
    return may & np.append(may[1:], False)


def _rows(counts: dict[str | None, Counter[bytes]]) -> pa.RecordBatch:
    langs = [lang for lang, strings in counts.items() for _ in range(len(strings))]
    strings = [s for each in counts.values() for s in each]
    return pa.record_batch([pa.array(langs, pa.string()), pa.array(strings, pa.binary()),
                            pa.array([n for each in counts.values() for n in each.values()], pa.int64())],
                           ["lang", "string", "n"])


def _added_up(df: DataFrame, count: Callable[[dict, pa.RecordBatch], None]) -> DataFrame:
    """``lang, string, n`` summed over what ``count(counts, batch)`` adds for every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str | None, Counter[bytes]] = {}
        for batch in batches:
            count(counts, batch)
            if sum(map(len, counts.values())) > HELD_STRINGS:
                yield _rows(counts)
                counts = {}
        if counts:
            yield _rows(counts)

    return df.mapInArrow(run, "lang string, string binary, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))


def chunk_counts(docs: DataFrame, overlap: int = LONGEST_PHRASE - 1, every: int = TRIGGER_EVERY) -> DataFrame:
    """The distinct chunks and words (``string``) of all texts per ``lang``, with their occurrences ``n``.

    A word has a break before it, and a break alone counts all words.
    """

    def parse(counts: dict, batch: pa.RecordBatch) -> None:
        of_batch: dict[str, Counter[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), texts_of(batch)):
            words = words_of(text)
            of_batch.setdefault(lang, Counter()).update(words)
            counts.setdefault(lang, Counter()).update(joined(words, overlap, every))
        for lang, words in of_batch.items():
            del words[BREAK]
            held = counts[lang]
            for word, n in words.items():
                held[BREAK + word] += n
            held[BREAK] += words.total()

    return _added_up(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                                 F.col("text").cast("string").alias("text")), parse)


def _searched(batch: pa.RecordBatch, overlap: int) -> Iterator[tuple[str, np.ndarray | None, Searched]]:
    """The chunks of a batch by language, with their occurrences.

    Chunks that occur once, nearly all, need no sum of their own; so each
    language comes in two parts, and this one has no occurrences.
    """
    groups: dict[tuple[str, bool], tuple[list[bytes], list[int]]] = {}
    for lang, string, n in zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)):
        strings, times = groups.setdefault((lang, n > 1), ([], []))
        strings.append(string)
        times.append(n)
    for (lang, repeated), (strings, times) in groups.items():
        yield lang, np.array(times, np.int64) if repeated else None, Searched(strings, overlap)


def _add_phrases(counts: dict, lang: str, times: np.ndarray | None, searched: Searched, size: int, at: np.ndarray) -> None:
    held, phrases = counts.setdefault(lang, Counter()), searched.phrases(size, at)
    if times is None:
        held.update(phrases)
    else:
        for phrase, occurrences in zip(phrases, times[searched.chunk[at]].tolist()):
            held[phrase] += occurrences


def _frequent_keys(chunks: DataFrame, size: int, overlap: int, least: int, parts: Broadcast) -> DataFrame:
    """``key`` of the phrases of ``size`` words that occur ``least`` times, and of few others.

    ``parts`` marks the keys of those one word shorter.
    """

    def add_up(held: list[tuple[np.ndarray, np.ndarray | None]]) -> Iterator[pa.RecordBatch]:
        once = [keys for keys, times in held if times is None]
        if once:
            keys, n = np.unique(np.concatenate(once), return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])
        for keys, times in held:
            if times is not None:
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for lang, times, searched in _searched(batch, overlap):
                shorter, keys = islice(searched.keys(lang), size - 2, size)
                at = searched.counts(size) & _both_marked(parts.value, shorter)
                held.append((keys[at], None if times is None else times[searched.chunk[at]]))
                n += len(held[-1][0])
            if n > HELD_KEYS:
                yield from add_up(held)
                held, n = [], 0
        yield from add_up(held)

    return chunks.mapInArrow(search, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


def phrase_counts(docs: DataFrame, longest: int = LONGEST_PHRASE, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, a``: the phrases of up to ``longest`` words with at least ``least`` occurrences ``a``.

    The empty phrase counts all words of a language.  A phrase is as frequent
    as ``least`` only if both its parts of one word less are.  So sizes are
    searched one after another, at first by keys, which are far cheaper to
    count than phrases: a table of fixed size marks the keys that are frequent.
    A wrong hit there costs a needless count and never a phrase, since the
    phrases themselves are counted at the end.
    """
    overlap = longest - 1
    parsed = save(chunk_counts(docs, overlap), "collocations")
    is_word = F.startswith("string", F.lit(bytearray(BREAK)))
    chunks = parsed.where(~is_word)

    def frequent(level: DataFrame, key: Column) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(marks(level, key.bitwiseAND(F.lit(FILTER_BITS - 1))))

    def phrases(counts: DataFrame, string: Column) -> DataFrame:
        return save(counts.select("lang", string.cast("string").alias("phrase"), F.col("n").alias("a")).where(
            (F.col("a") >= least) | (F.col("phrase") == "")), "collocations")

    words = phrases(parsed.where(is_word), F.expr("substring(string, 2)"))
    if longest == 1:
        return words
    tables = [frequent(words, F.crc32(F.concat("lang", "phrase")))]
    for size in range(2, longest):
        tables.append(frequent(save(_frequent_keys(chunks, size, overlap, least, tables[-1]), "collocations"), F.col("key")))

    def count_phrases(counts: dict, batch: pa.RecordBatch) -> None:
        for lang, times, searched in _searched(batch, overlap):
            for size, (keys, table) in enumerate(zip(searched.keys(lang), tables), 1):
                if size > 1:
                    _add_phrases(counts, lang, times, searched, size, searched.counts(size) & marked(table.value, keys))
            _add_phrases(counts, lang, times, searched, longest, searched.counts(longest) & _both_marked(table.value, keys))

    return words.unionByName(phrases(_added_up(chunks, count_phrases), F.col("string")))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(15,0)")


def collocations(docs: DataFrame, longest: int = LONGEST_PHRASE, least: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases of 2 to ``longest`` words with at least ``least`` occurrences take
    part.  One whose words lie inside a longer one is left out when the longer
    one has at least ``covered_percent`` of its occurrences.  Equal scores go by
    occurrences, then by the phrase.
    """
    frequent = phrase_counts(docs, longest, least)
    words = frequent.where("phrase = ''").select("lang", F.col("a").alias("n"))
    counts = frequent.where("phrase <> ''")
    candidates = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))
    longer = (candidates.where(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    telling = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    cuts = telling.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    both = (parts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]))
    # Whole-number division of decimals is exact where 64 bits are too few.
    exact = both.select("lang", "phrase", "a", "k", "l", "r", (_exact("a") * _exact("a") * 1_000_000).alias("over"),
                        (_exact("l") * _exact("r")).alias("under")).withColumn("score", F.expr("over div under"))
    scored = exact.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return top.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                          "n", "cut.score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of the whole ``documents`` table."""
    prepare(spark)
    return collocations(read(spark, root, "documents"))
