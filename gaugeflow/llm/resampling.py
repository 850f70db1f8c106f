"""Draw documents that resemble a target text collection.

Every run of one or two words of a text falls into one of a fixed number of
hash buckets.  How much more frequent a bucket is in the target than in the
documents gives its gain; the mean gain of a document's features is its weight.
A keyed draw number per document is added (the Gumbel form of sampling without
replacement), and the documents with the highest sums are drawn.

The exact ranks come from a parallel sort by regular sampling: sorted runs give
samples at regular places, the sorted samples give splitters, each segment
between two splitters is sorted by one task, and the row counts of the segments
before it turn places in a segment into ranks.

A NULL or empty text has no features and weight 0; it is never drawn as long as
a least number of words is asked for.  Repeated rows are documents of their own
and tie.  A NULL id draws its number from the empty text and ranks behind the
others with its score.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import map_batches, numbered, prepare, read, save, texts_of

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
DRAW_KEY = 7

# Lower-cases A-Z and blanks every other ASCII character but digits and letters.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SCORED = "doc_id long, n_words long, n_features long, weight long, score long"
_LAST_ID = 2**63 - 1


def _best_first() -> list[Column]:
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of up to ``LONGEST_RUN`` words."""
    words = text.translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found, following = [np.array(sums, np.int64)], [b" " + w for w in words]
    for length in range(1, LONGEST_RUN):
        # The checksum of a longer run goes on from that of the run without its last word.
        sums = list(map(crc32, islice(following, length, None), sums))
        found.append(np.array(sums, np.int64))
    return len(words), np.concatenate(found) % buckets


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in texts_of(batch):
                np.add.at(total, feature_buckets(text, buckets)[1], 1)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source frequency per bucket, one feature added to each."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def draw_number(doc_id: int | None, key: int = DRAW_KEY) -> int:
    """Thousandths of a standard Gumbel number that depends on the id and ``key`` alone."""
    head = int(hashlib.sha256(f"{key}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((head + 0.5) / 4294967296)))


def _scores(ids: list[int | None], texts: list[bytes], gains: np.ndarray, key: int) -> Iterator[tuple[int, ...]]:
    for doc_id, text in zip(ids, texts):
        n_words, found = feature_buckets(text, len(gains))
        weight = int(gains[found].sum()) // len(found) if len(found) else 0
        yield n_words, len(found), weight, weight + draw_number(doc_id, key)


def score_documents(docs: DataFrame, gains: np.ndarray, key: int = DRAW_KEY) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*_scores(batch.column(0).to_pylist(), texts_of(batch), gains, key))
        return pa.record_batch([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                               ["doc_id", "n_words", "n_features", "weight", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                   F.col("text").cast("string").alias("text")), score, _SCORED)


def _splitters(runs: DataFrame, segments: int) -> list[tuple[int, int | None]]:
    """Keys that cut the rows of sorted runs (one file each) into about equal segments.

    Every run gives ``segments`` keys at regular places.  One task sorts them:
    their number grows with the square of the segments, whose cube is the
    number of rows.
    """
    place = runs.select("score", "doc_id", F.col("_metadata.file_name").alias("run"),
                        F.col("_metadata.row_index").alias("row"))
    sizes = F.broadcast(place.groupBy("run").agg(F.count("*").alias("size")))
    regular = place.join(sizes, "run").where(
        F.floor((F.col("row") + 1) * segments / F.col("size")) > F.floor(F.col("row") * segments / F.col("size")))
    samples = save(regular.select("score", "doc_id").repartition(1).sortWithinPartitions(*_best_first()), "resampling")
    step = max(1, samples.count() // segments)
    chosen = samples.where((F.col("_metadata.row_index") + 1) % step == 0).orderBy(*_best_first()).collect()
    return [(r.score, r.doc_id) for r in chosen[:segments - 1]]


def ranked(scored: DataFrame) -> DataFrame:
    """``scored`` with its exact ``rank`` (1, 2, ...) by score, greatest first, ties to the smaller ``doc_id``."""
    segments = max(1, round(scored.count() ** (1 / 3)))
    runs = save(scored.coalesce(segments).sortWithinPartitions(*_best_first()), "resampling")
    splitters = _splitters(runs, segments)
    falling = np.array([-score for score, _ in splitters], np.int64)
    ids = np.array([_LAST_ID if i is None else i for _, i in splitters], np.int64)

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        keys = -score.to_numpy(np.int64)
        first, last = np.searchsorted(falling, keys, "left"), np.searchsorted(falling, keys, "right")
        for row in np.flatnonzero(first < last):
            first[row] += np.searchsorted(ids[first[row]:last[row]], doc_id[row], "right")
        return pd.Series(first)

    exchanged = runs.withColumn("segment", segment("score", F.coalesce("doc_id", F.lit(_LAST_ID)))).repartitionById(
        segments, F.col("segment")).sortWithinPartitions("segment", *_best_first())
    return numbered(exchanged, "resampling", "place").withColumn("rank", F.col("place") + 1).drop("place", "segment")


def draw(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
         key: int = DRAW_KEY) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is NULL for those not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = save(score_documents(docs, gains, key), "resampling")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    shown = ["doc_id", "n_features", "weight", "score"]
    return ranked(scored.where(eligible)).select(*shown, rank).unionByName(
        scored.where(~eligible).select(*shown, F.lit(None).cast("long").alias("rank")))


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
                    key: int = DRAW_KEY) -> DataFrame:
    """The drawn documents themselves, with all their columns.

    The texts are scored once more against the last drawn key, so none is
    shuffled.  Rows that repeat the last drawn id and text are all kept.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = save(score_documents(docs, gains, key), "resampling").where(F.col("n_words") >= least_words)
    last = ranked(scored).where(F.col("rank") == scored.count() * percent // 100).first()
    if last is None:
        return docs.limit(0)
    least = (-last.score, _LAST_ID if last.doc_id is None else last.doc_id)

    @F.pandas_udf("boolean")
    def is_drawn(doc_id: pd.Series, text: pd.Series) -> pd.Series:
        ids = [None if i == _LAST_ID else i for i in doc_id.tolist()]
        found = _scores(ids, [t.encode() for t in text], gains, key)
        return pd.Series([n_words >= least_words and (-score, i) <= least
                          for i, (n_words, _, _, score) in zip(doc_id.tolist(), found)])

    return docs.where(is_drawn(F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST_ID)),
                               F.coalesce(docs["text"].cast("string"), F.lit(""))))


def draw_job(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the whole ``documents`` table towards the ``benchmark`` texts."""
    prepare(spark)
    return draw(read(spark, root, "documents"), read(spark, root, "benchmark"))
