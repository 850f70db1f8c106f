"""Near-duplicate documents: MinHash bands, verification on full shingle sets, connected components.

1. One pass over the texts computes each document's shingle-set size, a
   128-bit digest of the set and one key per band of universal-hash minima.
2. Documents with equal sets form a class; only its smallest id goes on.
3. Classes sharing a band key are compared on their full sets, inside one
   task per key.  A key shared by very many classes is cut into blocks, and
   every pair of blocks is one task, so no comparison is dropped and no task
   holds more than two blocks.  Only links that join two groups are emitted.
4. Links become components by alternating large-star and small-star.  The
   first bands settle most groups; the rest only look at keys whose
   documents are still in different components.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import map_batches, may_be_in, prepare, read, save, texts_of
from gaugeflow.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
# Minima per band, and how likely two documents at the threshold may share no band: 20 bands for 85 %, 32 for 80 %.
ROWS, MISSED = 6, 8e-5
FIRST_BANDS = 4
# Shingles held by one block of documents that share a band key (8 bytes each).
BLOCK_SHINGLES = 1_000_000

_rng = np.random.default_rng(20240917)
_WORD_FACTORS = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_hashes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of the universal hashes, one per minimum of the bands that a threshold needs."""
    bands = math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.999) ** ROWS))
    rng = np.random.default_rng(20240918)
    factors = rng.integers(1, 2**63, bands * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[:, None], rng.integers(1, 2**63, bands * ROWS, dtype=np.uint64)[:, None]


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text (A-Z folded, words split at white space)."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        mixed += hashed[i:i + n] * factor
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def band_keys(shingles: np.ndarray, hashes: tuple[np.ndarray, np.ndarray]) -> list[int]:
    """One 64-bit key per band: the hash of its minima over the set."""
    factors, offsets = hashes
    minima = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[None, start:start + 2048] * factors
        part += offsets
        np.minimum(minima, part.min(axis=1), out=minima)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63 for i, band in enumerate(minima.reshape(-1, ROWS))]


def _fingerprint(batch: pa.RecordBatch, hashes: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    sizes, digests, keys = [], [], []
    for text in texts_of(batch):
        found = shingle_set(text)
        sizes.append(len(found))
        digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
        keys.append(band_keys(found, hashes) if len(found) else None)
    return pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                            pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])


def _sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [shingle_set(t).tobytes() for t in texts_of(batch)]
    return pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], ["rep", "shingles"])


def link_group(ids: list[int], sets: list[np.ndarray], labels: list[int], sides: list[int],
               cross: bool, percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that join groups among documents sharing a band key, each confirmed on the full sets.

    ``labels`` are components known already.  With ``cross``, only pairs from
    different ``sides`` are compared.  The group is searched from its most
    typical document on: each document reached is compared only with those
    not reached yet, so many copies of one text take few comparisons each.
    Intersections are counted on bit sets over the shingles of the group.
    """
    joined, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    sizes = [len(s) for s in sets]
    bits, typical, start = [], [], 0
    for size in sizes:
        own = where[start:start + size]
        row = np.zeros(int(shared.sum()), np.uint8)
        row[place[own[shared[own]]]] = 1
        bits.append(int.from_bytes(np.packbits(row).tobytes(), "big"))
        typical.append(-counts[own].mean())
        start += size
    fellows = defaultdict(list)
    for i, label in enumerate(labels):
        fellows[label].append(i)
    # Ordered by size: those that can be similar to a document lie together.
    left = sorted(range(len(ids)), key=sizes.__getitem__)
    reached, links = set(), []
    for first in sorted(range(len(ids)), key=typical.__getitem__):
        if first in reached:
            continue
        reached.update(fellows[labels[first]])
        waiting = sorted((typical[i], i) for i in fellows[labels[first]])
        while waiting:
            j = heappop(waiting)[1]
            left = [i for i in left if i not in reached]
            if not left:
                return links
            low = bisect_left(left, percent * sizes[j], key=lambda i: 100 * sizes[i])
            high = bisect_right(left, 100 * sizes[j], key=lambda i: percent * sizes[i])
            for i in left[low:high]:
                if i in reached or cross and sides[i] == sides[j]:
                    continue
                both = (bits[i] & bits[j]).bit_count()
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    links.append((ids[i], ids[j]))
                    for k in fellows[labels[i]]:
                        reached.add(k)
                        heappush(waiting, (typical[k], k))
    return links


def _link_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by group; each group is compared when it is complete."""

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        ids, labels, sides, sets = zip(*rows)
        links = link_group(list(ids), [np.frombuffer(s, np.uint64) for s in sets], list(labels), list(sides),
                           current[1] != current[2], percent)
        return pa.record_batch([pa.array([x[0] for x in links], pa.int64()),
                                pa.array([x[1] for x in links], pa.int64())], ["a", "b"])

    current, rows = None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("key", "lo", "hi", "rep", "label", "side", "shingles")]
        for key, lo, hi, *row in zip(*columns):
            if (key, lo, hi) != current:
                if len(rows) > 1:
                    yield flush(rows)
                current, rows = (key, lo, hi), []
            rows.append(tuple(row))
    if len(rows) > 1:
        yield flush(rows)


def _groups(members: DataFrame) -> DataFrame:
    """Block pairs in which each member is compared: ``(key, lo, hi, rep, label, side)``.

    ``members`` are ``(key, rep, n_shingles, label)``.  Keys whose members are
    one component already, and keys with the same members as another, are
    left out.
    """
    keys = members.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("total"),
        F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("print"),
        F.min("label").alias("lo"), F.max("label").alias("hi")).where("n > 1 and lo <> hi")
    keys = keys.groupBy("n", "total", "print").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    cut = members.join(keys, "key").withColumn("side", F.pmod(F.xxhash64("rep", F.lit(7)), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cut.select("key", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"),
                      "rep", "label", "side")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their 5-word shingle sets have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id
    reachable and ``kept`` marks that document.  A text of fewer words is one
    shingle.  NULL, empty and white-space texts have no shingles and are
    linked with nothing.  Rows repeating an id share its component.  A row
    without an id can't stand for others: it gets the component of the
    documents equal to it, or NULL, and is not kept if there is one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hashes = band_hashes(percent)
    prints = save(map_batches(docs, lambda batch: _fingerprint(batch, hashes),
                              "doc_id long, n_shingles long, digest binary, bands array<long>"), "near_dedup")
    classes = save(prints.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "near_dedup")
    bands = classes.select("rep", "n_shingles", F.posexplode("bands").alias("band", "key"))
    keys = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = save(bands.join(keys, "key"), "near_dedup")
    # The few sets computed besides find no member to join.
    wanted = docs.where("doc_id is not null").where(may_be_in(members.select(F.col("rep").alias("doc_id")), "doc_id"))
    # Ids may repeat in the input; any of their texts in the class of the id will do.
    sets = save(map_batches(wanted, _sets, "rep long, shingles binary").dropDuplicates(["rep"]), "near_dedup")
    links = spark.createDataFrame([], "a long, b long")
    labels = spark.createDataFrame([], "rep long, label long")
    for part in (F.col("band") < FIRST_BANDS, F.col("band") >= FIRST_BANDS):
        known = members.where(part).join(labels, "rep", "left").withColumn("label", F.coalesce("label", "rep"))
        groups = _groups(known).join(sets, "rep")
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        found = groups.repartition(partitions, "key", "lo", "hi").sortWithinPartitions("key", "lo", "hi").select(
            "key", "lo", "hi", "rep", "label", "side", "shingles").mapInArrow(
            lambda batches: _link_groups(batches, percent), "a long, b long")
        links = save(links.unionByName(found), "near_dedup")
        labels = save(connected_components(links).select(F.col("node").alias("rep"), F.col("component").alias("label")),
                      "near_dedup")
    reps = classes.join(labels, "rep", "left").select("digest", F.coalesce("label", "rep").alias("component_id"))
    return prints.join(reps, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    prepare(spark)
    return near_duplicates(read(spark, root, "documents"))
