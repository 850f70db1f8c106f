"""Benchmark decontamination: find passages of evaluation items in training documents.

The items are cut into windows of consecutive words.  The distinct windows
form a hash set that every task holds; each document is scanned once, a
window whose rolling hash is in the set is confirmed word by word, and the
words it covers are marked.  A benchmark with more windows than one task
should hold is applied in blocks, one scan after the other.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import map_batches, prepare, read, save, texts_of

WINDOW_WORDS = 10
# Windows held by a task at once (about 100 bytes each).
BLOCK_WINDOWS = 500_000

# A word is a run of letters a-z, digits and non-ASCII characters, A-Z folded.
_FOLD = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "array<struct<start:int,end:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Distinct windows of every item; a shorter item is one window."""
    items, windows = [], []
    for item, text in zip(batch.column("item_id").to_pylist(), texts_of(batch)):
        words = words_of(text)
        size = min(len(words), WINDOW_WORDS)
        found = {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)} if size else ()
        windows += found
        items += [item] * len(found)
    return pa.record_batch([pa.array(items, pa.string()), pa.array(windows, pa.binary())], ["item_id", "window"])


class WindowSet:
    """A block of windows with the items they come from."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        self.ids: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = {}
        for item, window in rows:
            key = tuple(self.ids.setdefault(w, len(self.ids) + 1) for w in window.split(b" "))
            self.items.setdefault(key, set()).add(item)
        self.lengths = sorted({len(k) for k in self.items})
        self.shift = np.uint64(64 - max(10, math.ceil(math.log2(16 * (len(self.items) + 1)))))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        for key in self.items:
            self.maybe[self._slots(np.array(key, np.uint64), len(key))] = True

    def _slots(self, ids: np.ndarray, length: int) -> np.ndarray:
        n = len(ids) - length + 1
        mixed = np.zeros(n, np.uint64)
        for i in range(length):
            mixed = (mixed + ids[i:i + n]) * _FACTOR
            mixed ^= mixed >> np.uint64(31)
        return (mixed * _FACTOR) >> self.shift

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges ``[start, end)`` covered by windows, in order, and the items hit."""
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.uint64, len(words))
        hits, items = np.zeros(len(words) + 1, np.int64), set()
        for length in self.lengths:
            if length > len(words):
                break
            gaps = np.concatenate(([0], np.cumsum(ids == 0)))
            starts = np.flatnonzero(gaps[length:] == gaps[:-length])
            if len(starts):
                starts = starts[self.maybe[self._slots(ids, length)[starts]]]
            for at in starts.tolist():
                found = self.items.get(tuple(ids[at:at + length].tolist()))
                if found:
                    items |= found
                    hits[at] += 1
                    hits[at + length] -= 1
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(hits) > 0, [0]))))
        return list(zip(edges[::2].tolist(), edges[1::2].tolist())), items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_words: int = 1, prefix: str = "") -> DataFrame:
    """``docs`` with the benchmark passages found in its ``text``.

    Adds ``n_words``, ``hit_ranges`` (word ranges ``[start, end)`` inside an
    occurrence of a window) and ``hit_items`` (sorted ids, as strings, of the
    items with an occurring window).  An item of fewer than ten words is one
    window; ``min_words`` leaves out windows shorter than that.  NULL texts
    have no words; items without words or id match nothing.  Columns of these
    names in ``docs`` are replaced; ``prefix`` is put before the new names.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    windows = save(map_batches(items, _windows, "item_id string, window binary").distinct()
                   .where(F.size(F.split(F.col("window").cast("string"), " ")) >= min_words), "decontaminate")
    blocks = max(1, math.ceil(windows.count() / BLOCK_WINDOWS))
    out = docs.withColumns({prefix + "n_words": F.lit(0).cast("long"), prefix + "hit_ranges": F.array().cast(_FOUND),
                            prefix + "hit_items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block).collect()
        held = spark.sparkContext.broadcast(WindowSet([(r.item_id, bytes(r.window)) for r in rows]))
        out = _scan(out if block == 0 else save(out, "decontaminate"), held, prefix)
    return out


def _scan(docs: DataFrame, held, prefix: str) -> DataFrame:
    names, schema = docs.columns, docs.schema

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, ranges, items = [], [], []
        for words, before, known in zip(map(words_of, texts_of(batch)), batch.column(prefix + "hit_ranges").to_pylist(),
                                        batch.column(prefix + "hit_items").to_pylist()):
            found, hit = held.value.scan(words)
            sizes.append(len(words))
            ranges.append([{"start": s, "end": e} for s, e in
                           _merged(found + [(r["start"], r["end"]) for r in before])])
            items.append(sorted(hit | set(known)))
        new = {prefix + "n_words": sizes, prefix + "hit_ranges": ranges, prefix + "hit_items": items}
        columns = [pa.array(new[n], batch.schema.field(n).type) if n in new else batch.column(n) for n in names]
        return pa.record_batch(columns, names)

    return map_batches(docs, scan, schema)


def cut_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the passages from the first to the last word of each word range."""
    raw = text.encode()
    words = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(raw[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_contamination(docs: DataFrame, benchmark: DataFrame, spans: bool = False, min_words: int = 1) -> DataFrame:
    """``docs`` (with ``text``) without contaminated documents, or with ``spans`` without their hit passages only."""
    found = find_contamination(docs, benchmark, min_words, prefix="_found_")
    names = docs.columns
    if not spans:
        return found.where(F.size("_found_hit_ranges") == 0).select(names)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [cut_ranges(t, [(r["start"], r["end"]) for r in ranges]) if ranges else t for t, ranges in
                 zip(batch.column("text").to_pylist(), batch.column("_found_hit_ranges").to_pylist())]
        return pa.record_batch([pa.array(texts, batch.schema.field("text").type) if c == "text" else batch.column(c)
                                for c in names], names)

    return map_batches(found, cut, docs.schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from as a count and digest."""
    found = find_contamination(docs.select("doc_id", "text"), benchmark)
    hit = F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "hit_items")


def contamination_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    prepare(spark)
    return contamination_report(read(spark, root, "documents"), read(spark, root, "benchmark"))
