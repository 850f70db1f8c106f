"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each indexed by value.  Codes within distance
``d`` of a query agree with it up to ``d // segments`` bits in some segment,
so looking up all segment values at a growing radius finds near codes first,
and the search of a query stops once its k-th verified distance is below what
the radii searched so far are proven to cover.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gaugeflow.llm.common import map_batches, prepare, read, save

NEIGHBOURS = 10
SEGMENT_BITS = 16
# Codes and queries that one task searches.
BLOCK_CODES, BLOCK_QUERIES = 20_000, 20_000


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``(id, code)`` from ``(id, embedding)``: one bit per dimension, set where positive, in whole segments.

    NULL and empty embeddings have no code and are left out.
    """

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = []
        for values in batch.column("embedding").to_pylist():
            bits = np.array([v is not None and v > 0 for v in values])
            codes.append(np.packbits(np.pad(bits, (0, -len(bits) % SEGMENT_BITS))).tobytes())
        return pa.record_batch([batch.column("id"), pa.array(codes, pa.binary())], ["id", "code"])

    return map_batches(vectors.where("id is not null and size(embedding) > 0").select("id", "embedding"), pack,
                       "id long, code binary")


class SegmentIndex:
    """Codes of one length, found by the value of each 16-bit segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[o], np.arange((1 << SEGMENT_BITS) + 1)) for c, o in zip(codes.T, self.orders)]
        self.flips: dict[int, np.ndarray] = {}

    def _flips(self, radius: int) -> np.ndarray:
        if radius not in self.flips:
            self.flips[radius] = np.array([sum(1 << b for b in bits) for bits in
                                           combinations(range(SEGMENT_BITS), radius)], np.int64)
        return self.flips[radius]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes no farther than the k-th nearest."""
        segments = self.codes.shape[1]
        distance = np.full(len(self.codes), -1, np.int64)
        verified = np.zeros(segments * SEGMENT_BITS + 1, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(segments):
                at = self._flips(radius) ^ int(query[s])
                lo, size = self.starts[s][at], self.starts[s][at + 1] - self.starts[s][at]
                lo, size = lo[size > 0], size[size > 0]
                rows = np.repeat(lo - np.cumsum(size) + size, size) + np.arange(size.sum())
                new = self.orders[s][rows]
                new = new[distance[new] < 0]
                if len(new):
                    distance[new] = np.bitwise_count(self.codes[new] ^ query).sum(axis=1)
                    verified += np.bincount(distance[new], minlength=len(verified))
                # Codes this near differ in at most ``radius`` bits of a segment searched, or fewer of another.
                covered = radius * segments + s
                if covered < len(verified) and verified[:covered + 1].sum() >= min(k, len(self.codes)):
                    limit = int(np.searchsorted(np.cumsum(verified), min(k, len(self.codes))))
                    near = np.flatnonzero((distance >= 0) & (distance <= limit))
                    return near, distance[near]
        near = np.flatnonzero(distance >= 0)
        return near, distance[near]


def _search(codes: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    out = []
    if len(codes) and len(queries):
        index = SegmentIndex(np.frombuffer(b"".join(codes["code"]), np.uint16).reshape(len(codes), -1))
        ids = codes["id"].to_numpy()
        for code in queries["code"]:
            near, distance = index.nearest(np.frombuffer(code, np.uint16), k)
            best = np.lexsort((ids[near], distance))[:k]
            out.append(pd.DataFrame({"code": [code] * len(best), "id": ids[near][best], "distance": distance[best]}))
    return pd.concat(out) if out else pd.DataFrame({"code": [], "id": [], "distance": []})


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``codes`` for each of ``queries`` (both ``id``, ``code``), other than itself.

    Returns ``(query_id, rank, neighbour_id, distance)``; ties go to the
    smaller id.  Codes of another length than the query's are not compared.
    Equal codes are searched once.  Ids should be unique; repeated rows count
    once.
    """
    size = F.length("code").alias("size")
    by_code = Window.partitionBy("code").orderBy("id")
    held = save(codes.distinct().withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1).select(
        "id", "code", size), "hamming")
    asked = save(queries.select("code", size).distinct(), "hamming")
    blocks = max(1, math.ceil(held.count() / BLOCK_CODES))
    parts = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    left = held.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = asked.withColumn("part", F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["size", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _search(a, b, k + 1), "code binary, id long, distance int")
    best = Window.partitionBy("code").orderBy("distance", "id")
    top = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    own = queries.distinct().select(F.col("id").alias("query_id"), "code").join(top, "code").where("query_id <> id")
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Nearest sign codes over the whole ``embeddings`` table, for every row whose id is divisible by 50."""
    prepare(spark)
    codes = save(sign_codes(read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), "embedding")), "hamming")
    return nearest_codes(codes, codes.where("id % 50 = 0"))
