"""Token ids in training order, as binary shards of fixed stride.

Documents are tokenised once and packed back to back into sequences of equal
length.  A keyed Feistel permutation of the sequence numbers, walked until it
lands inside the range, gives every sequence its slot in the training order:
a shuffle without a sort or a table of the order.  Contiguous ranges of slots
are written as shards of raw little-endian ids.  Slot ``s`` is in shard
``s // sequences_per_shard`` at byte ``(s % sequences_per_shard) * stride``,
so a stopped run resumes by seeking.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import session
from gaugeflow.llm.common import freed_shuffles, numbered, prepare, read

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048
SEQUENCES_PER_SHARD = 8192
ORDER_KEY = 20240917
ROUNDS = 6

# Packed ids repeat over long distances: larger pages and a higher level save a sixth of their space.
PACKED_OPTIONS = {"parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(8 << 20),
                  "parquet.enable.dictionary": "false"}

# How the rank files split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Spark's text writer ends every record; two bytes keep 16-bit ids aligned.
TRAILER = "\n\0"
_PIECES = "array<struct<doc_id:bigint,first_token:bigint,tokens:int>>"


class Tokenizer:
    """Byte-pair encoding of texts to packed 16-bit ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)

    def __call__(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes()


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if len(ranks) >= 1 << 16:
        raise ValueError("ids of this vocabulary do not fit 16 bits")
    return ranks


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``length`` ids: ``(ids binary, n_tokens, pieces)``.

    Each task packs its documents in order, an end id after each; only its
    last sequence is filled up with end ids.  ``pieces`` say which tokens of
    which documents a sequence holds (the end id counts as the last token).
    NULL and empty texts give an end id alone.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = Tokenizer(ranks.value), 2 * length
        end = np.array([encode.end], "<u2").tobytes()
        held, room, pieces, rows = [], size, [], []

        def close() -> None:
            rows.append((b"".join([*held, end * (room // 2)]), length - room // 2, list(pieces)))

        def batch_of() -> pa.RecordBatch:
            ids, counts, parts = zip(*rows)
            rows.clear()
            return pa.record_batch([pa.array(ids, pa.binary()), pa.array(counts, pa.int32()), pa.array(parts, pa.list_(
                pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("tokens", pa.int32())])))],
                ["ids", "n_tokens", "pieces"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens, at = encode(text or "") + end, 0
                while at < len(tokens):
                    part = tokens[at:at + room]
                    held.append(part)
                    pieces.append({"doc_id": doc_id, "first_token": at // 2, "tokens": len(part) // 2})
                    at, room = at + len(part), room - len(part)
                    if not room:
                        close()
                        held, room, pieces = [], size, []
            if rows:
                yield batch_of()
        if held:
            close()
            yield batch_of()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, f"ids binary, n_tokens int, pieces {_PIECES}")


def slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. size - 1`` applied to ``numbers``."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    out = np.array(numbers, np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << half) | right
        walking = out >= size
    return out.astype(np.int64)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_TOKENS,
                 per_shard: int = SEQUENCES_PER_SHARD, key: int = ORDER_KEY) -> DataFrame:
    """Write the token shards of ``docs`` (``doc_id``, ``text``) under ``folder`` and return their index.

    The index has a row per sequence: ``slot, shard, byte_offset, n_tokens,
    doc_ids, pieces``.  Shard ``n`` is the one file in ``folder/shard=n``; its
    records are ``length`` 16-bit ids and a two-byte trailer.  An empty table
    writes no shard.
    """
    sequences = numbered(pack_sequences(docs, tokenizer, length), "token_shards", "number", **PACKED_OPTIONS)
    total = sequences.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(slots(number.to_numpy(), total, key))

    placed = sequences.withColumn("slot", slot("number")).withColumn(
        "shard", F.floor(F.col("slot") / per_shard).cast("long"))
    if total:
        shards = -(-total // per_shard)
        parts = min(shards, 100_000)
        ordered = placed.select("shard", "slot", "ids").repartitionById(
            parts, F.floor(F.col("shard") * parts / shards).cast("int")).sortWithinPartitions("shard", "slot")
        with freed_shuffles(docs.sparkSession):
            ordered.select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").option(
                "lineSep", TRAILER).text(folder)
    stride = 2 * length + len(TRAILER)
    return placed.select("slot", "shard", ((F.col("slot") % per_shard) * stride).alias("byte_offset"), "n_tokens",
                         F.array_distinct("pieces.doc_id").alias("doc_ids"), "pieces")


def read_shards(spark: SparkSession, folder: str, length: int = SEQUENCE_TOKENS,
                per_shard: int = SEQUENCES_PER_SHARD, first_slot: int = 0) -> DataFrame:
    """``(slot, ids array<int>)`` from ``first_slot`` on, read from the shard files."""
    stride = 2 * length + len(TRAILER)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(content, "<u2").reshape(-1, stride // 2)[:, :length]
                at = shard * per_shard + np.arange(len(ids))
                keep = at >= first_slot
                yield pa.record_batch([pa.array(at[keep]), pa.array(list(ids[keep].astype(np.int32)),
                                                                    pa.list_(pa.int32()))], ["slot", "ids"])

    files = spark.read.format("binaryFile").load(folder)
    return files.where(F.col("shard") >= first_slot // per_shard).select(
        F.col("shard").cast("long"), "content").mapInArrow(unpack, "slot long, ids array<int>")


def default_tokenizer() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Token shards of the whole ``documents`` table, in the shared work area."""
    prepare(spark)
    return write_shards(read(spark, root, "documents"), session.run_dir(spark, "token_shards"), default_tokenizer())
