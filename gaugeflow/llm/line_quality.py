"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own characters, those of the lines
beside it, and the judgement of its neighbours.  A document's quality is the
share of its text in good lines: the length-weighted marginals of the chain.
Weights are learned from a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import map_batches, prepare, read, texts_of

# Training sample: documents by hashed id, leaving out those with more lines.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 4_000, 200
THRESHOLD = 0.3
STEPS, RATE, DECAY = 150, 0.1, 1e-3

_UPPER, _DIGIT, _SPACE, _POINT, _SIGN = range(1, 6)
_KIND = np.zeros(256, np.uint8)
_KIND[65:91], _KIND[48:58] = _UPPER, _DIGIT
_KIND[:33], _KIND[[ord(c) for c in ".,;:'\"?()-"]] = _SPACE, _POINT
_KIND[[i for i in range(33, 127) if not chr(i).isalnum() and not _KIND[i]]] = _SIGN


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the non-empty lines of a text."""
    raw = np.frombuffer(text, np.uint8)
    ends = np.append(np.flatnonzero(raw == 10), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    sizes = (ends - starts).astype(float)
    if not len(sizes):
        return np.empty((0, 22)), sizes
    kinds = _KIND[raw]
    shares = [np.diff(np.append(0, np.cumsum(kinds == k))[np.stack([starts, ends])], axis=0)[0] / sizes
              for k in (_UPPER, _DIGIT, _SPACE, _POINT, _SIGN)]
    seen: dict[bytes, int] = {}
    again = [seen.setdefault(text[a:b], i) != i for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist()))]
    own = np.column_stack([*shares, np.log1p(sizes) / 5, np.array(again, float)])
    none = np.zeros((1, own.shape[1]))
    return np.column_stack([np.ones(len(own)), own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]), sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def marginals(odds: list[np.ndarray], links: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Forward-backward for many chains at once.

    ``odds`` are log odds of good for the lines of each document, ``links``
    the 2 x 2 log weights from a line's state to the next.  Returns the
    probability of good per line and the expected transitions.
    """
    order = sorted(range(len(odds)), key=lambda i: -len(odds[i]))
    sizes = np.array([len(odds[i]) for i in order])
    out: list[np.ndarray] = [np.empty(0)] * len(odds)
    moves, at = np.zeros((2, 2)), 0
    step = np.exp(links)
    while at < len(order) and sizes[at]:
        # Chains of similar length together: the padded table stays near a million cells.
        upto = min(len(order), at + max(1, 1_000_000 // sizes[at]))
        size, lengths = sizes[at], sizes[at:upto]
        table = np.zeros((size, upto - at))
        for j, i in enumerate(order[at:upto]):
            table[:len(odds[i]), j] = odds[i]
        good = _sigmoid(table)
        local = np.stack([1 - good, good], axis=2)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        active = [int(np.searchsorted(-lengths, -t)) for t in range(size)]
        ahead[0] = local[0]
        for t in range(1, size):
            n = active[t]
            now = local[t, :n] * (ahead[t - 1, :n] @ step)
            ahead[t, :n] = now / now.sum(axis=1, keepdims=True)
        for t in range(size - 1, 0, -1):
            n = active[t]
            coming = local[t, :n] * behind[t, :n]
            back = coming @ step.T
            joint = ahead[t - 1, :n, :, None] * step * coming[:, None, :]
            moves += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[t - 1, :n] = back / back.sum(axis=1, keepdims=True)
        both = ahead * behind
        for j, i in enumerate(order[at:upto]):
            own = both[:len(odds[i]), j]
            out[i] = own[:, 1] / own.sum(axis=1)
        at = upto
    return out, moves


class LineModel:
    """Feature and transition weights, and the step from good share to score."""

    def __init__(self, size: int):
        self.weights, self.links, self.scale = np.zeros(size), np.zeros((2, 2)), np.array([-2.0, 4.0])

    def good_share(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        found, _ = marginals([x @ self.weights for x, _ in docs], self.links)
        return np.array([p @ n / n.sum() if len(n) else 0.0 for p, (_, n) in zip(found, docs)])

    def score(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return _sigmoid(self.scale[0] + self.scale[1] * self.good_share(docs))

    def _climb(self, values: list[np.ndarray], gradient) -> None:
        """Adam on the arrays ``values``, changed in place."""
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for t in range(1, STEPS + 1):
            for v, g, m, s in zip(values, gradient(), first, second):
                g = g - DECAY * v
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v += RATE * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)

    def fit(self, docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """Learn from document labels.

        Lines first take their document's label; a plain classifier then
        finds the lines of bad documents that look good, and the chain is
        trained on the corrected lines.
        """
        lined = [i for i, (x, _) in enumerate(docs) if len(x)]
        if not lined or len(set(labels.tolist())) < 2:
            self.scale = np.array([4.0 if labels.mean() > 0.5 else -4.0, 0.0]) if len(labels) else self.scale
            return
        rows, sizes = np.vstack([docs[i][0] for i in lined]), [len(docs[i][0]) for i in lined]
        weight = np.concatenate([docs[i][1] for i in lined])
        weight = weight / weight.mean()
        lines = np.repeat(labels[lined], sizes).astype(float)
        self._climb([self.weights], lambda: [rows.T @ (weight * (lines - _sigmoid(rows @ self.weights))) / len(rows)])
        lines = np.where(lines == 0, (_sigmoid(rows @ self.weights) > 0.5).astype(float), 1.0)
        cuts = np.cumsum(sizes)[:-1]
        states = [s.astype(int) for s in np.split(lines, cuts)]
        seen = sum((np.bincount(2 * s[:-1] + s[1:], minlength=4) for s in states), np.zeros(4)).reshape(2, 2)

        def chain() -> list[np.ndarray]:
            found, moves = marginals(np.split(rows @ self.weights, cuts), self.links)
            return [rows.T @ (lines - np.concatenate(found)) / len(rows), (seen - moves) / len(rows)]

        self._climb([self.weights, self.links], chain)
        share = self.good_share(docs)
        self._climb([self.scale], lambda: [np.array([(e := labels - _sigmoid(self.scale[0] + self.scale[1] * share)).mean(),
                                                     (e * share).mean()])])


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on at most ``SAMPLE_DOCUMENTS`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), chosen by hashed id."""
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_DOCUMENTS)
    text = F.col("text").cast("string")
    sample = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id").where(
        F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) < SAMPLE_LINES)

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [line_features(t) for t in texts_of(batch)]
        return pa.record_batch([batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.int32()), pa.array(
            [np.column_stack([x, n]).astype("<f4").tobytes() for x, n in found], pa.binary())], ["doc_id", "label", "lines"])

    rows = sorted(map(tuple, map_batches(sample, features, "doc_id string, label int, lines binary").collect()))
    width = line_features(b"x")[0].shape[1] + 1
    lines = [np.frombuffer(bytes(r[2]), "<f4").astype(float).reshape(-1, width) for r in rows]
    model = LineModel(width - 1)
    model.fit([(x[:, :-1], x[:, -1]) for x in lines], np.array([r[1] for r in rows], float))
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs`` (``doc_id``, ``text``), learned from ``labels``.

    NULL and empty texts have no good lines and score lowest.  Without
    labels of both kinds every text scores alike.
    """
    held = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = held.value.score([line_features(t) for t in texts_of(batch)])
        return pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("string")), score, f"doc_id {kind}, score double").select(
        "doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole ``documents`` table; a fifth of the labels is held out."""
    prepare(spark)
    labels = read(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read(spark, root, "documents"), labels.where(~_held_out(F.col("doc_id"))))
    return scored.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
