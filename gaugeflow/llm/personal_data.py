"""Personal data in texts: patterns, and a semi-Markov conditional random field over whole spans.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and
phone numbers.  The field scores whole candidate spans of up to six chunks,
choosing boundaries and kinds together, and so adds spans written in ways that
the patterns miss, such as phone numbers without a plus sign.  It learns from
the patterns' own finds in a bounded sample, some rewritten in such ways.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import map_batches, prepare, read

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS, SAMPLE_REGIONS = 3_000, 3_000
MOST_CHUNKS, MOST_CHARS = 6, 60
STEPS, RATE, DECAY = 80, 0.2, 1e-3
# Added spans need this log-odds lead over being no entity.
LEAD = 2.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_CHUNK = re.compile(r"\S+")
_EDGES = ".,;:!?\"'|$#%&*=<>[]{}"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        head = text[free:at]
        start = free + len(head.rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the well-formed finds, by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() < 40 and 12 <= len(d := _digits(m.group())) <= 19 and _luhn(d):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m.group())) <= 15:
                    found.append((m.start(), 3, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def regions(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring chunks that hold a digit or ``@``, punctuation at chunk ends left out."""
    runs: list[list[tuple[int, int]]] = []
    last = None
    if "@" not in text and not _DIGIT.search(text):
        return runs
    for i, m in enumerate(_CHUNK.finditer(text)):
        chunk = m.group()
        if "@" in chunk or _DIGIT.search(chunk):
            start = m.start() + len(chunk) - len(chunk.lstrip(_EDGES))
            span = (start, m.start() + len(chunk.rstrip(_EDGES)))
            if last is None or last != i - 1:
                runs.append([])
            runs[-1].append(span)
            last = i
    return runs


def span_features(span: str) -> np.ndarray:
    """What a whole candidate looks like."""
    digits = _digits(span)
    n, letters = len(digits), any(c.isalpha() for c in span)
    parts = span.split(".")
    return np.array([
        1, letters, "@" in span, bool(_DOMAIN.search(span)) and not span.startswith("@"), span.startswith("+"),
        "(" in span and ")" in span, " " in span, "-" in span,
        len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts),
        n < 9, 9 <= n <= 11, 12 <= n <= 15, 16 <= n <= 19, n > 19, 12 <= n <= 19 and not letters and _luhn(digits),
        not letters and bool(re.fullmatch(r"\+?[0-9]{0,3} ?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span))], float)


def candidates(text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, np.ndarray]]:
    """``(first chunk, chunk after the last, features)`` of all spans of bounded length in a run."""
    return [(i, j + 1, span_features(text[run[i][0]:run[j][1]])) for i in range(len(run))
            for j in range(i, min(len(run), i + MOST_CHUNKS)) if 0 < run[j][1] - run[i][0] <= MOST_CHARS]


def best_spans(size: int, spans: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int, int]]:
    """The best split of ``size`` chunks into entities and single other chunks; spans carry scores by kind."""
    value, step = np.full(size + 1, -np.inf), [None] * (size + 1)
    value[0] = 0.0
    ending: dict[int, list] = {}
    for i, j, scores in spans:
        ending.setdefault(j, []).append((i, int(np.argmax(scores)), float(scores.max())))
    for j in range(1, size + 1):
        value[j], step[j] = value[j - 1], (j - 1, -1)
        for i, kind, score in ending.get(j, ()):
            if value[i] + score > value[j]:
                value[j], step[j] = value[i] + score, (i, kind)
    out, j = [], size
    while j:
        i, kind = step[j]
        if kind >= 0:
            out.append((i, j, kind))
        j = i
    return out[::-1]


def span_posteriors(size: int, spans: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """Probability of each span and kind, over all splits (forward-backward in log space)."""
    ahead, behind = np.zeros(size + 1), np.zeros(size + 1)
    whole = [np.logaddexp.reduce(s) for _, _, s in spans]
    for j in range(1, size + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + w for (i, e, _), w in zip(spans, whole) if e == j)])
    for i in range(size - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[e] + w for (b, e, _), w in zip(spans, whole) if b == i)])
    return np.array([np.exp(ahead[i] + s + behind[j] - ahead[size]) for i, j, s in spans]).reshape(-1, len(KINDS))


def fit(examples: list[tuple[str, list[tuple[int, str, int]]]]) -> np.ndarray:
    """Weights by kind and feature, from texts with their known spans."""
    runs = []
    for text, known in examples:
        truth = {(a, b): KINDS.index(k) for a, k, b in known}
        for run in regions(text):
            spans = candidates(text, run)
            if spans and len(run) <= 20 and len(runs) < SAMPLE_REGIONS:
                gold = np.zeros((len(spans), len(KINDS)))
                for row, (i, j, _) in enumerate(spans):
                    kind = truth.get((run[i][0], run[j - 1][1]))
                    if kind is not None:
                        gold[row, kind] = 1
                runs.append((len(run), [(i, j) for i, j, _ in spans], np.array([f for _, _, f in spans]), gold))
    weights = np.zeros((len(KINDS), len(span_features("1"))))
    weights[:, 0] = -3.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, STEPS + 1 if runs else 1):
        slope = -DECAY * weights
        for size, places, features, gold in runs:
            scores = features @ weights.T
            found = span_posteriors(size, [(i, j, s) for (i, j), s in zip(places, scores)])
            slope += (gold - found).T @ features / len(runs)
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        weights += RATE * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return weights


def _rewritten(text: str, spans: list[tuple[int, str, int]]) -> list[tuple[str, list[tuple[int, str, int]]]]:
    """Each phone number alone, without its plus sign and country code."""
    out = []
    for a, kind, b in spans:
        number = re.sub(r"^\+[0-9]+ ?", "", text[a:b])
        if kind == "phone" and len(_digits(number)) >= 9:
            out.append((f"x {number} y", [(2, kind, 2 + len(number))]))
    return out


def train(docs: DataFrame) -> np.ndarray:
    """Weights from about ``SAMPLE_DOCUMENTS`` different texts with a digit or ``@``, those with the lowest hashes.

    The hash that these stay below follows from the number of such texts, so
    no more than these leave their tasks, however many there are.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where(
        "text rlike '[0-9@]' and length(text) < 20000").withColumn("hash", F.xxhash64("text"))
    n = texts.agg(F.approx_count_distinct("hash", 0.01)).first()[0]
    highest = min(-2**63 + 2**64 * SAMPLE_DOCUMENTS // max(n, 1), 2**63 - 1)
    rows = texts.where(F.col("hash") <= highest).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").collect()
    known = [(r.text, pattern_spans(r.text)) for r in rows]
    return fit([*(e for t, s in known for e in _rewritten(t, s)), *known])


def find_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, str, int]], list[tuple[int, str, int]]]:
    """The patterns' spans, and all spans: those and the field's that overlap none of them."""
    base = pattern_spans(text)
    added = []
    for run in regions(text):
        spans = [(i, j, weights @ f - LEAD) for i, j, f in candidates(text, run)]
        for i, j, kind in best_spans(len(run), spans):
            a, b = run[i][0], run[j - 1][1]
            if all(b <= start or a >= end for start, _, end in base):
                added.append((a, KINDS[kind], b))
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[1])))


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, pattern finds per kind, a digest of them and all
    ``spans`` as ``kind:start:end`` in code points.  NULL and empty texts have
    none.
    """
    held = docs.sparkSession.sparkContext.broadcast(train(docs))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, spans = [[] for _ in KINDS], [], []
        for text in batch.column("text").to_pylist():
            base, every = find_spans(text or "", held.value)
            for kind, column in zip(KINDS, counts):
                column.append(sum(k == kind for _, k, _ in base))
            digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
            spans.append(_joined(every))
        return pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests),
                                pa.array(spans)], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("string")), find, f"doc_id {kind}, " + ", ".join(
        f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def find_personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    prepare(spark)
    return find_personal_data(read(spark, root, "documents"))
