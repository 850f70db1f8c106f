"""Language identification by fusing evidence.

* Text: a naive Bayes model over hashed byte trigrams, trained on the
  languages that the documents declare (wrong declarations average out).
* Declared language: how often a text of language L declares D, counted from
  the text evidence of the whole corpus.
* Address: a prior for each host, smoothed towards its address suffix, that
  towards the whole corpus; the counts are grouped sums of text posteriors.

The posterior is their product.  Only counts per language and trigram, and
per suffix, reach the driver; priors per host stay distributed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import map_batches, prepare, read, save, texts_of

FEATURES = 1 << 15
# A declared language is modelled from this many trigrams of text on, however rare it is in the corpus.
LEAST_TRIGRAMS = 500
# Codes that name no single language.
NO_LANGUAGE = ("mis", "mul", "und", "zxx")
# Trigrams overlap, so long texts would claim certainty: evidence is scaled to at most this many of them.
MOST_TRIGRAMS = 150
# Share of each language's trigram chances taken from all languages together: the same for all, so that
# languages with little text are neither favoured nor held back on trigrams they have not shown.
SHARED = 0.1
PRIOR_WEIGHT = 20.0
LEAST_CONFIDENCE = 0.5

# Letters fold to lower case; digits, signs and white space count as one gap.
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def trigrams(text: bytes) -> np.ndarray:
    """Hashed byte trigrams of the letters of a text, gaps between words included once."""
    words = text.translate(_FOLD).split()
    if not words:
        return np.empty(0, np.int64)
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    return ((codes * np.uint32(2654435761)) >> np.uint32(32 - 15)).astype(np.int64)


def has_letters(text: Column) -> Column:
    """Whether a text gives any trigrams; false for NULL."""
    return F.coalesce(text.cast("string").rlike("[A-Za-z]|[^\\x00-\\x7F]"), F.lit(False))


def primary_language(declared: Column) -> Column:
    """``en`` of ``EN-us``; NULL when nothing usable is declared."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(declared)), "^([a-z]{2,3})(?:[-_].*)?$", 1), F.lit(""))


def known_languages(spark: SparkSession, codes: list[str]) -> list[str]:
    """Those of ``codes`` that name a language, sorted: a few hundred codes do, which bounds the model."""
    locale = spark.sparkContext._jvm.java.util.Locale
    return sorted(c for c in codes if c not in NO_LANGUAGE
                  and locale.forLanguageTag(c).getDisplayLanguage(locale.ENGLISH).lower() != c)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities per trigram, from ``docs`` (``declared``, ``text``)."""
    declared = docs.where("declared is not null").select("declared").distinct().collect()
    names = known_languages(docs.sparkSession, [r.declared for r in declared])
    places = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column("declared").to_pylist(), texts_of(batch)):
                if name not in sums:
                    sums[name] = np.zeros(FEATURES, np.int64)
                sums[name] += np.bincount(trigrams(text), minlength=FEATURES)
        for name, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.record_batch([pa.array(at + places[name] * FEATURES), pa.array(own[at])], ["cell", "n"])

    counts = np.zeros((len(names), FEATURES), np.float32)
    known = docs.where(F.col("declared").isin(names)).select("declared", "text")
    cells = known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    sizes = counts.sum(axis=1, dtype=float)
    enough = np.flatnonzero(sizes >= LEAST_TRIGRAMS)
    if not len(enough):
        return [], counts[:0]
    chances = counts[enough] / sizes[enough, None].astype(np.float32)
    shared = (chances.mean(axis=0) + np.float32(1 / FEATURES)) / 2
    return [names[i] for i in enough], np.log((1 - SHARED) * chances + SHARED * shared).astype(np.float32)


def _text_evidence(docs: DataFrame, logs: np.ndarray) -> DataFrame:
    """Adds ``text_log``: log likelihood per language less the largest; NULL without letters."""
    held = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs.T))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in texts_of(batch):
            found = trigrams(text)
            if not len(found):
                out.append(None)
                continue
            sums = np.bincount(found, minlength=FEATURES) @ held.value if len(found) > FEATURES else \
                held.value[found].sum(axis=0)
            sums = sums * min(1.0, MOST_TRIGRAMS / len(found))
            out.append((sums - sums.max()).astype(float).tolist())
        kept = [c for c in batch.schema.names if c != "text"]
        return pa.record_batch([*(batch.column(c) for c in kept), pa.array(out, pa.list_(pa.float64()))],
                               [*kept, "text_log"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return map_batches(docs, score, ", ".join([*kinds, "text_log array<double>"]))


def _normal(values: Column) -> Column:
    """Probabilities from log values."""
    raised = F.transform(values, lambda v: F.exp(v - F.array_max(values)))
    return F.transform(raised, lambda v: v / F.aggregate(raised, F.lit(0.0), lambda a, x: a + x))


def identify(docs: DataFrame) -> DataFrame:
    """Language of each row of ``docs``: ``doc_id``, ``text`` and optionally ``declared``, ``host``, ``suffix``.

    Returns ``doc_id, language, confidence, text_language, declared, host``.
    ``language`` is NULL when the text (NULL, empty, signs only) has no
    letters or no language reaches a confidence of 0.5; ties go to the first
    by name.  Missing declarations and addresses are no evidence.  When
    nothing declares a language there is none to learn, and all are NULL.
    """
    spark = docs.sparkSession
    optional = [c if c in docs.columns else F.lit(None).alias(c) for c in ("declared", "host", "suffix")]
    docs = docs.select("doc_id", F.col("text").cast("string"), *optional).select(
        "doc_id", "text", primary_language(F.col("declared").cast("string")).alias("declared"),
        F.col("host").cast("string"), F.col("suffix").cast("string"))
    names, logs = train(docs)
    if not names:
        empty = F.lit(None).cast("string")
        return docs.select("doc_id", empty.alias("language"), F.lit(0.0).alias("confidence"),
                           empty.alias("text_language"), "declared", "host")
    scored = save(_text_evidence(docs, logs).withColumn("text_p", _normal(F.col("text_log"))).withColumn(
        "claim", F.when(F.col("declared").isin(names), F.col("declared")).when(
            F.col("declared").isNotNull(), F.lit("other"))), "language")
    n = len(names)
    sums = F.array(*[F.sum(F.col("text_p")[i]) for i in range(n)]).alias("sums")
    seen = scored.where("text_p is not null")

    whole = np.array(seen.agg(sums).first()[0], float) if not seen.isEmpty() else np.ones(n)
    overall = (whole + 1) / (whole + 1).sum()
    claims = {r.claim: np.array(r.sums) for r in seen.where("claim is not null").groupBy("claim").agg(sums).collect()}
    made = sum(claims.values()) if claims else np.ones(n)
    claim_log = {c: np.log((v + 1) / (made + len(claims) + 1)).tolist() for c, v in claims.items()}

    def smoothed(counts: Column, prior: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, prior, lambda c, p: (c + PRIOR_WEIGHT * p) / (size + PRIOR_WEIGHT))

    flat = F.array(*map(F.lit, overall.tolist()))
    suffixes = seen.groupBy("suffix").agg(sums).select("suffix", F.when(
        F.col("suffix").isNull(), flat).otherwise(smoothed(F.col("sums"), flat)).alias("suffix_prior"))
    hosts = seen.where("host is not null").groupBy("host", "suffix").agg(sums).join(
        suffixes.select(F.struct("suffix").alias("_s"), "suffix_prior"), F.struct("suffix") == F.col("_s")).select(
        F.struct("host", "suffix").alias("_address"), smoothed(F.col("sums"), F.col("suffix_prior")).alias("prior"))
    no_claim = F.array(*[F.lit(0.0)] * n)
    claimed = F.from_json(F.lit(json.dumps(claim_log)), "map<string,array<double>>")[F.col("claim")]
    logs_of = F.zip_with(F.zip_with("text_log", F.coalesce(claimed, no_claim), lambda a, b: a + b),
                         F.coalesce("prior", flat), lambda a, p: a + F.log(p))
    named = F.array(*map(F.lit, names))
    best = scored.withColumn("_key", F.struct("host", "suffix")).join(
        save(hosts, "language"), F.col("_key") == F.col("_address"), "left").withColumn("p", _normal(logs_of)).withColumn(
        "confidence", F.coalesce(F.array_max("p"), F.lit(0.0)))
    pick = F.element_at(named, F.array_position("p", F.array_max("p")).cast("int"))
    first = F.element_at(named, F.array_position("text_p", F.array_max("text_p")).cast("int"))
    return best.select("doc_id", F.when(F.col("confidence") >= LEAST_CONFIDENCE, pick).alias("language"), "confidence",
                       first.alias("text_language"), "declared", "host")


def identify_documents(docs: DataFrame) -> DataFrame:
    """:func:`identify` for documents whose ``lang`` is the declared language and whose ``source`` is the host."""
    return identify(docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")))


def identify_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of the whole ``documents`` table."""
    prepare(spark)
    return identify_documents(read(spark, root, "documents"))


def identify_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of the whole ``pages`` table, from visible text, ``<html lang>``, host and address suffix."""
    prepare(spark)
    html, url = F.col("html").cast("string"), F.col("url").cast("string")
    visible = F.regexp_replace(F.regexp_replace(html, "(?is)<(script|style)\\b.*?</\\1\\s*>", " "), "<[^>]*>|&#?\\w+;", " ")
    host = F.nullif(F.lower(F.regexp_extract(url, "^[A-Za-z][\\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = read(spark, root, "pages").select(
        F.col("page_id").alias("doc_id"), visible.alias("text"), host.alias("host"),
        F.regexp_extract(html, "(?i)<html[^>]*\\blang\\s*=\\s*[\"']?([\\w-]+)", 1).alias("declared"),
        F.nullif(F.regexp_extract(host, "\\.([a-z]+)$", 1), F.lit("")).alias("suffix"))
    return identify(pages).withColumnRenamed("doc_id", "page_id")
