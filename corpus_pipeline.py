"""Training corpus from raw documents, in five stages.

Each stage is a function of ``(spark, docs, root)``: ``docs`` is what the
stage before kept, ``root`` the folder of the stored tables.  All but the
last return the columns of ``documents``.  :func:`run` writes every stage's
result to shared storage and gives the next stage the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import session
from gaugeflow.llm import common, decontaminate, language, mixing, near_dedup, token_shards

# Documents are near-duplicates from this similarity of their 5-word shingle sets on.
NEAR_PERCENT = 80
# Benchmark items of fewer words occur in texts that have nothing to do with them.
TELLING_WORDS = 5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``."""
    ids = common.save(dropped.select("doc_id").distinct(), "corpus_pipeline")
    return common.without(docs, ids, "doc_id")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told, such as texts without letters.

    When no language can be learned from the declarations, only the latter go.
    """
    common.prepare(spark)
    found = common.save(language.identify_documents(docs).select("doc_id", "language", "text_language"), "corpus_pipeline")
    if found.where("text_language is not null").isEmpty():
        return docs.where(language.has_letters(docs["text"]))
    return _without(docs, found.where("language is null"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, once."""
    common.prepare(spark)
    found = common.save(near_dedup.near_duplicates(docs, NEAR_PERCENT), "corpus_pipeline")
    kept = _without(docs, found.where("not kept"))
    repeated = common.save(found.where("kept").groupBy("doc_id").count().where("count > 1"), "corpus_pipeline")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter one."""
    common.prepare(spark)
    return decontaminate.remove_contamination(docs, common.read(spark, root, "benchmark"), min_words=TELLING_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their token targets."""
    common.prepare(spark)
    return mixing.apply_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token shards in training order; returns their index."""
    common.prepare(spark)
    return token_shards.write_shards(docs, session.run_dir(spark, "corpus"), token_shards.default_tokenizer())


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the index of the token shards."""
    common.prepare(spark)
    docs = common.read(spark, root, "documents")
    for _, stage in STAGES:
        docs = common.save(stage(spark, docs, root), "corpus_pipeline")
    return docs
