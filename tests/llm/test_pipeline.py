"""The corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from gaugeflow.llm import common

ITEM = "which of the seven rivers in this region carries the most water in early spring"


def _text(i):
    return " ".join(f"the word{(i * 31 + k * k) % 997} and" for k in range(60))


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    common.prepare(spark)
    rows = [(i, _text(i), "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(50, _text(4) + " end", "en", "s1", 1), (5, _text(5), "en", "s2", 1), (60, f"{_text(60)} {ITEM}", "en", "s0", 1),
             (70, "123 456", "en", "s0", 1), (71, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM), (2, "the word1 and")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = common.save(stage(spark, kept, str(tmp_path)), "test")
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert index and {i for r in index for i in r.doc_ids} <= set(range(30))


def test_copies_from_a_similarity_of_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:94] + [f"x{i}" for i in range(10)])),
            (3, " ".join(words[:90] + [f"y{i}" for i in range(14)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 3]


def test_without_declared_languages_only_texts_without_letters_go(spark):
    rows = [(1, _text(1)), (2, "12 34 !"), (3, None), (4, "щука"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "CAST(NULL AS string) AS lang", "'s' AS source", "1L AS n_chars")
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_whole_short_benchmark_items_are_leaks(spark, tmp_path):
    items = ["which river is the longest here", "who named this river", "the longest river of this whole region"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, f"{_text(i)} {item} {_text(i + 9)}") for i, item in enumerate(items)] + [(3, _text(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == [1, 3]
