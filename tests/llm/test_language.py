"""Language identification: evidence in turn, odd rows, and agreement with stored declarations."""

from __future__ import annotations

import os

from gaugeflow.llm import common, language

EN = "the thing that was there and this other one with the weather"
DE = "der und die das nicht ein auch schön für über eine straße"


def test_each_kind_of_evidence_counts(spark):
    common.prepare(spark)
    rows = [(i, EN, "en-US", "a.example.com", "com") for i in range(40)]
    rows += [(100 + i, DE, "DE", "b.example.de", "de") for i in range(40)]
    rows += [(200, EN, "de", "a.example.com", "com"), (201, "xx", "de", None, None), (202, "xx", None, "b.example.de", "de"),
             (203, "xx", None, "new.example.de", "de"), (204, None, "en", None, None), (205, "123 !!", "en", "a", "b"),
             (206, DE * 3000, "", None, None), (None, EN, "not a language", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string")
    got = {r.doc_id: r for r in language.identify(docs.withColumn("language", docs.doc_id)).collect()}
    assert {got[i].language for i in range(40)} == {"en"} and {got[100 + i].language for i in range(40)} == {"de"}
    assert [got[i].language for i in (200, 201, 202, 204, 205, 206, None)] == ["en", "de", "de", None, None, "de", "en"]
    assert got[204].confidence == 0 and got[202].confidence > 0.6


def test_nothing_declared_and_empty_table(spark):
    common.prepare(spark)
    docs = spark.createDataFrame([(1, EN), (2, None)], "doc_id long, text string")
    assert [r.language for r in language.identify(docs).collect()] == [None, None]
    assert language.identify(docs.limit(0)).count() == 0


def test_stored_documents_and_pages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = language.identify_documents_job(spark, folder).where("declared is not null and language is not null").collect()
    assert sum(r.language == r.declared for r in got) >= 0.97 * len(got) > 100
    pages = language.identify_pages_job(spark, folder).collect()
    assert sum(r.language == r.declared for r in pages) >= 0.9 * len(pages)


def test_rare_languages_are_told_among_many(spark):
    common.prepare(spark)
    codes = ["is", "fi", "haw", "eu", "cy"]
    rare = {c: " ".join(f"{a}{c}{b}" for a in "aeiou" for b in ("ka", "lo", "mi", "tu")) for c in codes}
    rows = [(i, EN, "en") for i in range(3000)]
    rows += [(10_000 + 10 * k + i, rare[c] * 2, c) for k, c in enumerate(codes) for i in range(8)]
    # The right language without a declaration, and codes that name no language.
    rows += [(20_000 + k, rare[c], None) for k, c in enumerate(codes)] + [(30_000 + i, EN * 9, "qqq") for i in range(9)]
    got = {r.doc_id: r.language for r in language.identify(
        spark.createDataFrame(rows, "doc_id long, text string, declared string")).collect()}
    for k, c in enumerate(codes):
        assert {got[10_000 + 10 * k + i] for i in range(8)} | {got[20_000 + k]} == {c}
    assert {got[i] for i in got if i < 3000 or i >= 30_000} == {"en"}
