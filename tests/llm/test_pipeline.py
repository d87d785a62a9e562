"""The corpus pipeline, and that its stages lose no documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ledgerlens.llm import simhash
from ledgerlens.llm.tables import labelled_sample

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def document(i, text):
    return (i, text, "en", "made up", len(text or ""))


@pytest.fixture()
def folder(spark, workdir):
    """Made-up documents of unrelated words, some odd ones, and no labels."""
    docs = [document(i, " ".join(f"w{i * 31 + k * k}" for k in range(40))) for i in range(30)]
    docs += [document(30, docs[4][1]), document(31, None), document(None, "no id"), document(33, "")]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def test_without_labels_no_document_is_rejected(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    # Document 30 repeats another one, and 33 is as empty as 31.
    assert sorted(str(r.doc_id) for r in packed.collect()) == sorted(map(str, [*range(30), 31, None]))


def test_labels_of_one_kind_reject_nothing(spark, folder, workdir):
    os.mkdir(f"{workdir}/poor")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS quality", "0 AS toxic").where("doc_id IS NOT NULL").write.parquet(f"{workdir}/poor/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, f"{workdir}/poor").count() == docs.count()


def test_small_parts_of_a_corpus_have_their_share_of_labels(spark):
    labels = spark.range(20_000).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    docs = spark.createDataFrame([(i, "text") for i in range(0, 20_000, 1000)], "doc_id long, text string")
    assert labelled_sample(docs, labels, "quality", 100).count() == 20


def test_an_id_with_two_texts_loses_neither_group(spark):
    one, other, third = (" ".join(f"{w}{k * k}" for k in range(50)) for w in "abc")
    rows = [(5, one), (7, one), (3, other), (5, other), (9, third), (9, third)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(3, other), (5, one), (9, third)]


def test_empty_tables_give_empty_results(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
