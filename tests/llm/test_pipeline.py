"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], SCHEMA)


def text(name):
    return " ".join(f"{name}{k}" for k in range(30))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (4, text("c")), (4, text("c")), (3, text("d")), (None, text("d")), (2, text("d")), (4, text("e"))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), "").collect()
    expected = [(None, text("a")), (None, text("b")), (4, text("c")), (2, text("d")), (4, text("e"))]
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(expected)


def test_mix_takes_rows_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, text("a")), (None, "two words"), (4, text("c")), (4, "now three words")]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in mixed) == Counter(rows)


def test_mix_prefers_documents_labelled_good(spark, tmp_path):
    labels = [(k, k % 2, 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(k, "ten words " * 5, "en", "a" if k < 200 else "b", 50) for k in range(400)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).filter("source = 'a'").collect()
    taken = Counter(r["doc_id"] % 2 for r in mixed)
    assert taken[1] > 1.5 * taken[0]


@pytest.mark.parametrize("texts", [[], [None, "", "7 + 7", " "]])
def test_nothing_to_keep_gives_an_empty_result(spark, tmp_path, texts):
    documents(spark, [(k, t or "") for k, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
