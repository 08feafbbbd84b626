"""Each stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with nulls, repeated rows and columns that clash with inner names; nothing is labelled."""
    rng, place = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(30)] + [None, "", "mail jo@example.com"]
    rows = [(k, t, None, f"s{k % 2}" if k % 5 else None, len(t or ""), "x", "x") for k, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    spark.createDataFrame([(0, texts[3]), (1, None)], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def test_stages_keep_clean_documents_and_columns(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, folder)
        assert result.columns == documents.columns
        kept[name] = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in result.collect())
        assert stage(spark, documents.limit(0), folder).count() == 0
    every = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in documents.collect())
    assert kept["toxicity"] == every
    # the repeated row and the copy of text 1 under a null id go
    assert kept["similar documents"] == [r for r in dict.fromkeys(every) if not r[0]]
    assert [r for r in every if r not in kept["benchmark leaks"]] == [r for r in every if r[1] == 3]
    assert (False, 32, "mail [email]") in kept["personal data"] and len(kept["personal data"]) == len(every)


def test_whole_pipeline_runs_without_labels(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() > 0 and mixed.where("taken > 3 * size").count() == 0
