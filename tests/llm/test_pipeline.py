"""Corpus stages on rows whose ids are missing or repeated."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import word_text


@pytest.mark.parametrize("from_files", [True, False])
def test_stages_judge_rows_with_odd_ids_on_their_own(spark, scratch, from_files):
    """Texts and the test item are made up."""
    item, shared = word_text(9, 30), word_text(8, 20)
    texts = [(None, f"{word_text(1, 40)}\n{shared}"), (None, word_text(2, 40)), (5, f"{word_text(3, 40)}\n{word_text(4, 20)}"),
             (5, f"{word_text(5, 40)}\n{shared}"), (6, word_text(2, 40)), (7, item), (7, word_text(6, 40)), (None, item + " end")]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in texts], "doc_id long, text string, n_chars long")
    if from_files:
        docs.repartition(3).write.parquet(f"{scratch}/docs")
        docs = spark.read.parquet(f"{scratch}/docs")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def left(stage):
        return sorted(r.text for r in stage(spark, docs, scratch).collect())

    every = [t for _, t in texts]
    assert left(corpus_pipeline.drop_test_items) == sorted(t for t in every if item not in t)
    assert left(corpus_pipeline.keep_one_of_each) == sorted({*every} - {item})
    assert left(corpus_pipeline.drop_repeated_lines) == sorted([*every[:3], word_text(5, 40), every[6], every[7]])
