"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose
from timecard.session import scratch_path


def test_stages_judge_rows_and_not_ids(spark):
    # made-up texts: the word "vile" stands for what a toxic text says
    clean, toxic = ([f"{prose(i, 30)} {word} {prose(i + 1000, 10)}" for i in range(400)] for word in ("kind", "vile vile vile"))
    rows = [(i, t) for i, t in enumerate(clean + toxic)] + [(None, toxic[0]), (None, clean[0]), (0, toxic[1]), (400, clean[1])]
    docs, base = spark.createDataFrame(rows, "doc_id long, text string"), scratch_path(spark, "stages")
    labels = [(i, int(i >= 400), int(i < 400)) for i in range(1, 800) if i != 400]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{base}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor):
        found = {tuple(r) for r in stage(spark, docs, base).collect()}
        assert (None, clean[0]) in found and (400, clean[1]) in found
        assert (None, toxic[0]) not in found and (0, toxic[1]) not in found and (0, clean[0]) in found


def test_one_row_of_each_group_stays(spark):
    a, b, c = prose(41, 60), prose(42, 60), prose(43, 60)
    rows = [(5, a), (5, a), (None, a), (3, a + " end"), (None, b), (None, b), (3, c), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(3, a + " end"), (None, b), (3, c), (8, None)], key=str)
