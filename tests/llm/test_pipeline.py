"""The corpus pipeline over whole tables."""

from __future__ import annotations

import corpus_pipeline
from millrace.sources.lines import read_table
from tests.conftest import tables_dir


def test_each_stage_keeps_the_columns_and_decides(spark, tmp_path):
    folder = tables_dir("sf0.01")
    docs = read_table(spark, f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] >= counts[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]
