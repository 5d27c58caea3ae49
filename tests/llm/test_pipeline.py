"""The corpus pipeline from end to end on a small folder."""

from __future__ import annotations

import corpus_pipeline
from areal.llm.storage import written


def test_stages_take_effect(spark, data_root):
    root = str(data_root / "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, root), "test-stage")
        kept[name] = docs.count()
        assert docs.columns == columns or name == "tokens"
    assert kept["quality"] > kept["near copies"] >= kept["benchmark"] > 0
    assert kept["tokens"] == kept["mix"] > kept["benchmark"]


def test_empty_table(spark, data_root):
    root = str(data_root / "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, root), "test-stage")
        assert docs.isEmpty()
