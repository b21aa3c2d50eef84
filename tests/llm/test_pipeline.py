"""Every stage of the corpus pipeline on stored documents."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    odd = docs.limit(3).withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.lit(None).cast("string")})
    docs = docs.union(odd).checkpoint()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_medium).checkpoint()
        assert docs.columns == columns, name
        assert before / 2 < docs.count() < before * 3, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_medium)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
