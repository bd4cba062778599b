from __future__ import annotations

import corpus_pipeline
from edgetally.llm.stages import stage


def test_stages_keep_columns_and_clean_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        # Columns that stages make themselves.
        docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'own' score", "doc_id epoch")
        columns, left = docs.columns, docs
        for name, apply in corpus_pipeline.STAGES:
            before, left = left, stage(apply(spark, left, folder), "test")
            if apply is not corpus_pipeline.packed_sequences:
                assert left.columns == columns
                assert left.where("score = 'own' and epoch = doc_id").count() == left.count()
            if apply is corpus_pipeline.known_language:
                assert left.count() > 0.97 * before.where("text rlike '[a-z]'").count()
        assert left.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
