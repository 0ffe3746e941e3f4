"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from dealflow.llm.texts import read_documents


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = first = read_documents(spark, base)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.dtypes == first.dtypes
        docs = spark.createDataFrame(docs.collect(), first.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}
    assert 0.5 * first.count() < docs.count() < first.count()


def test_stages_handle_odd_documents(spark, data_dir, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            assert stage(spark, table, f"{data_dir}/sf0.001").dtypes == docs.dtypes
        docs = spark.createDataFrame(stage(spark, docs, f"{data_dir}/sf0.001").collect(), docs.schema)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()
