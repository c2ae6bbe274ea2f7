"""The corpus pipeline on the smallest tables and on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.odd_rows import frame


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == columns, name
        n = docs.count()
        docs = corpus_pipeline.written(kept, "test")
        assert n * 0.7 < docs.count() <= n, name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert last.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert last.count() == docs.count()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stages_take_odd_and_empty_tables(spark, sf_small, stage):
    stage[1](spark, frame(spark), sf_small).collect()
    assert stage[1](spark, frame(spark, []), sf_small).count() == 0


def test_one_of_repeated_rows_stays(spark, sf_small):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark), sf_small)
    assert kept.groupBy("doc_id").count().where(F.col("count") > 1).count() == 0
    assert {4} <= {row.doc_id for row in kept.collect()} and 5 not in {row.doc_id for row in kept.collect()}


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_stages_pass_on_columns_of_any_name(spark, sf_small, stage):
    names = ("id", "kept", "n_removed", "n_bytes", "n_spans", "document", "component_id", "n_chars", "label", "runs")
    docs = frame(spark).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    kept = stage[1](spark, docs, sf_small)
    assert kept.columns == docs.columns
    for row in kept.collect():
        assert [row[name] for name in names if name != "n_chars"] == [f"{name}{row.doc_id}" for name in names if name != "n_chars"]
