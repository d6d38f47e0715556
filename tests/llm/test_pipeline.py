"""The corpus pipeline as a whole, on rows with gaps, repeats and clashing column names, and on nothing."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermolake.config import table_path
from thermolake.llm import near_copies
from thermolake.sources.tables import read_table

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")


def test_near_copies_keep_columns_with_names_used_inside(spark):
    rows = [(1, "one two three four five six", "a", 5), (2, "one two three four five six", "b", 6), (3, None, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stay_id string, stay_version int")
    assert sorted(tuple(r) for r in near_copies.keep_one_of_each(docs).collect()) == [rows[0], rows[2]]


@needs_vocabulary
def test_pipeline_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not present")
    given = {r.doc_id for r in read_table(spark, folder, "documents").select("doc_id").collect()}
    found = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    assert kept <= given and len(kept) > len(given) / 2
    assert found.where("NOT exact").isEmpty()


@needs_vocabulary
def test_pipeline_on_empty_tables(spark, data_root, scratch):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).where(F.lit(False)).write.parquet(table_path(scratch, name))
    assert corpus_pipeline.run(spark, scratch).isEmpty()
