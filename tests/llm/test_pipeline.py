"""The whole pipeline on small, odd and empty tables."""

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def written(spark, folder, source, docs):
    """Tables to run on: these documents, and the benchmark of ``source``."""
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_piece_comes_from_a_kept_document(spark, request, which, tokenizer_file):
    from corpus_pipeline import STAGES, run

    tables = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = docs
    for _, stage in STAGES[:-1]:
        assert kept.columns == docs.columns
        kept = stage(spark, kept, tables).persist()
    pieces = run(spark, tables).persist()
    assert 0 < kept.count() < docs.count()
    tokens = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"),
                                          F.count(F.lit(1)).alias("pieces"))
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    full = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert all(r.n == 4096 for r in full if r.sequence_id < len(full) - 1)


def test_no_documents_and_no_extra_columns(spark, small_dir, tmp_out, tokenizer_file):
    from corpus_pipeline import run

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert run(spark, written(spark, f"{tmp_out}/empty", small_dir, docs.limit(0))).collect() == []
    assert run(spark, written(spark, f"{tmp_out}/plain", small_dir, docs.select("doc_id", "text").limit(40))).count() > 0
