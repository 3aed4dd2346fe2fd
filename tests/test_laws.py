"""Laws that tie reports together, on the small and odd tables."""

import pytest
from pyspark.sql import functions as F

from keytally.plans import line_jobs


@pytest.mark.parametrize("which", ["small", "odd"])
def test_per_file_counts_sum_to_job(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    by_file = line_jobs.keyword_counts_by_file(spark, tables).groupBy("keyword").agg(
        F.sum("n_records").alias("n"))
    summed = {r.keyword: r.n for r in by_file.collect()}
    job = {r.keyword: r.n_records for r in line_jobs.keyword_count_report(spark, tables).collect()}
    assert summed == job


@pytest.mark.parametrize("which", ["small", "odd"])
def test_audit_accounts_for_every_line(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    audit = line_jobs.dropped_line_audit(spark, tables).collect()
    for r in audit:
        assert r.n_lines == r.n_blank + r.n_short + r.n_empty_text + r.n_kept
    lines = spark.read.parquet(f"{tables}/tweet_lines.parquet")
    assert sum(r.n_lines for r in audit) == lines.count()
    assert sum(r.n_kept for r in audit) == line_jobs.normalized_record_text(spark, tables).count()
