"""Streaming reports and the CSV file job when tables are folders and read layouts change."""

import os

import pytest

from compare import rows_of
from keytally.plans.exports import csv_keyword_count, run_csv_keyword_count_job
from keytally.plans.line_jobs import count_dictionary_lines, topic_line_counts
from keytally.streaming import feed_jobs

REPORTS = [feed_jobs.delivery_ingest, feed_jobs.tweet_state_merge, feed_jobs.streaming_keyword_counts,
           feed_jobs.streaming_windowed_keyword_counts, feed_jobs.incremental_keyword_count]


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for table in ("tweet_stream", "tweet_lines"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_folder_of_part_files_equals_one_file(spark, small_dir, folder_dir, report):
    assert rows_of(report(spark, folder_dir).collect()) == rows_of(report(spark, small_dir).collect())


def test_landing_after_a_cut_off_first_write(spark, small_dir, tmp_out):
    os.makedirs(f"{tmp_out}/table/_temporary")
    stream = feed_jobs._feed_stream(spark, small_dir)
    feed_jobs.start_delivery_ingest(stream, f"{tmp_out}/table", f"{tmp_out}/checkpoint", True).awaitTermination()
    want = spark.read.parquet(f"{small_dir}/tweet_stream.parquet").select("delivery_id").distinct().count()
    assert feed_jobs.read_landed(spark, f"{tmp_out}/table").count() == want


def test_csv_file_job_writes_its_lines_once(spark, small_dir, tmp_out, monkeypatch):
    """The split layout changes after the first read of the files, as when executors join."""
    from keytally.plans import exports

    lines = spark.read.parquet(f"{small_dir}/tweet_lines.parquet").dropDuplicates(["file_name", "byte_offset"])
    lines.repartition(1).sortWithinPartitions("file_name", "byte_offset").select(
        "file_name", "value").write.partitionBy("file_name").text(f"{tmp_out}/in")
    rebuild = exports.rebuild_records

    def later(*args, **kwargs):
        records = rebuild(*args, **kwargs)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        return records

    monkeypatch.setattr(exports, "rebuild_records", later)
    try:
        run_csv_keyword_count_job(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = [tuple(r.value.split("\t")) for r in spark.read.text(f"{tmp_out}/out").collect()]
    assert sorted(got) == sorted((r.keyword, str(r.n_records)) for r in csv_keyword_count(spark, small_dir).collect())


@pytest.mark.parametrize("n", [60, 1_001, 20_000])
def test_dictionaries_of_any_size(spark, n):
    lines = spark.createDataFrame([("k5x, k17x",), ("k5x k5x",), ("none",)], "value string")
    words = spark.range(n).selectExpr("concat('k', id, 'x') keyword", "'t' topic", "true active")
    got = {r.keyword: r.n_records for r in count_dictionary_lines(lines, words, "\\|", 0).collect()}
    assert got == {"k5x": 2, "k17x": 1}
    topics = topic_line_counts(lines.withColumnRenamed("value", "text"), words).collect()
    assert [(r.topic, r.n_records) for r in topics] == [("t", 2)]
