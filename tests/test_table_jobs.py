"""Jobs that write tables: parsed exports with quarantine, cleaned text, scored posts."""

import os

from keytally.plans import exports, line_jobs


def test_parse_writes_table_and_quarantine(spark, small_dir, tmp_out):
    lines = spark.read.parquet(f"{small_dir}/tweet_lines.parquet")
    table, quarantine = os.path.join(tmp_out, "tweets"), os.path.join(tmp_out, "quarantine")
    exports.run_tweet_export_parse(spark, lines, table, quarantine)
    parsed = spark.read.parquet(table)
    bad = spark.read.parquet(quarantine)
    assert parsed.columns == exports.TWEET_COLUMNS
    assert bad.columns == ["file_name", "byte_offset", "raw", "reason"]
    typed = exports.tweet_records(lines)
    assert parsed.count() == typed.where("reason IS NULL").count()
    assert bad.count() == typed.where("reason IS NOT NULL").count()
    assert bad.where("reason IS NULL OR raw IS NULL").count() == 0


def test_attack_parse_writes_tables(spark, small_dir, tmp_out):
    lines = spark.read.parquet(f"{small_dir}/attack_log_lines.parquet")
    table, quarantine = os.path.join(tmp_out, "events"), os.path.join(tmp_out, "quarantine")
    exports.run_attack_log_parse(spark, lines, table, quarantine)
    assert spark.read.parquet(table).columns == exports.ATTACK_COLUMNS


def test_normalized_text_table(spark, small_dir, tmp_out):
    path = os.path.join(tmp_out, "text")
    line_jobs.run_normalized_record_text(spark, small_dir, path)
    assert spark.read.parquet(path).count() == line_jobs.normalized_record_text(spark, small_dir).count()


def test_security_reports_from_written_events(spark, small_dir, tmp_out):
    """Parse once, write the events table, run a report from it: same as from the raw lines."""
    from compare import rows_of
    from keytally.plans import security
    lines = spark.read.parquet(f"{small_dir}/attack_log_lines.parquet")
    table = os.path.join(tmp_out, "events")
    exports.run_attack_log_parse(spark, lines, table, os.path.join(tmp_out, "quarantine"))
    events = spark.read.parquet(table)
    for name in ("top_source_ips", "attack_sessions", "severity_protocol_crosstab"):
        from_table = getattr(security, f"{name}_from_events")(events)
        from_lines = getattr(security, name)(spark, small_dir)
        assert rows_of(from_table.collect()) == rows_of(from_lines.collect())


def test_post_reports_from_written_posts(spark, small_dir, tmp_out):
    """Write the de-duplicated posts once, run reports from them: same as from the raw feed."""
    from compare import rows_of
    from keytally.plans import posts as reports
    from keytally.sources.feed import posts
    path = os.path.join(tmp_out, "posts")
    posts(spark.read.parquet(f"{small_dir}/tweet_stream.parquet")).write.parquet(path)
    table = spark.read.parquet(path)
    for name in ("daily_keyword_counts", "hashtag_counts", "author_sessions", "top_authors_per_keyword"):
        from_table = getattr(reports, f"{name}_from_posts")(table)
        assert rows_of(from_table.collect()) == rows_of(getattr(reports, name)(spark, small_dir).collect())
