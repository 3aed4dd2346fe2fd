"""Typed parsing of raw CSV export lines, with a quarantine for bad records.

Records are rebuilt quote-aware by :mod:`keytally.sources.csv_records`;
a record is valid when it has exactly the header's number of fields and
every typed field converts.  Empty fields become NULL.  Records that fail
keep their file, offset, raw text and the reason, for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally import DEFAULT_KEYWORDS
from keytally.functions.text import lower_text, split_fields, strip_ws
from keytally.functions.time import parse_utc
from keytally.operators.keywords import count_by_keyword, order_by_keyword, tag_keywords
from keytally.sources.csv_records import DEFAULT_CHUNK_BYTES, parse_records, rebuild_records
from keytally.session import reliable_checkpoint
from keytally.sources.lines import read_export_lines, read_table
from keytally.sources.reports import path_exists, write_tsv_report

TWEET_HEADER = ("id", "user_name", "user_location", "user_description", "user_created",
                "user_followers", "user_friends", "user_favourites", "user_verified", "date",
                "text", "hashtags", "source", "retweets", "favorites", "is_retweet")
ATTACK_HEADER = ("event_time", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
                 "packet_length", "traffic_type", "payload", "anomaly_score", "attack_type",
                 "attack_signature", "action", "severity", "device", "segment", "log_source")

_INTEGER = r"^-?[0-9]+$"


def _field(i: int) -> Column:
    raw = F.col("fields")[i]
    return F.when(raw != F.lit(""), raw)


def _integer(i: int, type_name: str) -> tuple[Column, Column]:
    raw = _field(i)
    value = F.when(raw.rlike(_INTEGER), raw.try_cast(type_name))
    return value, raw.isNull() | value.isNotNull()


def _boolean(i: int) -> tuple[Column, Column]:
    raw = _field(i)
    value = F.when(raw == F.lit("True"), F.lit(True)).when(raw == F.lit("False"), F.lit(False))
    return value, raw.isNull() | value.isNotNull()


def _timestamp(i: int, *patterns: str) -> tuple[Column, Column]:
    raw = _field(i)
    value = parse_utc(raw, *patterns)
    return value, raw.isNull() | value.isNotNull()


def _double(i: int) -> tuple[Column, Column]:
    raw = _field(i)
    value = raw.try_cast("double")
    return value, raw.isNull() | value.isNotNull()


def _string(i: int) -> tuple[Column, Column]:
    return _field(i), F.lit(True)


def _typed(records: DataFrame, header: tuple[str, ...], spec: list[tuple[str, tuple[Column, Column]]]) -> DataFrame:
    """Apply the typed field spec; add ``reason`` (NULL when the record is valid)."""
    parsed = parse_records(records, header)
    reason = F.when(~F.col("valid_width"), F.format_string(
        f"expected {len(header)} fields, found %d", F.col("n_fields")))
    for name, (_, ok) in spec:
        reason = reason.when(~ok, F.lit(f"cannot convert {name}"))
    cols = [F.when(F.col("valid_width"), value).alias(name) for name, (value, _) in spec]
    return parsed.select("file_name", "byte_offset", "record", "first_line", *cols, reason.alias("reason"))


def tweet_records(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Every rebuilt tweet export record with typed columns and a ``reason`` for failures."""
    records = rebuild_records(lines, ",".join(TWEET_HEADER), chunk_bytes)
    ts = "yyyy-MM-dd HH:mm:ss"
    hashtags_raw = _field(11)
    hashtags = F.when(hashtags_raw.isNull() | (strip_ws(hashtags_raw) == F.lit("")),
                      F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(hashtags_raw, F.lit(r"'([^']*)'"), 1))
    spec = [
        ("tweet_id", _integer(0, "bigint")), ("user_name", _string(1)), ("user_location", _string(2)),
        ("user_description", _string(3)), ("user_created", _timestamp(4, ts)),
        ("user_followers", _integer(5, "bigint")), ("user_friends", _integer(6, "bigint")),
        ("user_favourites", _integer(7, "bigint")), ("user_verified", _boolean(8)),
        ("posted_at", _timestamp(9, ts)), ("text", _string(10)), ("hashtags", (hashtags, F.lit(True))),
        ("source", _string(12)), ("retweets", _integer(13, "bigint")), ("favorites", _integer(14, "bigint")),
        ("is_retweet", _boolean(15)),
    ]
    return _typed(records, TWEET_HEADER, spec)


def attack_records(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Every rebuilt security-event record with typed columns and a ``reason`` for failures."""
    records = rebuild_records(lines, ",".join(ATTACK_HEADER), chunk_bytes)
    spec = [
        ("event_time", _timestamp(0, "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("src_ip", _string(1)), ("dst_ip", _string(2)), ("src_port", _integer(3, "int")),
        ("dst_port", _integer(4, "int")), ("protocol", _string(5)), ("packet_length", _integer(6, "int")),
        ("traffic_type", _string(7)), ("payload", _string(8)), ("anomaly_score", _double(9)),
        ("attack_type", _string(10)), ("attack_signature", _string(11)), ("action", _string(12)),
        ("severity", _string(13)), ("device", _string(14)), ("segment", _string(15)),
        ("log_source", _string(16)),
    ]
    return _typed(records, ATTACK_HEADER, spec)


TWEET_COLUMNS = ["file_name", "byte_offset", "tweet_id", "user_name", "user_location", "user_description",
                 "user_created", "user_followers", "user_friends", "user_favourites", "user_verified",
                 "posted_at", "text", "hashtags", "source", "retweets", "favorites", "is_retweet"]
ATTACK_COLUMNS = ["file_name", "byte_offset"] + [c for c in ATTACK_HEADER]


def valid(typed: DataFrame, columns: list[str]) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(*columns)


def quarantined(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull()).select(
        "file_name", "byte_offset", F.col("record").alias("raw"), "reason")


def write_parsed(typed: DataFrame, columns: list[str], table_path: str, quarantine_path: str,
                 mode: str = "errorifexists") -> None:
    """Write the valid records and the quarantine as two Parquet tables.

    The typed records are checkpointed once (to the folder named by
    ``spark.checkpoint.dir``) so both writes read the same parse.
    """
    typed = reliable_checkpoint(typed)
    valid(typed, columns).write.mode(mode).parquet(table_path)
    quarantined(typed).write.mode(mode).parquet(quarantine_path)


def parsed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed security events of the ``attack_log_lines`` table."""
    return valid(attack_records(read_table(spark, tables_dir, "attack_log_lines")), ATTACK_COLUMNS)


# --------------------------------------------------------------------------
# Reports by name


def tweet_export_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tweet records parsed from the raw export lines (valid records only)."""
    return valid(tweet_records(read_table(spark, tables_dir, "tweet_lines")), TWEET_COLUMNS)


def attack_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed security events parsed from the raw export lines (valid records only)."""
    return parsed_events(spark, tables_dir)


def count_keyword_records(records: DataFrame, header=TWEET_HEADER, text_index: int = 10,
                          keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """(keyword, n_records) over rebuilt records with exactly the header's width."""
    parsed = parse_records(records, header)
    text = parsed.where(F.col("valid_width")).select(
        F.lower(strip_ws(F.col("fields")[text_index])).alias("text"))
    return order_by_keyword(count_by_keyword(tag_keywords(text, keywords)))


def csv_keyword_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-aware keyword count over tweet records with exactly 16 fields."""
    lines = read_table(spark, tables_dir, "tweet_lines")
    return count_keyword_records(rebuild_records(lines, ",".join(TWEET_HEADER)))


def run_csv_keyword_count_job(spark: SparkSession, input_path: str, output_path: str,
                              header=TWEET_HEADER, text_index: int = 10,
                              keywords=DEFAULT_KEYWORDS) -> None:
    """Quote-aware keyword count over CSV export files, written as a sorted TSV report.

    Records are rebuilt from the files' lines (quoted commas and line breaks
    handled); header and blank lines are skipped and only records with one
    field per header column count.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    # Written once: a line's id depends on the input splits, which can differ between two reads of the files.
    lines = reliable_checkpoint(read_export_lines(spark, input_path))
    records = rebuild_records(lines, ",".join(header), order_col="line_id", chunk_col="split_start")
    counts = count_keyword_records(records, header, text_index, keywords)
    write_tsv_report(counts, output_path, order_by=["keyword"])


def split_divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: valid records, and how many the naive comma split reads a different text for."""
    lines = read_table(spark, tables_dir, "tweet_lines")
    records = parse_records(rebuild_records(lines, ",".join(TWEET_HEADER)), TWEET_HEADER)
    records = records.where(F.col("valid_width"))
    quoted = lower_text(strip_ws(F.col("fields")[10]))
    naive = lower_text(strip_ws(F.get(split_fields("first_line", ","), F.lit(10))))
    diverging = naive.isNull() | (naive != quoted)
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(diverging, F.lit(1))).alias("n_diverging"))


def attack_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(attack_type, n_events) over records with exactly 17 fields, type folded."""
    lines = read_table(spark, tables_dir, "attack_log_lines")
    records = parse_records(rebuild_records(lines, ",".join(ATTACK_HEADER)), ATTACK_HEADER)
    folded = F.lower(strip_ws(F.col("fields")[10]))
    types = records.where(F.col("valid_width")).select(
        F.when(folded != F.lit(""), folded).alias("attack_type"))
    return types.groupBy("attack_type").agg(F.count(F.lit(1)).alias("n_events"))


def run_tweet_export_parse(spark: SparkSession, lines: DataFrame, table_path: str,
                           quarantine_path: str) -> None:
    """Parse tweet export lines into a typed table plus a quarantine of failed records."""
    write_parsed(tweet_records(lines), TWEET_COLUMNS, table_path, quarantine_path)


def run_attack_log_parse(spark: SparkSession, lines: DataFrame, table_path: str,
                         quarantine_path: str) -> None:
    """Parse security-event export lines into a typed table plus a quarantine of failed records."""
    write_parsed(attack_records(lines), ATTACK_COLUMNS, table_path, quarantine_path)
