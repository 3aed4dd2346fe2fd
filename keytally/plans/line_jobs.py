"""The keyword count job and the reports built on the same line split.

A line is split on a delimiter regex with quotes meaning nothing; one field,
chosen by zero-based position, is trimmed of U+0000..U+0020 and lower-cased.
The line is usable when that text is non-empty.  Blank, short and empty-text
lines all give NULL or empty text, and empty text contains no keyword, so the
counting jobs need no separate filters: one projection computes the text,
a ``Generate`` emits the matching keywords and a partial aggregation combines
the hits of each task before the (tiny) shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally import DEFAULT_KEYWORDS
from keytally.functions.keywords import clean_keywords
from keytally.functions.text import is_blank, normalized_field, split_fields, whitespace_tokens
from keytally.operators.keywords import (
    count_by_keyword, dictionary_keywords, order_by_keyword,
    require_keywords, tag_keywords, tag_with_dictionary,
)
from keytally.operators.records import (
    blank_line_filter, positional_projection, regex_field_split, short_record_filter, validate_index,
)
from keytally.operators.text import empty_text_filter, lowercase_text, trim_text
from keytally.sources.lines import read_table, read_text_lines
from keytally.sources.reports import path_exists, write_tsv_report

TWEET_TEXT_INDEX = 10
ATTACK_TYPE_INDEX = 10
ATTACK_PAYLOAD_INDEX = 8


# --------------------------------------------------------------------------
# DataFrame -> DataFrame building blocks


def with_line_text(lines: DataFrame, delimiter: str = ",", index: int = TWEET_TEXT_INDEX,
                   value_col: str = "value", out_col: str = "text") -> DataFrame:
    """Add the normalised text of field ``index``; NULL or empty when unusable."""
    index = validate_index(index)
    return lines.withColumn(out_col, normalized_field(value_col, delimiter, index))


def usable_line_text(lines: DataFrame, delimiter: str = ",", index: int = TWEET_TEXT_INDEX,
                     value_col: str = "value") -> DataFrame:
    """Lines that yield non-empty text, with that text in ``text``."""
    return with_line_text(lines, delimiter, index, value_col).where(F.col("text") != F.lit(""))


def count_keyword_lines(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                        delimiter: str = ",", index: int = TWEET_TEXT_INDEX,
                        value_col: str = "value") -> DataFrame:
    """(keyword, n_records): lines whose text contains each keyword, sorted by keyword."""
    words = clean_keywords(keywords)
    text = with_line_text(lines.select(value_col), delimiter, index, value_col).select("text")
    return order_by_keyword(count_by_keyword(tag_keywords(text, words)))


def count_dictionary_lines(lines: DataFrame, dictionary: DataFrame, delimiter: str = ",",
                           index: int = TWEET_TEXT_INDEX, value_col: str = "value") -> DataFrame:
    """(keyword, n_records) for the usable keywords of a dictionary table; raises if it has none."""
    keywords = dictionary_keywords(dictionary)
    require_keywords(keywords)
    text = usable_line_text(lines.select(value_col), delimiter, index, value_col).select("text")
    return order_by_keyword(count_by_keyword(tag_with_dictionary(text, keywords)))


def keyword_coverage(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(keyword, n_records) for every usable keyword of a dictionary table, zero included."""
    keywords = dictionary_keywords(dictionary)
    counts = count_by_keyword(tag_with_dictionary(usable_line_text(lines.select("value")).select("text"), keywords))
    return keywords.join(counts, "keyword", "left").select(
        "keyword", F.coalesce("n_records", F.lit(0)).alias("n_records"))


# --------------------------------------------------------------------------
# File jobs: text files in, tab-separated report out


def run_keyword_count_job(spark: SparkSession, input_path: str, output_path: str,
                          text_index: int, delimiter: str = ",",
                          keywords: Iterable[str] = DEFAULT_KEYWORDS) -> None:
    """Count lines of delimited text files whose text field mentions each keyword.

    Every line of every file under ``input_path`` is read (header lines are
    data).  Arguments are validated and the output folder is checked before
    any data is read; an existing output folder fails the job.
    """
    index = validate_index(text_index)
    words = clean_keywords(keywords)
    if path_exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    lines = read_text_lines(spark, input_path)
    counts = count_keyword_lines(lines, words, delimiter, index)
    write_tsv_report(counts, output_path, order_by=["keyword"])


def run_dictionary_keyword_count_job(spark: SparkSession, input_path: str, dictionary: DataFrame,
                                     output_path: str, text_index: int,
                                     delimiter: str = ",") -> None:
    """The keyword count job with its keywords taken from a dictionary table."""
    index = validate_index(text_index)
    if path_exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    require_keywords(dictionary_keywords(dictionary))
    lines = read_text_lines(spark, input_path)
    counts = count_dictionary_lines(lines, dictionary, delimiter, index)
    write_tsv_report(counts, output_path, order_by=["keyword"])


def word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(word, n_occurrences) over whitespace-separated tokens, sorted by word."""
    words = lines.select(F.explode(whitespace_tokens(value_col)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences"))
    return counts.orderBy("word")


def run_word_count_job(spark: SparkSession, input_path: str, output_path: str,
                       num_files: int = 1) -> None:
    """Stock word count over text files, written as a sorted TSV report."""
    if path_exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    counts = word_counts(read_text_lines(spark, input_path))
    write_tsv_report(counts, output_path, order_by=["word"], num_files=num_files)


# --------------------------------------------------------------------------
# Reports over export line tables (file_name, byte_offset, value)


def line_classes(lines: DataFrame, delimiter: str = ",", index: int = TWEET_TEXT_INDEX) -> DataFrame:
    """Classify each line as blank, short, empty_text or kept."""
    index = validate_index(index)
    n_fields = F.size(split_fields("value", delimiter))
    text = normalized_field("value", delimiter, index)
    cls = (F.when(is_blank("value"), F.lit("blank"))
           .when(n_fields <= F.lit(index), F.lit("short"))
           .when(text == F.lit(""), F.lit("empty_text"))
           .otherwise(F.lit("kept")))
    return lines.withColumn("line_class", cls)


def dropped_line_counts(lines: DataFrame, delimiter: str = ",", index: int = TWEET_TEXT_INDEX) -> DataFrame:
    """Per file: n_lines and how many lines fall in each class."""
    classed = line_classes(lines.select("file_name", "value"), delimiter, index)
    def n(cls: str):
        return F.count(F.when(F.col("line_class") == F.lit(cls), F.lit(1))).alias(f"n_{cls}")
    return classed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), n("blank"), n("short"), n("empty_text"), n("kept"))


def keyword_pairs(text: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """One row per record and unordered pair of keywords both contained in it."""
    words = sorted(clean_keywords(keywords))
    t = F.col("text")
    pairs = [F.when(t.contains(F.lit(a)) & t.contains(F.lit(b)),
                    F.struct(F.lit(a).alias("keyword_a"), F.lit(b).alias("keyword_b")))
             for i, a in enumerate(words) for b in words[i + 1:]]
    exploded = text.select(F.explode(F.array(*pairs)).alias("pair")).where(F.col("pair").isNotNull())
    return exploded.select("pair.keyword_a", "pair.keyword_b")


def topic_line_counts(text: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(topic, n_records): records mentioning any keyword of each topic, once per topic."""
    pairs = dictionary_keywords(dictionary, keep_topic=True)
    with_id = text.withColumn("_line", F.monotonically_increasing_id())
    topics = tag_with_dictionary(with_id, pairs).select("_line", "topic").distinct()
    return topics.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"))


# --------------------------------------------------------------------------
# Reports by name: (spark, tables_dir) -> DataFrame


def keyword_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword count job over the tweet export lines, as a DataFrame."""
    return count_keyword_lines(read_table(spark, tables_dir, "tweet_lines"))


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock word count over every tweet export line."""
    return word_counts(read_table(spark, tables_dir, "tweet_lines"))


def dictionary_keyword_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword count job with keywords from the dictionary table."""
    return count_dictionary_lines(read_table(spark, tables_dir, "tweet_lines"),
                                  read_table(spark, tables_dir, "keyword_dictionary"))


def normalized_record_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, byte_offset, text) for every usable tweet export line."""
    lines = read_table(spark, tables_dir, "tweet_lines")
    return usable_line_text(lines.select("file_name", "byte_offset", "value")).drop("value")


def keyword_record_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, byte_offset, keyword) for each usable line and keyword it contains."""
    lines = read_table(spark, tables_dir, "tweet_lines").select("file_name", "byte_offset", "value")
    text = with_line_text(lines).drop("value")
    return tag_keywords(text, DEFAULT_KEYWORDS).select("file_name", "byte_offset", "keyword")


def dropped_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, how many lines the keyword job keeps and each filter drops."""
    return dropped_line_counts(read_table(spark, tables_dir, "tweet_lines"))


def keyword_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, keyword, n_records): the keyword count job per export file."""
    lines = read_table(spark, tables_dir, "tweet_lines").select("file_name", "value")
    tagged = tag_keywords(with_line_text(lines).select("file_name", "text"), DEFAULT_KEYWORDS)
    return tagged.groupBy("file_name", "keyword").agg(F.count(F.lit(1)).alias("n_records"))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword_a, keyword_b, n_records): lines mentioning both keywords of a pair."""
    lines = read_table(spark, tables_dir, "tweet_lines").select("value")
    pairs = keyword_pairs(with_line_text(lines).select("text"), DEFAULT_KEYWORDS)
    return pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("n_records"))


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable dictionary keyword with its line count, zero included."""
    return keyword_coverage(read_table(spark, tables_dir, "tweet_lines"),
                            read_table(spark, tables_dir, "keyword_dictionary"))


def keyword_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, n_records): lines mentioning any keyword of each dictionary topic."""
    lines = read_table(spark, tables_dir, "tweet_lines").select("value")
    text = usable_line_text(lines).select("text")
    return topic_line_counts(text, read_table(spark, tables_dir, "keyword_dictionary"))


def field_value_frequency(spark: SparkSession, tables_dir: str, index: int = ATTACK_TYPE_INDEX) -> DataFrame:
    """(value, n_records): the naive split-and-count over one field of the security log lines."""
    lines = read_table(spark, tables_dir, "attack_log_lines").select("value")
    values = usable_line_text(lines, ",", index).select(F.col("text").alias("value"))
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("n_records")).orderBy("value")


def payload_keyword_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword count job over security-event payloads with the dictionary's keywords."""
    return count_dictionary_lines(read_table(spark, tables_dir, "attack_log_lines"),
                                  read_table(spark, tables_dir, "keyword_dictionary"),
                                  index=ATTACK_PAYLOAD_INDEX)


def chained_record_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, byte_offset, text) from the line cleaning steps applied one at a time.

    Blank filter, regex split, short-record filter, positional projection,
    trim, lower-case and empty-text filter, each as its own DataFrame step.
    The result equals :func:`normalized_record_text`, which fuses the steps
    into one projection; this form is the one to extend step by step.
    """
    lines = read_table(spark, tables_dir, "tweet_lines").select("file_name", "byte_offset", "value")
    steps = (lines.transform(blank_line_filter)
             .transform(regex_field_split)
             .transform(lambda df: short_record_filter(df, TWEET_TEXT_INDEX))
             .transform(lambda df: positional_projection(df, TWEET_TEXT_INDEX))
             .transform(trim_text)
             .transform(lowercase_text)
             .transform(empty_text_filter))
    return steps.select("file_name", "byte_offset", "text")


def dictionary_count_by_substring_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary keyword count; dictionaries of every size are counted by the substring join."""
    return dictionary_keyword_count_report(spark, tables_dir)


def run_normalized_record_text(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    """Write the cleaned text of every usable tweet export line as a Parquet table."""
    normalized_record_text(spark, tables_dir).write.mode("errorifexists").parquet(table_path)
