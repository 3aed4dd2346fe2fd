"""Reports that help to set up the keyword count job and to judge its hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally import DEFAULT_KEYWORDS
from keytally.functions.keywords import clean_keywords, keyword_hits
from keytally.functions.text import is_blank, lower_text, split_fields, strip_ws, unicode_words
from keytally.operators.keywords import tag_keywords
from keytally.plans.line_jobs import with_line_text
from keytally.sources.lines import read_table


def field_profile(lines: DataFrame, delimiter: str = ",", keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per zero-based field position: lines, filled lines, distinct values, mean length, keyword lines.

    Values are counted by position and digest first, so that a position's values
    are spread over all tasks and long ones are not shuffled.
    """
    fields = lines.where(~is_blank("value")).select(
        F.posexplode(split_fields("value", delimiter)).alias("position", "raw"))
    mentions = F.exists(keyword_hits(lower_text("value"), clean_keywords(keywords)), lambda hit: hit.isNotNull())
    values = fields.select("position", strip_ws("raw").alias("value")).select(
        "position", F.unhex(F.md5("value")).alias("digest"), F.length("value").alias("length"),
        mentions.alias("mentions")).groupBy("position", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.first("length").alias("length"), F.first("mentions").alias("mentions"))
    filled = F.when(F.col("length") > 0, F.col("n"))
    return values.groupBy("position").agg(
        F.sum("n").alias("n_lines"), F.coalesce(F.sum(filled), F.lit(0)).alias("n_filled"),
        F.count(filled).alias("n_distinct"), (F.sum(filled * F.col("length")) / F.sum(filled)).alias("mean_length"),
        F.coalesce(F.sum(F.when(F.col("mentions"), F.col("n"))), F.lit(0)).alias("n_keyword_lines"))


def export_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each field position of the export lines holds, to choose the job's text index."""
    return field_profile(read_table(spark, tables_dir, "tweet_lines").select("value"))


def matched_words(lines: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """(keyword, word, n_records): lines whose text has each word that contains a keyword."""
    text = with_line_text(lines.select("value"))
    words = text.select(F.explode(F.array_distinct(unicode_words("text"))).alias("word"))
    return tag_keywords(words, keywords, text_col="word").groupBy("keyword", "word").agg(
        F.count(F.lit(1)).alias("n_records"))


def keyword_matched_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words in which the keyword count job finds each keyword, such as unboxing for boxing."""
    return matched_words(read_table(spark, tables_dir, "tweet_lines"))


def landing_day(file_name: str = "file_name"):
    """The date that names the folder directly holding a file, else null."""
    folder = F.regexp_extract(file_name, r"([^/]*)/[^/]*$", 1)
    return F.when(folder.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), folder.try_cast("date"))


def keyword_count_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(landing_day, keyword, n_records): the keyword count job per landing day of the files."""
    lines = read_table(spark, tables_dir, "tweet_lines").select(landing_day().alias("landing_day"), "value")
    tagged = tag_keywords(with_line_text(lines).select("landing_day", "text"), DEFAULT_KEYWORDS)
    return tagged.groupBy("landing_day", "keyword").agg(F.count(F.lit(1)).alias("n_records"))


def _spellings(keyword: str) -> tuple[list[str], list[str]]:
    """The keyword with two neighbouring letters swapped, and in two words."""
    cuts = range(1, len(keyword))
    swapped = {keyword[:i - 1] + keyword[i] + keyword[i - 1] + keyword[i + 1:] for i in cuts} - {keyword}
    return sorted(swapped), [f"{keyword[:i]} {keyword[i:]}" for i in cuts]


def missed_spellings(lines: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """(keyword, spelling, n_records): lines without a keyword that have it one edit away or in two words."""
    text = with_line_text(lines.select("value")).select("text", unicode_words("text").alias("words"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.concat_ws(
        " ", F.get("words", i - 1), F.get("words", i)))
    forms = text.where(F.size("words") > 0).select("text", F.explode(F.array_distinct(F.concat(
        "words", F.when(F.size("words") > 1, pairs).otherwise(F.array().cast("array<string>"))))).alias("spelling"))

    def found(keyword: str):
        swapped, split = _spellings(keyword)
        form = F.col("spelling")
        near = (F.levenshtein(form, F.lit(keyword), 1) == 1) & ~form.contains(" ")
        return F.when((near | form.isin(swapped + split)) & ~F.col("text").contains(keyword), F.lit(keyword))

    hits = forms.select("spelling", F.explode(F.array(*map(found, clean_keywords(keywords)))).alias("keyword"))
    return hits.where("keyword is not null").groupBy("keyword", "spelling").agg(F.count(F.lit(1)).alias("n_records"))


def missed_keyword_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt and split forms of the keywords in lines that the keyword count misses."""
    return missed_spellings(read_table(spark, tables_dir, "tweet_lines"))
