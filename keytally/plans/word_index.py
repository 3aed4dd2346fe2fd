"""A positional word index of posts, stored so that one word's lookup reads few files."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.text import lower_text, unicode_words
from keytally.plans.posts import feed_posts
from keytally.session import scratch_path

#: Folders that the words are spread over by a hash of the word.
WORD_FOLDERS = 64


def word_positions(post_table: DataFrame, folders: int = WORD_FOLDERS) -> DataFrame:
    """``word, tweet_id, positions`` and the word's ``folder``.

    Rows are cut into ranges of word and post before they are grouped, so a very
    frequent word is spread over many tasks and written in order.
    """
    words = post_table.select("tweet_id", F.posexplode(unicode_words(lower_text("text"))).alias("position", "word"))
    folder = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(folders)).cast("int")
    ranges = words.withColumn("folder", folder).repartitionByRange("folder", "word", "tweet_id")
    return ranges.groupBy("folder", "word", "tweet_id").agg(
        F.sort_array(F.collect_list("position")).alias("positions")).select("word", "tweet_id", "positions", "folder")


def write_word_index(post_table: DataFrame, index_path: str, folders: int = WORD_FOLDERS) -> None:
    """Write the index: one folder per hash value, files sorted by word and post."""
    word_positions(post_table, folders).sortWithinPartitions("folder", "word", "tweet_id").write.mode(
        "errorifexists").partitionBy("folder").parquet(index_path)


def posts_with_word(spark: SparkSession, index_path: str, word: str, folders: int = WORD_FOLDERS) -> DataFrame:
    """``tweet_id, positions`` of the posts that hold ``word``.

    Only the word's folder is read, and of its files only the parts whose range
    of words includes it.  ``folders`` is the number that the index was written with.
    """
    word = word.lower()
    return spark.read.parquet(index_path).where(
        (F.col("folder") == zlib.crc32(word.encode()) % folders) & (F.col("word") == word)).select(
        "tweet_id", "positions")


def posts_with_phrase(spark: SparkSession, index_path: str, words: list[str],
                      folders: int = WORD_FOLDERS) -> DataFrame:
    """``tweet_id, positions``: where ``words`` stand one after the other."""
    if not words:
        raise ValueError("a phrase needs a word")
    found = posts_with_word(spark, index_path, words[0], folders)
    for place, word in enumerate(words[1:], 1):
        following = posts_with_word(spark, index_path, word, folders).select(
            "tweet_id", F.transform("positions", lambda p: p - place).alias("starts"))
        found = found.join(following, "tweet_id").select(
            "tweet_id", F.array_intersect("positions", "starts").alias("positions")).where(F.size("positions") > 0)
    return found


def post_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written word index of all posts."""
    path = scratch_path(spark, "post_word_index")
    write_word_index(feed_posts(spark, tables_dir), path)
    return spark.read.parquet(path).select("word", "tweet_id", "positions")
