"""One archive of tweets from historical export files and the live feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.plans.exports import TWEET_COLUMNS, tweet_records, valid
from keytally.session import scratch_path
from keytally.sources.keyed_table import KeyedTable
from keytally.sources.lines import read_table

#: What is kept of a tweet while exports and deliveries come in.
ARCHIVE_ROW = ("tweet_id long, exported struct<file_name:string,byte_offset:long,posted_at:timestamp,"
               "author_name:string,text:string>, fed struct<delivery_id:long,posted_at:timestamp,author_name:string,"
               "text:string>, retweets long, likes long, deleted boolean")


def exported_tweets(records: DataFrame) -> DataFrame:
    """What parsed export records say about their tweets; records without an id say nothing."""
    return records.where("tweet_id is not null").select(
        "tweet_id", F.struct("file_name", "byte_offset", "posted_at", F.col("user_name").alias("author_name"), "text")
        .alias("exported"), F.col("retweets"), F.col("favorites").alias("likes"), F.lit(False).alias("deleted"))


def fed_tweets(feed: DataFrame) -> DataFrame:
    """What deliveries say about their tweets."""
    kind = F.col("event_kind")
    counted = kind.isin("post", "metrics")
    return feed.select(
        "tweet_id", F.when(kind == "post", F.struct(
            "delivery_id", "posted_at", F.col("author.display_name").alias("author_name"), "text")).alias("fed"),
        F.when(counted, F.col("retweet_count")).alias("retweets"), F.when(counted, F.col("like_count")).alias("likes"),
        (kind == "delete").alias("deleted"))


def combine_archive(rows: DataFrame) -> DataFrame:
    """One row per tweet_id: its first export record, its first post, and its highest counts.

    Of a withdrawn tweet only the id stays, so that no later export brings it back.
    """
    tweets = rows.groupBy("tweet_id").agg(
        F.min("exported").alias("exported"), F.min("fed").alias("fed"), F.max("retweets").alias("retweets"),
        F.max("likes").alias("likes"), F.max("deleted").alias("deleted"))
    kept = [F.when(~F.col("deleted"), F.col(c)).alias(c) for c in ("exported", "fed", "retweets", "likes")]
    return tweets.select("tweet_id", *kept, "deleted")


def archive_table(spark: SparkSession, table_path: str, retire: Callable[[str], None] | None = None) -> KeyedTable:
    """The archive in ``table_path``; see :class:`KeyedTable` for ``retire``."""
    return KeyedTable(spark, table_path, ARCHIVE_ROW, combine_archive, retire)


def run_tweet_archive(table: KeyedTable, lines: DataFrame, feed: DataFrame) -> None:
    """Merge export lines and feed deliveries into the archive; lines and deliveries it has change nothing."""
    records = valid(tweet_records(lines), TWEET_COLUMNS)
    table.merge(exported_tweets(records).unionByName(fed_tweets(feed), allowMissingColumns=True))


def read_archive(table: KeyedTable) -> DataFrame:
    """Archived tweets: values of the feed, or of the export where the feed has none."""
    def value(name: str):
        return F.coalesce(f"fed.{name}", f"exported.{name}").alias(name)

    return table.read().where("(exported is not null or fed is not null) and not deleted").select(
        "tweet_id", value("posted_at"), value("author_name"), value("text"), "retweets", "likes",
        F.col("exported").isNotNull().alias("in_export"), F.col("fed").isNotNull().alias("in_feed"))


def tweet_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of all exported and fed tweets that were not withdrawn."""
    table = archive_table(spark, scratch_path(spark, "tweet_archive"))
    run_tweet_archive(table, read_table(spark, tables_dir, "tweet_lines"),
                      read_table(spark, tables_dir, "tweet_stream"))
    return read_archive(table)
