"""The tweet delivery feed: posts, current per-tweet state.

Deliveries are at-least-once: a redelivery repeats a whole row, and a tweet
may (rarely) have more than one post row.  Every report counts a tweet once,
using its post row with the smallest ``delivery_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.operators.topk import first_per_group


def posts(feed: DataFrame) -> DataFrame:
    """One row per tweet_id: its post delivery with the smallest delivery_id.

    The pick is a row_number = 1 window; Spark plans it with a partial
    per-task group limit before the shuffle, so redeliveries are dropped
    map-side and the shuffle carries at most one row per tweet and task.
    """
    post_rows = feed.where(F.col("event_kind") == F.lit("post"))
    return first_per_group(post_rows, ["tweet_id"], [F.col("delivery_id").asc()])


#: What is kept of a tweet while its deliveries come in.
TWEET_ROW = ("tweet_id long, post struct<delivery_id:long,author_id:long,posted_at:timestamp,text:string>, "
             "retweets struct<received_at:timestamp,delivery_id:long,count:long>, "
             "likes struct<received_at:timestamp,delivery_id:long,count:long>, "
             "last_received_at timestamp, deleted boolean")


def tweet_changes(feed: DataFrame) -> DataFrame:
    """What each delivery says about its tweet, for :func:`combine_tweets`."""
    kind = F.col("event_kind")
    counted = kind.isin("post", "metrics")

    def count(name: str) -> Column:
        return F.when(counted & F.col(name).isNotNull(),
                      F.struct("received_at", "delivery_id", F.col(name).alias("count")))

    return feed.select(
        "tweet_id", F.when(kind == "post", F.struct("delivery_id", "author_id", "posted_at", "text")).alias("post"),
        count("retweet_count").alias("retweets"), count("like_count").alias("likes"),
        F.when(counted, F.col("received_at")).alias("last_received_at"), (kind == "delete").alias("deleted"))


def combine_tweets(rows: DataFrame) -> DataFrame:
    """One row per tweet_id out of any such rows.

    The post is that with the smallest delivery_id, each count that of the
    latest delivery with a value (ties: larger delivery_id).  Order, grouping and
    repetition of the rows change nothing.  Of a deleted tweet only the id stays,
    so that late deliveries don't bring it back.
    """
    tweets = rows.groupBy("tweet_id").agg(
        F.min("post").alias("post"), F.max("retweets").alias("retweets"), F.max("likes").alias("likes"),
        F.max("last_received_at").alias("last_received_at"), F.max("deleted").alias("deleted"))
    kept = [F.when(~F.col("deleted"), F.col(c)).alias(c) for c in ("post", "retweets", "likes", "last_received_at")]
    return tweets.select("tweet_id", *kept, "deleted")


def live_rows(tweets: DataFrame) -> DataFrame:
    """The posted and never deleted tweets of :func:`combine_tweets`, as a plain table."""
    return tweets.where("post is not null and not deleted").select(
        "tweet_id", "post.author_id", "post.posted_at", "post.text", F.col("retweets.count").alias("retweet_count"),
        F.col("likes.count").alias("like_count"), "last_received_at")


def live_tweets(feed: DataFrame) -> DataFrame:
    """Current table of live tweets (posted and never deleted), one row per tweet_id."""
    return live_rows(combine_tweets(tweet_changes(feed)))
