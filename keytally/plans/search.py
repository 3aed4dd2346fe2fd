"""Full-text search of posts for the keywords of a dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.text import lower_text, unicode_words
from keytally.operators.keywords import dictionary_keywords
from keytally.operators.topk import top_k_per_group
from keytally.plans.posts import feed_posts
from keytally.session import reliable_checkpoint
from keytally.sources.lines import read_table


def search_posts(post_table: DataFrame, keywords: DataFrame, k: int = 10) -> DataFrame:
    """(keyword, rank, tweet_id, score): the ``k`` most relevant posts per keyword.

    Posts score by the keyword's rare words, by how often they use them, and by
    being short (Okapi BM25 with k1 = 1.2 and b = 0.75).  Only occurrences of
    dictionary words are kept of the posts.
    """
    words = post_table.select("tweet_id", unicode_words(lower_text("text")).alias("words")).where(F.size("words") > 0)
    asked = keywords.select("keyword", F.explode(F.array_distinct(unicode_words("keyword"))).alias("word"))
    used = words.select("tweet_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    found = reliable_checkpoint(used.join(asked.select("word").distinct(), "word", "left_semi").groupBy(
        "word", "tweet_id", "length").agg(F.count(F.lit(1)).alias("f")))
    n_posts, mean_length = words.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.log(1 + (n_posts - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))
    scored = found.join(rarity, "word").select("word", "tweet_id", (F.col("idf") * 2.2 * F.col("f") / (
        F.col("f") + 0.3 + 0.9 * F.col("length") / (mean_length or 1.0))).alias("score"))
    # Added up in one order, so that equal posts have equal scores.
    totals = asked.join(scored, "word").groupBy("keyword", "tweet_id").agg(F.aggregate(
        F.sort_array(F.collect_list("score")), F.lit(0.0), lambda total, score: total + score).alias("score"))
    return top_k_per_group(totals, ["keyword"], [F.desc("score"), F.asc("tweet_id")], k).select(
        "keyword", F.col("rank").cast("int"), "tweet_id", "score")


def dictionary_post_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant posts for each active dictionary keyword."""
    return search_posts(feed_posts(spark, tables_dir),
                        dictionary_keywords(read_table(spark, tables_dir, "keyword_dictionary")))
