"""Subjects of posts that no keyword list names: words on the rise, and learned topics."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.text import lower_text, unicode_words
from keytally.functions.time import utc_day
from keytally.operators.topk import top_k_per_group
from keytally.plans.posts import feed_posts
from keytally.session import reliable_checkpoint, scratch_path


def rising_words(post_table: DataFrame, k: int = 20) -> DataFrame:
    """(day, rank, word, n_posts, n_posts_before, score): words used more than in the seven days before.

    The score is the log-likelihood ratio of the word's two shares of posts.
    """
    days = post_table.where("posted_at is not null").select(
        utc_day("posted_at").alias("day"), F.array_distinct(unicode_words(lower_text("text"))).alias("words"))
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    # One row per day.
    totals = days.groupBy("day").agg(F.count(F.lit(1)).alias("on_day")).withColumn(
        "before", F.sum("on_day").over(week)).where("before > 0")
    words = days.select("day", F.explode("words").alias("word")).groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("n_posts")).withColumn(
        "n_posts_before", F.coalesce(F.sum("n_posts").over(week.partitionBy("word")), F.lit(0)))
    a, b, on_day, before = map(F.col, ("n_posts", "n_posts_before", "on_day", "before"))
    mean = (a + b) / (on_day + before)
    score = 2 * (a * F.log(a / (on_day * mean)) + F.when(b > 0, b * F.log(b / (before * mean))).otherwise(0.0))
    rising = words.join(totals, "day").where(a * before > b * on_day).withColumn("score", score)
    return top_k_per_group(rising, ["day"], [F.desc("score"), F.asc("word")], k).select(
        "day", F.col("rank").cast("int"), "word", "n_posts", "n_posts_before", "score")


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the words whose use rose most clearly against the week before."""
    return rising_words(feed_posts(spark, tables_dir).select("posted_at", "text"))


def learn_topics(post_table: DataFrame, k: int = 10, vocabulary: int = 20_000,
                 n_words: int = 15) -> tuple[DataFrame, DataFrame]:
    """Each post's topic, and the most typical words of each topic.

    Posts are grouped by their words, rare ones weighing more.  The
    ``vocabulary`` most frequent words are learnt from; posts without any of
    them still get a topic.  A topic's typical words are those that it uses far
    more than others do.
    """
    words = reliable_checkpoint(post_table.select("tweet_id", unicode_words(lower_text("text")).alias("words")).where(
        F.size("words") > 0))
    if words.isEmpty():
        spark = post_table.sparkSession
        return spark.createDataFrame([], "tweet_id long, topic int"), spark.createDataFrame(
            [], "topic int, rank int, word string, n long")
    steps = [CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary),
             IDF(inputCol="counts", outputCol="weights"), Normalizer(inputCol="weights", outputCol="features"),
             KMeans(k=k, seed=1, maxIter=30, predictionCol="topic")]
    topics = reliable_checkpoint(Pipeline(stages=steps).fit(words).transform(words).select("tweet_id", "topic", "words"))
    counts = topics.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(
        F.count(F.lit(1)).alias("n"))
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("n_all"))
    sizes = counts.groupBy("topic").agg(F.sum("n").alias("n_topic"))
    total = sizes.agg(F.sum("n_topic")).first()[0]
    score = F.col("n") * F.log(F.col("n") * total / (F.col("n_all") * F.col("n_topic")))
    typical = counts.join(everywhere, "word").join(sizes, "topic").select("topic", "word", "n", score.alias("score"))
    top = top_k_per_group(typical, ["topic"], [F.desc("score"), F.asc("word")], n_words)
    return topics.select("tweet_id", "topic"), top.select("topic", "rank", "word", "n")


def run_post_topics(post_table: DataFrame, topics_path: str, words_path: str) -> None:
    """Write every post's topic, and the words by which people can name the topics."""
    topics, typical = learn_topics(post_table)
    topics.write.mode("errorifexists").parquet(topics_path)
    typical.write.mode("errorifexists").parquet(words_path)


def post_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every post, out of ten learned from their words."""
    path = scratch_path(spark, "post_topics")
    run_post_topics(feed_posts(spark, tables_dir), f"{path}/topics", f"{path}/words")
    return spark.read.parquet(f"{path}/topics")
