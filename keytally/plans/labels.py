"""Annotator labels: consensus, conflicts, agreement, and rule evaluation.

Labels are ``sport_labels.sport`` stripped of U+0000..U+0020 and
lower-cased; NULL labels are ignored and ``none`` is a label like any other.
A tweet has at most a handful of annotators, so per-tweet groups are tiny;
per-annotator aggregates combine partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally import DEFAULT_KEYWORDS
from keytally.functions.keywords import clean_keywords
from keytally.functions.text import lower_text, strip_ws
from keytally.sources.feed import posts
from keytally.sources.lines import read_table


def folded_labels(labels: DataFrame) -> DataFrame:
    """(tweet_id, annotator, label) with the label folded; NULL labels kept as NULL."""
    return labels.select("tweet_id", "annotator", F.lower(strip_ws("sport")).alias("label"))


def consensus(labels: DataFrame) -> DataFrame:
    """Per tweet: n_labels, the strict-majority ``sport`` (NULL on ties) and ``n_votes``."""
    folded = folded_labels(labels)
    votes = folded.where(F.col("label").isNotNull()).groupBy("tweet_id", "label").agg(
        F.count(F.lit(1)).alias("n"))
    per_tweet = votes.groupBy("tweet_id").agg(F.collect_list(F.struct("n", "label")).alias("v"))
    top = F.array_max(F.transform("v", lambda x: x["n"]))
    winners = F.filter("v", lambda x: x["n"] == top)
    decided = per_tweet.select(
        "tweet_id", F.aggregate("v", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"]).alias("n_labels"),
        F.when(F.size(winners) == F.lit(1), winners[0]["label"]).alias("sport"),
        top.cast("bigint").alias("n_votes"))
    every_tweet = folded.select("tweet_id").distinct()
    out = every_tweet.join(decided, "tweet_id", "left")
    return out.select("tweet_id", "sport",
                      F.coalesce("n_labels", F.lit(0)).cast("bigint").alias("n_labels"),
                      F.coalesce("n_votes", F.lit(0)).cast("bigint").alias("n_votes"))


def label_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tweet_id, sport, n_labels, n_votes): consensus label per labelled tweet."""
    return consensus(read_table(spark, tables_dir, "sport_labels"))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tweet_id, labels, n_annotators) for tweets with two or more distinct labels."""
    folded = folded_labels(read_table(spark, tables_dir, "sport_labels")).where(F.col("label").isNotNull())
    per_tweet = folded.groupBy("tweet_id").agg(
        F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("n_annotators"))
    return per_tweet.where(F.size("labels") >= F.lit(2))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(annotator, n_labels, n_compared, n_agree, agreement) against tweets' consensus."""
    labels = read_table(spark, tables_dir, "sport_labels")
    agreed = consensus(labels).where((F.col("n_labels") >= F.lit(2)) & F.col("sport").isNotNull())
    mine = folded_labels(labels).where(F.col("label").isNotNull())
    joined = mine.join(agreed.select("tweet_id", F.col("sport").alias("consensus")), "tweet_id", "left")
    agg = joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("n_labels"), F.count("consensus").alias("n_compared"),
        F.count(F.when(F.col("label") == F.col("consensus"), F.lit(1))).alias("n_agree"))
    share = F.when(F.col("n_compared") > F.lit(0), F.col("n_agree") / F.col("n_compared"))
    return agg.withColumn("agreement", share.cast("double"))


def keyword_rule_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword, tp, fp, fn, precision, recall) of the substring rule against consensus labels."""
    words = clean_keywords(DEFAULT_KEYWORDS)
    p = posts(read_table(spark, tables_dir, "tweet_stream")).select("tweet_id", "text")
    agreed = consensus(read_table(spark, tables_dir, "sport_labels")).where(F.col("sport").isNotNull())
    ev = p.join(agreed.select("tweet_id", "sport"), "tweet_id", "inner")
    text = lower_text("text")
    slots = F.array(*[F.struct(F.lit(k).alias("keyword"),
                               F.coalesce(text.contains(F.lit(k)), F.lit(False)).alias("predicted"))
                      for k in words])
    flat = ev.select("sport", F.explode(slots).alias("s")).select("sport", "s.keyword", "s.predicted")
    is_k = F.col("sport") == F.col("keyword")
    agg = flat.groupBy("keyword").agg(
        F.count(F.when(is_k & F.col("predicted"), F.lit(1))).alias("tp"),
        F.count(F.when(~is_k & F.col("predicted"), F.lit(1))).alias("fp"),
        F.count(F.when(is_k & ~F.col("predicted"), F.lit(1))).alias("fn"))
    every = spark.createDataFrame([(k,) for k in words], "keyword string")
    out = every.join(agg, "keyword", "left").select(
        "keyword", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn")])
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    return out.withColumn("precision", prec.cast("double")).withColumn("recall", rec.cast("double"))
