"""Reports over the posts of the tweet delivery feed.

Every report starts from :func:`keytally.sources.feed.posts` (one post row per
tweet; ``<report>_from_posts`` takes that table, so a pipeline can write the
posts once and run every report from them) and, for keyword reports, tags each post with the default keywords its
lower-cased text contains.  Counts are grouped with partial aggregation, and
per-group rankings use a window with a partial group limit, so hot keys (a
bot account, a viral tweet) never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally import DEFAULT_KEYWORDS
from keytally.functions.keywords import clean_keywords, keyword_hits
from keytally.functions.text import fold, lower_text, strip_ws, unicode_words
from keytally.functions.time import utc_day
from keytally.operators.sessions import sessions
from keytally.operators.topk import first_per_group, top_k_per_group
from keytally.sources.feed import live_tweets, posts
from keytally.sources.lines import read_table

def _one():
    return F.lit(1)


def feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts (one per tweet) of the ``tweet_stream`` table."""
    return posts(read_table(spark, tables_dir, "tweet_stream"))


def keyword_posts(post_rows: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """One row per post and keyword its lower-cased text contains (column ``keyword``)."""
    words = clean_keywords(keywords)
    tagged = post_rows.withColumn("keyword", F.explode(keyword_hits(lower_text("text"), words)))
    return tagged.where(F.col("keyword").isNotNull())


def folded_items(col: str) -> F.Column:
    """Distinct non-empty items of an array column, stripped and lower-cased."""
    items = F.transform(F.col(col), lambda x: F.lower(strip_ws(x)))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


# --------------------------------------------------------------------------
# Keyword reports


def daily_keyword_counts_from_posts(post_table: DataFrame) -> DataFrame:
    """(day, keyword, n_posts): posts mentioning each keyword per UTC posting day."""
    kp = keyword_posts(post_table.select("posted_at", "text"))
    return kp.groupBy(utc_day("posted_at").alias("day"), "keyword").agg(F.count(_one()).alias("n_posts"))


def daily_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, keyword, n_posts): posts mentioning each keyword per UTC posting day."""
    return daily_keyword_counts_from_posts(feed_posts(spark, tables_dir))


def keyword_rolling_7day_from_posts(post_table: DataFrame) -> DataFrame:
    """(day, keyword, n_posts, n_posts_7d) over every day of the span, zeros included."""
    post_rows = post_table.select("posted_at", "text")
    daily = keyword_posts(post_rows).groupBy(utc_day("posted_at").alias("day"), "keyword").agg(
        F.count(_one()).alias("n_posts")).where(F.col("day").isNotNull())
    span = post_rows.agg(F.min(utc_day("posted_at")).alias("lo"), F.max(utc_day("posted_at")).alias("hi"))
    # The grid is days-of-span x keywords, generated from the one-row span.
    grid = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"),
        F.array(*[F.lit(k) for k in clean_keywords(DEFAULT_KEYWORDS)]).alias("kws"))
    grid = grid.select("day", F.explode("kws").alias("keyword"))
    dense = grid.join(daily, ["day", "keyword"], "left").select(
        "day", "keyword", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"))
    w = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return dense.withColumn("n_posts_7d", F.sum("n_posts").over(w).cast("bigint"))


def keyword_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, keyword, n_posts, n_posts_7d) over every day of the span, zeros included."""
    return keyword_rolling_7day_from_posts(feed_posts(spark, tables_dir))


def keyword_daily_rank_from_posts(post_table: DataFrame) -> DataFrame:
    """(day, keyword, n_posts, rank): keywords ranked per day, dense ranks."""
    daily = daily_keyword_counts_from_posts(post_table)
    w = Window.partitionBy("day").orderBy(F.col("n_posts").desc())
    return daily.withColumn("rank", F.dense_rank().over(w).cast("int"))


def keyword_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, keyword, n_posts, rank): keywords ranked per day, dense ranks."""
    return keyword_daily_rank_from_posts(feed_posts(spark, tables_dir))


def keyword_first_mention_from_posts(post_table: DataFrame) -> DataFrame:
    """(keyword, tweet_id, author_id, posted_at, text): earliest post per keyword."""
    kp = keyword_posts(post_table.select("tweet_id", "author_id", "posted_at", "text"))
    kp = kp.where(F.col("posted_at").isNotNull())
    first = first_per_group(kp, ["keyword"], [F.col("posted_at").asc(), F.col("tweet_id").asc()])
    return first.select("keyword", "tweet_id", "author_id", "posted_at", "text")


def keyword_first_mention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword, tweet_id, author_id, posted_at, text): earliest post per keyword."""
    return keyword_first_mention_from_posts(feed_posts(spark, tables_dir))


def keyword_counts_by_lang_from_posts(post_table: DataFrame) -> DataFrame:
    """(lang, keyword, n_posts) with language tags stripped and lower-cased."""
    kp = keyword_posts(post_table.select("lang", "text"))
    return kp.groupBy(F.lower(strip_ws("lang")).alias("lang"), "keyword").agg(F.count(_one()).alias("n_posts"))


def keyword_counts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(lang, keyword, n_posts) with language tags stripped and lower-cased."""
    return keyword_counts_by_lang_from_posts(feed_posts(spark, tables_dir))


def keyword_counts_rollup_from_posts(post_table: DataFrame) -> DataFrame:
    """Posts per keyword, day and language as one rollup with a ``level`` per grouping."""
    kp = keyword_posts(post_table.select("posted_at", "lang", "text"))
    kp = kp.select("keyword", utc_day("posted_at").alias("day"), F.lower("lang").alias("lang"))
    rolled = kp.rollup("keyword", "day", "lang").agg(
        F.count(_one()).alias("n_posts"),
        (F.grouping("keyword") + F.grouping("day") + F.grouping("lang")).cast("int").alias("level"))
    return rolled.select("keyword", "day", "lang", "level", "n_posts")


def keyword_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per keyword, day and language as one rollup with a ``level`` per grouping."""
    return keyword_counts_rollup_from_posts(feed_posts(spark, tables_dir))


def top_authors_per_keyword_from_posts(post_table: DataFrame, k: int = 5) -> DataFrame:
    """(keyword, rank, author_id, n_posts): the k accounts posting most per keyword."""
    kp = keyword_posts(post_table.select("author_id", "text"))
    counts = kp.groupBy("keyword", "author_id").agg(F.count(_one()).alias("n_posts"))
    top = top_k_per_group(counts, ["keyword"], [F.col("n_posts").desc(), F.col("author_id").asc()], k)
    return top.select("keyword", F.col("rank").cast("int"), "author_id", "n_posts")


def top_authors_per_keyword(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(keyword, rank, author_id, n_posts): the k accounts posting most per keyword."""
    return top_authors_per_keyword_from_posts(feed_posts(spark, tables_dir), k)


def distinct_authors_per_keyword_from_posts(post_table: DataFrame) -> DataFrame:
    """(keyword, n_authors, n_posts): exact distinct accounts per keyword."""
    kp = keyword_posts(post_table.select("author_id", "text"))
    return kp.groupBy("keyword").agg(F.countDistinct("author_id").alias("n_authors"),
                                     F.count(_one()).alias("n_posts"))


def distinct_authors_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword, n_authors, n_posts): exact distinct accounts per keyword."""
    return distinct_authors_per_keyword_from_posts(feed_posts(spark, tables_dir))


def approx_distinct_authors_per_keyword_from_posts(post_table: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """(keyword, n_posts, n_authors_est) with a HyperLogLog++ estimate of distinct authors."""
    kp = keyword_posts(post_table.select("author_id", "text"))
    return kp.groupBy("keyword").agg(
        F.count(_one()).alias("n_posts"),
        F.greatest(F.approx_count_distinct("author_id", rsd), F.lit(1)).cast("bigint").alias("n_authors_est"))


def approx_distinct_authors_per_keyword(spark: SparkSession, tables_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """(keyword, n_posts, n_authors_est) with a HyperLogLog++ estimate of distinct authors."""
    return approx_distinct_authors_per_keyword_from_posts(feed_posts(spark, tables_dir), rsd)


def keyword_text_length_stats_from_posts(post_table: DataFrame) -> DataFrame:
    """(keyword, n_posts, min_len, max_len, avg_len) in Unicode code points."""
    kp = keyword_posts(post_table.select("text"))
    n = F.char_length("text")
    return kp.groupBy("keyword").agg(
        F.count(_one()).alias("n_posts"), F.min(n).cast("bigint").alias("min_len"),
        F.max(n).cast("bigint").alias("max_len"), F.avg(n).cast("double").alias("avg_len"))


def keyword_text_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword, n_posts, min_len, max_len, avg_len) in Unicode code points."""
    return keyword_text_length_stats_from_posts(feed_posts(spark, tables_dir))


def approx_text_length_quantiles_from_posts(post_table: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """(keyword, n_posts, p50, p90, p99) of text length, from mergeable quantile sketches."""
    kp = keyword_posts(post_table.select("text"))
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], accuracy)
    agg = kp.groupBy("keyword").agg(F.count(_one()).alias("n_posts"), q.alias("q"))
    return agg.select("keyword", "n_posts", *[F.col("q")[i].cast("bigint").alias(name)
                                              for i, name in enumerate(["p50", "p90", "p99"])])


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """(keyword, n_posts, p50, p90, p99) of text length, from mergeable quantile sketches."""
    return approx_text_length_quantiles_from_posts(feed_posts(spark, tables_dir), accuracy)


def retweet_share_per_keyword_from_posts(post_table: DataFrame) -> DataFrame:
    """(keyword, n_posts, n_retweets, retweet_share)."""
    kp = keyword_posts(post_table.select("retweet_of", "text"))
    agg = kp.groupBy("keyword").agg(F.count(_one()).alias("n_posts"),
                                    F.count("retweet_of").alias("n_retweets"))
    return agg.withColumn("retweet_share", (F.col("n_retweets") / F.col("n_posts")).cast("double"))


def retweet_share_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword, n_posts, n_retweets, retweet_share)."""
    return retweet_share_per_keyword_from_posts(feed_posts(spark, tables_dir))


def keyword_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword, n_posts, total_retweets, total_likes) over live posts and current counts."""
    live = live_tweets(read_table(spark, tables_dir, "tweet_stream"))
    kp = keyword_posts(live.select("text", "retweet_count", "like_count"))
    return kp.groupBy("keyword").agg(
        F.count(_one()).alias("n_posts"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint").alias("total_retweets"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("bigint").alias("total_likes"))


def keyword_examples_from_posts(post_table: DataFrame, k: int = 5, seed: int | None = None) -> DataFrame:
    """(keyword, tweet_id, text): a uniform random sample of up to k posts per keyword.

    Each tagged post draws an independent uniform number; the k smallest per
    keyword form a uniform sample, and the partial group limit keeps only k
    candidates per task before the shuffle.
    """
    kp = keyword_posts(post_table.select("tweet_id", "text"))
    kp = kp.withColumn("_u", F.rand(seed) if seed is not None else F.rand())
    top = top_k_per_group(kp, ["keyword"], [F.col("_u").asc()], k)
    return top.select("keyword", "tweet_id", "text")


def keyword_examples(spark: SparkSession, tables_dir: str, k: int = 5, seed: int | None = None) -> DataFrame:
    """(keyword, tweet_id, text): a uniform random sample of up to k posts per keyword.

    Each tagged post draws an independent uniform number; the k smallest per
    keyword form a uniform sample, and the partial group limit keeps only k
    candidates per task before the shuffle.
    """
    return keyword_examples_from_posts(feed_posts(spark, tables_dir), k, seed)


def keyword_spike_alerts_from_posts(post_table: DataFrame, min_posts: int = 10,
                         factor: float = 3.0) -> DataFrame:
    """(hour_start, keyword, n_posts, baseline): hours far above the keyword's previous day.

    The baseline is the mean hourly count over the 24 hours before the hour,
    hours without posts counting as zero (a range frame over the hour index
    summed and divided by 24).  Only hours at least 24 hours after the first
    post hour of the feed are judged.
    """
    post_rows = post_table.select("posted_at", "text")
    hour_idx = F.floor(F.unix_micros("posted_at") / F.lit(3_600_000_000)).cast("bigint")
    hourly = keyword_posts(post_rows).where(F.col("posted_at").isNotNull()).groupBy(
        "keyword", hour_idx.alias("h")).agg(F.count(_one()).alias("n_posts"))
    # The first post hour of the whole feed is one number, read once.
    h0 = post_rows.agg(F.min(hour_idx).alias("h0")).first()["h0"]
    if h0 is None:
        h0 = 0
    w = Window.partitionBy("keyword").orderBy("h").rangeBetween(-24, -1)
    with_base = hourly.withColumn("baseline", F.coalesce(F.sum("n_posts").over(w), F.lit(0)) / F.lit(24.0))
    alerts = with_base.where(
        (F.col("h") >= F.lit(h0 + 24)) & (F.col("n_posts") >= F.lit(min_posts))
        & (F.col("n_posts") > F.lit(factor) * F.col("baseline")))
    return alerts.select(F.timestamp_micros(F.col("h") * F.lit(3_600_000_000)).alias("hour_start"),
                         "keyword", "n_posts", F.col("baseline").cast("double"))


# --------------------------------------------------------------------------
# Words


def keyword_spike_alerts(spark: SparkSession, tables_dir: str, min_posts: int = 10,
                         factor: float = 3.0) -> DataFrame:
    """(hour_start, keyword, n_posts, baseline): hours far above the keyword's previous day.

    The baseline is the mean hourly count over the 24 hours before the hour,
    hours without posts counting as zero (a range frame over the hour index
    summed and divided by 24).  Only hours at least 24 hours after the first
    post hour of the feed are judged.
    """
    return keyword_spike_alerts_from_posts(feed_posts(spark, tables_dir), min_posts, factor)


def post_words(post_rows: DataFrame) -> DataFrame:
    """(tweet_id, word): one row per word occurrence of each post's lower-cased text."""
    return post_rows.select("tweet_id", F.explode(unicode_words(lower_text("text"))).alias("word"))


def word_frequency_from_posts(post_table: DataFrame) -> DataFrame:
    """(word, n_occurrences, n_posts) over all posts."""
    words = post_words(post_table.select("tweet_id", "text"))
    per_post = words.groupBy("tweet_id", "word").agg(F.count(_one()).alias("n"))
    return per_post.groupBy("word").agg(F.sum("n").cast("bigint").alias("n_occurrences"),
                                        F.count(_one()).alias("n_posts"))


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n_occurrences, n_posts) over all posts."""
    return word_frequency_from_posts(feed_posts(spark, tables_dir))


def approx_top_words_from_posts(post_table: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """(word, n_est): the k most frequent words, out of one sketch per task.

    A task keeps the counts of at least ``tracked`` words, however large the
    vocabulary, and only these sketches are shuffled.  A count is wrong by at
    most ``3.5 / tracked`` of all word occurrences.
    """
    words = post_words(post_table.select("tweet_id", "text"))
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("found")).select(
        F.col("found.item").alias("word"), F.col("found.count").alias("n_est"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(word, n_est): the k most frequent words, with counts within 0.035 % of all occurrences."""
    return approx_top_words_from_posts(feed_posts(spark, tables_dir), k)


def top_words_per_keyword_from_posts(post_table: DataFrame, k: int = 10) -> DataFrame:
    """(keyword, rank, word, n_posts): words in the most posts mentioning each keyword."""
    kp = keyword_posts(post_table.select("text"))
    words = kp.select("keyword", F.explode(F.array_distinct(unicode_words(lower_text("text")))).alias("word"))
    words = words.where(F.col("word") != F.col("keyword"))
    counts = words.groupBy("keyword", "word").agg(F.count(_one()).alias("n_posts"))
    top = top_k_per_group(counts, ["keyword"], [F.col("n_posts").desc(), F.col("word").asc()], k)
    return top.select("keyword", F.col("rank").cast("int"), "word", "n_posts")


# --------------------------------------------------------------------------
# Accounts, hashtags, mentions, retweets, clients


def top_words_per_keyword(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(keyword, rank, word, n_posts): words in the most posts mentioning each keyword."""
    return top_words_per_keyword_from_posts(feed_posts(spark, tables_dir), k)


def late_delivery_report_from_posts(post_table: DataFrame) -> DataFrame:
    """(day, n_posts, n_late, max_delay_seconds) per UTC posting day."""
    p = post_table.select("posted_at", "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("posted_at")
    return p.groupBy(utc_day("posted_at").alias("day")).agg(
        F.count(_one()).alias("n_posts"),
        F.count(F.when(delay > F.lit(3_600_000_000), _one())).alias("n_late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, n_posts, n_late, max_delay_seconds) per UTC posting day."""
    return late_delivery_report_from_posts(feed_posts(spark, tables_dir))


def author_profile_latest_from_posts(post_table: DataFrame) -> DataFrame:
    """The author struct of each account's latest post (ties by larger tweet_id)."""
    p = post_table.select("author_id", "tweet_id", "posted_at", "author")
    latest = first_per_group(p, ["author_id"], [F.col("posted_at").desc_nulls_last(),
                                                F.col("tweet_id").desc()])
    return latest.select("author_id", "author.screen_name", "author.display_name", "author.location",
                         "author.followers", "author.verified", F.col("posted_at").alias("as_of"))


def author_profile_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author struct of each account's latest post (ties by larger tweet_id)."""
    return author_profile_latest_from_posts(feed_posts(spark, tables_dir))


def follower_growth_from_posts(post_table: DataFrame) -> DataFrame:
    """(author_id, first_followers, last_followers, growth) for accounts with 2+ posts."""
    p = post_table.select("author_id", "tweet_id", "posted_at",
                                             F.col("author.followers").alias("followers"))
    # Posts without a posting time take no part in choosing first and last.
    key = F.when(F.col("posted_at").isNotNull(), F.struct(F.col("posted_at"), F.col("tweet_id")))
    agg = p.groupBy("author_id").agg(
        F.count(_one()).alias("n"),
        F.min_by(F.struct("followers"), key).alias("first"),
        F.max_by(F.struct("followers"), key).alias("last"))
    out = agg.where(F.col("n") >= F.lit(2)).select(
        "author_id", F.col("first.followers").alias("first_followers"),
        F.col("last.followers").alias("last_followers"))
    return out.withColumn("growth", F.col("last_followers") - F.col("first_followers"))


def follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(author_id, first_followers, last_followers, growth) for accounts with 2+ posts."""
    return follower_growth_from_posts(feed_posts(spark, tables_dir))


def author_sessions_from_posts(post_table: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(author_id, session_start, session_end, n_posts): posting sessions per account."""
    p = post_table.select("author_id", "posted_at")
    s = sessions(p, "author_id", "posted_at", gap_seconds)
    return s.select("author_id", "session_start", "session_end", F.col("n_events").alias("n_posts"))


def author_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """(author_id, session_start, session_end, n_posts): posting sessions per account."""
    return author_sessions_from_posts(feed_posts(spark, tables_dir), gap_seconds)


def hashtag_posts(post_rows: DataFrame) -> DataFrame:
    """One row per post and folded hashtag it carries."""
    return post_rows.withColumn("hashtag", F.explode(folded_items("hashtags")))


def hashtag_counts_from_posts(post_table: DataFrame) -> DataFrame:
    """(hashtag, n_posts, n_authors) with hashtags case-folded."""
    hp = hashtag_posts(post_table.select("author_id", "hashtags"))
    return hp.groupBy("hashtag").agg(F.count(_one()).alias("n_posts"),
                                     F.countDistinct("author_id").alias("n_authors"))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hashtag, n_posts, n_authors) with hashtags case-folded."""
    return hashtag_counts_from_posts(feed_posts(spark, tables_dir))


def top_hashtags_per_day_from_posts(post_table: DataFrame, k: int = 10) -> DataFrame:
    """(day, rank, hashtag, n_posts): the k most used hashtags per UTC day."""
    hp = hashtag_posts(post_table.select("posted_at", "hashtags"))
    counts = hp.groupBy(utc_day("posted_at").alias("day"), "hashtag").agg(F.count(_one()).alias("n_posts"))
    top = top_k_per_group(counts, ["day"], [F.col("n_posts").desc(), F.col("hashtag").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "hashtag", "n_posts")


def top_hashtags_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(day, rank, hashtag, n_posts): the k most used hashtags per UTC day."""
    return top_hashtags_per_day_from_posts(feed_posts(spark, tables_dir), k)


def mentions_received_from_posts(post_table: DataFrame) -> DataFrame:
    """(screen_name, n_posts, n_authors) for every mentioned account name."""
    p = post_table.select("author_id", "mentions")
    m = p.select("author_id", F.explode(folded_items("mentions")).alias("screen_name"))
    return m.groupBy("screen_name").agg(F.count(_one()).alias("n_posts"),
                                        F.countDistinct("author_id").alias("n_authors"))


def mentions_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(screen_name, n_posts, n_authors) for every mentioned account name."""
    return mentions_received_from_posts(feed_posts(spark, tables_dir))


def retweet_cascade_size_from_posts(post_table: DataFrame) -> DataFrame:
    """(tweet_id, n_retweets, n_authors, original_present) per retweeted tweet."""
    p = post_table.select("tweet_id", "author_id", "retweet_of")
    cascades = p.where(F.col("retweet_of").isNotNull()).groupBy(F.col("retweet_of").alias("tweet_id")).agg(
        F.count(_one()).alias("n_retweets"), F.countDistinct("author_id").alias("n_authors"))
    originals = p.select("tweet_id", F.lit(True).alias("original_present"))
    joined = cascades.join(originals, "tweet_id", "left")
    return joined.select("tweet_id", "n_retweets", "n_authors",
                         F.coalesce("original_present", F.lit(False)).alias("original_present"))


def retweet_cascade_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tweet_id, n_retweets, n_authors, original_present) per retweeted tweet."""
    return retweet_cascade_size_from_posts(feed_posts(spark, tables_dir))


def client_app_counts_from_posts(post_table: DataFrame) -> DataFrame:
    """(client, n_posts, n_authors) with the client name stripped and case-folded."""
    p = post_table.select("author_id", "client")
    return p.groupBy(fold("client").alias("client")).agg(
        F.count(_one()).alias("n_posts"), F.countDistinct("author_id").alias("n_authors"))


def client_app_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client, n_posts, n_authors) with the client name stripped and case-folded."""
    return client_app_counts_from_posts(feed_posts(spark, tables_dir))


def duplicate_text_groups_from_posts(post_table: DataFrame) -> DataFrame:
    """(text_norm, n_posts, n_authors, first_tweet_id) for texts posted more than once."""
    p = post_table.select("tweet_id", "author_id", "posted_at", "text")
    norm = F.trim(F.regexp_replace(lower_text("text"), r"\s+", " "))
    p = p.withColumn("text_norm", norm).where(F.col("text_norm").isNotNull() & (F.col("text_norm") != ""))
    agg = p.groupBy("text_norm").agg(
        F.count(_one()).alias("n_posts"), F.countDistinct("author_id").alias("n_authors"),
        F.coalesce(F.min_by("tweet_id", F.when(F.col("posted_at").isNotNull(), F.struct("posted_at", "tweet_id"))),
                   F.min("tweet_id")).alias("first_tweet_id"))
    return agg.where(F.col("n_posts") >= F.lit(2))



def duplicate_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(text_norm, n_posts, n_authors, first_tweet_id) for texts posted more than once."""
    return duplicate_text_groups_from_posts(feed_posts(spark, tables_dir))