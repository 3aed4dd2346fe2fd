"""Streaming jobs over the tweet delivery feed and landed export lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally import DEFAULT_KEYWORDS
from keytally.functions.keywords import clean_keywords, matched_keywords
from keytally.functions.text import lower_text
from keytally.functions.time import utc_day, utc_hour
from keytally.operators.keywords import count_by_keyword, tag_keywords
from keytally.operators.matches import likely_matches
from keytally.plans.line_jobs import with_line_text
from keytally.session import scratch_path
from keytally.sources.feed import TWEET_ROW, combine_tweets, live_rows, tweet_changes
from keytally.sources.keyed_table import KeyedTable
from keytally.sources.reports import path_exists

FEED_COLUMNS = ["delivery_id", "received_at", "event_kind", "tweet_id", "posted_at", "author_id",
                "author", "lang", "text", "hashtags", "mentions", "retweet_of", "retweet_count",
                "like_count", "client"]


def read_stream(spark: SparkSession, path: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# --------------------------------------------------------------------------
# Landing deliveries: each delivery_id once, partitioned by arrival day


def start_delivery_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                          trigger_once: bool = False) -> StreamingQuery:
    """Append each new delivery once to a table partitioned by ``received_day``.

    Within a micro-batch redeliveries are dropped by ``delivery_id``; across
    batches and restarts, rows already landed are removed by an anti-join
    against the table on (received_day, delivery_id).  A redelivery repeats
    its whole row, so it lands in the same day partition and the join only
    needs the partitions the batch touches.  Replaying a batch after a
    failure is therefore harmless.
    """
    spark = stream.sparkSession
    # Given, not inferred: a first write that was cut off leaves a folder without a table.
    landed_schema = stream.select(*FEED_COLUMNS, utc_day("received_at").alias("received_day")).schema

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["delivery_id"]).withColumn("received_day", utc_day("received_at"))
        rows = rows.persist()
        try:
            if path_exists(spark, table_path):
                # The arrival days of one micro-batch are a handful of dates;
                # reading only those partitions keeps the check proportional
                # to the batch, not to everything landed so far.
                days = [r[0] for r in rows.select("received_day").distinct().collect()]
                landed = spark.read.schema(landed_schema).parquet(table_path).where(F.col("received_day").isin(days))
                rows_new = rows.join(landed.select("received_day", "delivery_id"),
                                     ["received_day", "delivery_id"], "left_anti")
            else:
                rows_new = rows
            rows_new.select(*FEED_COLUMNS, "received_day").write.mode("append").partitionBy(
                "received_day").parquet(table_path)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed delivery table with its columns in feed order."""
    df = spark.read.parquet(table_path)
    return df.select(*FEED_COLUMNS, F.col("received_day").cast("date"))


# --------------------------------------------------------------------------
# Current tweet table: changes per batch, merged into new versions


def tweet_table(spark: SparkSession, table_path: str, retire: Callable[[str], None] | None = None) -> KeyedTable:
    """The table of tweets in ``table_path``; see :class:`KeyedTable` for ``retire``."""
    return KeyedTable(spark, table_path, TWEET_ROW, combine_tweets, retire)


def start_tweet_state_merge(stream: DataFrame, table: KeyedTable, checkpoint: str, merge_every: int = 50,
                            trigger_once: bool = False) -> StreamingQuery:
    """Keep ``table`` current from post, metrics and delete deliveries.

    A batch appends what it says about its tweets, so its cost depends on its
    own size; every ``merge_every`` batches all changes are merged into a new
    version, which holds nothing of deleted tweets but their ids.  A repeated
    batch changes nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.append(tweet_changes(batch))
        if (batch_id + 1) % merge_every == 0:
            table.merge()

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def run_tweet_state_merge(stream: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Apply all deliveries that have landed since the last run, and merge them."""
    start_tweet_state_merge(stream, table, checkpoint, trigger_once=True).awaitTermination()
    table.merge()


def read_current_tweets(table: KeyedTable) -> DataFrame:
    """Live tweets (posted, never deleted)."""
    return live_rows(table.read())


# --------------------------------------------------------------------------
# Exact post counts: one post per tweet (smallest delivery_id), any arrival order

_COUNTS_SCHEMA = "keyword string, window_us long, n_posts long, batch_id long"


_POSTS_SCHEMA = "tweet_id long, post struct<delivery_id:long,keywords:array<string>,window_us:long>, batch_id long"


def _count_changes(new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``keyword, window_us, n_posts``: what ``new`` posts change in the counts of ``earlier`` ones.

    ``new`` has one post per tweet.  A tweet counts by its post with the smallest
    delivery_id.  When a smaller one arrives, the keywords of the previous post
    are withdrawn (-1) and those of the new one added (+1).
    """
    changes = new.select(F.col("post").alias("new"), F.lit(None).cast(new.schema["post"].dataType).alias("old"))
    if earlier is not None:
        # All earlier posts are read, but only those of tweets in this batch are shuffled.
        old = likely_matches(earlier, "tweet_id", new.select("tweet_id")).groupBy(
            F.col("tweet_id").alias("old_id")).agg(F.min("post").alias("old"))
        changes = new.join(old, F.col("tweet_id").eqNullSafe(F.col("old_id")), "left").where(
            "old is null or post < old").select(F.col("post").alias("new"), "old")
    one = F.lit(1).cast("long")
    return changes.select(F.explode(F.array(
        F.struct(F.col("old").alias("post"), (-one).alias("n")), F.struct(F.col("new").alias("post"), one.alias("n"))))
        .alias("change")).select(F.explode("change.post.keywords").alias("keyword"), "change.post.window_us", "change.n"
                                 ).groupBy("keyword", "window_us").agg(F.sum("n").alias("n_posts"))


def start_post_counts(stream: DataFrame, table_path: str, checkpoint: str, hourly: bool = False,
                      keywords=DEFAULT_KEYWORDS, trigger_once: bool = False) -> StreamingQuery:
    """Running keyword counts of posts (per posting hour with ``hourly``).

    Each batch writes the delivery_id and keywords of its posts to a table in the
    checkpoint folder, so executors need no memory for earlier posts.  Count
    changes are added to the previous snapshot of the counts, and each batch
    writes a complete snapshot under ``batch_id=<n>``.  A batch that is replayed
    overwrites what it wrote and looks only at batches before it.
    """
    words = clean_keywords(keywords)
    spark = stream.sparkSession
    posts = stream.where(F.col("event_kind") == F.lit("post")).select(
        "tweet_id", "delivery_id",
        matched_keywords(lower_text("text"), words).alias("keywords"),
        (F.unix_micros(utc_hour("posted_at")) if hourly else F.lit(None).cast("long")).alias("window_us"))

    seen_path = f"{checkpoint}/posts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("tweet_id").agg(F.min(F.struct("delivery_id", "keywords", "window_us")).alias("post")).write.mode(
            "overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
        seen = spark.read.schema(_POSTS_SCHEMA).parquet(seen_path)
        change = _count_changes(seen.where(F.col("batch_id") == F.lit(batch_id)),
                                seen.where(F.col("batch_id") < F.lit(batch_id)) if batch_id else None)
        if path_exists(spark, table_path):
            snaps = spark.read.schema(_COUNTS_SCHEMA).parquet(table_path).where(F.col("batch_id") < F.lit(batch_id))
            last = snaps.agg(F.max("batch_id")).first()[0]
            if last is not None:
                prev = snaps.where(F.col("batch_id") == F.lit(last)).select("keyword", "window_us", "n_posts")
                change = prev.unionByName(change).groupBy("keyword", "window_us").agg(
                    F.sum("n_posts").alias("n_posts"))
        # Counts that fell to zero stay as rows, so that every snapshot can be found.
        change.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = posts.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_post_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest snapshot of a post count table."""
    snaps = spark.read.schema(_COUNTS_SCHEMA).parquet(table_path)
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where((F.col("batch_id") == F.lit(last)) & (F.col("n_posts") != 0)).drop("batch_id")


# --------------------------------------------------------------------------
# Incremental keyword count over landing export lines


def start_incremental_keyword_count(stream: DataFrame, report_path: str, counts_path: str, checkpoint: str,
                                    delimiter: str = ",", text_index: int = 10,
                                    keywords=DEFAULT_KEYWORDS, trigger_once: bool = False) -> StreamingQuery:
    """Keep the keyword count report current as export lines land.

    The file source's log in the checkpoint remembers which files were
    counted and the running counts live in the aggregation state, so a
    restart neither loses nor recounts a line.  After every batch the full
    sorted TSV report and a Parquet copy of the counts are rewritten.
    """
    words = clean_keywords(keywords)
    text = with_line_text(stream.select("value"), delimiter, text_index).select("text")
    counts = count_by_keyword(tag_keywords(text, words))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartition(1).sortWithinPartitions("keyword")
        ordered.write.mode("overwrite").parquet(counts_path)
        ordered.select(F.concat_ws("\t", "keyword", F.col("n_records").cast("string"))).write.mode(
            "overwrite").text(report_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


# --------------------------------------------------------------------------
# Reports by name: run the stream over the table's files until caught up


def _feed_stream(spark: SparkSession, tables_dir: str, table: str = "tweet_stream") -> DataFrame:
    """The table as a stream, whether it is one file or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    # As a pattern that fits only this name, the path may be a file; a plain stream path must be a folder.
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema)


def delivery_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed once per delivery, partitioned by arrival day; returns the landed table."""
    root = scratch_path(spark, "delivery_ingest")
    q = start_delivery_ingest(_feed_stream(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", True)
    q.awaitTermination()
    return read_landed(spark, f"{root}/table")


def tweet_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current table of live tweets merged from the feed; returns the table."""
    root = scratch_path(spark, "tweet_state_merge")
    table = tweet_table(spark, f"{root}/table")
    run_tweet_state_merge(_feed_stream(spark, tables_dir), table, f"{root}/checkpoint")
    return read_current_tweets(table)


def streaming_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running post counts per default keyword once the feed is caught up."""
    root = scratch_path(spark, "streaming_keyword_counts")
    q = start_post_counts(_feed_stream(spark, tables_dir), f"{root}/counts", f"{root}/checkpoint",
                          trigger_once=True)
    q.awaitTermination()
    counts = read_post_counts(spark, f"{root}/counts")
    return counts.select("keyword", F.col("n_posts").cast("bigint"))


def streaming_windowed_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly post counts per default keyword by posting time once the feed is caught up."""
    root = scratch_path(spark, "streaming_windowed_keyword_counts")
    q = start_post_counts(_feed_stream(spark, tables_dir), f"{root}/counts", f"{root}/checkpoint",
                          hourly=True, trigger_once=True)
    q.awaitTermination()
    counts = read_post_counts(spark, f"{root}/counts").where(F.col("window_us").isNotNull())
    start = F.timestamp_micros("window_us")
    return counts.select(start.alias("window_start"),
                         F.timestamp_micros(F.col("window_us") + F.lit(3_600_000_000)).alias("window_end"),
                         "keyword", F.col("n_posts").cast("bigint"))


def incremental_keyword_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword count kept current over landing tweet export lines; returns the final counts."""
    root = scratch_path(spark, "incremental_keyword_count")
    lines = _feed_stream(spark, tables_dir, "tweet_lines")
    q = start_incremental_keyword_count(lines, f"{root}/report", f"{root}/counts", f"{root}/checkpoint",
                                        trigger_once=True)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/counts").orderBy("keyword")
