"""Streaming jobs: restarts with new landed files equal the batch results."""

import os

from pyspark.sql import functions as F

from compare import rows_of
from keytally.plans import posts as post_reports
from keytally.sources.feed import live_tweets
from keytally.streaming import feed_jobs


def _land(spark, df, folder, parts, salt):
    """Split a table into several Parquet files in a landing folder."""
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=salt)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{salt}_{i}"))


def _stream_of(spark, landing, schema):
    return feed_jobs.read_stream(spark, landing + "/*", schema, max_files_per_trigger=1)


def test_feed_jobs_survive_restart(spark, small_dir, tmp_out):
    feed = spark.read.parquet(f"{small_dir}/tweet_stream.parquet")
    # Invented second post row for an existing tweet, with a smaller delivery id
    # and different text, arriving in the second run.
    one = feed.where("event_kind = 'post'").orderBy("tweet_id").limit(1)
    twin = one.withColumn("delivery_id", F.col("delivery_id") - F.lit(10 ** 12)).withColumn(
        "text", F.lit("late twin about boxing and cycling"))
    first, second = feed.randomSplit([0.5, 0.5], seed=3)
    landing = os.path.join(tmp_out, "landing")
    _land(spark, first, landing, 2, 1)
    roots = {n: os.path.join(tmp_out, n) for n in ("ingest", "state", "counts", "hourly")}

    def run():
        s = _stream_of(spark, landing, feed.schema)
        feed_jobs.start_delivery_ingest(s, roots["ingest"] + "/t", roots["ingest"] + "/c", True).awaitTermination()
        s = _stream_of(spark, landing, feed.schema)
        feed_jobs.run_tweet_state_merge(s, feed_jobs.tweet_table(spark, roots["state"] + "/t"), roots["state"] + "/c")
        s = _stream_of(spark, landing, feed.schema)
        feed_jobs.start_post_counts(s, roots["counts"] + "/t", roots["counts"] + "/c",
                                    trigger_once=True).awaitTermination()
        s = _stream_of(spark, landing, feed.schema)
        feed_jobs.start_post_counts(s, roots["hourly"] + "/t", roots["hourly"] + "/c", hourly=True,
                                    trigger_once=True).awaitTermination()

    run()
    _land(spark, second.unionByName(first.limit(20)).unionByName(twin), landing, 3, 2)  # more files, redeliveries
    run()
    full = feed.unionByName(twin)

    landed = feed_jobs.read_landed(spark, roots["ingest"] + "/t")
    assert landed.count() == full.select("delivery_id").distinct().count()
    assert landed.select("delivery_id").distinct().count() == landed.count()

    live = feed_jobs.read_current_tweets(feed_jobs.tweet_table(spark, roots["state"] + "/t"))
    assert rows_of(live.collect()) == rows_of(live_tweets(full).collect())

    batch_posts = post_reports.keyword_posts(post_reports.posts(full))
    expected = rows_of(batch_posts.groupBy("keyword").count().collect())
    counts = feed_jobs.read_post_counts(spark, roots["counts"] + "/t")
    assert rows_of(counts.select("keyword", "n_posts").collect()) == expected

    hourly = feed_jobs.read_post_counts(spark, roots["hourly"] + "/t")
    total = rows_of(hourly.groupBy("keyword").agg(F.sum("n_posts")).collect())
    assert total == expected


def test_post_counts_after_every_arrival(spark, tmp_out):
    """A smaller delivery_id replaces what was counted; no Python code runs per tweet."""
    schema = "tweet_id long, delivery_id long, event_kind string, posted_at timestamp, text string"
    landing, table, checkpoint = (os.path.join(tmp_out, n) for n in ("landing", "t", "c"))
    # Invented deliveries; after each arrival, the posts counted per keyword.
    arrivals = [([(1, 5, "Boxing and cycling"), (2, 6, "boxing"), (3, 7, None)], {"boxing": 2, "cycling": 1}),
                ([(1, 5, "Boxing and cycling"), (2, 9, "football")], {"boxing": 2, "cycling": 1}),
                ([(1, 4, "swimming"), (1, 3, "cycling"), (3, 8, "boxing")], {"boxing": 1, "cycling": 1}),
                ([(1, 4, "swimming"), (2, 1, "nothing"), (4, 10, "boxing")], {"boxing": 1, "cycling": 1})]
    for rows, expected in arrivals:
        spark.createDataFrame(rows, "tweet_id long, delivery_id long, text string").selectExpr(
            "tweet_id", "delivery_id", "'post' as event_kind", "timestamp'2020-01-01' as posted_at", "text").coalesce(
            1).write.mode("append").parquet(landing)
        query = feed_jobs.start_post_counts(feed_jobs.read_stream(spark, landing, schema), table, checkpoint,
                                            trigger_once=True)
        query.awaitTermination()
        assert {r.keyword: r.n_posts for r in feed_jobs.read_post_counts(spark, table).collect()} == expected
        assert not [o for o in query.lastProgress["stateOperators"] if "Pandas" in o["operatorName"]]


def test_post_counts_of_a_repeated_batch(spark, tmp_out):
    """A batch that is run again changes nothing, and executors hold no earlier posts in memory."""
    schema = "tweet_id long, delivery_id long, event_kind string, posted_at timestamp, text string"
    landing, table, checkpoint = (os.path.join(tmp_out, n) for n in ("landing", "t", "c"))

    def run():
        query = feed_jobs.start_post_counts(feed_jobs.read_stream(spark, landing, schema), table, checkpoint,
                                            trigger_once=True)
        query.awaitTermination()
        return query, {r.keyword: r.n_posts for r in feed_jobs.read_post_counts(spark, table).collect()}

    for delivery_id, text in [(5, "boxing"), (4, "cycling")]:  # invented deliveries of one tweet
        spark.createDataFrame([(1, delivery_id, text)], "tweet_id long, delivery_id long, text string").selectExpr(
            "tweet_id", "delivery_id", "'post' as event_kind", "timestamp'2020-01-01' as posted_at", "text").coalesce(
            1).write.mode("append").parquet(landing)
        query, counts = run()
    assert counts == {"cycling": 1}
    assert not query.lastProgress["stateOperators"]
    for name in ("1", ".1.crc"):  # as if the second batch had stopped before it was marked as done
        os.remove(os.path.join(checkpoint, "commits", name))
    assert run()[1] == {"cycling": 1}


def test_incremental_keyword_count_restarts(spark, small_dir, tmp_out):
    from keytally.plans.line_jobs import count_keyword_lines
    lines = spark.read.parquet(f"{small_dir}/tweet_lines.parquet")
    landing = os.path.join(tmp_out, "landing")
    a, b = lines.randomSplit([0.5, 0.5], seed=5)
    paths = [os.path.join(tmp_out, p) for p in ("report", "counts", "ckpt")]

    def run():
        s = feed_jobs.read_stream(spark, landing + "/*", lines.schema, max_files_per_trigger=1)
        feed_jobs.start_incremental_keyword_count(s, *paths, trigger_once=True).awaitTermination()

    _land(spark, a, landing, 2, 1)
    run()
    _land(spark, b, landing, 2, 2)
    run()
    got = rows_of(spark.read.parquet(paths[1]).collect())
    assert got == rows_of(count_keyword_lines(lines).collect())
    report = spark.read.text(paths[0]).collect()
    assert [r.value for r in report] == sorted(r.value for r in report)
