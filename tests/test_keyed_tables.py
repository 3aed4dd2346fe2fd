"""Tables that are merged in versions: results, restarts, and what their files hold of deleted tweets."""

import os
import shutil
from datetime import datetime

import pytest

from compare import rows_of
from keytally.plans import archive
from keytally.plans.exports import tweet_export_parse
from keytally.sources.feed import live_tweets, tweet_changes
from keytally.streaming import feed_jobs


def texts_in(spark, path):
    """All text that any file below ``path`` holds."""
    found = []
    for folder, _, files in os.walk(path):
        parquet = [os.path.join(folder, f) for f in files if f.endswith(".parquet")]
        if parquet:
            found += [str(row) for row in spark.read.parquet(*parquet).collect()]
    return "\n".join(found)


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/tweet_stream.parquet")


def test_deleted_tweets_leave_no_text(spark, feed, tmp_out):
    path = os.path.join(tmp_out, "tweets")
    posts = feed.where("event_kind = 'post'")
    gone = posts.join(feed.where("event_kind = 'delete'").select("tweet_id"), "tweet_id").where(
        "length(text) > 40").first()
    table = feed_jobs.tweet_table(spark, path)
    table.append(tweet_changes(posts))
    assert gone.text in texts_in(spark, path).replace("\\n", "\n")
    table.merge()
    table.append(tweet_changes(feed.where("event_kind != 'post'")))
    assert rows_of(feed_jobs.read_current_tweets(table).collect()) == rows_of(live_tweets(feed).collect())
    table.merge()
    assert gone.text not in texts_in(spark, path).replace("\\n", "\n")
    assert rows_of(feed_jobs.read_current_tweets(table).collect()) == rows_of(live_tweets(feed).collect())
    # A late copy of the post doesn't bring it back.
    table.append(tweet_changes(posts))
    table.merge()
    assert gone.text not in texts_in(spark, path).replace("\\n", "\n")


def test_versions_of_earlier_runs_are_left_to_the_caller(spark, feed, tmp_out):
    path = os.path.join(tmp_out, "tweets")
    feed_jobs.tweet_table(spark, path).merge(tweet_changes(feed.limit(50)))
    os.makedirs(f"{path}/changes-0000000002")  # left by a run that was stopped while it wrote
    os.makedirs(f"{path}/notes")
    retired = []
    second = feed_jobs.tweet_table(spark, path, retired.append)
    second.merge(tweet_changes(feed))
    assert [os.path.basename(f) for f in retired] == ["version-0000000001", "changes-0000000002"]
    assert all(os.path.isdir(f) for f in retired)
    for folder in retired:
        shutil.rmtree(folder)
    assert sorted(os.listdir(path)) == ["notes", "version-0000000003"]
    assert rows_of(feed_jobs.read_current_tweets(second).collect()) == rows_of(live_tweets(feed).collect())


def plain_archive(records, deliveries):
    exported, fed, counts, gone = {}, {}, {}, set()
    for r in sorted(records, key=lambda r: (r.file_name.encode(), r.byte_offset)):
        if r.tweet_id is not None:
            exported.setdefault(r.tweet_id, (r.posted_at, r.user_name, r.text))
            counts.setdefault(r.tweet_id, []).append((r.retweets, r.favorites))
    for d in sorted(deliveries, key=lambda d: d.delivery_id):
        if d.event_kind == "delete":
            gone.add(d.tweet_id)
            continue
        counts.setdefault(d.tweet_id, []).append((d.retweet_count, d.like_count))
        if d.event_kind == "post":
            fed.setdefault(d.tweet_id, (d.posted_at, d.author.display_name if d.author else None, d.text))
    rows = []
    for tweet in (exported.keys() | fed.keys()) - gone:
        one, other = fed.get(tweet, (None,) * 3), exported.get(tweet, (None,) * 3)
        most = [max((n for n in column if n is not None), default=None) for column in zip(*counts[tweet])]
        rows.append((tweet, *[b if a is None else a for a, b in zip(one, other)], *most,
                     tweet in exported, tweet in fed))
    return rows_of(rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archive_equals_a_plain_merge(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = plain_archive(tweet_export_parse(spark, tables).collect(),
                             spark.read.parquet(f"{tables}/tweet_stream.parquet").collect())
    assert rows_of(archive.tweet_archive(spark, tables).collect()) == expected


def test_archive_forgets_tweets_withdrawn_later(spark, small_dir, feed, tmp_out):
    """Export lines made up for this test: a tweet that the feed withdraws in a later run, exported twice."""
    header = ("id,user_name,user_location,user_description,user_created,user_followers,user_friends,user_favourites,"
              "user_verified,date,text,hashtags,source,retweets,favorites,is_retweet")
    record = '77,Ann,,,,,,,,2021-07-20 10:00:00,"secret, withdrawn words",,,3,,False'
    lines = spark.createDataFrame([("a.csv", 0, header), ("a.csv", 200, record), ("b.csv", 0, record)],
                                  "file_name string, byte_offset long, value string")
    path = os.path.join(tmp_out, "archive")
    table = archive.archive_table(spark, path)
    archive.run_tweet_archive(table, lines, feed.limit(0))
    assert [tuple(r) for r in archive.read_archive(table).collect()] == [
        (77, datetime(2021, 7, 20, 10), "Ann", "secret, withdrawn words", 3, None, True, False)]
    withdrawn = feed.where("event_kind = 'delete'").limit(1).selectExpr("*").drop("tweet_id").selectExpr(
        "*", "77L as tweet_id")
    archive.run_tweet_archive(table, lines, withdrawn)
    assert archive.read_archive(table).collect() == []
    assert "secret" not in texts_in(spark, path)
