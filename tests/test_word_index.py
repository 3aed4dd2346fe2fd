"""The written word index: lookups are right and read only a small part of it."""

import os
import re

import pytest

from keytally.plans.posts import feed_posts
from keytally.plans.word_index import posts_with_phrase, posts_with_word, write_word_index


@pytest.fixture(scope="module")
def indexed(spark, small_dir, tmp_path_factory):
    # Texts made up for this test: one very long, one without words.
    extra = spark.createDataFrame([(-1, "Deep water " * 30_000 + "polo"), (-2, "..."), (-3, None)],
                                  "tweet_id long, text string")
    posts = feed_posts(spark, small_dir).select("tweet_id", "text").unionByName(extra)
    path = str(tmp_path_factory.mktemp("index") / "words")
    write_word_index(posts, path)
    return path, {r.tweet_id: re.findall(r"[^\W_]+", (r.text or "").lower()) for r in posts.where(
        "text is null or text not rlike '[^\\\\x00-\\\\x7F]'").collect()}


def test_lookup_finds_every_post(spark, indexed):
    path, texts = indexed
    for word in ("swimming", "the", "WATER", "nowhere"):
        found = {r.tweet_id: r.positions for r in posts_with_word(spark, path, word).collect() if r.tweet_id in texts}
        assert found == {i: [n for n, w in enumerate(words) if w == word.lower()]
                         for i, words in texts.items() if word.lower() in words}


def test_phrases_stand_in_a_row(spark, indexed):
    path, texts = indexed
    for phrase in (["deep", "water", "polo"], next(w[:3] for i, w in sorted(texts.items()) if i > 0 and len(w) > 3)):
        found = {r.tweet_id: sorted(r.positions) for r in posts_with_phrase(spark, path, phrase).collect()
                 if r.tweet_id in texts}
        expected = {i: [n for n in range(len(w)) if w[n:n + len(phrase)] == phrase] for i, w in texts.items()}
        assert found == {i: places for i, places in expected.items() if places} != {}


def test_a_lookup_reads_little(spark, indexed):
    path, _ = indexed
    sizes = {folder: sum(f.stat().st_size for f in os.scandir(os.path.join(path, folder)))
             for folder in os.listdir(path) if folder.startswith("folder=")}
    plan = posts_with_word(spark, path, "swimming")._jdf.queryExecution().executedPlan().toString()
    folder = re.search(r"PartitionFilters: \[.*?folder#\d+ = (\d+)", plan).group(1)
    assert "EqualTo(word,swimming)" in plan
    assert sizes[f"folder={folder}"] < 0.1 * sum(sizes.values())
