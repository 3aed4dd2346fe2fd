"""Incidents, recurring profiles, search, trends and missed spellings against plain Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
import regex

from keytally import DEFAULT_KEYWORDS
from keytally.plans import incidents, line_profiles, search, trends
from keytally.plans.exports import parsed_events
from keytally.plans.line_jobs import with_line_text
from keytally.plans.posts import feed_posts

WHITE = "".join(map(chr, range(0x21)))
WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def words(text):
    return WORD.findall((text or "").lower())


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    found = parsed_events(spark, odd_dir).persist()
    yield found, found.collect()
    found.unpersist()


def plain_incidents(rows):
    rows = [r for r in rows if r.event_time is not None]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for side in ("src_ip", "dst_ip"):
        order = sorted((i for i, r in enumerate(rows) if r[side] is not None), key=lambda i: (rows[i][side], rows[i].event_time))
        for i, j in zip(order, order[1:]):
            if rows[i][side] == rows[j][side] and rows[j].event_time - rows[i].event_time <= timedelta(minutes=10):
                group[top(i)] = top(j)
    members = defaultdict(list)
    for i, r in enumerate(rows):
        members[top(i)].append(r)
    out = set()
    for found in members.values():
        first = min(found, key=lambda r: (r.event_time, r.file_name.encode(), r.byte_offset))
        out.add((first.file_name, first.byte_offset, first.event_time, max(r.event_time for r in found), len(found),
                 len({r.src_ip for r in found} - {None}), len({r.dst_ip for r in found} - {None})))
    return out


def test_incidents(events):
    frame, rows = events
    found = incidents.incident_summary(incidents.events_with_incident(frame)).collect()
    assert len(found) > 1 and {tuple(r) for r in found} == plain_incidents(rows)


def test_incidents_of_events_without_addresses(spark, events):
    frame, rows = events
    some = frame.limit(60).selectExpr("file_name", "byte_offset", "event_time", "if(byte_offset % 2 = 0, null, src_ip) src_ip",
                                      "if(byte_offset % 3 = 0, null, dst_ip) dst_ip").persist()
    found = incidents.incident_summary(incidents.events_with_incident(some)).collect()
    assert {tuple(r) for r in found} == plain_incidents(some.collect())


def test_recurring_profiles(events):
    frame, rows = events
    counts = Counter()
    for r in rows:
        values = [None if r[f] is None else str(r[f]).strip(WHITE).lower() or None for f in incidents.PROFILE_FIELDS]
        held = [(i, v) for i, v in enumerate(values) if v is not None]
        counts.update(c for n in range(1, len(held) + 1) for c in combinations(held, n))
    expected = {c: n for c, n in counts.items() if 20 * n >= len(rows)}
    found = {}
    for r in incidents.recurring_profiles(frame).collect():
        profile = tuple((i, str(v)) for i, v in enumerate(r[:8]) if v is not None)
        found[profile] = r.n_events
        assert math.isclose(r.lift, r.n_events / len(rows) / math.prod(counts[part,] / len(rows) for part in profile))
    assert found == expected != {}
    assert incidents.recurring_profiles(frame.limit(0)).collect() == []


def test_search(spark, small_dir):
    posts = feed_posts(spark, small_dir).select("tweet_id", "text")
    texts = {r.tweet_id: words(r.text) for r in posts.collect() if words(r.text)}
    mean = sum(map(len, texts.values())) / len(texts)
    asked = ["boxing", "swimming final", "final final", "nowhere", "!!"]
    holding = Counter(word for found in texts.values() for word in set(found))
    expected = []
    for keyword in asked:
        scores = []
        for tweet, found in texts.items():
            parts = [math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * found.count(w)
                     / (found.count(w) + 0.3 + 0.9 * len(found) / mean) for w in set(words(keyword)) if w in found]
            if parts:
                scores.append((-round(sum(parts), 9), tweet))
        expected += [(keyword, rank, tweet, -score) for rank, (score, tweet) in enumerate(sorted(scores)[:10], 1)]
    found = search.search_posts(posts, spark.createDataFrame([(k,) for k in asked], "keyword string")).collect()
    assert sorted((r.keyword, r.rank, r.tweet_id, round(r.score, 9)) for r in found) == sorted(expected)


def test_trends(spark, small_dir):
    posts = feed_posts(spark, small_dir).select("posted_at", "text")
    by_day = defaultdict(list)
    for r in posts.collect():
        if r.posted_at is not None:
            by_day[r.posted_at.date()].append(set(words(r.text)))
    expected = []
    for day, texts in by_day.items():
        before = [t for n in range(1, 8) for t in by_day.get(day - timedelta(days=n), [])]
        scores = []
        for word in set().union(*texts) if before else ():
            a, b = sum(word in t for t in texts), sum(word in t for t in before)
            if a * len(before) > b * len(texts):
                mean = (a + b) / (len(texts) + len(before))
                score = 2 * (a * math.log(a / (len(texts) * mean)) + (b * math.log(b / (len(before) * mean)) if b else 0))
                scores.append((-round(score, 9), word.encode(), word, a, b))
        expected += [(day, rank, word, a, b) for rank, (_, _, word, a, b) in enumerate(sorted(scores)[:20], 1)]
    found = [tuple(r[:5]) for r in trends.rising_words(posts).collect()]
    assert sorted(found) == sorted(expected) != []


def one_edit(a, b):
    """Whether one inserted, missing, replaced or swapped letter tells the words apart."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) < len(b):
        return len(b) - len(a) == 1 and a[start:] == b[start + 1:]
    return a != b and (a[start + 1:] == b[start + 1:] or a[start + 2:] == b[start + 2:]
                       and a[start:start + 2] == b[start:start + 2][::-1])


def test_missed_spellings(spark, small_dir):
    # Lines made up for this test, next to real ones.
    said = ["foot-ball", "Fotball boxng", "boxing boxng", "ofotball", "foot ball foot ball", "footballl", "bo xing x boxing",
            "unboxing", "swim ming, cyclnig", "cylcing bsaketball", ""]
    lines = spark.createDataFrame([("," * 10 + text.replace(",", " "),) for text in said], "value string").unionByName(
        spark.read.parquet(f"{small_dir}/tweet_lines.parquet").select("value"))
    expected = Counter()
    for r in with_line_text(lines).select("text").collect():
        found = words(r.text)
        for keyword in DEFAULT_KEYWORDS:
            if keyword not in (r.text or ""):
                expected.update({(keyword, w) for w in found if one_edit(w, keyword)} | {
                    (keyword, f"{a} {b}") for a, b in zip(found, found[1:]) if a + b == keyword})
    assert {(r.keyword, r.spelling): r.n_records for r in line_profiles.missed_spellings(lines).collect()} == expected


def shared_information(posts):
    """Mean of ln(word's share in its topic / word's share overall) over all word occurrences."""
    overall, by_topic = Counter(), defaultdict(Counter)
    for found, topic in posts:
        overall.update(found)
        by_topic[topic].update(found)
    n = sum(overall.values())
    return sum(k * math.log(k / sum(c.values()) / (overall[w] / n)) for c in by_topic.values() for w, k in c.items()) / n


def test_topics_tell_posts_apart(spark, small_dir, tmp_out):
    posts = feed_posts(spark, small_dir).select("tweet_id", "text")
    trends.run_post_topics(posts, f"{tmp_out}/topics", f"{tmp_out}/words")
    texts = {r.tweet_id: words(r.text) for r in posts.collect() if words(r.text)}
    topics = {r.tweet_id: r.topic for r in spark.read.parquet(f"{tmp_out}/topics").collect()}
    assert topics.keys() == texts.keys() and set(topics.values()) <= set(range(10))
    learned = shared_information((found, topics[i]) for i, found in texts.items())
    assert learned >= 0.3 + shared_information((found, i % 10) for i, found in texts.items())
    assert {r.topic for r in spark.read.parquet(f"{tmp_out}/words").collect()} == set(topics.values())
    assert [t.collect() for t in trends.learn_topics(posts.limit(0))] == [[], []]
