"""Approximate and random reports checked against exact answers computed in Python."""

import collections

import regex

from keytally import DEFAULT_KEYWORDS
from keytally.plans import posts, security
from keytally.plans.exports import parsed_events

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def _posts(spark, tables):
    rows = posts.feed_posts(spark, tables).select("tweet_id", "author_id", "text").collect()
    return [r.asDict() for r in rows]


def _mentions(text, k):
    return text is not None and k in text.lower()


def test_approx_distinct_authors_within_bound(spark, odd_dir):
    p = _posts(spark, odd_dir)
    got = {r.keyword: (r.n_posts, r.n_authors_est) for r in posts.approx_distinct_authors_per_keyword(spark, odd_dir).collect()}
    for k in DEFAULT_KEYWORDS:
        hits = [x for x in p if _mentions(x["text"], k)]
        if not hits:
            assert k not in got
            continue
        exact = len({x["author_id"] for x in hits})
        n_posts, est = got[k]
        assert n_posts == len(hits)
        assert abs(est - exact) <= 0.05 * exact and est >= 1


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_text_length_quantiles_within_rank_bound(spark, odd_dir):
    p = _posts(spark, odd_dir)
    for r in posts.approx_text_length_quantiles(spark, odd_dir).collect():
        lengths = [len(x["text"]) for x in p if _mentions(x["text"], r.keyword)]
        assert r.n_posts == len(lengths)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(lengths, q, v)


def test_approx_top_words_within_bound(spark, odd_dir):
    counts = collections.Counter()
    for x in _posts(spark, odd_dir):
        if x["text"] is not None:
            counts.update(WORD.findall(x["text"].lower()))
    total = sum(counts.values())
    got = {r.word: r.n_est for r in posts.approx_top_words(spark, odd_dir).collect()}
    assert len(got) == min(20, len(counts))
    c20 = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for w, n in got.items():
        assert abs(n - counts[w]) <= 0.001 * total
    for w, n in counts.items():
        if n > c20 + 0.002 * total:
            assert w in got


def test_keyword_examples_laws(spark, odd_dir):
    p = _posts(spark, odd_dir)
    rows = posts.keyword_examples(spark, odd_dir).collect()
    by_kw = collections.defaultdict(list)
    for r in rows:
        assert _mentions(r.text, r.keyword)
        by_kw[r.keyword].append(r.tweet_id)
    for k in DEFAULT_KEYWORDS:
        n = sum(1 for x in p if _mentions(x["text"], k))
        assert len(by_kw.get(k, [])) == min(5, n)
        assert len(set(by_kw.get(k, []))) == len(by_kw.get(k, []))


def test_security_approximations(spark, odd_dir):
    ev = [r.asDict() for r in parsed_events(spark, odd_dir).select(
        "src_ip", "dst_ip", "attack_type", "anomaly_score").collect()]
    targets = collections.defaultdict(set)
    n_events = collections.Counter()
    for e in ev:
        n_events[e["src_ip"]] += 1
        if e["dst_ip"] is not None:
            targets[e["src_ip"]].add(e["dst_ip"])
    for r in security.approx_distinct_targets_per_source(spark, odd_dir).collect():
        exact = len(targets[r.src_ip])
        assert r.n_events == n_events[r.src_ip]
        assert abs(r.n_targets_est - exact) <= 0.05 * exact
    ws = "".join(chr(c) for c in range(0x21))
    scores = collections.defaultdict(list)
    for e in ev:
        t = (e["attack_type"] or "").strip(ws).lower() or None
        if e["anomaly_score"] is not None:
            scores[t].append(e["anomaly_score"])
    for r in security.anomaly_score_quantiles(spark, odd_dir).collect():
        assert r.n_events == len(scores[r.attack_type])
        if scores[r.attack_type]:
            assert _rank_ok(scores[r.attack_type], 0.5, r.p50)
            assert _rank_ok(scores[r.attack_type], 0.95, r.p95)


def test_attack_type_daily_trend_matches_python(spark, odd_dir):
    import datetime as dt
    ws = "".join(chr(c) for c in range(0x21))
    ev = parsed_events(spark, odd_dir).where("event_time IS NOT NULL").select("event_time", "attack_type").collect()
    counts = collections.Counter()
    for e in ev:
        t = (e.attack_type or "").strip(ws).lower() or None
        counts[(e.event_time.date(), t)] += 1
    days = [d for d, _ in counts]
    lo, hi = min(days), max(days)
    span = [lo + dt.timedelta(n) for n in range((hi - lo).days + 1)]
    types = {t for _, t in counts}
    expected = {}
    for t in types:
        for i, d in enumerate(span):
            window = span[max(0, i - 6): i + 1]
            expected[(d, t)] = (counts[(d, t)], round(sum(counts[(x, t)] for x in window) / 7.0, 9))
    got = {(r.day, r.attack_type): (r.n_events, round(r.mean_7d, 9))
           for r in security.attack_type_daily_trend(spark, odd_dir).collect()}
    assert got == expected
