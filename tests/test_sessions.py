"""Chunked sessionisation against a per-key sequential scan."""

import datetime as dt
import random

import pytest

from keytally.operators.sessions import assign_sessions, sessions


def _brute(events, gap):
    out = {}
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, prev = None, None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((k, start), 0)
            out[(k, start)] += 1
            prev = t
    return out


def _events():
    """Made-up event times: gaps around the 30-minute limit, one busy key."""
    rnd = random.Random(7)
    base = dt.datetime(2021, 7, 16)
    events = []
    for k in range(5):
        t = base
        for _ in range(60 if k else 400):  # key 0 is a busy key
            t += dt.timedelta(seconds=rnd.choice([0, 5, 60, 600, 1799, 1800, 1801, 4000]))
            events.append((k, t))
    return events


@pytest.mark.parametrize("chunk", [60, 300, 1800])
def test_sessions_match_brute_force(spark, chunk):
    events = _events()
    df = spark.createDataFrame(events, "k int, ts timestamp")
    got = {}
    for r in assign_sessions(df, "k", "ts", 1800, chunk).collect():
        got[(r.k, r.session_start)] = got.get((r.k, r.session_start), 0) + 1
    assert got == _brute(events, 1800)


def test_session_totals(spark):
    events = _events()
    df = spark.createDataFrame(events, "k int, ts timestamp")
    got = {(r.k, r.session_start): r.n_events for r in sessions(df, "k", "ts", 1800, 600).collect()}
    assert got == _brute(events, 1800)


def test_chunk_longer_than_gap_is_rejected(spark):
    df = spark.createDataFrame(_events()[:5], "k int, ts timestamp")
    with pytest.raises(ValueError):
        sessions(df, "k", "ts", 1800, 3600)
