"""Security reports against plain Python over parsed events."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from compare import rows_of
from keytally.plans import security
from keytally.plans.exports import parsed_events

WHITE = "".join(map(chr, range(0x21)))


def folded(value):
    return (value or "").strip(WHITE).lower() or None


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def events(spark, request):
    found = parsed_events(spark, request.getfixturevalue(request.param)).persist()
    yield found, found.collect()
    found.unpersist()


def plain_comebacks(rows):
    first, passed = {}, defaultdict(list)
    for r in rows:
        if r.src_ip is not None and r.event_time is not None:
            if folded(r.action) == "blocked":
                first[r.src_ip] = min(r.event_time, first.get(r.src_ip, r.event_time))
            else:
                passed[r.src_ip].append(r)
    out = []
    for source, blocked in first.items():
        later = [r for r in passed[source] if r.event_time > blocked]
        if later:
            times = [r.event_time for r in later]
            out.append((source, blocked, len(later), min(times), max(times),
                        len({r.dst_ip for r in later if r.dst_ip is not None})))
    return rows_of(out)


def test_sources_back_after_block(events):
    frame, rows = events
    assert rows_of(security.sources_back_after_block_from_events(frame).collect()) == plain_comebacks(rows) != []


def test_events_at_the_same_instant_do_not_count(spark):
    """Events made up for this test."""
    at = datetime(2021, 7, 20, 10, 30)
    rows = [("a", at, "t1", " Blocked"), ("a", at, "t2", "Allowed"), ("a", at - timedelta(hours=3), "t3", None),
            ("b", at, "t1", "blocked"), ("b", at + timedelta(microseconds=1), None, None),
            ("b", at + timedelta(hours=5), "t1", "logged"), ("b", at - timedelta(minutes=1), "t1", "logged"),
            ("c", at, "t1", "logged"), (None, at, "t1", "blocked"), ("d", None, "t1", "blocked")]
    frame = spark.createDataFrame(rows, "src_ip string, event_time timestamp, dst_ip string, action string")
    found = rows_of(security.sources_back_after_block_from_events(frame).collect())
    assert found == plain_comebacks(frame.collect())
    assert [r[:3] for r in found] == [("b", at, 2)]


def test_event_counts(events):
    frame, rows = events
    by_hour = Counter((r.event_time and r.event_time.replace(minute=0, second=0, microsecond=0), folded(r.attack_type))
                      for r in rows)
    assert rows_of(security.attack_counts_by_hour_type_from_events(frame).collect()) == rows_of(
        (*key, n) for key, n in by_hour.items())
    crossed = Counter((folded(r.severity), folded(r.protocol)) for r in rows)
    assert rows_of(security.severity_protocol_crosstab_from_events(frame).collect()) == rows_of(
        (*key, n) for key, n in crossed.items())


def test_blocked_share(events):
    frame, rows = events
    total = Counter(folded(r.attack_type) for r in rows)
    blocked = Counter(folded(r.attack_type) for r in rows if folded(r.action) == "blocked")
    assert rows_of(security.blocked_share_by_type_from_events(frame).collect()) == rows_of(
        (kind, n, blocked[kind], blocked[kind] / n) for kind, n in total.items())


def test_top_sources(events):
    frame, rows = events
    counts = defaultdict(Counter)
    for r in rows:
        counts[folded(r.attack_type)][r.src_ip] += 1
    expected = [(kind, place, source, n) for kind, sources in counts.items() for place, (source, n) in enumerate(
        sorted(sources.items(), key=lambda item: (-item[1], item[0] is not None, item[0] or ""))[:10], 1)]
    assert rows_of(security.top_source_ips_from_events(frame).collect()) == rows_of(expected)


def test_port_scans(events):
    frame, rows = events
    windows = defaultdict(list)
    for r in rows:
        if r.event_time is not None:
            windows[r.src_ip, r.event_time.replace(minute=r.event_time.minute // 10 * 10, second=0, microsecond=0)].append(r)
    expected = [(*key, len({r.dst_port for r in found} - {None}), len(found), len({r.dst_ip for r in found} - {None}))
                for key, found in windows.items() if len({r.dst_port for r in found} - {None}) >= 2]
    assert rows_of(security.port_scan_suspects_from_events(frame, min_ports=2).collect()) == rows_of(expected)


def test_sessions(events):
    frame, rows = events
    by_source = defaultdict(list)
    for r in rows:
        if r.src_ip is not None and r.event_time is not None:
            by_source[r.src_ip].append(r)
    expected = []
    for source, found in by_source.items():
        found.sort(key=lambda r: r.event_time)
        sessions = [[found[0]]]
        for before, r in zip(found, found[1:]):
            if r.event_time - before.event_time > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(r)
        expected += [(source, s[0].event_time, s[-1].event_time, len(s), len({r.dst_ip for r in s} - {None}))
                     for s in sessions]
    assert rows_of(security.attack_sessions_from_events(frame).collect()) == rows_of(expected)
