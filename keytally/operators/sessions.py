"""Gap-based sessionisation that stays parallel for very active keys.

A new session starts at an event more than ``gap_seconds`` after the
previous event of the same key.  The obvious plan (one window per key,
ordered by time) sends every event of a key to one task, which fails when a
single key (a bot account, a scanning address) owns a large share of the
events.

Here each key's time line is cut into chunks of ``chunk_seconds`` with
``chunk_seconds <= gap_seconds``.  Two events in the same chunk are less
than one chunk apart, so no session break can fall inside a chunk: a chunk
belongs to one session, and a session is a run of chunks.  Hence

1. a plain aggregation by (key, chunk) gives each chunk's first and last
   time and any other combinable totals; it is partially aggregated in
   every task, so a hot key's events never meet in one place;
2. a window over that chunk table (one row per key and active chunk) marks
   the chunks that start a session (gap to the previous chunk's last event
   above the limit) and carries the session start forward.

Per-session totals are sums over chunks; event-level needs (a distinct
count) join the chunk-to-session map back to the events on (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _chunk_of(ts: Column, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * MICROS))


def session_chunks(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
                   chunk_seconds: int | None = None, *aggs: Column) -> DataFrame:
    """One row per (key, chunk) with ``session_start`` and the chunk's totals.

    Columns: ``key, _chunk, _first, _last, _n, session_start`` plus ``aggs``.
    Events with a NULL key or time are left out.
    """
    chunk_seconds = chunk_seconds or gap_seconds
    if chunk_seconds > gap_seconds:
        raise ValueError("chunk_seconds must not exceed gap_seconds")
    gap = gap_seconds * MICROS
    ev = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    chunks = ev.groupBy(key, _chunk_of(F.col(ts), chunk_seconds).alias("_chunk")).agg(
        F.min(F.unix_micros(F.col(ts))).alias("_first"), F.max(F.unix_micros(F.col(ts))).alias("_last"),
        F.count(F.lit(1)).alias("_n"), *aggs)
    by_key = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_key)
    starts = prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap))
    chunks = chunks.withColumn("_starts", starts)
    start = F.last(F.when(F.col("_starts"), F.col("_first")), ignorenulls=True).over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return chunks.withColumn("session_start", F.timestamp_micros(start)).drop("_starts")


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
             chunk_seconds: int | None = None) -> DataFrame:
    """One row per session: ``key, session_start, session_end, n_events``."""
    chunks = session_chunks(events, key, ts, gap_seconds, chunk_seconds)
    return chunks.groupBy(key, "session_start").agg(
        F.timestamp_micros(F.max("_last")).alias("session_end"), F.sum("_n").alias("n_events"))


def assign_sessions(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
                    chunk_seconds: int | None = None, out_col: str = "session_start") -> DataFrame:
    """Add ``session_start`` (time of the session's first event) to every event."""
    chunk_seconds = chunk_seconds or gap_seconds
    chunks = session_chunks(events, key, ts, gap_seconds, chunk_seconds).select(
        key, "_chunk", F.col("session_start").alias(out_col))
    ev = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn(
        "_chunk", _chunk_of(F.col(ts), chunk_seconds))
    return ev.join(chunks, [key, "_chunk"], "inner").drop("_chunk")
