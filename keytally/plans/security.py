"""Reports over parsed security events (valid records of the attack log export).

Each report is a function of the typed events (``<report>_from_events``),
so a pipeline that parses the export once (``run_attack_log_parse``) can run
every report from the written events table; the ``(spark, tables_dir)``
wrappers parse the raw lines first.

One source address sends a large share of all events, so every grouping
here either aggregates partially before its shuffle or, for sessions, splits
each address's time line into chunks (see ``keytally.operators.sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.text import fold
from keytally.functions.time import utc_day, utc_floor, utc_hour
from keytally.operators.sessions import assign_sessions
from keytally.operators.topk import top_k_per_group
from keytally.plans.exports import parsed_events
from keytally.session import reliable_checkpoint


def _one():
    return F.lit(1)


def attack_counts_by_hour_type_from_events(events: DataFrame) -> DataFrame:
    """(hour_start, attack_type, n_events) per UTC hour and folded attack type."""
    return events.groupBy(utc_hour("event_time").alias("hour_start"), fold("attack_type").alias("attack_type")).agg(
        F.count(_one()).alias("n_events"))


def attack_counts_by_hour_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour_start, attack_type, n_events) per UTC hour and folded attack type."""
    return attack_counts_by_hour_type_from_events(parsed_events(spark, tables_dir))


def top_source_ips_from_events(events: DataFrame, k: int = 10) -> DataFrame:
    """(attack_type, rank, src_ip, n_events): the k busiest source addresses per type."""
    counts = events.groupBy(fold("attack_type").alias("attack_type"), "src_ip").agg(
        F.count(_one()).alias("n_events"))
    top = top_k_per_group(counts, ["attack_type"], [F.col("n_events").desc(), F.col("src_ip").asc()], k)
    return top.select("attack_type", F.col("rank").cast("int"), "src_ip", "n_events")


def top_source_ips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(attack_type, rank, src_ip, n_events): the k busiest source addresses per type."""
    return top_source_ips_from_events(parsed_events(spark, tables_dir), k)


def port_scan_suspects_from_events(events: DataFrame, min_ports: int = 5,
                                   window_seconds: int = 600) -> DataFrame:
    """(src_ip, window_start, n_ports, n_events, n_targets) for windows touching many ports."""
    ev = events.where(F.col("event_time").isNotNull())
    agg = ev.groupBy("src_ip", utc_floor("event_time", window_seconds).alias("window_start")).agg(
        F.countDistinct("dst_port").alias("n_ports"), F.count(_one()).alias("n_events"),
        F.countDistinct("dst_ip").alias("n_targets"))
    return agg.where(F.col("n_ports") >= F.lit(min_ports))


def port_scan_suspects(spark: SparkSession, tables_dir: str, min_ports: int = 5,
                       window_seconds: int = 600) -> DataFrame:
    """(src_ip, window_start, n_ports, n_events, n_targets) for windows touching many ports."""
    return port_scan_suspects_from_events(parsed_events(spark, tables_dir), min_ports, window_seconds)


def attack_sessions_from_events(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(src_ip, session_start, session_end, n_events, n_targets) per source address."""
    ev = events.select("src_ip", "event_time", "dst_ip")
    s = assign_sessions(ev, "src_ip", "event_time", gap_seconds)
    return s.groupBy("src_ip", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(_one()).alias("n_events"),
        F.countDistinct("dst_ip").alias("n_targets"))


def attack_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """(src_ip, session_start, session_end, n_events, n_targets) per source address."""
    return attack_sessions_from_events(parsed_events(spark, tables_dir), gap_seconds)


def sources_back_after_block_from_events(events: DataFrame) -> DataFrame:
    """(src_ip, first_blocked_at, n_let_through, first_let_through_at, last_let_through_at, n_targets).

    One row per source with an event let through strictly after its first
    blocked one.  Events are summed up per source, hour and target first; single
    events are only compared within the hour of a source's first block, so a
    busy source is never gathered in one task.
    """
    ev = events.where("src_ip is not null and event_time is not null").select(
        "src_ip", "event_time", "dst_ip", F.coalesce(fold("action") == "blocked", F.lit(False)).alias("blocked"),
        utc_hour("event_time").alias("hour"))
    first = ev.where("blocked").groupBy("src_ip").agg(F.min("event_time").alias("first_blocked_at"))
    passed = ev.where("not blocked")
    hours = passed.groupBy("src_ip", "hour", "dst_ip").agg(
        F.count(_one()).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    later_hours = hours.join(first, "src_ip").where(F.col("hour") > utc_hour("first_blocked_at"))
    same_hour = passed.join(first.withColumn("hour", utc_hour("first_blocked_at")), ["src_ip", "hour"]).where(
        "event_time > first_blocked_at").select("*", F.lit(1).alias("n"), F.col("event_time").alias("first"),
                                                F.col("event_time").alias("last"))
    columns = ["src_ip", "first_blocked_at", "dst_ip", "n", "first", "last"]
    by_target = later_hours.select(columns).unionByName(same_hour.select(columns)).groupBy(*columns[:3]).agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    return by_target.groupBy("src_ip", "first_blocked_at").agg(
        F.sum("n").alias("n_let_through"), F.min("first").alias("first_let_through_at"),
        F.max("last").alias("last_let_through_at"), F.count("dst_ip").alias("n_targets"))


def sources_back_after_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources whose events got through after an earlier event of theirs had been blocked."""
    events = parsed_events(spark, tables_dir).select("src_ip", "event_time", "dst_ip", "action")
    return sources_back_after_block_from_events(reliable_checkpoint(events))


def severity_protocol_crosstab_from_events(events: DataFrame) -> DataFrame:
    """(severity, protocol, n_events) with both folded."""
    return events.groupBy(fold("severity").alias("severity"), fold("protocol").alias("protocol")).agg(
        F.count(_one()).alias("n_events"))


def severity_protocol_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(severity, protocol, n_events) with both folded."""
    return severity_protocol_crosstab_from_events(parsed_events(spark, tables_dir))


def approx_distinct_targets_per_source_from_events(events: DataFrame) -> DataFrame:
    """(src_ip, n_events, n_targets_est) with the exact number of distinct targets.

    Most sources have few targets, where a sketch is larger than the set it
    stands for and one hash collision is already a large error.
    """
    return events.groupBy("src_ip").agg(F.count(_one()).alias("n_events"),
                                    F.count_distinct("dst_ip").alias("n_targets_est"))


def approx_distinct_targets_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src_ip, n_events, n_targets_est) with the exact number of distinct targets."""
    return approx_distinct_targets_per_source_from_events(parsed_events(spark, tables_dir))


def anomaly_score_quantiles_from_events(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(attack_type, n_events, p50, p95) of the anomaly score per folded attack type."""
    q = F.percentile_approx("anomaly_score", [0.5, 0.95], accuracy)
    agg = events.groupBy(fold("attack_type").alias("attack_type")).agg(
        F.count("anomaly_score").alias("n_events"), q.alias("q"))
    return agg.select("attack_type", "n_events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def anomaly_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """(attack_type, n_events, p50, p95) of the anomaly score per folded attack type."""
    return anomaly_score_quantiles_from_events(parsed_events(spark, tables_dir), accuracy)


def blocked_share_by_type_from_events(events: DataFrame) -> DataFrame:
    """(attack_type, n_events, n_blocked, blocked_share) per folded attack type."""
    blocked = fold("action") == F.lit("blocked")
    agg = events.groupBy(fold("attack_type").alias("attack_type")).agg(
        F.count(_one()).alias("n_events"), F.count(F.when(blocked, _one())).alias("n_blocked"))
    return agg.withColumn("blocked_share", (F.col("n_blocked") / F.col("n_events")).cast("double"))


def blocked_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(attack_type, n_events, n_blocked, blocked_share) per folded attack type."""
    return blocked_share_by_type_from_events(parsed_events(spark, tables_dir))


def attack_type_daily_trend_from_events(events: DataFrame, days: int = 7) -> DataFrame:
    """(day, attack_type, n_events, mean_7d): events per UTC day and folded type, with a trailing mean.

    Days run without gaps from the first to the last event day; a type with
    no events on a day counts 0 there.  ``mean_7d`` is the mean daily count
    over that day and the six before it (days before the first count 0), so
    a campaign shows as a rise above the type's recent level.
    """
    ev = events.where(F.col("event_time").isNotNull()).select(
        utc_day("event_time").alias("day"), fold("attack_type").alias("attack_type"))
    daily = ev.groupBy("day", "attack_type").agg(F.count(_one()).alias("n_events"))
    # The first and last event day are two scalars, read once.
    lo, hi = daily.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return daily.withColumn("mean_7d", F.lit(None).cast("double"))
    # Every type gets every day of the span (a generator per type row).
    grid = daily.select("attack_type").distinct().select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"), "attack_type")
    d = daily.alias("d")
    dense = grid.alias("g").join(
        d, (F.col("g.day") == F.col("d.day")) & F.col("g.attack_type").eqNullSafe(F.col("d.attack_type")), "left"
    ).select("g.day", "g.attack_type", F.coalesce("d.n_events", F.lit(0)).cast("bigint").alias("n_events"))
    w = Window.partitionBy("attack_type").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return dense.withColumn("mean_7d", (F.sum("n_events").over(w) / F.lit(float(days))).cast("double"))



def attack_type_daily_trend(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """(day, attack_type, n_events, mean_7d): events per UTC day and folded type, with a trailing mean.

    Days run without gaps from the first to the last event day; a type with
    no events on a day counts 0 there.  ``mean_7d`` is the mean daily count
    over that day and the six before it (days before the first count 0), so
    a campaign shows as a rise above the type's recent level.
    """
    return attack_type_daily_trend_from_events(parsed_events(spark, tables_dir), days)