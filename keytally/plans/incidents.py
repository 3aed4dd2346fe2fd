"""Which security events belong together, and which values keep recurring among them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.text import fold
from keytally.operators.graph import connected_components
from keytally.operators.sessions import assign_sessions
from keytally.plans.exports import parsed_events
from keytally.session import reliable_checkpoint, scratch_path

PROFILE_FIELDS = ("dst_port", "protocol", "traffic_type", "attack_type", "action", "severity", "segment", "log_source")


def events_with_incident(events: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """``events`` (file_name, byte_offset, event_time, src_ip, dst_ip) with ``incident``.

    Events of one address, each at most ``gap_seconds`` after the one before, are
    a session.  An event links its source's session with its target's, so
    incidents are the connected groups of sessions, which are far fewer than
    events.  Events without a time are left out.
    """
    events = events.select("file_name", "byte_offset", "event_time", "src_ip", "dst_ip").where("event_time is not null")
    own = F.concat_ws("|", F.lit("event"), "file_name", "byte_offset")
    sessions = events
    for side in ("src_ip", "dst_ip"):
        name = F.concat_ws("|", F.lit(side), side, F.unix_micros("session_start").cast("string"))
        sessions = assign_sessions(sessions, side, "event_time", gap_seconds).withColumn(f"{side}_session", name).drop(
            "session_start").unionByName(sessions.where(F.col(side).isNull()), allowMissingColumns=True)
    sessions = reliable_checkpoint(sessions.withColumn("node", F.coalesce("src_ip_session", "dst_ip_session", own)))
    links = sessions.where("dst_ip_session is not null and node != dst_ip_session").select(
        F.col("node").alias("src"), F.col("dst_ip_session").alias("dst")).distinct()
    incidents = connected_components(sessions.select(F.col("node").alias("id")), links)
    return sessions.join(incidents, F.col("node") == F.col("id")).select(
        "file_name", "byte_offset", "event_time", "src_ip", "dst_ip", F.col("component").alias("incident"))


def incident_summary(events: DataFrame) -> DataFrame:
    """One row per incident: its first event, its span, and how many events, sources and targets it has."""
    def addresses(side: str) -> DataFrame:
        return events.where(F.col(side).isNotNull()).select("incident", side).distinct().groupBy("incident").count()

    spans = events.groupBy("incident").agg(
        F.min(F.struct("event_time", "file_name", "byte_offset")).alias("first"),
        F.max("event_time").alias("incident_end"), F.count(F.lit(1)).alias("n_events"))
    return spans.join(addresses("src_ip").withColumnRenamed("count", "sources"), "incident", "left").join(
        addresses("dst_ip").withColumnRenamed("count", "targets"), "incident", "left").select(
        F.col("first.file_name").alias("first_file_name"), F.col("first.byte_offset").alias("first_byte_offset"),
        F.col("first.event_time").alias("incident_start"), "incident_end", "n_events",
        F.coalesce("sources", F.lit(0)).alias("n_sources"), F.coalesce("targets", F.lit(0)).alias("n_targets"))


def run_attack_incidents(events: DataFrame, table_path: str) -> None:
    """Write every event with its incident as a table."""
    events_with_incident(events).write.mode("errorifexists").parquet(table_path)


def attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security events that share a source or target at about the same time, as incidents."""
    path = scratch_path(spark, "attack_incidents")
    run_attack_incidents(parsed_events(spark, tables_dir), path)
    return incident_summary(spark.read.parquet(path))


def recurring_profiles(events: DataFrame, percent: int = 5) -> DataFrame:
    """Combinations of field values that at least ``percent`` percent of ``events`` have.

    Fields that a profile leaves open are null.  ``lift`` compares its events with
    what the shares of its values alone would give.
    """
    spark = events.sparkSession
    values = [fold(F.col(field).cast("string")) for field in PROFILE_FIELDS]
    items = reliable_checkpoint(events.select(F.array_compact(F.array(*[
        F.when(value.isNotNull(), F.concat(F.lit(f"{place}="), value)) for place, value in enumerate(values)])).alias(
        "items")))
    n = items.count()
    if not n:
        kinds = ", ".join(f"{field} {'int' if field == 'dst_port' else 'string'}" for field in PROFILE_FIELDS)
        return spark.createDataFrame([], f"{kinds}, n_events long, lift double")
    # Asked for slightly less, so that rounding never costs a profile; the exact test follows.
    found = reliable_checkpoint(FPGrowth(minSupport=percent / 100 * 0.999).fit(items).freqItemsets.where(
        F.col("freq") * 100 >= n * percent))
    # At most 100 / percent values of each field are that frequent.
    share = {row["items"][0]: row["freq"] / n for row in found.where(F.size("items") == 1).collect()}
    if not share:
        return recurring_profiles(events.limit(0), percent)
    shares = F.create_map(*[F.lit(part) for pair in share.items() for part in pair])
    expected = F.aggregate(F.array_sort("items"), F.lit(1.0), lambda product, item: product * shares[item])

    def fixed(place: int, field: str):
        value = F.get(F.filter("items", lambda item: item.startswith(f"{place}=")), F.lit(0))
        return F.substr(value, F.lit(3)).cast("int" if field == "dst_port" else "string").alias(field)

    return found.select(*[fixed(place, field) for place, field in enumerate(PROFILE_FIELDS)],
                        F.col("freq").alias("n_events"), (F.col("freq") / n / expected).alias("lift"))


def recurring_attack_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of port, protocol, attack type and other values that recur among security events."""
    return recurring_profiles(parsed_events(spark, tables_dir))
