"""Activity summaries and client fingerprints for attacking IPs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.columns import most_frequent
from decoylens.functions.event_types import is_command, is_login
from decoylens.functions.times import HOUR, micros_between, period_start, utc_hour
from decoylens.operators.events import (
    filter_not_null,
    filter_logins,
    filter_valid_timestamps,
    with_event_time,
)
from decoylens.operators.locations import get_latest_locations
from decoylens.operators.rankings import events_per_ip, rank_order, top_n
from decoylens.workspace import materialize

FINGERPRINT_KINDS = ("hassh", "ja4", "ja4h", "version")


def first_and_last_seen() -> list[Column]:
    """Return aggregate expressions for a group's earliest and latest valid timestamps."""
    return [F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")]


def reach() -> list[Column]:
    """Return aggregate expressions for a group's distinct IP and session counts."""
    return [
        F.count_distinct("src_ip").alias("ips"),
        F.count_distinct("session").alias("sessions"),
    ]


def filter_events_with_ip(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``src_ip`` and rename it to ``ip`` to match the result tables."""
    return filter_not_null(events, "src_ip").withColumnRenamed("src_ip", "ip")


def aggregate_ip_totals(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``ip, count, first_seen, last_seen`` totals that can be merged across batches."""
    return (
        with_event_time(filter_events_with_ip(events))
        .groupBy(*group_cols, "ip")
        .agg(F.count("*").alias("count"), *first_and_last_seen())
    )


def compute_activity_span(events: DataFrame) -> DataFrame:
    """Compute each IP's event count, first and last timestamps, and number of active hours."""
    return (
        with_event_time(filter_events_with_ip(events))
        .groupBy("ip")
        .agg(
            F.count("*").alias("events"),
            *first_and_last_seen(),
            F.count_distinct(utc_hour()).alias("active_hours"),
        )
    )


def sessionize_ip_activity(events: DataFrame, max_gap_micros: int = HOUR) -> DataFrame:
    """Split each IP's activity into runs at inactivity gaps longer than ``max_gap_micros``.

    Such a gap cannot fit inside a time bucket of that length, so runs are detected over each IP's
    active buckets. Window partitions then scale with the time range, not event or sensor counts.
    """
    sensor_buckets = materialize(
        filter_valid_timestamps(filter_events_with_ip(events))
        .groupBy("ip", period_start("ts", max_gap_micros).alias("period"), "sensor")
        .agg(F.count("*").alias("events"), *first_and_last_seen()),
        "host-periods",
    )
    ip_window = Window.partitionBy("ip").orderBy("period")
    continues_run = (
        micros_between(F.lag("last_seen").over(ip_window), "first_seen")
        <= max_gap_micros
    )
    runs = (
        sensor_buckets.groupBy("ip", "period")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("opens", F.when(continues_run, None).otherwise(F.col("first_seen")))
        .select("ip", "period", F.max("opens").over(ip_window).alias("run_start"))
    )
    return (
        sensor_buckets.join(runs, ["ip", "period"])
        .groupBy("ip", "run_start")
        .agg(
            F.max("last_seen").alias("run_end"),
            F.sum("events").alias("events"),
            F.count_distinct("sensor").alias("sensors"),
        )
    )


def summarize_fingerprints(
    events: DataFrame, fingerprint_cols: Sequence[str] = FINGERPRINT_KINDS
) -> DataFrame:
    """Summarize activity per client fingerprint, which stays stable when an attacker changes IP."""
    fingerprinted_events = with_event_time(
        events.filter(F.coalesce(*fingerprint_cols).isNotNull())
    )
    fingerprints = fingerprinted_events.unpivot(
        ["src_ip", "session", "ts"], list(fingerprint_cols), "kind", "fingerprint"
    )
    return (
        filter_not_null(fingerprints, "fingerprint")
        .groupBy("kind", "fingerprint")
        .agg(F.count("*").alias("events"), *reach(), *first_and_last_seen())
    )


def top_attackers(events: DataFrame, lookups: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` IPs by event count, with their activity metrics and location.

    The top IPs are selected first and used to filter the scans that need distinct counts.
    """
    position = (
        F.row_number()
        .over(Window.orderBy(*rank_order("count", ["ip"])))
        .alias("position")
    )
    top_ips = F.broadcast(
        top_n(events_per_ip(events), ["ip"], n).select(position, "ip")
    )
    top_ip_events = filter_events_with_ip(events).join(top_ips, "ip")
    activity = top_ip_events.groupBy("position", "ip").agg(
        F.count("*").alias("events"),
        F.count_if(is_login()).alias("logins"),
        F.count_if(is_command()).alias("commands"),
        F.count_distinct("session").alias("sessions"),
        F.count_distinct("sensor").alias("sensors"),
    )
    top_usernames = (
        filter_logins(top_ip_events, "username")
        .groupBy("ip", "username")
        .count()
        .groupBy("ip")
        .agg(most_frequent("username", "count").alias("top_username"))
    )
    locations = get_latest_locations(lookups.join(top_ips, "ip", "left_semi"))
    return (
        activity.join(top_usernames, "ip", "left")
        .join(locations, "ip", "left")
        .select(*activity.columns, "top_username", "country", "isp")
    )
