"""Deduplication, data quality checks and outage detection for sensor log shipments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.addresses import is_ipv4
from decoylens.functions.columns import total
from decoylens.functions.event_types import is_command, is_login
from decoylens.functions.json_text import is_blank
from decoylens.functions.text import credential_text, digest
from decoylens.functions.times import HOUR, micros_between, period_start, utc_date
from decoylens.operators.events import (
    filter_not_null,
    filter_valid_timestamps,
    with_event_time,
)
from decoylens.operators.skew import lookup_join, materialize_with_stats
from decoylens.schemas import EVENT_DEDUP_KEY


def get_latest_shipments(lines: DataFrame) -> DataFrame:
    """Return ``sensor, ship_date, shipped_at`` for the latest shipment per sensor and UTC date."""
    by_sensor_date = lines.groupBy("sensor", utc_date("shipped_at").alias("ship_date"))
    return by_sensor_date.agg(F.max("shipped_at").alias("shipped_at"))


def filter_lines_by_shipments(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Keep lines that belong to one of the given shipments."""
    return lookup_join(
        lines,
        materialize_with_stats(shipments, "shipments"),
        ["sensor", "shipped_at"],
        "semi",
    )


def count_reshipped_lines(lines: DataFrame) -> DataFrame:
    """Count each shipment's non-blank ``lines`` and how many appeared in an earlier shipment.

    Lines are shuffled as digests, and duplicates within a shipment are pre-aggregated, so a window
    partition has at most one row per sensor shipment no matter how often a line repeats.
    """
    line_counts = lines.groupBy(
        "sensor", digest("line").alias("text"), "shipped_at"
    ).agg(F.count_if(~is_blank()).alias("copies"))
    first_shipped_at = F.min("shipped_at").over(Window.partitionBy("sensor", "text"))
    is_reshipped = (F.col("source") < F.col("shipped_at")) & (F.col("copies") > 0)
    return (
        line_counts.withColumn("source", first_shipped_at)
        .groupBy("sensor", "shipped_at")
        .agg(
            F.sum("copies").alias("lines"),
            total(F.when(is_reshipped, F.col("copies"))).alias("repeated"),
            F.min(F.when(is_reshipped, F.col("source"))).alias("earliest_source"),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first ``ship_date`` and adding ``copies`` and ``reshipped``."""
    return events.groupBy(*EVENT_DEDUP_KEY).agg(
        F.min("ship_date").alias("ship_date"),
        F.count("*").alias("copies"),
        (F.max("ship_date") > F.min("ship_date")).alias("reshipped"),
    )


def event_digest() -> Column:
    """Return a 32-byte digest of the event's deduplication key; nulls match only other nulls."""
    return digest(
        F.to_json(F.array(*(F.col(name).cast("string") for name in EVENT_DEDUP_KEY)))
    )


def find_new_events(incoming: DataFrame, existing_digests: DataFrame) -> DataFrame:
    """Return the deduplicated, stored ``incoming`` events that are not in ``existing_digests``.

    Existing digests are first semi-joined to the incoming ones to avoid shuffling existing events.
    """
    matched_digests = lookup_join(
        existing_digests, incoming.select("digest"), ["digest"], "semi"
    ).distinct()
    return incoming.join(matched_digests, "digest", "anti")


def build_quality_report(events: DataFrame) -> DataFrame:
    """Count each sensor's events and the data quality issues that exclude them from a table."""
    issue_conditions = {
        "no_eventid": F.isnull("eventid"),
        "bad_time": F.isnull("ts"),
        "no_ip": F.isnull("src_ip"),
        "not_ipv4": ~is_ipv4("src_ip"),
        "no_session": F.isnull("session"),
        "no_credentials": is_login() & (F.isnull("username") | F.isnull("password")),
        "no_input": is_command() & F.isnull("input"),
        "late": F.col("ship_date") > utc_date("ts"),
    }
    issue_counts = [
        F.count_if(condition).alias(name)
        for name, condition in issue_conditions.items()
    ]
    return (
        with_event_time(events)
        .groupBy("sensor")
        .agg(F.count("*").alias("events"), *issue_counts)
    )


def detect_sensor_outages(
    events: DataFrame, max_gap_micros: int = 6 * HOUR
) -> DataFrame:
    """Find event gaps over ``max_gap_micros``; ``ongoing`` if only other sensors reported since.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    events are needed, and a sensor's window partition holds just a few rows per day.
    """
    sensor_buckets = (
        filter_valid_timestamps(events)
        .groupBy("sensor", period_start("ts", max_gap_micros))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("silent_from"))
    )
    resumed_at = F.lead("first").over(Window.partitionBy("sensor").orderBy("first"))
    candidates = sensor_buckets.withColumn("resumed", resumed_at).filter(
        F.isnull("resumed")
        | (micros_between("silent_from", "resumed") > max_gap_micros)
    )
    global_max_ts = candidates.agg(F.max("silent_from")).scalar()
    return candidates.select(
        "sensor",
        "silent_from",
        F.coalesce("resumed", global_max_ts).alias("silent_until"),
        F.isnull("resumed").alias("ongoing"),
    ).filter(micros_between("silent_from", "silent_until") > max_gap_micros)


def compute_sensor_contribution(events: DataFrame) -> DataFrame:
    """Count the distinct IPs, credentials and commands observed by each sensor.

    ``exclusive`` counts values no other sensor observed, which would be lost without this sensor.
    """
    has_credentials = is_login() & F.isnotnull("username") & F.isnotnull("password")
    observations = events.select(
        "sensor",
        F.col("src_ip").alias("addresses"),
        F.when(has_credentials, credential_text()).alias("credentials"),
        F.when(is_command(), F.col("input")).alias("commands"),
    ).unpivot("sensor", None, "kind", "value")
    sensor_count = F.count("*").over(Window.partitionBy("kind", "value"))
    return (
        filter_not_null(observations, "value")
        .distinct()
        .withColumn("witnesses", sensor_count)
        .groupBy("sensor", "kind")
        .agg(
            F.count("*").alias("seen"),
            F.count_if(F.col("witnesses") == 1).alias("exclusive"),
        )
    )
