"""Analysis of attempts to use a sensor as a proxy to other hosts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.functions.event_types import is_relay
from decoylens.operators.events import filter_not_null, with_event_time

WEB_PORTS = (80, 443)


def filter_by_destination_port(
    events: DataFrame, ports: Collection[int] = WEB_PORTS
) -> DataFrame:
    """Return events of any type whose destination port is in ``ports``."""
    return events.filter(F.col("dst_port").isin(*ports))


def select_tunnel_events(
    events: DataFrame, ports: Collection[int] = WEB_PORTS
) -> DataFrame:
    """Select the source, destination, time and TLS/HTTP fingerprints of events on ``ports``."""
    return with_event_time(filter_by_destination_port(events, ports)).select(
        "eventid", "ts", "src_ip", "session", "dst_ip", "dst_port", "ja4", "ja4h"
    )


def count_events_per_port(events: DataFrame) -> DataFrame:
    """Count events per destination port, including the sensor's own ports."""
    return filter_not_null(events, "dst_port").groupBy("dst_port").count()


def count_tunnel_event_types(
    events: DataFrame, ports: Collection[int] = WEB_PORTS
) -> DataFrame:
    """Count events targeting ``ports`` by event type."""
    return (
        filter_not_null(filter_by_destination_port(events, ports), "eventid")
        .groupBy("eventid")
        .count()
    )


def summarize_tunnel_destinations(events: DataFrame) -> DataFrame:
    """Count events and distinct source IPs for each relay destination."""
    return (
        filter_not_null(events.filter(is_relay()), "dst_ip", "dst_port")
        .groupBy("dst_ip", "dst_port")
        .agg(F.count("*").alias("count"), F.count_distinct("src_ip").alias("ips"))
    )
