"""Traffic volume queries by time, source host and destination."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.operators import (
    address_blocks,
    hosts,
    rankings,
    sketches,
    timeline,
    tunnels,
)
from decoylens.plans import incremental
from decoylens.sources.tables import load, load_events
from decoylens.workspace import scratch_path


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per UTC day, earliest first. Invalid timestamps are grouped under null."""
    return timeline.count_events_per_day(load_events(spark, data_dir)).orderBy("day")


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per UTC hour, earliest first. Hours without events are omitted."""
    return timeline.events_per_hour(load_events(spark, data_dir)).orderBy("hour")


def hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of consecutive hours with over three times the median traffic."""
    return timeline.detect_spike_episodes(
        timeline.events_per_hour(load_events(spark, data_dir))
    )


def spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each spike's dominant host to distinguish a single campaign from broad traffic."""
    return timeline.attribute_spikes(load_events(spark, data_dir))


def daily_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by hour of day, with and without each hour's most active host."""
    return timeline.daily_rhythm(load_events(spark, data_dir))


def new_and_returning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning attackers per day."""
    return timeline.count_new_and_returning_hosts(load_events(spark, data_dir))


def approx_unique_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attackers per day and trailing week from stored daily sketches."""
    sketch_path = scratch_path(spark, "sketches")
    daily_sketches = incremental.store_daily_sketches(
        load_events(spark, data_dir), sketch_path
    )
    return sketches.estimate_unique_attackers(daily_sketches)


def events_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per IP, sorted by count descending."""
    counts = rankings.events_per_ip(load_events(spark, data_dir))
    return counts.orderBy(*rankings.rank_order("count", ["ip"]))


def ip_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the individual and cumulative traffic share of the top 20 IPs."""
    return rankings.compute_ip_traffic_share(load_events(spark, data_dir))


def top_attackers_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active IPs with their geolocation and an activity summary."""
    return hosts.top_attackers(
        load_events(spark, data_dir), load(spark, data_dir, "geo_lookups")
    )


def host_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's first-seen time, last-seen time and number of active hours."""
    return hosts.compute_activity_span(load_events(spark, data_dir))


def host_campaign_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each IP's activity, starting a new run after a gap of over an hour."""
    return hosts.sessionize_ip_activity(load_events(spark, data_dir))


def fingerprint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attackers by client fingerprint to track a tool across IPs."""
    return hosts.summarize_fingerprints(load_events(spark, data_dir))


def subnet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find /24 subnets with three or more attacking IPs, which suggests a single operator."""
    return address_blocks.find_subnet_clusters(
        rankings.events_per_ip(load_events(spark, data_dir))
    )


def dst_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per destination port to identify traffic that isn't aimed at the sensor."""
    return tunnels.count_events_per_port(load_events(spark, data_dir))


def filter_tunnel_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with destination port 80 or 443."""
    return tunnels.select_tunnel_events(load_events(spark, data_dir))


def tunnel_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with destination port 80 or 443 by event type."""
    return tunnels.count_tunnel_event_types(load_events(spark, data_dir))


def tunnel_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the destinations that attackers tried to reach through a sensor."""
    return tunnels.summarize_tunnel_destinations(load_events(spark, data_dir))
