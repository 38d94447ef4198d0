"""Geolocation queries on attack sources. Locations refer to rented servers, not their operators."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.operators import address_blocks, geography, locations
from decoylens.operators.rankings import events_per_ip
from decoylens.queries.common import load_locations
from decoylens.sources.tables import load, load_events, save_table
from decoylens.workspace import scratch_path


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unresolved IPs into batches of 100 for the lookup service, most active first."""
    return locations.build_lookup_requests(
        _load_ip_counts(spark, data_dir), load_locations(spark, data_dir)
    )


def response_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved lookup responses and return the latest result for each IP."""
    return locations.parse_response_locations(load(spark, data_dir, "geo_batches"))


def located_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source IP with its event count and location (null if unknown)."""
    return locations.enrich_with_locations(
        _load_ip_counts(spark, data_dir), load_locations(spark, data_dir)
    )


def placed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source IPs that have both a latitude and a longitude."""
    return locations.filter_geolocated(located_addresses(spark, data_dir))


def geolocate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each source IP to the narrowest range containing it in the offline GeoIP database."""
    ranges = load(spark, data_dir, "geo_ranges")
    return address_blocks.locate_in_ranges(_load_ip_counts(spark, data_dir), ranges)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocated IPs and events, and break down the rest by reason for exclusion."""
    return geography.compute_geo_coverage(
        _load_ip_counts(spark, data_dir), load_locations(spark, data_dir)
    )


def geo_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the countries assigned to IPs by the lookup service and the range database."""
    return geography.compare_geo_sources(
        _load_ip_counts(spark, data_dir),
        load_locations(spark, data_dir),
        load(spark, data_dir, "geo_ranges"),
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 countries by event count."""
    return geography.top_countries(placed_addresses(spark, data_dir))


def top_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 hosting providers by event count."""
    return geography.top_networks(placed_addresses(spark, data_dir))


def country_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of total traffic."""
    return geography.compute_country_traffic_share(
        load_events(spark, data_dir), load_locations(spark, data_dir)
    )


def geo_volume_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up geolocated traffic by country and hosting provider, with a grand total."""
    return geography.rollup_traffic_volume(
        load_events(spark, data_dir), load_locations(spark, data_dir)
    )


def multi_country_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks with source IPs in more than one country."""
    return geography.find_multi_country_networks(placed_addresses(spark, data_dir))


def timezone_band_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by country offset: within three hours of UTC+3, further away or unknown."""
    offsets = load(spark, data_dir, "country_offsets")
    return geography.aggregate_by_timezone_band(
        placed_addresses(spark, data_dir), offsets
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by country and local hour to test whether attacks follow working hours."""
    return geography.aggregate_by_local_hour(
        load_events(spark, data_dir),
        load_locations(spark, data_dir),
        load(spark, data_dir, "country_offsets"),
    )


def geo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a table of each IP's country and network history, with validity periods."""
    history = locations.build_location_history(load(spark, data_dir, "geo_lookups"))
    return save_table(history, scratch_path(spark, "reports"), "geo_history")


def geo_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by country as of event time, unaffected by later lookups."""
    return locations.aggregate_traffic_by_country_asof(
        load_events(spark, data_dir), load(spark, data_dir, "geo_lookups")
    )


def _load_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_per_ip(load_events(spark, data_dir))
