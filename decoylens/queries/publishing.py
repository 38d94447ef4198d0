"""Queries that publish and refresh the gold layer and read it for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.functions.times import format_hour, utc_date
from decoylens.operators import geography
from decoylens.operators.events import filter_valid_timestamps
from decoylens.operators.locations import parse_response_locations
from decoylens.operators.parsing import parse_events
from decoylens.plans import (
    enrichment,
    event_table,
    gold,
    incremental,
    purge,
    refresh,
    validation,
)
from decoylens.plans.dashboard import Dashboard
from decoylens.queries.common import (
    write_dated_log_files,
    load_locations,
    load_rules,
    union_count_tables,
)
from decoylens.sources.published import (
    GOLD_COMMANDS,
    GOLD_CREDENTIALS,
    GOLD_HOURLY,
    GOLD_IPS,
    GOLD_IPS_GEO,
    GOLD_STATS,
    PublishedDataset,
)
from decoylens.sources.tables import input_path, load, load_events
from decoylens.workspace import scratch_path


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold layer from raw log files and return the union of its four count tables."""
    gold_dir = scratch_path(spark, "gold")
    gold.build_gold(spark, write_dated_log_files(spark, data_dir), gold_dir)
    published = {
        "ips": GOLD_IPS.read(spark, gold_dir),
        "credentials": GOLD_CREDENTIALS.read(spark, gold_dir),
        "commands": GOLD_COMMANDS.read(spark, gold_dir),
        "hourly": GOLD_HOURLY.read(spark, gold_dir).withColumn(
            "hour", format_hour("hour")
        ),
    }
    return union_count_tables(published, "gold")


def release_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six gold outputs together and read back the row and event counts of each."""
    logs_dir = write_dated_log_files(spark, data_dir)
    gold_dir = scratch_path(spark, "gold")
    locations = parse_response_locations(load(spark, data_dir, "geo_batches"))
    return gold.build_gold(spark, logs_dir, gold_dir, locations)


def purge_own_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete private-network connections from a copy of the event table; return counts per date."""
    table_path = scratch_path(spark, "events")
    event_table.create_event_table(load_events(spark, data_dir), table_path)
    return purge.purge_networks(spark, table_path, scratch_path(spark, "gold"))


def build_gold_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine headline metrics for the raw logs as JSON and read them back."""
    gold_dir = scratch_path(spark, "gold")
    fields = ["eventid", "timestamp", "src_ip", "session"]
    events = parse_events(load(spark, data_dir, "log_lines"), fields)
    gold.publish_gold(events, gold_dir, [GOLD_STATS])
    return GOLD_STATS.read(spark, gold_dir)


def enrich_geoip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the raw log IPs that can be geolocated from saved lookup responses."""
    gold_dir = scratch_path(spark, "gold")
    events = parse_events(load(spark, data_dir, "log_lines"), ["src_ip"])
    gold.publish_gold(events, gold_dir, [GOLD_IPS])
    enrichment.enrich_gold(spark, gold_dir, input_path(data_dir, "geo_batches"))
    return GOLD_IPS_GEO.read(spark, gold_dir)


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables and reconcile them with the source events."""
    events = load_events(spark, data_dir)
    gold_dir = scratch_path(spark, "gold")
    gold.publish_gold(events, gold_dir, validation.COUNT_TABLES)
    return validation.validate_gold(events, gold_dir)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from log lines to geolocated gold and return traffic per country."""
    return refresh.daily_refresh(
        spark,
        lines=input_path(data_dir, "log_lines"),
        responses=input_path(data_dir, "geo_batches"),
        archive=scratch_path(spark, "archive"),
        gold=scratch_path(spark, "gold"),
    )


def merge_gold_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize per-IP totals from the event table and incrementally merge in new shipments."""
    totals = incremental.IncrementalIpTotals(
        spark, scratch_path(spark, "address-totals")
    )
    totals.start(load_events(spark, data_dir))
    totals.apply(load(spark, data_dir, "log_lines"))
    return totals.read()


def upsert_geo_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert saved responses into the location cache and return it with each row's outcome."""
    cache = enrichment.LocationCache(spark, scratch_path(spark, "location-cache"))
    cache.start(load(spark, data_dir, "geo_lookups"))
    cache.upsert(load(spark, data_dir, "geo_batches"))
    return cache.read()


def backfill_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly table from on-time events, backfill late arrivals and return it."""
    events = filter_valid_timestamps(load_events(spark, data_dir))
    table_path = scratch_path(spark, "hourly")
    incremental.publish_hourly(
        events.filter(F.col("ship_date") <= utc_date()), table_path
    )
    incremental.backfill_hourly(events, table_path)
    return incremental.read_hourly(spark, table_path)


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's five headline tiles and its caption date."""
    return _build_dashboard(spark, data_dir, GOLD_STATS, GOLD_IPS_GEO).tiles()


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's rankings of countries, networks, credentials and commands."""
    datasets = (GOLD_IPS_GEO, GOLD_CREDENTIALS, GOLD_COMMANDS, GOLD_HOURLY)
    return _build_dashboard(spark, data_dir, *datasets).panels()


def dashboard_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top dropper, the largest spike and the most active multi-country network."""
    events = load_events(spark, data_dir)
    lookups = load(spark, data_dir, "geo_lookups")
    gold_dir = scratch_path(spark, "gold")
    gold.publish_findings(events, lookups, load_rules(spark, data_dir), gold_dir)
    return Dashboard(spark, gold_dir).findings()


def dashboard_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's hourly time series, read from the published file as UTC."""
    return _build_dashboard(spark, data_dir, GOLD_HOURLY).timeline()


def dashboard_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one attack map point per geolocated IP, weighted by event count."""
    geolocated_ips = geography.placed_addresses(
        load_events(spark, data_dir), load_locations(spark, data_dir)
    )
    return geography.map_points(geolocated_ips)


def _build_dashboard(
    spark: SparkSession, data_dir: str, *needed: PublishedDataset
) -> Dashboard:
    gold_dir = scratch_path(spark, "gold")
    gold.publish_gold(
        load_events(spark, data_dir), gold_dir, needed, load_locations(spark, data_dir)
    )
    return Dashboard(spark, gold_dir)
