"""Aggregate traffic by country and network.

``geo`` is a table of geolocated IPs: ``ip, count`` and the location fields. Events are
pre-aggregated per IP before the location join, so high-volume hosts do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.event_types import is_login
from decoylens.functions.times import DAY, HOUR, micros_into_period
from decoylens.operators.address_blocks import locate_in_ranges
from decoylens.operators.events import filter_not_null, filter_valid_timestamps
from decoylens.operators.locations import enrich_with_locations, filter_geolocated
from decoylens.operators.rankings import events_per_ip, row_count, top_n
from decoylens.operators.skew import lookup_join, materialize_with_stats


def placed_addresses(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the ``geo`` table: the event count and location of each geolocated IP."""
    return filter_geolocated(enrich_with_locations(events_per_ip(events), locations))


def map_points(geo: DataFrame) -> DataFrame:
    """Return one map point per geolocated IP, weighted by event count."""
    return geo.select("ip", "lat", "lon", "count", "country", "isp")


def top_countries(geo: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` countries by event count, regardless of IP count."""
    return top_n(_sum_events_by(geo, "country"), ["country"], n)


def top_networks(geo: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` hosting providers by event count."""
    return top_n(_sum_events_by(geo, "isp"), ["isp"], n)


def compute_country_traffic_share(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each country's share of all events, including those without a location."""
    country_counts = _sum_events_by(placed_addresses(events, locations), "country")
    return country_counts.withColumn("share", F.col("count") / row_count(events))


def compute_geo_coverage(ips: DataFrame, locations: DataFrame) -> DataFrame:
    """Count IPs and events by geolocation outcome, showing why any are missing from the map."""
    outcome = (
        F.when(F.isnull("succeeded"), "not_looked_up")
        .when(~F.col("succeeded"), "failed")
        .when(F.isnull("lat") | F.isnull("lon"), "no_coordinates")
        .otherwise("placed")
    )
    return (
        ips.join(locations, "ip", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(*_volume_aggregates())
    )


def compare_geo_sources(
    ips: DataFrame, locations: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Count IPs and events per pair of countries from the lookup service and the range database."""
    range_locations = locate_in_ranges(ips, ranges).withColumnRenamed(
        "country", "range_country"
    )
    service_locations = locations.select(
        "ip", F.col("country").alias("service_country")
    )
    countries_match = F.coalesce(
        F.col("service_country") == F.col("range_country"), F.lit(False)
    )
    return (
        range_locations.join(service_locations, "ip", "left")
        .groupBy("service_country", "range_country")
        .agg(*_volume_aggregates())
        .withColumn("agree", countries_match)
    )


def find_multi_country_networks(geo: DataFrame) -> DataFrame:
    """Return ASNs attacking from multiple countries, by server rather than operator location."""
    return (
        filter_not_null(geo, "country")
        .filter(F.col("asn") != "")
        .groupBy("asn")
        .agg(
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.sum("count").alias("events"),
        )
        .select(
            "asn",
            F.size("countries").cast("long").alias("n_countries"),
            "countries",
            "events",
        )
        .filter(F.col("n_countries") > 1)
    )


def aggregate_by_timezone_band(
    geo: DataFrame,
    offsets: DataFrame,
    reference_offset: float = 3,
    band_hours: float = 3,
) -> DataFrame:
    """Aggregate traffic by whether its country is within ``band_hours`` of a reference UTC offset.

    ``in_band`` is null for countries with an unknown offset.
    """
    hours_ahead = F.pmod(F.col("utc_offset") - reference_offset, F.lit(24))
    return (
        _sum_events_by(geo, "country")
        .join(offsets, "country", "left")
        .groupBy(
            (F.least(hours_ahead, 24 - hours_ahead) <= band_hours).alias("in_band")
        )
        .agg(F.count("*").alias("countries"), F.sum("count").alias("events"))
    )


def aggregate_by_local_hour(
    events: DataFrame, locations: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Count events and IPs per country and local hour, with each hour's share of country events.

    Before the join, each event's time of day is rounded down to the latest hour boundary in any
    country. This preserves the local hour and pre-aggregates each IP to fewer than 100 rows.
    """
    offset_micros = offsets.select(
        "country", F.round(F.col("utc_offset") * HOUR).cast("long").alias("by")
    )
    hour_boundaries = offset_micros.agg(
        F.collect_set(F.pmod(-F.col("by"), F.lit(HOUR)))
    ).scalar()
    micros_since_boundary = F.transform(
        "turns", lambda boundary: F.pmod(F.col("clock") - boundary, F.lit(HOUR))
    )
    bucket_counts = (
        filter_valid_timestamps(filter_not_null(events, "src_ip"))
        .withColumns({"clock": micros_into_period("ts", DAY), "turns": hour_boundaries})
        .withColumn("slot", F.col("clock") - F.array_min(micros_since_boundary))
        .groupBy(F.col("src_ip").alias("ip"), "slot")
        .count()
    )
    hosts = lookup_join(
        filter_geolocated(locations).select("ip", "country"), offset_micros, ["country"]
    )
    local_hour = (F.pmod(F.col("slot") + F.col("by"), F.lit(DAY)) / HOUR).cast("int")
    return (
        bucket_counts.join(hosts, "ip")
        .groupBy("country", local_hour.alias("local_hour"))
        .agg(F.sum("count").alias("events"), F.count_distinct("ip").alias("ips"))
        .withColumn(
            "share",
            F.col("events") / F.sum("events").over(Window.partitionBy("country")),
        )
    )


def rollup_traffic_volume(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up geolocated traffic to ISP, country and total levels, with exact counts at each."""
    session_stats = (
        filter_not_null(events, "src_ip")
        .groupBy(F.col("src_ip").alias("ip"), "session")
        .agg(F.count("*").alias("events"), F.count_if(is_login()).alias("logins"))
    )
    hosts = materialize_with_stats(
        filter_geolocated(locations).select("ip", "country", "isp"), "placed"
    )
    grouping_id = F.grouping_id()
    level = (
        F.when(grouping_id == 0, "isp")
        .when(grouping_id == 1, "country")
        .otherwise("total")
    )
    return (
        lookup_join(session_stats, hosts, ["ip"])
        .rollup("country", "isp")
        .agg(
            level.alias("level"),
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
            F.count_distinct("ip").alias("ips"),
            F.count_distinct("session").alias("sessions"),
        )
        .select("level", "country", "isp", "events", "logins", "ips", "sessions")
    )


def _sum_events_by(geo: DataFrame, key: str) -> DataFrame:
    return filter_not_null(geo, key).groupBy(key).agg(F.sum("count").alias("count"))


def _volume_aggregates() -> list[Column]:
    return [F.count("*").alias("ips"), F.sum("count").alias("events")]
