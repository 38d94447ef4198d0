"""Time series aggregations of traffic, in UTC.

The unpartitioned windows here operate on one row per hour or day, so their input grows with the
time range rather than with event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.columns import most_frequent, total
from decoylens.functions.times import HOUR, hour_of_day, add_micros, utc_date, utc_hour
from decoylens.operators.events import (
    filter_not_null,
    filter_valid_timestamps,
    with_event_time,
)
from decoylens.operators.skew import lookup_join, materialize_with_stats
from decoylens.workspace import materialize


def count_events_per_day(events: DataFrame) -> DataFrame:
    """Return ``day, count``, grouping events with invalid timestamps under a null day."""
    return with_event_time(events).groupBy(utc_date().alias("day")).count()


def events_per_hour(events: DataFrame) -> DataFrame:
    """Return ``hour, count`` for each hour with events, excluding invalid timestamps."""
    return filter_valid_timestamps(events).groupBy(utc_hour().alias("hour")).count()


def count_hourly_arrivals(events: DataFrame) -> DataFrame:
    """Count hourly events shipped by the end of their day (``first_count``) and ``late`` ones."""
    is_late = F.col("ship_date") > utc_date()
    return (
        filter_valid_timestamps(events)
        .groupBy(utc_hour().alias("hour"))
        .agg(
            F.count_if(~is_late).alias("first_count"),
            F.count_if(is_late).alias("late"),
            F.count("*").alias("count"),
        )
    )


def detect_spike_hours(hourly_counts: DataFrame, factor: float = 3) -> DataFrame:
    """Return hours above ``factor`` times the median count, with their episode's ``spike_start``."""
    median = hourly_counts.agg(F.median("count")).scalar()
    hour_window = Window.orderBy("hour")
    is_consecutive = (
        F.lag("hour").over(hour_window).eqNullSafe(add_micros("hour", -HOUR))
    )
    return (
        hourly_counts.filter(F.col("count") > factor * median)
        .withColumn("opens", F.when(~is_consecutive, F.col("hour")))
        .select("hour", "count", F.max("opens").over(hour_window).alias("spike_start"))
    )


def detect_spike_episodes(hourly_counts: DataFrame, factor: float = 3) -> DataFrame:
    """Group consecutive spike hours into episodes; ``spike_end`` is exclusive."""
    return (
        detect_spike_hours(hourly_counts, factor)
        .groupBy("spike_start")
        .agg(
            add_micros(F.max("hour"), HOUR).alias("spike_end"),
            F.sum("count").alias("events"),
        )
    )


def attribute_spikes(events: DataFrame, factor: float = 3) -> DataFrame:
    """Return each episode's top IP and its share of events, which is near 1 for a single campaign."""
    hourly_ip_counts = materialize(_count_by_hour_and_ip(events), "hourly-hosts")
    hourly_counts = hourly_ip_counts.groupBy("hour").agg(F.sum("count").alias("count"))
    spike_hours = materialize_with_stats(
        detect_spike_hours(hourly_counts, factor).drop("count"), "spike-hours"
    )
    top_ip_count = F.max(F.when(F.isnotnull("src_ip"), F.col("events")).otherwise(0))
    return (
        lookup_join(hourly_ip_counts, spike_hours, ["hour"])
        .groupBy("spike_start", "src_ip")
        .agg(F.sum("count").alias("events"))
        .groupBy("spike_start")
        .agg(
            most_frequent("src_ip", "events").alias("ip"),
            top_ip_count.alias("count"),
            (top_ip_count / F.sum("events")).alias("share"),
        )
    )


def daily_rhythm(events: DataFrame) -> DataFrame:
    """Aggregate traffic for all 24 hours of the day, with and without each hour's top source IP."""
    grouped_counts = (
        _count_by_hour_and_ip(events)
        .withColumns(
            {
                "hour_of_day": hour_of_day("hour"),
                "of_one_host": F.when(F.isnotnull("src_ip"), F.col("count")).otherwise(
                    0
                ),
            }
        )
        .groupingSets(
            [["hour_of_day", "hour"], ["hour_of_day", "src_ip"]],
            "hour_of_day",
            "hour",
            "src_ip",
        )
        .agg(F.sum("count").alias("all"), F.max("of_one_host").alias("busiest"))
    )
    all_hours = events.sparkSession.range(24, numPartitions=1)
    all_hours = all_hours.select(F.col("id").cast("int").alias("hour_of_day"))
    is_hourly_total = F.isnotnull("hour")
    return (
        grouped_counts.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour_of_day")
        .agg(
            total(F.when(is_hourly_total, F.col("all"))).alias("events"),
            F.count("src_ip").alias("ips"),
            total(F.when(is_hourly_total, F.col("all") - F.col("busiest"))).alias(
                "events_without_top"
            ),
        )
    )


def count_new_and_returning_hosts(events: DataFrame) -> DataFrame:
    """Count active, new and returning source IPs per day, with a cumulative distinct count."""
    daily_ips = (
        filter_valid_timestamps(filter_not_null(events, "src_ip"))
        .select("src_ip", utc_date().alias("day"))
        .distinct()
    )
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("src_ip"))
    return (
        daily_ips.withColumn("is_new", is_new)
        .groupBy("day")
        .agg(
            F.count("*").alias("active"),
            F.count_if("is_new").alias("new_ips"),
            F.count_if(~F.col("is_new")).alias("returning_ips"),
        )
        .withColumn("seen_so_far", F.sum("new_ips").over(Window.orderBy("day")))
    )


def _count_by_hour_and_ip(events: DataFrame) -> DataFrame:
    return (
        filter_valid_timestamps(events)
        .groupBy(utc_hour().alias("hour"), "src_ip")
        .count()
    )
