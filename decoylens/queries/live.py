"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.plans.event_table import read_event_table
from decoylens.queries.common import load_locations, load_rules, stream_events
from decoylens.schemas import EVENT_DEDUP_KEY
from decoylens.sources import raw_logs
from decoylens.sources.tables import input_path, load
from decoylens.streaming import alerts, closed_hours, ingest, totals
from decoylens.streaming.target import StreamTarget
from decoylens.workspace import scratch_path


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed shipments into the event table and count events by sensor, date and type."""
    landing_dir = scratch_path(spark, "landing")
    target = _create_stream_target(spark)
    raw_logs.land_shipments(load(spark, data_dir, "log_lines"), landing_dir)
    ingest.ingest_lines(
        raw_logs.stream_landing(spark, landing_dir), target
    ).awaitTermination()
    groups = read_event_table(spark, target.table).groupBy(
        "sensor", "event_date", "eventid"
    )
    return groups.agg(F.count("*").alias("events"))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, since sensors resend previously shipped lines."""
    target = _create_stream_target(spark)
    ingest.deduplicate_events(stream_events(spark, data_dir), target).awaitTermination()
    return read_event_table(spark, target.table).select(*EVENT_DEDUP_KEY)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly event counts, including events that arrive arbitrarily late."""
    target = _create_stream_target(spark)
    totals.upsert_hourly_counts(
        stream_events(spark, data_dir), target
    ).awaitTermination()
    return target.read(spark, totals.HOURLY_SCHEMA)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final counts for hourly windows that ended at least 48 hours before the latest event."""
    target = _create_stream_target(spark)
    events_path = input_path(data_dir, "ssh_events")
    closed_hours.append_closed_hours(spark, events_path, target).awaitTermination()
    return target.read(spark, totals.HOURLY_SCHEMA)


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running event and login counts and the latest activity per source country."""
    target = _create_stream_target(spark)
    locations = load_locations(spark, data_dir)
    totals.update_country_totals(
        stream_events(spark, data_dir), locations, target
    ).awaitTermination()
    return totals.read_country_totals(spark, target)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each IP and ten-minute window with at least 20 events."""
    target = _create_stream_target(spark)
    alerts.keep_burst_alerts(stream_events(spark, data_dir), target).awaitTermination()
    return target.read(spark, alerts.BURSTS_SCHEMA)


def stream_kill_chain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert per session that completes a kill chain, even if events arrive out of order."""
    target = _create_stream_target(spark)
    rules = load_rules(spark, data_dir)
    alerts.upsert_kill_chain_alerts(
        stream_events(spark, data_dir), rules, target
    ).awaitTermination()
    return target.read(spark, alerts.KILL_CHAINS_SCHEMA)


def stream_login_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each successful login to the commands run in its session in the next ten minutes."""
    target = _create_stream_target(spark)
    alerts.append_login_commands(
        stream_events(spark, data_dir), target
    ).awaitTermination()
    return target.read(spark, alerts.LOGIN_COMMANDS_SCHEMA)


def _create_stream_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget.under(scratch_path(spark, "stream"))
