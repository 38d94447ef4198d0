"""Queries that ingest shipped log lines into the event table and check data quality."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.operators import parsing, shipments
from decoylens.plans import event_table, shipping
from decoylens.sources import raw_logs
from decoylens.sources.tables import input_path, load, load_events
from decoylens.workspace import scratch_path


def ship_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest log per sensor and day, and count lines, events and logins per file."""
    source = input_path(data_dir, "log_lines")
    return shipping.ship_logs(spark, source, scratch_path(spark, "archive"))


def archive_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs and return all archived lines, including malformed ones."""
    archive = scratch_path(spark, "archive")
    shipping.archive_logs(spark, input_path(data_dir, "log_lines"), archive)
    return raw_logs.read_archive_exact(spark, archive)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total lines, events and logins across all shipments."""
    return parsing.count_lines(load(spark, data_dir, "log_lines"))


def shipped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shipped lines into events, skipping blank, truncated and other malformed lines."""
    return parsing.parse_events(load(spark, data_dir, "log_lines"))


def load_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines into a typed table partitioned by event date, quarantining malformed ones."""
    output_dir = scratch_path(spark, "loaded")
    event_table.load_lines(load(spark, data_dir, "log_lines"), output_dir)
    return event_table.read_loaded_events(spark, output_dir)


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert shipped events missing from the event table and count rows per sensor and date."""
    table_path = scratch_path(spark, "events")
    event_table.create_event_table(load_events(spark, data_dir), table_path)
    return event_table.merge_lines(load(spark, data_dir, "log_lines"), table_path)


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the event table; return before/after row counts per event date."""
    source = input_path(data_dir, "ssh_events")
    return event_table.compact(spark, source, scratch_path(spark, "compacted"))


def reshipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previously shipped lines in each shipment, which indicate missing log rotation."""
    return shipments.count_reshipped_lines(load(spark, data_dir, "log_lines"))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per sensor by the data quality issues that exclude them from a table or map."""
    return shipments.build_quality_report(load_events(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event gaps longer than six hours, which may indicate a sensor outage."""
    return shipments.detect_sensor_outages(load_events(spark, data_dir))


def sensor_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observations unique to each sensor, to assess which are worth their cost."""
    return shipments.compute_sensor_contribution(load_events(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which raw log fields are present and populated for each event type."""
    return parsing.profile_schema(load(spark, data_dir, "log_lines"))


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw log fields by JSON type to detect schema drift (new fields or type changes)."""
    return parsing.infer_schema(load(spark, data_dir, "log_lines"))
