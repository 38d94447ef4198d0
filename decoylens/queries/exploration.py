"""Exploratory queries over captured honeypot logs."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.functions.times import format_iso_timestamp, utc_date, utc_hour
from decoylens.operators import events, parsing, rankings
from decoylens.plans import exploration
from decoylens.queries.common import write_dated_log_files, union_count_tables
from decoylens.sources import raw_logs, tables
from decoylens.sources.tables import load_events
from decoylens.workspace import scratch_path


def analyze_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top IPs, top credentials and daily event counts across all dated log files."""
    logs_dir = write_dated_log_files(spark, data_dir)
    output_dir = scratch_path(spark, "reports")
    return union_count_tables(
        exploration.analyze_logs(spark, logs_dir, output_dir, view="logged_events"),
        "report",
    )


def inferred_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all dated log files with an inferred schema, so unknown keys also become columns."""
    return raw_logs.read_json_with_inferred_schema(
        spark, write_dated_log_files(spark, data_dir)
    )


def daily_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse events from all dated log files. Duplicates are kept and missing fields are null."""
    return parsing.parse_events(
        raw_logs.read_lines(spark, write_dated_log_files(spark, data_dir))
    )


def sql_over_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the most frequent credentials with SQL against the event view."""
    events_df = load_events(spark, data_dir)
    return exploration.run_sql(
        events_df, exploration.TOP_CREDENTIALS_SQL, view="loaded_events"
    )


def login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all login attempts, failed or successful."""
    return events.filter_logins(load_events(spark, data_dir))


def typed_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all commands entered in a sensor's emulated shell."""
    return events.commands(load_events(spark, data_dir))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw and parsed timestamp, UTC date and hour, and ISO 8601 string."""
    return events.with_event_time(load_events(spark, data_dir)).select(
        "timestamp",
        "ts",
        utc_date().alias("day"),
        utc_hour().alias("hour"),
        format_iso_timestamp("ts").alias("iso"),
    )


def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 source IPs by event count; null IPs form their own group."""
    return rankings.top_source_ips(load_events(spark, data_dir))


def top_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active non-null source IP and its event count."""
    ranking = rankings.top_source_ips(
        load_events(spark, data_dir), 1, drop_null_keys=True
    )
    return ranking.toDF("top_ip", "top_ip_count")


def top_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent username/password pairs."""
    return rankings.top_credentials(load_events(spark, data_dir))


def top_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the 20 most frequent commands as a named table and return it."""
    ranking = rankings.top_commands(load_events(spark, data_dir))
    return tables.save_table(ranking, scratch_path(spark, "reports"), "top_commands")


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine headline metrics for the event table."""
    return rankings.headline_stats(load_events(spark, data_dir))
