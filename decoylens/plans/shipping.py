"""Archive raw logs unmodified so that all downstream tables can be rebuilt from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.operators.parsing import count_lines
from decoylens.operators.shipments import (
    get_latest_shipments,
    filter_lines_by_shipments,
)
from decoylens.sources import raw_logs, tables
from decoylens.sources.summaries import summarise_by_date


def ship_logs(spark: SparkSession, source: str, archive: str) -> DataFrame:
    """Run :func:`archive_logs` and return the summary from :func:`describe_archive`."""
    archive_logs(spark, source, archive)
    return describe_archive(spark, archive)


def archive_logs(spark: SparkSession, source: str, archive: str) -> None:
    """Archive a Parquet table of shipped log lines.

    The archive holds one file per sensor and UTC date. The latest shipment for that sensor and
    date overwrites the entire file; other sensors and dates are unaffected.
    """
    lines = tables.read_input(spark, source, "log_lines")
    raw_logs.write_archive(
        filter_lines_by_shipments(lines, get_latest_shipments(lines)), archive
    )


def ship_file(
    spark: SparkSession,
    log: str,
    sensor: str,
    archive: str,
    shipped_at: datetime | None = None,
) -> DataFrame:
    """Archive one sensor's log file under the UTC date of ``shipped_at`` (default: now)."""
    shipped_at = (shipped_at or datetime.now(UTC)).astimezone(UTC)
    raw_logs.write_archive(
        raw_logs.read_shipment(spark, log, sensor, shipped_at), archive
    )
    partition_filter = (F.col("sensor") == sensor) & (
        F.col("ship_date") == shipped_at.date()
    )
    return _count_per_file(
        raw_logs.read_archive(spark, archive).filter(partition_filter)
    )


def describe_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Count lines, events and logins per archived file, reading only the dates that changed."""
    return summarise_by_date(spark, archive, "line_counts", _count_per_file)


def _count_per_file(lines: DataFrame) -> DataFrame:
    return count_lines(lines, "sensor", "ship_date")
