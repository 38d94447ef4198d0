"""Common event filters and derived columns. All support batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.functions.columns import prevent_inlining
from decoylens.functions.event_types import is_command, is_login
from decoylens.functions.times import parse_event_time, utc_date

CREDENTIAL_COLUMNS = ("username", "password")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the parsed timestamp ``ts`` if the column is missing. Invalid timestamps become null."""
    if "ts" in events.columns:
        return events
    return events.withColumn("ts", prevent_inlining(parse_event_time()))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``ts`` and the UTC ``event_date`` partition column if they are missing."""
    events = with_event_time(events)
    return (
        events
        if "event_date" in events.columns
        else events.withColumn("event_date", utc_date())
    )


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp, parsed into ``ts``."""
    return filter_not_null(with_event_time(events), "ts")


def filter_not_null(df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, supports predicate pushdown."""
    for name in required_columns:
        df = df.filter(F.isnotnull(name))
    return df


def filter_logins(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return login attempts, optionally requiring the given columns to be non-null."""
    return filter_not_null(events.filter(is_login()), *required_columns)


def commands(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return command events, optionally requiring the given columns to be non-null."""
    return filter_not_null(events.filter(is_command()), *required_columns)
