"""Partial event counts for building the gold tables without rescanning the events.

Counts for different batches of a log can be stored separately and read as one table. Every function
in this module aggregates rows that share a key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.functions.event_types import is_command, is_login
from decoylens.functions.times import utc_hour
from decoylens.operators import rankings
from decoylens.operators.events import (
    CREDENTIAL_COLUMNS,
    filter_not_null,
    with_event_time,
)

_GROUPING_KEYS = (("src_ip",), ("session",), CREDENTIAL_COLUMNS, ("input",), ("hour",))


def aggregate_event_counts(events: DataFrame, *group_by: str) -> DataFrame:
    """Count events per source IP, session, credential, command and hour in a single pass.

    Each row populates only its own key and ``group_by``. The ``per_ip`` rows count every event once.
    """
    keyed_events = with_event_time(events).withColumns(
        {
            **{name: F.when(is_login(), F.col(name)) for name in CREDENTIAL_COLUMNS},
            "input": F.when(is_command(), F.col("input")),
            "hour": utc_hour(),
            "login": is_login(),
            "command": is_command(),
        }
    )
    key_columns = (name for key in _GROUPING_KEYS for name in key)
    return keyed_events.groupingSets(
        [[*group_by, *key] for key in _GROUPING_KEYS], *group_by, *key_columns
    ).agg((F.grouping("src_ip") == 0).alias("per_ip"), *rankings.activity_aggregates())


def get_counts_by_key(partial_counts: DataFrame, *key_columns: str) -> DataFrame:
    """Return the event ``count`` for each non-null value of a grouping key."""
    return (
        filter_not_null(partial_counts, *key_columns)
        .groupBy(*key_columns)
        .agg(F.sum("events").alias("count"))
    )


def most_common(partial_counts: DataFrame, *key_columns: str, n: int) -> DataFrame:
    """Return the top ``n`` rows of :func:`get_counts_by_key` by count."""
    return rankings.top_n(
        get_counts_by_key(partial_counts, *key_columns), key_columns, n
    )


def compute_headline_stats(partial_counts: DataFrame) -> DataFrame:
    """Compute the nine headline statistics from partial event counts."""
    sums = (F.sum(name).alias(name) for name in ("events", "logins", "commands"))
    return rankings.summarize_activity_groups(
        partial_counts.filter(F.col("per_ip") | F.isnotnull("session"))
        .groupBy("per_ip", "src_ip", "session")
        .agg(*sums, F.min("first").alias("first"), F.max("last").alias("last"))
    )
