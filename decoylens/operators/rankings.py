"""Top-N rankings of source IPs, credentials and commands.

Every ranking breaks ties by its keys, in code point order with nulls last, so results do not depend
on partitioning. Null keys form their own group unless ``drop_null_keys`` is set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.columns import most_frequent, total
from decoylens.functions.event_types import is_command, is_login
from decoylens.functions.times import format_iso_timestamp
from decoylens.operators.events import (
    CREDENTIAL_COLUMNS,
    commands,
    filter_not_null,
    filter_logins,
    with_event_time,
)


def rank_order(metric_col: str, keys: Sequence[str]) -> list[Column]:
    """Return sort expressions: ``metric_col`` descending, then ``keys`` ascending, nulls last."""
    return [F.desc(metric_col), *map(F.asc_nulls_last, keys)]


def top_n(
    counts: DataFrame, keys: Sequence[str], n: int, metric_col: str = "count"
) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps its local top ``n``, avoiding a full sort."""
    return counts.orderBy(*rank_order(metric_col, keys)).limit(n)


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame's expressions."""
    return df.agg(F.count("*")).scalar()


def events_per_ip(events: DataFrame) -> DataFrame:
    """Return ``ip, count`` for each source IP, counting all event types."""
    return (
        filter_not_null(events, "src_ip").groupBy(F.col("src_ip").alias("ip")).count()
    )


def top_source_ips(
    events: DataFrame, n: int = 20, drop_null_keys: bool = False
) -> DataFrame:
    """Return ``src_ip, count`` for the IPs with the most events."""
    return _most_common(events, ["src_ip"], n, drop_null_keys)


def top_credentials(
    events: DataFrame, n: int = 25, drop_null_keys: bool = False
) -> DataFrame:
    """Return ``username, password, count`` for the most attempted pairs, regardless of outcome."""
    return _most_common(filter_logins(events), CREDENTIAL_COLUMNS, n, drop_null_keys)


def top_commands(
    events: DataFrame, n: int = 20, drop_null_keys: bool = False
) -> DataFrame:
    """Return ``input, count`` for the most frequent commands, grouped by their exact full text."""
    return _most_common(commands(events), ["input"], n, drop_null_keys)


def compute_ip_traffic_share(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` IPs with their ``share`` of all events and cumulative ``cum_share``."""
    cumulative_count = F.sum("count").over(Window.orderBy(*rank_order("count", ["ip"])))
    return (
        top_n(events_per_ip(events), ["ip"], n)
        .withColumns({"so_far": cumulative_count, "all_events": row_count(events)})
        .select(
            "ip",
            "count",
            (F.col("count") / F.col("all_events")).alias("share"),
            (F.col("so_far") / F.col("all_events")).alias("cum_share"),
        )
    )


def headline_stats(events: DataFrame) -> DataFrame:
    """Compute the nine headline metrics as one row in a single pass, with exact distinct counts."""
    activity_groups = (
        with_event_time(events)
        .select(
            "src_ip",
            "session",
            "ts",
            is_login().alias("login"),
            is_command().alias("command"),
        )
        .groupingSets([["src_ip"], ["session"]], "src_ip", "session")
        .agg((F.grouping("session") == 1).alias("per_ip"), *activity_aggregates())
    )
    return summarize_activity_groups(activity_groups)


def activity_aggregates() -> list[Column]:
    """Return aggregate expressions for events with ``ts`` and ``login`` and ``command`` flags."""
    return [
        F.count("*").alias("events"),
        F.count_if("login").alias("logins"),
        F.count_if("command").alias("commands"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    ]


def summarize_activity_groups(activity_groups: DataFrame) -> DataFrame:
    """Roll up :func:`activity_aggregates` by IP (``per_ip``) and session into headline metrics."""

    def sum_across_ips(col_name: str) -> Column:
        return total(F.when(F.col("per_ip"), F.col(col_name)))

    return activity_groups.agg(
        sum_across_ips("events").alias("total_events"),
        F.count("src_ip").alias("unique_ips"),
        sum_across_ips("logins").alias("login_attempts"),
        sum_across_ips("commands").alias("commands_run"),
        F.nullifzero(F.count("session")).alias("sessions"),
        format_iso_timestamp(F.min("first")).alias("first_seen"),
        format_iso_timestamp(F.max("last")).alias("last_seen"),
        most_frequent("src_ip", "events").alias("top_ip"),
        F.max(F.when(F.isnotnull("src_ip"), F.col("events"))).alias("top_ip_count"),
    )


def _most_common(
    df: DataFrame, keys: Sequence[str], n: int, drop_null_keys: bool
) -> DataFrame:
    if drop_null_keys:
        df = filter_not_null(df, *keys)
    return top_n(df.groupBy(*keys).count(), keys, n)
