"""Streaming alerts for traffic bursts, completed kill chains and post-login commands.

Late events are never dropped. These streams keep no state on the executors: each micro-batch is
combined with only the stored history rows that share its keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decoylens.functions.event_types import is_command, is_login_success
from decoylens.functions.times import (
    MINUTE,
    micros_between,
    period_start,
    add_micros,
    utc_date,
)
from decoylens.operators.events import (
    CREDENTIAL_COLUMNS,
    commands,
    filter_not_null,
    filter_valid_timestamps,
)
from decoylens.operators.hosts import filter_events_with_ip
from decoylens.operators.skew import salted_many_to_many_join
from decoylens.operators.techniques import (
    Rule,
    extract_attack_steps,
    detect_kill_chains,
)
from decoylens.schemas import LONG, STRING, TIMESTAMP, columns
from decoylens.streaming.ledger import BatchStore
from decoylens.streaming.target import StreamTarget
from decoylens.workspace import materialize, release

BURSTS_SCHEMA = columns(ip=STRING, window_start=TIMESTAMP, events=LONG)
KILL_CHAINS_SCHEMA = columns(
    session=STRING, recon_ts=TIMESTAMP, sandbox_ts=TIMESTAMP, payload_ts=TIMESTAMP
)
LOGIN_COMMANDS_SCHEMA = columns(
    session=STRING,
    login_ts=TIMESTAMP,
    src_ip=STRING,
    username=STRING,
    password=STRING,
    command_ts=TIMESTAMP,
    input=STRING,
)


def keep_burst_alerts(
    events: DataFrame, target: StreamTarget, min_events: int = 20
) -> StreamingQuery:
    """Upsert an alert per IP and sliding ten-minute window with at least ``min_events`` events."""
    keys = ["ip", "window_start"]

    def count_per_window(batch_df: DataFrame) -> DataFrame:
        window_start = F.window("ts", "10 minutes", "5 minutes").start.alias(
            "window_start"
        )
        counts = batch_df.groupBy("ip", window_start).agg(F.count("*").alias("events"))
        return counts.withColumn("day", utc_date("window_start"))

    def upsert_batch(batch_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        totals = (
            batch_df.union(history_df)
            .groupBy(*keys, "day")
            .agg(F.sum("events").alias("events"))
        )
        _upsert(
            target, totals.filter(F.col("events") >= min_events), batch_id, keys, "day"
        )

    valid_events = filter_valid_timestamps(filter_events_with_ip(events)).select(
        "ip", "ts"
    )
    return target.each_with_history(
        valid_events, count_per_window, keys, "day", upsert_batch
    )


def upsert_kill_chain_alerts(
    events: DataFrame,
    rules: Sequence[Rule],
    target: StreamTarget,
    num_buckets: int = 32,
) -> StreamingQuery:
    """Upsert an alert per session with a complete kill chain, updating it as late commands arrive.

    A late command can make any earlier step in its session relevant. Steps and alerts are hash
    partitioned by session. ``num_buckets`` must not change for an existing checkpoint.
    """
    bucket = F.pmod(F.hash("session"), F.lit(num_buckets))

    def extract_steps(commands_df: DataFrame) -> DataFrame:
        return extract_attack_steps(commands_df, rules).withColumn("bucket", bucket)

    def upsert_batch(batch_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        chains = detect_kill_chains(batch_df.union(history_df)).withColumn(
            "bucket", bucket
        )
        _upsert(target, chains, batch_id, ["session"], "bucket")

    command_events = commands(events, "session", "input").select(
        "eventid", "timestamp", "session", "input"
    )
    return target.each_with_history(
        command_events, extract_steps, ["session"], "bucket", upsert_batch
    )


def append_login_commands(
    events: DataFrame, target: StreamTarget, within: int = 10 * MINUTE
) -> StreamingQuery:
    """Join successful logins to commands in the same session and append the pairs.

    A command matches if it runs up to ``within`` microseconds after the login. The join key
    includes a time bucket of that length, so ``within`` must not change for an existing checkpoint.
    Bucketing limits each command to nearby logins, and salting spreads a skewed bucket across
    tasks. Each pair is written by the micro-batch in which its second event arrives.
    """
    join_keys = ["session", "period"]
    is_login = F.col("opens")

    def assign_time_buckets(batch_df: DataFrame) -> DataFrame:
        bucket = period_start("ts", within)
        buckets = F.when(
            is_login, F.array(bucket, add_micros(bucket, within))
        ).otherwise(F.array(bucket))
        return batch_df.withColumn("period", F.explode(buckets)).withColumn(
            "day", utc_date("period")
        )

    def join_commands_to_logins(
        commands_df: DataFrame, logins_df: DataFrame
    ) -> DataFrame:
        commands_df = commands_df.filter(~is_login).select(
            *join_keys, F.col("ts").alias("command_ts"), "input"
        )
        logins_df = (
            logins_df.filter(is_login).withColumnRenamed("ts", "login_ts").drop("input")
        )
        pairs = salted_many_to_many_join(commands_df, logins_df, join_keys)
        is_within_window = micros_between("login_ts", "command_ts").between(0, within)
        return pairs.filter(is_within_window).select(
            *LOGIN_COMMANDS_SCHEMA.names, "day"
        )

    def append_batch(batch_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        pairs = join_commands_to_logins(batch_df, batch_df.union(history_df)).union(
            join_commands_to_logins(history_df, batch_df)
        )
        BatchStore(target.table, "day").record(pairs, batch_id)

    session_events = filter_valid_timestamps(
        filter_not_null(events, "session").filter(is_login_success() | is_command())
    ).select(
        "session",
        "ts",
        is_login_success().alias("opens"),
        "src_ip",
        *CREDENTIAL_COLUMNS,
        "input"
    )
    return target.each_with_history(
        session_events, assign_time_buckets, join_keys, "day", append_batch
    )


def _upsert(
    target: StreamTarget,
    alerts: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    folder: str,
) -> None:
    updates_df = materialize(alerts, "alerts")
    target.merge(updates_df, batch_id, keys, folder)
    release(updates_df)
