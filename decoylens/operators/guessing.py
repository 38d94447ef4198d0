"""Brute-force analysis: credentials attempted, login rates and credential spread across IPs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.addresses import ipv4_subnet
from decoylens.functions.columns import prevent_inlining, total
from decoylens.functions.event_types import (
    LOGIN_FAILED,
    LOGIN_SUCCESS,
    is_login_success,
)
from decoylens.functions.times import (
    DAY,
    MINUTE,
    micros_between,
    add_micros,
    utc_date,
    utc_hour,
)
from decoylens.operators.events import (
    CREDENTIAL_COLUMNS,
    filter_not_null,
    filter_logins,
    filter_valid_timestamps,
)
from decoylens.operators.hosts import filter_events_with_ip
from decoylens.operators.rankings import row_count
from decoylens.operators.skew import (
    lookup_join,
    materialize_with_stats,
    with_running_aggregates,
)
from decoylens.workspace import materialize


def count_credential_attempts(events: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count ``tries`` and ``successes`` for each pair of non-null username and password."""
    return (
        filter_logins(events, *CREDENTIAL_COLUMNS)
        .groupBy(*extra_group_cols, *CREDENTIAL_COLUMNS)
        .agg(
            F.count("*").alias("tries"),
            F.count_if(is_login_success()).alias("successes"),
        )
    )


def get_distinct_ip_credentials(events: DataFrame) -> DataFrame:
    """Return the distinct ``ip, username, password`` combinations in login attempts."""
    return (
        filter_logins(filter_events_with_ip(events), *CREDENTIAL_COLUMNS)
        .select("ip", *CREDENTIAL_COLUMNS)
        .distinct()
    )


def compute_credential_breadth(events: DataFrame) -> DataFrame:
    """Count passwords tried per username; many with few repeats indicate a dictionary attack."""
    return (
        count_credential_attempts(events)
        .groupBy("username")
        .agg(
            F.sum("tries").alias("tries"),
            F.count("*").alias("passwords"),
            F.max("tries").alias("max_repeat"),
        )
    )


def detect_password_spraying(events: DataFrame, min_usernames: int = 5) -> DataFrame:
    """Find IPs that tried the same password against at least ``min_usernames`` usernames."""
    return (
        count_credential_attempts(filter_events_with_ip(events), "ip")
        .groupBy("ip", "password")
        .agg(
            F.count("*").alias("usernames"),
            F.sum("tries").alias("tries"),
            F.sum("successes").alias("successes"),
        )
        .filter(F.col("usernames") >= min_usernames)
    )


def compute_wordlist_coverage(events: DataFrame, wordlists: DataFrame) -> DataFrame:
    """Compute how many entries of each wordlist were tried and its share of all attempts."""
    entries = wordlists.select("wordlist", *CREDENTIAL_COLUMNS).distinct()
    attempts = filter_logins(events, *CREDENTIAL_COLUMNS).select(
        "src_ip", *CREDENTIAL_COLUMNS
    )
    wordlist_usage = (
        lookup_join(attempts, entries, CREDENTIAL_COLUMNS)
        .groupBy("wordlist")
        .agg(
            F.count_distinct(*CREDENTIAL_COLUMNS).alias("entries_tried"),
            F.count("*").alias("tries"),
            F.count_distinct("src_ip").alias("ips"),
        )
        .withColumn("share", F.col("tries") / row_count(attempts))
    )
    wordlist_sizes = entries.groupBy("wordlist").agg(F.count("*").alias("entries"))
    return wordlist_sizes.join(wordlist_usage, "wordlist", "left").fillna(0)


def detect_subnet_rate_evasion(events: DataFrame, hourly_limit: int = 20) -> DataFrame:
    """Find hours in which a /24 subnet exceeded the login limit but none of its IPs did."""
    attempts = filter_valid_timestamps(filter_logins(events, "src_ip"))
    hourly_ip_counts = attempts.groupBy("src_ip", utc_hour().alias("hour")).count()
    return (
        filter_not_null(
            hourly_ip_counts.withColumn(
                "subnet", prevent_inlining(ipv4_subnet("src_ip"))
            ),
            "subnet",
        )
        .groupBy("subnet", "hour")
        .agg(
            F.sum("count").alias("logins"),
            F.count("*").alias("ips"),
            F.max("count").alias("max_per_ip"),
        )
        .filter(
            (F.col("logins") > hourly_limit) & (F.col("max_per_ip") <= hourly_limit)
        )
    )


def compute_peak_login_rate(
    events: DataFrame, window_micros: int = MINUTE
) -> DataFrame:
    """Compute each IP's peak login count in a sliding window and when it was first reached.

    Each login adds 1 at its timestamp and subtracts 1 ``window_micros`` later. A running sum of
    these deltas needs only a sort, whereas a sliding frame would re-sum a whole burst for each row.
    """
    login_counts = (
        filter_valid_timestamps(filter_logins(filter_events_with_ip(events)))
        .groupBy("ip", "ts")
        .count()
    )
    entry_delta = F.struct("ts", F.col("count").alias("change"))
    exit_delta = F.struct(
        add_micros("ts", window_micros).alias("ts"), (-F.col("count")).alias("change")
    )
    deltas = login_counts.select("ip", F.inline(F.array(entry_delta, exit_delta)))
    return (
        with_running_aggregates(
            deltas.withColumn("rate", F.col("change")), ["ip"], {"rate": F.sum}
        )
        .filter(F.col("change") > 0)
        .groupBy("ip")
        .agg(
            F.sum("change").alias("logins"),
            F.max("rate").alias("peak"),
            F.min_by("ts", F.struct(-F.col("rate"), "ts")).alias("peak_at"),
        )
    )


def count_failures_before_success(events: DataFrame) -> DataFrame:
    """Find the first successful login per sensor and IP, and count failures strictly before it."""
    attempts = filter_valid_timestamps(
        filter_events_with_ip(events).filter(
            F.col("eventid").isin(LOGIN_FAILED, LOGIN_SUCCESS)
        )
    )
    sort_key = F.struct(
        "ts", F.isnull("username"), "username", F.isnull("password"), "password"
    )
    first_successes = (
        attempts.filter(is_login_success())
        .groupBy("sensor", "ip")
        .agg(
            F.min("ts").alias("success_at"),
            F.min_by(F.struct(*CREDENTIAL_COLUMNS), sort_key).alias("by"),
        )
        .select("sensor", "ip", "success_at", "by.*")
    )
    failed_at = F.when(~is_login_success(), F.col("ts")).alias("failed_at")
    outcomes = attempts.select("sensor", "ip", failed_at)
    return (
        lookup_join(
            outcomes,
            materialize_with_stats(first_successes, "first-successes"),
            ["sensor", "ip"],
        )
        .groupBy(*first_successes.columns)
        .agg(F.count_if(F.col("failed_at") < F.col("success_at")).alias("failures"))
    )


def compute_credential_spread(events: DataFrame, min_ips: int = 3) -> DataFrame:
    """Return the first IP and first-day IP count of credentials tried by at least ``min_ips`` IPs."""
    first_attempts = materialize(
        filter_valid_timestamps(
            filter_logins(filter_events_with_ip(events), *CREDENTIAL_COLUMNS)
        )
        .groupBy(*CREDENTIAL_COLUMNS, "ip")
        .agg(F.min("ts").alias("ts")),
        "first-tries",
    )
    origins = (
        first_attempts.groupBy(*CREDENTIAL_COLUMNS)
        .agg(
            F.count("*").alias("ips"),
            F.min("ts").alias("first_seen"),
            F.min_by("ip", F.struct("ts", "ip")).alias("first_ip"),
        )
        .filter(F.col("ips") >= min_ips)
    )
    return (
        lookup_join(
            first_attempts,
            materialize_with_stats(origins, "origins"),
            CREDENTIAL_COLUMNS,
        )
        .groupBy(*origins.columns)
        .agg(
            F.count_if(micros_between("first_seen", "ts") < DAY).alias("ips_first_day")
        )
    )


def backtest_blocklist(
    events: DataFrame, retention_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count the logins a daily blocklist would have blocked, for each retention period.

    An IP is blocked on a date if it attempted a login within the preceding ``retention_days`` days.
    """
    daily_counts = (
        filter_valid_timestamps(filter_logins(events, "src_ip"))
        .groupBy("src_ip", utc_date().alias("day"))
        .count()
    )
    gap_days = F.date_diff(
        "day", F.lag("day").over(Window.partitionBy("src_ip").orderBy("day"))
    )
    blocked_count = total(
        F.when(F.col("absence") <= F.col("keep_days"), F.col("count"))
    )
    return (
        daily_counts.withColumn("absence", gap_days)
        .withColumn("keep_days", F.explode(F.lit(list(retention_days))))
        .groupBy("day", "keep_days")
        .agg(F.sum("count").alias("logins"), blocked_count.alias("stopped"))
        .withColumn("share", F.col("stopped") / F.col("logins"))
    )
