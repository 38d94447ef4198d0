"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.functions.text import credential_text
from decoylens.functions.times import SECOND, micros_between, utc_date
from decoylens.operators.events import (
    CREDENTIAL_COLUMNS,
    filter_not_null,
    filter_logins,
    filter_valid_timestamps,
)

# 2**15 HyperLogLog registers: 16 KiB per sketch and a standard error of 0.6%.
REGISTER_BITS = 15

# Pre-merge partial sketches in this many groups to avoid merging them all in a single task.
_MERGE_GROUPS = 256


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of source IPs and sessions for each day."""

    def build_sketch(column_name: str) -> Column:
        # Add a prefix because sketches ignore empty strings, which are valid values here.
        return F.hll_sketch_agg(F.concat(F.lit("="), column_name), REGISTER_BITS)

    return (
        filter_valid_timestamps(events)
        .groupBy(utc_date().alias("day"))
        .agg(
            build_sketch("src_ip").alias("ip_sketch"),
            build_sketch("session").alias("session_sketch"),
        )
    )


def estimate_unique_attackers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct IPs and sessions per day, and distinct IPs over the trailing ``days``."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.hll_sketch_estimate("ip_sketch"))).alias(
                "ips"
            ),
            F.max(
                F.when(is_current_day, F.hll_sketch_estimate("session_sketch"))
            ).alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("ip_sketch")).alias(f"ips_{days}d"),
        )
        .filter(F.isnotnull("ips"))
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row of estimated distinct IP and session counts for an inclusive date range."""
    return sketches.filter(F.col("day").between(start_date, end_date)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("ip_sketch")).alias("ips"),
        F.hll_sketch_estimate(F.hll_union_agg("session_sketch")).alias("sessions"),
    )


def find_frequent_credentials(events: DataFrame, error: float = 0.001) -> DataFrame:
    """Find credentials with a login share of at least ``2 * error``, in one pass and fixed memory.

    Credentials with a share below ``error`` are never reported. The frequent-items sketch is sized
    to be off by less than ``error / 2``, so a cutoff of ``1.5 * error`` meets both guarantees.
    """
    max_items_tracked = ceil(10 / error)
    top_k = ceil(1 / error)
    estimates = (
        filter_logins(events, *CREDENTIAL_COLUMNS)
        .select(
            credential_text().alias("pair"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("logins"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("logins").alias("logins"),
        )
        .select("logins", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
    )
    credential = F.from_json("item", "array<string>")
    return estimates.filter(F.col("count") >= 1.5 * error * F.col("logins")).select(
        credential[0].alias("username"),
        credential[1].alias("password"),
        F.col("count").alias("tries"),
    )


def estimate_session_length_quantiles(
    events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration in seconds for each sensor."""
    duration_seconds = micros_between(F.min("ts"), F.max("ts")) / SECOND
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("length", list(quantiles.values()), accuracy)
    return (
        filter_valid_timestamps(filter_not_null(events, "session"))
        .groupBy("sensor", "session")
        .agg(duration_seconds.alias("length"))
        .groupBy("sensor")
        .agg(
            F.count("*").alias("sessions"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
