"""Hourly traffic forecasts, used as a reference for detecting bursts.

Bursts are large enough to distort any mean, so the forecast is a median of earlier days. On a
low-traffic fleet a single hour's median is noisy, and pooling adjacent hours helps; with a sharp
daily pattern, pooling oversmooths. A backtest on the last week of history selects the pooling radius.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.functions.times import DAY, HOUR, hour_of_day, utc_date


def forecast_last_day(
    hourly_counts: DataFrame, radii: Sequence[int] = (1, 2), backtest_days: int = 7
) -> DataFrame:
    """Return ``hour, actual, forecast, baseline`` for the last day of a stored ``hour, count`` table.

    ``baseline`` is the median of the same hour on all earlier days. ``radii`` lists the candidate
    numbers of hours to pool on either side. Returns no rows if there is no earlier day.
    """
    counts = hourly_counts.select(
        F.unix_date(utc_date("hour")).alias("day"),
        hour_of_day("hour").alias("clock"),
        "count",
    )
    first_day, target_day = counts.agg(F.min("day"), F.max("day")).fillna(0).first()
    split_day = max(target_day - backtest_days, (first_day + target_day + 1) // 2)
    errors = (
        _pooled_medians(
            _build_hourly_histogram(counts, first_day, split_day), [0, *radii]
        )
        .join(_build_hourly_histogram(counts, split_day, target_day), "clock")
        .groupBy("reach")
        .agg(
            F.sum(F.col("hours") * F.abs(F.col("level") - F.col("count"))).alias(
                "error"
            )
        )
    )
    best = errors.orderBy("error", "reach").first()
    radius = best.reach if best else 0

    predictions = (
        _pooled_medians(
            _build_hourly_histogram(counts, first_day, target_day), sorted({0, radius})
        )
        .groupBy("clock")
        .agg(
            F.max_by("level", "reach").alias("forecast"),
            F.min_by("level", "reach").alias("baseline"),
        )
    )
    hour_start = F.timestamp_micros(
        F.col("clock").cast("long") * HOUR + target_day * DAY
    )
    return (
        _build_hourly_histogram(counts, target_day, target_day + 1)
        .join(predictions, "clock")
        .select(
            hour_start.alias("hour"),
            F.col("count").alias("actual"),
            "forecast",
            "baseline",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the baseline."""
    return forecast.agg(
        *(
            F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        )
    )


def _build_hourly_histogram(
    counts: DataFrame, first_day: int, stop_day: int
) -> DataFrame:
    """Return ``clock, count, hours``: the frequency of each count per hour of day in a date range.

    Empty hours are counted rather than enumerated, so an outlier timestamp years away adds no cost.
    """
    observed = counts.filter((F.col("day") >= first_day) & (F.col("day") < stop_day))
    hours_of_day = counts.sparkSession.range(24, numPartitions=1).toDF("clock")
    zero_bins = (
        hours_of_day.unionByName(observed, allowMissingColumns=True)
        .groupBy("clock")
        .agg(
            F.lit(0).alias("count"),
            (stop_day - first_day - F.count("day")).alias("hours"),
        )
    )
    observed_bins = observed.groupBy("clock", "count").agg(F.count("*").alias("hours"))
    return observed_bins.unionByName(zero_bins.filter(F.col("hours") > 0))


def _pooled_medians(histogram: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Return ``reach, clock, level``: the median count within each radius of each hour of day."""
    return (
        histogram.withColumn("reach", F.explode(F.lit(list(radii))))
        .withColumn("step", F.explode(F.sequence(-F.col("reach"), "reach")))
        .groupBy(
            "reach", F.pmod(F.col("clock") + F.col("step"), F.lit(24)).alias("clock")
        )
        .agg(F.percentile("count", 0.5, F.col("hours")).alias("level"))
    )
