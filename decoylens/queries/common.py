"""Shared helpers for loading query inputs and combining multi-table results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.operators.locations import get_latest_locations
from decoylens.operators.techniques import Rule, collect_rules
from decoylens.schemas import INPUT_SCHEMAS
from decoylens.sources import raw_logs
from decoylens.sources.tables import input_path, load, stream_table
from decoylens.workspace import scratch_path


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each IP's location from its latest lookup."""
    return get_latest_locations(load(spark, data_dir, "geo_lookups"))


def load_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Load the technique rules from the data directory."""
    return collect_rules(load(spark, data_dir, "technique_rules"))


def stream_events(
    spark: SparkSession, data_dir: str, max_files: int = 10_000
) -> DataFrame:
    """Read the event table as a stream, with at most ``max_files`` files per micro-batch."""
    path = input_path(data_dir, "ssh_events")
    return stream_table(spark, path, INPUT_SCHEMAS["ssh_events"], max_files)


def write_dated_log_files(spark: SparkSession, data_dir: str) -> str:
    """Write the raw log lines as JSON Lines files for file-based jobs and return the directory."""
    logs_dir = scratch_path(spark, "logs")
    raw_logs.write_dated_files(load(spark, data_dir, "log_lines"), logs_dir)
    return logs_dir


def union_count_tables(results: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union count tables with one or two keys into the columns: name, ``k1``, ``k2`` and ``n``."""

    def normalize_schema(name: str, df: DataFrame) -> DataFrame:
        first_key, *other_keys, count_column = df.columns
        second_key = F.col(*other_keys) if other_keys else F.lit(None)
        return df.select(
            F.lit(name).alias(name_column),
            F.col(first_key).cast("string").alias("k1"),
            second_key.cast("string").alias("k2"),
            F.col(count_column).alias("n"),
        )

    return reduce(
        DataFrame.union, (normalize_schema(*result) for result in results.items())
    )
