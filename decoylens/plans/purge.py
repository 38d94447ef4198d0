"""Purge the operators' own test connections, including any real passwords entered in them."""

from collections.abc import Sequence
from functools import reduce
from ipaddress import IPv4Network
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decoylens.errors import ConfigurationError
from decoylens.functions.addresses import ipv4_to_long
from decoylens.functions.columns import any_true, prevent_inlining, total
from decoylens.operators.events import filter_not_null
from decoylens.operators.skew import lookup_join
from decoylens.plans import gold as gold_layer
from decoylens.plans.event_table import read_event_table
from decoylens.schemas import concat_schemas
from decoylens.sources import filesystem, tables
from decoylens.sources.published import GOLD_ATTACKERS, GOLD_FINDINGS, GOLD_IPS_GEO
from decoylens.workspace import materialize, release

PRIVATE_NETWORKS = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")

_SESSION_KEY = ("sensor", "session")

# Spark's partition value for rows with a null event date.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Staged rows for the rewritten partitions and the pending-commit marker, both hidden from readers.
_STAGED = "_purge/rows"
_MARKER = "_purge/pending.json"


def purge_networks(
    spark: SparkSession,
    table_path: str,
    gold: str,
    networks: Sequence[str] = PRIVATE_NETWORKS,
) -> DataFrame:
    """Delete the given networks' events from an event table and republish the gold layer.

    A row is deleted if its IP is in one of the ``networks``, or if its IP is null and it shares a
    sensor and session with such a row. Only affected partitions are rewritten. An interrupted purge
    must be rerun before anything else writes to the table. Published findings are truncated because
    they may contain deleted data. Returns original, deleted and remaining row counts per event date.
    """
    in_networks = _in_networks(F.col("number"), networks)
    _commit_staged_partitions(spark, tables.require_path(spark, "Table", table_path))
    events = _read_with_all_columns(spark, table_path)
    flagged_events = events.withColumn(
        "number", prevent_inlining(ipv4_to_long("src_ip"))
    )
    flagged_events = flagged_events.withColumn("by_address", in_networks)
    group_counts = materialize(
        _aggregate_purge_candidates(flagged_events), "row-groups"
    )
    sessions_to_purge = materialize(
        _find_sessions_to_purge(group_counts), "own-sessions"
    )
    counts = materialize(_count_by_date(group_counts, sessions_to_purge), "purged")
    release(group_counts)

    deleted_count = F.col("by_address") + F.col("by_session")
    affected_events = tables.read_affected_partitions(
        flagged_events, counts.filter(deleted_count > 0), "event_date"
    )
    retained_events = lookup_join(
        affected_events.filter(~F.col("by_address")),
        sessions_to_purge,
        _SESSION_KEY,
        "left",
    )
    retained_events = retained_events.filter(
        F.isnotnull("src_ip") | F.isnull("is_own")
    ).select(*events.columns)
    tables.save_table(retained_events, table_path, _STAGED)
    partition_value = F.coalesce(
        F.col("event_date").cast("string"), F.lit(_NULL_DATE_PARTITION)
    )
    emptied_partitions, expected_count = counts.agg(
        F.collect_list(F.when(F.col("rows_after") == 0, partition_value)),
        total("rows_after"),
    ).first()
    filesystem.write_marker(
        spark, filesystem.join(table_path, _MARKER), {"emptied": emptied_partitions}
    )
    _commit_staged_partitions(spark, table_path)

    stored_events = read_event_table(spark, table_path)
    actual_count = _republish(stored_events, gold)
    return (
        counts
        if actual_count == expected_count
        else _build_count_mismatch_report(counts, stored_events)
    )


def _aggregate_purge_candidates(flagged_events: DataFrame) -> DataFrame:
    """Count all rows by date in one pass, grouping by session only for purge candidates."""
    is_ip_null = F.isnull("src_ip")
    is_candidate = F.col("by_address") | is_ip_null
    session_cols = (
        F.when(is_candidate, F.col(name)).alias(name) for name in _SESSION_KEY
    )
    group_keys = (
        "event_date",
        "by_address",
        is_ip_null.alias("no_address"),
        *session_cols,
    )
    return flagged_events.groupBy(*group_keys).count()


def _find_sessions_to_purge(group_counts: DataFrame) -> DataFrame:
    """Return sessions that have both a row from the purged networks and a row with a null IP."""
    should_purge = any_true(F.col("by_address")) & any_true(F.col("no_address"))
    return (
        filter_not_null(group_counts, *_SESSION_KEY)
        .groupBy(*_SESSION_KEY)
        .agg(should_purge.alias("is_own"))
        .filter("is_own")
    )


def _count_by_date(group_counts: DataFrame, sessions_to_purge: DataFrame) -> DataFrame:
    row_count = F.col("count")
    return (
        lookup_join(group_counts, sessions_to_purge, _SESSION_KEY, "left")
        .groupBy("event_date")
        .agg(
            F.sum(row_count).alias("rows_before"),
            total(F.when(F.col("by_address"), row_count)).alias("by_address"),
            total(F.when(F.col("no_address") & F.col("is_own"), row_count)).alias(
                "by_session"
            ),
        )
        .withColumn(
            "rows_after",
            F.col("rows_before") - F.col("by_address") - F.col("by_session"),
        )
    )


def _build_count_mismatch_report(
    counts: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Replace the expected ``rows_after`` with actual counts to show which dates don't reconcile."""
    actual_counts = (
        stored_events.groupBy("event_date").count().toDF("date", "rows_after")
    )
    same_date = F.col("event_date").eqNullSafe(F.col("date"))
    return (
        counts.drop("rows_after")
        .join(actual_counts, same_date, "left")
        .drop("date")
        .fillna(0)
    )


def _read_with_all_columns(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table with its merged schema so that a rewrite preserves any extra columns."""
    events = read_event_table(spark, table_path)
    if not filesystem.get_input_bytes(events):
        return events
    if filesystem.exists(spark, filesystem.join(table_path, "_spark_metadata")):
        raise ConfigurationError(f"{table_path} belongs to a stream; compact it first.")
    if not filesystem.has_glob_match(
        spark, filesystem.join(table_path, "event_date=*")
    ):
        raise ConfigurationError(
            f"{table_path} is not stored by event date; compact it first."
        )
    merged_schema = spark.read.parquet(table_path, mergeSchema=True).schema
    extra_schema = StructType(
        [field for field in merged_schema if field.name not in events.columns]
    )
    return tables.read_table(
        spark, table_path, concat_schemas(events.schema, extra_schema)
    )


def _in_networks(ip_number: Column, networks: Sequence[str]) -> Column:
    try:
        cidr_blocks = [IPv4Network(network) for network in networks]
    except ValueError as error:
        raise ConfigurationError(
            f"Networks must be like 10.0.0.0/8: {error}"
        ) from error
    range_conditions = (
        ip_number.between(int(block[0]), int(block[-1])) for block in cidr_blocks
    )
    return ip_number.isNotNull() & reduce(or_, range_conditions, F.lit(False))


def _commit_staged_partitions(spark: SparkSession, table_path: str) -> None:
    """Overwrite date partitions with the rows staged by a purge. Idempotent, but not atomic."""
    marker_path = filesystem.join(table_path, _MARKER)
    if pending := filesystem.read_marker(spark, marker_path):
        retained_events = spark.read.parquet(filesystem.join(table_path, _STAGED))
        tables.replace_partitions(retained_events, table_path, "event_date")
        for date in pending["emptied"]:
            tables.save_table(
                retained_events.drop("event_date").limit(0),
                table_path,
                f"event_date={date}",
            )
        filesystem.write_marker(spark, marker_path, {})


def _republish(events: DataFrame, gold: str) -> int:
    """Republish the gold layer and return its total event count."""
    spark = events.sparkSession
    for table in (GOLD_FINDINGS, GOLD_ATTACKERS):
        if table.exists(spark, gold):
            table.write(tables.empty(spark, table.schema), gold)
    locations = (
        GOLD_IPS_GEO.read(spark, gold) if GOLD_IPS_GEO.exists(spark, gold) else None
    )
    report = gold_layer.release_gold(events, gold, locations)
    return report.filter(F.col("gold") == "stats").first()["events"]
