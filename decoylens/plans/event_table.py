"""Load, merge and compact Parquet tables of typed events, partitioned by event date."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.errors import ConfigurationError
from decoylens.functions.json_text import is_blank
from decoylens.functions.times import utc_date
from decoylens.operators.events import with_event_date
from decoylens.operators.parsing import parse_events, parse_lines
from decoylens.operators.shipments import (
    deduplicate_events,
    event_digest,
    find_new_events,
)
from decoylens.operators.skew import is_hot_key
from decoylens.schemas import (
    BINARY,
    DATE,
    EVENT_SCHEMA,
    INPUT_SCHEMAS,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from decoylens.session import overridden
from decoylens.sources import filesystem, tables
from decoylens.workspace import materialize, release

LINE_KEY = ["sensor", "shipped_at", "line_no"]

_TIME_SCHEMA = columns(ts=TIMESTAMP, event_date=DATE)
_LOADED_SCHEMA = concat_schemas(
    INPUT_SCHEMAS["log_lines"], EVENT_SCHEMA, _TIME_SCHEMA, columns(kind=STRING)
)
_STORED_SCHEMA = concat_schemas(INPUT_SCHEMAS["ssh_events"], _TIME_SCHEMA)
_STORED_WITH_DIGEST_SCHEMA = concat_schemas(_STORED_SCHEMA, columns(digest=BINARY))

_EVENTS, _QUARANTINE = "events", "quarantine"

# A task holds its range partition twice (partial and final aggregate), and a partition can be twice
# the mean size. Four range partitions per input split keep that total within the size of one split.
_RANGES_PER_SPLIT = 4
# Cap the split count by input bytes so that small files aren't split into even more files.
_MIN_SPLIT_BYTES = 4 * 2**20
# Keep one writer open per date partition to avoid a sort. Above this limit, Spark sorts instead.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def load_lines(lines: DataFrame, root: str) -> None:
    """Parse shipped lines into ``kind=events`` under ``root`` and quarantine malformed lines.

    Both outputs come from a single parse and write. Lines loaded by a previous or interrupted run
    are identified by shipment and line number and skipped before parsing.
    """
    spark = lines.sparkSession
    new_lines = lines.filter(~is_blank())
    if filesystem.exists(spark, root):
        min_shipped_at = lines.agg(F.min("shipped_at")).scalar()
        loaded = tables.read_table(spark, root, _LOADED_SCHEMA).filter(
            F.col("shipped_at") >= min_shipped_at
        )
        new_lines = new_lines.join(loaded, LINE_KEY, "left_anti")
    is_event = F.col("is_event")
    parsed = with_event_date(parse_lines(new_lines)).withColumns(
        {
            "kind": F.when(is_event, _EVENTS).otherwise(_QUARANTINE),
            "line": F.when(~is_event, F.col("line")),
        }
    )
    tables.append_rows(parsed.select(*_LOADED_SCHEMA.names), root, "kind", "event_date")


def read_loaded_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the events written by :func:`load_lines`, with their source shipment and line number."""
    loaded = tables.read_table(spark, root, _LOADED_SCHEMA).filter(
        F.col("kind") == _EVENTS
    )
    return loaded.select(*LINE_KEY, *EVENT_SCHEMA.names, *_TIME_SCHEMA.names)


def read_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines that :func:`load_lines` quarantined because they are not JSON objects."""
    quarantined = tables.read_table(spark, root, _LOADED_SCHEMA).filter(
        F.col("kind") == _QUARANTINE
    )
    return quarantined.select(*LINE_KEY, "line")


def create_event_table(events: DataFrame, table_path: str) -> None:
    """Create an event table from ``events`` without deduplicating them."""
    tables.create_table(_to_storage_schema(events), table_path, "event_date")


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read an event table, or return an empty DataFrame if it doesn't exist yet."""
    return tables.read_or_empty(spark, table_path, _STORED_SCHEMA)


def insert_missing(incoming: DataFrame, table_path: str) -> DataFrame:
    """Append distinct incoming events not yet in the table and return them as a scratch table.

    Duplicates share an event date, so digests are read only from the affected partitions. The
    table itself tracks what has been inserted, so an interrupted run is safe to retry.
    """
    deduplicated = materialize(
        _to_storage_schema(deduplicate_events(incoming)), "incoming"
    )
    if filesystem.exists(incoming.sparkSession, table_path):
        new_events = materialize(
            find_new_events(
                deduplicated, _read_existing_digests(deduplicated, table_path)
            ),
            "missing",
        )
        release(deduplicated)
    else:
        new_events = deduplicated
    tables.append_rows(
        new_events.select(*_STORED_WITH_DIGEST_SCHEMA.names), table_path, "event_date"
    )
    return new_events


def merge_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Insert new events from shipped or archived lines; return counts per sensor and ship date."""
    group_keys = ["sensor", "ship_date"]

    def count_rows(events: DataFrame, count_col: str) -> DataFrame:
        return materialize(
            events.groupBy(*group_keys).agg(F.count("*").alias(count_col)), count_col
        )

    existing_counts = count_rows(
        read_event_table(lines.sparkSession, table_path), "existing"
    )
    if "ship_date" not in lines.columns:
        lines = lines.withColumn("ship_date", utc_date("shipped_at"))
    new_events = insert_missing(parse_events(lines), table_path)
    counts = existing_counts.join(
        count_rows(new_events, "inserted"), group_keys, "full"
    ).fillna(0)
    release(new_events)
    return counts.withColumn("total", F.col("existing") + F.col("inserted"))


def compact(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Deduplicate ``source`` into ``target`` and return before and after row counts per date.

    The source is never modified, and any previous output stays readable until the new one is written.
    Each event records its number of ``copies`` and whether it was ``reshipped`` on a later date.
    """
    if filesystem.paths_overlap(spark, source, target):
        raise ConfigurationError(
            f"Compact {source} into a separate location, not {target}."
        )
    events = tables.read_input(spark, source, "ssh_events")
    deduplicated = _deduplicate_by_date(events)
    prepartitioned = tables.mark_prepartitioned(deduplicated, "event_date")
    with overridden(spark, _UNSORTED_WRITE_CONF):
        tables.replace_partitions(prepartitioned, target, "event_date")
    return (
        tables.read_table(spark, target, deduplicated.schema)
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.count_if("reshipped").alias("reshipped"),
        )
    )


def _deduplicate_by_date(events: DataFrame) -> DataFrame:
    """Deduplicate events and add their event date, with few dates in each Spark partition.

    Duplicates share a timestamp and ISO 8601 strings sort by date, so a single range shuffle
    co-locates both duplicates and dates. A minute too large for one partition may be one event
    repeated many times, so these hot keys are deduplicated map-side and rebalanced afterwards.
    """
    max_splits = math.ceil(filesystem.get_input_bytes(events) / _MIN_SPLIT_BYTES)
    num_partitions = _RANGES_PER_SPLIT * max(
        min(events.rdd.getNumPartitions(), max_splits), 1
    )
    minute = F.substring("timestamp", 1, len("yyyy-mm-ddThh:mm"))
    is_hot_minute = is_hot_key(events, minute, num_partitions)
    regular_events = deduplicate_events(
        events.filter(~is_hot_minute).repartitionByRange(num_partitions, "timestamp")
    )
    skewed_events = deduplicate_events(events.filter(is_hot_minute))
    return with_event_date(regular_events).union(
        with_event_date(skewed_events).hint("rebalance", "event_date")
    )


def _to_storage_schema(events: DataFrame) -> DataFrame:
    return with_event_date(events).select(
        *_STORED_SCHEMA.names, event_digest().alias("digest")
    )


def _read_existing_digests(incoming: DataFrame, table_path: str) -> DataFrame:
    stored_events = tables.read_table(
        incoming.sparkSession, table_path, _STORED_WITH_DIGEST_SCHEMA
    )
    affected_events = tables.read_affected_partitions(
        stored_events, incoming, "event_date"
    )
    # Other writers omit the digest. Parquet null counts let this scan skip files that have it.
    computed_digests = affected_events.filter(F.isnull("digest")).select(event_digest())
    return (
        affected_events.filter(F.isnotnull("digest"))
        .select("digest")
        .union(computed_digests)
    )
