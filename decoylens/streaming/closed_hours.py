"""Hourly event counts, appended once each hourly window is finalized.

Spark's built-in watermark depends on file read order and starts at the Unix epoch. This module
advances its own watermark using only events shipped no later than any unprocessed file. A backlog
can therefore be processed in bounded batches, in any file order, with the same result as processing
it in ship date order.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decoylens.functions.times import HOUR, add_micros, utc_date, utc_hour
from decoylens.operators.events import filter_not_null, with_event_time
from decoylens.schemas import DATE, INPUT_SCHEMAS, LONG, STRING, TIMESTAMP, columns
from decoylens.sources import filesystem, tables
from decoylens.sources.snapshots import SnapshotStore
from decoylens.streaming.ledger import BatchStore
from decoylens.streaming.target import StreamTarget
from decoylens.workspace import materialize, release

_EVENTS_SCHEMA = INPUT_SCHEMAS["ssh_events"]

# Processed files, running counts for open hours, and the watermark (the earliest open hour).
_STATE_SCHEMAS = {
    "files": columns(file=STRING),
    "open": columns(ship_date=DATE, hour=TIMESTAMP, count=LONG),
    "frontier": columns(hour=TIMESTAMP),
}


def append_closed_hours(
    spark: SparkSession,
    events: str,
    target: StreamTarget,
    lateness_hours: int = 48,
    max_files: int = 10_000,
) -> StreamingQuery:
    """Append each hour's count and evict it from state when the hour closes.

    An hour closes once an event at least ``lateness_hours`` past its end arrives. Late events for
    a closed hour are dropped. ``events`` is the path of the event table to stream from.
    """
    stream_df = tables.stream_table(spark, events, _EVENTS_SCHEMA, max_files).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("landed"),
        "ship_date",
        "timestamp",
    )
    return target.each_batch(
        stream_df, partial(_process_batch, events, target, lateness_hours)
    )


def read_open_hours(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return the running ``hour, count`` for each hour that is still open."""
    counts_df = _get_state_store(spark, target).read("open", _STATE_SCHEMAS["open"])
    return counts_df.groupBy("hour").agg(F.sum("count").alias("count"))


def _get_state_store(spark: SparkSession, target: StreamTarget) -> SnapshotStore:
    return SnapshotStore(spark, filesystem.join(target.checkpoint, "hours"))


def _process_batch(
    events: str,
    target: StreamTarget,
    lateness_hours: int,
    batch: DataFrame,
    number: int,
) -> None:
    spark, hour = batch.sparkSession, F.col("hour")
    store = _get_state_store(spark, target)
    version = store.version()
    if version >= number:
        return
    state = {
        name: store.read(name, schema) if version >= 0 else tables.empty(spark, schema)
        for name, schema in _STATE_SCHEMAS.items()
    }
    batch_counts_df = with_event_time(batch).groupBy(
        "file", "landed", "ship_date", utc_hour().alias("hour")
    )
    batch_counts_df = materialize(batch_counts_df.count(), "batch")
    processed_files_df = state["files"].union(batch_counts_df.select("file").distinct())
    on_time_df = filter_not_null(batch_counts_df, "hour").filter(
        hour >= F.coalesce(state["frontier"].scalar(), hour)
    )
    pending_df = state["open"].union(on_time_df.select(*_STATE_SCHEMAS["open"].names))

    can_advance_watermark = F.col("ship_date") <= F.coalesce(
        _earliest_unread_date(events, batch_counts_df, processed_files_df), "ship_date"
    )
    candidate_watermarks_df = pending_df.filter(can_advance_watermark).select(
        add_micros(hour, -lateness_hours * HOUR)
    )
    watermark_df = materialize(
        state["frontier"].union(candidate_watermarks_df).agg(F.max(hour).alias("hour")),
        "hour",
    )
    is_closed = F.coalesce(hour < watermark_df.scalar(), F.lit(False))

    total_count = F.sum("count").alias("count")
    closed_df = pending_df.filter(is_closed).groupBy("hour").agg(total_count)
    BatchStore(target.table, "year").record(
        closed_df.withColumn("year", F.year(utc_date(hour))), number
    )
    open_df = (
        pending_df.filter(~is_closed).groupBy("ship_date", "hour").agg(total_count)
    )
    store.commit(
        {"files": processed_files_df, "open": open_df, "frontier": watermark_df},
        version=number,
    )
    release(batch_counts_df, watermark_df)


def _earliest_unread_date(
    events: str, batch_counts_df: DataFrame, processed_files_df: DataFrame
) -> Column:
    """Return the earliest ship date in unprocessed files. Assumes files are read oldest first."""
    max_mtime_micros = batch_counts_df.agg(F.unix_micros(F.max("landed"))).first()[0]
    return (
        tables.read_table(batch_counts_df.sparkSession, events, _EVENTS_SCHEMA)
        .filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_micros(F.lit(max_mtime_micros or 0))
        )
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.min("ship_date").alias("ship_date"))
        .join(processed_files_df, "file", "anti")
        .agg(F.min("ship_date"))
        .scalar()
    )
