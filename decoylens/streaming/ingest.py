"""Ingest new log files into the event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decoylens.functions.times import utc_date
from decoylens.operators.events import with_event_date
from decoylens.operators.parsing import parse_events
from decoylens.plans.event_table import insert_missing
from decoylens.streaming.target import StreamTarget
from decoylens.workspace import release


def ingest_lines(lines_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Parse and append events from new landing files, skipping blank and malformed lines."""
    ship_date = utc_date(F.timestamp_micros("shipment"))
    events_df = parse_events(
        lines_df.withColumn("ship_date", ship_date).drop("shipment")
    )
    return target.append(with_event_date(events_df), "event_date")


def deduplicate_events(events_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each distinct event once, regardless of how late its duplicates arrive.

    Unbounded lateness rules out a watermark, so Spark's built-in deduplication would keep a second
    copy of the full history in state. Instead, each batch is deduplicated against the target table,
    reading only the digests for the dates in that batch.
    """
    return target.each_batch(
        events_df, lambda batch_df, _: release(insert_missing(batch_df, target.table))
    )
