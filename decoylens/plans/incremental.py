"""Aggregates that are updated incrementally instead of being fully recomputed."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decoylens.functions.columns import total
from decoylens.functions.times import utc_date
from decoylens.operators import sketches
from decoylens.operators.events import with_event_date
from decoylens.operators.hosts import aggregate_ip_totals
from decoylens.operators.parsing import parse_events
from decoylens.operators.shipments import (
    get_latest_shipments,
    filter_lines_by_shipments,
)
from decoylens.operators.skew import lookup_join
from decoylens.operators.timeline import count_hourly_arrivals
from decoylens.schemas import (
    BINARY,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from decoylens.sources import filesystem, tables
from decoylens.sources.snapshots import SnapshotStore
from decoylens.workspace import materialize, release

_COUNTS_SCHEMA = columns(
    ip=STRING, count=LONG, first_seen=TIMESTAMP, last_seen=TIMESTAMP
)
_TOTALS_SCHEMA = concat_schemas(_COUNTS_SCHEMA, columns(starting_count=LONG))
_PARTIAL_TOTALS_SCHEMA = concat_schemas(
    _TOTALS_SCHEMA, columns(sensor=STRING, shipped_at=TIMESTAMP, version=LONG)
)
_APPLIED_SHIPMENTS_SCHEMA = columns(sensor=STRING, ship_date=DATE, shipped_at=TIMESTAMP)
_HOURLY_SCHEMA = columns(
    hour=TIMESTAMP, first_count=LONG, late=LONG, count=LONG, event_date=DATE
)
_SKETCHES_SCHEMA = columns(ip_sketch=BINARY, session_sketch=BINARY, day=DATE)


class IncrementalIpTotals:
    """Event totals per IP, updated incrementally for one or more ship dates at a time.

    The totals and the list of applied shipments are committed together, so each date is counted
    exactly once even if a run is interrupted or retried. Partial totals are also stored per
    shipment, so that a later shipment for the same date can replace an earlier one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = SnapshotStore(spark, path)
        self._shares = filesystem.join(path, "shares")

    def start(self, events: DataFrame) -> None:
        """Store the totals of the events so far, unless the table already exists."""
        if self._store.version() < 0:
            totals = aggregate_ip_totals(events).withColumn(
                "starting_count", F.col("count")
            )
            empty_shipments = tables.empty(
                events.sparkSession, _APPLIED_SHIPMENTS_SCHEMA
            )
            self._store.commit(
                {"totals": self._keep_shares(totals), "applied": empty_shipments}
            )

    def apply(self, lines: DataFrame) -> list[date]:
        """Apply the latest shipment per sensor and ship date, and return the affected dates.

        Shipments may arrive late or be resent. A newer shipment replaces the applied one, and an
        older one is ignored. Historical events are not reread in either case.
        """
        join_keys = ["sensor", "ship_date"]
        applied = self.applied()
        pending = materialize(
            get_latest_shipments(lines)
            .join(
                applied.withColumnRenamed("shipped_at", "replaces"), join_keys, "left"
            )
            .filter(F.isnull("replaces") | (F.col("replaces") < F.col("shipped_at"))),
            "pending",
        )
        replacement_counts = dict(
            pending.groupBy("ship_date").agg(F.count("replaces")).collect()
        )
        affected_dates = sorted(replacement_counts)
        if not affected_dates:
            return affected_dates
        # A plain comparison allows predicate pushdown, so the scan skips older shipments.
        is_recent = F.col("shipped_at") >= datetime.combine(
            affected_dates[0], time(), UTC
        )
        events = parse_events(
            filter_lines_by_shipments(lines.filter(is_recent), pending),
            ["src_ip", "timestamp"],
        )
        new_partials = self._keep_shares(
            aggregate_ip_totals(events, "sensor", "shipped_at")
        )

        retained_shipments = applied.join(pending, join_keys, "anti")
        totals = self._store.read("totals", _TOTALS_SCHEMA)
        if any(replacement_counts.values()):
            replaced_shipments = pending.select(
                "sensor", F.col("replaces").alias("shipped_at")
            )
            totals = self._without(totals, replaced_shipments, retained_shipments)
        totals = _merge_partial_totals(
            totals.unionByName(new_partials, allowMissingColumns=True)
        )
        self._store.commit(
            {
                "totals": totals,
                "applied": retained_shipments.union(pending.drop("replaces")),
            }
        )
        release(pending)
        return affected_dates

    def applied(self) -> DataFrame:
        """Return the shipments included in the totals, one per sensor and ship date."""
        return self._store.read("applied", _APPLIED_SHIPMENTS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the totals, each with its ``change`` since the table was initialised."""
        change_type = (
            F.when(F.col("starting_count") == 0, "inserted")
            .when(F.col("starting_count") == F.col("count"), "unchanged")
            .otherwise("updated")
        )
        totals = self._store.read("totals", _TOTALS_SCHEMA)
        return totals.withColumn("change", change_type).drop("starting_count")

    def _keep_shares(self, partials: DataFrame) -> DataFrame:
        """Save partial totals for the next commit, overwriting any left by an interrupted run."""
        return tables.save_table(
            partials, self._shares, f"version={self._store.version() + 1}"
        )

    def _without(
        self,
        totals: DataFrame,
        replaced_shipments: DataFrame,
        retained_shipments: DataFrame,
    ) -> DataFrame:
        """Swap affected IPs' totals for their remaining partials, as min/max can't be subtracted."""
        partials = tables.read_table(
            totals.sparkSession, self._shares, _PARTIAL_TOTALS_SCHEMA
        )
        affected_ips = materialize(
            filter_lines_by_shipments(partials, replaced_shipments)
            .select("ip")
            .distinct(),
            "concerned",
        )
        affected_partials = lookup_join(partials, affected_ips, ["ip"], "semi")
        remaining = affected_partials.filter(F.col("version") == 0).unionByName(
            filter_lines_by_shipments(affected_partials, retained_shipments)
        )
        return totals.join(affected_ips, "ip", "anti").unionByName(
            remaining.select(*_TOTALS_SCHEMA.names)
        )


def publish_hourly(events: DataFrame, table_path: str) -> None:
    """Publish hourly counts, overwriting the partitions for the event dates in ``events``."""
    tables.replace_partitions(_count_hourly_with_date(events), table_path, "event_date")


def backfill_hourly(
    events: DataFrame, table_path: str, shipped_since: date | None = None
) -> None:
    """Overwrite only the date partitions that have late-arriving events.

    If ``shipped_since`` is given, dates with no events shipped on or after it are skipped.
    Each date is recomputed from ``events`` rather than incremented, so the backfill is
    idempotent and safe to retry after an interruption.
    """
    if shipped_since:
        events = with_event_date(events)
        recent_events = events.filter(F.col("ship_date") >= shipped_since)
        events = tables.read_affected_partitions(events, recent_events, "event_date")
    daily_late_count = F.sum("late").over(Window.partitionBy("event_date"))
    hourly_counts = _count_hourly_with_date(events).withColumn(
        "stale", daily_late_count > 0
    )
    tables.replace_partitions(
        hourly_counts.filter(F.col("stale")).drop("stale"), table_path, "event_date"
    )


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the published hourly counts as ``hour, first_count, late, count``."""
    return tables.read_table(spark, table_path, _HOURLY_SCHEMA).drop("event_date")


def store_daily_sketches(events: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the sketches for the days in ``events`` and return all stored sketches."""
    tables.replace_partitions(sketches.build_daily_sketches(events), table_path, "day")
    return tables.read_table(events.sparkSession, table_path, _SKETCHES_SCHEMA)


def _merge_partial_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("ip").agg(
        F.sum("count").alias("count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        total("starting_count").alias("starting_count"),
    )


def _count_hourly_with_date(events: DataFrame) -> DataFrame:
    return count_hourly_arrivals(events).withColumn("event_date", utc_date("hour"))
