"""Streaming aggregations for the dashboard's timeline and country totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decoylens.functions.event_types import is_login
from decoylens.functions.times import utc_date
from decoylens.operators.events import filter_not_null, with_event_time
from decoylens.operators.hosts import filter_events_with_ip
from decoylens.operators.locations import filter_geolocated
from decoylens.operators.timeline import events_per_hour
from decoylens.schemas import LONG, STRING, TIMESTAMP, columns
from decoylens.sources.snapshots import SnapshotStore
from decoylens.streaming.target import StreamTarget
from decoylens.workspace import materialize

HOURLY_SCHEMA = columns(hour=TIMESTAMP, count=LONG)
COUNTRY_TOTALS_SCHEMA = columns(
    country=STRING, events=LONG, logins=LONG, last_seen=TIMESTAMP
)


def upsert_hourly_counts(events_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert the count for each hour with new events. State is limited to one counter per hour."""
    month = F.trunc(utc_date("hour"), "month")
    return target.upsert(
        events_per_hour(events_df).withColumn("month", month), ["hour"], "month"
    )


def update_country_totals(
    events_df: DataFrame, locations: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Incrementally update per-country totals using the geolocation of each event's IP address.

    Each batch is pre-aggregated by IP before the location join, so a high-volume host cannot skew
    it. Totals are committed with the batch ID as their version, so replays are not double-counted.
    """
    countries_df = filter_not_null(filter_geolocated(locations), "country").select(
        "ip", "country"
    )
    countries_df = materialize(countries_df, "countries")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = SnapshotStore(batch_df.sparkSession, target.table)
        version = store.version()
        if version >= batch_id:
            return
        ip_totals_df = batch_df.groupBy("ip").agg(
            F.count("*").alias("events"),
            F.count_if("is_login").alias("logins"),
            F.max("ts").alias("last_seen"),
        )
        partial_totals_df = ip_totals_df.join(countries_df, "ip").drop("ip")
        if version >= 0:
            partial_totals_df = partial_totals_df.unionByName(
                store.read("totals", COUNTRY_TOTALS_SCHEMA)
            )
        totals_df = partial_totals_df.groupBy("country").agg(
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
            F.max("last_seen").alias("last_seen"),
        )
        store.commit({"totals": totals_df}, version=batch_id)

    ip_events_df = with_event_time(filter_events_with_ip(events_df)).select(
        "ip", "ts", is_login().alias("is_login")
    )
    return target.each_batch(ip_events_df, merge_batch)


def read_country_totals(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return the country totals as of the last committed batch."""
    return SnapshotStore(spark, target.table).read("totals", COUNTRY_TOTALS_SCHEMA)
