"""IP geolocation from the stored responses of a lookup service.

A *location table* has one row per ``ip`` with the six location fields. They are null unless the
latest lookup succeeded, so a later failure overrides an earlier success.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from decoylens.functions import json_text
from decoylens.functions.columns import prevent_inlining
from decoylens.functions.times import HOUR, period_start, utc_date, utc_hour
from decoylens.operators.events import filter_not_null, filter_valid_timestamps
from decoylens.operators.parsing import with_parsed_json
from decoylens.operators.rankings import rank_order
from decoylens.operators.skew import (
    with_sequential_id,
    lookup_join,
    materialize_with_stats,
    with_running_aggregates,
)
from decoylens.schemas import LOCATION_FIELDS, STRING, VARIANT, columns
from decoylens.workspace import materialize

# The service's status for a successful lookup, and its JSON key for each of our string columns.
SUCCESS = "success"
_TEXT_KEYS = {
    "ip": "query",
    "status": "status",
    "country": "country",
    "country_code": "countryCode",
    "isp": "isp",
    "asn": "as",
}


def get_latest_locations(lookups: DataFrame) -> DataFrame:
    """Build a location table from the latest lookup for each IP."""
    return _get_latest_per_ip(lookups, "lookup_id")


def parse_response_locations(responses: DataFrame) -> DataFrame:
    """Build a location table from stored response bodies, each a JSON array of lookup results.

    Non-object elements are skipped. If a result has duplicate keys, the last value is used.
    """
    result_schema = columns(
        **dict.fromkeys(_TEXT_KEYS.values(), STRING), lat=VARIANT, lon=VARIANT
    )
    # An object and its string-encoded form parse identically; mask escapes to tell them apart.
    masked_elements = F.from_json(
        F.regexp_replace("body", r"\\.", "_"), ArrayType(STRING)
    )
    escape_free_elements = F.when(
        F.col("body").contains("\\"), masked_elements
    ).otherwise(F.col("texts"))
    elements = F.arrays_zip("texts", escape_free_elements.alias("outlines"))
    result = F.col("answer")
    lookup_results = (
        filter_not_null(_parse_response_bodies(responses), "texts")
        .select(
            "fetched_at",
            "request_id",
            F.posexplode(elements).alias("position", "element"),
        )
        .filter(F.col("element.outlines").rlike(r'\A\{\s*"'))
        .withColumn(
            "answer", prevent_inlining(F.from_json("element.texts", result_schema))
        )
        .withColumns({name: result[key] for name, key in _TEXT_KEYS.items()})
        .withColumns(
            {key: json_text.json_number(result[key]) for key in ("lat", "lon")}
        )
    )
    return _get_latest_per_ip(
        filter_not_null(lookup_results, "ip"), "request_id", "position"
    )


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return the stored responses whose body is not a single complete JSON array."""
    return (
        _parse_response_bodies(responses)
        .filter(F.isnull("texts"))
        .select(*responses.columns)
    )


def build_lookup_requests(
    ip_counts: DataFrame, locations: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Build batched requests for the IPs in an ``ip, count`` table that lack a successful lookup.

    Each ``body`` is a JSON array of up to ``batch_size`` IPs. The service is rate-limited, so all
    batches but the last are full, and the most active IPs get the lowest ``request`` numbers.
    """
    unresolved_ips = ip_counts.join(
        locations.filter(F.col("succeeded")), "ip", "left_anti"
    )
    return (
        with_sequential_id(unresolved_ips, "place", *rank_order("count", ["ip"]))
        .groupBy(F.ceil(F.col("place") / batch_size).alias("request"))
        .agg(
            F.count("*").alias("ips"),
            F.sum("count").alias("events"),
            F.to_json(
                F.sort_array(F.collect_list(F.struct("place", "ip")))["ip"]
            ).alias("body"),
        )
    )


def enrich_with_locations(ips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the location fields to a table with one row per ``ip``; unmatched IPs get nulls."""
    return ips.join(locations.select("ip", *LOCATION_FIELDS), "ip", "left")


def filter_geolocated(df: DataFrame) -> DataFrame:
    """Keep rows that have both coordinates and can be plotted on a map."""
    return filter_not_null(df, "lat", "lon")


def build_location_history(lookups: DataFrame, bucket_micros: int = HOUR) -> DataFrame:
    """Build each IP's country and ASN history as contiguous validity periods (SCD Type 2).

    Periods are first merged within time buckets. Only a bucket's first and last periods can extend
    into another bucket, so only those are merged in the per-IP window partition.
    """
    observations = (
        _filter_successful_lookups(lookups)
        .groupBy("ip", F.col("fetched_at").alias("valid_from"))
        .agg(F.max_by(F.struct("country", "asn"), "lookup_id").alias("place"))
        .withColumns(
            {
                "valid_to": F.lit(None).cast("timestamp"),
                "lookups": F.lit(1),
                "scope": period_start("valid_from", bucket_micros),
            }
        )
    )
    is_interior = (F.col("number") > 1) & F.isnotnull("valid_to")
    partial_periods = _merge_adjacent_periods(observations).withColumn(
        "scope", F.when(is_interior, F.col("scope"))
    )
    return _merge_adjacent_periods(partial_periods).select(
        "ip", "valid_from", "valid_to", "place.*", "lookups"
    )


def aggregate_traffic_by_country_asof(
    events: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count events and distinct IPs per day and country, using the country known at event time.

    The as-of join unions lookups with events and forward-fills the latest lookup, so an event never
    matches more than one. Exact timestamps matter only in hours when the IP was looked up; its
    events in all other hours are pre-aggregated.
    """
    country_lookups = materialize_with_stats(
        _filter_successful_lookups(lookups)
        .groupBy("ip", "fetched_at")
        .agg(F.max_by("country", "lookup_id").alias("country")),
        "answers",
    )
    lookup_times = country_lookups.select(
        "ip", "fetched_at", F.col("fetched_at").alias("ts")
    )
    lookup_hours = lookup_times.groupBy("ip", utc_hour().alias("hour")).agg(
        F.min("ts").alias("from")
    )
    event_times = filter_valid_timestamps(events).select(
        F.col("src_ip").alias("ip"), "ts", utc_hour().alias("hour")
    )
    asof_ts = F.when(F.col("ts") >= F.col("from"), F.col("ts")).otherwise(F.col("hour"))
    event_counts = (
        lookup_join(event_times, lookup_hours, ["ip", "hour"], "left")
        .groupBy("ip", asof_ts.alias("ts"))
        .agg(F.count("*").alias("events"))
    )
    timeline = materialize(event_counts, "arrivals").unionByName(
        lookup_times, allowMissingColumns=True
    )
    return (
        filter_not_null(
            with_running_aggregates(timeline, ["ip"], {"fetched_at": F.max}), "events"
        )
        .groupBy("ip", "fetched_at", utc_date().alias("day"))
        .agg(F.sum("events").alias("events"))
        .join(country_lookups, ["ip", "fetched_at"], "left")
        .groupBy("day", "country")
        .agg(F.sum("events").alias("events"), F.count_distinct("ip").alias("ips"))
    )


def _filter_successful_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.filter(F.col("status") == SUCCESS)


def _parse_response_bodies(responses: DataFrame) -> DataFrame:
    return with_parsed_json(responses, "texts", "body", ArrayType(STRING))


def _get_latest_per_ip(lookups: DataFrame, *tiebreak_cols: str) -> DataFrame:
    location = F.when(F.col("status") == SUCCESS, F.struct(*LOCATION_FIELDS))
    return (
        lookups.groupBy("ip")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max_by(location, F.struct("fetched_at", *tiebreak_cols)).alias(
                "location"
            ),
        )
        .select(
            "ip", "fetched_at", "location.*", F.isnotnull("location").alias("succeeded")
        )
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Per scope, merge each open period with the next if locations match; close all but the last."""
    scope_window = Window.partitionBy("ip", "scope").orderBy("valid_from")
    open_location = F.when(F.isnull("valid_to"), F.col("place"))
    is_new_period = ~F.lag(open_location).over(scope_window).eqNullSafe(F.col("place"))
    return (
        periods.withColumn("starts", is_new_period)
        .withColumn("number", F.count_if("starts").over(scope_window))
        .groupBy("ip", "scope", "number", "place")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("lookups").alias("lookups"),
        )
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(scope_window))
        )
    )
