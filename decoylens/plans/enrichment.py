"""Enrich the gold IP table with geolocation data and maintain the location cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.operators import geography, locations
from decoylens.operators.address_blocks import locate_in_ranges
from decoylens.operators.rankings import row_count
from decoylens.schemas import (
    INPUT_SCHEMAS,
    LOCATION_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from decoylens.sources import filesystem, tables
from decoylens.sources.published import GOLD_IPS, GOLD_IPS_GEO, staged
from decoylens.sources.snapshots import SnapshotStore

_LOOKUP_RESULT_SCHEMA = concat_schemas(columns(fetched_at=TIMESTAMP), LOCATION_SCHEMA)
_CACHE_SCHEMA = concat_schemas(
    columns(ip=STRING), _LOOKUP_RESULT_SCHEMA, columns(change=STRING)
)
_RESPONSES_SCHEMA = INPUT_SCHEMAS["geo_batches"]


def enrich_gold(spark: SparkSession, gold: str, responses: str) -> dict[str, DataFrame]:
    """Publish ``gold_ips_geo`` from ``gold_ips`` and a Parquet table of saved responses.

    Saves three reports under ``reports`` and returns them: geolocated and unresolved IP counts,
    top countries by event count, and malformed responses.
    """
    ips = _read_gold_ips(spark, gold)
    saved_responses = tables.read_input(spark, responses, "geo_batches")
    enriched_ips = locations.enrich_with_locations(
        ips, locations.parse_response_locations(saved_responses)
    )
    return _publish_enrichment(
        ips,
        enriched_ips,
        gold,
        unreadable_responses=locations.unreadable_responses(saved_responses),
    )


def enrich_gold_offline(
    spark: SparkSession, gold: str, ranges: str
) -> dict[str, DataFrame]:
    """Like :func:`enrich_gold`, but use a Parquet IP range database instead of a lookup service."""
    ips = _read_gold_ips(spark, gold)
    geo_ranges = tables.read_input(spark, ranges, "geo_ranges")
    return _publish_enrichment(
        ips, locate_in_ranges(ips, geo_ranges).drop("range_id"), gold
    )


def _read_gold_ips(spark: SparkSession, gold: str) -> DataFrame:
    GOLD_IPS.check_header(spark, gold)
    return GOLD_IPS.read(spark, gold)


def _publish_enrichment(
    ips: DataFrame, enriched_ips: DataFrame, gold: str, **reports: DataFrame
) -> dict[str, DataFrame]:
    spark = ips.sparkSession
    with staged(spark, gold, [GOLD_IPS_GEO]) as staging_path:
        GOLD_IPS_GEO.write(locations.filter_geolocated(enriched_ips), staging_path)
    geo = GOLD_IPS_GEO.read(spark, gold)
    geolocated_count = geo.agg(F.count("*").alias("placed"))
    reports["placement"] = geolocated_count.withColumn(
        "unresolved", row_count(ips) - F.col("placed")
    )
    reports["top_countries"] = geography.top_countries(geo)
    return tables.save_tables(spark, reports, filesystem.join(gold, "reports"))


class LocationCache:
    """Persistent cache of the best known location per IP, with malformed responses quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = SnapshotStore(spark, path)

    def start(self, lookups: DataFrame) -> None:
        """Fill the cache with each address's latest lookup, unless it already exists."""
        if self._store.version() < 0:
            cache = locations.get_latest_locations(lookups).withColumn(
                "change", F.lit("inserted")
            )
            empty_quarantine = tables.empty(lookups.sparkSession, _RESPONSES_SCHEMA)
            self._store.commit(
                {
                    "locations": cache.select(*_CACHE_SCHEMA.names),
                    "quarantine": empty_quarantine,
                }
            )

    def upsert(self, responses: DataFrame) -> None:
        """Upsert the latest lookup result per IP, unless the cached result was fetched later."""
        lookup_result = F.struct(*_LOOKUP_RESULT_SCHEMA.names)
        cached = self.read().select("ip", lookup_result.alias("old"))
        incoming = locations.parse_response_locations(responses).select(
            "ip", lookup_result.alias("new")
        )
        change_type = (
            F.when(F.isnull("old"), "inserted")
            .when(F.col("new.fetched_at") >= F.col("old.fetched_at"), "replaced")
            .otherwise("kept")
        )
        latest_result = F.when(F.col("change") == "kept", F.col("old")).otherwise(
            F.col("new")
        )
        cache = (
            cached.join(incoming, "ip", "full")
            .withColumn("change", change_type)
            .withColumn("winner", latest_result)
            .select("ip", "winner.*", "change")
        )
        malformed = locations.unreadable_responses(responses).select(
            *_RESPONSES_SCHEMA.names
        )
        quarantine = self.quarantined().union(malformed).distinct()
        self._store.commit({"locations": cache, "quarantine": quarantine})

    def read(self) -> DataFrame:
        """Return the cached locations, each with the ``change`` made by the latest upsert."""
        return self._store.read("locations", _CACHE_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return all responses received so far whose body was not a complete JSON array."""
        return self._store.read("quarantine", _RESPONSES_SCHEMA)
