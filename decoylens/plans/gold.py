"""Build and publish the gold layer: small aggregate tables for the dashboard and other consumers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.errors import TableContractError
from decoylens.functions.columns import total
from decoylens.operators import findings, geography, hosts, rankings, tallies, timeline
from decoylens.operators.events import CREDENTIAL_COLUMNS
from decoylens.operators.locations import (
    get_latest_locations,
    enrich_with_locations,
    filter_geolocated,
)
from decoylens.operators.parsing import parse_events
from decoylens.operators.techniques import Rule
from decoylens.sources import raw_logs
from decoylens.sources.published import (
    GOLD_ATTACKERS,
    GOLD_COMMANDS,
    GOLD_CREDENTIALS,
    GOLD_FINDINGS,
    GOLD_HOURLY,
    GOLD_IPS,
    GOLD_IPS_GEO,
    GOLD_STATS,
    PublishedDataset,
    staged,
)
from decoylens.sources.summaries import summarise_by_date
from decoylens.workspace import materialize, release, run_concurrently

# Maximum number of rows in the published credential and command rankings.
RANKING_LIMIT = 25

_GOLD_FIELDS = (
    "eventid",
    "timestamp",
    "src_ip",
    "session",
    "username",
    "password",
    "input",
)

EVENT_TABLES = (GOLD_IPS, GOLD_CREDENTIALS, GOLD_COMMANDS, GOLD_HOURLY, GOLD_STATS)

# The event count column of each table.
_EVENT_COUNT_COLUMNS = {
    GOLD_IPS: "count",
    GOLD_CREDENTIALS: "tries",
    GOLD_COMMANDS: "n",
    GOLD_HOURLY: "count",
    GOLD_STATS: "total_events",
    GOLD_IPS_GEO: "count",
}


def build_gold(
    spark: SparkSession, logs_path: str, gold: str, locations: DataFrame | None = None
) -> DataFrame:
    """Parse the JSON Lines files under ``logs_path`` once and publish with :func:`release_gold`."""
    events = parse_events(raw_logs.read_lines(spark, logs_path), _GOLD_FIELDS)
    return release_gold(events, gold, locations)


def refresh_gold(spark: SparkSession, archive_path: str, gold: str) -> DataFrame:
    """Like :func:`build_gold` on an archive, but parse only dates changed since the last run."""

    def aggregate_by_date(lines: DataFrame) -> DataFrame:
        return tallies.aggregate_event_counts(
            parse_events(lines, _GOLD_FIELDS), "ship_date"
        )

    return _release_from_aggregates(
        summarise_by_date(spark, archive_path, "tallies", aggregate_by_date), gold
    )


def release_gold(
    events: DataFrame, gold: str, locations: DataFrame | None = None
) -> DataFrame:
    """Replace the whole gold layer at once, including geolocated IPs if ``locations`` is given.

    The staged files are read back and validated before they become visible to readers. Returns the
    validation report: each ``gold`` table with its counts of ``rows`` and ``events``.
    """
    aggregates = materialize(tallies.aggregate_event_counts(events), "tallies")
    report = _release_from_aggregates(aggregates, gold, locations)
    release(aggregates)
    return report


def publish_gold(
    events: DataFrame,
    gold: str,
    gold_tables: Sequence[PublishedDataset] = EVENT_TABLES,
    locations: DataFrame | None = None,
) -> None:
    """Replace only ``gold_tables``, in one release. ``GOLD_IPS_GEO`` requires ``locations``."""
    with staged(events.sparkSession, gold, gold_tables) as staging_path:
        _write_tables(
            events.sparkSession,
            _build_table_contents(events, gold_tables, locations),
            staging_path,
        )


def publish_findings(
    events: DataFrame, lookups: DataFrame, rules: Sequence[Rule], gold: str
) -> None:
    """Replace the dashboard's findings and top attackers tables in one release."""
    findings_df = findings.findings(events, get_latest_locations(lookups), rules)
    contents = {
        GOLD_FINDINGS: findings_df.withColumn("labels", F.to_json("labels")),
        GOLD_ATTACKERS: hosts.top_attackers(events, lookups),
    }
    with staged(events.sparkSession, gold, contents) as staging_path:
        _write_tables(events.sparkSession, contents, staging_path)


def _release_from_aggregates(
    aggregates: DataFrame, gold: str, locations: DataFrame | None = None
) -> DataFrame:
    spark = aggregates.sparkSession
    ips = tallies.get_counts_by_key(aggregates, "src_ip").toDF(*GOLD_IPS.schema.names)
    contents = {
        GOLD_IPS: ips,
        GOLD_CREDENTIALS: tallies.most_common(
            aggregates, *CREDENTIAL_COLUMNS, n=RANKING_LIMIT
        ),
        GOLD_COMMANDS: tallies.most_common(aggregates, "input", n=RANKING_LIMIT),
        GOLD_HOURLY: tallies.get_counts_by_key(aggregates, "hour"),
        GOLD_STATS: tallies.compute_headline_stats(aggregates),
    }
    if locations is not None:
        contents[GOLD_IPS_GEO] = filter_geolocated(
            enrich_with_locations(ips, locations)
        )
    renamed_contents = {
        table: df.toDF(*table.schema.names) for table, df in contents.items()
    }
    with staged(spark, gold, renamed_contents) as staging_path:
        _write_tables(spark, renamed_contents, staging_path)
        return _validate_table_counts(spark, staging_path, renamed_contents)


def _build_table_contents(
    events: DataFrame,
    gold_tables: Iterable[PublishedDataset],
    locations: DataFrame | None,
) -> dict[PublishedDataset, DataFrame]:
    """Build each table. A null key or invalid time excludes an event from the affected table only."""
    builders = {
        GOLD_IPS: rankings.events_per_ip,
        GOLD_CREDENTIALS: partial(
            rankings.top_credentials, n=RANKING_LIMIT, drop_null_keys=True
        ),
        GOLD_COMMANDS: partial(
            rankings.top_commands, n=RANKING_LIMIT, drop_null_keys=True
        ),
        GOLD_HOURLY: timeline.events_per_hour,
        GOLD_STATS: rankings.headline_stats,
        GOLD_IPS_GEO: partial(geography.placed_addresses, locations=locations),
    }
    return {
        table: builders[table](events).toDF(*table.schema.names)
        for table in gold_tables
    }


def _write_tables(
    spark: SparkSession, contents: Mapping[PublishedDataset, DataFrame], folder: str
) -> None:
    run_concurrently(
        spark, (partial(table.write, df, folder) for table, df in contents.items())
    )


def _validate_table_counts(
    spark: SparkSession, folder: str, gold_tables: Iterable[PublishedDataset]
) -> DataFrame:
    """Return each table's counts; raise if they are unreadable or its events exceed the total."""

    def count_rows_and_events(table: PublishedDataset) -> tuple[str, int, int]:
        counts = table.read(spark, folder).agg(
            F.count("*"), total(_EVENT_COUNT_COLUMNS[table])
        )
        return table.name.removeprefix("gold_"), *counts.collect()[0]

    report = run_concurrently(
        spark, (partial(count_rows_and_events, table) for table in gold_tables)
    )
    event_counts = {name: event_count for name, _, event_count in report}
    for name, event_count in event_counts.items():
        if event_count > event_counts["stats"]:
            raise TableContractError(
                f"gold_{name} covers {event_count} of {event_counts['stats']} events"
            )
    rows = F.array(*(F.struct(*map(F.lit, row)) for row in report))
    typed_rows = rows.cast("array<struct<gold: string, rows: long, events: long>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))
