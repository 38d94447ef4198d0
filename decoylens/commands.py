"""Jobs for SSH honeypot logs that take paths and return DataFrames to print.

``lines`` and ``events`` are Parquet tables of shipped log lines and events, ``logs`` is a JSON
Lines file, glob or directory, and ``data_dir`` is a directory containing all input tables.
"""

from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from decoylens.errors import ConfigurationError
from decoylens.operators.locations import parse_response_locations
from decoylens.operators.parsing import parse_events
from decoylens.operators.techniques import DEFAULT_RULES
from decoylens.plans import (
    enrichment,
    event_table,
    exploration,
    exports,
    incremental,
    learning,
    shipping,
    validation,
)
from decoylens.plans import gold as gold_layer
from decoylens.plans.dashboard import Dashboard
from decoylens.plans.purge import PRIVATE_NETWORKS, purge_networks
from decoylens.plans.refresh import daily_refresh
from decoylens.queries.catalog import get_all_queries
from decoylens.queries.common import load_locations, load_rules, stream_events
from decoylens.schemas import INPUT_SCHEMAS
from decoylens.sources import filesystem, raw_logs, tables
from decoylens.sources.tables import read_input
from decoylens.streaming import alerts, closed_hours, ingest, totals
from decoylens.streaming.target import StreamTarget

Reports = dict[str, DataFrame]


def ship_file(spark: SparkSession, log: str, sensor: str, archive: str) -> DataFrame:
    """Archive one sensor's log file under today's UTC date."""
    return shipping.ship_file(spark, log, sensor, archive)


def ship_logs(spark: SparkSession, lines: str, archive: str) -> DataFrame:
    """Archive the latest shipment for each sensor and date."""
    return shipping.ship_logs(spark, lines, archive)


def analyze(spark: SparkSession, logs: str, output: str) -> Reports:
    """Save the top IPs, top credentials and daily event counts from raw logs."""
    return exploration.analyze_logs(spark, logs, output)


def sql(
    spark: SparkSession,
    logs: str,
    statement: str,
    view: str = exploration.DEFAULT_VIEW,
    infer_schema: bool = False,
) -> DataFrame:
    """Run SQL over raw logs; with --infer-schema every key in them is a column."""
    if infer_schema:
        return exploration.run_sql(
            raw_logs.read_json_with_inferred_schema(spark, logs), statement, view
        )
    return exploration.run_sql(
        parse_events(raw_logs.read_lines(spark, logs)), statement, view
    )


def build_gold(
    spark: SparkSession, logs: str, gold: str, responses: str | None = None
) -> DataFrame:
    """Publish the gold layer from raw logs; pass saved --responses to include the map table."""
    if not responses:
        return gold_layer.build_gold(spark, logs, gold)
    locations = parse_response_locations(read_input(spark, responses, "geo_batches"))
    return gold_layer.build_gold(spark, logs, gold, locations)


def findings(spark: SparkSession, data_dir: str, gold: str) -> DataFrame:
    """Add the dashboard's findings and top attackers to the gold layer."""
    events, lookups = (
        tables.load(spark, data_dir, name) for name in ("ssh_events", "geo_lookups")
    )
    gold_layer.publish_findings(events, lookups, load_rules(spark, data_dir), gold)
    return Dashboard(spark, gold).findings()


def purge(
    spark: SparkSession,
    events: str,
    gold: str,
    networks: str = ",".join(PRIVATE_NETWORKS),
) -> DataFrame:
    """Delete connections made by your own --networks (comma-separated) from events and gold."""
    return purge_networks(spark, events, gold, networks.split(","))


def default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a data directory with the built-in technique rules; fail if rules exist."""
    rules = [(rule_id, *rule) for rule_id, rule in enumerate(DEFAULT_RULES, 1)]
    rules_df = spark.createDataFrame(rules, INPUT_SCHEMAS["technique_rules"])
    tables.create_table(rules_df, tables.input_path(data_dir, "technique_rules"))
    return rules_df


def enrich(
    spark: SparkSession, gold: str, source: str, ranges: bool = False
) -> Reports:
    """Geolocate gold-layer IPs from saved responses or, with --ranges, an IP range database."""
    job = enrichment.enrich_gold_offline if ranges else enrichment.enrich_gold
    return job(spark, gold, source)


def validate(spark: SparkSession, events: str, gold: str) -> DataFrame:
    """Validate the gold tables against their source events."""
    return validation.validate_gold(read_input(spark, events, "ssh_events"), gold)


def dashboard(spark: SparkSession, gold: str, output: str | None = None) -> Reports:
    """Show the dashboard's tiles, map, timeline and panels; --output saves them as Parquet."""
    views = Dashboard(spark, gold).views()
    return tables.save_tables(spark, views, output) if output else views


def refresh(
    spark: SparkSession, lines: str, responses: str, archive: str, gold: str
) -> DataFrame:
    """Archive, build, validate and geolocate in a single resumable run."""
    return daily_refresh(spark, lines, responses, archive, gold)


def load(spark: SparkSession, lines: str, root: str) -> Reports:
    """Load newly shipped lines into a typed table, quarantining malformed ones."""
    event_table.load_lines(read_input(spark, lines, "log_lines"), root)
    return {
        "quarantined": event_table.read_quarantined_lines(spark, root)
        .groupBy("sensor")
        .count()
    }


def merge_events(spark: SparkSession, lines: str, events: str) -> DataFrame:
    """Insert shipped events that are not already in the event table."""
    return event_table.merge_lines(read_input(spark, lines, "log_lines"), events)


def merge_archive(
    spark: SparkSession, archive: str, events: str, since: str | None = None
) -> DataFrame:
    """Merge the archive into an event table; --since sets the earliest ship date."""
    lines = raw_logs.read_archive(spark, archive)
    if since:
        lines = lines.filter(lines.ship_date >= date.fromisoformat(since))
    return event_table.merge_lines(lines, events)


def compact(spark: SparkSession, events: str, target: str) -> DataFrame:
    """Rewrite an event table to a new path, deduplicated and partitioned by event date."""
    return event_table.compact(spark, events, target)


def update_totals(
    spark: SparkSession, events: str, lines: str, table: str
) -> DataFrame:
    """Add new ship dates to the per-IP totals, which are initialized from the events."""
    ip_totals = incremental.IncrementalIpTotals(spark, table)
    ip_totals.start(read_input(spark, events, "ssh_events"))
    ip_totals.apply(read_input(spark, lines, "log_lines"))
    return ip_totals.read().groupBy("change").count()


def update_locations(
    spark: SparkSession, lookups: str, responses: str, table: str
) -> DataFrame:
    """Upsert saved responses into the location cache, which is initialized from the lookups."""
    cache = enrichment.LocationCache(spark, table)
    cache.start(read_input(spark, lookups, "geo_lookups"))
    cache.upsert(read_input(spark, responses, "geo_batches"))
    return cache.read().groupBy("change").count()


def publish_hourly(spark: SparkSession, events: str, table: str) -> None:
    """Publish hourly event counts, partitioned by event date."""
    incremental.publish_hourly(read_input(spark, events, "ssh_events"), table)


def backfill_hourly(
    spark: SparkSession, events: str, table: str, since: str | None = None
) -> None:
    """Backfill hourly counts for dates with late events, or events shipped --since a date."""
    shipped_since = date.fromisoformat(since) if since else None
    incremental.backfill_hourly(
        read_input(spark, events, "ssh_events"), table, shipped_since
    )


def export(
    spark: SparkSession,
    what: Literal["credentials", "blocklist"],
    events: str,
    folder: str,
) -> DataFrame:
    """Export all attempted credentials as CSV, or brute-force hosts as CIDR blocks."""
    job = (
        exports.export_credentials
        if what == "credentials"
        else exports.export_blocklist
    )
    return job(read_input(spark, events, "ssh_events"), folder)


def train(
    spark: SparkSession,
    model: Literal["clusters", "families", "risk", "forecast", "outliers"],
    data_dir: str,
    folder: str,
) -> Reports:
    """Train a model and save it to a directory with its quality report and predictions."""
    events = tables.load_events(spark, data_dir)
    jobs = {
        "clusters": lambda: learning.cluster_hosts(events, folder),
        "families": lambda: learning.classify_sessions(
            events, tables.load(spark, data_dir, "session_labels"), folder
        ),
        "risk": lambda: learning.predict_payload_risk(
            events, load_rules(spark, data_dir), folder
        ),
        "forecast": lambda: learning.forecast_traffic(events, folder),
        "outliers": lambda: learning.score_unusual_sessions(events, folder),
    }
    reports = {"predictions": tables.save_table(jobs[model](), folder, "predictions")}
    quality_path = filesystem.join(folder, learning.QUALITY)
    if filesystem.exists(spark, quality_path):
        reports[learning.QUALITY] = spark.read.parquet(quality_path)
    return reports


def score(
    spark: SparkSession,
    model: Literal["clusters", "families", "risk", "outliers"],
    folder: str,
    events: str,
    output: str,
) -> DataFrame:
    """Score new events with a saved model and write the result."""
    jobs = {
        "clusters": learning.cluster_later_hosts,
        "families": learning.classify_later_sessions,
        "risk": learning.predict_later_risk,
        "outliers": learning.score_later_sessions,
    }
    scored_df = jobs[model](read_input(spark, events, "ssh_events"), folder)
    return tables.save_table(scored_df, output, model)


def land(spark: SparkSession, log: str, sensor: str, landing: str) -> None:
    """Add one sensor's log file to a landing directory as a new shipment for stream-logs."""
    raw_logs.land_shipments(
        raw_logs.read_shipment(spark, log, sensor, datetime.now(UTC)), landing
    )


def stream_logs(
    spark: SparkSession, landing: str, folder: str, every: str | None = None
) -> None:
    """Ingest each new file in a landing directory once; --every "1 minute" keeps it running."""
    target = StreamTarget.under(folder, every)
    ingest.ingest_lines(
        raw_logs.stream_landing(spark, landing), target
    ).awaitTermination()


def stream(
    spark: SparkSession,
    job: Literal["distinct", "hourly", "closed-hours", "countries", "bursts", "logins"],
    data_dir: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Update a table from the event stream; --every "1 minute" keeps it running."""
    events = stream_events(spark, data_dir)
    target = StreamTarget.under(folder, every)
    jobs = {
        "distinct": lambda: ingest.deduplicate_events(events, target),
        "hourly": lambda: totals.upsert_hourly_counts(events, target),
        "closed-hours": lambda: closed_hours.append_closed_hours(
            spark, tables.input_path(data_dir, "ssh_events"), target
        ),
        "countries": lambda: totals.update_country_totals(
            events, load_locations(spark, data_dir), target
        ),
        "bursts": lambda: alerts.keep_burst_alerts(events, target),
        "logins": lambda: alerts.append_login_commands(events, target),
    }
    jobs[job]().awaitTermination()


def stream_chains(
    spark: SparkSession, data_dir: str, folder: str, every: str | None = None
) -> None:
    """Upsert kill-chain alerts from the event stream; --every "1 minute" keeps it running."""
    events = stream_events(spark, data_dir)
    rules = load_rules(spark, data_dir)
    target = StreamTarget.under(folder, every)
    alerts.upsert_kill_chain_alerts(events, rules, target).awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a data directory; --output saves the full result."""
    queries = get_all_queries()
    if name not in queries:
        raise ConfigurationError(f"There is no query named {name}; see 'query --help'.")
    result_df = queries[name](spark, data_dir)
    return tables.save_table(result_df, output, name) if output else result_df
