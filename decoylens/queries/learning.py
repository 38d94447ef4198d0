"""Queries that train models on the input data and apply them to it."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.models.command_families import cluster_commands, propose_rules
from decoylens.plans import learning
from decoylens.queries.common import load_rules
from decoylens.sources.tables import load, load_events
from decoylens.workspace import scratch_path


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each host to one of six clusters based on its behaviour."""
    return learning.cluster_hosts(
        load_events(spark, data_dir), scratch_path(spark, "clusters")
    )


def session_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session by attack tool family, using a model trained on analyst labels."""
    events = load_events(spark, data_dir)
    labels = load(spark, data_dir, "session_labels")
    return learning.classify_sessions(events, labels, scratch_path(spark, "families"))


def payload_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each authenticated session's payload probability from features known at login."""
    events = load_events(spark, data_dir)
    rules = load_rules(spark, data_dir)
    return learning.predict_payload_risk(events, rules, scratch_path(spark, "risk"))


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last day's hourly traffic with a forecast based on the preceding days."""
    return learning.forecast_traffic(
        load_events(spark, data_dir), scratch_path(spark, "forecast")
    )


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score relative to typical bots, with the main reason."""
    events = load_events(spark, data_dir)
    return learning.score_unusual_sessions(events, scratch_path(spark, "outliers"))


def command_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster command templates by purpose and propose rules for those that are untagged."""
    return propose_rules(
        cluster_commands(load_events(spark, data_dir), load_rules(spark, data_dir))
    )
