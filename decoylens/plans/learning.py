"""Train models, save them to ``folder`` with evaluation reports, and score with saved models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from decoylens.models import (
    forecast,
    host_clusters,
    outliers,
    payload_risk,
    session_families,
)
from decoylens.models.training import build_session_features
from decoylens.operators.techniques import Rule
from decoylens.operators.timeline import events_per_hour
from decoylens.sources import filesystem, tables
from decoylens.workspace import materialize

MODEL, QUALITY = "model", "quality"


def cluster_hosts(events: DataFrame, folder: str) -> DataFrame:
    """Fit and save a table of cluster centroids, and return each host's profile and cluster."""
    profiles = materialize(host_clusters.build_host_profiles(events), "host-profiles")
    centroids = tables.save_table(host_clusters.fit_centroids(profiles), folder, MODEL)
    return host_clusters.assign_clusters(profiles, centroids)


def classify_sessions(events: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Train a classifier, save test accuracy per family and return ``session, split, predicted``."""
    sessions = materialize(
        session_families.labelled_sessions(events, labels), "sessions"
    )
    model = _save_and_reload_model(session_families.train_classifier(sessions), folder)
    predictions = session_families.predict_family(sessions, model)
    tables.save_table(
        session_families.compute_accuracy_per_family(predictions), folder, QUALITY
    )
    return predictions.select("session", "split", "predicted")


def predict_payload_risk(
    events: DataFrame, rules: Sequence[Rule], folder: str
) -> DataFrame:
    """Train a model, save test ranking metrics and return ``session, split, delivered, risk``."""
    sessions = materialize(
        payload_risk.build_labelled_sessions(events, rules), "sessions"
    )
    predictions = payload_risk.predict(
        sessions, _save_and_reload_model(payload_risk.train(sessions), folder)
    )
    tables.save_table(payload_risk.evaluate_ranking(predictions), folder, QUALITY)
    return predictions.select("session", "split", "delivered", "risk")


def forecast_traffic(events: DataFrame, folder: str) -> DataFrame:
    """Return ``hour, actual, forecast`` for the last day and save errors vs. a median baseline."""
    hourly_counts = materialize(events_per_hour(events), "hourly")
    predictions = tables.save_table(
        forecast.forecast_last_day(hourly_counts), folder, "forecast"
    )
    tables.save_table(forecast.forecast_errors(predictions), folder, QUALITY)
    return predictions.drop("baseline")


def score_unusual_sessions(events: DataFrame, folder: str) -> DataFrame:
    """Fit and save per-trait surprise scores, and return each session's score and main reason."""
    traits = materialize(outliers.extract_session_traits(events), "traits")
    surprise_scores = tables.save_table(
        outliers.fit_surprise_scores(traits), folder, MODEL
    )
    return outliers.score_sessions(traits, surprise_scores)


def cluster_later_hosts(events: DataFrame, folder: str) -> DataFrame:
    """Assign hosts to clusters using the centroids saved by :func:`cluster_hosts`."""
    centroids = events.sparkSession.read.parquet(_model_path(events, folder))
    return host_clusters.assign_clusters(
        host_clusters.build_host_profiles(events), centroids
    )


def classify_later_sessions(events: DataFrame, folder: str) -> DataFrame:
    """Return ``session, predicted`` using the model saved by :func:`classify_sessions`."""
    model = PipelineModel.load(_model_path(events, folder))
    return session_families.predict_family(
        build_session_features(events), model
    ).select("session", "predicted")


def predict_later_risk(events: DataFrame, folder: str) -> DataFrame:
    """Return ``session, risk`` using the model saved by :func:`predict_payload_risk`."""
    model = PipelineModel.load(_model_path(events, folder))
    sessions = payload_risk.build_labelled_sessions(events, rules=[])
    return payload_risk.predict(sessions, model).select("session", "risk")


def score_later_sessions(events: DataFrame, folder: str) -> DataFrame:
    """Score sessions using the surprise scores saved by :func:`score_unusual_sessions`."""
    surprise_scores = events.sparkSession.read.parquet(_model_path(events, folder))
    return outliers.score_sessions(
        outliers.extract_session_traits(events), surprise_scores
    )


def _model_path(events: DataFrame, folder: str) -> str:
    return tables.require_path(
        events.sparkSession, "Model", filesystem.join(folder, MODEL)
    )


def _save_and_reload_model(
    model: PipelineModel | None, folder: str
) -> PipelineModel | None:
    if model is None:
        return None
    path = filesystem.join(folder, MODEL)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
