"""Tests that evaluate models on held-out data and check for data leakage."""

import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from decoylens.functions.event_types import is_command
from decoylens.models import command_families, host_clusters
from decoylens.models.training import TEST, assign_train_test_split
from decoylens.operators.techniques import Rule
from decoylens.plans import learning
from decoylens.queries.common import load_rules
from decoylens.sources.tables import load, load_events
from tests.support import (
    assert_rows,
    at,
    collect_multiset,
    command,
    make_event,
    make_events_df,
    make_input_df,
    make_login,
    read_rows,
    log_timestamp,
)

PAYLOAD_RULES = [Rule("T1059", "payload", "nohup")]


@pytest.fixture
def events(spark, medium_data):
    return load_events(spark, medium_data)


def read_session_labels(data_dir):
    return {
        row["session"]: row["family"] for row in read_rows(data_dir, "session_labels")
    }


def area_under_curve(positives, negatives):
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_host_clusters_are_compact_and_centroids_assign_new_hosts(events, tmp_path):
    hosts = learning.cluster_hosts(events, str(tmp_path)).collect()
    points = np.log1p(
        [[host[name] for name in host_clusters.PROFILE_COLUMNS] for host in hosts]
    )
    cluster_ids, assignments = np.unique(
        [host.cluster for host in hosts], return_inverse=True
    )
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(cluster_ids) == list(range(6))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert (
        distances.min(axis=1).sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )

    cloned_events = events.filter(F.col("src_ip") == hosts[0].ip).withColumn(
        "src_ip", F.lit("later")
    )
    assert_rows(
        learning.cluster_later_hosts(cloned_events, str(tmp_path)),
        [("later", *hosts[0][1:])],
    )


def test_identical_hosts_form_one_cluster(spark, tmp_path):
    rows = [make_event(src_ip=ip, session=None) for ip in ("a", "", None)]
    clustered = learning.cluster_hosts(make_events_df(spark, rows), str(tmp_path))
    assert_rows(clustered, [(ip, 0, 0, 0, 0, 0, 0) for ip in ("a", "")])


def test_session_classifier_is_accurate_without_label_leakage(
    spark, events, medium_data, tmp_path
):
    labels = load(spark, medium_data, "session_labels")
    true_labels = read_session_labels(medium_data)
    predictions = collect_multiset(
        learning.classify_sessions(events, labels, f"{tmp_path}/true")
    )
    hits_by_family = defaultdict(list)
    for session, split, predicted in predictions:
        assert (split == "unlabelled") == (session not in true_labels)
        if split == TEST:
            assert session[-1] in "0123"
            hits_by_family[true_labels[session]].append(
                predicted == true_labels[session]
            )
    assert (
        statistics.mean(hit for hits in hits_by_family.values() for hit in hits) >= 0.85
    )
    expected_report = [
        (family, len(hits), statistics.fmean(hits))
        for family, hits in hits_by_family.items()
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/true/{learning.QUALITY}"), expected_report
    )
    inference_df = learning.classify_later_sessions(events, f"{tmp_path}/true")
    assert_rows(
        inference_df, [(session, predicted) for session, _, predicted in predictions]
    )

    corrupted_family = F.when(assign_train_test_split() == TEST, "invented").otherwise(
        F.col("family")
    )
    labels = labels.withColumn("family", corrupted_family).repartition(3)
    assert (
        collect_multiset(
            learning.classify_sessions(events, labels, f"{tmp_path}/spoiled")
        )
        == predictions
    )


@pytest.mark.parametrize(
    ("known", "predicted"), [(["s1"], None), (["s1", "sf"], "only")]
)
def test_classifier_returns_every_session_with_minimal_labels(
    spark, tmp_path, known, predicted
):
    rows = [
        make_login(session="s1"),
        make_login(session="sf"),
        make_event(None, session="", timestamp="soon"),
    ]
    labels = [
        {"session": session, "family": "only"} for session in [*known, "without events"]
    ]
    labels = make_input_df(spark, "session_labels", labels)
    result = learning.classify_sessions(
        make_events_df(spark, rows), labels, str(tmp_path)
    )
    assert_rows(
        result.drop("split"), [(session, predicted) for session in ("s1", "sf", "")]
    )


def test_payload_risk_ranks_deliveries_first_without_leakage(
    spark, events, medium_data, tmp_path
):
    rules = load_rules(spark, medium_data)
    sessions = learning.predict_payload_risk(
        events, rules, f"{tmp_path}/true"
    ).collect()
    assert all(0 <= session.risk <= 1 for session in sessions)
    held_out = [session for session in sessions if session.split == TEST]
    positives, negatives = (
        [s.risk for s in held_out if s.delivered is label] for label in (True, False)
    )
    assert area_under_curve(positives, negatives) >= 0.85
    report = spark.read.parquet(f"{tmp_path}/true/{learning.QUALITY}").first()
    assert report == (
        len(held_out),
        len(positives),
        pytest.approx(area_under_curve(positives, negatives)),
    )

    risks = Counter((session.session, session.risk) for session in sessions)
    without_test_commands = events.filter(
        ~is_command().eqNullSafe(True) | (assign_train_test_split() != TEST)
    )
    retrained = learning.predict_payload_risk(
        without_test_commands, rules, f"{tmp_path}/silenced"
    )
    assert collect_multiset(retrained, "session", "risk") == risks
    risks_at_login = learning.predict_later_risk(
        events.filter(~is_command()), f"{tmp_path}/true"
    )
    assert collect_multiset(risks_at_login) == risks


@pytest.mark.parametrize("text", ["id", "nohup x"])
def test_payload_risk_handles_single_class_training_data(spark, tmp_path, text):
    rows = [
        make_login(None, None, True, session=session, src_ip=None)
        for session in ("s1", "sf")
    ]
    events = make_events_df(spark, [*rows, command(text, session="sf")])
    risks = learning.predict_payload_risk(events, PAYLOAD_RULES, str(tmp_path))
    assert_rows(risks.select("risk"), [(float(text != "id"),)] * 2)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_median_baseline(
    spark, data_root, tmp_path, scale
):
    events = load_events(spark, data_root / scale)
    hours = learning.forecast_traffic(events, str(tmp_path)).collect()
    errors = spark.read.parquet(f"{tmp_path}/{learning.QUALITY}").first()
    assert len(hours) == 24 and all(hour.forecast >= 0 for hour in hours)
    assert errors.forecast_error == pytest.approx(
        np.mean([abs(h[1] - h[2]) for h in hours])
    )
    assert errors.forecast_error <= 1.1 * errors.baseline_error + 1


def test_forecast_captures_daily_peak_and_ignores_outliers_and_target_day(
    spark, tmp_path
):
    rows = [
        make_event(timestamp=log_timestamp(days=day, hours=6))
        for day in range(9)
        for _ in range(4)
    ]
    rows += [
        make_event(timestamp=log_timestamp(days=day, hours=9))
        for day in (2, 9)
        for _ in range(500)
    ]
    forecast = learning.forecast_traffic(make_events_df(spark, rows), str(tmp_path))
    expected = [
        (at(days=9, hours=h), 500 * (h == 9), 4.0 * (h == 6)) for h in range(24)
    ]
    assert_rows(forecast, expected)


def test_forecast_is_empty_without_history(spark, tmp_path):
    assert learning.forecast_traffic(
        make_events_df(spark, [make_event()]), str(tmp_path)
    ).isEmpty()


def test_interactive_sessions_get_higher_anomaly_scores(spark, data_root, tmp_path):
    # Only human-operated clients report a terminal size. Those events are withheld from the model.
    events = load_events(spark, data_root / "sf0.1")
    is_terminal = F.col("eventid").eqNullSafe("cowrie.client.size")
    interactive_sessions = {row.session for row in events.filter(is_terminal).collect()}
    scores = defaultdict(list)
    for row in learning.score_unusual_sessions(
        events.filter(~is_terminal), str(tmp_path)
    ).collect():
        scores[row.session in interactive_sessions].append(row.score)
    assert area_under_curve(scores[True], scores[False]) >= 0.95


def test_high_volume_host_does_not_skew_anomaly_baseline(spark, tmp_path):
    rows = [command("uname", src_ip=f"bot{n}", session=f"bot{n}") for n in range(7)]
    rows += [
        command(f"probe {n}", src_ip="busy", session=f"busy{n}") for n in range(50)
    ]
    scored = learning.score_unusual_sessions(make_events_df(spark, rows), str(tmp_path))
    host_scores = scored.filter("src_ip = 'busy'").select("score", "reason", "evidence")
    expected_z_score = 2.646  # sqrt(7) standard deviations for one host in eight
    assert_rows(host_scores, [(expected_z_score, "command", "probe 0")] * 50)

    new_events = make_events_df(spark, [command("unheard of", src_ip=None)])
    expected = [("s1", None, 3.646, "command", "unheard of")]
    assert_rows(learning.score_later_sessions(new_events, str(tmp_path)), expected)


def test_propose_rules_recovers_held_out_rule(spark):
    probes = ["uname -a", "lscpu", "nproc --all", "lspci"]
    rows = [
        command(
            text, src_ip=str(n), session=str(n), timestamp=log_timestamp(seconds=step)
        )
        for n in range(40)
        for step, text in enumerate(
            [probes[n % 4], "id", f"wget http://{'abcde'[n % 5]}.example"]
        )
    ]
    rules = [Rule("T1082", "recon", "uname|lscpu|nproc")]
    families = command_families.cluster_commands(
        make_events_df(spark, rows), rules, families=3
    )
    proposals = command_families.propose_rules(families).filter(
        "proposed_technique IS NOT NULL"
    )
    columns = [
        "shape",
        "proposed_technique",
        "proposed_phase",
        "proposed_pattern",
        "support",
    ]
    assert_rows(
        proposals.select(*columns), [("lspci", "T1082", "recon", r"\blspci\b", 0.75)]
    )


@pytest.mark.parametrize(
    "script", ["cd /tmp; {}", "{}; cd /tmp", "cd /tmp; {} | head; cd /"]
)
def test_proposed_pattern_uses_most_family_specific_program(spark, script):
    # Synthetic sessions in which commands from both families change directory.
    probes = [
        script.format(probe) for probe in ["uname -a", "lscpu", "nproc --all", "lspci"]
    ]
    recon_tags = [("T1082", "recon")]
    rows = [
        (text, text, 9, 9, [] if "lspci" in text else recon_tags, 0) for text in probes
    ]
    rows.append((*[script.format("ls")] * 2, 900, 9, [], 1))
    fields = "shape string, example string, commands long, hosts long"
    tags_field = "tags array<struct<technique: string, phase: string>>"
    families = spark.createDataFrame(rows, f"{fields}, {tags_field}, family int")
    proposals = command_families.propose_rules(families).filter(
        "proposed_technique IS NOT NULL"
    )
    expected = [(probes[3], r"\blspci\b", 0.75)]
    assert_rows(proposals.select("shape", "proposed_pattern", "support"), expected)


def test_families_cover_every_command_and_proposals_match_their_example(
    spark, events, medium_data
):
    families = command_families.cluster_commands(events, load_rules(spark, medium_data))
    shapes = command_families.propose_rules(families).collect()
    command_events = events.filter(is_command() & F.isnotnull("input"))
    assert sum(shape.commands for shape in shapes) == command_events.count()
    proposals = [shape for shape in shapes if shape.proposed_pattern]
    assert proposals
    for shape in proposals:
        assert not shape.techniques and re.search(
            shape.proposed_pattern, shape.example, re.ASCII
        )


def test_proposals_recover_held_out_rule_without_tagging_typos_as_payloads(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    rules = load_rules(spark, data_dir)
    (held_out_rule,) = (rule for rule in rules if "/proc/" in rule.pattern)
    rules.remove(held_out_rule)
    families = command_families.cluster_commands(load_events(spark, data_dir), rules)
    untagged = (
        command_families.propose_rules(families)
        .filter(F.size("techniques") == 0)
        .collect()
    )

    confusion = Counter()
    for shape in untagged:
        is_match = bool(re.search(held_out_rule.pattern, shape.example))
        confusion[
            is_match, shape.proposed_technique == held_out_rule.technique
        ] += shape.commands
        if shape.proposed_phase == "payload":
            assert re.search("://|/tmp/", shape.example)
    assert (
        confusion[True, True] / (confusion[True, True] + confusion[False, True]) >= 0.8
    )
    assert (
        confusion[True, True] / (confusion[True, True] + confusion[True, False]) >= 0.9
    )


def test_far_future_timestamp_yields_zero_forecast(spark, tmp_path):
    rows = [
        make_event(),
        make_event(timestamp=log_timestamp(days=1)),
        make_event(timestamp="9999-01-01T05:00:00Z"),
    ]
    forecast = learning.forecast_traffic(make_events_df(spark, rows), str(tmp_path))
    assert_rows(forecast.select("actual", "forecast"), [(1, 0.0), *[(0, 0.0)] * 23])
