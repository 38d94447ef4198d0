"""Boundary tests for analysis thresholds, with hand-computed expected results."""

from fractions import Fraction

from decoylens.operators import (
    guessing,
    hosts,
    locations,
    rankings,
    scripts,
    shipments,
    techniques,
    timeline,
)
from tests.awkward_capture import RULES
from tests.support import (
    assert_rows,
    at,
    command,
    make_event,
    make_events_df,
    make_input_df,
    make_login,
    log_timestamp,
)


def test_top_commands_breaks_ties_by_code_point_with_nulls_last(spark):
    commands = [None, "🐟", "\uffff", "a", "B", ""]
    events_df = make_events_df(spark, map(command, commands)).repartition(4)
    ranked = [row.input for row in rankings.top_commands(events_df).collect()]
    assert ranked == commands[::-1]
    assert_rows(rankings.top_commands(events_df, 2), [("", 1), ("B", 1)])


def test_sensor_outage_requires_gap_over_six_hours(spark):
    timestamps = [
        log_timestamp(),
        log_timestamp(hours=6),
        log_timestamp(hours=12, microseconds=1),
    ]
    rows = [make_event(timestamp=ts) for ts in timestamps] + [make_event(sensor="dead")]
    end_time = at(hours=12, microseconds=1)
    expected = [("a", at(hours=6), end_time, False), ("dead", at(), end_time, True)]
    assert_rows(shipments.detect_sensor_outages(make_events_df(spark, rows)), expected)


def test_sessionization_splits_on_gap_over_one_hour_across_sensors(spark):
    rows = [
        make_event(),
        make_event(timestamp=log_timestamp(hours=1), sensor="b"),
        make_event(timestamp=log_timestamp(hours=2)),
    ]
    rows.append(make_event(timestamp=log_timestamp(hours=3, microseconds=1)))
    last_event_time = at(hours=3, microseconds=1)
    expected = [
        ("192.0.2.1", at(), at(hours=2), 3, 2),
        ("192.0.2.1", last_event_time, last_event_time, 1, 1),
    ]
    assert_rows(hosts.sessionize_ip_activity(make_events_df(spark, rows)), expected)


def test_spikes_exceed_three_times_median_and_end_at_empty_hour(spark):
    hourly_counts = {**dict.fromkeys(range(10), 2), 12: 6, 23: 7, 24: 8, 26: 7}
    rows = [
        make_event(
            timestamp=log_timestamp(hours=hour),
            src_ip=None if hour == 26 or n < 3 else f"host{n % 2}",
        )
        for hour, count in hourly_counts.items()
        for n in range(count)
    ]
    events_df = make_events_df(spark, rows)
    expected_episodes = [
        (at(hours=23), at(hours=25), 15),
        (at(hours=26), at(hours=27), 7),
    ]
    assert_rows(
        timeline.detect_spike_episodes(timeline.events_per_hour(events_df)),
        expected_episodes,
    )
    expected_attributions = [
        (at(hours=23), "host1", 5, 5 / 15),
        (at(hours=26), None, 0, 0.0),
    ]
    assert_rows(timeline.attribute_spikes(events_df), expected_attributions)


def test_login_rate_window_excludes_logins_exactly_sixty_seconds_old(spark):
    offsets_by_ip = {"apart": [30, 90, 150], "close": [30, 30, 89.999999, 90, 90]}
    rows = [
        make_login(src_ip=ip, timestamp=log_timestamp(seconds=s))
        for ip in offsets_by_ip
        for s in offsets_by_ip[ip]
    ]
    expected = [("apart", 3, 1, at(seconds=30)), ("close", 5, 3, at(seconds=89.999999))]
    assert_rows(guessing.compute_peak_login_rate(make_events_df(spark, rows)), expected)


def test_failure_count_excludes_failures_at_success_timestamp(spark):
    success_ts = log_timestamp(minutes=5)
    rows = [
        make_login(),
        make_login(),
        make_login(timestamp=success_ts),
        make_login(sensor="b"),
    ]
    rows += [
        make_login(*credential, True, timestamp=success_ts)
        for credential in [(None, "a"), ("z", None), ("z", "b")]
    ]
    expected = [("a", "192.0.2.1", at(minutes=5), "z", "b", 2)]
    assert_rows(
        guessing.count_failures_before_success(make_events_df(spark, rows)), expected
    )


def test_location_history_starts_new_period_when_country_reverts(spark):
    country_by_minute = {
        0: "A",
        10: "B",
        20: "A",
        70: "A",
        130: "A",
        140: None,
        200: None,
    }
    lookups = [
        {
            "lookup_id": minute,
            "ip": "x",
            "status": "success",
            "fetched_at": at(minutes=minute),
            "country": country,
        }
        for minute, country in country_by_minute.items()
    ]
    history_df = locations.build_location_history(
        make_input_df(spark, "geo_lookups", lookups)
    )
    assert_rows(
        history_df.select("valid_from", "valid_to", "country", "lookups"),
        [
            (at(), at(minutes=10), "A", 1),
            (at(minutes=10), at(minutes=20), "B", 1),
            (at(minutes=20), at(minutes=140), "A", 3),
            (at(minutes=140), None, None, 2),
        ],
    )


def test_lookup_requests_fill_batches_with_most_active_unresolved_ips_first(spark):
    src_ips = ["known"] * 5 + ["failed"] * 3 + ["b", "a", 'c"']
    lookups = [
        {"lookup_id": 1, "ip": "known", "status": "success", "fetched_at": at()},
        {"lookup_id": 2, "ip": "failed", "status": "fail", "fetched_at": at()},
    ]
    ip_counts_df = rankings.events_per_ip(
        make_events_df(spark, (make_event(src_ip=ip) for ip in src_ips))
    )
    locations_df = locations.get_latest_locations(
        make_input_df(spark, "geo_lookups", lookups)
    )
    expected = [(1, 2, 4, '["failed","a"]'), (2, 2, 2, r'["b","c\""]')]
    assert_rows(
        locations.build_lookup_requests(ip_counts_df, locations_df, batch_size=2),
        expected,
    )


def test_kill_chain_requires_ordered_phases_within_one_session(spark):
    commands_by_session = {
        "ordered": [
            "nohup x",
            "PROBE_OK",
            "uname",
            "id",
            "PROBE_OK",
            "nohup x",
            "nohup x",
        ],
        "reversed": ["nohup x", "PROBE_OK", "uname"],
        "first half": ["uname", "PROBE_OK"],
        "second half": ["id", "id", "nohup x"],
        "at once": ["uname; PROBE_OK; nohup x"],
    }
    rows = [
        command(text, session=session, timestamp=log_timestamp(seconds=25 * step))
        for session, commands in commands_by_session.items()
        for step, text in enumerate(commands)
    ]
    steps_df = techniques.extract_attack_steps(
        make_events_df(spark, rows), [techniques.Rule(*r) for r in RULES]
    )
    ordered_chain = ("ordered", at(seconds=50), at(seconds=100), at(seconds=125))
    assert_rows(
        techniques.detect_kill_chains(steps_df),
        [ordered_chain, ("at once", at(), at(), at())],
    )


def test_default_rules_distinguish_hidden_loader_from_similar_benign_commands(spark):
    loader_command = "cd /tmp; nohup ./.42/xinetd &"
    rows = map(
        command,
        [loader_command, "/usr/./bin/uname", "echo SHELL_TEST", "chmod +x run.sh"],
    )
    tagged_df = techniques.tag_commands(
        make_events_df(spark, rows), techniques.DEFAULT_RULES
    )
    expected = [("/usr/./bin/uname", "T1082"), ("echo SHELL_TEST", "T1497")]
    expected += [
        (loader_command, technique) for technique in ("T1564.001", "T1036", "T1059")
    ]
    assert_rows(tagged_df.select("input", "technique"), expected)


def test_command_too_long_for_precomputed_tags_is_matched_in_full(spark):
    rows = [command("x" * 50_000 + " uname"), command("uname")]
    tagged_df = techniques.tag_commands(
        make_events_df(spark, rows), [techniques.Rule(*RULES[0])]
    )
    assert_rows(
        tagged_df.selectExpr("length(input)", "technique"),
        [(50_006, "T1082"), (5, "T1082")],
    )


def test_playbooks_match_on_command_order_ignoring_timing_and_duplicate_rows(spark):
    steps_by_session = {
        "slow": [(0, "a"), (500, "b"), (900, "a")],
        "tied": [(7, "b"), (7, "a"), (7, "a"), (8, "a")],
        "turned": [(0, "b"), (1, "a"), (2, "a")],
    }
    rows = [
        command(text, session=session, timestamp=log_timestamp(seconds=offset))
        for session, steps in steps_by_session.items()
        for offset, text in steps
    ]
    assert_rows(
        scripts.find_playbooks(make_events_df(spark, rows)),
        [("slow", ["a", "b", "a"], 2)],
    )


def test_command_set_exactly_at_min_support_is_frequent(spark):
    baskets = ["abc"] * 2 + ["ab", "c"] + [[f"only{n}"] for n in range(56)]
    rows = [
        command(text, session=str(n))
        for n, basket in enumerate(baskets)
        for text in basket
    ]
    frequent_sets_df = scripts.find_frequent_command_sets(
        make_events_df(spark, rows), Fraction(5, 100)
    )
    assert_rows(frequent_sets_df, [(["a", "b"], 3)])
