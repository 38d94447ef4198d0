"""Edge-case tests for queries on small synthetic datasets, with hand-computed expected results."""

import json
from datetime import date
from itertools import combinations

import pytest

from decoylens.functions import event_types as types
from decoylens.operators import locations
from decoylens.queries import (
    behaviour,
    credentials,
    ingestion,
    origins,
    relations,
    traffic,
)
from tests.awkward_capture import RULES
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    command,
    make_event,
    make_input_df,
    make_login,
    make_shipment,
    log_timestamp,
    write_data_folder,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
RELAY_EVENT_ID = "cowrie.direct-tcpip.request"


def make_rule_rows(rules):
    columns = ("rule_id", "technique", "phase", "pattern")
    return [dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules)]


def make_geo_lookup(lookup_id, ip, country, **overrides):
    defaults = {
        "fetched_at": at(),
        "status": "success",
        "lat": 0.0,
        "lon": 0.0,
        "asn": "AS1",
    }
    return {
        "lookup_id": lookup_id,
        "ip": ip,
        "country": country,
        "isp": "P",
        **defaults,
        **overrides,
    }


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, events=(), **tables):
        tables = {
            "ssh_events": events,
            "technique_rules": make_rule_rows(RULES),
            **tables,
        }
        assert_same_rows(
            query(spark, write_data_folder(tmp_path, **tables)).collect(), expected
        )

    return assert_query_result


# Hosts 1-3 are geolocated, 4 has no latitude, 5 failed its latest lookup and 6 was never looked up.
GEO_INPUTS = {
    "events": [
        make_login(src_ip="0.0.0.1", timestamp=log_timestamp(microseconds=-1)),
        make_event(src_ip="0.0.0.1", timestamp=log_timestamp(minutes=30), session="s2"),
        make_event(src_ip="0.0.0.1", timestamp="soon"),
        make_event(src_ip="0.0.0.2", timestamp=log_timestamp(minutes=30)),
        *(make_event(src_ip=f"0.0.0.{host}") for host in range(2, 7)),
        make_event(src_ip=None),
    ],
    "geo_lookups": [
        make_geo_lookup(0, "0.0.0.1", "Superseded"),
        make_geo_lookup(1, "0.0.0.1", "A"),
        make_geo_lookup(2, "0.0.0.2", "B", isp=None),
        make_geo_lookup(3, "0.0.0.3", "C", asn="AS2"),
        make_geo_lookup(4, "0.0.0.4", "A", lat=None, asn="AS2"),
        make_geo_lookup(6, "0.0.0.5", "B"),
        make_geo_lookup(5, "0.0.0.5", "B", status="fail", fetched_at=at(days=1)),
    ],
    "geo_ranges": [
        {"range_id": 1, "ip_start": 1, "ip_end": 4, "country": "A"},
        {"range_id": 2, "ip_start": 3, "ip_end": 3, "country": "C"},
    ],
    "country_offsets": [
        {"country": "A", "utc_offset": 6.0},
        {"country": "B", "utc_offset": -0.5},
    ],
}
EXPECTED_ORIGINS = {
    origins.geo_coverage: [
        ("placed", 3, 6),
        ("no_coordinates", 1, 1),
        ("failed", 1, 1),
        ("not_looked_up", 1, 1),
    ],
    origins.geo_source_agreement: [
        ("A", "A", 2, 4, True),
        ("B", "A", 1, 2, False),
        ("C", "C", 1, 1, True),
        (None, None, 2, 2, False),
    ],
    origins.country_traffic_share: [("A", 3, 0.3), ("B", 2, 0.2), ("C", 1, 0.1)],
    origins.geo_volume_drilldown: [
        ("total", None, None, 6, 1, 3, 2),
        ("country", "A", None, 3, 1, 1, 2),
        ("country", "B", None, 2, 0, 1, 1),
        ("country", "C", None, 1, 0, 1, 1),
        ("isp", "A", "P", 3, 1, 1, 2),
        ("isp", "B", None, 2, 0, 1, 1),
        ("isp", "C", "P", 1, 0, 1, 1),
    ],
    origins.multi_country_networks: [("AS1", 2, ["A", "B"], 5)],
    origins.timezone_band_volume: [(True, 1, 3), (False, 1, 2), (None, 1, 1)],
    origins.local_hour_profile: [
        ("A", 5, 1, 1, 0.5),
        ("A", 6, 1, 1, 0.5),
        ("B", 23, 1, 1, 0.5),
        ("B", 0, 1, 1, 0.5),
    ],
    origins.geo_at_event_time: [
        (date(2025, 3, 2), None, 1, 1),
        (MONDAY, "A", 2, 2),
        (MONDAY, "B", 3, 2),
        (MONDAY, "C", 1, 1),
        (MONDAY, None, 2, 1),
    ],
}

# Three hosts in one /24 subnet, two in another, and one row with a null source IP.
TRAFFIC_EVENTS = [
    make_event(RELAY_EVENT_ID, src_ip="1.1.1.1", dst_ip="Host", dst_port=80, hassh="h"),
    make_event(
        RELAY_EVENT_ID,
        src_ip="1.1.1.1",
        dst_ip="host",
        dst_port=8080,
        timestamp=log_timestamp(days=1),
    ),
    make_event(
        None, src_ip="1.1.1.1", dst_port=443, timestamp="soon", hassh="h", session="s2"
    ),
    make_event(RELAY_EVENT_ID, src_ip="1.1.1.2", dst_ip="Host", dst_port=80, ja4="h"),
    make_event(
        RELAY_EVENT_ID,
        src_ip="1.1.1.3",
        dst_ip="Host",
        timestamp=log_timestamp(days=1, minutes=59),
    ),
    make_event(src_ip="1.1.2.1", timestamp=log_timestamp(hours=23)),
    make_event(src_ip="1.1.2.2", timestamp=None),
    make_event(src_ip=None, timestamp=log_timestamp(hours=1)),
]
BUSY_HOURS = {0: (4, 3, 2), 1: (1, 0, 1), 23: (1, 1, 0)}
EXPECTED_TRAFFIC = {
    traffic.daily_rhythm: [
        (hour, *BUSY_HOURS.get(hour, (0, 0, 0))) for hour in range(24)
    ],
    traffic.new_and_returning_hosts: [(MONDAY, 3, 3, 0, 3), (TUESDAY, 2, 1, 1, 4)],
    traffic.ip_traffic_share: [
        ("1.1.1.1", 3, 3 / 8, 3 / 8),
        ("1.1.1.2", 1, 1 / 8, 4 / 8),
        ("1.1.1.3", 1, 1 / 8, 5 / 8),
        ("1.1.2.1", 1, 1 / 8, 6 / 8),
        ("1.1.2.2", 1, 1 / 8, 7 / 8),
    ],
    traffic.host_activity_span: [
        ("1.1.1.1", 3, at(), at(days=1), 2),
        ("1.1.1.2", 1, at(), at(), 1),
        ("1.1.1.3", 1, at(days=1, minutes=59), at(days=1, minutes=59), 1),
        ("1.1.2.1", 1, at(hours=23), at(hours=23), 1),
        ("1.1.2.2", 1, None, None, 0),
    ],
    traffic.fingerprint_clusters: [
        ("hassh", "h", 2, 1, 2, at(), at()),
        ("ja4", "h", 1, 1, 1, at(), at()),
    ],
    traffic.subnet_clusters: [("1.1.1", 3, 5)],
    traffic.dst_port_counts: [(80, 2), (443, 1), (8080, 1)],
    traffic.filter_tunnel_ports: [
        (RELAY_EVENT_ID, at(), "1.1.1.1", "s1", "Host", 80, None, None),
        (RELAY_EVENT_ID, at(), "1.1.1.2", "s1", "Host", 80, "h", None),
        (None, None, "1.1.1.1", "s2", None, 443, None, None),
    ],
    traffic.tunnel_event_types: [(RELAY_EVENT_ID, 2)],
    traffic.tunnel_destinations: [("Host", 80, 2, 2), ("host", 8080, 1, 1)],
}


@pytest.mark.parametrize("query", EXPECTED_ORIGINS)
def test_origin_queries(check, query):
    check(query, EXPECTED_ORIGINS[query], **GEO_INPUTS)


@pytest.mark.parametrize("query", EXPECTED_TRAFFIC)
def test_traffic_queries(check, query):
    check(query, EXPECTED_TRAFFIC[query], TRAFFIC_EVENTS)


def test_top_attackers_panel_limits_to_twenty_and_breaks_ties_ascending(check):
    rows = [make_login(name, src_ip="z", sensor=name) for name in "ba"] + [
        command("w", src_ip="z")
    ]
    rows += [make_event(src_ip=f"h{n:02}") for n in range(20)]
    tied_attackers = [
        (n + 2, f"h{n:02}", 1, 0, 0, 1, 1, None, None, None) for n in range(19)
    ]
    expected = [(1, "z", 3, 2, 1, 1, 2, "a", "A", "P"), *tied_attackers]
    check(
        traffic.top_attackers_panel,
        expected,
        rows,
        geo_lookups=[make_geo_lookup(1, "z", "A", lat=None)],
    )


def test_quality_report_counts_each_defect_and_accepts_empty_strings(check):
    rows = [
        make_event(None, timestamp="2025-02-30T00:00:00Z", src_ip=None, session=None),
        make_login(password=None, src_ip="192.0.2.01", ship_date=TUESDAY),
        make_login("", "", session=""),
        command(None),
        command("", sensor="b"),
    ]
    check(
        ingestion.event_quality_report, [("a", 4, *[1] * 8), ("b", 1, *[0] * 8)], rows
    )


def test_reshipped_lines_match_only_earlier_shipments_from_same_sensor(check):
    lines = make_shipment(["x", "x", " "]) + make_shipment(
        ["x", "x", "x ", " "], shipped_at=at(hours=1)
    )
    lines += make_shipment(["x"], "b", at(hours=2))
    expected = [
        ("a", at(), 2, 0, None),
        ("a", at(hours=1), 3, 2, at()),
        ("b", at(hours=2), 1, 0, None),
    ]
    check(ingestion.reshipped_lines, expected, log_lines=lines)


def test_sensor_yield_counts_values_exclusive_to_each_sensor(check):
    rows = [
        make_login(),
        make_login(password=None),
        command("id", sensor="b"),
        make_event(src_ip="x", sensor="b"),
    ]
    expected = [
        ("a", "addresses", 1, 0),
        ("a", "credentials", 1, 1),
        ("b", "addresses", 2, 1),
        ("b", "commands", 1, 1),
    ]
    check(ingestion.sensor_yield, expected, rows)


def test_schema_profile_counts_null_fields_as_present_but_not_populated(check):
    records_with_eventid = [{"eventid": "e", "k": None}, {"k": "", "eventid": "e"}]
    lines = make_shipment([*records_with_eventid, {"K": {"in": 1}}, "[]"])
    expected = [("e", "eventid", 2, 2), ("e", "k", 2, 1), (None, "K", 1, 1)]
    check(ingestion.schema_profile, expected, log_lines=lines)


def test_every_geo_response_is_parsed_or_reported_as_malformed(spark):
    valid_template = '{"query": "%s", "status": "success", "isp": "a\\"b", "lat": 1}'
    duplicate_key_json = (
        '{"query": "twice", "status": "fail", "message": "x", "message": "y"}'
    )
    bodies = [
        f"[{valid_template % 'first'}, {duplicate_key_json}]",
        f"[7, null, [], {json.dumps(valid_template % 'quoted')}, {valid_template % 'second'}]",
        f"[{valid_template % 'cut'}",
    ]
    rows = [
        {"request_id": n, "fetched_at": at(), "body": body}
        for n, body in enumerate(bodies)
    ]
    responses_df = make_input_df(spark, "geo_batches", rows)
    expected = [("first", 'a"b', 1.0), ("twice", None, None), ("second", 'a"b', 1.0)]
    assert_rows(
        locations.parse_response_locations(responses_df).select("ip", "isp", "lat"),
        expected,
    )
    assert_rows(
        locations.unreadable_responses(responses_df).select("request_id"), [(2,)]
    )


def test_blocklist_entries_expire_after_retention_period(check):
    rows = [make_login(timestamp=log_timestamp(days=day)) for day in (0, 7, 15)]
    blocking_retentions_by_day = {3: (), 10: (7, 30), 18: (30,)}
    expected = [
        (
            date(2025, 3, day),
            retention,
            1,
            int(retention in blocking_retentions),
            float(retention in blocking_retentions),
        )
        for day, blocking_retentions in blocking_retentions_by_day.items()
        for retention in (1, 7, 30)
    ]
    check(credentials.blocklist_backtest, expected, rows)


def test_credential_breadth_counts_empty_but_not_null_passwords(check):
    rows = [make_login(password=password) for password in ("", "", "x", None)] + [
        make_login("Root")
    ]
    check(credentials.credential_breadth, [("root", 3, 2, 2), ("Root", 1, 1, 1)], rows)


def test_password_spraying_requires_five_distinct_usernames(check):
    rows = [
        make_login(username, "five", success=username == "a") for username in "aabcde"
    ]
    rows += [make_login(username, "four") for username in [*"abcdd", None]]
    rows += [make_login("e", "four", src_ip="other")]
    check(credentials.password_spraying, [("192.0.2.1", "five", 5, 6, 2)], rows)


def test_wordlist_coverage_deduplicates_entries_and_includes_unused_lists(check):
    entries = [
        ("used", "toor"),
        ("used", "toor"),
        ("used", "never"),
        ("unused", "Toor"),
    ]
    wordlist_rows = [
        {"wordlist": name, "username": "root", "password": password}
        for name, password in entries
    ]
    rows = [
        make_login(),
        make_login(src_ip=None),
        make_login("x"),
        make_login("y"),
        make_login(password=None),
    ]
    expected = [("used", 2, 1, 2, 1, 0.5), ("unused", 1, 0, 0, 0, 0.0)]
    check(credentials.wordlist_coverage, expected, rows, wordlists=wordlist_rows)


def test_subnet_rate_evasion_requires_21_logins_with_no_host_over_20(check):
    logins_by_ip = {
        "1.1.1.1": 20,
        "1.1.1.2": 1,
        "1.1.2.1": 19,
        "1.1.2.2": 1,
        "1.1.3.1": 21,
        "1.1.3.2": 1,
    }
    rows = [
        make_login(src_ip=ip)
        for ip, count in logins_by_ip.items()
        for _ in range(count)
    ]
    rows += [make_login(src_ip="1.1.2.2", timestamp=log_timestamp(hours=1))]
    check(credentials.subnet_rate_evasion, [("1.1.1", at(), 21, 2, 20)], rows)


def test_credential_spread_first_day_window_excludes_24_hour_boundary(check):
    timestamp_by_ip = {
        "b": log_timestamp(),
        "a": log_timestamp(),
        "c": log_timestamp(days=1, microseconds=-1),
        "d": log_timestamp(days=1),
    }
    rows = [make_login(src_ip=ip, timestamp=ts) for ip, ts in timestamp_by_ip.items()]
    rows += [make_login("rare", src_ip=ip) for ip in "aab"] + [
        make_login("rare", src_ip="c", timestamp=None)
    ]
    check(credentials.credential_spread, [("root", "toor", 4, at(), "a", 3)], rows)


def test_command_matching_multiple_rules_counts_once_per_technique(check):
    rows = [
        command("uname -a"),
        command("uname; nohup x", session=None),
        command("Uname"),
    ]
    check(behaviour.technique_summary, [("T1082", 2, 1, 1), ("T1059", 1, 0, 1)], rows)


def test_technique_summary_applies_last_of_1001_rules(check):
    rules = make_rule_rows(
        (f"T{n // 1000}", "recon", f"^tool{n}$") for n in range(1001)
    )
    rows = [command("tool999"), command("tool1000"), command("tool1001")]
    expected = [("T0", 1, 1, 1), ("T1", 1, 1, 1)]
    check(behaviour.technique_summary, expected, rows, technique_rules=rules)


def test_session_summary_uses_min_values_and_ignores_invalid_timestamps(check):
    rows = [
        make_login(success=True, hassh="b"),
        command("w", src_ip="1", hassh="a", timestamp="soon"),
    ]
    rows += [
        make_event(RELAY_EVENT_ID, timestamp=log_timestamp(hours=1)),
        make_event(session=None),
    ]
    rows += [
        make_event("cowrie.session.closed", session="s2", src_ip=None, timestamp=None)
    ]
    expected = [
        ("s1", "1", "a", at(), at(hours=1), 3, 1, 1, 1, True, False),
        ("s2", None, None, None, None, 1, 0, 0, 0, False, True),
    ]
    check(behaviour.session_summary, expected, rows)


def test_attack_funnel_stage_requires_all_previous_stages(check):
    stage_events = [
        make_event(hassh="h"),
        make_login(),
        make_login(success=True),
        command("id"),
        command("nohup x"),
    ]
    rows = [
        row | {"session": str(depth)}
        for depth in range(1, 6)
        for row in stage_events[:depth]
    ]
    rows += [command("nohup x", session="without login")]
    check(behaviour.attack_funnel, [("h", 5, 4, 3, 2, 1), (None, 1, 0, 0, 0, 0)], rows)


def test_normalized_command_is_rare_with_three_hosts_but_not_four(check):
    rows = [
        command(f"sleep {n}", src_ip=ip) for n, ip in zip([9, 10, 9, 1], [*"abc", None])
    ]
    rows += [command(f"kill {n}", src_ip=str(n)) for n in range(4)]
    check(behaviour.rare_command_shapes, [("sleep 0", 3, 3, 2, "sleep 10", at())], rows)


def test_frequent_command_sets_include_all_subsets_of_long_script(check):
    script = list("abcdefghijk")
    rows = [command(text, session=session) for session in "123" for text in script]
    rows += [command(text, session=session) for session in "12" for text in "xy"]
    itemsets = (
        itemset
        for size in range(2, 14)
        for itemset in combinations([*script, "x", "y"], size)
    )
    expected = [
        (list(itemset), 2 if itemset[-1] in "xy" else 3) for itemset in itemsets
    ]
    check(behaviour.frequent_command_sets, expected, rows)


def test_payload_server_counts_once_per_command_ignoring_case_and_port(check):
    rows = [
        command(
            "http://A.example:81/x https://a.example HTTP://b.example ftp://c.example"
        )
    ]
    rows += [
        command(
            "curl https://a.example/y", src_ip=None, timestamp=log_timestamp(days=1)
        )
    ]
    check(behaviour.payload_servers, [("a.example", 2, 1, 1, at(), at(days=1))], rows)


def test_uploads_are_grouped_by_checksum(check):
    lines = [
        make_event(types.FILE_UPLOAD, shasum="aa", filename=name, session=name)
        for name in "yx"
    ]
    lines += [
        make_event(types.FILE_UPLOAD, filename="no checksum"),
        make_event(shasum="no upload"),
    ]
    expected = [("aa", 2, 1, 2, at(), at(), 2, "x")]
    check(behaviour.uploaded_files, expected, log_lines=make_shipment(lines))


def test_operator_groups_link_hosts_transitively_by_subnet_and_payload_server(check):
    rows = [command("http://S.example", src_ip="9.0.0.1"), make_event(src_ip="9.0.0.2")]
    rows += [command("https://s.example", src_ip=ip) for ip in ("10.0.0.1", "::1")]
    expected = [(ip, "10.0.0.1", 3) for ip in ("9.0.0.1", "9.0.0.2", "10.0.0.1")]
    check(
        relations.operator_groups,
        [*expected, ("192.0.2.1", "192.0.2.1", 1)],
        [*rows, make_event()],
    )


def test_suspicion_score_propagates_through_shared_credential(check):
    # Each linked host gets half of the propagated score; the dropper also gets the restart probability.
    rows = [
        make_login(src_ip="dropper"),
        command("nohup x", src_ip="dropper"),
        make_login(src_ip="friend"),
    ]
    expected = [("dropper", 0.85 / 2 + 0.15), ("friend", 0.85 / 2), ("stranger", 0.0)]
    check(
        relations.host_suspicion_scores,
        expected,
        [*rows, make_login("other", src_ip="stranger")],
    )
