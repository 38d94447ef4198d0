"""A small edge-case dataset covering ties, boundary values, nulls, duplicates and adversarial text.

All data is synthetic, including the credentials and the malformed lines.
"""

import json
import random
from datetime import timedelta, timezone

from decoylens.functions import event_types as types
from decoylens.schemas import LOGGED_FIELDS
from tests.support import at, make_shipment, write_data_folder

FLOODING_IP = "203.0.113.7"
SENSORS = ["a", "A", "007", "", "x/y=z %41"]
IP_ADDRESSES = [
    *(f"192.0.2.{host}" for host in (*range(7, 18), 254, 255)),
    *(f"198.51.{subnet}.1" for subnet in range(6)),
    *(
        "192.0.3.0",
        "0.0.0.0",
        "255.255.255.255",
        "2001:db8::1",
        "",
        "192.0.2.08",
        "192.0.2.256",
    ),
    *(" 192.0.2.9", "192.0.2.9\n", "1.2.3", "1.2.3.4.5", "١.2.3.4", None),
]
PASSWORDS = [
    "",
    " x ",
    "007",
    "7",
    "NA",
    "null",
    "\\N",
    'a"b,c',
    "a\r\nb",
    "\\",
    "é",
    "é",
    "🐟",
]
PASSWORDS += ["￿", "#x", None]
USERS = ["root", "Root", "admin", "", " ", "a,b", "\\N", None]
COMMANDS = [
    *(
        "uname -a",
        "UNAME -A",
        "éuname",
        "unamed",
        "echo PROBE_OK",
        "uname && echo PROBE_OK",
    ),
    *("nohup ./x &", "nohup x", "uname; echo PROBE_OK; nohup\tx", "", "ls", None),
    *(
        "wget http://A.example:81/x https://a.EXAMPLE/y",
        "curl HTTP://no.example http:// x",
    ),
    *("get http://https://b.example/1", "get http://b.example/22", "id 1٢3", "id 45٢6"),
    *(
        "x" * 90 + "one",
        "x" * 90 + "two",
        "🐟" * 89 + "\n\nz",
        'echo "a,b"\r\n\\',
        " lead",
    ),
]
RULES = [
    ("T1082", "recon", r"\buname\b"),
    ("T1082", "recon", "uname -"),
    ("T1497", "sandbox", "PROBE_OK"),
    ("T1497", "recon", "^ls"),
    ("T1059", "payload", r"\bnohup\s"),
]
EVENT_IDS = [
    *[types.LOGIN_FAILED] * 8,
    *[types.COMMAND_INPUT] * 8,
    *[types.LOGIN_SUCCESS] * 3,
    *(
        types.SESSION_CONNECT,
        types.SESSION_CLOSED,
        types.RELAY_REQUEST,
        types.COMMAND_FAILED,
    ),
    *(
        types.LOGIN_PREFIX + "x",
        types.LOGIN_FAILED.upper(),
        types.RELAY_PREFIX + ".data",
        "",
        None,
    ),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-03-03",
    "2025-02-30T00:00:00Z",
    "2025-03-03 01:00:00Z",
]
INVALID_TIMESTAMPS += [
    "2025-03-03T24:00:00Z",
    "2025-03-03T01:00:00.1234567Z",
    "2025-03-03T01:00:00Z\n",
]
COUNTRIES = ["Aland", "aland", 'B, "the" isles', "", "Éire", "Zed", None]
UTC_OFFSETS = {"Aland": 6.0, "aland": 5.75, "": -12.0, "Éire": -0.33, "Nowhere": 14.0}
MALFORMED_LINES = [
    *(
        "",
        " \t",
        "42",
        "null",
        '"text"',
        "[{}]",
        "plain",
        "{'eventid': 'x'}",
        '{"src_ip": "1.2',
    ),
    *(
        '{"a": 1}{"b": 2}',
        '{"a": 1} tail',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        '{"a": "\\q"}',
    ),
]
EDGE_CASE_JSON_OBJECTS = [
    *(
        "{}",
        ' \t{"eventid": null} ',
        '{"SRC_IP": "x", "": 1, "a.b": [], "items": {"x": null}}',
    ),
    '{"eventid": "cowrie.login.failed", "username": true, "password": 1234, "dst_port": "80"}',
    '{"eventid": "cowrie.command.input", "input": ["ls",1], "dst_port": 80.5, "size": "1"}',
    '{"e\\u0076entid": "x", "src_ip": "\\u0031.2.3.4", "dst_port": 2147483648, "size": 1e3}',
    '{"eventid": "é🐟", "größe": false, "dst_port": {"é": 1, "è": 2}}',
    '{"eventid": "cowrie.session.file_upload", "shasum": "ab", "filename": "crond"}',
    '{"eventid": "cowrie.session.file_upload", "shasum": "ab", "src_ip": "192.0.2.8"}',
    '{"eventid": "cowrie.session.file_upload", "shasum": null, "filename": ""}',
]


def write_edge_case_capture(folder, seed=1):
    rng = random.Random(seed)
    events = _random_events(rng, 1_500)
    return write_data_folder(
        folder,
        ssh_events=events,
        log_lines=_random_log_lines(rng, events),
        geo_lookups=[
            {"lookup_id": n, **_random_geo_lookup(rng)}
            for n in rng.sample(range(999), 150)
        ],
        geo_batches=_random_geo_responses(rng),
        geo_ranges=_random_ip_ranges(rng),
        session_labels=[
            {"session": f"s{i:x}", "family": rng.choice("ab")} for i in range(0, 200, 3)
        ],
        technique_rules=[
            {
                "rule_id": rule_id,
                "technique": technique,
                "phase": phase,
                "pattern": pattern,
            }
            for rule_id, (technique, phase, pattern) in enumerate(RULES)
        ],
        country_offsets=[
            {"country": name, "utc_offset": hours}
            for name, hours in UTC_OFFSETS.items()
        ],
        wordlists=[
            {"wordlist": name, "username": user, "password": rng.choice(PASSWORDS[:-1])}
            for name, user in [("common", "root"), ("", "admin"), ("unused", "nobody")]
            * 12
        ],
    )


def _random_datetime(rng):
    """Return a random datetime, biased so that gaps often fall within a microsecond of a threshold."""
    return at(
        hours=rng.choice([*[23] * 9, *[24] * 5, 0, 1, 7, 14, 47, 48, 72, 73, 146, 170]),
        minutes=rng.choice([0, 0, 0, 1, 2, 5, 10, 59]),
        microseconds=rng.choice([0, 0, 1, -1, 30_000_000]),
    )


def _random_timestamp_string(rng):
    if rng.random() < 0.05:
        return rng.choice(INVALID_TIMESTAMPS)
    utc_time = _random_datetime(rng)
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
    local_iso = utc_time.replace(tzinfo=timezone.utc).astimezone(tz).isoformat()
    return rng.choice([utc_time.isoformat() + "Z", utc_time.isoformat(), local_iso])


def _random_event(rng, **overrides):
    return {
        "eventid": rng.choice(EVENT_IDS),
        "timestamp": _random_timestamp_string(rng),
        "src_ip": FLOODING_IP if rng.random() < 0.33 else rng.choice(IP_ADDRESSES),
        "session": rng.choice(
            ["s0", f"s{rng.randrange(200):x}", rng.choice([None, "", "s1"])]
        ),
        "username": rng.choice(USERS),
        "password": rng.choice(PASSWORDS),
        "input": rng.choice(COMMANDS),
        "dst_port": rng.choice([None, 80, 443, 8080, 2223]),
        "dst_ip": rng.choice([None, "probe.example", "Probe.example"]),
        "hassh": rng.choice([None, None, "", "h1", "h2"]),
        "ja4": rng.choice([None, None, "h1"]),
        "version": rng.choice([None, None, "SSH-2.0-a"]),
        "sensor": rng.choice(SENSORS),
        "ship_date": at(days=rng.randrange(4)).date(),
        **overrides,
    }


def _random_events(rng, count):
    events = [_random_event(rng) for _ in range(count)]
    for host_id in range(6):
        host_fields = {
            "src_ip": f"10.0.{host_id}.1",
            "session": f"t{host_id}",
            "sensor": "early",
        }
        for link_id in (host_id, host_id + 1):
            time_fields = {"timestamp": f"{at(seconds=link_id).isoformat()}Z"}
            login_fields = {
                "username": "u",
                "password": f"rare{link_id}",
                "eventid": types.LOGIN_FAILED,
            }
            download_fields = {
                "input": f"wget http://c{link_id}.example",
                "eventid": types.COMMAND_INPUT,
            }
            events += [
                _random_event(rng, **host_fields, **time_fields, **login_fields),
                _random_event(rng, **host_fields, **time_fields, **download_fields),
            ]
    events.append(
        _random_event(
            rng, src_ip="10.0.3.1", eventid=types.COMMAND_INPUT, input="nohup x"
        )
    )
    late_shipment = {"ship_date": at(days=9).date()}
    return (
        events
        + rng.sample(events, 80)
        + [row | late_shipment for row in rng.sample(events, 80)]
    )


def _random_log_lines(rng, existing_events):
    new_events = [_random_event(rng) for _ in range(300)]
    rows = []
    for sensor in SENSORS:
        sensor_events = [
            row for row in existing_events[:100] + new_events if row["sensor"] == sensor
        ]
        for hours in (240, 250, 263.999, 264):
            log_records = [
                {key: row.get(key) for key in LOGGED_FIELDS if row.get(key) is not None}
                for row in rng.choices(sensor_events, k=rng.randrange(5, 40))
            ]
            lines = (
                log_records
                + rng.sample(MALFORMED_LINES, 5)
                + rng.sample(EDGE_CASE_JSON_OBJECTS, 3)
            )
            rows += make_shipment(
                rng.sample(lines, len(lines)), sensor, at(hours=hours)
            )
    return rows + make_shipment(["", " "], "quiet", at(days=10))


def _random_location(rng):
    return {
        "country": rng.choice(COUNTRIES),
        "country_code": rng.choice(["XA", "", None]),
        "lat": rng.choice([0.0, 1.5, -33.8688, 1e-7, None]),
        "lon": rng.choice([0.0, 2.0, 151.2093, -0.1, None]),
        "isp": rng.choice(["Host", "HOST", "", 'A "B", C', None]),
        "asn": rng.choice(["AS1 One", "AS1 One", "AS2 Two", "", None]),
    }


def _random_geo_lookup(rng):
    is_flooding_ip = rng.random() < 0.33
    overrides = (
        {"country": rng.choice(["Aland", "Aland", None]), "asn": None}
        if is_flooding_ip
        else {}
    )
    return {
        "ip": FLOODING_IP if is_flooding_ip else rng.choice(IP_ADDRESSES[1:-1]),
        "fetched_at": _random_datetime(rng),
        "status": rng.choice([*["success"] * 12, "fail", "SUCCESS", None]),
        **_random_location(rng),
        **overrides,
    }


def _random_geo_responses(rng):
    api_field_names = {"ip": "query", "country_code": "countryCode", "asn": "as"}

    def make_body():
        results = [
            {api_field_names.get(k, k): v for k, v in _random_geo_lookup(rng).items()}
            for _ in range(8)
        ]
        results[0] |= {
            "lat": rng.choice(["1.5", 7, True]),
            "query": f"10.0.{rng.randrange(3)}.1",
        }
        invalid_results = [1, None, '{"query": "quoted"}', [], {"status": "success"}]
        return json.dumps(results + invalid_results, default=str)

    edge_case_bodies = [
        None,
        "",
        "[]",
        "slow down",
        '{"status": "fail"}',
        make_body()[:-5],
        make_body() + make_body(),
    ]
    return [
        {
            "request_id": request_id,
            "fetched_at": at(hours=rng.choice([1, 24, 170])),
            "body": body,
        }
        for request_id, body in enumerate(
            edge_case_bodies + [make_body() for _ in range(12)]
        )
    ]


def _random_ip_ranges(rng):
    base_ip = 0xC0000200
    bounds = [
        (base_ip + rng.randrange(20), base_ip + rng.randrange(24)) for _ in range(14)
    ]
    bounds += [
        bounds[0],
        (base_ip + 255, base_ip + 256),
        (base_ip - 200_000, base_ip + 200_000),
        (0, 0),
    ]
    bounds += [
        (0xC6330101, 0xC6330401),
        (0xFFFF0000, 0xFFFFFFFF),
        (0xCB000000, 0xCBFFFFFF),
    ]
    return [
        {
            "range_id": range_id,
            "ip_start": start,
            "ip_end": end,
            **_random_location(rng),
        }
        for range_id, (start, end) in zip(rng.sample(range(99), len(bounds)), bounds)
    ]
