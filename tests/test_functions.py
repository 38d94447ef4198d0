"""Edge case tests for column expressions. The malformed inputs are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from decoylens.functions import addresses, display, text, times
from tests import support


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, zone):
    event_time = times.parse_event_time("value")
    with support.override_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(
            spark,
            times.format_iso_timestamp(event_time),
            {
                "2025-03-09T07:08:27.344138Z": "2025-03-09T07:08:27.344138+00:00",
                "2025-03-09T02:30:00": "2025-03-09T02:30:00.000000+00:00",
                "2025-03-09T23:30:00.5-02:00": "2025-03-10T01:30:00.500000+00:00",
                "1969-12-31T23:59:59.999999Z": "1969-12-31T23:59:59.999999+00:00",
                "junk": None,
            },
        )
        late_evening = "2025-03-09T23:30:00-02:00"
        assert_maps(
            spark, times.utc_date(event_time), {late_evening: date(2025, 3, 10)}
        )
        assert_maps(
            spark, times.utc_hour(event_time), {late_evening: datetime(2025, 3, 10, 1)}
        )
        assert_maps(
            spark,
            times.format_hour(event_time),
            {late_evening: "2025-03-10 01:00:00+00:00"},
        )


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [None, "", "2025", "2025-03-09", "07:08:27", "2025-03-09 07:08:27Z"]
    invalid += ["2025-02-30T00:00:00Z", "2025-03-09T25:61:00Z", "0000-01-01T00:00:00Z"]
    suffixes = (".Z", ".1234567Z", "Z ", "Z\n", "UTC", "+01")
    invalid += [f"2025-03-09T07:08:27{suffix}" for suffix in suffixes]
    assert_maps(spark, times.parse_event_time("value"), dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.ip_addresses(v=4), min_size=30, max_size=60))
def test_ipv4_to_long_round_trip(spark, sample):
    sample = [
        *sample,
        ipaddress.ip_address(0),
        ipaddress.ip_address(addresses.MAX_ADDRESS),
    ]
    ip_long = addresses.ipv4_to_long("value")
    assert_maps(spark, ip_long, {str(address): int(address) for address in sample})
    assert_maps(
        spark, addresses.long_to_ipv4(ip_long), {str(ip): str(ip) for ip in sample}
    )


def test_malformed_addresses_yield_null_long_and_subnet(spark):
    malformed = [
        None,
        "",
        "::1",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "1.2.3.04",
        " 1.2.3.4",
    ]
    malformed += ["1.2.3.4\n", "1.2.3.-4", "a.b.c.d", "9999999999999999999.9.9.9"]
    assert_maps(spark, addresses.ipv4_to_long("value"), dict.fromkeys(malformed))
    subnets = {**dict.fromkeys(malformed), "1.2.3.4": "1.2.3"}
    assert_maps(spark, addresses.ipv4_subnet("value"), subnets)


@pytest.mark.parametrize(
    "pattern", [r"\buname\b", r"\Bname", r"\\b", r"a.b", r"nohup\s"]
)
def test_rule_patterns_use_ascii_regex_semantics(spark, pattern):
    texts = [
        "uname",
        "éuname",
        "unameé",
        "unamed",
        "éname",
        "\\b",
        "a\rb",
        "a\nb",
        "nohup\u00a0",
    ]
    matches = text.contains_pattern(F.col("value"), pattern)
    assert_maps(
        spark, matches, {t: bool(re.search(pattern, t, re.ASCII)) for t in texts}
    )


def test_extract_download_hosts_ignores_case_port_and_path(spark):
    assert_maps(
        spark,
        text.extract_download_hosts("value"),
        {
            "wget http://A.example:81/x; curl https://a.EXAMPLE?y": ["a.example"],
            "xhttp://one.example/http://two-2.example": [
                "one.example",
                "two-2.example",
            ],
            "http://https://inner.example": ["https", "inner.example"],
            "HTTP://upper.example ftp://other.example http:// http://_": [],
        },
    )


def test_normalize_command_masks_only_ascii_digits(spark):
    assert_maps(
        spark, text.normalize_command("value"), {"./.1988/x86_64  ٣": "./.0/x0_0  ٣"}
    )


def test_trigrams_use_code_points_and_include_newlines(spark):
    expected = {"a🐟b\nc": ["a🐟b", "🐟b\n", "b\nc"], "aaaa": ["aaa"], "🐟🐟": []}
    assert_maps(spark, text.trigrams("value"), expected)


def test_display_labels(spark):
    passwords = {"": "(empty)", None: "(empty)", " ": " ", "null": "null", "NA": "NA"}
    assert_maps(spark, display.format_password("value"), passwords)
    assert_maps(
        spark,
        display.format_command("value"),
        {"a\nb\r": "a b\r", "🐟" * 91: "🐟" * 90},
    )
    count = F.col("value").cast("long")
    assert_maps(
        spark,
        display.format_count(count),
        {"0": "0", "999": "999", "1234567": "1,234,567"},
    )
