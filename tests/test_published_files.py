"""Tests for published CSV and JSON files. The adversarial credentials are synthetic."""

import csv
import json
from itertools import product

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from decoylens.errors import MissingInputError, TableContractError
from decoylens.plans import exports
from decoylens.sources.published import (
    GOLD_COMMANDS,
    GOLD_HOURLY,
    GOLD_IPS,
    GOLD_IPS_GEO,
    GOLD_STATS,
)
from tests.awkward_capture import PASSWORDS
from tests.support import (
    assert_rows,
    at,
    make_events_df,
    make_login,
    read_published_text,
)

ADVERSARIAL_TEXT = st.text(
    st.sampled_from("\"\\,\r\n\t #N\x00\ufeff'a") | st.characters(codec="utf-8")
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@example({(text, text) for text in map("".join, product('"\\,\r\n #\x00a', repeat=4))})
@given(st.sets(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=40, max_size=80))
def test_credentials_export_round_trips_arbitrary_text(spark, tmp_path_factory, pairs):
    pairs = pairs | {
        (password, password) for password in PASSWORDS if password is not None
    }
    folder = tmp_path_factory.mktemp("export")
    exported = exports.export_credentials(
        make_events_df(spark, (make_login(*p) for p in pairs)), folder
    )
    assert_rows(exported, [(*pair, 1, 0) for pair in pairs])

    (part_file,) = (folder / "credentials.csv").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["username", "password", "tries", "successes"]
    assert {tuple(row[:2]) for row in rows} == pairs


def test_rerun_overwrites_export(spark, tmp_path):
    exports.export_credentials(
        make_events_df(spark, [make_login("old", "x")]), tmp_path
    )
    rows = [
        make_login("new", "x"),
        make_login("new", "x", success=True),
        make_login("new", None),
    ]
    exported = exports.export_credentials(make_events_df(spark, rows), tmp_path)
    assert_rows(exported, [("new", "x", 2, 1)])


def test_round_trip_distinguishes_null_from_empty_string(spark, tmp_path):
    rows = [
        ("", 2, "", None, 0.0, -1e-7, None, ""),
        ("x", 1, None, "", 1.5, 2.5, "\\N", "null"),
    ]
    GOLD_IPS_GEO.write(spark.createDataFrame(rows, GOLD_IPS_GEO.schema), tmp_path)
    assert_rows(GOLD_IPS_GEO.read(spark, tmp_path), rows)


def test_reads_single_files_written_by_other_tools(spark, tmp_path):
    (tmp_path / "gold_commands.csv").write_bytes(
        b'input,n\r\n"echo ""a,b"" \\",3\r\n007,1\r\n'
    )
    (tmp_path / "gold_hourly.csv").write_bytes(
        b"hour,count\r\n2025-03-03 07:00:00+00:00,5\r\n"
    )
    (tmp_path / "gold_stats.json").write_text(json.dumps({"total_events": 9}, indent=2))
    assert_rows(GOLD_COMMANDS.read(spark, tmp_path), [('echo "a,b" \\', 3), ("007", 1)])
    assert_rows(GOLD_HOURLY.read(spark, tmp_path), [(at(hours=7), 5)])
    assert_rows(GOLD_STATS.read(spark, tmp_path), [(9, *[None] * 8)])


def test_write_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(TableContractError, match="gold_ips must be"):
        GOLD_IPS.write(spark.sql("SELECT 'x' AS src_ip, 1L AS count"), tmp_path)
    with pytest.raises(MissingInputError, match="gold_ips not found"):
        GOLD_IPS.read(spark, tmp_path)


def test_blocklist_has_one_cidr_per_line_sorted_by_address(spark, tmp_path):
    hosts = [
        "10.0.0.9",
        "9.0.0.1",
        "10.0.0.8",
        "10.0.0.10",
        "10.0.0.11",
        "10.0.0.12",
        "::1",
    ]
    events = make_events_df(spark, (make_login(src_ip=host) for host in hosts))
    cidr_blocks = exports.export_blocklist(events, tmp_path)
    assert_rows(
        cidr_blocks,
        [("9.0.0.1/32", 1, 1), ("10.0.0.8/30", 4, 4), ("10.0.0.12/32", 1, 1)],
    )
    assert (
        read_published_text(tmp_path / "blocklist.txt")
        == "9.0.0.1/32\n10.0.0.8/30\n10.0.0.12/32\n"
    )
