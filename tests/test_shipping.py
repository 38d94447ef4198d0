"""Tests for shipping logs to the raw archive. The malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from decoylens.errors import ConfigurationError
from decoylens.plans import shipping
from decoylens.sources import raw_logs
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    make_login,
    override_conf,
    make_shipment,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "2048",
}


def ship_rows(spark, folder, rows):
    source = folder / f"source-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table("log_lines", rows), source)
    return shipping.ship_logs(spark, str(source), str(folder / "archive"))


def read_archived_parts(folder, ship_date="2025-03-03", sensor="a"):
    parts = sorted(
        (folder / "archive" / f"ship_date={ship_date}" / f"sensor={sensor}").glob(
            "part-*"
        )
    )
    return [part.read_bytes().decode() for part in parts]


def test_large_shipment_preserves_line_order_across_part_files(spark, tmp_path):
    lines = [f'{{"n": {n}}}' for n in range(900)] + ["", "  padded ", '{"cut', "🐟", ""]
    rows = make_shipment(lines) + make_shipment(["other"], sensor="b")
    random.Random(1).shuffle(rows)
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        ship_rows(spark, tmp_path, rows)
    parts = read_archived_parts(tmp_path)
    assert len(parts) > 1
    assert "".join(parts) == "".join(f"{line}\n" for line in lines)


def test_later_shipment_overwrites_only_its_sensor_and_date_partition(spark, tmp_path):
    first_batch = make_shipment([make_login(), make_login(), "junk"]) + make_shipment(
        [make_login()], sensor="b"
    )
    ship_rows(spark, tmp_path, first_batch + make_shipment([{}], shipped_at=at(days=1)))
    second_batch = make_shipment([{}, {}], shipped_at=at(hours=1)) + make_shipment(
        ["short"], shipped_at=at(hours=2)
    )
    expected = [
        ("a", date(2025, 3, 3), 1, 0, 0),
        ("b", date(2025, 3, 3), 1, 1, 1),
        ("a", date(2025, 3, 4), 1, 1, 0),
    ]
    for _ in range(2):
        assert_rows(ship_rows(spark, tmp_path, second_batch), expected)
        assert read_archived_parts(tmp_path) == ["short\n"]


def test_line_counts_are_recomputed_only_for_changed_dates(spark, tmp_path):
    def list_count_files():
        return set(
            tmp_path.glob("archive/_summaries/line_counts/ship_date=2025-03-03/part-*")
        )

    ship_rows(spark, tmp_path, make_shipment([make_login()]))
    files_before = list_count_files()
    report = ship_rows(
        spark, tmp_path, make_shipment([{}, ""], sensor="", shipped_at=at(days=1))
    )
    assert_rows(
        report, [("a", date(2025, 3, 3), 1, 1, 1), ("", date(2025, 3, 4), 2, 1, 0)]
    )
    assert files_before and list_count_files() == files_before


def test_log_file_is_archived_unchanged_in_utc_date_partition(spark, tmp_path):
    content = "".join(
        f'{{"eventid": "cowrie.login.failed", "n": {n}}}\r\n\n' for n in range(400)
    )
    (tmp_path / "live.json").write_text(content)
    shipped_at = datetime(2025, 3, 2, 23, tzinfo=timezone(timedelta(hours=-2)))
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        log = f"{tmp_path}/live.json"
        archive = f"{tmp_path}/archive"
        report = shipping.ship_file(spark, log, "a", archive, shipped_at)
    assert_rows(report, [("a", date(2025, 3, 3), 800, 400, 400)])
    assert "".join(read_archived_parts(tmp_path)) == content


def test_byte_order_mark_is_preserved_and_parsed_consistently_on_every_line(
    spark, tmp_path
):
    lines = ["\ufeff{}", "\ufeff{}", "{}"]
    assert_rows(
        ship_rows(spark, tmp_path, make_shipment(lines)),
        [("a", date(2025, 3, 3), 3, 3, 0)],
    )
    assert_rows(
        raw_logs.read_archive_exact(spark, f"{tmp_path}/archive").select("line"),
        zip(lines),
    )


def test_ship_file_rejects_multiple_files(spark, tmp_path):
    for name in ("one.json", "two.json"):
        (tmp_path / name).write_text("{}\n")
    with pytest.raises(ConfigurationError, match="one file"):
        shipping.ship_file(spark, f"{tmp_path}/*.json", "a", f"{tmp_path}/archive")
