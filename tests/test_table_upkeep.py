"""Test that tables stay consistent when jobs are rerun, reordered or interrupted."""

import json
import re
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from decoylens.errors import ConfigurationError, MissingInputError
from decoylens.operators.events import with_event_date
from decoylens.operators.shipments import deduplicate_events
from decoylens.plans import event_table, incremental, purge
from decoylens.plans.enrichment import LocationCache
from decoylens.schemas import LONG, columns
from decoylens.sources import filesystem
from decoylens.sources.snapshots import SnapshotStore
from tests.support import (
    STRESS_CONF,
    assert_rows,
    at,
    make_event,
    make_events_df,
    make_input_df,
    make_login,
    override_conf,
    make_shipment,
    log_timestamp,
)


def list_data_files(folder):
    return {
        path.relative_to(folder) for path in folder.rglob("*.parquet") if path.is_file()
    }


def stop(*_):
    raise InterruptedError


def test_load_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    # The malformed lines are synthetic.
    first = make_shipment(
        [make_event(), "", '{"cut', make_event(timestamp="soon"), make_event()]
    )
    second = make_shipment(
        [make_event(timestamp=log_timestamp(days=1)), "42"], shipped_at=at(days=1)
    )
    for rows in (first[:3], first, first + second, second):
        event_table.load_lines(
            make_input_df(spark, "log_lines", rows), f"{tmp_path}/loaded"
        )

    events_df = event_table.read_loaded_events(spark, f"{tmp_path}/loaded")
    expected = [
        (1, date(2025, 3, 3)),
        (4, None),
        (5, date(2025, 3, 3)),
        (1, date(2025, 3, 4)),
    ]
    assert_rows(events_df.select("line_no", "event_date"), expected)
    quarantine_df = event_table.read_quarantined_lines(spark, f"{tmp_path}/loaded")
    assert_rows(quarantine_df, [("a", at(), 3, '{"cut'), ("a", at(days=1), 2, "42")])
    assert (tmp_path / "loaded" / "kind=events" / "event_date=2025-03-04").is_dir()


def test_rerun_completes_partial_merge(spark, tmp_path):
    table_path = f"{tmp_path}/events"
    existing_rows = [make_login(), make_login(), make_event(timestamp=None)]
    event_table.create_event_table(make_events_df(spark, existing_rows), table_path)
    new_rows = [
        make_login(password=None),
        make_login(password=""),
        make_login(password=""),
        make_event(timestamp="soon"),
    ]
    lines = make_shipment(
        new_rows + existing_rows, shipped_at=at(days=1)
    ) + make_shipment(new_rows, shipped_at=at(days=2))

    event_table.merge_lines(make_input_df(spark, "log_lines", lines[:1]), table_path)
    unchanged = ("a", date(2025, 3, 3), 3, 0, 3)
    for num_existing in (1, 3):
        report_df = event_table.merge_lines(
            make_input_df(spark, "log_lines", lines), table_path
        )
        assert_rows(
            report_df,
            [unchanged, ("a", date(2025, 3, 4), num_existing, 3 - num_existing, 3)],
        )


def test_merge_rerun_does_not_publish_uncommitted_task_output(spark, tmp_path):
    table_path = f"{tmp_path}/events"
    incoming_df = make_events_df(spark, [make_login()])
    event_table.create_event_table(make_events_df(spark, [make_event()]), table_path)
    # Simulate a killed job: task output is staged under _temporary until the job commits.
    event_table.create_event_table(incoming_df, f"{tmp_path}/task")
    shutil.copytree(
        f"{tmp_path}/task", f"{table_path}/_temporary/0/task_1_0001_m_000000"
    )

    event_table.insert_missing(incoming_df, table_path)
    assert_rows(
        event_table.read_event_table(spark, table_path).select("username"),
        [(None,), ("root",)],
    )


def test_compaction_keeps_earliest_duplicate_and_is_idempotent(spark, tmp_path):
    rows = [
        make_login(ship_date=date(2025, 3, 9)),
        make_login(),
        make_login(sensor="b"),
        make_event(timestamp="soon"),
    ]
    event_table.create_event_table(make_events_df(spark, rows), f"{tmp_path}/raw")
    report_df = event_table.compact(spark, f"{tmp_path}/raw", f"{tmp_path}/once")
    assert_rows(report_df, [(date(2025, 3, 3), 3, 2, 1), (None, 1, 1, 0)])
    compacted_df = event_table.read_event_table(spark, f"{tmp_path}/once")
    assert_rows(compacted_df.select("ship_date"), [(date(2025, 3, 3),)] * 3)
    rerun_report_df = event_table.compact(
        spark, f"{tmp_path}/once", f"{tmp_path}/twice"
    )
    assert_rows(rerun_report_df, [(date(2025, 3, 3), 2, 2, 0), (None, 1, 1, 0)])


def test_compaction_shuffles_once_and_writes_few_files_per_partition(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [
        make_event(timestamp=log_timestamp(hours=hour)) for hour in range(10 * 24)
    ] * 2
    make_events_df(spark, rows).repartition(20).write.parquet(f"{tmp_path}/raw")
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    report_df = event_table.compact(spark, f"{tmp_path}/raw", f"{tmp_path}/once")
    assert re.findall(r"Exchange (\w+)", capsys.readouterr().out) == [
        "rangepartitioning"
    ]
    assert_rows(report_df, [(at(days=day).date(), 48, 24, 0) for day in range(10)])
    assert len(list_data_files(tmp_path / "once")) < 20


def test_compaction_matches_deduplicate_events_on_edge_cases_and_bursts(
    spark, tmp_path
):
    # The malformed timestamps are synthetic.
    timestamps = [
        "",
        "soon",
        "2025-03-03",
        "2025-03-03T23:30:00-05:00",
        "2025-03-04T04:30:00Z",
    ]
    timestamps += [log_timestamp(minutes=minute) for minute in range(30)]
    rows = [
        make_login(timestamp=ts, password=password)
        for ts in timestamps
        for password in (None, "")
    ]
    rows += [make_event()] * 100 + [
        make_event(timestamp=None, session=str(n)) for n in range(100)
    ]
    rows += [
        row | {"ship_date": day}
        for row in rows[::3]
        for day in (date(2025, 3, 1), None)
    ]
    events_df = make_events_df(spark, rows)
    events_df.write.parquet(f"{tmp_path}/raw")

    event_table.compact(spark, f"{tmp_path}/raw", f"{tmp_path}/once")
    expected_df = with_event_date(deduplicate_events(events_df))
    assert_rows(spark.read.parquet(f"{tmp_path}/once"), expected_df.collect())


def test_compaction_write_failure_leaves_source_and_target_unchanged(
    spark, tmp_path, monkeypatch
):
    source_path = f"{tmp_path}/raw"
    target_path = f"{tmp_path}/compact"
    event_table.create_event_table(
        make_events_df(spark, [make_login(), make_login()]), source_path
    )
    event_table.compact(spark, source_path, target_path)
    files_before = list_data_files(tmp_path)

    original_replace = event_table.tables.replace_partitions
    monkeypatch.setattr(
        event_table.tables,
        "replace_partitions",
        lambda df, *args: original_replace(
            df.filter(F.raise_error("lost").isNull()), *args
        ),
    )
    with pytest.raises(PySparkException):
        event_table.compact(spark, source_path, target_path)
    assert list_data_files(tmp_path) == files_before
    with pytest.raises(ConfigurationError):
        event_table.compact(spark, source_path, f"file://{source_path}/inner")


def test_ip_totals_count_each_date_once_in_any_order(spark, tmp_path, monkeypatch):
    totals = incremental.IncrementalIpTotals(spark, str(tmp_path))
    totals.start(
        make_events_df(spark, [make_event(src_ip="old"), make_event(src_ip="both")])
    )
    monday = make_shipment([make_event(src_ip="superseded")], shipped_at=at(days=7))
    monday += make_shipment(
        [make_event(src_ip="both", timestamp=log_timestamp(days=7))],
        shipped_at=at(days=7.5),
    )
    tuesday = make_shipment(
        [make_event(src_ip="new", timestamp=None)] * 2, shipped_at=at(days=8)
    )

    assert totals.apply(make_input_df(spark, "log_lines", tuesday)) == [
        date(2025, 3, 11)
    ]
    week_df = make_input_df(spark, "log_lines", monday + tuesday)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_marker", stop)
        totals.apply(week_df)
    assert totals.apply(week_df) == [date(2025, 3, 10)]
    assert totals.apply(week_df) == []
    late_shipment = make_shipment(
        [make_event(src_ip="straggler")], sensor="b", shipped_at=at(days=7)
    )
    assert totals.apply(make_input_df(spark, "log_lines", monday + late_shipment)) == [
        date(2025, 3, 10)
    ]
    totals.start(make_events_df(spark, []))

    assert_rows(
        totals.read(),
        [
            ("old", 1, at(), at(), "unchanged"),
            ("both", 2, at(), at(days=7), "updated"),
            ("new", 2, None, None, "inserted"),
            ("straggler", 1, at(), at(), "inserted"),
        ],
    )


def test_newer_shipment_supersedes_applied_shipment(spark, tmp_path):
    totals = incremental.IncrementalIpTotals(spark, str(tmp_path))
    totals.start(make_events_df(spark, [make_event(src_ip="x")]))

    def apply_shipment(hour, ips, sensor="a"):
        events = [
            make_event(src_ip=ip, timestamp=log_timestamp(hours=hour)) for ip in ips
        ]
        return totals.apply(
            make_input_df(
                spark, "log_lines", make_shipment(events, sensor, at(hours=hour))
            )
        )

    apply_shipment(2, "z", sensor="b")
    apply_shipment(1, "xz")
    apply_shipment(20, "xxxy")
    sensor_b_row = ("z", 1, at(hours=2), at(hours=2), "inserted")
    expected_hour_20 = [
        ("x", 4, at(), at(hours=20), "updated"),
        ("y", 1, *[at(hours=20)] * 2, "inserted"),
    ]
    assert_rows(totals.read(), [sensor_b_row, *expected_hour_20])
    assert (
        apply_shipment(21, "y") == [date(2025, 3, 3)]
        and apply_shipment(21, "y") == apply_shipment(20, "xxxy") == []
    )
    expected_hour_21 = [
        ("x", 1, at(), at(), "unchanged"),
        ("y", 1, *[at(hours=21)] * 2, "inserted"),
    ]
    assert_rows(totals.read(), [sensor_b_row, *expected_hour_21])


def test_insert_missing_skips_externally_written_events(spark, tmp_path):
    table_path = tmp_path / "events"
    make_events_df(spark, [make_login()]).write.parquet(
        f"{table_path}/event_date=2025-03-03"
    )
    inserted_df = event_table.insert_missing(
        make_events_df(spark, [make_login(), make_login("new")]), str(table_path)
    )
    assert_rows(inserted_df.select("username"), [("new",)])


def test_rerun_completes_interrupted_purge_without_residual_data(
    spark, tmp_path, monkeypatch
):
    # The operator's password is synthetic.
    internal_rows = [
        make_login(password="hunter2", src_ip="172.31.255.255", session="own"),
        make_login(password="hunter2", src_ip=None, session="own", timestamp=None),
    ]
    retained_rows = [
        make_event(src_ip=ip, session="own")
        for ip in ("172.32.0.0", " 10.0.0.1", "::1")
    ]
    retained_rows += [
        make_event(
            src_ip=None, session="own", sensor="b", timestamp=log_timestamp(days=1)
        )
    ]
    table_path = tmp_path / "events"
    gold_path = tmp_path / "gold"
    event_table.create_event_table(
        make_events_df(spark, internal_rows + retained_rows), str(table_path)
    )
    files_before = list_data_files(table_path)

    def delete_old_files_and_fail(*_):
        shutil.rmtree(table_path / "event_date=2025-03-03")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(purge.tables, "replace_partitions", delete_old_files_and_fail)
        purge.purge_networks(spark, str(table_path), str(gold_path))
    report_df = purge.purge_networks(spark, str(table_path), str(gold_path))

    assert_rows(
        report_df, [(date(2025, 3, 3), 3, 0, 0, 3), (date(2025, 3, 4), 1, 0, 0, 1)]
    )
    assert {
        path.parent.name for path in files_before & list_data_files(table_path)
    } == {"event_date=2025-03-04"}
    for path in list_data_files(table_path):
        assert (
            "hunter2"
            not in pq.ParquetFile(table_path / path).read()["password"].to_pylist()
        )
    assert (
        gold_path / "gold_credentials.csv"
    ).read_text() == "username,password,tries\n"


def test_purge_scans_unaffected_partition_only_twice(spark, tmp_path, monkeypatch):
    table_path = f"{tmp_path}/events"
    unaffected_row = make_event(timestamp=log_timestamp(days=1))
    event_table.create_event_table(
        make_events_df(spark, [make_event(src_ip="10.0.0.1"), unaffected_row]),
        table_path,
    )
    read_count = spark.sparkContext.accumulator(0)
    original_read_table = purge.tables.read_table

    @F.udf("boolean")
    def record_read(timestamp):
        read_count.add(timestamp == unaffected_row["timestamp"])
        return True

    def spy_read_table(session, path, schema):
        df = original_read_table(session, path, schema)
        return df.filter(record_read("timestamp")) if path == table_path else df

    monkeypatch.setattr(purge.tables, "read_table", spy_read_table)
    report_df = purge.purge_networks(spark, table_path, f"{tmp_path}/gold")
    assert_rows(
        report_df, [(date(2025, 3, 3), 1, 1, 0, 0), (date(2025, 3, 4), 1, 0, 0, 1)]
    )
    assert read_count.value == 2


@pytest.mark.parametrize("conditions", [{}, STRESS_CONF], ids=["broadcast", "salted"])
def test_purge_matches_sessions_across_dates_but_not_on_null_keys(
    spark, tmp_path, conditions
):
    keys = [{"session": "own"}, {"session": None}, {"session": "own", "sensor": None}]
    internal_rows = [make_event(src_ip="10.0.0.1", **key) for key in keys] * 2
    internal_rows += [
        make_event(src_ip="192.168.0.1", session="own", timestamp=log_timestamp(days=1))
    ]
    internal_rows += [
        make_event(src_ip=None, session="own", timestamp=ts)
        for ts in (log_timestamp(days=2), None)
    ] * 7
    retained_rows = [
        make_event(src_ip=None, **key) for key in (*keys[1:], {"session": "Own"})
    ] * 2
    retained_rows += [
        make_event(session="own"),
        make_event(src_ip="", session="own", timestamp=None),
    ]
    table_path = f"{tmp_path}/events"
    event_table.create_event_table(
        make_events_df(spark, internal_rows + retained_rows), table_path
    )

    with override_conf(spark, conditions):
        report_df = purge.purge_networks(spark, table_path, f"{tmp_path}/gold")
    expected = [
        (date(2025, 3, 3), 13, 6, 0, 7),
        (date(2025, 3, 4), 1, 1, 0, 0),
        (date(2025, 3, 5), 7, 0, 7, 0),
        (None, 8, 0, 7, 1),
    ]
    assert_rows(report_df, expected)
    retained_df = make_events_df(spark, retained_rows)
    assert_rows(
        event_table.read_event_table(spark, table_path).select(*retained_df.columns),
        retained_df.collect(),
    )


def test_purge_reports_rows_that_rewrite_failed_to_delete(spark, tmp_path, monkeypatch):
    table_path = f"{tmp_path}/events"
    event_table.create_event_table(
        make_events_df(spark, [make_event(src_ip="10.0.0.1"), make_event()]), table_path
    )
    monkeypatch.setattr(purge.tables, "replace_partitions", lambda *_: None)
    report_df = purge.purge_networks(spark, table_path, f"{tmp_path}/gold")
    assert_rows(report_df, [(date(2025, 3, 3), 2, 1, 0, 2)])


def test_backfill_rewrites_only_partitions_with_late_events(spark, tmp_path):
    on_time = [
        make_event(),
        make_event(timestamp=log_timestamp(days=1), ship_date=date(2025, 3, 4)),
    ]
    late = [
        make_event(timestamp=log_timestamp(hours=hour), ship_date=date(2025, 3, 5))
        for hour in (0, 5)
    ]
    incremental.publish_hourly(make_events_df(spark, on_time), str(tmp_path))
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        incremental.backfill_hourly(
            make_events_df(spark, on_time + late), str(tmp_path)
        )
        hourly_df = incremental.read_hourly(spark, str(tmp_path))
        assert_rows(
            hourly_df, [(at(), 1, 1, 2), (at(hours=5), 0, 1, 1), (at(days=1), 1, 0, 1)]
        )
    assert {path.parent.name for path in files_before & list_data_files(tmp_path)} == {
        "event_date=2025-03-04"
    }

    files_before = list_data_files(tmp_path)
    additional_late = [
        make_event(timestamp=log_timestamp(days=1), ship_date=date(2025, 3, 6))
    ]
    events_df = make_events_df(spark, on_time + late + additional_late)
    incremental.backfill_hourly(
        events_df, str(tmp_path), shipped_since=date(2025, 3, 6)
    )
    assert {path.parent.name for path in files_before & list_data_files(tmp_path)} == {
        "event_date=2025-03-03"
    }
    assert (at(days=1), 1, 1, 2) in incremental.read_hourly(
        spark, str(tmp_path)
    ).collect()


def test_location_cache_keeps_latest_lookups_and_quarantines_malformed_response_once(
    spark, tmp_path
):
    cached_fields = {"fetched_at": at(hours=1), "status": "success", "country": "Old"}
    lookups = [
        {"lookup_id": n, "ip": ip, **cached_fields}
        for n, ip in enumerate(["tie", "newer"])
    ]

    def make_response_body(*ips):
        return json.dumps(
            [{"query": ip, "status": "success", "country": "New"} for ip in ips]
        )

    responses = [
        {
            "request_id": 1,
            "fetched_at": at(),
            "body": make_response_body("newer", "unseen"),
        },
        {"request_id": 2, "fetched_at": at(hours=1), "body": make_response_body("tie")},
        {"request_id": 3, "fetched_at": at(), "body": "slow down"},
    ]
    cache = LocationCache(spark, str(tmp_path))
    cache.start(make_input_df(spark, "geo_lookups", lookups))
    for change in ("inserted", "replaced"):
        cache.upsert(make_input_df(spark, "geo_batches", responses))
        expected = [
            ("tie", "New", "replaced"),
            ("newer", "Old", "kept"),
            ("unseen", "New", change),
        ]
        assert_rows(cache.read().select("ip", "country", "change"), expected)
        assert_rows(cache.quarantined(), [(3, at(), "slow down")])


def test_snapshot_store_exposes_only_completed_commits_and_reuses_slots(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    schema = columns(id=LONG)
    with pytest.raises(MissingInputError):
        store.read("numbers", schema)
    store.commit({"numbers": spark.range(1)})
    for _ in range(4):
        store.commit(
            {"numbers": store.read("numbers", schema).selectExpr("id + 1 AS id")}
        )

    failing_df = spark.range(1).filter(F.raise_error("lost").isNull())
    with pytest.raises(PySparkException):
        store.commit({"numbers": spark.range(9), "other": failing_df})
    assert store.version() == 4
    assert_rows(store.read("numbers", schema), [(4,)])
    assert len(list(tmp_path.iterdir())) == 3


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "marker.json").write_text('{"version": 1')
    assert filesystem.read_marker(spark, f"{tmp_path}/marker.json") == {}
