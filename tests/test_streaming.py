"""Test that streaming matches batch results regardless of arrival order, batching and restarts."""

import os
import random
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from decoylens.operators.techniques import Rule
from decoylens.plans.event_table import read_event_table
from decoylens.queries import live
from decoylens.queries.common import load_locations
from decoylens.schemas import EVENT_DEDUP_KEY, INPUT_SCHEMAS
from decoylens.sources import raw_logs, tables
from decoylens.streaming import alerts, closed_hours, ingest, totals
from decoylens.streaming.ledger import BatchStore
from decoylens.streaming.target import StreamTarget
from tests.awkward_capture import RULES, write_edge_case_capture
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    command,
    make_event,
    make_input_df,
    make_login,
    read_rows,
    override_conf,
    make_shipment,
    log_timestamp,
)

CHAIN_RULES = [Rule(*rule) for rule in RULES]


class StreamHarness:
    """Manage the source directory and output target of a streaming query under test."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder / "feed"
        self.folder.mkdir()
        self.target = StreamTarget.under(str(folder))

    def add(self, rows):
        """Write a source file and return a streaming DataFrame to restart from the checkpoint."""
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        # The file source ignores hidden files, so a running query never reads a partial write.
        pq.write_table(
            make_arrow_table("ssh_events", rows), self.folder / f".{filename}"
        )
        (self.folder / f".{filename}").rename(self.folder / filename)
        return tables.stream_table(
            self.spark, str(self.folder), INPUT_SCHEMAS["ssh_events"]
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def capture(tmp_path_factory):
    return write_edge_case_capture(tmp_path_factory.mktemp("capture"), seed=2)


def shuffled_thirds(rows):
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def delete_last_commit(folder):
    """Delete the latest checkpoint commit to simulate a crash after writing the batch's output."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def backdate(paths, days):
    for path in paths:
        os.utime(path, (time.time() - days * 86_400,) * 2)


def run_kill_chain_alerts(events_df, target):
    alerts.upsert_kill_chain_alerts(events_df, CHAIN_RULES, target).awaitTermination()


def make_blocking_job(job):
    return lambda events_df, target: job(events_df, target).awaitTermination()


def test_deduplication_emits_each_event_exactly_once(spark, feed, tmp_path, capture):
    for rows in shuffled_thirds(read_rows(capture, "ssh_events")):
        ingest.deduplicate_events(feed.add(rows), feed.target).awaitTermination()
        delete_last_commit(tmp_path)
    stored_df = read_event_table(spark, feed.target.table).select(*EVENT_DEDUP_KEY)
    assert_matches_sql(stored_df, live.stream_dedup_events, capture)


def test_country_totals_apply_each_batch_exactly_once(spark, feed, tmp_path, capture):
    locations_df = load_locations(spark, capture)
    for rows in shuffled_thirds(read_rows(capture, "ssh_events")):
        totals.update_country_totals(
            feed.add(rows), locations_df, feed.target
        ).awaitTermination()
        delete_last_commit(tmp_path)
    result_df = totals.read_country_totals(spark, feed.target)
    assert_matches_sql(result_df, live.stream_country_totals, capture)


def test_each_landed_file_is_ingested_exactly_once(spark, tmp_path, capture):
    landing_dir = f"{tmp_path}/landing"
    target = StreamTarget.under(str(tmp_path))
    lines_df = tables.load(spark, capture, "log_lines")
    is_early = F.col("shipped_at") < at(hours=251)
    for batch_df in (lines_df.filter(~is_early), lines_df.filter(is_early)):
        raw_logs.land_shipments(batch_df, landing_dir)
        stream_df = raw_logs.stream_landing(spark, landing_dir, max_files=7)
        ingest.ingest_lines(stream_df, target).awaitTermination()
        delete_last_commit(tmp_path)
    grouped = read_event_table(spark, target.table).groupBy(
        "sensor", "event_date", "eventid"
    )
    assert_matches_sql(
        grouped.agg(F.count("*").alias("events")), live.stream_ingest, capture
    )


def test_running_ingest_detects_first_file_in_empty_landing_dir(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = StreamTarget.under(str(tmp_path), every="1 second")
    landing_dir.mkdir()
    query = ingest.ingest_lines(
        raw_logs.stream_landing(spark, str(landing_dir)), target
    )
    try:
        query.processAllAvailable()
        raw_logs.land_shipments(
            make_input_df(spark, "log_lines", make_shipment([make_login()], "007")),
            str(landing_dir),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = read_event_table(spark, target.table)
    expected = [("007", date(2025, 3, 3), "root")]
    assert_rows(stored_df.select("sensor", "ship_date", "username"), expected)


def test_closed_hour_is_appended_once_and_evicted_from_state(spark, feed):
    def process_batch(*timestamps):
        feed.add(make_event(timestamp=t) for t in timestamps)
        closed_hours.append_closed_hours(
            spark, str(feed.folder), feed.target
        ).awaitTermination()
        delete_last_commit(feed.folder.parent)
        return closed_hours.read_open_hours(spark, feed.target).count()

    process_batch(
        log_timestamp(minutes=10),
        log_timestamp(hours=1),
        "soon",
        log_timestamp(hours=49, microseconds=-1),
    )
    assert_rows(feed.target.read(spark, totals.HOURLY_SCHEMA), [])
    process_batch(log_timestamp(minutes=20), log_timestamp(hours=49))
    assert_rows(feed.target.read(spark, totals.HOURLY_SCHEMA), [(at(), 2)])
    num_open_hours = process_batch(
        log_timestamp(minutes=30), log_timestamp(hours=1), log_timestamp(hours=50)
    )
    assert_rows(
        feed.target.read(spark, totals.HOURLY_SCHEMA), [(at(), 2), (at(hours=1), 2)]
    )
    assert num_open_hours == 3


def test_hours_close_in_ship_date_order_regardless_of_file_order(spark, feed):
    feed.add([make_event(timestamp=log_timestamp(days=9), ship_date=date(2025, 3, 12))])
    backdate(feed.folder.iterdir(), days=1)
    feed.add([make_event(), make_event(timestamp="1969-07-20T20:17:00Z")])
    query = closed_hours.append_closed_hours(
        spark, str(feed.folder), feed.target, max_files=1
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert_rows(
        feed.target.read(spark, totals.HOURLY_SCHEMA),
        [(datetime(1969, 7, 20, 20), 1), (at(), 1)],
    )


def test_reads_event_file_with_month_old_mtime(spark, feed):
    totals.upsert_hourly_counts(
        feed.add([make_event()]), feed.target
    ).awaitTermination()
    stream_df = feed.add([make_event()] * 2)
    backdate([feed.folder / "1.parquet"], days=30)
    totals.upsert_hourly_counts(stream_df, feed.target).awaitTermination()
    assert_rows(feed.target.read(spark, totals.HOURLY_SCHEMA), [(at(), 3)])


def test_reads_log_file_with_month_old_mtime(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = StreamTarget.under(str(tmp_path))
    for sensor in ("new", "old"):
        lines_df = make_input_df(
            spark, "log_lines", make_shipment([make_login()], sensor)
        )
        raw_logs.land_shipments(lines_df, str(landing_dir))
        backdate(landing_dir.glob("sensor=old/*/part-*"), days=30)
        ingest.ingest_lines(
            raw_logs.stream_landing(spark, str(landing_dir)), target
        ).awaitTermination()
    assert_rows(
        read_event_table(spark, target.table).select("sensor"), [("new",), ("old",)]
    )


@pytest.mark.parametrize(
    "job",
    [
        alerts.keep_burst_alerts,
        alerts.append_login_commands,
        lambda events_df, target: alerts.upsert_kill_chain_alerts(
            events_df, CHAIN_RULES, target, 2
        ),
    ],
    ids=["bursts", "logins", "chains"],
)
def test_batch_reads_only_matching_history_and_uses_no_state_store(
    feed, monkeypatch, job
):
    history_counts = []
    original_earlier = BatchStore.earlier

    def spy_earlier(*args):
        history_df = original_earlier(*args)
        history_counts.append(history_df.count())
        return history_df

    monkeypatch.setattr(BatchStore, "earlier", spy_earlier)
    unrelated_rows = [
        command("uname", src_ip=str(n), session=str(n)) for n in range(300)
    ]
    for rows in ([command("uname"), *unrelated_rows], [command("uname")]):
        query = job(feed.add(rows), feed.target)
        query.awaitTermination()
    assert (
        history_counts[0] == 0
        and 1 <= history_counts[1] <= 2
        and not query.lastProgress.stateOperators
    )


def test_kill_chain_alert_is_emitted_on_completion_and_updated_by_late_commands(
    spark, feed
):
    def process_batch(*steps):
        rows = [command(text, timestamp=log_timestamp(days=day)) for day, text in steps]
        run_kill_chain_alerts(feed.add(rows), feed.target)
        return feed.target.read(spark, alerts.KILL_CHAINS_SCHEMA)

    assert_rows(
        process_batch((2, "PROBE_OK"), (3, "nohup x"), (5, "PROBE_OK"), (6, "nohup x")),
        [],
    )
    assert_rows(
        process_batch((4, "uname")), [("s1", at(days=4), at(days=5), at(days=6))]
    )
    assert_rows(
        process_batch((1, "uname")), [("s1", at(days=1), at(days=2), at(days=3))]
    )


def test_running_kill_chain_query_alerts_without_restart(spark, feed, tmp_path):
    target = StreamTarget.under(str(tmp_path), every="1 second")
    query = alerts.upsert_kill_chain_alerts(feed.add([]), CHAIN_RULES, target)
    try:
        feed.add([command("uname; PROBE_OK; nohup x")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        target.read(spark, alerts.KILL_CHAINS_SCHEMA), [("s1", at(), at(), at())]
    )


def test_upsert_recovers_from_interrupted_partition_overwrite_without_data_loss(
    spark, feed, tmp_path, monkeypatch
):
    totals.upsert_hourly_counts(
        feed.add([make_event()]), feed.target
    ).awaitTermination()

    def delete_old_files_and_fail(*_):
        for path in (tmp_path / "table").rglob("*.parquet"):
            path.unlink()
        raise InterruptedError

    stream_df = feed.add([make_event(timestamp=log_timestamp(hours=1))])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "replace_partitions", delete_old_files_and_fail)
        totals.upsert_hourly_counts(stream_df, feed.target).awaitTermination()
    totals.upsert_hourly_counts(stream_df, feed.target).awaitTermination()
    assert_rows(
        feed.target.read(spark, totals.HOURLY_SCHEMA), [(at(), 1), (at(hours=1), 1)]
    )
