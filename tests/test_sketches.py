"""Test that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from decoylens.functions.event_types import LOGIN_FAILED
from decoylens.operators import sketches
from decoylens.operators.events import filter_not_null, filter_valid_timestamps
from decoylens.operators.guessing import count_credential_attempts
from decoylens.plans.incremental import store_daily_sketches
from decoylens.sources.tables import load_events
from tests.awkward_capture import write_edge_case_capture
from tests.support import assert_rows, make_event, make_events_df, log_timestamp


@pytest.fixture(params=["typical", "awkward"])
def events(request, spark, data_root, tmp_path):
    is_typical = request.param == "typical"
    data_dir = data_root / "sf0.1" if is_typical else write_edge_case_capture(tmp_path)
    return load_events(spark, data_dir)


def check_frequent_credentials(events_df):
    exact = {
        row[:2]: row.tries for row in count_credential_attempts(events_df).collect()
    }
    error_bound = sum(exact.values()) / 1000
    estimates = {
        row[:2]: row.tries
        for row in sketches.find_frequent_credentials(events_df).collect()
    }
    assert estimates.keys() >= {
        credential
        for credential, attempts in exact.items()
        if attempts >= 2 * error_bound
    }
    for credential, attempts in estimates.items():
        assert (
            exact[credential] >= error_bound
            and abs(attempts - exact[credential]) <= error_bound
        )


def test_daily_and_weekly_distinct_counts(events, tmp_path):
    distinct_by_day = {}
    for row in (
        filter_valid_timestamps(events).select("ts", "src_ip", "session").collect()
    ):
        ips, sessions = distinct_by_day.setdefault(row.ts.date(), (set(), set()))
        ips.add(row.src_ip)
        sessions.add(row.session)

    sketches_df = store_daily_sketches(events, f"{tmp_path}/days")
    estimates = sketches.estimate_unique_attackers(sketches_df).collect()
    assert sorted(row.day for row in estimates) == sorted(distinct_by_day)
    for day, *estimated in estimates:
        week_ips = [
            ips
            for other_day, (ips, _) in distinct_by_day.items()
            if day - timedelta(6) <= other_day <= day
        ]
        exact = [
            len(values - {None})
            for values in (*distinct_by_day[day], set().union(*week_ips))
        ]
        assert estimated == pytest.approx(exact, rel=0.03)


def test_date_range_estimates_merge_incrementally_stored_sketches(spark, tmp_path):
    for day, ips in {0: ["a", ""], 6: ["a", "b"], 7: [None]}.items():
        rows = [
            make_event(src_ip=ip, session=None, timestamp=log_timestamp(days=day))
            for ip in ips
        ]
        sketches_df = store_daily_sketches(make_events_df(spark, rows), str(tmp_path))
    counts = {3: (2, 0, 2), 9: (2, 0, 3), 10: (0, 0, 2)}
    expected = [(date(2025, 3, day), *values) for day, values in counts.items()]
    assert_rows(sketches.estimate_unique_attackers(sketches_df), expected)
    assert_rows(
        sketches.estimate_distinct_between(
            sketches_df, date(2025, 3, 3), date(2025, 3, 31)
        ),
        [(3, 0)],
    )
    assert_rows(
        sketches.estimate_distinct_between(
            sketches_df, date(2025, 3, 4), date(2025, 3, 8)
        ),
        [(0, 0)],
    )


def test_frequent_credentials(events):
    check_frequent_credentials(events)


def test_frequent_credentials_when_cardinality_exceeds_sketch_capacity(spark):
    # Synthetic passwords: 20 with 0.2% of the logins each, 100 with under 0.1% and the rest unique.
    row_id = F.col("id")
    password = (
        F.when(row_id % 500 < 20, F.concat(F.lit("often"), row_id % 500))
        .when(row_id % 1001 < 100, F.concat(F.lit("seldom"), row_id % 1001))
        .otherwise(F.hex(row_id))
    )
    login_cols = {
        "eventid": F.lit(LOGIN_FAILED),
        "username": F.lit("root"),
        "password": password,
    }
    check_frequent_credentials(
        spark.range(150_000, numPartitions=5).withColumns(login_cols)
    )


def test_session_length_quantiles(events):
    sessions = filter_valid_timestamps(filter_not_null(events, "session")).groupBy(
        "sensor", "session"
    )
    lengths_by_sensor = {}
    for sensor, _, start_ts, end_ts in sessions.agg(F.min("ts"), F.max("ts")).collect():
        lengths_by_sensor.setdefault(sensor, []).append(
            (end_ts - start_ts).total_seconds()
        )

    estimates = sketches.estimate_session_length_quantiles(events).collect()
    assert sorted(row.sensor for row in estimates) == sorted(lengths_by_sensor)
    for sensor, count, *quantiles in estimates:
        sorted_lengths = sorted(lengths_by_sensor[sensor])
        tolerance = 0.001 * count + 1
        assert count == len(sorted_lengths)
        for probability, length in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_lengths, length) + 1
            max_rank = bisect_right(sorted_lengths, length)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
