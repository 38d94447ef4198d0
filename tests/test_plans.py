"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest

from decoylens.operators.events import with_event_date
from decoylens.plans import event_table
from decoylens.queries import (
    behaviour,
    credentials,
    exploration,
    ingestion,
    origins,
    traffic,
)
from decoylens.sources import tables
from tests.support import (
    STRESS_CONF,
    assert_rows,
    make_event,
    make_events_df,
    override_conf,
    log_timestamp,
)


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain(query):
        with override_conf(
            spark, {**STRESS_CONF, "spark.sql.maxMetadataStringLength": "2000"}
        ):
            query(spark, small_data).explain()
        return capsys.readouterr().out

    return explain


def test_top_n_pushes_down_filter_prunes_columns_and_avoids_global_sort(plan):
    plan_text = plan(exploration.top_credentials)
    assert "StringStartsWith(eventid,cowrie.login)" in plan_text
    assert (
        "ReadSchema: struct<eventid:string,username:string,password:string>"
        in plan_text
    )
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_filters_do_not_duplicate_json_or_timestamp_parsing(plan):
    assert plan(ingestion.shipped_events).count("from_json(") == 1
    assert plan(ingestion.schema_profile).count("from_json(") == 1
    assert plan(traffic.events_per_hour).count("as timestamp)") == 1


def test_tagging_shuffles_only_distinct_commands(plan):
    plan_text = plan(behaviour.tag_techniques)
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan_text)) == {"input"}
    assert re.search(r"TakeOrderedAndProject.*output=\[weight#\d+\]", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        origins.geolocate_ranges,
        origins.geo_at_event_time,
        origins.country_traffic_share,
        origins.local_hour_profile,
        traffic.spike_attribution,
        credentials.wordlist_coverage,
        behaviour.kill_chain_sessions,
    ],
)
def test_lookups_avoid_nested_loop_joins_and_python_udfs(plan, query):
    assert not re.search("Cartesian|NestedLoop|Python", plan(query))


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .*, Partial", plan(behaviour.rare_command_shapes)
    )


def test_unaffected_date_partitions_are_pruned(spark, tmp_path):
    rows = [
        make_event(),
        make_event(timestamp=None),
        make_event(timestamp=log_timestamp(days=1)),
    ]
    table_path = tmp_path / "events"
    event_table.create_event_table(make_events_df(spark, rows), str(table_path))
    (table_path / "event_date=2025-03-04" / "unreadable.parquet").write_text(
        "not Parquet"
    )

    existing_df = event_table.read_event_table(spark, str(table_path))
    incoming_df = with_event_date(make_events_df(spark, rows[:2]))
    affected_df = tables.read_affected_partitions(
        existing_df, incoming_df, "event_date"
    )
    assert_rows(affected_df.select("timestamp"), [(log_timestamp(),), (None,)])
