"""Tests for the exploratory analysis job and ad hoc SQL queries."""

from decoylens.operators import rankings
from decoylens.plans import exploration
from decoylens.sources.tables import load_events
from tests.support import assert_rows, make_events_df, make_login, write_log


def test_analyze_logs_overwrites_reports_and_registers_events_view(spark, tmp_path):
    for name, lines in {
        "old": [make_login(src_ip="old")],
        "new": [make_login(size=7), " ", "junk"],
    }.items():
        log = write_log(tmp_path / f"{name}.json", lines)
        exploration.analyze_logs(spark, log, f"{tmp_path}/reports", view="capture")

    report_df = spark.read.parquet(f"{tmp_path}/reports/top_source_ips")
    assert_rows(report_df, [("192.0.2.1", 1), (None, 1)])
    view_df = spark.sql("SELECT username, get_json_object(line, '$.size') FROM capture")
    assert_rows(view_df, [("root", "7"), (None, None)])


def test_example_sql_matches_dataframe_rankings(spark, small_data):
    events_df = load_events(spark, small_data)
    ranking_by_sql = {
        exploration.TOP_SOURCE_IPS_SQL: rankings.top_source_ips,
        exploration.TOP_CREDENTIALS_SQL: rankings.top_credentials,
    }
    for statement, ranking_fn in ranking_by_sql.items():
        assert (
            exploration.run_sql(events_df, statement, "mine").collect()
            == ranking_fn(events_df).collect()
        )


def test_parameter_binding_prevents_sql_injection(spark):
    # Fake password that would break out of a quoted SQL literal.
    payload = "' OR '' = '"
    events_df = make_events_df(spark, [make_login(password=payload), make_login()])
    statement = "SELECT password FROM IDENTIFIER(:view) WHERE password = :tried"
    assert_rows(
        exploration.run_sql(events_df, statement, "mine", tried=payload), [(payload,)]
    )
