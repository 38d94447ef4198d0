"""Exploratory reports on raw logs and ad hoc SQL queries over events."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from decoylens.functions.event_types import LOGIN_PREFIX
from decoylens.functions.json_text import is_blank
from decoylens.operators import rankings, timeline
from decoylens.operators.parsing import parse_lines
from decoylens.sources import raw_logs, tables
from decoylens.workspace import materialize, release

DEFAULT_VIEW = "events"

TOP_SOURCE_IPS_SQL = """
    SELECT src_ip, count(*) AS attempts
    FROM IDENTIFIER(:view)
    GROUP BY src_ip
    ORDER BY attempts DESC, src_ip NULLS LAST
    LIMIT 20
"""

TOP_CREDENTIALS_SQL = f"""
    SELECT username, password, count(*) AS tries
    FROM IDENTIFIER(:view)
    WHERE startswith(eventid, '{LOGIN_PREFIX}')
    GROUP BY username, password
    ORDER BY tries DESC, username NULLS LAST, password NULLS LAST
    LIMIT 25
"""

_REPORT_FIELDS = ("eventid", "timestamp", "src_ip", "username", "password")


def analyze_logs(
    spark: SparkSession, logs_path: str, output_path: str, view: str = DEFAULT_VIEW
) -> dict[str, DataFrame]:
    """Read all JSON Lines files under ``logs_path`` as one table and save three summary reports.

    To keep bad data visible, malformed lines become events with null fields and null keys form
    their own group. The events stay registered as the temp view ``view``, with the raw ``line``.
    """
    lines = raw_logs.read_lines(spark, logs_path).filter(~is_blank())
    parse_lines(lines).createOrReplaceTempView(view)
    events = materialize(
        parse_lines(lines, _REPORT_FIELDS).select(*_REPORT_FIELDS), "events"
    )
    reports = {
        "top_source_ips": rankings.top_source_ips(events),
        "top_credentials": rankings.top_credentials(events),
        "attacks_per_day": timeline.count_events_per_day(events).orderBy("day"),
    }
    saved_reports = tables.save_tables(spark, reports, output_path)
    release(events)
    return saved_reports


def run_sql(
    events: DataFrame, statement: str, view: str = DEFAULT_VIEW, **params: Any
) -> DataFrame:
    """Register the events as the temp view ``view`` and run a parameterised SQL statement.

    The statement may use ``:view`` and a ``:name`` marker for each of ``params``. Logged text is
    attacker-controlled, so always bind it as a parameter to prevent SQL injection.
    """
    events.createOrReplaceTempView(view)
    return events.sparkSession.sql(statement, args={"view": view, **params})
