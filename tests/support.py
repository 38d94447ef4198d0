"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from decoylens.functions import event_types
from decoylens.operators.skew import ROWS_PER_TASK_SETTING
from decoylens.queries.catalog import load_reference_sql
from decoylens.schemas import INPUT_SCHEMAS
from decoylens.session import overridden

START = datetime(2025, 3, 3)

# Simulate a cluster with a non-UTC time zone, tables too large to broadcast and many hot keys.
STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "5",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def at(**offset):
    """Return START plus the offset as a naive UTC datetime, matching what Spark returns."""
    return START + timedelta(**offset)


def log_timestamp(**offset):
    """Format START plus the offset as a sensor log timestamp."""
    return f"{at(**offset):%Y-%m-%dT%H:%M:%S.%f}Z"


def make_event(eventid=event_types.SESSION_CONNECT, **fields):
    defaults = {"timestamp": log_timestamp(), "src_ip": "192.0.2.1", "session": "s1"}
    return {
        "eventid": eventid,
        "sensor": "a",
        "ship_date": date(2025, 3, 3),
        **defaults,
        **fields,
    }


def make_login(username="root", password="toor", success=False, **fields):
    # The credentials in these tests are fake.
    eventid = event_types.LOGIN_SUCCESS if success else event_types.LOGIN_FAILED
    return make_event(eventid, username=username, password=password, **fields)


def command(text, **fields):
    return make_event(event_types.COMMAND_INPUT, input=text, **fields)


def make_shipment(lines, sensor="a", shipped_at=START):
    """Build rows of shipped log lines, serializing dicts as JSON."""
    texts = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    return [
        {"sensor": sensor, "shipped_at": shipped_at, "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts, 1)
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    """Build a DataFrame from dicts using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_events_df(spark, rows):
    return make_input_df(spark, "ssh_events", rows)


def write_data_folder(folder, **tables):
    """Write all input tables to a folder as Parquet, leaving unspecified tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_log(path, lines):
    """Write a JSON Lines file, serializing dicts as JSON, and return its path."""
    Path(path).write_text(
        "".join(f"{row['line']}\n" for row in make_shipment(lines)), "utf-8"
    )
    return str(path)


def read_published_text(path):
    """Read a published file, or concatenate a directory's part files in name order."""
    parts = [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("part-*"))
    return "".join(part.read_text("utf-8") for part in parts)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return Counter(_hashable(row) for row in selected_df.collect())


def assert_rows(df, expected):
    assert collect_multiset(df) == Counter(map(_hashable, expected))


def override_conf(spark, overrides):
    """Return a context manager that temporarily overrides the session configuration."""
    return overridden(spark, overrides)


def run_duckdb_query(data_dir, statement):
    """Run SQL in DuckDB against the input tables in data_dir and return column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a DataFrame has the same columns and rows as the query's reference SQL."""
    columns, rows = run_duckdb_query(data_dir, load_reference_sql(query))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual, expected):
    """Assert that two lists contain the same rows, ignoring order and float rounding error."""
    actual, expected = (sorted(map(_split_floats, rows)) for rows in (actual, expected))
    got, want = (Counter(key for key, _ in rows) for rows in (actual, expected))
    assert (
        got == want
    ), f"surplus: {list(got - want)[:3]}, missing: {list(want - got)[:3]}"
    got, want = (
        [x for _, floats in rows for x in floats] for rows in (actual, expected)
    )
    assert got == pytest.approx(want, rel=1e-9, abs=1e-15)


def _split_floats(row):
    masked_row = ["float" if isinstance(value, float) else value for value in row]
    return repr(masked_row), [value for value in row if isinstance(value, float)]


def _hashable(row):
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)
