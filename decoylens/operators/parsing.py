"""Parsing of raw log lines into typed events, plus schema profiling and inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from decoylens.functions import json_text
from decoylens.functions.columns import ColumnOrName, prevent_inlining
from decoylens.functions.event_types import is_login
from decoylens.operators.skew import repartition_if_small
from decoylens.schemas import EVENT_SCHEMA, INT, LOGGED_FIELDS, STRING, VARIANT, columns


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: ColumnOrName, schema: json_text.JsonSchema
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless it is one value matching ``schema``."""
    return (
        repartition_if_small(df)
        .withColumn(
            "_parsed", prevent_inlining(json_text.parse_with_checksum(json_col, schema))
        )
        .withColumn(
            output_col,
            prevent_inlining(json_text.unwrap_verified("_parsed", json_col, schema)),
        )
        .drop("_parsed")
    )


def parse_lines(lines: DataFrame, fields: Sequence[str] = LOGGED_FIELDS) -> DataFrame:
    """Parse each ``line`` of a batch or streaming DataFrame, adding ``is_event`` and ``fields``.

    A line is an event if it is exactly one JSON object, ignoring a leading byte-order mark; other
    lines get null fields. An invalid port becomes null without affecting other fields. Request only
    the fields needed to avoid decoding the rest. Keys outside the event schema are read as strings.
    """
    integer_fields = {field.name for field in EVENT_SCHEMA if field.dataType == INT}
    schema = columns(
        **{name: VARIANT if name in integer_fields else STRING for name in fields}
    )
    event = F.col("_event")
    field_exprs = {
        name: (
            json_text.json_integer(event[name])
            if name in integer_fields
            else event[name]
        )
        for name in fields
    }
    return (
        _with_line_json(lines, "_event", schema)
        .withColumns({"is_event": event.isNotNull(), **field_exprs})
        .drop("_event")
    )


def parse_events(lines: DataFrame, fields: Sequence[str] = LOGGED_FIELDS) -> DataFrame:
    """Parse raw lines into events, dropping non-event lines and keeping the other input columns."""
    return parse_lines(lines, fields).filter(F.col("is_event")).drop("line", "is_event")


def count_lines(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count the raw ``lines``, parsed ``events`` and ``logins`` in each group."""
    return (
        parse_lines(lines, ["eventid"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_event").alias("events"),
            F.count_if(is_login()).alias("logins"),
        )
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and non-null values of each top-level key per event type."""
    return (
        _with_line_json(lines, "keys", MapType(STRING, STRING))
        .withColumn("eventid", F.col("keys")["eventid"])
        .select("eventid", F.explode("keys").alias("field", "value"))
        .groupBy("eventid", "field")
        .agg(F.count("*").alias("n"), F.count("value").alias("filled"))
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Report each top-level key's JSON types and when each was first shipped; flag mixed types."""
    sensor_stats = (
        _with_line_json(lines, "keys", MapType(STRING, VARIANT))
        .select("sensor", "shipped_at", F.explode("keys").alias("field", "value"))
        .groupBy("field", json_text.json_type("value").alias("kind"), "sensor")
        .agg(F.count("*").alias("events"), F.min("shipped_at").alias("first_shipped"))
    )
    type_count = F.count_if(F.col("kind") != "null").over(Window.partitionBy("field"))
    return (
        sensor_stats.groupBy("field", "kind")
        .agg(
            F.sum("events").alias("events"),
            F.count("sensor").alias("sensors"),
            F.min("first_shipped").alias("first_shipped"),
        )
        .withColumn("mixed", type_count > 1)
    )


def _with_line_json(
    lines: DataFrame, output_col: str, schema: json_text.JsonSchema
) -> DataFrame:
    return with_parsed_json(lines, output_col, json_text.strip_bom("line"), schema)
