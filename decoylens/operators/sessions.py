"""Session aggregations. A session is all events of one connection, keyed by sensor-assigned ID."""

from collections.abc import Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.functions.columns import any_true
from decoylens.functions.event_types import (
    RELAY_REQUEST,
    SESSION_CLOSED,
    is_command,
    is_login,
    is_login_success,
    is_event_type,
)
from decoylens.operators.events import filter_not_null, with_event_time
from decoylens.operators.techniques import (
    Rule,
    is_tagged,
    filter_payload_rules,
    with_tags,
)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its IP, client, time range, event counts and status flags."""
    return (
        with_event_time(filter_not_null(events, "session"))
        .groupBy("session")
        .agg(
            F.min("src_ip").alias("src_ip"),
            F.min("hassh").alias("hassh"),
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count("*").alias("events"),
            F.count_if(is_login()).alias("logins"),
            F.count_if(is_command()).alias("commands"),
            F.count_if(is_event_type(RELAY_REQUEST)).alias("relays"),
            any_true(is_login_success()).alias("logged_in"),
            any_true(is_event_type(SESSION_CLOSED)).alias("closed"),
        )
    )


def compute_attack_funnel(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the sessions per SSH client that reached each funnel stage and all preceding stages."""
    stages = {
        "tried_login": is_login(),
        "logged_in": is_login_success(),
        "ran_command": is_command(),
        "ran_payload": is_tagged(),
    }
    sessions = (
        with_tags(filter_not_null(events, "session"), filter_payload_rules(rules))
        .select(
            "session",
            "hassh",
            *(condition.alias(name) for name, condition in stages.items()),
        )
        .groupBy("session")
        .agg(
            F.min("hassh").alias("hassh"), *(F.max(name).alias(name) for name in stages)
        )
    )
    cumulative_conditions = zip(stages, accumulate(map(F.col, stages), and_))
    return sessions.groupBy("hassh").agg(
        F.count("*").alias("sessions"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in cumulative_conditions
        ),
    )
