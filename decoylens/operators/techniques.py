"""Tagging of commands with ATT&CK techniques and attack phases using regex rules."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from decoylens.functions.columns import prevent_inlining
from decoylens.functions.event_types import is_command
from decoylens.functions.text import contains_pattern, digest
from decoylens.functions.times import MINUTE, period_start
from decoylens.operators.events import (
    commands,
    filter_not_null,
    filter_valid_timestamps,
    with_event_time,
)

RECON, SANDBOX, PAYLOAD = PHASES = ("recon", "sandbox", "payload")

# Limits on the commands that are pre-tagged and broadcast: at most 32 MiB in total.
_COMMON_TEXTS = 2_048
_COMMON_TEXT_BYTES = 16 * 1024

_TAGS_TYPE = "array<struct<technique: string, phase: string>>"


class Rule(NamedTuple):
    """Tags a command with ``technique`` and ``phase`` if ``pattern`` matches anywhere in it."""

    technique: str
    phase: str
    pattern: str


# Defaults for deployments without a rule table: system discovery, shell checks, and a loader
# that uses a hidden directory, masquerades as a daemon and detaches from the terminal.
DEFAULT_RULES = (
    Rule("T1082", RECON, r"\b(uname|lscpu|lspci|nproc)\b"),
    Rule("T1082", RECON, r"/proc/(version|cpuinfo|uptime)|/etc/os-release"),
    Rule("T1497", SANDBOX, r"SHELL_(TEST|BEHAVIOR)|chmod \+x filter\b"),
    Rule("T1564.001", PAYLOAD, r"/\.[A-Za-z0-9_][^/\s]*/"),
    Rule("T1036", PAYLOAD, r"(\./|/tmp/)(\S*/)?xinetd\b"),
    Rule("T1059", PAYLOAD, r"\bnohup\s"),
)


def collect_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect all rules from a DataFrame with the columns ``technique, phase, pattern``.

    Rules are treated as configuration: each pattern is compiled once, as part of the query plan.
    """
    return [Rule(*row) for row in rules_df.select(*Rule._fields).collect()]


def filter_payload_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules that detect payload delivery."""
    return [rule for rule in rules if rule.phase == PAYLOAD]


def match_tags(text: Column, rules: Sequence[Rule]) -> Column:
    """Return an array of the distinct (technique, phase) tags whose rules match ``text``."""
    tags = [
        F.when(
            _any_of([contains_pattern(text, rule.pattern) for rule in group]),
            F.struct(F.lit(technique), F.lit(phase)),
        )
        for (technique, phase), group in groupby(
            sorted(rules), key=lambda rule: rule[:2]
        )
    ]
    return F.array_compact(F.array(*tags)).cast(_TAGS_TYPE)


def with_tags(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``tags`` column, null for non-command events, without shuffling the events.

    Bots repeat a few long scripts, so the commands that account for the most bytes are matched
    once and broadcast as a lookup table. All other commands are matched row by row.
    """
    tags = match_tags(F.col("_text"), rules)
    weighted_texts = (
        commands(events)
        .filter(F.octet_length("input") <= _COMMON_TEXT_BYTES)
        .groupBy(F.col("input").alias("_text"))
        .agg(F.sum(F.octet_length("input")).alias("bytes"))
        .select(
            "_text", F.struct("bytes", digest("_text").alias("digest")).alias("weight")
        )
    )
    # Rank only the weights to avoid moving the full command text to a single task.
    top_weights = (
        weighted_texts.select("weight").orderBy(F.desc("weight")).limit(_COMMON_TEXTS)
    )
    common_texts = weighted_texts.filter(
        F.col("weight") >= top_weights.agg(F.min("weight")).scalar()
    )
    common_texts = common_texts.select("_text", tags.alias("_known"))
    return (
        events.withColumn("_text", F.when(is_command(), F.col("input")))
        .join(F.broadcast(common_texts), "_text", "left")
        .withColumn(
            "tags", prevent_inlining(F.when(is_command(), F.coalesce("_known", tags)))
        )
        .drop("_text", "_known")
    )


def is_tagged() -> Column:
    """Return a predicate for events that matched any rule. Use after :func:`with_tags`."""
    return F.size("tags") > 0


def tag_commands(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per command and matching (technique, phase) tag."""
    return with_event_time(_filter_tagged_commands(events, rules)).select(
        "session", "ts", "src_ip", "input", F.inline("tags")
    )


def summarize_techniques(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count commands, distinct sessions and distinct source IPs for each observed technique."""
    return (
        _filter_tagged_commands(events, rules)
        .withColumn("technique", F.explode(F.array_distinct("tags.technique")))
        .groupBy("technique")
        .agg(
            F.count("*").alias("commands"),
            F.count_distinct("session").alias("sessions"),
            F.count_distinct("src_ip").alias("ips"),
        )
    )


def find_dropper_ips(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each distinct source ``ip`` that delivered a payload."""
    payload_commands = _filter_tagged_commands(
        filter_not_null(events, "src_ip"), filter_payload_rules(rules)
    )
    return payload_commands.select(F.col("src_ip").alias("ip")).distinct()


def extract_attack_steps(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``session, ts`` and one boolean column per phase for each matching command."""
    phase_flags = [
        F.array_contains("tags.phase", phase).alias(phase) for phase in PHASES
    ]
    return filter_valid_timestamps(
        _filter_tagged_commands(filter_not_null(events, "session"), rules)
    ).select("session", "ts", *phase_flags)


def detect_kill_chains(steps: DataFrame, segment_length: int = MINUTE) -> DataFrame:
    """Find sessions with reconnaissance, a sandbox check and payload delivery, in that order.

    At the start of a time segment, a chain needs one of three phases next, so at most six timestamps
    per segment are relevant. Only those enter the session window, regardless of session length.
    """
    phases_by_ts = steps.groupBy("session", "ts").agg(
        *(F.max(phase).alias(phase) for phase in PHASES)
    )
    segment_window = Window.partitionBy("session", "segment")
    candidate_steps = (
        phases_by_ts.withColumn("segment", period_start("ts", segment_length))
        .withColumns(
            {
                f"first_{phase}": _first_phase_timestamp(phase, segment_window)
                for phase in PHASES
            }
        )
        .withColumns(
            {
                "next_sandbox": _first_phase_timestamp(
                    SANDBOX, segment_window, "first_recon"
                ),
                "next_payload": _first_phase_timestamp(
                    PAYLOAD, segment_window, "first_sandbox"
                ),
            }
        )
        .withColumn(
            "chain_end", _first_phase_timestamp(PAYLOAD, segment_window, "next_sandbox")
        )
        .filter(
            "ts IN (first_recon, first_sandbox, first_payload,"
            " next_sandbox, next_payload, chain_end)"
        )
    )
    session_window = Window.partitionBy("session")
    return (
        candidate_steps.withColumn(
            "recon_ts", _first_phase_timestamp(RECON, session_window)
        )
        .withColumn(
            "sandbox_ts", _first_phase_timestamp(SANDBOX, session_window, "recon_ts")
        )
        .filter(F.col(PAYLOAD) & (F.col("ts") >= F.col("sandbox_ts")))
        .groupBy("session", "recon_ts", "sandbox_ts")
        .agg(F.min("ts").alias("payload_ts"))
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which stays shallow even with many rules."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _filter_tagged_commands(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return with_tags(commands(events, "input"), rules).filter(is_tagged())


def _first_phase_timestamp(
    phase: str, window: WindowSpec, min_ts_column: str | None = None
) -> Column:
    is_match = (
        F.col(phase) & (F.col("ts") >= F.col(min_ts_column))
        if min_ts_column
        else F.col(phase)
    )
    return F.min(F.when(is_match, F.col("ts"))).over(window)
