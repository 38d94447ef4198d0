"""Queries on attacker behaviour after a successful login."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.operators import (
    scripts,
    sessions,
    similar_commands,
    sketches,
    techniques,
)
from decoylens.operators.parsing import parse_events
from decoylens.queries.common import load_rules
from decoylens.sources.tables import load, load_events, save_table
from decoylens.workspace import scratch_path


def tag_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each command with its matching ATT&CK techniques and attack phases."""
    return techniques.tag_commands(
        load_events(spark, data_dir), load_rules(spark, data_dir)
    )


def technique_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize commands, sessions and IPs for each observed ATT&CK technique."""
    return techniques.summarize_techniques(
        load_events(spark, data_dir), load_rules(spark, data_dir)
    )


def kill_chain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that ran reconnaissance, a sandbox check and a payload, in that order."""
    steps = techniques.extract_attack_steps(
        load_events(spark, data_dir), load_rules(spark, data_dir)
    )
    return techniques.detect_kill_chains(steps)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a table of each session's source, timing, client and attack progress."""
    summary = sessions.summarize_sessions(load_events(spark, data_dir))
    return save_table(summary, scratch_path(spark, "reports"), "sessions")


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length quantiles per sensor."""
    return sketches.estimate_session_length_quantiles(load_events(spark, data_dir))


def attack_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per client tool that log in, run commands and deliver a payload."""
    return sessions.compute_attack_funnel(
        load_events(spark, data_dir), load_rules(spark, data_dir)
    )


def command_playbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical command sequences shared by two or more sessions."""
    return scripts.find_playbooks(load_events(spark, data_dir))


def frequent_command_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of commands that co-occur in at least 5% of sessions with commands."""
    return scripts.find_frequent_command_sets(load_events(spark, data_dir))


def rare_command_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find command templates (ignoring numbers) run by at most three hosts."""
    return scripts.find_rare_command_templates(load_events(spark, data_dir))


def near_duplicate_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each near-duplicate command to a more frequent variant."""
    return similar_commands.find_near_duplicate_commands(load_events(spark, data_dir))


def payload_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the download servers found in commands, without contacting or resolving them."""
    return scripts.summarize_payload_servers(load_events(spark, data_dir))


def uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize uploaded files by checksum. The file fields exist only in the raw log lines."""
    fields = ["eventid", "timestamp", "src_ip", "session", "shasum", "filename"]
    return scripts.summarize_uploaded_files(
        parse_events(load(spark, data_dir, "log_lines"), fields)
    )
