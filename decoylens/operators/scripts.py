"""Attacker scripts: playbooks, frequent and rare commands, payload servers and uploaded files."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.columns import prevent_inlining
from decoylens.functions.event_types import FILE_UPLOAD, is_event_type
from decoylens.functions.text import normalize_command, digest, extract_download_hosts
from decoylens.operators.events import (
    commands,
    filter_not_null,
    filter_valid_timestamps,
    with_event_time,
)
from decoylens.operators.hosts import first_and_last_seen, reach
from decoylens.operators.sets import compute_set_fingerprints
from decoylens.operators.skew import (
    lookup_join,
    materialize_with_stats,
    with_running_aggregates,
)
from decoylens.workspace import materialize, release

# Maximum command sets expanded from one row; larger expansions are split across tasks.
_SETS_PER_ROW = 1_024


def find_playbooks(events: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Find exact command sequences shared by at least ``min_sessions`` sessions.

    Sessions are compared by a fingerprint of their numbered commands. The command list is built
    only for each playbook's example session, which avoids collecting very long one-off sessions.
    """
    command_events = filter_valid_timestamps(
        commands(events, "input", "session")
    ).select("session", "ts", "input")
    steps = command_events.distinct().withColumn("step", F.lit(1))
    steps = with_running_aggregates(steps, ["session"], {"step": F.sum}, ties=["input"])
    example_sessions = (
        compute_set_fingerprints(steps, ["session"], F.concat_ws(" ", "step", "input"))
        .groupBy("set")
        .agg(F.min("session").alias("session"), F.count("*").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
        .drop("set")
    )
    sorted_commands = F.sort_array(F.collect_list(F.struct("ts", "input")))
    return (
        lookup_join(
            command_events,
            materialize_with_stats(example_sessions, "playbooks"),
            ["session"],
        )
        .distinct()
        .groupBy(F.col("session").alias("example_session"), "sessions")
        .agg(sorted_commands["input"].alias("commands"))
        .select("example_session", "commands", "sessions")
    )


def find_frequent_command_sets(
    events: DataFrame, min_support: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Find sets of two or more commands run in at least ``min_support`` of sessions with commands.

    Infrequent commands are pruned before baskets are collected for FP-growth, leaving at most
    (mean commands per session) / ``min_support`` distinct commands. Commands that always co-occur
    are mined as one block, and the subsets of a long script are expanded afterwards, in parallel
    across tasks.
    """
    command_events = commands(events, "input", "session")
    item = digest("input").alias("item")
    session_items = materialize(
        command_events.select("session", item).distinct(), "session-commands"
    )
    min_count = ceil(min_support * session_items.select("session").distinct().count())
    frequent_items = (
        session_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    occurrences = lookup_join(
        session_items, materialize(frequent_items.select("item"), "common"), ["item"]
    )
    command_texts = command_events.select("input").distinct().select(item, "input")
    blocks = compute_set_fingerprints(occurrences, ["item"], "session").select(
        "item", F.hex("set").alias("block")
    )
    blocks = materialize(blocks.join(command_texts, "item"), "blocks")
    baskets = materialize(
        lookup_join(session_items, blocks.select("item", "block"), ["item"])
        .groupBy("session")
        .agg(F.collect_set("block").alias("items")),
        "baskets",
    )
    release(session_items)

    # FP-growth converts support back to a count; subtracting 0.5 prevents rounding errors.
    adjusted_support = max(min_count - 0.5, 0) / max(baskets.count(), min_count, 1)
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=adjusted_support, numPartitions=num_partitions
    )
    block_commands = blocks.groupBy("block").agg(
        F.sort_array(F.collect_list("input")).alias("texts")
    )
    commands_by_block = block_commands.agg(
        F.map_from_entries(F.collect_list(F.struct("block", "texts")))
    )
    return _expand_itemsets(
        fp_growth.fit(baskets).freqItemsets, commands_by_block.scalar(), num_partitions
    )


def _expand_itemsets(
    itemsets: DataFrame, commands_by_block: Column, num_partitions: int
) -> DataFrame:
    """Expand each frequent itemset into all combinations of one non-empty subset per block.

    Each combination has a mixed-radix index, with one digit per block encoding a command bitmask.
    """

    def with_blocks(df: DataFrame) -> DataFrame:
        blocks = F.transform("items", lambda block: F.col("texts_of")[block])
        return df.withColumn("texts_of", commands_by_block).withColumn("blocks", blocks)

    def count_subsets(block: Column) -> Column:
        return F.pow(2, F.size(block)).cast("long") - 1

    def append_subset(acc: Column, block: Column) -> Column:
        bitmask = acc.rest % count_subsets(block) + 1
        subset = F.filter(block, lambda _, index: F.getbit(bitmask, index) == 1)
        quotient = F.call_function("div", acc.rest, count_subsets(block))
        return F.struct(
            quotient.alias("rest"), F.concat(acc.texts, subset).alias("texts")
        )

    num_combinations = F.aggregate(
        "blocks", F.lit(1).cast("long"), lambda acc, block: acc * count_subsets(block)
    )
    chunk_starts = F.sequence(F.lit(0), F.col("ways") - 1, F.lit(_SETS_PER_ROW))
    combination_indices = F.sequence(
        "first", F.least(F.col("first") + _SETS_PER_ROW, "ways") - 1
    )
    initial_acc = F.struct("number", F.array()).cast(
        "struct<rest: long, texts: array<string>>"
    )
    chunks = (
        with_blocks(itemsets)
        .select("items", "freq", num_combinations.alias("ways"))
        .withColumn("first", F.explode(chunk_starts))
        .repartition(num_partitions, "items", "first")
    )
    return (
        with_blocks(chunks)
        .withColumn("number", F.explode(combination_indices))
        .withColumn(
            "chosen",
            prevent_inlining(F.aggregate("blocks", initial_acc, append_subset).texts),
        )
        .filter(F.size("chosen") > 1)
        .select(
            F.sort_array("chosen").alias("commands"), F.col("freq").alias("sessions")
        )
    )


def find_rare_command_templates(events: DataFrame, max_ips: int = 3) -> DataFrame:
    """Find normalized command templates run by at most ``max_ips`` IPs.

    ``max_ips + 1`` IPs are enough to exclude a template, so each command is capped at that many
    rows before normalization. All rows of rare templates are retained.
    """
    command_ip_counts = (
        with_event_time(commands(events, "input", "src_ip"))
        .groupBy("input", "src_ip")
        .agg(F.count("*").alias("commands"), F.min("ts").alias("first_seen"))
    )
    return (
        command_ip_counts.withColumn(
            "nth", F.row_number().over(Window.partitionBy("input").orderBy("src_ip"))
        )
        .filter(F.col("nth") <= max_ips + 1)
        .groupBy(normalize_command().alias("shape"))
        .agg(
            F.count_distinct("src_ip").alias("ips"),
            F.sum("commands").alias("commands"),
            F.count_distinct("input").alias("variants"),
            F.min("input").alias("example"),
            F.min("first_seen").alias("first_seen"),
        )
        .filter(F.col("ips") <= max_ips)
    )


def summarize_uploaded_files(events: DataFrame) -> DataFrame:
    """Summarize uploads, IPs, sessions, first/last seen times and filenames per ``shasum``."""
    return (
        with_event_time(
            filter_not_null(events.filter(is_event_type(FILE_UPLOAD)), "shasum")
        )
        .groupBy("shasum")
        .agg(
            F.count("*").alias("uploads"),
            *reach(),
            *first_and_last_seen(),
            F.count_distinct("filename").alias("filenames"),
            F.min("filename").alias("example"),
        )
    )


def extract_download_servers(events: DataFrame) -> DataFrame:
    """Explode each command into one row per distinct download ``server`` it references."""
    url_commands = commands(events).filter(F.col("input").contains("://"))
    return url_commands.withColumn("server", F.explode(extract_download_hosts()))


def summarize_payload_servers(events: DataFrame) -> DataFrame:
    """Summarize activity per download server for use as indicators of compromise."""
    return (
        with_event_time(extract_download_servers(events))
        .groupBy("server")
        .agg(F.count("*").alias("commands"), *reach(), *first_and_last_seen())
    )
