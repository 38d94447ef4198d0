"""Dashboard findings: the top dropper, the largest spike and the top multi-country network."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.functions.columns import prevent_inlining
from decoylens.operators import geography, techniques, timeline
from decoylens.operators.events import (
    commands,
    filter_not_null,
    filter_valid_timestamps,
)
from decoylens.operators.rankings import rank_order
from decoylens.operators.skew import lookup_join
from decoylens.operators.techniques import PAYLOAD, Rule
from decoylens.workspace import materialize


def findings(
    events: DataFrame, locations: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per ``finding`` that has a ``subject``. Inapplicable columns are null."""
    findings_by_name = {
        "dropper": find_top_dropper(events, rules),
        "spike": find_largest_spike(events),
        "network": find_top_multi_country_network(events, locations),
    }
    finding_dfs = (
        df.withColumn("finding", F.lit(name)) for name, df in findings_by_name.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), finding_dfs
    ).select("finding", "subject", "n", "share", "labels", "spike_start", "spike_end")


def find_top_dropper(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the payload command run in the most full kill chain sessions, with its techniques."""
    kill_chains = techniques.detect_kill_chains(
        techniques.extract_attack_steps(events, rules)
    )
    session_commands = filter_valid_timestamps(
        commands(events, "input", "session")
    ).select("session", "input")
    labels = F.sort_array(F.array_distinct("tags.technique"))
    return (
        lookup_join(
            session_commands,
            materialize(kill_chains.select("session"), "chains"),
            ["session"],
        )
        .groupBy(F.col("input").alias("subject"))
        .agg(F.count_distinct("session").alias("n"))
        .withColumn(
            "tags", prevent_inlining(techniques.match_tags(F.col("subject"), rules))
        )
        .filter(F.array_contains("tags.phase", PAYLOAD))
        .select("subject", "n", labels.alias("labels"))
        .orderBy(*rank_order("n", ["subject"]))
        .limit(1)
    )


def find_largest_spike(events: DataFrame) -> DataFrame:
    """Return the top IP in the spike episode with the most events, and its share of them."""
    episodes = timeline.detect_spike_episodes(timeline.events_per_hour(events))
    largest_episode = episodes.orderBy(*rank_order("events", ["spike_start"])).limit(1)
    return (
        largest_episode.join(
            filter_not_null(timeline.attribute_spikes(events), "ip"), "spike_start"
        )
        .withColumnsRenamed({"ip": "subject", "count": "n"})
        .drop("events")
    )


def find_top_multi_country_network(
    events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the ASN with the most events among those attacking from multiple countries."""
    return (
        geography.find_multi_country_networks(
            geography.placed_addresses(events, locations)
        )
        .orderBy(*rank_order("events", ["asn"]))
        .limit(1)
        .select("asn", "events", "countries")
        .toDF("subject", "n", "labels")
    )
