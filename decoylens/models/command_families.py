"""Cluster commands with the same purpose into families and propose tagging rules from them.

The features of a shape (a normalized command) are its own words and all programs run directly before
and after it, since commands that appear in the same context in a script tend to do the same job.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.columns import prevent_inlining, most_frequent
from decoylens.functions.text import ascii_lower, normalize_command, digest
from decoylens.functions.times import MINUTE, period_start
from decoylens.models.training import (
    fit_k_means,
    repartition_deterministically,
    sparse_vector,
)
from decoylens.operators.events import commands, filter_valid_timestamps
from decoylens.operators.skew import lookup_join
from decoylens.operators.techniques import Rule, match_tags
from decoylens.workspace import materialize, release

# Matches a program's basename at the start of a command or after a shell operator.
_PROGRAM_PATTERN = (
    r"(?:\A|[;|&(`\n])\s*+(?:[^\s;|&(`]*/)?([A-Za-z_](?:[\w-]*\w)?)(?![\w=-])"
)
_WORD_PATTERN = r"(?<!\w)[A-Za-z_]{2,}(?!\w)"


def cluster_commands(
    events: DataFrame, rules: Sequence[Rule], families: int = 24, n_buckets: int = 2**14
) -> DataFrame:
    """Return ``example``, ``commands``, ``hosts``, ``tags`` and ``family`` per command ``shape``.

    Words and neighbouring programs are each hashed into ``n_buckets`` features. K-means alone often
    splits one family while combining two others, so it is fitted with twice as many clusters and
    the closest ones are then merged.
    """
    steps = materialize(_build_session_steps(events), "steps")
    shapes = _aggregate_shapes(events, rules).join(
        _build_neighbour_features(steps, n_buckets), "id", "left"
    )
    shapes = materialize(shapes, "shapes")
    release(steps)
    output_columns = ["shape", "example", "commands", "hosts", "tags"]
    n_shapes = shapes.count()
    if not n_shapes:
        return shapes.select(*output_columns, F.lit(0).alias("family"))
    points = _with_features(shapes, n_buckets).withColumn("weight", F.sqrt("commands"))
    model = fit_k_means(
        repartition_deterministically(points, n_shapes, "id"),
        2 * families,
        iterations=10,
    )
    family = F.get(
        F.lit(_merge_closest_centroids(model.clusterCenters(), families)), "prediction"
    )
    clustered = model.transform(points).select(*output_columns, family.alias("family"))
    return materialize(clustered, "families")


def propose_rules(
    shapes: DataFrame,
    min_word_support: float = 0.3,
    min_family_support: float = 0.7,
    min_hosts: int = 3,
) -> DataFrame:
    """Propose a technique and a pattern for untagged shapes run by at least ``min_hosts`` hosts.

    Proposals are based on one of the shape's words, falling back to its family. ``support`` is the
    fraction of shapes with that word or family that the rules tag with the technique, weighted by
    the square root of their command counts. The pattern matches the word, or the example's most
    family-specific program. Typos share no word with a tagged command, and family-based proposals
    require a shape to account for at least 5% of the family's commands.
    """
    words = F.regexp_extract_all(
        F.regexp_replace("shape", r"://[^/\s]*", " "), F.lit(_WORD_PATTERN), 0
    )
    word_candidates = _with_tag_support(
        shapes.withColumn("word", F.explode(F.array_distinct(words))), "word"
    )
    family_candidates = (
        _with_tag_support(shapes, "family")
        .filter(
            (F.col("support") >= min_family_support)
            & (20 * F.col("commands") >= F.col("total"))
        )
        .join(_find_distinctive_programs(shapes), "shape")
    )
    proposal = F.struct(
        F.col("tag.technique").alias("proposed_technique"),
        F.col("tag.phase").alias("proposed_phase"),
        F.concat(F.lit(r"\b"), "word", F.lit(r"\b")).alias("proposed_pattern"),
        "support",
    )
    best_proposals = (
        word_candidates.filter(F.col("support") >= min_word_support)
        .withColumn("is_word", F.lit(True))
        .unionByName(family_candidates, allowMissingColumns=True)
        .filter(
            (F.size("tags") == 0) & (F.col("hosts") >= min_hosts) & F.isnotnull("word")
        )
        .groupBy("shape")
        .agg(
            F.max_by(proposal, F.struct("is_word", "support", "word")).alias("proposal")
        )
    )
    techniques = F.array_distinct("tags.technique").alias("techniques")
    return shapes.join(best_proposals, "shape", "left").select(
        "family", "shape", "example", "commands", techniques, "proposal.*"
    )


def _find_distinctive_programs(shapes: DataFrame) -> DataFrame:
    """Return, as ``word``, each shape's program whose usage is most concentrated in its family.

    Ties go to the rarer program, then to the later one, since earlier programs are setup steps.
    """
    programs = F.posexplode(_extract_programs("example")).alias("place", "word")
    usages = shapes.select("shape", "family", "commands", programs)
    family_weights = usages.groupBy("word", "family").agg(
        F.sum(F.sqrt("commands")).alias("weight")
    )
    total_weight = F.sum("weight").over(Window.partitionBy("word"))
    # Round for determinism, since floating-point sums depend on task order.
    score = F.struct(
        F.round(F.col("weight") / total_weight, 4), -F.round(total_weight, 4)
    )
    scores = materialize(
        family_weights.select("word", "family", score.alias("merit")), "programs"
    )
    return (
        lookup_join(usages, scores, ["word", "family"])
        .groupBy("shape")
        .agg(F.max_by("word", F.struct("merit", "place")).alias("word"))
    )


def _with_tag_support(shapes: DataFrame, group_key: str) -> DataFrame:
    """Add each group's highest-weighted ``tag``, its ``support`` and the ``total`` command count."""
    weight = F.sum(F.sqrt("commands"))
    totals = shapes.groupBy(group_key).agg(
        weight.alias("all"), F.sum("commands").alias("total")
    )
    top_tags = (
        shapes.groupBy(group_key, "tags")
        .agg(weight.alias("weight"))
        .withColumn("tag", F.explode("tags"))
        .groupBy(group_key, "tag")
        .agg(F.sum("weight").alias("weight"))
        .join(totals, group_key)
        # Round for determinism, since floating-point sums depend on task order.
        .withColumn("support", F.round(F.col("weight") / F.col("all"), 4))
        .groupBy(group_key, "total")
        .agg(
            most_frequent("tag", "support").alias("tag"),
            F.max("support").alias("support"),
        )
    )
    return lookup_join(shapes, materialize(top_tags, "support"), [group_key])


def _merge_closest_centroids(centroids: list[np.ndarray], families: int) -> list[int]:
    """Assign a family id to each of a few dozen centroids using average-linkage clustering."""
    distances = np.array(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    groups = [[index] for index in range(len(centroids))]
    while len(groups) > families:
        target, source = min(
            combinations(groups, 2), key=lambda pair: distances[np.ix_(*pair)].mean()
        )
        groups.remove(source)
        target.extend(source)
    family_by_centroid = {
        index: family for family, group in enumerate(groups) for index in group
    }
    return [family_by_centroid[index] for index in range(len(centroids))]


def _extract_programs(command: Column | str) -> Column:
    """Extract the distinct program names from a command."""
    return F.array_distinct(F.regexp_extract_all(command, F.lit(_PROGRAM_PATTERN), 1))


def _aggregate_shapes(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    tags = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(match_tags(F.col("input"), rules))))
    )
    command_events = commands(events, "input")
    hosts = (
        command_events.select("input", "src_ip")
        .distinct()
        .groupBy(normalize_command().alias("shape"))
    )
    return (
        command_events.groupBy("input")
        .count()
        .groupBy(normalize_command().alias("shape"))
        .agg(
            most_frequent("input", "count").alias("example"),
            F.sum("count").alias("commands"),
            tags.alias("tags"),
        )
        .join(hosts.agg(F.count_distinct("src_ip").alias("hosts")), "shape")
        .withColumn("id", digest("shape"))
    )


def _build_session_steps(events: DataFrame) -> DataFrame:
    """Return each session's commands as ``step`` structs that sort by timestamp."""
    command_events = filter_valid_timestamps(
        commands(events, "input", "session")
    ).withColumn("shape", normalize_command())
    step = F.struct(
        "ts", digest("shape").alias("id"), _extract_programs("shape").alias("programs")
    )
    segment = period_start("ts", MINUTE).alias("segment")
    return command_events.select("session", segment, step.alias("step")).distinct()


def _build_neighbour_features(steps: DataFrame, n_buckets: int) -> DataFrame:
    """Build hashed features from the programs run next to each shape, weighted by log frequency.

    Sessions are partitioned into time segments to avoid sorting a whole session in one task. Each
    segment's first step is then paired with the last step of the previous segment.
    """
    lag_within_segment = F.lag("step").over(
        Window.partitionBy("session", "segment").orderBy("step")
    )
    lag_across_segments = F.lag("last").over(
        Window.partitionBy("session").orderBy("segment")
    )
    bounds = steps.groupBy("session", "segment").agg(
        F.min("step").alias("step"), F.max("step").alias("last")
    )
    pairs = steps.select("step", lag_within_segment.alias("previous")).union(
        bounds.select("step", lag_across_segments)
    )
    contexts = (
        F.struct(
            F.col(target)["id"].alias("id"),
            F.col(neighbour)["programs"].alias("programs"),
        )
        for target, neighbour in [("step", "previous"), ("previous", "step")]
    )
    weight = F.log1p("count").alias("weight")
    return (
        pairs.select(F.posexplode(F.array(*contexts)).alias("side", "view"))
        .select("view.id", "side", F.explode("view.programs").alias("program"))
        .groupBy(
            "id", F.pmod(F.hash("side", "program"), F.lit(n_buckets)).alias("slot")
        )
        .count()
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", weight))).alias("neighbours"),
            F.sqrt(F.sum(weight * weight)).alias("norm"),
        )
    )


def _with_features(shapes: DataFrame, n_buckets: int) -> DataFrame:
    """Add a ``features`` vector that weights word and neighbour features equally."""
    without_urls = F.regexp_replace(ascii_lower("shape"), r"://\S*", "")
    words = F.regexp_extract_all(without_urls, F.lit("[a-z]+|[|&;>]"), 0)
    word_indices = F.transform(
        words, lambda word: n_buckets + F.pmod(F.hash(word), F.lit(n_buckets))
    )
    shapes = shapes.withColumn(
        "words", prevent_inlining(F.sort_array(F.array_distinct(word_indices)))
    )
    neighbours = F.coalesce("neighbours", F.array())
    values = F.concat(
        F.transform(neighbours, lambda neighbour: neighbour.weight / F.col("norm")),
        F.transform("words", lambda _: 1 / F.sqrt(F.size("words"))),
    )
    indices = F.concat(neighbours["slot"], "words")
    return shapes.withColumn("features", sparse_vector(2 * n_buckets, indices, values))
