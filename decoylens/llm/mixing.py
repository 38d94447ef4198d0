"""Weighted source mixing with exact word budgets.

Every document gets a hash-based sampling key (``draw``). Each source is read in key order, for as
many epochs as it takes to meet its word budget. Distributed prefix sums find the cutoff key. The
resulting plan has one small row per source, so applying it does not shuffle any text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.llm.corpus import row_key, materialize_step, text_or_empty, word_count
from decoylens.llm.prefix_sums import with_prefix_sums
from decoylens.operators.skew import lookup_join
from decoylens.workspace import release


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights, defaulting to 0 for unlisted sources. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``volume`` times the corpus word count, split by weight. Each source is capped at ``max_epochs``
    times its own word count, and any excess is redistributed among the others. ``seed`` determines
    the sampling order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words each document contributes to the mix across all epochs.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and
    ``source``. A source's ``taken`` sums to its rounded target, as its last document is truncated.

    A null source forms its own group, null texts have size 0, and long texts are counted in full.
    Null and duplicate ids are allowed. Duplicate rows are counted separately; at the cutoff, they
    split the remaining budget equally, rounded down. Other columns are ignored, and empty input
    produces empty output.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    sampled_words = F.col("epochs") * F.col("size") + _last_epoch_words(F.col("size"))
    return lookup_join(
        doc_sizes, _compute_epoch_cutoffs(doc_sizes, config), ["group"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by emitting each input row, with all columns, once per epoch that samples it.

    The last document of each source is truncated to fit the word budget, and its ``n_chars`` is
    updated if that column exists. Rows with no words are dropped. Other edge cases are handled as
    in :func:`plan_mix`.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    cutoffs = _compute_epoch_cutoffs(doc_sizes, config)
    release(doc_sizes)

    row, text = F.col("row"), F.col("row.text")
    word_limit = _last_epoch_words(word_count(text)).cast("int")
    prefix = F.array_join(F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, word_limit), "")
    truncated_row = row.withField("text", prefix)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(prefix).cast(docs.schema["n_chars"].dataType)
        )
    sample_key = F.col("draw")
    cutoff = F.col("cut_draw")
    copy_type = F.col("copy")
    full_copies = F.array_repeat(
        F.lit("whole"),
        (F.col("epochs") + (sample_key < cutoff).cast("int")).cast("int"),
    )
    is_truncated = (sample_key == cutoff) & (word_limit > 0)
    copies = F.when(is_truncated, F.array_append(full_copies, "cut")).otherwise(
        full_copies
    )

    rows = docs.filter(text_or_empty().rlike(r"\S")).select(
        *_sampling_keys(config), F.struct("*").alias("row")
    )
    mixed = lookup_join(rows, cutoffs, ["group"]).withColumn("copy", F.explode(copies))
    return mixed.select(
        F.when(copy_type == "cut", truncated_row).otherwise(row).alias("row")
    ).select("row.*")


def _sampling_keys(config: MixConfig) -> list[Column]:
    """Return a non-null source key that sorts null sources last, and the document's sampling key."""
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    return [
        source_key.alias("group"),
        F.xxhash64(F.lit(config.seed), *row_key()).alias("draw"),
    ]


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_size = word_count(text_or_empty()).alias("size")
    return materialize_step(
        docs.select("doc_id", "source", *_sampling_keys(config), doc_size), "sizes"
    )


def _compute_epoch_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full epoch count and the key and word where its partial epoch ends."""
    budget = F.round("target").cast("long")
    divisor = F.greatest("source_size", F.lit(1))
    budgets = _allocate_source_targets(doc_sizes, config).withColumns(
        {"epochs": F.call_function("div", budget, divisor), "rest": budget % divisor}
    )
    budgets = materialize_step(budgets, "budgets")

    key_sizes = doc_sizes.groupBy("group", "draw").agg(F.sum("size").alias("cut_size"))
    key_sizes = with_prefix_sums(
        key_sizes, ["draw"], {"before": "cut_size"}, within=["group"]
    )
    cutoffs = (
        lookup_join(key_sizes, budgets.select("group", "rest"), ["group"])
        .withColumn("cut_words", F.col("rest") - F.col("before"))
        .filter((F.col("cut_words") >= 0) & (F.col("cut_words") < F.col("cut_size")))
        .select("group", F.col("draw").alias("cut_draw"), "cut_words", "cut_size")
    )
    return materialize_step(budgets.join(cutoffs, "group", "left"), "cuts")


def _allocate_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at its capacity.

    Sources are ordered by saturation level. Each gives a candidate level by assuming that only the
    preceding sources are saturated. No candidate exceeds the true level and one equals it, so the
    maximum is the solution.
    """
    sources = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    weight = F.col("weight")
    capacity = F.col("capacity")
    sources = (
        _with_weights(sources, config.weights)
        .withColumn("capacity", F.col("source_size") * float(config.max_epochs))
        .withColumn("full_at", F.try_divide(capacity, weight))
    )
    running_totals = with_prefix_sums(
        sources.filter(weight > 0),
        ["full_at", "group"],
        {"filled": "capacity", "spent": "weight"},
    )
    total_budget = sources.select(F.sum("source_size") * float(config.volume)).scalar()
    total_weight = running_totals.select(F.sum(weight)).scalar()
    levels = F.try_divide(
        total_budget - F.col("filled"), total_weight - F.col("spent")
    ).alias("level")
    level = (
        running_totals.select(levels)
        .select(F.coalesce(F.max("level"), F.lit(0.0)))
        .scalar()
    )
    target = F.least(capacity, F.greatest(weight, F.lit(0.0)) * level)
    return sources.select("group", "source_size", target.alias("target"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.lit(
            ["1" if source is None else f"0{source}" for source in weights]
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit(list(map(float, weights.values())))
        )
        weight = F.coalesce(F.try_element_at(weight_map, "group"), F.lit(0.0))
        return sources.withColumn("weight", weight)
    numbered = with_prefix_sums(
        sources.withColumn("one", F.lit(1)), ["group"], {"number": "one"}
    )
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("number") % len(weights)).cast("int")
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def _last_epoch_words(doc_size: Column) -> Column:
    prorated_words = F.call_function(
        "div", doc_size * F.col("cut_words"), F.col("cut_size")
    )
    sample_key = F.col("draw")
    cutoff = F.col("cut_draw")
    return (
        F.when(sample_key < cutoff, doc_size)
        .when(sample_key == cutoff, prorated_words)
        .otherwise(0)
    )
