"""Commands that are slight alterations of a more common one, by their sets of trigrams.

MinHash bands put similar texts into the same buckets. A dropper with a million variants fills a
bucket with a million texts, so its pairs are never stored, and none that matters is skipped:

1. Each member is compared with two representatives: the best-ranked text, and the shortest, which
   is nearest to what they all share. That settles most of an ordinary crowd.
2. A text that is still unmatched is compared with all better-ranked members of its buckets, in
   blocks of bounded size. For a crowd just below the threshold, this work is quadratic.

Every reported similarity is measured exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.functions.columns import prevent_inlining
from decoylens.functions.similarity import jaccard
from decoylens.functions.text import trigrams
from decoylens.operators.events import commands
from decoylens.operators.rankings import rank_order
from decoylens.operators.sets import compute_num_bands, compute_minhash_bands
from decoylens.operators.skew import (
    with_monotonic_id,
    salted_join,
    repartition_if_small,
)
from decoylens.workspace import materialize, release

HASHES_PER_BAND = 5
BLOCK_TRIGRAMS = 100_000

# Each trigram of a text flips one of the 1,024 bits in these columns.
_PARITY_COLUMNS = [f"parity{word}" for word in range(16)]

# What a member of a block takes besides its set, so that a crowd of short texts is split too.
_ROW_TRIGRAMS = 32

_FLOAT_TOLERANCE = 1e-6


def find_near_duplicate_commands(
    events: DataFrame,
    threshold: float = 0.7,
    miss_rate: float = 0.001,
    block_trigrams: int = BLOCK_TRIGRAMS,
) -> DataFrame:
    """``input, n, similar_to, similarity`` for the texts that resemble a better-ranked one.

    Texts rank by their count ``n``, then by code point. A variant is missed only if it shares no
    bucket with any such text, which for one right at the threshold has probability ``miss_rate``.
    ``block_trigrams`` bounds a task's memory and never alters the result.
    """
    counts = commands(events, "input").groupBy("input").agg(F.count("*").alias("n"))
    texts = with_monotonic_id(counts, "rank", *rank_order("n", ["input"]))
    members = _assign_lsh_buckets(
        texts, compute_num_bands(threshold, HASHES_PER_BAND, miss_rate)
    )
    first = materialize(
        _select_best_matches(_build_representative_pairs(members, texts), threshold),
        "links",
    )
    unsettled = materialize(_filter_unresolved_members(members, first), "unsettled")
    sets = materialize(_build_trigram_sets(unsettled, texts), "sets")
    further = _select_best_matches(
        _build_fallback_pairs(unsettled, sets, threshold, block_trigrams), threshold
    )
    further = materialize(further, "links")
    release(members, unsettled, sets)

    partners = texts.select("rank", "input").toDF("partner", "similar_to")
    return (
        salted_join(first.union(further), partners, ["partner"])
        .join(texts, "rank")
        .select("input", "n", "similar_to", "similarity")
    )


def _assign_lsh_buckets(texts: DataFrame, bands: int) -> DataFrame:
    """One row per text and bucket that it shares, with the bucket's ``chosen`` representatives."""
    grams = (
        repartition_if_small(texts)
        .select("rank", prevent_inlining(trigrams("input")).alias("all"))
        .withColumn("size", F.size("all"))
        .select("rank", "size", F.explode("all").alias("gram"))
    )
    buckets = compute_minhash_bands(
        grams, ["rank", "size"], "gram", bands, HASHES_PER_BAND
    )
    buckets = materialize(buckets.select("rank", "size", "bucket"), "buckets")
    chosen = F.array(F.min("rank"), F.min_by("rank", F.struct("size", "rank")))
    crowds = buckets.groupBy("bucket").agg(
        F.count("*").alias("texts"), chosen.alias("chosen")
    )
    members = salted_join(
        buckets, crowds.filter(F.col("texts") > 1), ["bucket"], counted="texts"
    )
    members = materialize(members, "members")
    release(buckets)
    return members


def _select_best_matches(couples: DataFrame, threshold: float) -> DataFrame:
    """Per ``rank``, the best ``partner`` whose ``other`` trigrams resemble its ``own``."""
    return (
        couples.withColumn(
            "shared", prevent_inlining(F.size(F.array_intersect("own", "other")))
        )
        .withColumn("similarity", jaccard("shared", F.size("own"), F.size("other")))
        .filter(F.col("similarity") >= threshold)
        .groupBy("rank")
        .agg(F.min("partner"), F.min_by("similarity", "partner"))
        .toDF("rank", "partner", "similarity")
    )


def _build_representative_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``rank`` and a better ``partner``, for each text and each representative of its buckets."""
    couples = materialize(
        members.select("rank", F.explode("chosen").alias("other"))
        .filter(F.col("rank") != F.col("other"))
        .select(F.greatest("rank", "other"), F.least("rank", "other"))
        .toDF("rank", "partner")
        .distinct(),
        "couples",
    )
    partners = texts.select("rank", "input").toDF("partner", "similar_to")
    return (
        salted_join(repartition_if_small(couples), partners, ["partner"])
        .join(texts, "rank")
        .withColumn("own", prevent_inlining(trigrams("input")))
        .withColumn("other", prevent_inlining(trigrams("similar_to")))
    )


def _filter_unresolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members still ``seeking`` a partner in a bucket, and those that outrank any of them."""
    matched = links.select("rank", F.lit(True).alias("matched"))
    seeking = F.isnull("matched") & (F.col("rank") > F.array_min("chosen"))
    members = members.join(matched, "rank", "left").withColumn("seeking", seeking)
    ends = (
        members.filter("seeking")
        .groupBy("bucket", "texts")
        .agg(F.max("rank").alias("last"))
    )
    return (
        salted_join(members.drop("texts"), ends, ["bucket"], counted="texts")
        .filter(F.col("rank") <= F.col("last"))
        .select("bucket", "rank", "size", "seeking")
    )


def _build_trigram_sets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The sorted ``buckets``, the trigrams and their parities, for each text among the members."""

    def parity(word: int) -> Column:
        bits = F.filter("bits", lambda bit: F.shiftright(bit, 6) == word)
        zero, one = (F.lit(value).cast("long") for value in (0, 1))
        masks = F.transform(
            bits, lambda bit: F.call_function("shiftleft", one, bit % 64)
        )
        return F.aggregate(masks, zero, lambda so_far, mask: so_far.bitwiseXOR(mask))

    places = members.groupBy("rank").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )
    bits = F.transform(
        "grams", lambda gram: F.pmod(F.hash(gram), F.lit(64 * len(_PARITY_COLUMNS)))
    )
    return (
        repartition_if_small(places.join(texts, "rank"))
        .withColumn("grams", prevent_inlining(trigrams("input")))
        .withColumn("bits", prevent_inlining(bits))
        .withColumns({name: parity(word) for word, name in enumerate(_PARITY_COLUMNS)})
        .select("rank", "buckets", "grams", *_PARITY_COLUMNS)
    )


def _build_fallback_pairs(
    members: DataFrame, sets: DataFrame, threshold: float, block_trigrams: int
) -> DataFrame:
    """Each seeking text with every better-ranked member of its buckets that could be like it."""
    weight = F.col("size") + _ROW_TRIGRAMS
    blocks = members.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.ceil(F.sum(F.when(F.col("seeking"), weight)) / block_trigrams).alias("rows"),
        F.ceil(F.sum(weight) / block_trigrams).alias("columns"),
    )
    earlier = F.slice(
        "buckets", 1, F.array_position("buckets", F.col("bucket")).cast("int") - 1
    )
    # Sets of variants compress so well that the size of their files would invite a broadcast.
    members = (
        salted_join(members, blocks, ["bucket"], counted="texts")
        .join(sets.hint("merge"), "rank")
        .withColumn("earlier", earlier)
        # None is null, and saying so spares the join its null checks on every couple.
        .fillna(0, _PARITY_COLUMNS)
    )
    tile = ["bucket", "row", "column"]
    carried = ["size", "earlier", *_PARITY_COLUMNS]

    def tiled(rows: DataFrame, within: str, across: str) -> DataFrame:
        return (
            rows.withColumn(within, F.pmod(F.xxhash64("rank"), f"{within}s"))
            .withColumn(
                across, F.explode(F.sequence(F.lit(0), F.col(f"{across}s") - 1))
            )
            .select(*tile, "rank", "grams", *carried)
        )

    seekers = tiled(members.filter("seeking"), "row", "column").toDF(
        *tile, "rank", "own", *carried
    )
    others = tiled(members, "column", "row").toDF(
        *tile, "partner", "other", *(f"other_{name}" for name in carried)
    )
    # Each differing bit takes a trigram that only one of the two has, which bounds their overlap.
    apart = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _PARITY_COLUMNS
    )
    most_apart = (F.col("size") + F.col("other_size")) * (
        (1 - threshold) / (1 + threshold)
    )
    hopeful = apart <= most_apart + _FLOAT_TOLERANCE
    # A couple that shares several buckets is measured only in the first.
    is_first = ~F.arrays_overlap("earlier", "other_earlier")
    couples = seekers.join(others.hint("merge"), tile)
    return couples.filter((F.col("partner") < F.col("rank")) & hopeful & is_first)
