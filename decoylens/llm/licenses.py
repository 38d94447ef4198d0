"""License notice detection using MinHash LSH for candidates and exact containment to verify them.

Texts are split into overlapping windows of six three-word shingles, and notices into *segments* of
three shingles. The overlap ensures that every segment of a quoted notice falls within one window,
giving a Jaccard similarity of at least 1/2, or 1/6 for the shortest notice (a single shingle).

The band count is chosen so that this worst case collides, up to the miss rate, with one MinHash
value per band. Segments that meet the same bound with two values per band use two, which reduces
false positives. A notice therefore becomes a candidate if a document contains any five consecutive
words of it, or all of a shorter notice. Only candidate spans leave the scan stage; full document
text is not shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.functions.columns import prevent_inlining
from decoylens.llm import corpus
from decoylens.llm.corpus import KEY_COLUMNS, row_key, materialize_step
from decoylens.llm.license_notices import CATEGORIES, standard_notices
from decoylens.operators.skew import lookup_join

SHINGLE_WORDS = 3
SEGMENT_SHINGLES = 3
WINDOW_SHINGLES = 6

_STRIDE = WINDOW_SHINGLES - SEGMENT_SHINGLES + 1


def required_bands(n_shingles: int, band_rows: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a window to collide with a segment it contains."""
    collision_prob = (n_shingles / WINDOW_SHINGLES) ** band_rows
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def scan_licenses(
    docs: DataFrame,
    notices: DataFrame | None = None,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
    broadcast_rows: int = corpus.BROADCAST_ROWS,
) -> DataFrame:
    """Detect the license notices in each document.

    ``notices`` has ``license``, ``category`` and ``text``, and defaults to the common licenses. A
    notice matches when a span of similar length contains at least ``min_containment`` of its
    shingles. Case and punctuation are ignored. A match is dropped if one with higher containment
    covers all of its matched shingles, so a version 3 notice is not also reported as version 2.

    Returns one row per input row: ``doc_id``, ``licenses`` (sorted), ``category`` (the most
    restrictive, or null if nothing matches) and ``matches`` (license, category, containment and
    zero-based index of the first word).

    Null texts have no licenses, and long texts are not truncated. Notices under three words never
    match, and notices are deduplicated. Rows with null or duplicate ids are each matched on their
    own text. Other columns are ignored, and empty input produces empty output.
    """
    notices = standard_notices(docs.sparkSession) if notices is None else notices
    notices = (
        notices.select("license", "category", _tokenize_text().alias("words"))
        .filter(F.size("words") >= SHINGLE_WORDS)
        .distinct()
        .withColumn("notice", F.monotonically_increasing_id())
    )
    notices = materialize_step(notices, "notices")
    candidates = _find_candidate_spans(docs, notices, miss_rate, broadcast_rows)
    doc_matches = (
        docs.select("doc_id", *row_key())
        .join(
            _verify_matches(candidates, notices, min_containment), KEY_COLUMNS, "left"
        )
        .select("doc_id", F.coalesce("matches", F.array()).alias("matches"))
    )
    ranked_categories = F.transform(
        "matches.category",
        lambda name: F.struct(
            F.array_position(F.lit(CATEGORIES), name), name.alias("name")
        ),
    )
    return doc_matches.select(
        "doc_id",
        F.array_distinct("matches.license").alias("licenses"),
        F.array_max(ranked_categories)["name"].alias("category"),
        "matches",
    )


def _tokenize_text() -> Column:
    return corpus.words(F.lower(corpus.text_or_empty()), r"[\p{L}\p{N}]+")


def _find_candidate_spans(
    docs: DataFrame, notices: DataFrame, miss_rate: float, broadcast_rows: int
) -> DataFrame:
    """Return a candidate span for a ``notice`` wherever one of its segments collides with a window."""
    n_bands = max(
        required_bands(1, 1, miss_rate), required_bands(SEGMENT_SHINGLES, 2, miss_rate)
    )
    segments = _compute_lsh_bands(
        notices.select("notice", "words"), SEGMENT_SHINGLES, 1, n_bands
    )
    shingles = F.array_distinct(
        F.array_compact(F.array(*_shingle_column_names(SEGMENT_SHINGLES)))
    )
    index = segments.select(
        "notice",
        F.size("words").alias("length"),
        F.col("start").alias("offset"),
        F.col("first").alias("wanted_first"),
        F.when(F.size(shingles) == SEGMENT_SHINGLES, F.col("second")).alias(
            "wanted_second"
        ),
    )
    tokenized = docs.select(*row_key(), _tokenize_text().alias("words"))
    windows = _compute_lsh_bands(tokenized, WINDOW_SHINGLES, _STRIDE, n_bands)
    join_condition = (F.col("first") == F.col("wanted_first")) & (
        F.col("wanted_second").isNull() | (F.col("second") == F.col("wanted_second"))
    )
    # Pad the span to allow for the segment's offset in its window and words inserted in the notice.
    padding = WINDOW_SHINGLES + F.shiftright("length", 2)
    span_start = F.greatest(F.col("start") - F.col("offset") - padding, F.lit(0))
    span_text = F.array_join(
        F.slice("words", span_start + 1, F.col("length") + 2 * padding), " "
    )

    def deduplicate_spans(collisions: DataFrame) -> DataFrame:
        spans = collisions.select(
            *KEY_COLUMNS,
            "notice",
            span_start.alias("origin"),
            span_text.alias("stretch"),
        )
        return spans.distinct()

    return corpus.probe(
        windows,
        materialize_step(index, "bands"),
        join_condition,
        broadcast_rows,
        deduplicate_spans,
    )


def _shingle_column_names(count: int) -> list[str]:
    return [f"shingle_{i}" for i in range(count)]


def _compute_lsh_bands(
    tokenized: DataFrame, window_size: int, stride: int, n_bands: int
) -> DataFrame:
    """Return one row per shingle window and band, with the band's two MinHash values."""
    shingle_cols = _shingle_column_names(window_size)
    start = F.col("start")
    band = F.col("band")
    n_shingles = F.size("words") - SHINGLE_WORDS + 1

    def hash_shingle(offset: int) -> Column:
        words = (F.get("words", start + offset + i) for i in range(SHINGLE_WORDS))
        return F.when(start + offset < n_shingles, F.xxhash64(*words))

    def compute_minhash(seed: Column) -> Column:
        return F.least(
            *(
                F.when(F.isnotnull(name), F.xxhash64(seed, name))
                for name in shingle_cols
            )
        )

    last_start = F.greatest(n_shingles - window_size + stride - 1, F.lit(0))
    return (
        tokenized.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
        )
        .withColumns(
            {name: hash_shingle(offset) for offset, name in enumerate(shingle_cols)}
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .withColumns({"first": compute_minhash(band), "second": compute_minhash(-band)})
    )


def _build_shingles(words: Column) -> Column:
    """Build an ordered array of shingle strings from an array of words."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    )
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, SHINGLE_WORDS))
    )


def _verify_matches(
    candidates: DataFrame, notices: DataFrame, min_containment: float
) -> DataFrame:
    """Return ``matches`` for each matching document: the best match per notice, sorted by license."""
    notice_shingles = F.array_distinct(_build_shingles(F.col("words"))).alias("wanted")
    first_word = F.col("origin") + F.array_position("seen", F.get("found", 0)) - 1
    match_struct = F.struct("license", "category", "containment", "first_word", "found")
    best_matches = (
        lookup_join(
            candidates,
            notices.select("notice", "license", "category", notice_shingles),
            ["notice"],
        )
        .withColumn("words", prevent_inlining(F.split("stretch", " ")))
        .withColumn("seen", prevent_inlining(_build_shingles(F.col("words"))))
        .withColumn("found", prevent_inlining(F.array_intersect("seen", "wanted")))
        .withColumns(
            {
                "containment": F.size("found") / F.size("wanted"),
                "first_word": first_word,
            }
        )
        .filter(F.col("containment") >= min_containment)
        .groupBy(*KEY_COLUMNS, "notice")
        .agg(
            F.max_by(match_struct, F.struct("containment", -F.col("first_word"))).alias(
                "copy"
            )
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("copy").alias("copies"))
    )

    def is_not_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            uncovered_shingles = F.array_except(match.found, other.found)
            return (other.containment > match.containment) & (
                F.size(uncovered_shingles) == 0
            )

        return ~F.exists("copies", subsumes_match)

    matches = F.transform(
        F.filter("copies", is_not_subsumed), lambda match: match.dropFields("found")
    )
    return best_matches.select(*KEY_COLUMNS, F.sort_array(matches).alias("matches"))
