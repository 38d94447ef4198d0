"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles at known offsets. A document span missing at
most ``k`` of them must contain at least one of any ``k + 1``, so only the ``k + 1`` least frequent
in the corpus are joined. Each match gives a candidate start position, which is checked against the
document's bounds and then verified word by word. No text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.llm import corpus
from decoylens.llm.corpus import KEY_COLUMNS, row_key, materialize_step
from decoylens.operators.skew import lookup_join

# Matches ASCII alphanumerics and all non-ASCII characters. Java evaluates these named classes
# several times faster than the equivalent negated ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Splits text into runs that either start with A-Z and are all ASCII, or contain no A-Z.
_CASE_RUN_PATTERN = r"[A-Z]\p{ASCII}*|[^A-Z]+"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches where a document has at least a ``containment`` fraction of its
    ``shingle_words``-word shingles at the expected offsets; 1.0 requires an exact match.
    ``broadcast_rows`` limits the number of rows broadcast per pass.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0
    broadcast_rows: int = corpus.BROADCAST_ROWS


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the words in each document that fall within a matched benchmark window.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII. Returns one row per input row:
    ``doc_id``, ``n_words``, ``hit_words`` (zero-based word positions, ascending) and ``items``
    (matched item ids, sorted as strings).

    Null text in either table has no words, and long texts are not truncated. An item with a null id
    contributes to ``hit_words`` but not to ``items``. Duplicate items count once. Rows with null or
    duplicate ids are each matched on their own text. Other columns are ignored, and an empty
    benchmark produces no matches.
    """
    windows = _build_item_windows(benchmark, config)
    shingles = materialize_step(_build_window_shingles(windows, config), "shingles")
    shingle_hits = _find_shingle_hits(docs, _with_empty_shingle(shingles), config)
    occurrences = _verify_occurrences(shingle_hits.filter(F.col("width") > 0), shingles)
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hit_words = F.sort_array(F.array_distinct(F.flatten(F.collect_set(positions))))
    doc_hits = (
        lookup_join(occurrences, windows.select("window", "item"), ["window"])
        .groupBy(*KEY_COLUMNS)
        .agg(
            hit_words.alias("hit_words"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    n_words = F.col("n_words").cast("long")
    word_counts = shingle_hits.filter(F.col("width") == 0).select(
        "doc_id", *KEY_COLUMNS, n_words
    )
    hit_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "items")
    )
    return word_counts.join(doc_hits, KEY_COLUMNS, "left").select(
        "doc_id", "n_words", *hit_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the input rows with no :func:`find_contamination` matches, keeping all columns."""
    shingles = materialize_step(
        _build_window_shingles(_build_item_windows(benchmark, config), config),
        "shingles",
    )
    occurrences = _verify_occurrences(
        _find_shingle_hits(docs, shingles, config), shingles
    )
    contaminated = materialize_step(
        occurrences.select(*KEY_COLUMNS).distinct(), "contaminated"
    )
    return (
        corpus.pack_rows(docs)
        .join(contaminated, KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _tokenize_text() -> Column:
    # translate() does a lookup per character, and lower() on the full text affects more than A-Z.
    def lower_ascii(run: Column) -> Column:
        return F.when(F.ascii(run).between(ord("A"), ord("Z")), F.lower(run)).otherwise(
            run
        )

    runs = F.regexp_extract_all(corpus.text_or_empty(), F.lit(_CASE_RUN_PATTERN), 0)
    return corpus.words(F.array_join(F.transform(runs, lower_ascii), ""), _WORD_PATTERN)


def _hash_shingle(start: Column, config: MatchConfig) -> Column:
    """Hash ``width`` elements of ``words`` beginning at ``start``, without copying them."""
    offsets = range(config.shingle_words)
    return F.xxhash64(
        *(F.when(F.col("width") > i, F.get("words", start + i)) for i in offsets)
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct (item, window) pairs, with each window as a space-separated string."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _tokenize_text().alias("words")
    )
    last_start = F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    window = F.array_join(F.slice("words", F.col("first"), config.window_words), " ")
    windows = items.select(
        "*", F.explode(F.sequence(F.lit(1), last_start)).alias("first")
    )
    windows = windows.select("item", window.alias("window")).filter(
        F.col("window") != ""
    )
    return materialize_step(windows.distinct(), "windows")


def _verify_occurrences(shingle_hits: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return the document key, ``window``, ``start`` and ``length`` of each verified match."""
    prefixes = materialize_step(
        _select_prefix_shingles(shingles, shingle_hits), "prefixes"
    )

    start = F.col("start")
    length = F.col("length")
    width = F.col("width")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))

    def matches_at(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - F.col("context_start") + offset + 1, width
        )
        return doc_shingle == F.slice("words", offset + 1, width)

    match_count = F.size(F.filter(F.sequence(F.lit(0), length - width), matches_at))
    verified = (
        lookup_join(shingle_hits.drop("doc_id", "width"), prefixes, ["shingle"])
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(F.when(in_bounds, match_count) >= F.col("needed"))
    )
    return materialize_step(
        verified.select(*KEY_COLUMNS, "window", "start", "length"), "occurrences"
    )


def _build_window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each distinct window into shingles, with the minimum number required to match."""
    length, width = F.col("length"), F.col("width")
    min_matches = F.ceil(F.round((length - width + 1) * config.containment, 9))
    return (
        windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least(length, F.lit(config.shingle_words)))
        .withColumn("needed", F.greatest(min_matches, F.lit(1)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), length - width)))
        .withColumn("shingle", _hash_shingle(F.col("offset"), config))
    )


def _with_empty_shingle(shingles: DataFrame) -> DataFrame:
    """Add a zero-width shingle that matches each document once, so hits include all word counts."""
    empty_hash = F.xxhash64(F.lit(None).cast("string"))
    empty_shingle = shingles.sparkSession.range(1, numPartitions=1).select(
        F.lit(0), empty_hash
    )
    return shingles.select("width", "shingle").union(empty_shingle)


def _find_shingle_hits(
    docs: DataFrame, shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find every shingle match in the corpus, with enough context words to verify a window."""
    # The number of distinct widths is bounded by shingle_words, so this is safe to collect.
    widths = shingles.select(F.collect_set("width")).first()[0] or [
        config.shingle_words
    ]
    width = F.col("width")
    position = F.col("position")
    last = F.when(width > 0, F.size("words") - width).otherwise(0)
    max_offset = max(config.window_words - config.shingle_words, 0)
    context_start = F.greatest(position - max_offset, F.lit(0))
    context = F.slice("words", context_start + 1, max_offset + config.window_words)
    doc_shingles = (
        docs.select("doc_id", *row_key(), _tokenize_text().alias("words"))
        .select("*", F.explode(F.lit(widths)).alias("width"))
        .select(
            "*",
            F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("position"),
        )
        .select(
            "doc_id",
            *KEY_COLUMNS,
            "width",
            "position",
            _hash_shingle(position, config).alias("shingle"),
            F.size("words").alias("n_words"),
            context_start.alias("context_start"),
            F.when(width > 0, context).alias("context"),
        )
    )
    return corpus.probe(
        doc_shingles,
        shingles.select("shingle").distinct(),
        "shingle",
        config.broadcast_rows,
    )


def _select_prefix_shingles(shingles: DataFrame, shingle_hits: DataFrame) -> DataFrame:
    """Select each window's ``k + 1`` rarest shingles, where a match may miss up to ``k``."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    max_missing = F.col("length") - F.col("width") + 1 - F.col("needed")
    return (
        shingles.join(shingle_hits.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter((F.col("rank") <= max_missing + 1) & F.col("count").isNotNull())
        .drop("rank", "count")
    )
