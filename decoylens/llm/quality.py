"""Heuristic quality filtering: per-document text metrics and per-host boilerplate removal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.llm.corpus import (
    KEY_COLUMNS,
    let,
    row_key,
    materialize_step,
    text_or_empty,
    words,
)
from decoylens.operators.skew import lookup_join
from decoylens.workspace import release

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are covered by duplicate n-grams of ``repeat_words`` words. A line
    is boilerplate if it appears in more than ``line_documents`` documents of a host, regardless of
    host size. Lines of at most ``short_line_words`` words recur by chance, so they must also appear
    in more than ``line_share`` of the host's documents. A document is also rejected if boilerplate
    removal leaves fewer than ``min_words`` words, or less than the fraction ``min_left`` of them.
    """

    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30
    line_documents: int = 10
    line_share: float = 0.005
    min_left: float = 0.3
    short_line_words: int = 2


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate lines and flag the documents to keep.

    Lines are compared after lowercasing, collapsing whitespace and replacing numbers with 0. Returns
    one row per input row: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words`` of the input text; ``base_failed``; ``kept`` (passed the base checks and
    has enough text left); ``n_removed_lines``, ``n_removed_words`` and the remaining ``text``.

    Null text is treated as empty and fails; long texts are not truncated. Null hosts are grouped
    together. Rows with the same id and text count as one document, and each gets its result; null
    and duplicate ids are allowed. Other columns are ignored; empty input gives empty output.
    """
    texts = docs.select(
        "doc_id",
        *row_key(),
        F.xxhash64(host).alias("host"),
        text_or_empty().alias("text"),
    )
    text = F.col("text")
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_remaining = (n_remaining < limits.min_words) | (
        n_remaining < limits.min_left * n_words
    )
    metrics = F.transform(
        F.array(words(text)), lambda tokens: _compute_metrics(text, tokens, limits)
    )
    with_metrics = texts.select("*", F.inline(metrics))
    return (
        with_metrics.join(
            _find_boilerplate_lines(texts, limits), [*KEY_COLUMNS, "host"], "left"
        )
        .fillna({"removed_words": 0})
        .select(
            "doc_id",
            *with_metrics.columns[len(texts.columns) :],
            base_failed.alias("base_failed"),
            (~base_failed & ~too_few_remaining).alias("kept"),
            F.coalesce(F.array_size("removed"), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
            F.col("removed_words").alias("n_removed_words"),
            _remove_lines(text, F.col("removed")).alias("text"),
        )
    )


def _find_boilerplate_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document."""
    collapsed = F.trim(F.regexp_replace("line", r"\s{2,}|[\t-\r]", " "))
    normalized = F.regexp_replace(F.lower(collapsed), r"[0-9]+", "0")
    n_spaces = F.octet_length("normal") - F.octet_length(
        F.replace("normal", F.lit(" "))
    )
    n_words = F.when(F.col("normal") == "", 0).otherwise(n_spaces + 1)
    lines = (
        texts.select(
            *KEY_COLUMNS,
            "host",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .withColumn("normal", normalized)
        .select(
            *KEY_COLUMNS,
            "host",
            "number",
            F.xxhash64("normal").alias("line"),
            n_words.alias("size"),
        )
    )
    lines = materialize_step(lines, "lines")

    doc_count = F.count_distinct(F.xxhash64(*KEY_COLUMNS))
    host_counts = (
        lines.filter(F.col("number") == 0)
        .groupBy("host")
        .agg(doc_count.alias("on_host"))
    )
    is_long = F.col("size") > limits.short_line_words
    frequent_lines = (
        lines.filter(F.col("size") > 0)
        .groupBy("host", "line")
        .agg(doc_count.alias("documents"), F.max("size").alias("size"))
        .filter(F.col("documents") > limits.line_documents)
        .join(host_counts, "host")
        .filter(is_long | (F.col("documents") > limits.line_share * F.col("on_host")))
    )
    frequent_lines = materialize_step(frequent_lines.select("host", "line"), "frequent")
    boilerplate = (
        lookup_join(lines, frequent_lines, ["host", "line"])
        .distinct()
        .groupBy(*KEY_COLUMNS, "host")
        .agg(
            F.collect_list("number").alias("removed"),
            F.sum("size").alias("removed_words"),
        )
    )
    boilerplate = materialize_step(boilerplate, "removed")
    release(lines, frequent_lines)
    return boilerplate


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def _compute_metrics(text: Column, tokens: Column, limits: QualityThresholds) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(non_blank_lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(tokens, limits.repeat_words),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once."""
    starts = F.sequence(F.lit(1), F.size(tokens) - ngram_size + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(tokens, start, ngram_size))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + step).window for step in (-1, 1)
            )
            return (entry.window == prev_ngram) | (entry.window == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = F.transform(
            duplicate_starts,
            lambda start, index: F.get(duplicate_starts, index + 1) - start,
        )
        return F.aggregate(
            gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(ngram_size))
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.arrays_zip(ngrams.alias("window"), starts.alias("start"))
        )
        n_repeated = let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        return F.when(_count_duplicates(ngrams) > 0, n_repeated).otherwise(0)

    return F.when(
        F.size(tokens) > ngram_size, let(ngrams, count_from_ngrams)
    ).otherwise(0)
