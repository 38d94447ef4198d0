"""Exact substring deduplication with a partitioned suffix array.

A *window* is a ``min_bytes``-byte substring of a text. Identical windows must end up in the same
task's suffix array, but shuffling every window would multiply the corpus size by ``min_bytes``. So:

1. Each window is partitioned by its *anchor* (minimizer): the lowest-hash substring of two fifths
   its length. Identical windows have the same anchor, and adjacent windows usually share one, so a
   *run* of windows is shuffled as a single row.
2. A run whose anchor is unique in the corpus has no duplicates. The other, candidate runs are
   extracted as *segments*, and identical segments are deduplicated before they are shuffled.
3. Each task runs a two-stage suffix sort on its segments. Adjacent suffixes whose common prefix
   covers a whole window are duplicates, and their first occurrence is kept.
4. Every candidate window that is not a first occurrence is removed.

Hashes are only used for partitioning. Every removal is verified by a byte comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.llm import arrays, suffixes
from decoylens.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    row_key,
    materialize_step,
    text_or_empty,
)
from decoylens.operators.skew import salted_join
from decoylens.workspace import release

_CHUNK_BYTES = 2 << 20

# Windows are hashed in blocks that fit in the CPU cache; positions in a block fit in the mask.
_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)

_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that occurs earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text. Matches may overlap
    but never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans``
    (maximal removed ranges, as half-open UTF-8 offsets), ``kept`` (the remaining bytes) and ``text``
    (``kept`` decoded as a string, with U+FFFD for a partially removed character).

    ``crowd`` is the skew threshold: windows whose anchor occurs more often are partitioned
    individually, so a very common phrase cannot overload one task. This affects only the plan,
    never the result.

    Nothing is removed from null or short texts, and long texts are not truncated. Null ids sort
    last. Different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document, and each gets its result. Other columns are ignored; empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *row_key(),
        text_or_empty().cast("binary").alias("data"),
    )
    candidates = _find_candidate_runs(texts.drop("doc_id"), min_bytes, crowd)
    segments = materialize_step(
        _extract_segments(texts, candidates, min_bytes), "pieces"
    )
    first_occurrences = _find_first_occurrence_runs(segments, min_bytes)

    # First occurrences lie within candidate runs, so each edge of either starts or ends a duplicate.
    candidate_edges = F.flatten(
        F.transform("runs", lambda run: F.array(run.start, run.stop))
    )
    edges = (
        candidates.select(*KEY_COLUMNS, candidate_edges.alias("edges"))
        .union(first_occurrences.select(*KEY_COLUMNS, F.array("start", "stop")))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.flatten(F.collect_list("edges"))).alias("edges"))
    )
    edges = materialize_step(edges, "edges")
    release(candidates, segments)

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    texts_with_edges = texts.join(edges, KEY_COLUMNS, "left").drop(*KEY_COLUMNS)
    cleaned = texts_with_edges.mapInArrow(
        partial(_remove_repeated_spans, min_bytes), schema
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _find_candidate_runs(texts: DataFrame, min_bytes: int, crowd: int) -> DataFrame:
    """Return each document's runs whose anchor occurs more than once in the corpus."""
    schema = f"{KEY_SCHEMA}, start int, stop int, anchor long"
    runs = materialize_step(
        texts.mapInArrow(partial(_split_anchor_runs, min_bytes), schema), "runs"
    )
    repeated_anchors = materialize_step(
        runs.groupBy("anchor").count().filter(F.col("count") > 1), "anchors"
    )
    run = F.struct("start", "stop", "anchor", (F.col("count") > crowd).alias("crowded"))
    candidates = (
        salted_join(runs, repeated_anchors, ["anchor"], counted="count")
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )
    candidates = materialize_step(candidates, "suspects")
    release(runs, repeated_anchors)
    return candidates


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    length = F.col("stop") - F.col("start") + min_bytes - 1
    segment = F.substring("data", F.col("start") + 1, length).alias("piece")
    runs = texts.join(candidates, KEY_COLUMNS).select(
        *KEY_COLUMNS, "data", F.inline("runs")
    )
    return runs.select(
        *KEY_COLUMNS, "start", F.col("anchor").alias("lane"), "crowded", segment
    )


def _find_first_occurrence_runs(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence."""
    offsets = F.explode(F.sequence(F.lit(0), F.length("piece") - min_bytes)).alias(
        "offset"
    )
    window = F.substring("piece", F.col("offset") + 1, min_bytes)
    skewed_windows = (
        _deduplicate_segments(segments.filter("crowded"))
        .select("*", offsets)
        .withColumns({"start": F.col("start") + F.col("offset"), "piece": window})
        .withColumn("lane", F.xxhash64("piece"))
    )
    return (
        _deduplicate_segments(segments.filter(~F.col("crowded")))
        .union(_deduplicate_segments(skewed_windows))
        .repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(
            partial(_find_first_occurrences, min_bytes),
            f"{KEY_SCHEMA}, start int, stop int",
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*KEY_COLUMNS, "start")).alias("first")
    return (
        segments.groupBy("lane", "piece")
        .agg(first_occurrence)
        .select("lane", "piece", "first.*")
    )


def _split_anchor_runs(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into runs that share the same anchor occurrence."""
    for batch in arrays.chunks(batches, "data", _CHUNK_BYTES):
        data, offsets = arrays.flatten_texts(batch["data"])
        block_starts = range(0, len(data) - min_bytes + 1, _BLOCK_WINDOWS)
        if not block_starts:
            continue
        blocks = (
            _find_block_runs(data, offsets, start, min_bytes) for start in block_starts
        )
        starts, anchors = map(np.concatenate, zip(*blocks))
        stops = np.append(starts[1:], block_starts.stop)
        rows = np.searchsorted(offsets, starts, "right") - 1
        runs = _build_span_batch(
            batch, rows, starts - offsets[rows], stops - offsets[rows]
        )
        runs = runs.append_column("anchor", pa.array(anchors.view(np.int64)))
        yield runs.filter(starts + min_bytes <= offsets[rows + 1])


def _find_block_runs(
    data: np.ndarray, offsets: np.ndarray, block_start: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    anchor_bytes = max(1, 2 * min_bytes // 5)
    block = data[block_start : block_start + _BLOCK_WINDOWS + min_bytes - 1]
    hashes = arrays.hash_byte_ngrams(block, anchor_bytes)
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = min_bytes - anchor_bytes + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_run_start = arrays.change_mask(minimizers)
    boundaries = np.concatenate([offsets, offsets - min_bytes + 1]) - block_start
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts = np.flatnonzero(is_run_start)
    return block_start + starts, hashes[minimizers[starts] & _POSITION_MASK]


def _find_first_occurrences(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.align_batches_by_key(
        arrays.chunks(batches, "piece", _CHUNK_BYTES), "lane"
    ):
        # Sort in corpus order so the lowest position among duplicates is the first occurrence.
        batch = batch.sort_by([(name, "ascending") for name in [*KEY_COLUMNS, "start"]])
        data, offsets = arrays.flatten_texts(batch["piece"])
        window_starts = arrays.concat_ranges(
            offsets[:-1], np.diff(offsets) - min_bytes + 1
        )
        order = suffixes.two_stage_sort(data, window_starts, min_bytes)
        group_starts = np.flatnonzero(
            suffixes.common_prefix_lengths(data, order, min_bytes) < min_bytes
        )
        is_first_occurrence = np.zeros(len(data), bool)
        is_first_occurrence[np.minimum.reduceat(order, group_starts)] = True

        starts, stops = arrays.find_true_runs(is_first_occurrence, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = batch["start"].to_numpy()[rows] - offsets[rows]
        yield _build_span_batch(batch, rows, starts + shift, stops + shift)


def _build_span_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    keys = {name: batch[name].take(rows) for name in KEY_COLUMNS}
    return pa.record_batch(
        keys | {"start": starts.astype("i4"), "stop": stops.astype("i4")}
    )


def _remove_repeated_spans(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, "data", _CHUNK_BYTES):
        texts = batch["data"].to_pylist()
        spans = [
            _merge_covered_spans(edges.values, min_bytes) for edges in batch["edges"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, pa.list_(_SPAN)),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
        )


def _merge_covered_spans(
    edges: pa.Array | None, min_bytes: int
) -> list[tuple[int, int]]:
    """Merge the byte spans covered by the windows that start between each pair of sorted edges."""
    if edges is None:
        return []
    pairs = edges.to_numpy().reshape(-1, 2)
    spans: list[tuple[int, int]] = []
    for start, stop in pairs[pairs[:, 0] < pairs[:, 1]].tolist():
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + min_bytes - 1))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
