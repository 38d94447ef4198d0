"""Find groups of near-duplicate documents with MinHash LSH and connected components.

Documents with identical shingle sets collapse into one *node*. Nodes that match on a band share a
*bucket*. A skewed bucket may hold a third of the corpus, so its candidate pairs are covered in two
passes without ever being enumerated:

1. Compare every member with the bucket's smallest node, its *hub*. This fully resolves buckets of
   two and connects most members of larger ones.
2. Split each bucket whose other members still span several components into blocks of bounded size.
   Tasks process one pair of blocks (a *tile*) at a time and only add edges between different
   components. Blocks of the bucket's largest component are never paired with each other, and large
   buckets are first pruned of members that have too many unique shingles to match anything.

Hub comparisons prefilter on signatures. Every edge is verified against the full shingle sets.
Signatures and sets are serialized as binary, which Spark copies in bulk rather than per element.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.llm import arrays, corpus, minhash
from decoylens.llm.components import connected_components
from decoylens.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    pack_rows,
    row_key,
    materialize_step,
    text_or_empty,
)
from decoylens.llm.minhash import SimilarityConfig
from decoylens.operators.skew import lookup_join, salted_join
from decoylens.workspace import release

BLOCK_SHINGLES = 250_000

_CHUNK_BYTES = 1 << 20

# Approximate number of bucket memberships (one per node and band) checked for collisions at once.
_PLACES_AT_ONCE = 200_000
_MEMBERSHIP_COLUMNS = ["bucket", "node", "n_shingles"]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether it
    is that first document). ``block_shingles`` bounds task memory and does not affect the result.

    Texts that are null or have no words match nothing, and long texts are not truncated. Null ids
    sort last. Different texts with the same id are separate documents, ordered by their hash.
    Duplicate rows get the same result. Other columns are ignored; empty input gives empty output.
    """
    return _assign_groups(docs, similarity, block_shingles).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one input row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    If there are few enough duplicate keys to broadcast, only exact duplicates are shuffled.
    """
    key_stats = _assign_groups(docs, similarity, BLOCK_SHINGLES).groupBy(*KEY_COLUMNS)
    key_stats = key_stats.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    duplicates = materialize_step(
        key_stats.filter(~F.col("kept") | (F.col("rows") > 1)), "surplus"
    )
    rows = pack_rows(docs).join(
        _broadcast_if_small(duplicates.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select(*KEY_COLUMNS)
    if not repeated_keys.isEmpty():
        repeated_rows = pack_rows(docs).join(
            _broadcast_if_small(repeated_keys), KEY_COLUMNS, "left_semi"
        )
        rows = rows.union(repeated_rows.dropDuplicates(KEY_COLUMNS))
    return rows.select("row.*")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= corpus.BROADCAST_ROWS else keys


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), *row_key(), text_or_empty().alias("text")
    )
    schema = (
        f"doc_id long, {KEY_SCHEMA}, n_shingles long, digest binary, buckets binary"
    )
    sketches = materialize_step(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema), "sketches"
    )
    doc_key = F.struct(*KEY_COLUMNS, "doc_id")
    nodes = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(doc_key).alias("first"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize_step(nodes, "nodes")

    components = _find_components(texts, nodes, similarity, block_shingles)
    representatives = _select_representatives(nodes, components)
    release(nodes, components)

    representative = F.coalesce("leader", doc_key)
    return salted_join(
        sketches.drop("buckets"), representatives, ["digest"], "left", "copies"
    ).select(
        "doc_id",
        *KEY_COLUMNS,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        representative.eqNullSafe(doc_key).alias("kept"),
    )


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map the ``digest`` of each node with duplicates or edges to its group's first document."""
    node_roots = components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )
    labeled_nodes = (
        nodes.join(node_roots, "node", "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .select("digest", "first", "copies", F.coalesce("root", "node").alias("root"))
    )
    labeled_nodes = materialize_step(labeled_nodes, "rooted")
    first_docs = labeled_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    representatives = lookup_join(labeled_nodes, first_docs, ["root"]).select(
        "digest", "copies", "leader"
    )
    representatives = materialize_step(representatives, "leaders")
    release(labeled_nodes)
    return representatives


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    members = _get_bucket_members(nodes, similarity)
    materialized_sets = _build_candidate_sets(texts, nodes, members, similarity)
    # Force a sort-merge join: near-duplicate sets compress so well that Spark might broadcast them.
    sets = materialized_sets.hint("merge")
    hub_components = connected_components(_find_hub_edges(members, sets, similarity))
    labeled_members = materialize_step(
        _with_root(members.drop("hub"), hub_components), "members"
    )
    cross_edges = _find_cross_component_edges(
        labeled_members, sets, similarity, block_shingles
    )
    components = connected_components(hub_components.union(cross_edges))
    release(members, materialized_sets, hub_components, labeled_members)
    return components


def _with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per (bucket, node) pair, excluding each bucket's hub."""
    # Most buckets are singletons. Filtering them in packed batches avoids a row per node and band.
    n_partitions = nodes.count() * similarity.bands // _PLACES_AT_ONCE + 1
    packed = nodes.select("node", "n_shingles", "buckets").mapInArrow(
        partial(_partition_memberships, n_partitions), "lot long, places binary"
    )
    schema = ", ".join(f"{name} long" for name in _MEMBERSHIP_COLUMNS)
    memberships = materialize_step(
        packed.groupBy("lot").applyInArrow(_find_bucket_collisions, schema), "places"
    )
    hubs = memberships.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    hubs = materialize_step(hubs, "hubs")
    members = salted_join(memberships, hubs, ["bucket"], counted="size").drop("size")
    members = materialize_step(members.filter(F.col("node") != F.col("hub")), "members")
    release(memberships, hubs)
    return members


def _build_candidate_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the signature and full shingle set of each node that shares a bucket.

    If there are few enough candidate keys to broadcast, the other texts are not shuffled.
    """
    candidates = members.select(
        F.explode(F.array("node", "hub")).alias("node")
    ).distinct()
    doc_keys = materialize_step(
        nodes.join(candidates, "node").select("node", "first.*").drop("doc_id"),
        "wanted",
    )
    node_texts = (
        texts.join(_broadcast_if_small(doc_keys), KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("node", "text")
    )
    schema = "node long, signature binary, shingles binary"
    sets = materialize_step(
        node_texts.mapInArrow(partial(_with_shingles, similarity), schema), "sets"
    )
    release(doc_keys)
    return sets


def _find_hub_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    hub_sets = sets.toDF("hub", "hub_signature", "hub_shingles")
    pairs = salted_join(members.select("node", "hub").distinct(), hub_sets, ["hub"])
    return pairs.join(sets, "node").mapInArrow(
        partial(_verify_hub_pairs, similarity), "node long, hub long"
    )


def _find_cross_component_edges(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components that share a bucket but were not connected through its hub."""
    unresolved_buckets = _find_unresolved_buckets(members, similarity, block_shingles)
    if not unresolved_buckets.filter(F.col("outer") > 1).isEmpty():
        members = materialize_step(
            _prune_unmatchable_members(members, unresolved_buckets, sets, similarity),
            "members",
        )
        unresolved_buckets = _find_unresolved_buckets(
            members, similarity, block_shingles
        )

    # Blocks outside the largest component are numbered first.
    node_hash = F.xxhash64("node")
    block = F.col("block")
    inner = F.col("inner")
    outer = F.col("outer")
    in_largest = F.col("root") == F.col("largest")
    block_id = F.when(in_largest, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
    )
    tiles = (
        lookup_join(members, unresolved_buckets, ["bucket"])
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.array_remove(partner_blocks, block)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("bucket", "low", "high", "block", "node", "root")
    )

    def build_edge_table(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_edges(tile, similarity)), "i8").reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    grouped = tiles.join(sets.drop("signature"), "node").groupBy(
        "bucket", "low", "high"
    )
    return grouped.applyInArrow(build_edge_table, "node long, root long")


def _find_unresolved_buckets(
    members: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Find buckets that span multiple components and compute their block counts.

    ``inner`` counts blocks for the ``largest`` component and ``outer`` for the rest. The same nodes
    often collide in several bands, so buckets with identical members are deduplicated.
    """
    weight = F.col("weight")
    buckets = (
        members.groupBy("bucket", "root")
        .agg(
            F.sum(F.col("n_shingles") + similarity.minima).alias("weight"),
            F.bit_xor(F.xxhash64("node")).alias("company"),
        )
        .groupBy("bucket")
        .agg(
            F.max_by("root", weight).alias("largest"),
            F.ceil(F.max(weight) / block_shingles).alias("inner"),
            F.ceil((F.sum(weight) - F.max(weight)) / block_shingles).alias("outer"),
            F.array(F.bit_xor("company"), F.min("root"), F.sum(weight)).alias(
                "company"
            ),
        )
        .filter(F.col("outer") > 0)
    )
    return materialize_step(
        buckets.dropDuplicates(["company"]).drop("company"), "buckets"
    )


def _prune_unmatchable_members(
    members: DataFrame,
    unresolved_buckets: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop members of large unresolved buckets that share too few shingles to reach the threshold.

    These are mostly short texts with the same boilerplate, which cause millions of collisions.
    """
    members = lookup_join(
        members, unresolved_buckets.select("bucket", "outer"), ["bucket"]
    )
    is_large = F.col("outer") > 1
    large_bucket_nodes = members.filter(is_large).select("node").distinct()
    unique_shingle_counts = (
        sets.join(large_bucket_nodes, "node")
        .select("node", "shingles")
        .mapInArrow(_count_shingles, "node long, shingle long, owners long")
        .groupBy("shingle")
        .agg(F.sum("owners").alias("owners"), F.min("node").alias("node"))
        .filter(F.col("owners") == 1)
        .groupBy("node")
        .count()
    )
    n_shared = F.col("n_shingles") - F.zeroifnull("count")
    is_candidate = ~is_large | similarity.links(
        n_shared, F.col("n_shingles") + n_shared
    )
    return (
        members.join(unique_shingle_counts, "node", "left")
        .filter(is_candidate)
        .drop("outer", "count")
    )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Compare a tile's low and high blocks, yielding one edge per component merge."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    roots = tile["root"].to_numpy().copy()
    sets = [
        shingles
        for chunk in tile["shingles"].chunks
        for shingles in _deserialize_sets(chunk)
    ]
    sizes = np.array([*map(len, sets)], np.int64)

    in_low = tile["block"].to_numpy() == low
    # Within-block comparisons run in the tile that pairs a block with the next one.
    left = np.flatnonzero(in_low)
    right = np.flatnonzero(~in_low | (high == low + 1))
    sides = ([sets[row] for row in side] for side in (left, right))
    for row_slice, n_shared in minhash.intersection_sizes(*sides):
        rows = left[row_slice]
        matches = similarity.links(n_shared, sizes[rows, None] + sizes[right])
        matches &= roots[rows, None] != roots[right]
        for i in np.flatnonzero(matches.any(axis=1)):
            root, matched_roots = roots[rows[i]], np.unique(roots[right[matches[i]]])
            yield from ((other, root) for other in matched_roots if other != root)
            roots[np.isin(roots, matched_roots)] = root


def _verify_hub_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the (node, hub) pairs that pass the signature prefilter and the exact similarity check."""
    min_agreement = similarity.min_agreement
    for batch in arrays.chunks(batches, "shingles", _CHUNK_BYTES):
        node_sigs, hub_sigs = (
            arrays.flatten_texts(batch[name])[0]
            for name in ("signature", "hub_signature")
        )
        hash_matches = (node_sigs.view(np.int32) == hub_sigs.view(np.int32)).reshape(
            len(batch), -1
        )
        candidates = np.flatnonzero(
            np.count_nonzero(hash_matches, axis=1) >= min_agreement
        )
        sets, hub_sets = _deserialize_sets(batch["shingles"]), _deserialize_sets(
            batch["hub_shingles"]
        )
        pairs = [(sets[row], hub_sets[row]) for row in candidates]
        n_shared = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        size_sums = np.array(
            [len(node_set) + len(hub_set) for node_set, hub_set in pairs]
        )
        verified = candidates[similarity.links(n_shared, size_sums)]
        yield batch.select(["node", "hub"]).take(verified)


def _partition_memberships(
    lots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash bucket memberships into ``lots`` partitions, flagging collisions within each batch.

    One membership per bucket and batch is partitioned by bucket. The rest are already flagged and
    can go to any partition, so a hot bucket does not cause skew.
    """
    for batch in arrays.chunks(batches, "buckets", _CHUNK_BYTES):
        buckets = arrays.flatten_texts(batch["buckets"])[0].view(np.int64)
        order = np.argsort(buckets)
        buckets, rows = buckets[order], order // (len(buckets) // len(batch))
        nodes, sizes = (batch[name].to_numpy()[rows] for name in ("node", "n_shingles"))
        salted_hashes = arrays.mix64((buckets ^ nodes).view(np.uint64)).view(np.int64)
        partition_ids = (
            np.where(arrays.change_mask(buckets), buckets, salted_hashes) % lots
        )
        order = np.argsort(partition_ids)
        memberships = np.column_stack(
            [buckets, nodes, sizes, _duplicate_mask(buckets)]
        ).take(order, axis=0)
        starts = arrays.run_starts(partition_ids[order])
        packed = _serialize_arrays(np.split(memberships, starts[1:]))
        yield pa.record_batch({"lot": partition_ids[order[starts]], "places": packed})


def _find_bucket_collisions(parcels: pa.Table) -> pa.Table:
    """Unpack one partition's memberships and keep those whose bucket has multiple nodes."""
    data, _ = arrays.flatten_texts(parcels["places"].combine_chunks())
    *columns, collision_flags = (
        data.view(np.int64).reshape(-1, len(_MEMBERSHIP_COLUMNS) + 1).T
    )
    order = np.argsort(columns[0])
    colliding_rows = order[
        _duplicate_mask(columns[0][order]) | (collision_flags[order] == 1)
    ]
    return pa.table([column[colliding_rows] for column in columns], _MEMBERSHIP_COLUMNS)


def _duplicate_mask(ordered: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_run_start = arrays.change_mask(ordered)
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles with their node count (``owners``) and one such ``node``."""
    for batch in arrays.chunks(batches, "shingles", _CHUNK_BYTES):
        sets = _deserialize_sets(batch["shingles"])
        nodes = np.repeat(batch["node"].to_numpy(), [*map(len, sets)])
        shingles, first_indices, counts = np.unique(
            np.concatenate(sets), True, return_counts=True
        )
        yield pa.record_batch(
            {"node": nodes[first_indices], "shingle": shingles, "owners": counts}
        )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, "text", _CHUNK_BYTES):
        sets = list(minhash.shingle_sets(batch["text"], similarity.shingle_words))
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        signatures = minhash.compute_signatures(sets, similarity.minima)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "buckets": _serialize_arrays(
                minhash.band_hashes(signatures, similarity.band_rows)
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ["doc_id", *KEY_COLUMNS]} | columns
        )


def _with_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, "text", _CHUNK_BYTES):
        sets = list(minhash.shingle_sets(batch["text"], similarity.shingle_words))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "signature": _serialize_arrays(
                    minhash.compute_signatures(sets, similarity.minima)
                ),
                "shingles": _serialize_arrays(sets),
            }
        )


def _serialize_arrays(rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _deserialize_sets(column: pa.Array) -> list[np.ndarray]:
    data, offsets = arrays.flatten_texts(column)
    return [
        data[start:stop].view(np.int64) for start, stop in pairwise(offsets.tolist())
    ]
