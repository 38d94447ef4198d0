"""Size-balanced sharding using a fixed set of virtual slots.

A record's id always hashes to the same one of thousands of slots. A small, versioned map assigns
each slot to a shard. When the corpus or the shard count changes, the map is rebalanced, and only
records in reassigned slots have to move. An id with enough rows to skew its slot is salted: every
row after the first is rehashed with its row number.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decoylens.errors import ConfigurationError
from decoylens.llm.corpus import (
    KEY_COLUMNS,
    create_literal_df,
    row_key,
    materialize_step,
    text_or_empty,
)
from decoylens.llm.prefix_sums import with_prefix_sums
from decoylens.sources.tables import (
    configure_isolated_append,
    create_table,
    read_or_empty,
)
from decoylens.workspace import release

# Bytes per record in addition to its text: a 64-bit id.
RECORD_OVERHEAD = 8

# A slot is skewed above twice the mean row count plus this margin, which distinct ids never reach.
_SKEW_MARGIN = 64

_ASSIGNMENT_COLUMNS = ["virtual_slot", "shard", "position"]
_SLOT_MAP_SCHEMA = "version int, shards int, owners array<int>"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map: ``owners[slot]`` is the shard that holds the slot's records."""

    version: int
    shards: int
    owners: list[int]


def record_size() -> Column:
    """Return a document's size in a shard, in bytes."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    map_path: str,
    n_shards: int,
    slots: int = 8192,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` (contiguous per shard) to every input row.

    The first run writes a map of ``slots`` slots to ``map_path``; choose a few hundred per shard.
    Later runs reuse the latest map and its slot count as long as every shard is within
    ``tolerance`` of the mean size. Otherwise they reassign a few slots and write a new version.

    Null texts count as empty, and long texts count in full. Rows with the same id, including exact
    duplicates, each get a position; they share a slot unless that would skew it. Rows with a null id
    are hashed by text. Existing columns with the three output names are replaced. Empty input
    returns no rows and produces a round-robin slot map.
    """
    if n_shards < 1 or slots < 1:
        raise ConfigurationError("There must be at least one shard and one slot.")
    spark = docs.sparkSession
    current_map = read_slot_map(spark, map_path)
    slots = len(current_map.owners) if current_map else slots
    shard_key = F.coalesce(
        F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())
    ).alias("identity")
    records = (
        docs.drop(*_ASSIGNMENT_COLUMNS)
        .select(
            shard_key,
            *row_key(),
            record_size().alias("size"),
            F.struct("*").alias("row"),
        )
        .withColumn("virtual_slot", _hash_to_slot(slots, "identity"))
    )
    counts, sizes = _compute_slot_totals(records, slots)
    skew_threshold = 2 * sum(counts) / slots + _SKEW_MARGIN
    if skewed_slots := [
        slot for slot, count in enumerate(counts) if count > skew_threshold
    ]:
        records = _salt_skewed_slots(records, skewed_slots, slots)
        counts, sizes = _compute_slot_totals(records, slots)

    new_map = rebalance_slots(current_map, sizes, n_shards, tolerance)
    if new_map != current_map:
        configure_isolated_append(
            create_literal_df(spark, [vars(new_map)], _SLOT_MAP_SCHEMA).write
        ).parquet(map_path)

    index_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*KEY_COLUMNS))
        - 1
    )
    return (
        records.withColumn("in_slot", index_in_slot)
        .join(F.broadcast(_build_slot_layout(spark, new_map, counts)), "virtual_slot")
        .withColumn("position", F.col("first_position") + F.col("in_slot"))
        .select("row.*", *_ASSIGNMENT_COLUMNS)
    )


def write_shards(assigned_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard."""
    create_table(assigned_docs, path, "shard")


def read_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version (the latest by default), or return None if it does not exist."""
    maps = read_or_empty(spark, path, StructType.fromDDL(_SLOT_MAP_SCHEMA))
    if version is not None:
        maps = maps.filter(F.col("version") == version)
    row = maps.orderBy(F.desc("version")).first()
    return SlotMap(*row) if row else None


def rebalance_slots(
    current_map: SlotMap | None, sizes: Sequence[int], n_shards: int, tolerance: float
) -> SlotMap:
    """Return a map rebalanced for the given slot sizes, or the current map if nothing changes.

    Shards above the mean load release slots that fit within their excess. Released and unassigned
    slots go to the least-loaded shard, largest first.
    """
    owners = list(current_map.owners) if current_map else [n_shards] * len(sizes)
    loads = [0] * n_shards
    for owner, size in zip(owners, sizes):
        if owner < n_shards:
            loads[owner] += size
    mean_load = sum(sizes) / n_shards
    is_imbalanced = any(abs(load - mean_load) > tolerance * mean_load for load in loads)

    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        if owners[slot] >= n_shards:
            unassigned_slots.append(slot)
        elif is_imbalanced and 0 < sizes[slot] <= loads[owners[slot]] - mean_load:
            loads[owners[slot]] -= sizes[slot]
            unassigned_slots.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
        # Assign empty slots round-robin, since later data will fill them.
        owners[slot] = shard if sizes[slot] else slot % n_shards

    if current_map and (current_map.shards, current_map.owners) == (n_shards, owners):
        return current_map
    return SlotMap(current_map.version + 1 if current_map else 1, n_shards, owners)


def _hash_to_slot(slots: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def _compute_slot_totals(records: DataFrame, slots: int) -> tuple[list[int], list[int]]:
    """Return the row count and byte size of each slot."""
    counts, sizes = [0] * slots, [0] * slots
    # Safe to collect: at most one row per slot, regardless of corpus size.
    totals = records.groupBy("virtual_slot").agg(F.count("*"), F.sum("size"))
    for slot, count, size in totals.collect():
        counts[slot], sizes[slot] = count, size
    return counts, sizes


def _salt_skewed_slots(
    records: DataFrame, skewed_slots: Sequence[int], slots: int
) -> DataFrame:
    """Keep each id's first row in its skewed slot and rehash the rest, salted by row number."""
    is_skewed = F.col("virtual_slot").isin(list(skewed_slots))
    # The serial only breaks ties between duplicates, so the result doesn't depend on partitioning.
    skewed = records.filter(is_skewed).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    skewed = materialize_step(skewed, "crowd")
    numbered = with_prefix_sums(
        skewed.withColumn("one", F.lit(1)),
        [*KEY_COLUMNS, "serial"],
        {"copy": "one"},
        within=["identity"],
    )
    release(skewed)
    salted_slot = F.when(F.col("copy") > 0, _hash_to_slot(slots, "identity", "copy"))
    salted = numbered.withColumn(
        "virtual_slot", F.coalesce(salted_slot, "virtual_slot")
    )
    return records.filter(~is_skewed).union(
        materialize_step(salted.select(*records.columns), "spread")
    )


def _build_slot_layout(
    spark: SparkSession, slot_map: SlotMap, counts: Sequence[int]
) -> DataFrame:
    """Return each non-empty slot's shard and its starting position in that shard."""
    shard_offsets, rows = [0] * slot_map.shards, []
    for slot, (shard, count) in enumerate(zip(slot_map.owners, counts)):
        if count:
            rows.append(
                {
                    "virtual_slot": slot,
                    "shard": shard,
                    "first_position": shard_offsets[shard],
                }
            )
            shard_offsets[shard] += count
    return create_literal_df(
        spark, rows, "virtual_slot int, shard int, first_position long"
    )
