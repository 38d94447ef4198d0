"""Shards have balanced sizes and contiguous positions, and rebalancing moves little data."""

import random
from collections import Counter, defaultdict

from decoylens.llm import sharding
from tests.llm.corpora import Doc, make_documents_df, make_edge_case_docs
from tests.support import collect_multiset


def compute_shard_loads(slot_map, slot_sizes):
    totals = Counter()
    for owner, size in zip(slot_map.owners, slot_sizes):
        totals[owner] += size
    return [totals[shard] for shard in range(slot_map.shards)]


def test_rebalance_evens_load_with_limited_data_movement():
    sizes = random.Random(0).choices(range(1000), k=4096)
    initial_map = sharding.rebalance_slots(None, sizes, 24, 0.02)
    assert sharding.rebalance_slots(initial_map, sizes, 24, 0.02) is initial_map
    skewed_sizes = [
        size * (2 if owner == 0 else 1)
        for owner, size in zip(initial_map.owners, sizes)
    ]
    for num_shards, new_sizes in [(25, sizes), (23, sizes), (24, skewed_sizes)]:
        new_map = sharding.rebalance_slots(initial_map, new_sizes, num_shards, 0.02)
        moved_size = sum(
            size
            for size, old, new in zip(new_sizes, initial_map.owners, new_map.owners)
            if old != new
        )
        assert new_map.version == 2 and sum(
            compute_shard_loads(new_map, new_sizes)
        ) == sum(new_sizes)
        assert max(compute_shard_loads(new_map, new_sizes)) < 1.02 * min(
            compute_shard_loads(new_map, new_sizes)
        )
        assert moved_size < 0.05 * sum(new_sizes)


def test_slot_map_versions_are_persisted_and_applied(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [Doc(n, "same" if n % 3 else "x" * (n % 500)) for n in range(3000)]
    )
    path = str(tmp_path / "map")
    initial, rerun, resharded = (
        {
            row.doc_id: row
            for row in sharding.assign_shards(docs_df, path, num_shards).collect()
        }
        for num_shards in (4, 4, 5)
    )
    sizes = Counter()
    for row in resharded.values():
        sizes[row.shard] += len(row.text) + sharding.RECORD_OVERHEAD
    assert (
        initial == rerun
        and len(sizes) == 5
        and max(sizes.values()) < 1.01 * min(sizes.values())
    )
    assert (
        sum(
            row.shard not in (initial[doc_id].shard, 4)
            for doc_id, row in resharded.items()
        )
        < 10
    )
    assert sharding.read_slot_map(spark, path).version == 2
    assert sharding.read_slot_map(spark, path, version=1).shards == 4


def test_skewed_ids_are_distributed_evenly_and_deterministically(spark, tmp_path):
    docs = [Doc(n, "x" * (n % 40)) for n in range(600)] + [
        Doc(7, "one row, repeated")
    ] * 900
    docs += [Doc(8, f"text {n}") for n in range(600)] + [Doc(None, None)] * 600
    columns = "doc_id", "text", "virtual_slot", "shard", "position"
    first_run, second_run = (
        collect_multiset(
            sharding.assign_shards(df, str(tmp_path / f"map-{run}"), 6), *columns
        )
        for run, df in enumerate(
            [
                make_documents_df(spark, docs),
                make_documents_df(spark, docs).repartition(5),
            ]
        )
    )
    assigned_rows = list(first_run.elements())
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for _, text, _, shard, position in assigned_rows:
        sizes[shard] += len(text or "") + sharding.RECORD_OVERHEAD
        positions_by_shard[shard].append(position)
    assert first_run == second_run and Counter(
        row[:2] for row in assigned_rows
    ) == Counter(doc[:2] for doc in docs)
    assert max(Counter(row[2] for row in assigned_rows).values()) < 10
    assert len(sizes) == 6 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_edge_case_rows_are_assigned_contiguous_shard_positions(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_docs())
    assigned_df = sharding.assign_shards(docs_df, str(tmp_path / "map"), 3, slots=16)
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert Counter(row[:2] for row in rows) == Counter(
        doc[:2] for doc in make_edge_case_docs()
    )
    assert set(assigned_df.columns) == {*docs_df.columns, "virtual_slot"} and set(
        positions_by_shard
    ) == {0, 1, 2}
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_empty_input(spark, tmp_path):
    path = str(tmp_path / "map")
    assert (
        sharding.assign_shards(make_documents_df(spark, []), path, 2, slots=4).collect()
        == []
    )
    assert sharding.read_slot_map(spark, path).owners == [0, 1, 0, 1]
