"""Skew-resistant joins and running aggregates.

A single bot can produce a third of all rows, so heavy key skew is normal here. Grouping needs no
special handling because Spark partially aggregates each partition before the shuffle. Joins and
window functions do, and should use this module.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decoylens.functions.times import MINUTE, period_start
from decoylens.sources import filesystem
from decoylens.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.decoylens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Caps the number of hot keys. Any key beyond the cap has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SMALL_INPUT_PARTITIONS = 16

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_ID_BITS = 33


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key that one join task handles before the key is salted."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` has input files whose total size fits the broadcast threshold."""
    threshold_bytes = _parse_byte_size(
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return 0 < filesystem.get_input_bytes(table) <= threshold_bytes


def materialize_with_stats(table: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate of a large input so :func:`lookup_join` sees its actual size."""
    return table if fits_broadcast(table) else materialize(table, label)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input so expensive per-row work does not run in a single task.

    Larger inputs are already read in parallel and are not shuffled.
    """
    if rows.isStreaming or not fits_broadcast(rows):
        return rows
    return rows.repartition(
        min(rows.sparkSession.sparkContext.defaultParallelism, _SMALL_INPUT_PARTITIONS)
    )


def is_hot_key(rows: DataFrame, key: Column, tasks: int) -> Column:
    """Return a predicate that is true for keys holding more than ``1 / tasks`` of ``rows``.

    Keys are counted eagerly. The result is never null and is the same for equal keys, even nulls.
    """
    counts = rows.groupBy(F.xxhash64(key).alias("_key")).count()
    rows_per_task = counts.agg(F.sum("count") / tasks).scalar()
    hot_keys = (
        counts.filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return F.xxhash64(key).isin([row["_key"] for row in hot_keys.collect()])


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table, broadcasting if its files are small and salting if not.

    ``table`` must be no larger than its input files: it may be filtered, projected
    or aggregated, but not exploded.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti equi-join where ``other`` has few rows per key.

    Hot keys in ``rows`` are split into task-sized salt buckets, and matching rows in ``other`` are
    replicated for each salt. Other keys are not replicated. If ``other`` has a column with the
    per-key row count of ``rows``, pass its name as ``counted`` to avoid an extra scan.
    """
    key_costs = (
        other.select(_key_hash(rows, keys), F.col(counted).alias("work"))
        if counted
        else None
    )
    salter = _JoinSalter(rows, keys, key_costs)
    return salter.join(salter.split(), other, how)


def salted_many_to_many_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a salted inner equi-join where both sides may have many rows per key.

    Keys are salted as in :func:`salted_join`, but based on their output row count.
    """
    key_hash = _key_hash(rows, keys)
    both_sides = rows.select(key_hash, F.lit(True).alias("own")).union(
        other.select(key_hash, F.lit(False))
    )
    fanout = F.least(
        F.count_if(~F.col("own")), F.lit(get_rows_per_task(rows.sparkSession))
    )
    key_costs = both_sides.groupBy("_key").agg(
        (F.count_if("own") * (fanout + 1)).alias("work")
    )
    salter = _JoinSalter(rows, keys, key_costs)
    return salter.join(salter.split(), other)


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`lookup_join` that reuses materialized rows across iterations.

    The rows are salted, shuffled and sorted once, the first time a table is too large to broadcast.
    That copy is only cached, so lost partitions are recomputed from the materialized rows.
    """
    salter = _JoinSalter(rows, keys)
    salter.hot_keys.persist()
    salted_rows = (
        salter.split()
        .repartition(*salter.on)
        .sortWithinPartitions(*salter.on)
        .persist()
    )

    def join(table: DataFrame) -> DataFrame:
        if fits_broadcast(table):
            return rows.join(F.broadcast(table), list(keys))
        return salter.join(salted_rows, table)

    try:
        yield join
    finally:
        salted_rows.unpersist()
        salter.hot_keys.unpersist()


def with_monotonic_id(
    rows: DataFrame, id_column: str, *order_by: Column | str
) -> DataFrame:
    """Materialize rows with an ID that increases, with gaps, along a unique sort key.

    The ID is a surrogate for a wide sort key. Unlike ``row_number``, it avoids a single-task sort.
    """
    return materialize(
        rows.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id()),
        id_column,
    )


def with_sequential_id(
    rows: DataFrame, id_column: str, *order_by: Column | str
) -> DataFrame:
    """Like :func:`with_monotonic_id`, but add partition offsets to get consecutive IDs from 1."""
    materialized = with_monotonic_id(rows, id_column, *order_by).withColumn(
        "_part", F.shiftright(id_column, _ROW_ID_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    offsets = (
        materialized.groupBy("_part")
        .count()
        .select("_part", partition_offset.alias("_before"))
    )
    sequential_id = F.col("_before") + F.col(id_column) % 2**_ROW_ID_BITS + 1
    # The offsets are safe to broadcast: there is only one row per partition.
    return materialized.join(F.broadcast(offsets), "_part").select(
        *rows.columns, sequential_id.alias(id_column)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    ties: Sequence[Column | str] = (),
    segment_length: int = MINUTE,
) -> DataFrame:
    """Replace columns with their running sum, minimum or maximum per key, ordered by ``ts``.

    ``aggregations`` maps columns to ``F.sum``, ``F.min`` or ``F.max``. Rows with equal ``ts`` and
    ``ties`` get the same result. To avoid sorting a whole key in one task, time is split into
    segments that run in parallel, each seeded by a small window over the preceding segments' totals.
    Aggregate duplicate rows beforehand, since they all fall into the same segment.
    """
    rows = rows.withColumn("_segment", period_start("ts", segment_length))
    preceding_window = Window.partitionBy(*keys).orderBy("_segment")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_values = (
        rows.groupBy(*keys, "_segment")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, agg_func in aggregations.items()
            }
        )
    )
    running_window = Window.partitionBy(*keys, "_segment").orderBy(
        F.asc_nulls_first("ts"), *ties
    )
    return (
        rows.unionByName(initial_values, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregations.items()
            }
        )
        .filter(F.col("ts").isNotNull())
        .drop("_segment")
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    ).alias("_key")


class _JoinSalter:
    """Detects hot join keys and salts both sides of the join."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], key_costs: DataFrame | None = None
    ) -> None:
        self.on = [*keys, "_salt"]
        self._rows = rows
        self._key = _key_hash(rows, keys)
        if key_costs is None:
            key_costs = rows.groupBy(self._key).agg(F.count("*").alias("work"))
        num_salts = F.ceil(F.col("work") / get_rows_per_task(rows.sparkSession))
        self.hot_keys = (
            key_costs.select("_key", num_salts.alias("_parts"))
            .filter(F.col("_parts") > 1)
            .orderBy(F.desc("_parts"), "_key")
            .limit(MAX_HOT_KEYS)
        )

    def split(self) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        # Hashing the input partition ID spreads out duplicate rows. Unlike a random salt, it is
        # deterministic across task retries.
        hashable_columns = (
            name
            for name, dtype in self._rows.dtypes
            if not re.search("map<|variant", dtype)
        )
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        return self._salted(self._rows, F.pmod(row_hash, "_parts"))

    def join(
        self, salted_rows: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the salted rows to ``other``, replicating its rows for each salt value."""
        replicated = self._salted(
            other, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        )
        return salted_rows.join(replicated, self.on, how).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", self._key).join(
            F.broadcast(self.hot_keys), "_key", "left"
        )
        return (
            with_salt_counts.fillna({"_parts": 1})
            .withColumn("_salt", salt)
            .drop("_key", "_parts")
        )


def _parse_byte_size(value: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", value.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
