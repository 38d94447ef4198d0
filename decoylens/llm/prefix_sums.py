"""Distributed prefix sums over sorted rows, without shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoylens.llm.corpus import materialize_step


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add exclusive prefix sums: the totals of all preceding rows in each ``within`` group.

    ``sums`` maps each output column to its input column. Group keys must not be null, and
    ``order_by`` must be unique within a group. Rows are range-partitioned; a window over the
    partition totals gives each partition a starting offset, so partitions are summed in parallel.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize_step(partitioned, "ranges")
    partition_keys = [*within, "_range"]

    offset_window = Window.partitionBy(*within).orderBy("_range")
    totals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(source).alias(name) for name, source in sums.items())
    )
    offsets = totals.withColumns(
        {name: F.sum(name).over(offset_window) - F.col(name) for name in sums}
    )
    row_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    row_window = row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_sums = {
        name: F.col(name) + F.sum(source).over(row_window) - F.col(source)
        for name, source in sums.items()
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(prefix_sums)
        .drop("_range")
    )
