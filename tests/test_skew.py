"""Test that skew-safe joins and running aggregates match plain Spark and distribute hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from decoylens.operators import skew
from decoylens.workspace import materialize
from tests.support import assert_rows, at, collect_multiset, override_conf

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    skew.ROWS_PER_TASK_SETTING: "10",
}


@pytest.fixture
def rows(spark):
    """Return 3,000 skewed rows: a third have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 > 0, F.col("id") % 500)
    return spark.range(3_000).withColumn("key", key)


def largest_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 400).cast("int").alias("key"), F.hex("id")
    )
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        assert collect_multiset(
            skew.salted_join(rows, lookup_df, ["key"], how)
        ) == collect_multiset(rows.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    lookup_df = spark.range(500).toDF("key")
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        assert largest_partition_share(rows.join(lookup_df, "key")) > 1 / 3
        assert (
            largest_partition_share(skew.salted_join(rows, lookup_df, ["key"])) < 1 / 8
        )


def test_repeated_lookups_shuffle_once_and_unpersist_on_exit(spark, rows):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    materialized_df = materialize(rows)
    initial_rdd_ids = get_cached_rdd_ids()
    with override_conf(spark, SHUFFLE_JOIN_CONF), skew.repeated_lookups(
        materialized_df, ["key"]
    ) as look_up:
        new_rdd_ids = []
        for size in (10, 300):
            lookup_df = spark.range(size).toDF("key")
            assert collect_multiset(look_up(lookup_df)) == collect_multiset(
                rows.join(lookup_df, "key")
            )
            new_rdd_ids.append(get_cached_rdd_ids() - initial_rdd_ids)
    assert new_rdd_ids[0] and new_rdd_ids[0] == new_rdd_ids[1]
    assert get_cached_rdd_ids() <= initial_rdd_ids


def test_many_to_many_join_distributes_key_with_output_only_skew(spark):
    left_df = spark.range(200).withColumn("key", F.greatest(F.col("id"), F.lit(99)))
    right_df = left_df.withColumnRenamed("id", "other")
    with override_conf(spark, {**SHUFFLE_JOIN_CONF, skew.ROWS_PER_TASK_SETTING: "100"}):
        joined_df = skew.salted_many_to_many_join(left_df, right_df, ["key"])
        assert collect_multiset(joined_df) == collect_multiset(
            left_df.join(right_df, "key")
        )
        assert largest_partition_share(joined_df) < 1 / 4


@pytest.mark.parametrize(
    ("threshold", "fits"), [("10MB", True), ("1k", False), ("-1", False)]
)
def test_only_materialized_tables_within_threshold_are_broadcast(
    spark, rows, threshold, fits
):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert skew.fits_broadcast(materialize(rows)) is fits
        assert not skew.fits_broadcast(rows)


def test_sequential_ids_are_contiguous_across_partitions(spark, rows):
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        numbered_df = skew.with_sequential_id(rows, "place", F.desc("id"))
        assert collect_multiset(numbered_df, "id", "place") == collect_multiset(
            rows.select("id", 3_000 - F.col("id"))
        )


def test_running_aggregates_match_window_partitioned_by_key(spark):
    rng = random.Random(4)
    values = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            at(seconds=rng.randrange(-90, 400, 10)),
            n,
            x,
        )
        for n in range(400)
        for x in [rng.choice([None, rng.randrange(-50, 50)])]
    ]
    df = spark.createDataFrame(values, "key string, ts timestamp, id long, x long")
    df = df.withColumns(dict.fromkeys(["sum", "min", "max"], F.col("x")))
    aggregates = {"sum": F.sum, "min": F.min, "max": F.max}
    for tiebreakers in ([], ["id"]):
        window = Window.partitionBy("key").orderBy("ts", *tiebreakers)
        expected_df = df.withColumns(
            {name: agg_func(name).over(window) for name, agg_func in aggregates.items()}
        )
        assert collect_multiset(
            skew.with_running_aggregates(df, ["key"], aggregates, tiebreakers)
        ) == collect_multiset(expected_df)


def test_only_keys_exceeding_rows_per_task_are_hot(spark):
    key = F.when(F.col("id") >= 60, F.col("id")).when(F.col("id") >= 30, 0)
    df = spark.range(100).select(key.alias("key"))
    is_hot = skew.is_hot_key(df, F.col("key"), tasks=4)
    assert_rows(df.filter(is_hot).distinct(), [(None,), (0,)])
    assert df.filter(~is_hot).count() == 40
