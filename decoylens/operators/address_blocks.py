"""IPv4 range and CIDR operations for offline geolocation, /24 clusters and firewall lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.addresses import (
    ADDRESS_BITS,
    MAX_ADDRESS,
    block_size,
    block_start,
    ipv4_to_long,
    long_to_ipv4,
    ipv4_subnet,
)
from decoylens.functions.columns import prevent_inlining
from decoylens.operators.events import filter_not_null
from decoylens.operators.skew import lookup_join, with_monotonic_id
from decoylens.schemas import LOCATION_FIELDS

# Each join key and window partition spans at most a /16, which caps it at 65,536 rows.
_SPAN_BITS = 16


def locate_in_ranges(ips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Left-join each ``ip`` to its narrowest containing range, breaking ties by lowest range ID.

    Ranges are split into CIDR blocks, keeping only the top-ranked range per block. An IP belongs to
    one block of each size, so the range join becomes a many-to-one equi-join whose cost doesn't
    depend on how deeply ranges nest or overlap.
    """
    width = F.col("ip_end").cast("decimal(20, 0)") - F.col("ip_start")
    ranked_ranges = with_monotonic_id(ranges, "rank", width, "range_id")
    # Hash non-IPv4 addresses to negative join keys, so they match nothing and cause no skew.
    numeric_ip = F.coalesce(ipv4_to_long("ip"), F.xxhash64("ip").bitwiseOR(-(2**63)))
    candidate_blocks = (
        ips.withColumn("number", prevent_inlining(numeric_ip))
        .withColumn("host_bits", F.explode(_block_sizes()))
        .withColumn("first", block_start("number", "host_bits"))
    )
    best_matches = (
        candidate_blocks.join(
            _select_narrowest_range_per_block(ranked_ranges),
            ["host_bits", "first"],
            "left",
        )
        .groupBy(*ips.columns)
        .agg(F.min("rank").alias("rank"))
    )
    enriched_ips = lookup_join(best_matches, ranked_ranges, ["rank"], "left")
    return enriched_ips.select(*ips.columns, "range_id", *LOCATION_FIELDS)


def find_subnet_clusters(ips: DataFrame, min_ips: int = 3) -> DataFrame:
    """Return the /24 subnets with at least ``min_ips`` addresses in an ``ip, count`` table."""
    return (
        filter_not_null(
            ips.withColumn("subnet", prevent_inlining(ipv4_subnet("ip"))), "subnet"
        )
        .groupBy("subnet")
        .agg(F.count("*").alias("ips"), F.sum("count").alias("events"))
        .filter(F.col("ips") >= min_ips)
    )


def collapse_to_cidrs(ips: DataFrame) -> DataFrame:
    """Return the fewest CIDR blocks that exactly cover the IPv4 addresses in ``ip, count``.

    Each row has ``cidr``, its numeric ``first`` address, its size ``ips`` and the summed ``count``.
    Addresses are merged within each /16, then fully covered /16 blocks are merged with each other.
    """
    addresses = ips.select(prevent_inlining(ipv4_to_long("ip")).alias("first"), "count")
    subnets = _merge_blocks(filter_not_null(addresses, "first"), unit_bits=0)
    is_full_span = F.col("host_bits") == _SPAN_BITS
    supernets = _merge_blocks(subnets.filter(is_full_span), unit_bits=_SPAN_BITS)
    return (
        subnets.filter(~is_full_span)
        .unionByName(supernets)
        .select(
            F.concat_ws(
                "/", long_to_ipv4("first"), ADDRESS_BITS - F.col("host_bits")
            ).alias("cidr"),
            "first",
            block_size("host_bits").alias("ips"),
            "count",
        )
    )


def _block_sizes(min_host_bits: int = 0) -> Column:
    return F.sequence(F.lit(min_host_bits), F.lit(min_host_bits + _SPAN_BITS))


def _select_narrowest_range_per_block(ranges: DataFrame) -> DataFrame:
    clamped_ranges = ranges.select(
        F.greatest("ip_start", F.lit(0)).alias("start"),
        (F.least("ip_end", F.lit(MAX_ADDRESS)) + 1).alias("stop"),
        "rank",
    ).filter(F.col("start") < F.col("stop"))

    size = block_size("host_bits")
    first_block = F.col("lowest")
    last_block = F.col("highest")
    block_bounds = clamped_ranges.withColumn(
        "host_bits", F.explode(_block_sizes())
    ).withColumns(
        {
            "lowest": block_start(F.col("start") + size - 1, "host_bits"),
            "highest": block_start("stop", "host_bits") - size,
        }
    )
    # Blocks between the first and last of each size are covered by the next larger size.
    block_starts = F.when(
        F.col("host_bits") < _SPAN_BITS, F.array(first_block, last_block)
    ).otherwise(F.sequence(first_block, last_block, size))
    return (
        block_bounds.filter(first_block <= last_block)
        .select("host_bits", F.explode(block_starts).alias("first"), "rank")
        .groupBy("host_bits", "first")
        .agg(F.min("rank").alias("rank"))
    )


def _merge_blocks(blocks: DataFrame, unit_bits: int) -> DataFrame:
    """Merge contiguous runs of equal-sized blocks into the largest CIDR blocks that fit."""
    blocks = blocks.withColumn("span", F.shiftright("first", unit_bits + _SPAN_BITS))
    row_number = F.row_number().over(Window.partitionBy("span").orderBy("first"))
    run_window = Window.partitionBy("span", "run")
    runs = blocks.withColumn(
        "run", F.shiftright("first", unit_bits) - row_number
    ).withColumns(
        {
            "start": F.min("first").over(run_window),
            "stop": F.max("first").over(run_window) + 2**unit_bits,
        }
    )

    def fits_in_run(host_bits: Column) -> Column:
        first_ip = block_start("first", host_bits)
        return (first_ip >= F.col("start")) & (
            first_ip + block_size(host_bits) <= F.col("stop")
        )

    return (
        runs.withColumn(
            "host_bits", F.array_max(F.filter(_block_sizes(unit_bits), fits_in_run))
        )
        .groupBy("span", block_start("first", "host_bits").alias("first"), "host_bits")
        .agg(F.sum("count").alias("count"))
        .drop("span")
    )
