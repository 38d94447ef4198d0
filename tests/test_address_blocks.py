"""IP range lookups and CIDR aggregation match pure-Python reference results."""

import ipaddress
import random

from pyspark.sql import functions as F

from decoylens.functions.addresses import long_to_ipv4
from decoylens.operators import address_blocks
from tests.support import assert_rows, make_input_df


def make_address_counts_df(spark, *ip_ranges):
    bounds_df = spark.createDataFrame(ip_ranges, "first long, last long")
    addresses_df = bounds_df.select(
        F.explode(F.sequence("first", "last")).alias("number")
    ).distinct()
    return addresses_df.select(
        long_to_ipv4("number").alias("ip"), F.lit(2).cast("long").alias("count")
    )


def test_lookup_selects_narrowest_of_overlapping_ranges(spark):
    rng = random.Random(5)
    starts = [rng.randrange(2**20) for _ in range(300)]
    bounds = [
        (start, start + rng.randrange(-1, 2 ** rng.randrange(19))) for start in starts
    ]
    bounds += [*bounds[:20], (-5, 3), (2**32 - 2, 2**40)]
    ranges = [
        {"range_id": -i, "ip_start": start, "ip_end": end}
        for i, (start, end) in enumerate(bounds)
    ]
    addresses = {
        bound + offset for pair in bounds for bound in pair for offset in (-1, 0, 1)
    }
    addresses = [address for address in addresses if 0 <= address < 2**32]

    def find_narrowest_range_id(address):
        candidates = [
            (end - start, -i)
            for i, (start, end) in enumerate(bounds)
            if start <= address <= end
        ]
        return min(candidates)[1] if candidates else None

    ips_df = make_address_counts_df(spark, *zip(addresses, addresses))
    result_df = address_blocks.locate_in_ranges(
        ips_df, make_input_df(spark, "geo_ranges", ranges)
    )
    expected = [
        (str(ipaddress.ip_address(address)), find_narrowest_range_id(address))
        for address in addresses
    ]
    assert_rows(result_df.select("ip", "range_id"), expected)


def test_cidr_cover_is_minimal_and_exact_across_slash_16_boundaries(spark):
    rng = random.Random(6)
    ip_ranges = [
        (start, start + rng.randrange(40)) for start in rng.sample(range(2**12), 80)
    ]
    ip_ranges += [(2**17 - 3, 2**17 + 3 * 2**16 + 5), (2**32 - 4, 2**32 - 1)]
    cidrs_per_range = (
        ipaddress.summarize_address_range(*map(ipaddress.ip_address, bounds))
        for bounds in ip_ranges
    )
    blocks = ipaddress.collapse_addresses(
        block for cidrs in cidrs_per_range for block in cidrs
    )
    expected = [
        (str(block), block.num_addresses, 2 * block.num_addresses) for block in blocks
    ]
    assert ("0.2.0.0/15", 2**17, 2**18) in expected
    cidrs_df = address_blocks.collapse_to_cidrs(
        make_address_counts_df(spark, *ip_ranges)
    )
    assert_rows(cidrs_df.drop("first"), expected)
