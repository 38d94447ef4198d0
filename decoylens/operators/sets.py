"""Fingerprints and MinHash bands for comparing sets that are too large to collect."""

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.functions.columns import ColumnOrName
from decoylens.functions.text import digest

# For a set of one billion members, each bucket holds about 8 MB of digests.
_FINGERPRINT_BUCKETS = 4_096


def compute_set_fingerprints(
    members: DataFrame, keys: Sequence[str], member_col: ColumnOrName
) -> DataFrame:
    """Compute the ``size`` and 32-byte fingerprint (``set``) of each key's set of distinct strings.

    The fingerprint is a two-level SHA-256 hash tree over the sorted members. The strings are
    attacker-controlled, and unlike a sum or XOR of hashes, the tree is collision-resistant.
    """

    def combine_digests(digest_col: str) -> Column:
        sorted_digests = F.sort_array(F.collect_list(digest_col))
        return digest(F.array_join(F.transform(sorted_digests, lambda x: F.hex(x)), ""))

    return (
        members.select(*keys, digest(member_col).alias("leaf"))
        .groupBy(*keys, F.pmod(F.hash("leaf"), F.lit(_FINGERPRINT_BUCKETS)))
        .agg(F.count("*").alias("size"), combine_digests("leaf").alias("branch"))
        .groupBy(*keys)
        .agg(F.sum("size").alias("size"), combine_digests("branch").alias("set"))
    )


def compute_num_bands(
    threshold: float, hashes_per_band: int, false_negative_rate: float
) -> int:
    """Return the LSH band count that meets ``false_negative_rate`` at similarity ``threshold``."""
    band_match_prob = threshold**hashes_per_band
    return (
        ceil(log(false_negative_rate) / log(1 - band_match_prob))
        if band_match_prob < 1
        else 1
    )


def compute_minhash_bands(
    members: DataFrame,
    keys: Sequence[str],
    member_col: str,
    num_bands: int,
    hashes_per_band: int,
) -> DataFrame:
    """Compute the MinHash values (``minima``) and LSH ``bucket`` for each key and ``band``."""
    minhashes = [
        F.min(F.xxhash64("hash", "band", F.lit(hash_index)))
        for hash_index in range(hashes_per_band)
    ]
    return (
        members.select(*keys, F.xxhash64(member_col).alias("hash"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy(*keys, "band")
        .agg(
            F.array(*minhashes).alias("minima"), F.xxhash64(*minhashes).alias("bucket")
        )
    )
