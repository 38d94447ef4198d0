"""Detection of hosts that use nearly identical credential wordlists.

Identical wordlists are deduplicated before comparison. Wordlists with too many credentials unique
to one host cannot meet the threshold and are pruned, which excludes the many hosts that share only
popular credentials. MinHash LSH generates candidate pairs from the rest. Pairs with sufficiently
close signatures are scored exactly, using integer IDs of the credentials tried by multiple hosts.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.similarity import jaccard
from decoylens.functions.text import credential_text
from decoylens.operators.guessing import get_distinct_ip_credentials
from decoylens.operators.sets import (
    compute_num_bands,
    compute_minhash_bands,
    compute_set_fingerprints,
)
from decoylens.operators.skew import lookup_join, salted_many_to_many_join, salted_join
from decoylens.workspace import materialize, release

# With six hashes per band, one in 20,000 pairs with a similarity of 0.1 becomes a candidate.
HASHES_PER_BAND = 6

# A signature holds one bit per MinHash value from this many bands. A pair is pruned if its Hamming
# distance exceeds the expected distance at the threshold by this many standard deviations.
_SIGNATURE_BANDS = 64
_SIGNATURE_TOLERANCE = 5

# A wordlist's ID is its lowest host IP. ``public`` counts its items also tried by another host.
_WORDLIST_COLUMNS = ("list", "size", "public", "parts")


def find_similar_wordlist_hosts(
    events: DataFrame,
    threshold: float = 0.7,
    min_size: int = 10,
    miss_rate: float = 0.002,
    chunk_size: int = 4_096,
) -> DataFrame:
    """Return ``ip_a, ip_b, similarity`` for hosts whose credentials meet a Jaccard ``threshold``.

    Sets smaller than ``min_size`` are ignored. The false negative rate is ``miss_rate`` at the
    threshold, far lower for more similar pairs and zero for identical ones. Sets are split into
    chunks of about ``chunk_size``, so no task collects all credentials of a high-volume host.
    """
    ip_credentials = get_distinct_ip_credentials(events).select(
        "ip", credential_text().alias("item")
    )
    ip_credentials = materialize(ip_credentials, "tried")
    credentials = ip_credentials.groupBy("item").agg(
        F.count("*").alias("hosts"), F.min("ip").alias("ip")
    )
    credentials = materialize(
        credentials.withColumn("id", F.monotonically_increasing_id()), "items"
    )
    hosts = materialize(
        _fingerprint_host_wordlists(ip_credentials, credentials).filter(
            F.col("size") >= min_size
        ),
        "hosts",
    )
    wordlists = hosts.groupBy("set", "size", "public").agg(F.min("ip").alias("list"))
    wordlists = materialize(wordlists, "lists")

    eligible_wordlists = wordlists.filter(F.col("public") / F.col("size") >= threshold)
    num_chunks = F.pow(2, F.ceil(F.log2(F.ceil(F.col("size") / chunk_size)))).cast(
        "long"
    )
    wordlist_stats = eligible_wordlists.withColumn("parts", num_chunks).select(
        *_WORDLIST_COLUMNS
    )
    entries = lookup_join(
        ip_credentials.withColumnRenamed("ip", "list"), wordlist_stats, ["list"]
    )
    chunks = materialize(_split_into_chunks(entries, credentials), "chunks")
    candidate_pairs = _generate_candidate_pairs(entries, threshold, miss_rate)
    scored_pairs = _compute_jaccard_similarity(candidate_pairs, chunks)
    self_pairs = wordlists.select("list", "list", F.lit(1.0))
    matched_pairs = materialize(
        scored_pairs.filter(F.col("similarity") >= threshold).union(self_pairs),
        "couples",
    )
    release(ip_credentials, credentials, chunks, candidate_pairs)

    wordlist_hosts = lookup_join(hosts.select("set", "ip"), wordlists, ["set"]).select(
        "list", "ip"
    )
    pairs_with_ip_a = lookup_join(
        _alias_join_side(wordlist_hosts, "a"), matched_pairs, ["list_a"]
    )
    return (
        salted_many_to_many_join(
            pairs_with_ip_a, _alias_join_side(wordlist_hosts, "b"), ["list_b"]
        )
        .filter((F.col("list_a") != F.col("list_b")) | (F.col("ip_a") < F.col("ip_b")))
        .select(
            F.least("ip_a", "ip_b").alias("ip_a"),
            F.greatest("ip_a", "ip_b").alias("ip_b"),
            "similarity",
        )
    )


def _fingerprint_host_wordlists(
    ip_credentials: DataFrame, credentials: DataFrame
) -> DataFrame:
    unshared_counts = credentials.filter(F.col("hosts") == 1).groupBy("ip").count()
    return (
        compute_set_fingerprints(ip_credentials, ["ip"], "item")
        .join(unshared_counts, "ip", "left")
        .select(
            "ip", "set", "size", (F.col("size") - F.zeroifnull("count")).alias("public")
        )
    )


def _split_into_chunks(entries: DataFrame, credentials: DataFrame) -> DataFrame:
    """Hash each wordlist's shared IDs into 2**k chunks, so chunks align across any two lists."""
    return (
        lookup_join(
            entries,
            credentials.filter(F.col("hosts") > 1).select("item", "id"),
            ["item"],
        )
        .groupBy("list", F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(F.collect_list("id").alias("items"))
    )


def _generate_candidate_pairs(
    entries: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return wordlist pairs, smaller first, that share an LSH bucket and may meet ``threshold``."""
    num_bands = compute_num_bands(threshold, HASHES_PER_BAND, miss_rate)
    buckets = compute_minhash_bands(
        entries, _WORDLIST_COLUMNS, "item", num_bands, HASHES_PER_BAND
    )
    buckets = materialize(
        buckets.select(*_WORDLIST_COLUMNS, "bucket", _signature()), "buckets"
    )

    signature_a = F.col("signature_a")
    signature_b = F.col("signature_b")
    hamming_distance = sum(
        F.bit_count(signature_a[i].bitwiseXOR(signature_b[i]))
        for i in range(HASHES_PER_BAND)
    )
    expected_distance = (
        min(num_bands, _SIGNATURE_BANDS) * HASHES_PER_BAND * (1 - threshold) / 2
    )
    # The smaller wordlist's similarity is bounded by its best case against one of equal size.
    smaller_side = buckets.filter(jaccard("public", "size", "size") >= threshold)
    size_a, size_b = F.col("size_a"), F.col("size_b")
    candidate_pairs = materialize(
        salted_many_to_many_join(
            _alias_join_side(smaller_side, "a", "bucket"),
            _alias_join_side(buckets, "b", "bucket"),
            ["bucket"],
        )
        .filter(
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("list_a") < F.col("list_b")))
        )
        .filter(jaccard(F.least("public_a", "public_b"), size_a, size_b) >= threshold)
        .filter(
            hamming_distance
            <= expected_distance + _SIGNATURE_TOLERANCE * sqrt(expected_distance)
        )
        .drop("bucket", "signature_a", "signature_b")
        .distinct(),
        "proposals",
    )
    release(buckets)
    return candidate_pairs


def _signature() -> Column:
    """Pack the low bit of each MinHash value into one integer per hash index, one bit per band."""
    band = F.when(F.col("band") < _SIGNATURE_BANDS, F.col("band"))
    low_bits = (F.col("minima")[i].bitwiseAND(1) for i in range(HASHES_PER_BAND))
    bitmasks = (F.bit_or(F.call_function("shiftleft", bit, band)) for bit in low_bits)
    return F.array(*(mask.over(Window.partitionBy("list")) for mask in bitmasks)).alias(
        "signature"
    )


def _compute_jaccard_similarity(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute each pair's exact Jaccard similarity by summing the overlap of aligned chunks."""
    chunk_indices = F.sequence(F.lit(0), F.greatest("parts_a", "parts_b") - 1)
    chunk_columns = {
        f"part_{side}": F.col("part") % F.col(f"parts_{side}") for side in "ab"
    }
    aligned = chunk_pairs = pairs.withColumn(
        "part", F.explode(chunk_indices)
    ).withColumns(chunk_columns)
    for side in "ab":
        join_keys = [f"list_{side}", f"part_{side}"]
        # Salt a hot wordlist by the total IDs across its pairs, not just by the number of pairs.
        join_cost = (F.col("count") * F.size(f"items_{side}")).alias("work")
        required_chunks = _alias_join_side(chunks, side).join(
            chunk_pairs.groupBy(*join_keys).count(), join_keys
        )
        required_chunks = required_chunks.select(*join_keys, f"items_{side}", join_cost)
        aligned = salted_join(aligned, required_chunks, join_keys, counted="work").drop(
            "work"
        )
    intersection_size = F.sum(F.size(F.array_intersect("items_a", "items_b")))
    return (
        aligned.groupBy("list_a", "list_b", "size_a", "size_b")
        .agg(jaccard(intersection_size, "size_a", "size_b").alias("similarity"))
        .select("list_a", "list_b", "similarity")
    )


def _alias_join_side(
    df: DataFrame, side: str, join_key: str | None = None
) -> DataFrame:
    """Suffix every column except ``join_key`` with ``side``."""
    return df.toDF(
        *(name if name == join_key else f"{name}_{side}" for name in df.columns)
    )
