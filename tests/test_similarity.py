"""Test the similarity searches against brute-force pairwise comparison."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from decoylens.functions.event_types import COMMAND_INPUT, LOGIN_PREFIX
from decoylens.functions.text import credential_text, digest
from decoylens.operators.similar_commands import find_near_duplicate_commands
from decoylens.operators.similar_hosts import find_similar_wordlist_hosts
from tests.support import (
    STRESS_CONF,
    collect_multiset,
    command,
    make_events_df,
    make_login,
    read_rows,
    override_conf,
)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def check_similar_hosts(rows, result_df):
    credentials_by_ip = defaultdict(set)
    for row in rows:
        attempt = (row["src_ip"], row["username"], row["password"])
        if (row["eventid"] or "").startswith(LOGIN_PREFIX) and None not in attempt:
            credentials_by_ip[attempt[0]].add(attempt[1:])
    ips = sorted(
        ip for ip, credentials in credentials_by_ip.items() if len(credentials) >= 10
    )
    similarities = {
        (a, b): jaccard(credentials_by_ip[a], credentials_by_ip[b])
        for a, b in combinations(ips, 2)
    }
    expected = {
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.7
    }

    actual = [tuple(row) for row in result_df.collect()]
    assert expected and len(actual) == len(set(actual)) and set(actual) <= expected
    false_negatives = expected - set(actual)
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(similarity < 1 for *_, similarity in false_negatives)


def check_near_duplicates(rows, result_df):
    counts = Counter(
        row["input"] or "" for row in rows if row["eventid"] == COMMAND_INPUT
    )
    ranked = sorted(
        (text for text in counts if len(text) >= 3), key=lambda t: (-counts[t], t)
    )
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for text in ranked
    }
    trigram_bits = {
        trigram: 1 << index
        for index, trigram in enumerate(set().union(*trigrams.values()))
    }
    bitsets = [sum(map(trigram_bits.get, trigrams[text])) for text in ranked]
    expected_inputs = [
        text
        for rank, (text, bitset) in enumerate(zip(ranked, bitsets))
        if any(
            (bitset & other).bit_count() / (bitset | other).bit_count() >= 0.7
            for other in bitsets[:rank]
        )
    ]

    actual = result_df.collect()
    actual_inputs = {row.input for row in actual}
    assert (
        expected_inputs
        and len(actual_inputs) == len(actual)
        and actual_inputs <= set(expected_inputs)
    )
    assert len(actual_inputs) == len(expected_inputs)
    for row in actual:
        assert row.n == counts[row.input]
        assert ranked.index(row.similar_to) < ranked.index(row.input)
        assert (
            row.similarity
            == jaccard(trigrams[row.input], trigrams[row.similar_to])
            >= 0.7
        )


def test_similar_hosts_match_brute_force(spark, medium_data):
    rows = read_rows(medium_data, "ssh_events")
    check_similar_hosts(rows, find_similar_wordlist_hosts(make_events_df(spark, rows)))


def test_similar_hosts_with_duplicates_chunking_and_threshold_boundary(spark):
    # Synthetic passwords: each host tries a range of numbers.
    wordlists = {f"twin{n}": range(17) for n in range(4)}
    wordlists |= {"shifted1": range(3, 20), "shifted2": range(3, 20)}
    wordlists |= {
        "just out": range(4, 21),
        "short1": range(50, 59),
        "short2": range(50, 59),
    }
    wordlists |= {
        "": range(100, 160),
        "larger": range(100, 180),
        "apart": range(300, 310),
    }
    wordlists |= {"core": range(400, 414), "core and more": range(400, 420)}
    wordlists |= {"left": range(500, 517), "right": range(503, 520)}
    rows = [
        make_login(password=str(n), src_ip=ip)
        for ip, numbers in wordlists.items()
        for n in numbers
    ]
    rows += rows[:9] + [
        make_login(password=None, src_ip="short1"),
        make_login(src_ip=None),
    ]
    rows += [make_login("a,", f"{n}", src_ip="split") for n in range(10)]
    rows += [make_login("a", f",{n}", src_ip="otherwise") for n in range(10)]
    with override_conf(spark, STRESS_CONF):
        check_similar_hosts(
            rows, find_similar_wordlist_hosts(make_events_df(spark, rows), chunk_size=8)
        )


def test_disjoint_wordlists_with_xor_hash_collision_are_not_similar(spark):
    """Any 130 128-bit hashes have an even-sized subset that XORs to zero, so its halves collide."""
    logins_df = make_events_df(spark, [make_login(password=str(n)) for n in range(130)])
    hash_cols = (F.xxhash64(F.lit(seed), digest(credential_text())) for seed in (0, 1))
    basis = {}
    for password, low, high in logins_df.select("password", *hash_cols).collect():
        vector, subset = 1 << 128 | low % 2**64 << 64 | high % 2**64, {password}
        while vector.bit_length() in basis:
            basis_vector, basis_subset = basis[vector.bit_length()]
            vector, subset = vector ^ basis_vector, subset ^ basis_subset
        if not vector:
            break
        basis[vector.bit_length()] = vector, subset
    assert not vector and len(subset) >= 20
    rows = [
        make_login(password=password, src_ip="ab"[n % 2])
        for n, password in enumerate(subset)
    ]
    assert find_similar_wordlist_hosts(make_events_df(spark, rows)).collect() == []


def test_near_duplicates_match_brute_force(spark, medium_data):
    rows = read_rows(medium_data, "ssh_events")
    check_near_duplicates(
        rows, find_near_duplicate_commands(make_events_df(spark, rows))
    )


def test_near_duplicates_with_dense_clusters_threshold_boundary_and_sliding_windows(
    spark,
):
    rng = random.Random(8)

    def random_text(length):
        return "".join(rng.choices(string.ascii_letters + "🐟\n", k=length))

    # Synthetic droppers: two dense clusters sharing a server, one cluster near the similarity
    # threshold, and a chain of overlapping substrings.
    texts = [
        f"wget http://files.example/a.sh -O- | sh -s {random_text(3)}"
        for _ in range(150)
    ]
    texts += [
        f"{random_text(2)}; curl -fsS --retry 9 http://files.example/b"
        for _ in range(150)
    ]
    pools = (random_text(rng.randrange(5, 10)) for _ in range(60))
    texts += [f"nohup /var/tmp/.cache/daemon --pool {pool}" for pool in pools]
    base_text = random_text(120)
    texts += [base_text[start : start + 19] for start in range(0, 100, 3)]
    texts += [*rng.choices(texts, k=99), "aaa", "aaaa", "ab", None]
    rows = [command(text) for text in texts]
    with override_conf(spark, STRESS_CONF):
        check_near_duplicates(
            rows, find_near_duplicate_commands(make_events_df(spark, rows))
        )


def make_similar_commands(num_commands, token_length):
    # Synthetic dropper whose random token puts most pairs just below the similarity threshold.
    dropper = (
        "cd /tmp || cd /var/run; wget -q http://files.example/bins/x86_64.sh -O .k; "
        "chmod +x .k; nohup ./.k --token="
    )
    rng = random.Random(token_length)
    tokens = (
        "".join(rng.choices("0123456789abcdef", k=token_length))
        for _ in range(num_commands)
    )
    return [command(dropper + token) for token in tokens]


def test_near_duplicates_in_large_cluster_with_dissimilar_representatives(spark):
    rows = make_similar_commands(2_000, 26)
    check_near_duplicates(
        rows, find_near_duplicate_commands(make_events_df(spark, rows))
    )


def test_near_duplicates_are_independent_of_block_size(spark):
    rows = make_similar_commands(400, 24)
    events_df = make_events_df(spark, rows)
    small_blocks_df = find_near_duplicate_commands(events_df, block_trigrams=8_000)
    check_near_duplicates(rows, small_blocks_df)
    assert collect_multiset(small_blocks_df) == collect_multiset(
        find_near_duplicate_commands(events_df)
    )
