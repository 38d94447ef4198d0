"""Near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from decoylens.llm import corpus, near_duplicates
from decoylens.llm.components import connected_components
from decoylens.llm.minhash import SimilarityConfig, intersection_sizes
from decoylens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    Doc,
    ascii_lower,
    make_documents_df,
    replace_words,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
)
from tests.support import assert_rows, override_conf


def get_shingles(text):
    words = re.findall(r"\S+", ascii_lower(text), re.ASCII)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_duplicates(docs):
    docs = sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0))
    shingle_sets = [get_shingles(doc.text) for doc in docs]

    def is_near_duplicate(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= 85 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = find_connected_components(
        len(docs),
        (
            pair
            for pair in combinations(range(len(docs)), 2)
            if is_near_duplicate(*pair)
        ),
    )
    for index, doc in enumerate(docs):
        canonical_doc = docs[min(components[index])]
        yield doc.doc_id, len(
            shingle_sets[index]
        ), canonical_doc.doc_id, canonical_doc == doc


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_miss_rate_is_bounded_at_threshold(threshold):
    config = SimilarityConfig(threshold)
    assert (1 - threshold**config.band_rows) ** config.bands <= config.miss_rate
    assert 0 < config.min_agreement <= threshold * config.minima


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [*zip(chain, chain[1:]), *((29, leaf) for leaf in range(20, 30)), (20, 29)]
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    roots = {
        node: min(component)
        for node, component in find_connected_components(30, edges).items()
    }
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_groups_match_brute_force_near_threshold_and_on_edge_cases(spark, small_data):
    template = generate_text("template", 110)
    rng = random.Random(1)
    # Variants match only through shared edits, which most bucket representatives lack.
    variants = [
        replace_words(template, *rng.sample(range(5, 105, 2), 2)) for _ in range(70)
    ]
    variants += [f"{template} {generate_text(i, 10 + i)}" for i in range(20)]
    boundary_words = generate_text("exact", 104).split()
    docs = [
        *load_sample_docs(small_data),
        *make_edge_case_docs(),
        *(Doc(1000 + i, text) for i, text in enumerate(variants)),
        Doc(501, " ".join(boundary_words)),
        Doc(502, " ".join(boundary_words[:89])),
        Doc(503, " ".join(boundary_words[16:])),
        Doc(504, "ONE"),
        Doc(505, "two words"),
        Doc(None, "Two\n words"),
        Doc(506, "twö WORDS"),
    ]
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, docs), SimilarityConfig(0.85), block_shingles=2000
    )
    expected = list(brute_force_near_duplicates(docs))
    assert_rows(result_df, expected)
    assert {(502, 85, 501, False), (503, 84, 503, True)} <= set(expected)


def test_intersection_sizes_are_exact_for_common_and_rare_shingles():
    rng = random.Random(2)
    shingle_sets = [
        {*rng.sample(range(40), 30), *rng.sample(range(40, 3000), 20)}
        for _ in range(330)
    ]
    left = shingle_sets[:300]
    right = shingle_sets[250:]
    actual = np.full((len(left), len(right)), -1)
    sides = (
        [np.array(sorted(shingles)) for shingles in side] for side in (left, right)
    )
    for rows, sizes in intersection_sizes(*sides):
        actual[rows] = sizes
    assert actual.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


@pytest.mark.parametrize("broadcast_rows", [corpus.BROADCAST_ROWS, 0])
def test_dedup_shuffles_documents_only_above_broadcast_limit(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(near_duplicates, "_PLACES_AT_ONCE", 100)
    originals = [Doc(doc_id, generate_text(doc_id, 120)) for doc_id in range(40)]
    duplicates = [
        Doc(100 + doc.doc_id, replace_words(doc.text, 30, 60)) for doc in originals[::2]
    ]
    docs_df = corpus.materialize_step(
        make_documents_df(spark, [*originals, *duplicates]), "documents"
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        assert_rows(deduplicated_df, [(doc.doc_id, doc.text) for doc in originals])
    assert ("hashpartitioning" in plan) == (broadcast_rows < len(duplicates))


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
