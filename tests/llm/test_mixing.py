"""Each source contributes exactly its word budget, regardless of input partitioning."""

from collections import Counter

import pytest

from decoylens.llm.mixing import MixConfig, mix, plan_mix
from decoylens.llm.prefix_sums import with_prefix_sums
from decoylens.llm.queries import MIX_CONFIG
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_edge_case_docs,
    generate_text,
    words_of,
)
from tests.support import assert_rows, collect_multiset, override_conf

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_targets(sizes, weights, volume, max_epochs):
    targets, remaining_budget = {}, volume * sum(sizes.values())
    while pending := sizes.keys() - targets.keys():
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, pending))
            for name in pending
        }
        limits = {name: max_epochs * sizes[name] for name in pending}
        capped = {name: limit for name, limit in limits.items() if shares[name] > limit}
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def test_prefix_sums_across_range_partitions(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id", "id AS amount")
    with override_conf(spark, NO_COALESCE_CONF):
        result_df = with_prefix_sums(df, ["id"], {"before": "amount"}, within=["side"])
        expected = [
            (row_id, sum(range(row_id % 2, row_id, 2))) for row_id in range(100)
        ]
        assert_rows(result_df.select("id", "before"), expected)


def test_plan_meets_budgets_with_edge_cases_regardless_of_row_order(spark):
    sources = ["hot"] * 8 + ["Zed", "é", "", None]
    docs = [
        Doc(n, generate_text(n, 5 + n * 7 % 400), sources[n % 12]) for n in range(240)
    ]
    docs += [*make_edge_case_docs(), Doc(500, "", "wordless")]
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(words_of(doc.text or ""))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5, 2
    )

    plan_df = plan_mix(make_documents_df(spark, docs), MIX_CONFIG)
    rows, sampled_sizes = plan_df.collect(), Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
    assert len(rows) == len(docs) and sampled_sizes == {
        name: round(targets[name]) for name in sizes
    }
    with override_conf(spark, NO_COALESCE_CONF):
        assert collect_multiset(
            plan_mix(make_documents_df(spark, docs[::-1]).repartition(5), MIX_CONFIG)
        ) == collect_multiset(plan_df)


def test_mix_repeats_epochs_and_truncates_last_document(spark):
    docs = [
        Doc(n, generate_text(n, 10).replace(" ", "\n ", 1), "abc"[n % 3])
        for n in range(12)
    ]
    docs_df = make_documents_df(spark, [*docs, Doc(20, None, "a")])
    mixed_df = mix(docs_df, MixConfig({"a": 93, "b": 27}))
    rows = mixed_df.collect()
    size_counts = Counter((row.source, len(words_of(row.text))) for row in rows)
    assert mixed_df.columns == docs_df.columns
    assert size_counts == {("a", 10): 9, ("a", 3): 1, ("b", 10): 2, ("b", 7): 1}
    assert all(docs[row.doc_id].text.startswith(row.text) for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows)


def test_empty_input(spark):
    assert plan_mix(make_documents_df(spark, []), MIX_CONFIG).collect() == []
