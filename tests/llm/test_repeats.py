"""Repeated-passage removal matches a brute-force sliding-window scan."""

import os
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from decoylens.llm import suffixes
from decoylens.llm.repeats import remove_repeats
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
)
from tests.support import assert_rows


def brute_force_repeats(docs, window_size):
    seen, results = set(), {}
    for doc in sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        if doc[:2] in results:
            continue
        data = (doc.text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                repeat_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results[doc[:2]] = (doc.doc_id, len(data), spans, retained_bytes)
    return [results[doc[:2]] for doc in docs]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=24),
    st.integers(1, 24),
    st.data(),
)
def test_two_stage_sort_orders_arbitrary_windows(values, depth, data):
    text = bytes(values)
    offsets = data.draw(st.sets(st.integers(0, len(text) - depth), min_size=1))
    order = suffixes.two_stage_sort(
        np.frombuffer(text, np.uint8), np.array([*offsets]), depth
    )
    windows = [text[start : start + depth] for start in order]
    assert sorted(order) == sorted(offsets) and windows == sorted(windows)
    prefix_lengths = suffixes.common_prefix_lengths(
        np.frombuffer(text, np.uint8), order, depth
    )
    assert list(prefix_lengths[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(windows, windows[1:])
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1), st.integers(1, 7))
def test_doubling_sort_orders_token_suffixes(tokens, depth):
    order, ranks = suffixes.doubling_sort(np.array(tokens), depth)
    assert list(order) == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )
    assert len(set(ranks)) == len(
        {tuple(tokens[start : start + depth]) for start in order}
    )


def test_removal_matches_brute_force_on_duplicates_and_edge_cases(spark, small_data):
    passage = generate_text("passage", 60).replace("é", "e").replace("ü", "u")
    docs = [
        *load_sample_docs(small_data),
        *make_edge_case_docs(),
        Doc(502, f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"),
        Doc(501, passage),
        Doc(503, f"<{passage[:99]}>"),
        Doc(504, f"<{passage[:100]}>"),
        Doc(505, "a" * 101),
        Doc(506, "xyz" * 4000),
        Doc(507, "1" * 60),
        Doc(508, "2" * 60),
        Doc(509, "1" * 60 + "2" * 60),
        Doc(None, passage),
    ]
    result_df = remove_repeats(make_documents_df(spark, docs)).drop("text")
    assert_rows(result_df, brute_force_repeats(docs, 100))


def test_splitting_skewed_anchors_preserves_result(spark):
    docs = [
        Doc(doc_id, generate_text(doc_id % 50, 25, ["a", "b"])) for doc_id in range(80)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, docs), min_bytes=14, crowd=5
    ).drop("text")
    assert_rows(result_df, brute_force_repeats(docs, 14))


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
