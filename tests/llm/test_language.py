"""Test language identification on held-out data, mixed-language text and different scripts."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decoylens.llm import language, queries
from decoylens.llm.viterbi import viterbi_decode
from tests.llm.corpora import Doc, make_documents_df, make_edge_case_docs, generate_text
from tests.support import read_rows

# Three synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu".split(),
    "bb": "lor men sen dre bö".split(),
    "cc": "жа ны ре бу ло".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        Doc(1, generate_text(lang, 500, syllables), lang=lang)
        for lang, syllables in SYLLABLES.items()
    ]
    invalid_docs = [
        Doc(2, None, lang="dd"),
        Doc(3, "123", lang="ee"),
        Doc(None, "kaki", lang=None),
    ]
    return language.train(make_documents_df(spark, docs + invalid_docs))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=4), st.integers(0, 2**16))
def test_viterbi_finds_optimal_path(lengths, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-4, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    labels = viterbi_decode(scores, np.array(lengths), penalty=2)

    def score_path(path, start):
        n_switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(scores[label, start + offset] for offset, label in enumerate(path))
            - 2 * n_switches
        )

    for start, stop in pairwise(np.cumsum([0, *lengths])):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(labels[start:stop], start) == best_score


def test_held_out_accuracy(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    rows = queries.document_languages(spark, medium_data).collect()
    held_out_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(held_out_correct) > 200 and np.mean(held_out_correct) >= 0.97


def test_segments_mixed_text_at_language_boundaries(spark, model):
    word_counts = {"bb": 30, "cc": 1, "aa": 9}
    segments = [
        (lang, generate_text(1, n_words, SYLLABLES[lang]))
        for lang, n_words in word_counts.items()
    ]
    mixed_text = " ".join(text for _, text in segments)
    loanword_text = f"{segments[0][1]} kakitu {segments[0][1]}"
    docs_df = make_documents_df(spark, [Doc(1, mixed_text), Doc(2, loanword_text)])
    mixed_row, loanword_row = (
        language.identify(docs_df, model).orderBy("doc_id").collect()
    )
    assert model.languages == list(SYLLABLES)
    assert [
        (span.lang, mixed_text[span.start : span.stop]) for span in mixed_row.spans
    ] == segments
    assert mixed_row.lang_pred == "bb" and 0.7 < mixed_row.score < 0.9
    assert (loanword_row.lang_pred, len(loanword_row.spans)) == ("bb", 1)


def test_handles_edge_case_documents(spark, model):
    docs = [*make_edge_case_docs(), Doc(1, "12 + 34 … «»"), Doc(2, "漢字だけ")]
    rows = language.identify(make_documents_df(spark, docs), model).collect()
    for doc, row in zip(docs, rows, strict=True):
        has_letter = any(map(str.isalpha, doc.text or ""))
        assert row.doc_id == doc.doc_id and 0 <= row.score <= has_letter
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
    assert rows[-1].score == 0


def test_only_unidentified_rows_are_dropped(spark, model):
    valid_doc = Doc(None, generate_text(5, 20, SYLLABLES["aa"]))
    docs_df = make_documents_df(
        spark, [valid_doc, valid_doc, Doc(1, None), Doc(2, "404"), Doc(3, "漢字だけ")]
    )
    assert language.drop_unidentified(docs_df, model).collect() == docs_df.take(2)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert language.identify(make_documents_df(spark, []), model).collect() == []
    empty_model = language.train(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [Doc(1, "a"), Doc(2, "1")])
    assert language.identify(docs_df, empty_model).first() == (1, "und", 0.0, [])
    assert language.drop_unidentified(docs_df, empty_model).collect() == docs_df.take(1)
