"""License notices are detected anywhere in a document and distinguished from similar licenses."""

from decoylens.llm import licenses
from decoylens.llm.license_notices import standard_notices
from decoylens.llm.licenses import scan_licenses
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    replace_words,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows


def test_required_bands_satisfy_miss_rate():
    for num_shingles, rows_per_band in [(1, 1), (licenses.SEGMENT_SHINGLES, 2)]:
        bands = licenses.required_bands(num_shingles, rows_per_band, 1e-6)
        assert (
            1 - (num_shingles / licenses.WINDOW_SHINGLES) ** rows_per_band
        ) ** bands <= 1e-6


def test_detects_all_standard_notices_without_false_positives(spark):
    docs = make_edge_case_docs()
    expected = [(doc.doc_id, [], None) for doc in make_edge_case_docs()]
    for doc_id, notice in enumerate(standard_notices(spark).collect()):
        prefix = generate_text(doc_id, doc_id % 9)
        suffix = generate_text(0, doc_id % 4)
        docs.append(Doc(doc_id, f"{prefix}\n{notice.text}.\n{suffix}"))
        expected.append((doc_id, [notice.license], notice.category))
    docs += [
        Doc(
            None,
            f"Released under the MIT License. {generate_text(1, 5000)} ALL RIGHTS\nRESERVED",
        ),
        Doc(500, "All rights are reserved under the license of the house."),
    ]
    expected += [
        (None, ["LicenseRef-All-Rights-Reserved", "MIT"], "proprietary"),
        (500, [], None),
    ]
    assert_rows(scan_licenses(make_documents_df(spark, docs)).drop("matches"), expected)


def test_containment_is_computed_exactly_within_a_window(spark):
    # Synthetic notice. Each replaced word changes three of its 30 shingles.
    notice = generate_text("notice", 32)
    rows = [("Own", "house", notice)] * 2 + [
        ("Short", None, "two words"),
        (None, None, None),
    ]
    notices_df = spark.createDataFrame(
        rows, "license string, category string, text string"
    )
    words = notice.split()
    texts = [
        f"{generate_text(0, 7)} {notice}",
        replace_words(notice, 10, 20),
        replace_words(notice, 5, 15, 25),
        " ".join([*words[:16], generate_text(1, 100), *words[16:]]),
        "two words",
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [Doc(*row) for row in enumerate(texts)]), notices_df
    )
    expected_matches = [
        [("Own", "house", 1.0, 7)],
        [("Own", "house", 0.8, 0)],
        [],
        [],
        [],
    ]
    assert_rows(result_df.select("doc_id", "matches"), enumerate(expected_matches))


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
