"""Test the prefix-filtered contamination join against a brute-force sliding-window search."""

import re

from decoylens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    Doc,
    ascii_lower,
    make_benchmark_table,
    make_documents_df,
    replace_words,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
)
from tests.support import assert_rows, read_rows

QUESTION = generate_text("question", 25)


def tokenize(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def brute_force_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc in docs:
        words = tokenize(doc.text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc.doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_matches_brute_force_on_passages_short_items_and_edge_cases(spark, small_data):
    words = QUESTION.split()
    items = [
        *((row["item_id"], row["text"]) for row in read_rows(small_data, "benchmark")),
        *[(100, QUESTION)] * 2,
        (99, " ".join(words[5:15])),
        (101, "One"),
        (102, "two WORDS"),
        (103, "just six words in this item"),
        (104, "la " * 12),
        (105, None),
        (106, "?!"),
        (None, "an item without any id"),
    ]
    docs = [
        *load_sample_docs(small_data),
        *make_edge_case_docs(),
        *[Doc(501, f"{generate_text(1, 5)} {QUESTION}")] * 2,
        Doc(501, "the same id, but clean"),
        Doc(502, ",\n".join(words[3:13]).replace("a", "A")),
        Doc(503, " ".join(words[3:12])),
        Doc(504, QUESTION.upper()),
        Doc(None, replace_words(QUESTION, 12)),
        Doc(505, "Two words; just six words in this item, just six words in this"),
        Doc(506, "la " * 9 + "do " + "la " * 11),
        Doc(507, "An item without any id"),
    ]
    benchmark_df = spark.createDataFrame(make_benchmark_table(items))
    result_df = find_contamination(
        make_documents_df(spark, docs), benchmark_df, MatchConfig(broadcast_rows=1000)
    )
    assert_rows(result_df, brute_force_contamination(docs, items))


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    # The texts are synthetic. Under Unicode rules, U+212A (Kelvin sign) lowercases to ASCII "k".
    texts = [
        "CAFÉ au LAIT",
        "café au lait",
        "cafÉ AU lait",
        "ÀB ΟΔΟΣ",
        "Àb ΟΔΟΣ",
        "àb οδος",
    ]
    texts += ["\u212a", "K", "k", "İZ", "İz", "iz", "A🙂B\xa0C", "a🙂b\xa0c", "a🙂b c"]
    items = [*enumerate(texts), (100, "q z")]
    texts += [f"Q{chr(code_point)}Z" for code_point in range(256)]
    docs = [Doc(doc_id, text) for doc_id, text in enumerate(texts)]
    benchmark_df = spark.createDataFrame(make_benchmark_table(items))
    assert_rows(
        find_contamination(make_documents_df(spark, docs), benchmark_df),
        brute_force_contamination(docs, items),
    )


def test_word_counts_do_not_rescan_documents(spark, tmp_path):
    docs = [
        *make_edge_case_docs(),
        *[Doc(None, QUESTION)] * 2,
        Doc(2**63 - 1, QUESTION),
    ]
    items = [(1, QUESTION)]
    docs_path = f"{tmp_path}/documents"
    make_documents_df(spark, docs).write.parquet(docs_path)
    benchmark_df = spark.createDataFrame(make_benchmark_table(items))
    result_df = find_contamination(spark.read.parquet(docs_path), benchmark_df)
    assert_rows(result_df, brute_force_contamination(docs, items))
    assert not any(docs_path in path for path in result_df.inputFiles())


def test_lower_containment_threshold_drops_near_duplicates(spark):
    benchmark_df = spark.createDataFrame(make_benchmark_table([(1, QUESTION)]))
    texts = [
        replace_words(QUESTION, 4, 12, 20),
        replace_words(QUESTION, 4, 12),
        QUESTION,
    ]
    docs_df = make_documents_df(
        spark, [Doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    fuzzy_config = MatchConfig(window_words=25, shingle_words=2, containment=20 / 24)
    assert drop_contaminated(
        docs_df, benchmark_df, fuzzy_config
    ).collect() == docs_df.take(1)


def test_empty_tables(spark):
    empty_benchmark_df, single_item_df = (
        spark.createDataFrame(make_benchmark_table(items)) for items in ([], [(1, "a")])
    )
    assert (
        find_contamination(make_documents_df(spark, []), single_item_df).collect() == []
    )
    assert_rows(
        find_contamination(make_documents_df(spark, [Doc(1, "a")]), empty_benchmark_df),
        [(1, 1, [], [])],
    )
