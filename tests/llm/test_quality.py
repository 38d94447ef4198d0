"""Quality metrics, line removal and filter decisions match a brute-force reference."""

import re
from collections import Counter, defaultdict

from decoylens.llm.quality import QualityThresholds, apply_quality_rules
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
    words_of,
)
from tests.support import assert_rows

LIMITS = QualityThresholds(line_documents=3, line_share=0.1)


def normal(line):
    return re.sub("[0-9]+", "0", " ".join(words_of(line)).lower())


def limit(line, source_doc_count):
    is_short = len(words_of(line)) <= LIMITS.short_line_words
    return max(
        LIMITS.line_documents, LIMITS.line_share * source_doc_count if is_short else 0
    )


def brute_force_quality(docs):
    docs_by_source = defaultdict(set)
    docs_by_line = defaultdict(set)
    for doc in docs:
        docs_by_source[doc.source].add((doc.doc_id, doc.text or ""))
        for line in filter(None, map(normal, (doc.text or "").split("\n"))):
            docs_by_line[doc.source, line].add(doc[:2])
    for doc in docs:
        text = doc.text or ""
        words, lines = words_of(text), text.split("\n")
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        repeated_positions = {
            start + offset for start in repeat_starts for offset in range(8)
        }
        nonblank_lines = list(filter(words_of, lines))
        retained_lines = [
            line
            for line in lines
            if len(docs_by_line[doc.source, normal(line)])
            <= limit(line, len(docs_by_source[doc.source]))
        ]
        retained_word_count = len(words_of("\n".join(retained_lines)))
        failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        yield (
            doc.doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(nonblank_lines) - len(set(nonblank_lines)),
            len(repeated_positions),
            failed,
            not failed and retained_word_count >= max(20, 0.3 * len(words)),
            len(lines) - len(retained_lines),
            len(words) - retained_word_count,
            "\n".join(retained_lines),
        )


def test_rules_match_brute_force_at_thresholds_and_on_edge_cases(spark, small_data):
    footer = generate_text("footer", 25)
    rare_line = generate_text("rare", 5)
    repeated_phrase = generate_text("refrain", 15)
    docs = [
        *load_sample_docs(small_data),
        *make_edge_case_docs(),
        Doc(501, f"{generate_text(1, 15)}\n{footer} 2021\n{rare_line}", None),
        Doc(502, f"{generate_text(2, 14)}\n  {footer.upper()}\t7\r\n{rare_line}", None),
        *[
            Doc(
                503,
                f"{footer} 1\n\n{generate_text(3, 200)}\n{footer} 1\n{rare_line}",
                None,
            )
        ]
        * 2,
        Doc(504, f"{footer}  33", None),
        Doc(505, f"{footer} 1", "elsewhere"),
        Doc(506, f"{repeated_phrase} {generate_text(4, 70)} {repeated_phrase}"),
        Doc(507, f"{repeated_phrase} {generate_text(5, 69)} {repeated_phrase}"),
        Doc(508, "# " * 9),
        Doc(509, "<a> " * 8),
    ]
    result_df = apply_quality_rules(make_documents_df(spark, docs), limits=LIMITS)
    expected = list(brute_force_quality(docs))
    assert_rows(result_df, expected)
    assert {row[0] for row in expected if row[7]} & set(range(501, 510)) == {
        501,
        503,
        505,
        506,
    }


def test_filtering_is_consistent_across_small_and_large_sources(spark):
    passage = generate_text("passage", 30)
    at_limit = generate_text("at limit", 30)
    notice = generate_text("notice", 3)
    shared_cases = [(passage, False, "")] * 11 + [(at_limit, True, at_limit)] * 10
    shared_cases += [
        (f"{generate_text(n, 30)}\n{notice}", True, generate_text(n, 30))
        for n in range(11)
    ]
    cases = [(source, *case) for source in ("small", "hot") for case in shared_cases]
    for i in range(3_000):
        text = generate_text(f"own{i}", 25) + ("\nPart one" if i < 11 else "")
        cases.append(("hot", text + ("\nRead more" if i < 100 else ""), True, text))
    docs = [
        Doc(doc_id, text, source) for doc_id, (source, text, *_) in enumerate(cases)
    ]
    result_df = apply_quality_rules(make_documents_df(spark, docs)).select(
        "doc_id", "kept", "text"
    )
    assert_rows(result_df, [(doc_id, *case[2:]) for doc_id, case in enumerate(cases)])


def test_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
