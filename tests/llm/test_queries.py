"""Tests for the built-in queries' outputs and checksums, and for the CLI."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np

from decoylens.cli import main
from decoylens.llm import commands, queries
from tests.llm import test_decontamination, test_records, test_repeats
from tests.llm.corpora import load_sample_docs
from tests.support import assert_rows, read_rows


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(spark, small_data):
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in test_repeats.brute_force_repeats(
            load_sample_docs(small_data), 100
        )
    ]
    assert_rows(queries.repeated_passages(spark, small_data), expected)


def test_page_texts_extracts_article_content(spark, medium_data):
    expected = []
    for page in read_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_texts(spark, medium_data)
    assert_rows(result_df.select("page_id", "url", "text", "n_chars"), expected)


def test_token_records(spark, small_data):
    docs = sorted(load_sample_docs(small_data))
    sequences = [
        np.array([*test_records.reference_token_ids(doc.text), 2], "<u4")
        for doc in docs
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for doc, offset, token_ids in zip(docs, offsets, sequences)
    ]
    assert_rows(queries.token_records(spark, small_data), expected)


def test_benchmark_contamination(spark, small_data):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(small_data, "benchmark")
    ]
    reference_rows = test_decontamination.brute_force_contamination(
        load_sample_docs(small_data), items
    )
    expected = [
        (
            doc_id,
            size,
            len(matches),
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            bool(matches),
        )
        for doc_id, size, matches, item_ids in reference_rows
    ]
    assert_rows(queries.benchmark_contamination(spark, small_data), expected)


def test_shard_assignment(spark, small_data):
    texts = {doc.doc_id: doc.text.encode() for doc in load_sample_docs(small_data)}
    rows = queries.shard_assignment(spark, small_data).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows if row.slot == 0} == set(range(24))


def test_cli_parses_typed_options_and_refuses_to_overwrite(
    spark, small_data, tmp_path, capsys
):
    paths = [f"{small_data}/documents.parquet", f"{tmp_path}/map", f"{tmp_path}/out"]
    assert main(["shard", *paths, "--shards=3"], commands) == 0
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3
    assert main(["shard", *paths, "--shards=3"], commands) == 1
    assert "already exists" in capsys.readouterr().err
