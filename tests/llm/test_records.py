"""Token IDs round-trip through ordered and shuffled reads, and corrupt records are detected."""

from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from decoylens.errors import ConfigurationError
from decoylens.llm import records
from decoylens.llm.queries import END_ID, TOKENIZER
from decoylens.llm.tokenizing import Encoder
from tests.llm.corpora import Doc, make_documents_df, make_edge_case_docs, generate_text

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "漢",
]
PIECES += ["7", ".", "🙂", "<|endoftext|>", "<"]


@cache
def both_encoders(name):
    path = records.resolve_tokenizer_path(name)
    return Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def reference_token_ids(text, name=TOKENIZER):
    return both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def write(spark, docs, path):
    tokenizer_path = records.resolve_tokenizer_path(TOKENIZER)
    return records.write_token_records(
        make_documents_df(spark, docs), str(path), tokenizer_path, END_ID
    )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    actual = both_encoders(name)[0].encode(pa.array(["skipped", *texts])[1:])
    assert [token_ids.tolist() for token_ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_detects_bit_flips_and_truncation():
    record = records.frame_record(b"payload")
    assert records.unframe_record(record) == b"payload"
    # These records are deliberately corrupted.
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                records.unframe_record(corrupted)


def test_round_trip(spark, tmp_path):
    docs = [
        *make_edge_case_docs(),
        *(Doc(i * 37 % 101, generate_text(i, i)) for i in range(60)),
    ]
    path = tmp_path / "with space"
    index = write(spark, docs, path).orderBy("start").collect()
    rows = records.read_token_records(spark, str(path)).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]

    expected = [(doc.doc_id, [*reference_token_ids(doc.text), END_ID]) for doc in docs]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    doc_ids = sorted(doc.doc_id for doc in docs if doc.doc_id is not None)
    assert [row.doc_id for row in rows] == [*doc_ids, None, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(token_ids) for _, token_ids in actual[:-1]),
    ]
    files = sorted((path / "records").iterdir())
    assert sum(file.stat().st_size for file in files) == sum(
        entry.length for entry in index
    )

    shuffled = records.read_token_records(spark, str(path), seed=1).collect()
    assert shuffled != rows and sorted(shuffled, key=lambda row: row.start) == rows
    with pytest.raises(ConfigurationError):
        write(spark, docs, path)
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        records.read_token_records(spark, str(path)).collect()


def test_empty_input(spark, tmp_path):
    assert write(spark, [], tmp_path).collect() == []
    assert records.read_token_records(spark, str(tmp_path)).collect() == []
