"""Each pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from decoylens.llm.corpus import materialize_step
from tests.llm.corpora import (
    Doc,
    make_benchmark_table,
    make_documents_df,
    replace_words,
    make_edge_case_docs,
    generate_text,
    words_of,
)
from tests.support import override_conf

LEAKED_TEXT = generate_text("leak", 12)
WORDLESS_DOC_IDS = [9001, 9002, 9003, None]


def write_corpus_folder(spark, folder, docs):
    make_documents_df(spark, docs).write.parquet(str(folder / "documents.parquet"))
    pq.write_table(
        make_benchmark_table([(1, LEAKED_TEXT)]), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_docs = [
        Doc(doc_id, generate_text(doc_id, 120), f"source{doc_id % 3}")
        for doc_id in range(30)
    ]
    bad_docs = [
        Doc(100, "1234 !!!"),
        Doc(101, clean_docs[0].text),
        Doc(102, replace_words(clean_docs[1].text, 30, 60)),
        Doc(103, f"{generate_text(103, 50)} {LEAKED_TEXT}"),
    ]
    folder = write_corpus_folder(
        spark, tmp_path, [*clean_docs, *bad_docs, *make_edge_case_docs()]
    )
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_step(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    stage_rows = [df.collect() for df in stage_dfs]
    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )
    assert raw - language_filtered == Counter([100, *WORDLESS_DOC_IDS])
    assert language_filtered - deduplicated == Counter([101, 102, 9007, 9007])
    assert deduplicated - decontaminated == Counter([103])
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in stage_rows[3:5]
    )
    assert (
        mixed.keys() <= decontaminated.keys()
        and max(mixed[doc_id] for doc_id in range(30)) == 2
    )
    assert abs(words_after - 1.5 * words_before) <= 3
    assert sharded == mixed
    assert len({(row.shard, row.position) for row in stage_rows[-1]}) == mixed.total()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", WORDLESS_DOC_IDS),
        ("near_dedup", [9007, 9007]),
        ("decontamination", []),
        ("mixing", WORDLESS_DOC_IDS),
        ("sharding", []),
    ],
)
def test_single_stage_handles_edge_cases_without_auto_broadcast(
    spark, tmp_path, name, dropped
):
    folder = write_corpus_folder(spark, tmp_path, make_edge_case_docs())
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = docs_df.withColumn("a.map", F.create_map(F.lit(1), "text"))
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
        actual = Counter(row.doc_id for row in result_df.collect())
    expected = Counter(doc.doc_id for doc in make_edge_case_docs()) - Counter(dropped)
    assert set(docs_df.dtypes) - set(result_df.dtypes) <= {
        ("shard", "string"),
        ("position", "string"),
    }
    assert expected <= actual <= (expected + expected if name == "mixing" else expected)


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, []))
    assert result_df.collect() == [] and {"doc_id", "text", "shard"} <= set(
        result_df.columns
    )
