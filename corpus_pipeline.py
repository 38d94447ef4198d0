"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last preserve the input schema, including extra columns. Every stage accepts null ids and texts,
very long texts, duplicate rows and empty tables; each documents how it handles them, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from decoylens.llm import (
    corpus,
    decontamination,
    language,
    mixing,
    near_duplicates,
    sharding,
)
from decoylens.llm.minhash import SimilarityConfig
from decoylens.llm.queries import MIX_CONFIG, NUM_SHARDS
from decoylens.workspace import release, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no language learned from the ``lang`` labels."""
    return language.drop_unidentified(docs, language.train(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate repeated rows."""
    return near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, corpus.load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    return mixing.mix(docs, MIX_CONFIG)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` to every row, including duplicates."""
    return sharding.assign_shards(docs, scratch_path(spark, "slot-map"), NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = corpus.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = (
            corpus.materialize_step(stage(spark, docs, sf_dir), name),
            docs,
        )
        release(previous_docs)
    return docs
