"""Queries that run each corpus operator with production settings on a corpus directory.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Each
query returns one row per document or page, with large outputs replaced by digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.llm import language, records, sharding
from decoylens.llm.corpus import load, text_or_empty
from decoylens.llm.decontamination import find_contamination
from decoylens.llm.extraction import extract_main_text
from decoylens.llm.licenses import scan_licenses
from decoylens.llm.minhash import SimilarityConfig
from decoylens.llm.mixing import MixConfig, plan_mix
from decoylens.llm.near_duplicates import find_near_duplicate_groups
from decoylens.llm.quality import apply_quality_rules
from decoylens.llm.repeats import remove_repeats
from decoylens.workspace import scratch_path

MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
NUM_SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and summarize what remains of each document."""
    return remove_repeats(load(spark, data_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_repeated_blocks",
        "n_marked_blocks",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return language.identify(docs, language.train(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after boilerplate removal."""
    return apply_quality_rules(load(spark, data_dir, "documents"), host="source").drop(
        "text"
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back and summarize each record."""
    docs = load(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    records.write_token_records(
        docs, path, records.resolve_tokenizer_path(TOKENIZER), END_ID
    )
    return records.read_token_records(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    return plan_mix(load(spark, data_dir, "documents"), MIX_CONFIG)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document and report their most restrictive category."""
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        F.array_max("matches.containment").alias("containment"),
        F.array_min("matches.first_word").alias("first_word"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position (``slot``) in one of 24 shards balanced by byte size."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(
        docs, scratch_path(spark, "slot-map"), NUM_SHARDS
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
