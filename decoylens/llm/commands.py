"""Training data preparation jobs that read a Parquet table, write a new one and print a summary.

``documents`` has ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where a job needs
them. No job overwrites its ``output``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.llm import language, mixing, records, sharding
from decoylens.llm.decontamination import MatchConfig, drop_contaminated
from decoylens.llm.extraction import extract_main_text
from decoylens.llm.licenses import scan_licenses
from decoylens.llm.minhash import SimilarityConfig
from decoylens.llm.near_duplicates import drop_near_duplicates
from decoylens.llm.quality import apply_quality_rules
from decoylens.llm.repeats import remove_repeats
from decoylens.sources.tables import read_table, require_path


def extract(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Extract the main text from a table of pages with page_id, url and html columns."""
    extracted_df = _write_and_reload(
        extract_main_text(_read_input(spark, pages)), output
    )
    return extracted_df.groupBy((F.col("text") != "").alias("has_text")).count()


def languages(
    spark: SparkSession, labelled: str, documents: str, output: str
) -> DataFrame:
    """Train a language identifier on a table's lang labels, then label documents and spans."""
    predictions_df = language.identify(
        _read_input(spark, documents), language.train(_read_input(spark, labelled))
    )
    return _write_and_reload(predictions_df, output).groupBy("lang_pred").count()


def quality(
    spark: SparkSession, documents: str, output: str, host: str = "source"
) -> DataFrame:
    """Compute document metrics, strip boilerplate lines per --host and apply quality rules."""
    evaluated_df = _write_and_reload(
        apply_quality_rules(_read_input(spark, documents), host), output
    )
    return evaluated_df.groupBy("base_failed", "kept").count()


def repeats(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 100
) -> DataFrame:
    """Remove substrings of at least --min-bytes that occur earlier in the corpus."""
    cleaned_df = _write_and_reload(
        remove_repeats(_read_input(spark, documents), min_bytes).drop("kept"), output
    )
    return cleaned_df.groupBy((F.size("spans") > 0).alias("had_repeats")).count()


def dedup(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    deduplicated_df = drop_near_duplicates(
        _read_input(spark, documents), SimilarityConfig(threshold)
    )
    return _write_and_reload(deduplicated_df, output).groupBy().count()


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = 10,
) -> DataFrame:
    """Drop documents that overlap an item in a benchmark table with item_id and text columns."""
    docs = _read_input(spark, documents)
    benchmark_df = _read_input(spark, benchmark)
    return (
        _write_and_reload(
            drop_contaminated(docs, benchmark_df, MatchConfig(window_words)), output
        )
        .groupBy()
        .count()
    )


def licenses(
    spark: SparkSession, documents: str, output: str, notices: str | None = None
) -> DataFrame:
    """Scan documents for common license notices or custom --notices."""
    scanned_df = scan_licenses(
        _read_input(spark, documents), _read_input(spark, notices) if notices else None
    )
    return _write_and_reload(scanned_df, output).groupBy("category", "licenses").count()


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Mix sources by weights such as web=3,books=1, to --volume times the corpus word count."""
    pairs = (pair.rpartition("=") for pair in weights.split(","))
    source_weights = {source: float(weight) for source, _, weight in pairs}
    mixed_df = mixing.mix(
        _read_input(spark, documents),
        mixing.MixConfig(source_weights, volume, max_epochs, seed),
    )
    return _write_and_reload(mixed_df, output).groupBy("source").count()


def shard(
    spark: SparkSession, documents: str, slot_map: str, output: str, shards: int = 24
) -> DataFrame:
    """Write --shards directories of similar byte size, using a slot map persisted across runs."""
    sharded_df = sharding.assign_shards(_read_input(spark, documents), slot_map, shards)
    sharding.write_shards(sharded_df, output)
    return (
        read_table(spark, output, sharded_df.schema)
        .groupBy("shard")
        .count()
        .orderBy("shard")
    )


def tokenize(
    spark: SparkSession, documents: str, tokenizer: str, end_id: str, output: str
) -> DataFrame:
    """Write binary token records and their index, using a tokenizers JSON file."""
    index_df = records.write_token_records(
        _read_input(spark, documents), output, tokenizer, int(end_id)
    )
    return index_df.agg(
        F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(require_path(spark, "Table", path))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)
