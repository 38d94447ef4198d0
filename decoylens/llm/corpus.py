"""Shared helpers for document keys, tokenization and materialization.

Ids are normally unique, but uniqueness is not required. Each row is keyed by its id and a hash of
its text, so rows with the same id are distinct documents unless their texts also match. A null id
is treated as the maximum id, and null text as an empty string.
"""

import json
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.session import overridden
from decoylens.sources.tables import input_path, require_path
from decoylens.workspace import materialize

KEY_COLUMNS = ["id_key", "text_key"]
KEY_SCHEMA = "id_key long, text_key long"

# A hash table with this many rows and a few numeric columns uses about 100 MB per executor.
BROADCAST_ROWS = 2_000_000

_MAX_ID = 2**63 - 1

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, keeping all columns."""
    return spark.read.parquet(require_path(spark, "Table", input_path(data_dir, name)))


def create_literal_df(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """Build a small DataFrame from a single query plan literal, avoiding Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def materialize_step(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared scratch space and clean up its shuffle files."""
    with overridden(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows, label)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> list[Column]:
    """Return the :data:`KEY_COLUMNS` expressions. Keys are never null and sort by document id."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Add the key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def words(text: Column, pattern: str = r"\S+") -> Column:
    """Extract all matches of a pattern. The default tokenizes on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the tokens delimited by ASCII whitespace."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def probe(
    rows: DataFrame,
    index: DataFrame,
    on: Column | str,
    rows_per_bucket: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner-join a DataFrame too large to shuffle to a materialized index of a few numeric columns.

    The index is counted and broadcast in hash buckets of about ``rows_per_bucket`` rows, with one
    scan of ``rows`` per bucket. ``transform`` is applied to the matches before materializing them.
    """
    num_buckets = max(1, math.ceil(index.count() / rows_per_bucket))
    bucket_id = F.pmod(F.xxhash64(*index.columns), F.lit(num_buckets))
    matches = (
        rows.join(F.broadcast(index.filter(bucket_id == i)), on)
        for i in range(num_buckets)
    )
    return reduce(
        DataFrame.union, (materialize_step(transform(df), "matches") for df in matches)
    )
