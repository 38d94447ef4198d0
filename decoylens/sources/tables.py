"""Read and write Parquet tables for job inputs and results."""

import logging
import secrets
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from decoylens.errors import ConfigurationError, MissingInputError
from decoylens.schemas import INPUT_SCHEMAS
from decoylens.sources import filesystem
from decoylens.workspace import run_concurrently

log = logging.getLogger(__name__)

_PREPARTITIONED_KEY = "decoylens.gathered"


def require_path(spark: SparkSession, what: str, path: str) -> str:
    """Return the given path or glob, or raise ``MissingInputError`` if nothing matches it."""
    if not filesystem.has_glob_match(spark, path):
        raise MissingInputError(f"{what} not found: {path}")
    return path


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from ``data_dir`` with its declared schema."""
    return read_table(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``ssh_events`` table from ``data_dir``."""
    return load(spark, data_dir, "ssh_events")


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from a user-supplied path.

    Validate its columns, since the wrong table would otherwise be read as rows of nulls.
    """
    df = read_table(spark, path, INPUT_SCHEMAS[name])
    if filesystem.get_input_bytes(df):
        actual_columns = spark.read.parquet(path).columns
        if missing := [column for column in df.columns if column not in actual_columns]:
            raise ConfigurationError(
                f"{path} is no {name} table: it lacks {', '.join(missing)}"
            )
    return df


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory. The explicit schema allows reading empty tables."""
    return spark.read.schema(schema).parquet(require_path(spark, "Table", path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    if filesystem.exists(spark, path):
        return read_table(spark, path, schema)
    return empty(spark, schema)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet table's existing and newly added files as a stream."""
    if filesystem.is_file(spark, path):
        # File streams require a directory or glob, so use a glob that matches only this file.
        folder, _, name = path.rpartition("/")
        path = filesystem.join(folder or ".", f"{{{name}}}")
    return file_stream(spark, schema, max_files).parquet(
        require_path(spark, "Table", path)
    )


def file_stream(
    spark: SparkSession, schema: StructType, max_files: int | None
) -> DataStreamReader:
    """Build a stream reader for new files of any age, with up to ``max_files`` per micro-batch.

    By default Spark silently skips files a week older than the newest, such as backfilled files.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_affected_partitions(
    existing_df: DataFrame, rows: DataFrame, partition_col: str
) -> DataFrame:
    """Filter ``existing_df`` to the partitions present in ``rows``, pruning all others."""
    partition_key = F.struct(partition_col)
    return existing_df.filter(
        F.array_contains(rows.agg(F.collect_set(partition_key)).scalar(), partition_key)
    )


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named table with ``rows`` and read it back."""
    path = filesystem.join(folder, name)
    rows.write.mode("overwrite").parquet(path)
    log.info("Saved %s", path)
    return read_table(rows.sparkSession, path, rows.schema)


def save_tables(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Save several named DataFrames concurrently and read them back."""
    save_tasks = (partial(save_table, df, folder, name) for name, df in results.items())
    return dict(zip(results, run_concurrently(spark, save_tasks)))


def create_table(rows: DataFrame, path: str, *folders: str) -> None:
    """Write a new table partitioned by the ``folders`` columns. Fail if ``path`` already exists."""
    _partitioned_writer(rows, *folders).parquet(path)


def mark_prepartitioned(rows: DataFrame, folder: str) -> DataFrame:
    """Tell :func:`replace_partitions` to skip the shuffle, as each task writes few partitions."""
    return rows.withMetadata(folder, {_PREPARTITIONED_KEY: True})


def replace_partitions(rows: DataFrame, path: str, *folders: str) -> None:
    """Overwrite only the partitions present in ``rows``, once all new data has been written."""
    is_prepartitioned = all(
        _PREPARTITIONED_KEY in rows.schema[column].metadata for column in folders
    )
    writer = (
        rows.write.partitionBy(*folders)
        if is_prepartitioned
        else _partitioned_writer(rows, *folders)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def append_rows(rows: DataFrame, path: str, *folders: str) -> None:
    """Append rows to a table partitioned by the ``folders`` columns."""
    configure_isolated_append(_partitioned_writer(rows, *folders)).parquet(path)


def configure_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure an append that commits only this writer's output files.

    Hadoop's committer publishes every completed task under an attempt ID, which by default includes
    output left by a killed run. A random attempt ID prevents a rerun from committing duplicates.
    """
    attempt_id = secrets.randbits(31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def _partitioned_writer(rows: DataFrame, *folders: str) -> DataFrameWriter:
    # Rebalancing avoids small files while still splitting skewed partitions across tasks.
    return rows.hint("rebalance", *folders).write.partitionBy(*folders)
