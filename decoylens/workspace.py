"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from decoylens.errors import ConfigurationError
from decoylens.sources import filesystem

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise ConfigurationError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is valid until the application ends."""
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = filesystem.make_temporary_folder(
            spark, shared_dir, "decoylens"
        )
    return filesystem.join(_scratch_folders[cache_key], f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames that will not be read again.

    DataFrames that were not returned by :func:`materialize` are ignored.
    """
    for df in dfs:
        if path := _scratch_tables.pop(df, None):
            filesystem.remove(df.sparkSession, path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
