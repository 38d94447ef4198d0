"""Incremental summaries of the raw archive, cached per ``ship_date`` to avoid reparsing history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.sources import filesystem, raw_logs, tables

# Archive readers skip names that start with an underscore.
_FOLDER = "_summaries"

# Spark's directory name for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def summarise_by_date(
    spark: SparkSession,
    archive_path: str,
    name: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Summarize the whole archive, recomputing only the date partitions that have changed.

    ``summarize`` must process each ``ship_date`` independently and return that column. Results are
    cached in the archive under ``name`` and tagged with the version of their source files. Partial
    summaries, and stale ones whose source files were replaced or removed, are never returned.
    """
    lines = raw_logs.read_archive(spark, archive_path)
    versions = _versions(spark, archive_path)
    if not versions:
        return summarize(lines)
    table_path = filesystem.join(archive_path, _FOLDER, name)
    marker_path = f"{table_path}.json"
    cached_versions = filesystem.read_marker(spark, marker_path)
    changed_dates = [
        day for day, version in versions.items() if cached_versions.get(day) != version
    ]

    day = F.coalesce(F.col("ship_date").cast("string"), F.lit(_NULL_DATE_PARTITION))
    current_version = F.str_to_map(F.lit(",".join(map(":".join, versions.items()))))[
        day
    ]
    updates_df = summarize(lines.filter(day.isin(changed_dates))).withColumn(
        "_version", current_version
    )
    if changed_dates:
        tables.replace_partitions(updates_df, table_path, "ship_date")
        filesystem.write_marker(spark, marker_path, versions)
    summary_df = tables.read_table(spark, table_path, updates_df.schema).filter(
        F.col("_version") == current_version
    )
    return summary_df.select(*updates_df.columns).drop("_version")


def _versions(spark: SparkSession, archive_path: str) -> dict[str, str]:
    """Hash file names, sizes and modification times per ``ship_date``, without opening any file."""
    if not raw_logs.has_shipments(spark, archive_path):
        return {}
    files = spark.read.load(archive_path, "binaryFile", recursiveFileLookup=True)
    path_suffix = F.substring_index("path", "/ship_date=", -1)
    version = F.hex(F.bit_xor(F.xxhash64(path_suffix, "length", "modificationTime")))
    return dict(
        files.groupBy(F.substring_index(path_suffix, "/", 1)).agg(version).collect()
    )
