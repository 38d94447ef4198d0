"""Read and write raw JSON Lines logs as text: sensor logs, dated copies and the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decoylens.errors import ConfigurationError
from decoylens.functions.json_text import BYTE_ORDER_MARK, is_blank, strip_bom
from decoylens.functions.times import utc_date
from decoylens.schemas import DATE, EVENT_SCHEMA, LONG, STRING, columns
from decoylens.sources import filesystem
from decoylens.sources.tables import (
    configure_isolated_append,
    empty,
    file_stream,
    require_path,
)

_ARCHIVE_SCHEMA = columns(value=STRING, ship_date=DATE, sensor=STRING)
_LANDING_SCHEMA = columns(value=STRING, sensor=STRING, shipment=LONG)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or directory tree into a ``line`` column. Files may be compressed."""
    return spark.read.text(
        require_path(spark, "Raw log", path), recursiveFileLookup=True
    ).toDF("line")


def read_json_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files with one column per key, for exploring unfamiliar logs.

    Jobs don't use this: schema inference needs an extra scan, and malformed lines become rows.
    """
    lines = read_lines(spark, path).filter(~is_blank())
    if lines.isEmpty():
        return empty(spark, EVENT_SCHEMA)
    # JSON keys may differ only in case, which fails schema inference in a case-insensitive session.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", True)
    schema = case_sensitive_spark.read.json(path, recursiveFileLookup=True).schema
    return lines.select(F.inline(F.array(F.from_json(strip_bom("line"), schema))))


def read_shipment(
    spark: SparkSession, path: str, sensor: str, shipped_at: datetime
) -> DataFrame:
    """Read a single sensor log file as ``sensor, shipped_at, line_no, line``.

    Lines are numbered within each file split, then offset by the line count of preceding splits.
    """
    raw_df = spark.read.text(require_path(spark, "Raw log", path), lineSep="\n")
    if len(raw_df.inputFiles()) > 1:
        raise ConfigurationError(f"A shipment is one file, but {path} holds several.")
    lines = raw_df.select(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    line_offset = F.sum("count").over(Window.orderBy("split")) - F.col("count")
    split_offsets = (
        lines.groupBy("split")
        .count()
        .select("split", line_offset.alias("lines_before"))
    )
    line_no_in_split = F.row_number().over(Window.partitionBy("split").orderBy("row"))
    return lines.join(split_offsets, "split").select(
        F.lit(sensor).alias("sensor"),
        F.lit(shipped_at).alias("shipped_at"),
        (F.col("lines_before") + line_no_in_split).alias("line_no"),
        "line",
    )


def write_dated_files(lines: DataFrame, path: str) -> None:
    """Write shipped lines to a new directory as JSON Lines files partitioned by ``ship_date``."""
    dated_lines = lines.select("line", utc_date("shipped_at").alias("ship_date"))
    dated_lines.write.partitionBy("ship_date").text(path)


def write_archive(lines: DataFrame, path: str) -> None:
    """Overwrite only the archive's ``(ship_date, sensor)`` partitions that appear in ``lines``.

    Each archived log is a directory of part files. Range partitioning spreads a large shipment
    across tasks, and reading the part files in numeric order preserves the original line order.
    """
    (
        lines.withColumn("ship_date", utc_date("shipped_at"))
        .orderBy("ship_date", "sensor", "line_no")
        .select("line", "ship_date", "sensor")
        .write.partitionBy("ship_date", "sensor")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .text(path)
    )


def has_shipments(spark: SparkSession, path: str) -> bool:
    """Return whether the archive contains any shipments."""
    return filesystem.has_glob_match(spark, filesystem.join(path, "ship_date=*"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive as ``line, ship_date, sensor``. It is empty before the first shipment."""
    if not has_shipments(spark, path):
        return _normalize_line_columns(empty(spark, _ARCHIVE_SCHEMA))
    return _normalize_line_columns(spark.read.schema(_ARCHIVE_SCHEMA).text(path))


def read_archive_exact(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_archive`, but byte for byte, at the cost of a second scan.

    The text reader strips a leading byte-order mark (BOM) from each part file. Detect this by
    comparing the file size with the bytes read, and restore the BOM on the file's first line.
    """
    if not has_shipments(spark, path):
        return read_archive(spark, path)
    raw_df = spark.read.schema(_ARCHIVE_SCHEMA).text(path, lineSep="\n")
    lines = raw_df.select(
        "*", "_metadata.*", F.monotonically_increasing_id().alias("row")
    )
    missing_bytes = F.max("file_size") - F.sum(F.octet_length("value") + 1)
    first_row = F.min(F.when(F.col("file_block_start") == 0, F.col("row")))
    bom_df = (
        lines.groupBy("file_path")
        .agg(first_row.alias("row"), missing_bytes.alias("unread"))
        .filter(F.col("unread") == len(BYTE_ORDER_MARK.encode()))
        .select("row", F.lit(BYTE_ORDER_MARK).alias("mark"))
    )
    # Safe to broadcast: at most one row per part file.
    joined_df = lines.join(F.broadcast(bom_df), "row", "left")
    restored_line = F.concat_ws("", "mark", "value").alias("value")
    return _normalize_line_columns(
        joined_df.select(restored_line, "ship_date", "sensor")
    )


def land_shipments(lines: DataFrame, path: str) -> None:
    """Append each shipment to a landing directory as new, immutable files."""
    sorted_lines = (
        lines.withColumn("shipment", F.unix_micros("shipped_at"))
        .orderBy("sensor", "shipment", "line_no")
        .select("line", "sensor", "shipment")
    )
    configure_isolated_append(
        sorted_lines.write.partitionBy("sensor", "shipment")
    ).text(path)


def stream_landing(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read a landing directory as a stream of ``line, sensor, shipment``.

    The partition layout is ``sensor=<name>/shipment=<shipping time in epoch microseconds>/``.
    """
    reader = file_stream(spark, _LANDING_SCHEMA, max_files).option("basePath", path)
    return _normalize_line_columns(
        reader.text(require_path(spark, "Landing folder", path))
    )


def _normalize_line_columns(df: DataFrame) -> DataFrame:
    # Partition paths can't distinguish "" from null. Sensor names are never null, so restore "".
    return df.withColumnRenamed("value", "line").fillna({"sensor": ""})
