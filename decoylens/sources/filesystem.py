"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_FILE_SCAN = "LogicalRelation"


def join(folder: str, *segments: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob."""
    fs, path = _resolve(spark, pattern)
    return bool(fs.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a directory."""
    fs, path = _resolve(spark, location)
    return fs.isDirectory(path)


def get_single_part_file(spark: SparkSession, folder: str) -> str:
    """Return the path of the part file in a directory written by a single task."""
    fs, path = _resolve(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return join(folder, next(name for name in names if name.startswith("part-")))


def put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting any existing file."""
    fs, source_path = _resolve(spark, source)
    rename_enum = _java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    target_path = _java_class(spark, "org.apache.hadoop.fs.Path")(target)
    _java_class(spark, "org.apache.hadoop.fs.FileUtil").rename(
        fs, source_path, target_path, options
    )


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    first_path, second_path = (
        join(qualify_path(spark, location), "") for location in (first, second)
    )
    return first_path.startswith(second_path) or second_path.startswith(first_path)


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, as recorded when Spark listed them."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes() for scan in scans if scan.nodeName() == _FILE_SCAN
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    location = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a scratch or staging directory created by this run."""
    fs, path = _resolve(spark, location)
    fs.delete(path, True)


def write_marker(spark: SparkSession, location: str, content: dict[str, Any]) -> None:
    """Record progress in a small JSON marker file."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a file written by :func:`write_marker`. Return ``{}`` if it is missing or incomplete."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return {}
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, as resolved by the session."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    # Unlike the SparkContext's Hadoop configuration, this one includes session-level credentials.
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
