"""CSV and JSON datasets published for downstream consumers, and their schema contracts."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decoylens.errors import TableContractError
from decoylens.schemas import (
    DOUBLE,
    INT,
    LOCATION_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from decoylens.sources import filesystem
from decoylens.sources.tables import require_path

log = logging.getLogger(__name__)

# RFC 4180: header row, doubled quotes, no trimming. An empty field is null; "" is an empty string.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}

# While a commit is in progress, identifies the staged files that are replacing the published ones.
_COMMIT_MARKER = "_switch.json"


@dataclass(frozen=True)
class PublishedDataset(ABC):
    """A dataset published to a directory with a fixed name and schema."""

    FORMAT: ClassVar[str]

    name: str
    schema: StructType

    @abstractmethod
    def write(self, df: DataFrame, folder: str) -> None:
        """Publish ``df``, overwriting previous output. Fail if its schema does not match."""

    @abstractmethod
    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the published dataset."""

    def path(self, folder: str) -> str:
        """Return the dataset's path under ``folder``."""
        return filesystem.join(folder, f"{self.name}.{self.FORMAT}")

    def exists(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the dataset has been published."""
        return filesystem.exists(spark, self._current(spark, folder))

    def _current(self, spark: SparkSession, folder: str) -> str:
        """Return the path to read. During a commit, prefer the staged path if it still exists."""
        if staging_name := filesystem.read_marker(
            spark, filesystem.join(folder, _COMMIT_MARKER)
        ).get("from"):
            staged_path = self.path(filesystem.join(folder, staging_name))
            if filesystem.exists(spark, staged_path):
                return staged_path
        return self.path(folder)

    def _save(
        self, spark: SparkSession, writer: DataFrameWriter, folder: str, single: bool
    ) -> None:
        path = self.path(folder)
        if single and not filesystem.is_folder(spark, path):
            temp_dir = filesystem.join(folder, f"_parts-{uuid.uuid4().hex}")
            writer.save(temp_dir, self.FORMAT)
            filesystem.put_in_place(
                spark, filesystem.get_single_part_file(spark, temp_dir), path
            )
            filesystem.remove(spark, temp_dir)
        else:
            writer.save(path, self.FORMAT, mode="overwrite")
        log.info("Wrote %s", path)


@dataclass(frozen=True)
class CsvTable(PublishedDataset):
    """A table published as ``<name>.csv``: a single file if ``bounded``, else ordered part files.

    Rows are unique on ``keys`` and sorted by ``ranked_by`` descending, if set, then by ``keys``.
    """

    FORMAT = "csv"

    keys: tuple[str, ...]
    ranked_by: str | None = None
    bounded: bool = False

    def write(self, df: DataFrame, folder: str) -> None:
        """Publish ``df`` in sorted order, with a header in each file."""
        _check_schema(self.name, df.schema, self.schema)
        if self.bounded:
            df = df.repartition(1).sortWithinPartitions(*self._order())
        else:
            df = df.orderBy(*self._order())
        self._save(
            df.sparkSession, df.write.options(**_CSV_DIALECT), folder, self.bounded
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the published table. The scan fails on a header or type mismatch."""
        return self._scan(
            spark, folder, self.schema, mode="FAILFAST", enforceSchema="false"
        )

    def check_header(self, spark: SparkSession, folder: str) -> None:
        """Raise ``TableContractError`` unless the header exactly matches the expected columns."""
        actual_columns = self._scan(spark, folder, multiLine="false").columns
        if actual_columns != self.schema.names:
            raise TableContractError(
                f"{self.name} must have the columns {self.schema.names}, but has {actual_columns}"
            )

    def check_types(self, spark: SparkSession, folder: str) -> None:
        """Raise ``TableContractError`` if any row cannot be parsed with the expected types."""
        schema = concat_schemas(self.schema, columns(unreadable=STRING))
        df = self._scan(spark, folder, schema, columnNameOfCorruptRecord="unreadable")
        corrupt_record = df.filter(F.col("unreadable").isNotNull()).first()
        if corrupt_record:
            raise TableContractError(
                f"{self.name} has a row that is no {self.schema.simpleString()}: "
                f"{corrupt_record.unreadable!r}"
            )

    def _order(self) -> list[Column]:
        ranking = [F.desc(self.ranked_by)] if self.ranked_by else []
        return [*ranking, *map(F.asc, self.keys)]

    def _scan(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        defaults = {
            **_CSV_DIALECT,
            "multiLine": "true",
            # Empty fields and values equal to nullValue are read as null. A random sentinel that no
            # attacker could have entered preserves "", \N and null as literal passwords.
            "nullValue": uuid.uuid4().hex,
            # The default is NUL, which would strip NUL characters from quoted fields.
            "charToEscapeQuoteEscaping": '"',
        }
        path = require_path(spark, self.name, self._current(spark, folder))
        return spark.read.options(**defaults | options).csv(path, schema=schema)


@dataclass(frozen=True)
class JsonRecord(PublishedDataset):
    """A single record published as the file ``<name>.json``."""

    FORMAT = "json"

    def write(self, df: DataFrame, folder: str) -> None:
        """Publish a single-row DataFrame as one JSON object, including null fields."""
        _check_schema(self.name, df.schema, self.schema)
        writer = df.coalesce(1).write.option("ignoreNullFields", False)
        self._save(df.sparkSession, writer, folder, single=True)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the published record from single-line or multiline JSON."""
        path = require_path(spark, self.name, self._current(spark, folder))
        return spark.read.json(path, self.schema, multiLine=True, mode="FAILFAST")


@contextmanager
def staged(
    spark: SparkSession, gold: str, tables: Collection[PublishedDataset]
) -> Iterator[str]:
    """Yield a staging directory to write and validate gold tables, then commit them atomically.

    Published tables are untouched until the block exits successfully. A commit marker then directs
    readers to the new tables while they are moved. The next run resumes an interrupted commit.
    """
    _finish_commit(spark, gold)
    staging_name = f"_staged-{uuid.uuid4().hex}"
    staging_dir = filesystem.join(gold, staging_name)
    try:
        yield staging_dir
    except BaseException:
        filesystem.remove(spark, staging_dir)
        raise
    manifest = {"from": staging_name, "tables": [table.name for table in tables]}
    filesystem.write_marker(spark, filesystem.join(gold, _COMMIT_MARKER), manifest)
    _finish_commit(spark, gold)
    filesystem.remove(spark, staging_dir)


def _finish_commit(spark: SparkSession, gold: str) -> None:
    marker_path = filesystem.join(gold, _COMMIT_MARKER)
    if not (manifest := filesystem.read_marker(spark, marker_path)):
        return
    staging_dir = filesystem.join(gold, manifest["from"])
    for table in (table for table in GOLD_TABLES if table.name in manifest["tables"]):
        source, target = table.path(staging_dir), table.path(gold)
        if not filesystem.exists(spark, source):
            continue
        is_directory = (filesystem.is_folder(spark, path) for path in (source, target))
        if filesystem.exists(spark, target) and any(is_directory):
            table.write(table.read(spark, staging_dir), gold)
        else:
            filesystem.put_in_place(spark, source, target)
    filesystem.write_marker(spark, marker_path, {})


def _check_schema(name: str, actual: StructType, expected: StructType) -> None:
    if actual.simpleString() != expected.simpleString():
        raise TableContractError(
            f"{name} must be {expected.simpleString()}, but is {actual.simpleString()}"
        )


GOLD_IPS = CsvTable(
    "gold_ips", columns(ip=STRING, count=LONG), keys=("ip",), ranked_by="count"
)
GOLD_CREDENTIALS = CsvTable(
    "gold_credentials",
    columns(username=STRING, password=STRING, tries=LONG),
    keys=("username", "password"),
    ranked_by="tries",
    bounded=True,
)
GOLD_COMMANDS = CsvTable(
    "gold_commands",
    columns(input=STRING, n=LONG),
    keys=("input",),
    ranked_by="n",
    bounded=True,
)
GOLD_HOURLY = CsvTable(
    "gold_hourly", columns(hour=TIMESTAMP, count=LONG), keys=("hour",), bounded=True
)
GOLD_IPS_GEO = CsvTable(
    "gold_ips_geo",
    concat_schemas(GOLD_IPS.schema, LOCATION_SCHEMA),
    keys=("ip",),
    ranked_by="count",
)
GOLD_STATS = JsonRecord(
    "gold_stats",
    columns(
        total_events=LONG,
        unique_ips=LONG,
        login_attempts=LONG,
        commands_run=LONG,
        sessions=LONG,
        first_seen=STRING,
        last_seen=STRING,
        top_ip=STRING,
        top_ip_count=LONG,
    ),
)
# The labels column holds a JSON-encoded array.
GOLD_FINDINGS = CsvTable(
    "gold_findings",
    columns(
        finding=STRING,
        subject=STRING,
        n=LONG,
        share=DOUBLE,
        labels=STRING,
        spike_start=TIMESTAMP,
        spike_end=TIMESTAMP,
    ),
    keys=("finding",),
    bounded=True,
)
GOLD_ATTACKERS = CsvTable(
    "gold_attackers",
    concat_schemas(
        columns(
            position=INT,
            ip=STRING,
            events=LONG,
            logins=LONG,
            commands=LONG,
            sessions=LONG,
        ),
        columns(sensors=LONG, top_username=STRING, country=STRING, isp=STRING),
    ),
    keys=("position",),
    bounded=True,
)
GOLD_TABLES = (
    GOLD_IPS,
    GOLD_IPS_GEO,
    GOLD_CREDENTIALS,
    GOLD_COMMANDS,
    GOLD_HOURLY,
    GOLD_FINDINGS,
    GOLD_ATTACKERS,
    GOLD_STATS,
)
CREDENTIAL_EXPORT = CsvTable(
    "credentials",
    columns(username=STRING, password=STRING, tries=LONG, successes=LONG),
    keys=("username", "password"),
    ranked_by="tries",
)
