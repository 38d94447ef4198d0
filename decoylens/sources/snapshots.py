"""Atomically replaced table snapshots, for aggregates that must never be partially updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from decoylens.errors import MissingInputError
from decoylens.sources import filesystem, tables

_SLOTS = ("slot-0", "slot-1", "slot-2")
_VERSION_FILE = "_version.json"


class SnapshotStore:
    """A single-writer store that commits a group of Parquet tables atomically.

    A commit overwrites the oldest of three slots and writes its version marker last. Until then,
    readers see the previous version, so a new version can be computed from the current one and an
    interrupted commit has no visible effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max(self._versions().values())

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table from the latest snapshot."""
        versions = self._versions()
        latest_slot = max(versions, key=versions.get)
        if versions[latest_slot] < 0:
            raise MissingInputError(f"Table not found: {self.path}")
        return tables.read_table(self.spark, filesystem.join(latest_slot, name), schema)

    def commit(
        self, snapshot: dict[str, DataFrame], version: int | None = None
    ) -> None:
        """Replace all tables. ``version`` must exceed the current one and defaults to the next."""
        versions = self._versions()
        oldest_slot = min(versions, key=versions.get)
        latest_version = max(versions.values())
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(f"{self.path} is already at version {latest_version}")
        tables.save_tables(self.spark, snapshot, oldest_slot)
        filesystem.write_marker(
            self.spark,
            filesystem.join(oldest_slot, _VERSION_FILE),
            {"version": version},
        )

    def _versions(self) -> dict[str, int]:
        slots = [filesystem.join(self.path, slot) for slot in _SLOTS]
        markers = [
            filesystem.read_marker(self.spark, filesystem.join(s, _VERSION_FILE))
            for s in slots
        ]
        return {slot: marker.get("version", -1) for slot, marker in zip(slots, markers)}
