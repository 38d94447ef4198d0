"""Table-backed streaming state, where each batch reads only the partitions it needs.

Streams that accept arbitrarily late events can never evict state. Spark's state store would hold
the full history on the executors, so these streams keep it on shared storage instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.operators.skew import lookup_join
from decoylens.schemas import LONG, columns, concat_schemas
from decoylens.sources import filesystem, tables


@dataclass(frozen=True)
class BatchStore:
    """A Parquet table partitioned by the column named in ``folder`` and by batch ID."""

    path: str
    folder: str

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently; a replayed batch overwrites its own partitions."""
        batch_df = df.withColumn("batch", F.lit(batch_id))
        tables.replace_partitions(batch_df, self.path, self.folder, "batch")

    def earlier(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Return rows from earlier batches whose keys appear in the materialized ``df``.

        Each key must always map to the same non-null partition value. Only the partitions present
        in ``df`` are listed.
        """
        spark = df.sparkSession
        partition_paths = (
            self._folders_of(df) if filesystem.exists(spark, self.path) else []
        )
        if not partition_paths:
            return tables.empty(spark, df.schema)
        reader = spark.read.schema(concat_schemas(df.schema, columns(batch=LONG)))
        stored_df = reader.option("basePath", self.path).parquet(*partition_paths)
        history_df = stored_df.filter(F.col("batch") < batch_id)
        keys_df = df.select(*keys).distinct()
        return lookup_join(history_df, keys_df, keys, "semi").select(*df.columns)

    def _folders_of(self, df: DataFrame) -> list[str]:
        partition_values = (
            df.select(F.col(self.folder).cast("string")).distinct().collect()
        )
        paths = (
            filesystem.join(self.path, f"{self.folder}={value}")
            for (value,) in partition_values
        )
        return [path for path in paths if filesystem.exists(df.sparkSession, path)]
