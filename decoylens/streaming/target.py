"""A streaming sink with exactly-once writes across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from decoylens.sources import filesystem, tables
from decoylens.streaming.ledger import BatchStore
from decoylens.workspace import materialize, release

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamTarget:
    """A Parquet table and the checkpoint location of the single stream that writes to it.

    ``every`` sets a processing-time trigger interval, such as ``"1 minute"``. If omitted, the stream
    processes all available data and stops, which suits sensors that ship logs a few times a day.
    """

    table: str
    checkpoint: str
    every: str | None = None

    @classmethod
    def under(cls, folder: str, every: str | None = None) -> "StreamTarget":
        """Create a target whose table and checkpoint are subdirectories of ``folder``."""
        return cls(
            filesystem.join(folder, "table"),
            filesystem.join(folder, "checkpoint"),
            every,
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns from the table. The result is empty before the first batch."""
        return tables.read_or_empty(spark, self.table, schema).select(*schema.names)

    def append(self, df: DataFrame, *partition_cols: str) -> StreamingQuery:
        """Append each row exactly once, partitioned by ``partition_cols``."""
        writer = df.writeStream.format("parquet").option("path", self.table)
        return self._start(writer.partitionBy(*partition_cols))

    def upsert(self, df: DataFrame, keys: Sequence[str], folder: str) -> StreamingQuery:
        """Upsert a streaming aggregate by key. A key's ``folder`` partition must never change."""
        return self.each_change(df, partial(self.merge, keys=keys, folder=folder))

    def each_batch(self, df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``write_batch``, which must be idempotent."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def each_change(
        self, aggregate_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Like :meth:`each_batch`, for the changed rows of a streaming aggregate."""

        def persist_and_write(updates_df: DataFrame, batch_id: int) -> None:
            # Every partition must update its state exactly once, regardless of how ``write_batch``
            # reads the rows.
            updates_df.persist()
            try:
                if updates_df.count():
                    write_batch(updates_df, batch_id)
            finally:
                updates_df.unpersist()

        return self.each_batch(aggregate_df, persist_and_write)

    def each_with_history(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        folder: str,
        write_batch: Callable[[DataFrame, DataFrame, int], None],
    ) -> StreamingQuery:
        """Apply ``transform`` to each batch and store the result under the checkpoint directory.

        ``write_batch`` receives the transformed rows, rows from earlier batches with the same
        ``keys``, and the batch ID.
        """
        history_store = BatchStore(filesystem.join(self.checkpoint, "ledger"), folder)

        def write_with_history(batch_df: DataFrame, batch_id: int) -> None:
            transformed_df = materialize(transform(batch_df), "batch")
            write_batch(
                transformed_df,
                history_store.earlier(transformed_df, keys, batch_id),
                batch_id,
            )
            history_store.record(transformed_df, batch_id)
            release(transformed_df)

        return self.each_batch(df, write_with_history)

    def merge(
        self, updates_df: DataFrame, batch_id: int, keys: Sequence[str], folder: str
    ) -> None:
        """Upsert one batch, rewriting only the affected partitions.

        Partition overwrites are not atomic, and the merge depends on the existing rows. The merged
        partitions are therefore staged first, and a replayed batch reuses the staged data.
        """
        spark = updates_df.sparkSession
        if filesystem.exists(spark, self.table):
            staging_path = filesystem.join(self.checkpoint, "staged")
            marker_path = f"{staging_path}.json"
            if filesystem.read_marker(spark, marker_path).get("batch") != batch_id:
                existing_df = tables.read_table(spark, self.table, updates_df.schema)
                affected_df = tables.read_affected_partitions(
                    existing_df, updates_df, folder
                )
                merged_df = updates_df.unionByName(
                    affected_df.join(updates_df, list(keys), "left_anti")
                )
                merged_df.write.mode("overwrite").parquet(staging_path)
                filesystem.write_marker(spark, marker_path, {"batch": batch_id})
            updates_df = tables.read_table(spark, staging_path, updates_df.schema)
        tables.replace_partitions(updates_df, self.table, folder)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
