"""Streaming query execution and idempotent micro-batch sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starfold.sources.storage import TableStore, create_local_df
from starfold.sources.tables import stream_table


@dataclass(frozen=True)
class Intake:
    """File ingestion options: process the files present at startup, or poll until stopped if ``poll_interval`` is set."""

    files_per_batch: int = 1_000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def _run(self, writer: DataStreamWriter, store: TableStore, name: str) -> None:
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{store.folder}/progress/{name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append_to_files(
        self, stream_df: DataFrame, store: TableStore, name: str
    ) -> DataFrame:
        """Write the stream with Spark's exactly-once file sink and return all rows written so far."""
        path = f"{store.folder}/{name}"
        self._run(
            stream_df.writeStream.format("parquet").option("path", path), store, name
        )
        return store.spark.read.schema(stream_df.schema).parquet(path)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        store: TableStore,
        name: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``batch_fn`` on each micro-batch's new or updated rows. A batch may be replayed after a failure."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # count() evaluates every partition, so each commits its state even if ``batch_fn`` skips it.
            batch_df.persist().count()
            try:
                batch_fn(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            store,
            name,
        )


def _parse_batch_id(version_path: str) -> int:
    return int(version_path.split("/")[-2].rpartition("-")[2])


def _read_versions(
    store: TableStore, paths: Sequence[str], schema: StructType
) -> DataFrame:
    return (
        store.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(store.spark, [], schema)
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per micro-batch. A replayed batch overwrites its own output."""

    store: TableStore
    name: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rows of a micro-batch."""
        self.store.write(
            f"{self.name}/batch-{batch_id:010d}", batch_df.select(*self.schema.names)
        )

    def read(self, before_batch: float = float("inf")) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before_batch``."""
        paths = [
            path
            for path in self.store.current_versions(f"{self.name}/batch-*")
            if _parse_batch_id(path) < before_batch
        ]
        return _read_versions(self.store, paths, self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where each micro-batch writes only its changed rows.

    Reads resolve each key to its row from the latest batch that contains it. Every ``compact_every``-th
    batch also writes a full snapshot, so that reads can skip earlier change files.
    """

    store: TableStore
    name: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 20

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a micro-batch by key."""
        batch_id_col = lit(batch_id).cast("long")
        self.store.write(
            f"{self.name}/changes-{batch_id:010d}",
            batch_df.withColumn("batch_id", batch_id_col),
        )
        if (batch_id + 1) % self.compact_every == 0:
            self.store.write(
                f"{self.name}/whole-{batch_id:010d}",
                self.read().withColumn("batch_id", batch_id_col),
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_paths = self.store.current_versions(f"{self.name}/whole-*")[-1:]
        snapshot_batch_id = max(map(_parse_batch_id, snapshot_paths), default=-1)
        change_paths = self.store.current_versions(f"{self.name}/changes-*")
        paths = snapshot_paths + [
            path for path in change_paths if _parse_batch_id(path) > snapshot_batch_id
        ]
        versions_df = _read_versions(
            self.store, paths, StructType([*self.schema]).add("batch_id", "long")
        )
        latest_row = max_by(struct(*self.schema.names), "batch_id")
        return (
            versions_df.groupBy(*self.keys)
            .agg(latest_row.alias("latest"))
            .select("latest.*")
        )
