"""Shared streaming utilities: sources, triggers, state and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tasteloom.session import new_folder
from tasteloom.sources.files import FolderManager
from tasteloom.sources.sinks import fingerprint, output_folder, run_once, stage_parquet
from tasteloom.sources.tables import Data, stream_table, table_path


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row however late duplicates arrive.

    Spark shuffles every duplicate to the task that holds the key's state. Deduplicating each Arrow
    batch before the shuffle prevents a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


@dataclass(frozen=True)
class StreamJob:
    """A single run of a streaming job, with its tables and checkpoint stored in ``folder``."""

    spark: SparkSession
    name: str
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, output_dir: str | None, **trigger_options
    ) -> StreamJob:
        """Create a run in ``output_dir``, with optional ``files_per_batch`` and ``interval``."""
        return cls(
            spark, name, output_folder(spark, output_dir, name), **trigger_options
        )

    def read(self, data: Data, table_name: str) -> DataFrame:
        """Read a table as a file stream."""
        return stream_table(self.spark, data, table_name, self.files_per_batch)

    def read_events(self, data: Data) -> DataFrame:
        """Read the rating feed, deduplicated on ``event_id`` however late duplicates arrive."""
        return deduplicate_stream(self.read(data, "rating_feed"), ["event_id"])

    def side_table(
        self, name: str, df: DataFrame, source_path: str, *settings: object
    ) -> DataFrame:
        """Materialize a lookup table for joins, reusing it until its source or settings change."""
        path = table_path(self.folder, name)
        digest = fingerprint(self.spark, [source_path], settings)
        run_once(self.spark, path, digest, lambda: stage_parquet(df, self.folder, name))
        return self.spark.read.schema(df.schema).parquet(path)

    def run(self, writer: DataStreamWriter) -> None:
        """Start a query, resuming from its checkpoint, and wait for it to terminate."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/checkpoints/{self.name}"
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each batch and its id. A restart may replay the last batch.

        Each batch is first staged on shared storage. The streaming plan then runs once however often
        the batch is used, and joins get accurate size statistics and adaptive skew handling, which
        Spark disables in stateful queries.
        """
        staging_dirs = FolderManager(self.spark)

        def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
            path = new_folder(self.spark, "batch")
            staging_dirs.create(path)
            batch_df.write.mode("append").parquet(path)
            process_batch(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id
            )
            staging_dirs.keep_only(set())

        self.run(stream_df.writeStream.foreachBatch(stage_and_process))
