"""Shared streaming utilities: the file source, append and update sinks, and query lifecycle.

No job uses a watermark. Records can arrive weeks late and must still be counted, and a watermark
would make results depend on how files are split into micro-batches.
"""

import posixpath
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mealmile import schemas
from mealmile.session import with_settings
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import table_path

# Input bytes per core in each micro-batch, which limits batch size when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20

# For streams whose state grows with data volume: store it on executor disk instead of the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For streams whose state grows only with the time range. Each shuffle partition commits a state
# store per micro-batch, so the thousands of partitions used for large batch jobs only add overhead.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and new files as a stream, using its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source only accepts a single-file table if its path is a glob pattern.
    return reader.parquet(re.sub(r".\Z", r"[\g<0>]", table_path(data_dir, name)))


@dataclass(frozen=True)
class StreamJob:
    """Named stream writers targeting `output_dir`, with a `result` callable to read their output.

    Checkpoints are also stored in `output_dir`, so a job rebuilt with the same directory resumes
    where it stopped.
    """

    output_dir: str
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start all queries with a processing-time trigger that polls for files every `interval`."""
        return [self._start(name, processingTime=interval) for name in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the queries and return the result."""
        queries = []
        try:
            queries.extend(
                self._start(name, availableNow=True) for name in self.writers
            )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _start(self, name: str, **trigger_options) -> StreamingQuery:
        checkpoint_dir = posixpath.join(self.output_dir, "checkpoints", name)
        return (
            self.writers[name]
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger_options)
            .start()
        )


def build_append_writer(df: DataFrame, output_dir: str, name: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once using Spark's transactional file sink."""
    return df.writeStream.format("parquet").option("path", table_path(output_dir, name))


def build_update_writer(
    stateful_df: DataFrame,
    settings: Mapping[str, str],
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an update-mode `foreachBatch` writer that runs in its own session with `settings`."""
    return (
        with_settings(stateful_df, settings)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )


def mirror_aggregate(
    aggregate_df: DataFrame, output_dir: str, name: str, keys: Sequence[str]
) -> tuple[DataStreamWriter, StoredTable]:
    """Build a writer that upserts a streaming aggregate into a table, and return both.

    Intended for aggregates whose state grows only with the time range. Spark's state store holds
    the running values and emits them in full rather than as deltas, so replays are idempotent.
    """
    table = StoredTable(
        aggregate_df.sparkSession, table_path(output_dir, name), aggregate_df.schema
    )
    return (
        build_update_writer(
            aggregate_df,
            SMALL_STATE_CONF,
            lambda batch_df, _: table.upsert(batch_df, keys),
        ),
        table,
    )
