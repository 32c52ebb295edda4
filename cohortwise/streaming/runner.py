"""Utilities for starting, triggering and stopping streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cohortwise.errors import LateFileError
from cohortwise.session import scoped_settings
from cohortwise.sources.tables import SCHEMAS
from cohortwise.storage import join_path, require_input

CHECKPOINTS = "checkpoints"

# Maximum input bytes per core in a micro-batch, used when no file limit is set.
BATCH_BYTES_PER_CORE = 16 * 1024 * 1024

_POLL_SECONDS = 5

_QUERY_SETTINGS = {
    # No job relies on a watermark to emit rows, so no-data micro-batches have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Older state versions are only needed for failure recovery and can be reloaded on demand.
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    # Spark's default, INT96, is deprecated and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Keep large state (one row per impression or user) on local disk with bounded memory usage.
_DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, rate limit and shuffle settings for a streaming job.

    Each micro-batch is limited to ``files_per_batch`` files or, if unset, ``BATCH_BYTES_PER_CORE``
    per core, so a backlog is processed incrementally. With an ``interval`` such as ``"1 minute"``
    the job runs until stopped; otherwise it processes the available files and terminates.
    ``partitions`` overrides the session's shuffle partition count, which is sized for full tables
    rather than micro-batches. A stateful job keeps the partition count from its first run.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a rate-limited stream reader that processes the oldest files first."""
        if self.files_per_batch is None:
            max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            return spark.readStream.option("maxBytesPerTrigger", max_bytes)
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def settings(self) -> dict[str, str]:
        """Return the Spark SQL settings to apply when starting a query."""
        overrides = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        return _QUERY_SETTINGS | overrides

    def triggered(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Return the writer with the configured trigger applied."""
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


DEFAULT_TRIGGER = TriggerConfig()


def _require_no_dropped_rows(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise LateFileError(
                f"batch {progress.batchId} left out rows from before "
                f"{progress.eventTime['watermark']}, whose file landed out of order. To count "
                "them, run again into a new output with more slack; a restart goes on without them"
            )


class StreamJob:
    """A group of streaming queries that are started and awaited together.

    With ``large_state``, state is stored in RocksDB instead of on the executor heap.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        pace: TriggerConfig,
        large_state: bool = False,
    ) -> None:
        self._spark = spark
        self._output = output
        self._pace = pace
        self._settings = pace.settings() | (_DISK_STATE_SETTINGS if large_state else {})
        self._next_steps: list[Callable[[], None]] = []
        self.queries: list[StreamingQuery] = []

    def follow(self, input_dir: str, table: str) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using a warehouse table's schema."""
        require_input(self._spark, input_dir, f"folder of {table} files")
        return self._pace.reader(self._spark).schema(SCHEMAS[table]).parquet(input_dir)

    def append(self, rows: DataFrame, name: str) -> None:
        """Append a stream to the Parquet table ``name`` with exactly-once semantics."""
        writer = rows.writeStream.format("parquet").option(
            "path", join_path(self._output, name)
        )
        self._start(writer, name)

    def for_each_batch(
        self,
        rows: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its batch ID to ``handler``, which must be idempotent."""
        self._start(rows.writeStream.outputMode(mode).foreachBatch(handler), name)

    def watermark_millis(self, name: str, batch_id: int) -> int:
        """Return the state eviction watermark for a running batch of the query ``name``.

        The value is read from the checkpoint because query progress only covers completed batches.
        """
        offsets_path = join_path(
            self._output, CHECKPOINTS, name, "offsets", str(batch_id)
        )
        (entry,) = (
            self._spark.read.json(offsets_path, "batchWatermarkMs bigint")
            .dropna()
            .collect()
        )
        return entry.batchWatermarkMs

    def then(self, start: Callable[[], None]) -> None:
        """Call ``start`` to add a downstream query that reads the current queries' output.

        With an available-now trigger, ``wait`` makes the call after those queries terminate.
        """
        if self._pace.interval is None:
            self._next_steps.append(start)
        else:
            start()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error.

        Rows dropped by a watermark are treated as a failure.
        """
        try:
            while True:
                terminated = [
                    query.awaitTermination(_POLL_SECONDS) for query in self.queries
                ]
                for query in self.queries:
                    _require_no_dropped_rows(query)
                if all(terminated):
                    if not self._next_steps:
                        return
                    self._next_steps.pop(0)()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. A later run can resume from their checkpoints."""
        self._next_steps.clear()
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint = join_path(self._output, CHECKPOINTS, name)
        try:
            with scoped_settings(self._spark, self._settings):
                query = self._pace.triggered(writer).start(
                    checkpointLocation=checkpoint
                )
        except Exception:
            self.stop()
            raise
        self.queries.append(query)
