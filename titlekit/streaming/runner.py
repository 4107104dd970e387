"""Base class and deduplication helper shared by the streaming jobs.

None of the jobs sets a watermark. Rows can arrive days late and must still be counted, so state is retained
indefinitely in RocksDB. Writes are keyed by batch ID, which makes replaying a batch idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from titlekit.session import is_local
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.tables import stream_table

FILES_PER_BATCH = 1000

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class for streaming jobs that maintain tables under ``output_dir`` and resume from its checkpoint."""

    name: str
    inputs: tuple[str, ...]

    # Set to True if ``store`` runs a single action on its batch. Otherwise the batch is staged to avoid recomputation.
    reads_batch_once = False

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = resolve_output_dir(spark, output_dir, self.name)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of changes to write, given one source stream per table in ``inputs``."""

    @abstractmethod
    def store(self, batch: DataFrame, step: int) -> None:
        """Apply one micro-batch of changes to the output tables. ``step`` is the batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch. Safe to read while the job is running."""

    def start(
        self,
        data_dir: str,
        *,
        files_per_batch: int = FILES_PER_BATCH,
        poll_every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that stops after the available files, or triggers every ``poll_every`` (e.g. '1 minute')."""
        streams = [
            stream_table(self.spark, data_dir, table, files_per_batch)
            for table in self.inputs
        ]
        trigger = (
            {"processingTime": poll_every} if poll_every else {"availableNow": True}
        )
        with _apply_state_store_defaults(self.spark):
            return (
                self.changes(*streams)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.output_dir}/checkpoint")
                .foreachBatch(
                    self.store if self.reads_batch_once else self._stage_and_store
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(data_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _stage_and_store(self, batch: DataFrame, step: int) -> None:
        staged = stage_table(batch)
        # Read back in the job's own session, because AQE is disabled in a stateful streaming query's session.
        self.store(
            self.spark.read.schema(batch.schema).parquet(staged.folder.path), step
        )
        staged.discard()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset config keys. A query copies its config when it starts.

    Each shuffle partition has its own state store, so local mode defaults to one partition per core.
    """
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines
    them before the shuffle. New rows are identified by the batch timestamp, which Spark checkpoints and reuses
    when it replays a batch.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
