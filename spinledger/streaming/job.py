"""Base classes for streaming jobs, providing a job folder, a checkpoint and two run modes.

A *live* run polls for new input every second until stopped. A *catch-up* run processes all
available input and terminates. Both resume from the checkpoint in the job's folder.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spinledger.session import fallback_settings, is_local
from spinledger.sources.topics import OFFSET_SCHEMA, Topic
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.scratch import scratch_scope

LIVE_INTERVAL = "1 second"

# Defaults, applied unless the session overrides them.
STREAM_SETTINGS = {
    # State grows with the data, so keep it on disk and checkpoint only what has changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Batches are only cached for seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# A query copies the session config on startup and must not pick up another query's settings.
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A single streaming query. Its checkpoint is stored with its tables to keep them in sync."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self.is_live = False
        self.source: Topic | None = None
        self._checkpoint = folder / "checkpoint"
        self._began_at = folder / "start_positions"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream: DataFrame, live: bool = False) -> StreamingQuery:
        """Start a live or catch-up run without blocking."""
        self.is_live = live
        trigger = {"processingTime": LIVE_INTERVAL} if live else {"availableNow": True}
        settings = dict(STREAM_SETTINGS)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default of 200 is too many locally.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with _start_lock, fallback_settings(self.spark, settings):
            writer = self.writer(stream).trigger(**trigger)
            return writer.start(checkpointLocation=self._checkpoint.path)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, blocking until the query terminates."""
        self.start(stream).awaitTermination()

    def consume(
        self, topic: Topic, live: bool = False, from_start: bool | None = None
    ) -> StreamingQuery:
        """Subscribe to the topic and start the query.

        Unless `from_start` is set, the first run starts at the latest offsets in live mode and at
        the earliest in catch-up mode. Later runs always resume from the checkpoint.
        """
        self.source = topic
        if from_start is None:
            from_start = not live
        if not (from_start or self._began_at.exists() or self._checkpoint.exists()):
            self._began_at.write_table(self.start_positions(topic))
        return self.start(topic.subscribe(self.spark, self.began_at()), live)

    def start_positions(self, topic: Topic) -> DataFrame:
        """Return the starting offsets for a new job that does not read from the beginning."""
        return topic.end_positions(self.spark)

    def began_at(self) -> DataFrame | None:
        """Return the job's saved starting offsets, or None if it reads from the beginning."""
        if not self._began_at.exists():
            return None
        return self.spark.read.schema(OFFSET_SCHEMA).parquet(self._began_at.path)


class MicroBatchJob(StreamJob):
    """A job that updates stored tables from each micro-batch."""

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as batches are replayed after a failure."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch, batch_id)

        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add one all-null row per trigger so that batch time advances while the input is idle."""
    heartbeats = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = heartbeats.options(rowsPerBatch=1, numPartitions=1).load()
    return stream.unionByName(heartbeats.select(), allowMissingColumns=True)
