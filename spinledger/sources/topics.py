"""Message topics backed by Kafka or by a folder of Parquet files.

Both backends give consumers rows of MESSAGE_SCHEMA, except that Kafka's `seq` is WIDE_SEQ_TYPE.
Producers supply `msg_key`, `msg_value`, `headers` and `send_order`, a unique non-negative number
that determines the delivery order of messages with the same key.
"""

import json
import math
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    current_timestamp,
    greatest,
    lit,
    lpad,
    map_concat,
    map_entries,
    map_from_entries,
    pmod,
    unix_millis,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from spinledger.sources.tables import TOPIC_MESSAGES, empty_table
from spinledger.toolkit.folders import UNLIMITED_FILE_AGE, Folder
from spinledger.toolkit.parallelism import repartition_to_cores
from spinledger.toolkit.slices import iter_ordered_slices

MESSAGE_SCHEMA = f"{TOPIC_MESSAGES}, headers MAP<STRING, STRING>"
OFFSET_SCHEMA = "topic STRING, topic_partition BIGINT, next_offset BIGINT"
PARTITION_KEYS = ["topic", "topic_partition"]
# Consumers read a stored `seq` back as this type, regardless of the topic backend.
WIDE_SEQ_TYPE = "DECIMAL(38)"
STORED_MESSAGE_SCHEMA = TOPIC_MESSAGES.replace("seq BIGINT", f"seq {WIDE_SEQ_TYPE}")

DEFAULT_TOPIC = "plays"
DEFAULT_PARTITIONS = 12
KAFKA_SCHEME = "kafka://"

# Retry limit and backoff for failed sends to a broker.
SEND_RETRIES = 5
RETRY_BACKOFF_MS = 500

# Matches the name of the folder written by a single `publish` call.
_PUBLICATION = re.compile(r"(?P<first_seq>\d{19})-(?P<token>.+)")

_KAFKA_LATEST = -1
_MESSAGES_PER_TASK = 500_000


class ConsumerProgress(NamedTuple):
    """Progress of a consumer that started at `positions`. `last_batch` is its latest batch size,
    and `arrivals` counts consumed messages that arrived in [`since`, `until`), in epoch seconds.
    """

    positions: DataFrame | None
    last_batch: int
    since: int
    until: int
    arrivals: int


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports one producer at a time and any number of consumers.

    With `name=None`, it reads every topic in the files. `batch_bytes_per_core` limits the batch
    size; None reads the whole backlog in one batch. `rebalance` repartitions each batch across all
    cores, for folders with too few files to reach full parallelism.
    """

    path: str
    name: str | None = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    batch_bytes_per_core: int | None = 256 * 2**20
    rebalance: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        if not Folder(spark, self.path).exists():
            return empty_table(spark, MESSAGE_SCHEMA)
        return self._load(spark.read)

    def end_positions(self, spark: SparkSession) -> DataFrame:
        """Return each partition's end offset (its highest offset plus one)."""
        next_offset = (F.max("topic_offset") + 1).alias("next_offset")
        return self.read(spark).groupBy(*PARTITION_KEYS).agg(next_offset)

    def subscribe(
        self, spark: SparkSession, positions: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages from `positions`, or from the earliest offsets if None."""
        folder = Folder(spark, self.path)
        if not folder.exists():
            folder.create()
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if self.batch_bytes_per_core:
            cores = spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", self.batch_bytes_per_core * cores
            )
        messages = self._load(reader)
        if positions is not None:
            messages = _filter_from_offsets(messages, positions)
        return repartition_to_cores(messages) if self.rebalance else messages

    def has_backlog(self, spark: SparkSession, progress: ConsumerProgress) -> bool:
        """Return whether any messages that arrived in the `progress` interval are unconsumed."""
        messages = self.read(spark)
        if progress.positions is not None:
            messages = _filter_from_offsets(messages, progress.positions)
        in_interval = unix_seconds("arrived_at").between(
            progress.since, progress.until - 1
        )
        return messages.filter(in_interval).count() > progress.arrivals

    def publish(self, messages: DataFrame, token: str) -> None:
        """Append the messages atomically. Publishing again with the same `token` is a no-op.

        Messages with the same key are ordered by offset. Offsets increase with `send_order` but
        may have gaps, so no shuffle is needed and multiple tasks can write a hot key in parallel.
        """
        folder = Folder(messages.sparkSession, self.path)
        publications = list(filter(None, map(_PUBLICATION.fullmatch, folder.names())))
        if any(publication["token"] == token for publication in publications):
            return
        first_seq = _next_seq(folder, publications)
        seq = col("send_order") + first_seq
        key = coalesce("msg_key", seq.cast("string").cast("binary"))
        rows = messages.select(
            seq.alias("seq"),
            lit(self.name or DEFAULT_TOPIC).alias("topic"),
            pmod(xxhash64(key), lit(self.partitions)).alias("topic_partition"),
            seq.alias("topic_offset"),
            current_timestamp().alias("arrived_at"),
            "msg_key",
            "msg_value",
            "headers",
        )
        (folder / f"{first_seq:019d}-{token}").write_table(
            rows.sortWithinPartitions("seq")
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        messages = reader.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return (
            messages
            if self.name is None
            else messages.filter(col("topic") == self.name)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the `spark-sql-kafka` package on the classpath."""

    brokers: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    messages_per_wave: int = 20_000_000
    messages_per_batch: int = 20_000_000

    def end_positions(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, since partitions without an offset default to latest."""
        return empty_table(spark, OFFSET_SCHEMA)

    def subscribe(
        self, spark: SparkSession, positions: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages from `positions`, or from the earliest offsets if None."""
        records = (
            spark.readStream.format("kafka")
            .options(**self.read_options(positions))
            .load()
        )
        return from_kafka_records(records)

    def has_backlog(self, spark: SparkSession, progress: ConsumerProgress) -> bool:
        """Return whether the last batch hit the limit, allowing for per-partition rounding down."""
        return progress.last_batch >= 0.9 * self.messages_per_batch

    def publish(self, messages: DataFrame, token: str) -> None:
        """Send the messages and block until the brokers have acknowledged all of them.

        Kafka only guarantees ordering per producer, so each key must be sent by one task at a
        time. Messages are therefore sent in sequential chunks, and no task holds more than one
        chunk of a hot key. Delivery is at-least-once; duplicates can be identified by the token in
        the `publication` header together with the other headers.
        """
        reader = messages.sparkSession.read.schema(messages.schema)
        num_chunks = math.ceil(messages.count() / self.messages_per_wave)
        if num_chunks <= 1:
            self._send(to_kafka_records(messages, token))
            return
        for chunk in iter_ordered_slices(messages, "send_order", num_chunks):
            self._send(to_kafka_records(reader.parquet(chunk.path), token))

    def read_options(self, positions: DataFrame | None) -> dict[str, str]:
        """Return the Kafka source options. High-volume partitions are split across tasks."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            "startingOffsets": (
                "earliest" if positions is None else self._offsets(positions)
            ),
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options. Idempotence preserves ordering across retries."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.retries": str(SEND_RETRIES),
            "kafka.retry.backoff.ms": str(RETRY_BACKOFF_MS),
            "kafka.retry.backoff.max.ms": str(RETRY_BACKOFF_MS),
            "kafka.enable.idempotence": "true",
        }

    def _offsets(self, positions: DataFrame) -> str:
        # Collects only one row per partition of this topic.
        saved_offsets = positions.filter(col("topic") == self.name).collect()
        if not saved_offsets:
            return "latest"
        offsets = dict.fromkeys(range(self.partitions), _KAFKA_LATEST)
        offsets.update((row.topic_partition, row.next_offset) for row in saved_offsets)
        return json.dumps({self.name: offsets})

    def _send(self, records: DataFrame) -> None:
        records.write.format("kafka").options(**self.write_options()).save()


Topic = FolderTopic | KafkaTopic


def open_topic(
    location: str, name: str = DEFAULT_TOPIC, num_partitions: int = DEFAULT_PARTITIONS
) -> Topic:
    """Return a KafkaTopic for `kafka://host:port[,host:port]`, or a FolderTopic otherwise."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(location.removeprefix(KAFKA_SCHEME), name, num_partitions)
    return FolderTopic(location, name, num_partitions)


def with_bigint_seq(df: DataFrame) -> DataFrame:
    """Cast `seq` and `first_seq` back to the BIGINT used by input tables and folder topics."""
    seq_columns = {"seq", "first_seq"}.intersection(df.columns)
    return df.withColumns({name: col(name).cast("bigint") for name in seq_columns})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages.

    Kafka has no ordering across partitions, so `seq` orders by broker timestamp, then partition,
    then offset. Its 38 digits encode all three in full, making it unique within a topic.
    """
    timestamp_ms = greatest(unix_millis("timestamp"), lit(0))
    seq = concat(timestamp_ms, lpad("partition", 6, "0"), lpad("offset", 19, "0"))
    header_keys = col("headers")["key"]
    headers = F.filter(
        "headers", lambda h, i: array_position(header_keys, h["key"]) == i + 1
    )
    return records.select(
        seq.cast(WIDE_SEQ_TYPE).alias("seq"),
        "topic",
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        map_from_entries(headers).cast("map<string,string>").alias("headers"),
    )


def to_kafka_records(messages: DataFrame, token: str) -> DataFrame:
    """Convert messages to Kafka sink records, partitioned by key and sorted by `send_order`."""
    null_key_salt = when(col("msg_key").isNull(), col("send_order"))
    headers = map_concat("headers", create_map(lit("publication"), lit(token)))
    return (
        messages.repartition("msg_key", null_key_salt)
        .sortWithinPartitions("send_order")
        .select(
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            map_entries(headers.cast("map<string,binary>")).alias("headers"),
        )
    )


def _next_seq(folder: Folder, publications: list[re.Match]) -> int:
    """Return a `seq` above all existing ones. The latest publication, if any, holds the maximum."""
    if not folder.exists():
        return 0
    latest, lower_bound = folder, -1
    if publications:
        latest = folder / publications[-1].string
        lower_bound = int(publications[-1]["first_seq"])
    df = folder.spark.read.schema("seq BIGINT").parquet(
        latest.path, recursiveFileLookup=True
    )
    return df.agg(greatest(F.max("seq"), lit(lower_bound)) + 1).first()[0]


def _filter_from_offsets(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep messages at or after `positions`. Unlisted partitions are newer and are read in full."""
    unread = col("next_offset").isNull() | (col("topic_offset") >= col("next_offset"))
    return (
        messages.join(positions, PARTITION_KEYS, "left")
        .filter(unread)
        .select(messages.columns)
    )
