"""Queries over the stored topic: per-consumer message parsing and topic health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    count,
    lit,
    map_keys,
    sort_array,
)

from spinledger.operators import decode, topic_health
from spinledger.sources.tables import offset_commits, topic_messages
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import materialize


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize messages in either naming scheme to the five-field events all statistics use."""
    return decode.normalize_events(_load_repartitioned_messages(spark, data_dir))


def artist_duration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the artist and duration from each message that the window report can parse."""
    return decode.artist_duration_pairs(_load_repartitioned_messages(spark, data_dir))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that the window report keeps or drops, by topic and reject reason."""
    outcome = coalesce("reject_reason", lit("kept")).alias("outcome")
    parsed = decode.with_artist_duration(_load_repartitioned_messages(spark, data_dir))
    return parsed.groupBy("topic", outcome).agg(count("*").alias("messages"))


def event_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's top-level field names, or the reason it is not a JSON object."""
    parsed = decode.with_object(
        _load_repartitioned_messages(spark, data_dir), "MAP<STRING, STRING>"
    )
    field_names = array_join(sort_array(array_distinct(map_keys("object"))), ",")
    return parsed.select(
        "seq",
        field_names.alias("field_names"),
        decode.unreadable_reason().alias("reject_reason"),
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine the raw messages that either consumer rejects and return the reject reasons."""
    rejected = topic_health.rejected_messages(
        _load_repartitioned_messages(spark, data_dir)
    )
    return materialize(rejected, destination).drop("arrived_at", "msg_key", "msg_value")


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, to detect schema drift early."""
    return topic_health.profile_json_fields(
        _load_repartitioned_messages(spark, data_dir)
    )


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the statistics with the window report and return per-artist discrepancies."""
    return topic_health.reconcile_consumers(
        _load_repartitioned_messages(spark, data_dir)
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the partition skew from keying by artist and find each partition's hottest key."""
    return topic_health.partition_skew(topic_messages(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per topic and minute, with peak and five-minute rates."""
    return topic_health.throughput(topic_messages(spark, data_dir))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly send-to-arrival latency against the two-second target."""
    return topic_health.delivery_latency(_load_repartitioned_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag and how much of it is past the retention period."""
    return topic_health.consumer_lag(
        topic_messages(spark, data_dir), offset_commits(spark, data_dir)
    )


def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect message gaps of over five minutes per topic and measure the burst after each."""
    return topic_health.detect_outages(topic_messages(spark, data_dir))


def _load_repartitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(topic_messages(spark, data_dir))
