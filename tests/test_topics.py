"""Tests for FolderTopic and KafkaTopic. Kafka tests check connector inputs without a broker."""

import json
from collections import defaultdict
from datetime import timedelta

from spinledger.sources import topics
from spinledger.sources.topics import FolderTopic, KafkaTopic, ConsumerProgress
from spinledger.streaming.statistics import ListeningStats
from tests import samples
from tests.samples import NOON
from tests.support import collect_sorted_rows


def outgoing(spark, start, count):
    """Return shuffled, numbered messages. A third share a hot key and some have a null key."""
    return (
        spark.range(count)
        .repartition(4)
        .selectExpr(
            "binary(if(id % 3 = 0, 'hot', string(nullif(id % 7, 0)))) msg_key",
            f"binary(string(id + {start})) msg_value",
            "map('row_no', string(id)) headers",
            "id send_order",
        )
    )


def test_open_topic_resolves_kafka_urls_and_folder_paths():
    assert topics.open_topic("kafka://a:1,b:2", "t") == KafkaTopic("a:1,b:2", "t")
    assert topics.open_topic("/shared/topic", "t") == FolderTopic("/shared/topic", "t")


def test_folder_topic_partitions_by_key_and_preserves_order(spark, folder):
    topic = FolderTopic((folder / "topic").path)
    assert topic.read(spark).isEmpty()
    for start, count, token in [
        (0, 60, "z"),
        (0, 60, "z"),
        (60, 0, "empty"),
        (60, 40, "a"),
    ]:
        topic.publish(outgoing(spark, start, count), token)

    messages = topic.read(spark).orderBy("topic_offset").collect()
    assert [int(message.msg_value) for message in messages] == list(range(100))
    partitions_by_key = defaultdict(set)
    for message in messages:
        partitions_by_key[message.msg_key].add(message.topic_partition)
    assert len(partitions_by_key.pop(None)) > 1
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert FolderTopic(topic.path, "another").read(spark).isEmpty()


def test_publish_continues_sequence_after_existing_messages(spark, folder):
    existing_df = samples.make_dataframe(
        spark, "topic_messages", [samples.make_message(70, {})]
    )
    (folder / "stored").write_table(existing_df)
    topic = FolderTopic(folder.path)
    for token in ("first", "second"):
        topic.publish(outgoing(spark, 0, 1), token)
    assert collect_sorted_rows(topic.read(spark), "seq") == [(70,), (71,), (72,)]


def test_kafka_producer_uses_five_retries_with_500ms_backoff():
    options = KafkaTopic("broker:9092", "t").write_options()
    assert (options["kafka.retries"], options["kafka.retry.backoff.ms"]) == ("5", "500")
    assert (options["kafka.bootstrap.servers"], options["topic"]) == (
        "broker:9092",
        "t",
    )


def test_kafka_starts_from_saved_offsets_or_falls_back_to_latest(spark):
    topic = KafkaTopic("broker:9092", "t", partitions=3)
    saved_offsets_df = spark.createDataFrame(
        [("t", 1, 40), ("other", 0, 7)], topics.OFFSET_SCHEMA
    )
    assert topic.read_options(None)["startingOffsets"] == "earliest"
    assert topic.read_options(topic.end_positions(spark))["startingOffsets"] == "latest"
    offsets = json.loads(topic.read_options(saved_offsets_df)["startingOffsets"])
    assert offsets == {"t": {"0": -1, "1": 40, "2": -1}}


def test_kafka_publishes_bounded_batches_preserving_per_key_order(spark, monkeypatch):
    batches = []
    monkeypatch.setattr(
        KafkaTopic, "_send", lambda self, df: batches.append(df.collect())
    )
    KafkaTopic("broker:9092", messages_per_wave=100).publish(
        outgoing(spark, 0, 300), "first"
    )

    assert (
        len(batches) == 3
        and max(map(len, batches)) <= 125
        and sum(map(len, batches)) == 300
    )
    values_by_key = defaultdict(list)
    for record in (record for batch in batches for record in batch if record.key):
        values_by_key[record.key].append(int(record.value))
        assert dict(record.headers) == {"row_no": record.value, "publication": b"first"}
    assert all(values == sorted(values) for values in values_by_key.values())


def test_converts_kafka_records_to_messages_in_arrival_order(spark):
    later_timestamp = NOON + timedelta(milliseconds=1)
    records_df = spark.createDataFrame(
        [
            (b"k", b"third", "t", 0, 3, later_timestamp, None),
            (None, b"second", "t", 5, 901, NOON, []),
            (b"k", b"first", "t", 5, 900, NOON, [("row_no", b"1"), ("row_no", b"2")]),
        ],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, headers ARRAY<STRUCT<key: STRING, value: BINARY>>",
    )
    messages_df = topics.from_kafka_records(records_df)
    assert (
        messages_df.dtypes[1:]
        == spark.createDataFrame([], topics.MESSAGE_SCHEMA).dtypes[1:]
    )
    sorted_messages = messages_df.orderBy("seq").collect()
    assert [message.msg_value for message in sorted_messages] == [
        b"first",
        b"second",
        b"third",
    ]
    assert sorted_messages[0].headers == {"row_no": "1"}


def test_consumer_breaks_kafka_timestamp_ties_by_partition_and_offset(spark, folder):
    offsets = [0, 118_115, 118_116, 2**21 - 1, 2**21, 2**21 + 118_115, 2**63 - 1]
    partition_offsets = [
        (partition, offset) for partition in (0, 1, 999_999) for offset in offsets
    ]
    records_df = spark.createDataFrame(
        partition_offsets, "partition INT, offset BIGINT"
    ).selectExpr(
        "*",
        "'t' AS topic",
        "timestamp_millis(1711929600123) AS timestamp",
        "binary(NULL) AS key",
        "binary(to_json(map('artist_name', partition || ' ' || offset))) AS value",
        "CAST(NULL AS ARRAY<STRUCT<key: STRING, value: BINARY>>) AS headers",
    )
    job = ListeningStats(folder)
    for batch_id, batch_df in enumerate(
        [records_df.filter("partition = 1"), records_df.filter("partition != 1")]
    ):
        job.process(job.prepare(topics.from_kafka_records(batch_df)), batch_id)

    artist_names = [f"{partition} {offset}" for partition, offset in partition_offsets]
    results = job.results()
    assert [
        name for _, name in collect_sorted_rows(results["recent"], "pos", "artist_name")
    ] == artist_names[::-1]
    assert [
        name for _, name in collect_sorted_rows(results["top_artists"], "pos", "artist")
    ] == artist_names[:10]


def test_kafka_backlog_is_read_in_bounded_batches(spark):
    topic = KafkaTopic("broker:9092", messages_per_batch=1000)
    assert topic.read_options(None)["maxOffsetsPerTrigger"] == "1000"
    assert topic.has_backlog(spark, ConsumerProgress(None, 992, 0, 60, 0))
    assert not topic.has_backlog(spark, ConsumerProgress(None, 500, 0, 60, 0))
