"""Topic health metrics: message quality, load distribution and consumer lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    make_valid_utf8,
    map_entries,
    map_keys,
    pmod,
    posexplode_outer,
    reverse,
    shiftright,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from spinledger.functions.aggregates import first_by, sum_where
from spinledger.functions.json_fields import json_type
from spinledger.functions.times import (
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    epoch_micros,
    parse_moment,
    utc_floor,
)
from spinledger.operators import decode
from spinledger.session import fallback_settings
from spinledger.sources.topics import PARTITION_KEYS
from spinledger.toolkit.columns import with_computed_non_null
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.ordered import (
    BLOCK,
    exact_percentile,
    magnitude_block,
    with_running_aggregate,
)
from spinledger.toolkit.scratch import materialize, materialize_and_measure

LATENCY_GOAL_US = 2 * SECOND_US
RETENTION_HOURS = 24
OUTAGE_MINUTES = 5

_OFFSET_BITS_PER_BLOCK = 12


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages rejected by either consumer, with each one's rejection reason."""
    return (
        decode.with_stats_and_window_fields(messages)
        .filter(col("stats_ms").isNull() | col("window_ms").isNull())
        .select(
            *messages.columns,
            decode.value_bytes().alias("value_bytes"),
            "stats_reason",
            "window_reason",
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level field and JSON type, including its share of all JSON objects."""
    objects = decode.filter_json_objects(
        decode.with_object(messages, "MAP<STRING, VARIANT>")
    )
    names = map_keys("object")
    entries = map_entries("object")
    deduplicated_entries = F.filter(
        entries,
        lambda entry, i: array_position(reverse(names), entry["key"])
        == size(names) - i,
    )
    has_duplicate_keys = size(array_distinct(names)) < size(names)
    fields = objects.select(
        "seq",
        posexplode_outer(
            when(has_duplicate_keys, deduplicated_entries).otherwise(entries)
        ),
    )
    # Every object, even `{}`, has exactly one first row, so the same pass can count the objects.
    field_stats = fields.groupBy(
        col("col.key").alias("field_name"), json_type("col.value").alias("json_type")
    ).agg(
        count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count_if(coalesce("pos", lit(0)) == 0).alias("openings"),
    )
    with fallback_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        field_stats = materialize(field_stats)
    object_count = field_stats.select(F.sum("openings")).scalar()
    return (
        field_stats.filter(col("field_name").isNotNull())
        .withColumn("share", col("messages") / object_count)
        .drop("openings")
    )


def reconcile_consumers(messages: DataFrame) -> DataFrame:
    """Return artists whose plays or duration differ between the stats and window consumers."""
    consumer_totals = (
        decode.with_stats_and_window_fields(messages)
        .groupBy("stats_artist", "window_artist")
        .agg(
            count("stats_ms").alias("stats_plays"),
            F.sum("stats_ms").alias("stats_ms"),
            count("window_ms").alias("window_plays"),
            F.sum("window_ms").alias("window_ms"),
        )
    )
    exploded_artist = explode(array_distinct(array("stats_artist", "window_artist")))
    is_stats_artist = col("stats_artist").eqNullSafe(col("artist_name"))
    is_window_artist = col("window_artist").eqNullSafe(col("artist_name"))
    return (
        consumer_totals.withColumn("artist_name", exploded_artist)
        .groupBy("artist_name")
        .agg(
            sum_where("stats_plays", is_stats_artist).alias("stats_plays"),
            sum_where("stats_ms", is_stats_artist).alias("stats_ms"),
            sum_where("window_plays", is_window_artist).alias("window_plays"),
            sum_where("window_ms", is_window_artist).alias("window_ms"),
        )
        .withColumn("diff_ms", col("stats_ms") - col("window_ms"))
        .filter((col("diff_ms") != 0) | (col("stats_plays") != col("window_plays")))
    )


def archive_summary(archive: DataFrame) -> DataFrame:
    """Summarize a raw message archive by arrival date and partition."""
    return archive.groupBy("arrival_date", *PARTITION_KEYS).agg(
        count("*").alias("messages"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.sum(decode.value_bytes()).alias("value_bytes"),
        count_if(col("msg_value").isNull()).alias("null_values"),
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's share of topic messages, key counts and most frequent key."""
    key = col("msg_key")
    per_key = messages.groupBy(*PARTITION_KEYS, key).agg(
        count("*").alias("key_messages"), F.min("seq").alias("first_seq")
    )
    keyed_message_count = when(key.isNotNull(), col("key_messages")).otherwise(0)
    per_partition = per_key.groupBy(*PARTITION_KEYS).agg(
        F.sum("key_messages").alias("messages"),
        sum_where("key_messages", key.isNull()).alias("null_keys"),
        count(key).alias("distinct_keys"),
        first_by("msg_key", -keyed_message_count, "first_seq").alias("top_key"),
        F.max(keyed_message_count).alias("top_key_messages"),
    )
    topic_message_count = F.sum("messages").over(Window.partitionBy("topic"))
    return per_partition.select(
        *PARTITION_KEYS,
        "messages",
        (col("messages") / topic_message_count).alias("topic_share"),
        "null_keys",
        "distinct_keys",
        make_valid_utf8(col("top_key").cast("string")).alias("top_key"),
        "top_key_messages",
    )


def throughput(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per topic and minute, with per-second peak and five-minute rate."""
    per_second = messages.groupBy(
        "topic", utc_floor(col("arrived_at"), SECOND_US).alias("second_start")
    ).agg(
        count("*").alias("in_second"), F.sum(decode.value_bytes()).alias("value_bytes")
    )
    per_minute = per_second.groupBy(
        "topic", utc_floor(col("second_start"), MINUTE_US).alias("minute_start")
    ).agg(
        F.sum("in_second").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("in_second").alias("peak_per_second"),
    )
    five_minute_window = (
        Window.partitionBy("topic")
        .orderBy(unix_seconds("minute_start"))
        .rangeBetween(-240, 0)
    )
    return per_minute.withColumn(
        "rate_5m", F.sum("messages").over(five_minute_window) / 300
    )


def delivery_latency(messages: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and counts against the latency goal per arrival hour.

    Negative latency indicates clock skew. It counts as `early` and is excluded from percentiles.
    """
    sent_at = parse_moment(decode.field("event_time").text())
    delays = with_computed_non_null(
        decode.with_fields(messages, ["event_time"]),
        "delay_us",
        unix_micros("arrived_at") - epoch_micros(sent_at),
    )
    delay = col("delay_us")
    counts = materialize(
        delays.groupBy(
            utc_floor(col("arrived_at"), HOUR_US).alias("hour_start"),
            greatest(delay, lit(-1)).alias("delay_us"),
        ).agg(count("*").alias("measured"), count_if(delay >= 0).alias("plausible"))
    ).withColumn(BLOCK, magnitude_block(delay))
    return (
        with_running_aggregate(counts, F.sum, "plausible", "delay_us", ["hour_start"])
        .groupBy("hour_start")
        .agg(
            F.sum("measured").alias("measured"),
            sum_where("measured", delay < 0).alias("early"),
            sum_where("plausible", delay < LATENCY_GOAL_US).alias("under_2s"),
            exact_percentile("delay_us", 50).alias("p50_us"),
            exact_percentile("delay_us", 99).alias("p99_us"),
            exact_percentile("delay_us", 100).alias("max_us"),
        )
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per group and partition, even if it is a rewind."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", *PARTITION_KEYS).agg(
        latest_offset.alias("next_offset")
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Count pending messages, and those past retention, per consumer group and partition.

    A group without a commit would start at the latest offset, so it has no lag.
    Messages are pre-aggregated into offset blocks. Individual offsets are compared only in the
    block containing the committed offset, so no task processes more than one block of a partition.
    """
    offsets = materialize(latest_committed_offsets(commits))
    partitions, metrics = materialize_and_measure(
        messages.groupBy(*PARTITION_KEYS).agg(
            F.max(unix_micros("arrived_at")).alias("newest")
        ),
        now_us=coalesce(F.max("newest"), lit(0)),
    )
    is_overdue = (
        unix_micros("arrived_at") < metrics["now_us"] - retention_hours * HOUR_US
    )
    per_message = messages.select(
        *PARTITION_KEYS,
        shiftright("topic_offset", _OFFSET_BITS_PER_BLOCK).alias(BLOCK),
        "topic_offset",
        lit(1).alias("pending"),
        col("arrived_at").alias("oldest_pending_at"),
        is_overdue.cast("int").alias("overdue"),
    )
    lag_aggs = [
        agg_func(name).alias(name)
        for agg_func, name in (
            (F.sum, "pending"),
            (F.min, "oldest_pending_at"),
            (F.sum, "overdue"),
        )
    ]
    committed_block = shiftright("next_offset", _OFFSET_BITS_PER_BLOCK)
    block_keys = [*PARTITION_KEYS, BLOCK]
    keys = ["consumer_group", *PARTITION_KEYS]
    boundary_rows = lookup_join(
        per_message, offsets.withColumn(BLOCK, committed_block), block_keys, "inner"
    )
    block_totals = lookup_join(
        per_message.groupBy(block_keys).agg(*lag_aggs), offsets, PARTITION_KEYS, "inner"
    )
    pending = (
        boundary_rows.filter(col("topic_offset") >= col("next_offset"))
        .drop("topic_offset")
        .unionByName(block_totals.filter(col(BLOCK) > committed_block))
        .groupBy(*keys)
        .agg(*lag_aggs)
    )
    # Cross join consumer groups with partitions. Neither side grows with message volume.
    return (
        offsets.select("consumer_group")
        .distinct()
        .join(partitions.select(PARTITION_KEYS))
        .join(offsets, keys, "left")
        .join(pending, keys, "left")
        .fillna({"pending": 0, "overdue": 0})
    )


def detect_outages(
    messages: DataFrame, threshold_minutes: int = OUTAGE_MINUTES
) -> DataFrame:
    """Find gaps in each topic longer than `threshold_minutes`, with the traffic before and after.

    Such a gap cannot fit inside a period of that length, so each period is pre-aggregated to its
    first and last arrival. `resumed_at` is null for a gap still open at the end of the input.
    """
    threshold_us = threshold_minutes * MINUTE_US
    arrival_us = col("at")
    period = (arrival_us - pmod(arrival_us, threshold_us)).alias("period")
    arrivals = messages.select("topic", unix_micros("arrived_at").alias("at")).select(
        "*", period
    )
    periods, metrics = materialize_and_measure(
        arrivals.groupBy("topic", "period").agg(
            F.min(arrival_us).alias("first"), F.max(arrival_us).alias("start")
        ),
        end=coalesce(F.max("start"), lit(0)),
    )
    gap_start = col("start")
    gap_end = col("resumed")
    next_arrival = lead("first").over(Window.partitionBy("topic").orderBy("period"))
    gap_us = coalesce(gap_end, lit(metrics["end"])) - gap_start
    outages = materialize(
        periods.select("topic", gap_start, next_arrival.alias("resumed"))
        .filter(gap_us > threshold_us)
        .withColumn("silent_us", gap_us)
    )
    bounds = explode(
        array(gap_start - threshold_us, gap_start, gap_end, gap_end + threshold_us)
    )
    adjacent_periods = outages.withColumn("at", bounds).select(*outages.columns, period)
    return (
        lookup_join(arrivals, adjacent_periods, ["topic", "period"], "inner")
        .groupBy(
            "topic",
            timestamp_micros(gap_start).alias("silent_from"),
            timestamp_micros(gap_end).alias("resumed_at"),
            "silent_us",
        )
        .agg(
            count_if((gap_start - arrival_us).between(0, threshold_us - 1)).alias(
                "messages_before"
            ),
            count_if((arrival_us - gap_end).between(0, threshold_us - 1)).alias(
                "messages_after"
            ),
        )
    )
