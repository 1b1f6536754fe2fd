"""Time-based metrics: tumbling windows, hourly play and send counts, lateness and concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    unix_micros,
    when,
    window,
)

from spinledger.functions.aggregates import first_by, sum_where
from spinledger.functions.times import (
    DAY_US,
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    epoch_micros,
    hour_key,
    epoch_hour,
    micros_to_timestamp,
    parse_moment,
)
from spinledger.toolkit.columns import with_computed, with_computed_non_null
from spinledger.toolkit.ordered import with_quantile_blocks, with_running_aggregate
from spinledger.toolkit.scratch import materialize

WINDOW_SECONDS = 60

# Inclusive upper bound of each lateness band. Anything above the last bound is "later".
LATENESS_BANDS = {
    "in_order": 0,
    "within_2s": 2 * SECOND_US,
    "within_1m": MINUTE_US,
    "within_1h": HOUR_US,
    "within_1d": DAY_US,
}

# Duration cap to prevent end time overflow. No play starts after year 9999, so no overlap is lost.
_TEN_THOUSAND_YEARS_MS = 10_000 * 366 * DAY_US // 1000


def window_totals(
    plays: DataFrame, time_col: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Sum `duration_ms` per artist over end-exclusive tumbling windows on `time_col`."""
    return (
        plays.groupBy(window(time_col, f"{seconds} seconds"), "artist_name")
        .agg(F.sum("duration_ms").alias("total_ms"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "artist_name",
            "total_ms",
        )
    )


def hourly_played_and_sent_counts(events: DataFrame) -> DataFrame:
    """Count the events played, sent, and both played and sent in each hour."""
    hour_pair_counts = events.groupBy(
        epoch_hour(parse_moment(col("play_time"))).alias("played_in"),
        epoch_hour(parse_moment(col("event_time"))).alias("sent_in"),
    ).count()
    hour = col("hour")
    played_in_hour = col("played_in") == hour
    sent_in_hour = col("sent_in") == hour
    return (
        hour_pair_counts.withColumn(
            "hour", explode(array_distinct(array("played_in", "sent_in")))
        )
        .filter(hour.isNotNull())
        .groupBy(hour)
        .agg(
            hour_key(hour).alias("hour_key"),
            sum_where("count", played_in_hour).alias("played"),
            sum_where("count", sent_in_hour).alias("sent"),
            sum_where("count", played_in_hour & sent_in_hour).alias("same_hour"),
        )
        .drop("hour")
    )


def lateness_profile(archive: DataFrame) -> DataFrame:
    """Count events per lateness band, measured against the maximum send time seen so far.

    Events without a valid send time are `untimed`. Events with a send time after their arrival are
    `future`, and are excluded from the running maximum so subsequent events do not appear late.
    """
    sent_us = col("sent_us")
    events = with_computed(
        archive, "sent_us", epoch_micros(parse_moment(col("event_time")))
    )
    events = events.select(
        "seq",
        sent_us.isNull().alias("untimed"),
        when(sent_us <= unix_micros("arrived_at"), sent_us).alias("sent_us"),
    )
    events = with_quantile_blocks(materialize(events), "seq")
    band = when(col("untimed"), "untimed").when(sent_us.isNull(), "future")
    for name, max_lateness_us in LATENESS_BANDS.items():
        band = band.when(col("running") - sent_us <= max_lateness_us, name)
    return (
        with_running_aggregate(events, F.max, "sent_us", "seq")
        .groupBy(band.otherwise("later").alias("band"))
        .agg(count("*").alias("event_count"))
        .withColumn(
            "share",
            col("event_count") / F.sum("event_count").over(Window.partitionBy()),
        )
    )


def peak_concurrency(archive: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays per date and the time it was first reached.

    Uses a sweep line: a running sum of +1 at each start and -1 at each end. The cost is therefore
    independent of play duration and overlap.
    """
    plays = with_computed_non_null(
        archive.filter(col("duration_ms") > 0),
        "start_us",
        epoch_micros(parse_moment(col("play_time"))),
    )
    end_us = col("start_us") + least("duration_ms", lit(_TEN_THOUSAND_YEARS_MS)) * 1000
    deltas = materialize(
        plays.select(posexplode(array("start_us", end_us)).alias("is_end", "at_us"))
        .groupBy("at_us")
        .agg(
            F.sum(1 - col("is_end")).alias("started"),
            F.sum(1 - 2 * col("is_end")).alias("change"),
        )
    )
    return (
        with_running_aggregate(
            with_quantile_blocks(deltas, "at_us"), F.sum, "change", "at_us"
        )
        .filter(col("started") > 0)
        .groupBy(micros_to_timestamp(col("at_us")).cast("date").alias("play_date"))
        .agg(
            F.sum("started").alias("plays_started"),
            F.max("running").alias("peak_plays"),
            micros_to_timestamp(first_by("at_us", -col("running"), "at_us")).alias(
                "peak_at"
            ),
        )
    )
