"""Dashboard metrics, shared by archive queries and streaming jobs.

All metrics derive from three summaries of the events: totals per artist, counts per hour and the
most recent events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number

from spinledger.functions.durations import to_hours, to_minutes
from spinledger.functions.times import hour_key, epoch_hour
from spinledger.operators.decode import EVENT_COLUMNS
from spinledger.operators.plays import parse_event_times
from spinledger.operators.totals import (
    top_members_with_total,
    most_played_order,
    totals_by,
    with_group_totals,
)
from spinledger.toolkit.ranking import top_rows

# Number of entries in each dashboard list.
TOP_ARTISTS = 10
ACTIVITY_HOURS = 24
RECENT_EVENTS = 50
LEADERBOARD_ARTISTS = 5


def artist_totals(events: DataFrame) -> DataFrame:
    """Aggregate plays, milliseconds and first `seq` per artist, including null and empty names."""
    return totals_by(events, "artist_name")


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count plays per wall-clock hour, omitting empty hours and events without a valid time."""
    return (
        parse_event_times(events)
        .groupBy(epoch_hour(col("event_ts")).alias("hour"))
        .agg(count("*").alias("plays"))
        .select(hour_key(col("hour")).alias("hour_key"), "plays")
    )


def listening_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum `totals` into one row of hours, minutes and events, with zeros for empty input."""
    total_ms = coalesce(F.sum("total_ms"), lit(0))
    return totals.agg(
        to_hours(total_ms).alias("total_hours"),
        to_minutes(total_ms).alias("total_minutes"),
        coalesce(F.sum("plays"), lit(0)).alias("total_events"),
        *extra_aggs,
    )


def top_artists(totals: DataFrame, limit: int = TOP_ARTISTS) -> DataFrame:
    """Return the most played artists and their total minutes.

    A `limit` of 0 returns no rows, and -k returns all but the last k.
    """
    return top_rows(totals, most_played_order(), limit).select(
        "pos",
        col("artist_name").alias("artist"),
        "plays",
        to_minutes(col("total_ms")).alias("total_minutes"),
    )


def latest_activity(hourly: DataFrame, hours: int = ACTIVITY_HOURS) -> DataFrame:
    """Return the latest hours that have plays, oldest first.

    Gaps are not filled, and the result does not depend on the current time.
    """
    position = row_number().over(Window.orderBy("hour_key")).cast("bigint")
    latest = hourly.orderBy(desc("hour_key")).limit(hours)
    return latest.select(position.alias("pos"), "hour_key", "plays")


def recent_events(events: DataFrame, limit: int = RECENT_EVENTS) -> DataFrame:
    """Return the latest events, newest first, by arrival order (`seq`) rather than event time."""
    latest = top_rows(events.select(*EVENT_COLUMNS), [desc("seq")], limit)
    return latest.select("pos", *EVENT_COLUMNS)


def leaderboard(totals: DataFrame, limit: int = LEADERBOARD_ARTISTS) -> DataFrame:
    """Return the most played artists, with the total plays across all artists on each row."""
    counts = with_group_totals(totals, [], "artist_name")
    return format_leaderboard(top_members_with_total(counts, [], limit))


def format_leaderboard(ranked_artists: DataFrame) -> DataFrame:
    """Project ranked artists to the dashboard's leaderboard schema."""
    return ranked_artists.select(
        "total", "pos", col("artist_name").alias("artist"), "plays"
    )
