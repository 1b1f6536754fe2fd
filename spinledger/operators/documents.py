"""Serialize dashboard results as nested JSON documents.

Each function takes one result, already limited to a few rows, and returns a single row with the
JSON string in `body` and the number of entries in `entries`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
)

from spinledger.functions.messages import to_json_with_nulls


def top_artists(top: DataFrame) -> DataFrame:
    """Serialize as `{top_artists: [{artist, plays, total_minutes}]}`."""
    artists = _collect_sorted("artist", "plays", "total_minutes")
    return top.agg(*_document_columns(size(artists), top_artists=artists))


def listening_totals(totals: DataFrame) -> DataFrame:
    """Serialize as `{total_hours, total_minutes, total_events}`."""
    return totals.select(
        *_document_columns(lit(1), **{name: col(name) for name in totals.columns})
    )


def latest_activity(activity: DataFrame) -> DataFrame:
    """Serialize as `{hourly_activity: {hour_key: plays}}`, oldest hour first."""
    hours = map_from_entries(_collect_sorted("hour_key", "plays"))
    return activity.agg(*_document_columns(size(hours), hourly_activity=hours))


def recent_events(recent: DataFrame) -> DataFrame:
    """Serialize as `{events: [{artist_name, track_name, duration_ms, event_time, platform}]}`."""
    events = _collect_sorted(
        "artist_name", "track_name", "duration_ms", "event_time", "platform"
    )
    return recent.agg(*_document_columns(size(events), events=events))


def leaderboard(entry: DataFrame) -> DataFrame:
    """Serialize as `{top5: [{artist, plays}], total}`."""
    artists = _collect_sorted("artist", "plays")
    total = coalesce(F.max("total"), lit(0))
    return entry.agg(*_document_columns(size(artists), top5=artists, total=total))


def _collect_sorted(*columns: str) -> Column:
    entries = collect_list(struct("pos", struct(*columns).alias("entry")))
    return sort_array(entries)["entry"]


def _document_columns(entry_count: Column, **fields: Column) -> list[Column]:
    body = struct(*[value.alias(name) for name, value in fields.items()])
    return [
        entry_count.cast("bigint").alias("entries"),
        to_json_with_nulls(body).alias("body"),
    ]
