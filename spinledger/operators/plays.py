"""Normalize archived play events and listening history exports for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from spinledger.functions.durations import parse_duration
from spinledger.functions.text import UNKNOWN, name_or_unknown, non_empty
from spinledger.functions.times import parse_moment
from spinledger.toolkit.columns import with_computed_non_null


def normalize_archive(archive: DataFrame) -> DataFrame:
    """Fill missing archive values with the defaults used by the statistics.

    A null duration becomes 0, and a null or empty `event_time` falls back to `play_time`.
    """
    return archive.withColumns(
        {
            "duration_ms": coalesce("duration_ms", lit(0)),
            "event_time": coalesce(non_empty(col("event_time")), "play_time"),
        }
    )


def parse_event_times(events: DataFrame) -> DataFrame:
    """Parse the ISO `event_time` into a wall-clock `event_ts`, dropping unparseable rows."""
    return with_computed_non_null(events, "event_ts", parse_moment(col("event_time")))


def parse_listener_plays(history_rows: DataFrame) -> DataFrame:
    """Parse export rows into typed plays, keeping those with a listener, valid time and duration.

    Duplicates are preserved, and null or empty names become `Unknown`.
    """
    plays = history_rows.filter(col("listener_id").isNotNull())
    plays = with_computed_non_null(plays, "played_at", parse_moment(col("ts")))
    plays = with_computed_non_null(
        plays, "duration_ms", parse_duration(col("ms_played"))
    )
    return plays.select(
        "listener_id",
        "played_at",
        name_or_unknown(col("master_metadata_album_artist_name")).alias("artist_name"),
        name_or_unknown(col("master_metadata_track_name")).alias("track_name"),
        "duration_ms",
        "platform",
    )


def filter_known_artists(plays: DataFrame) -> DataFrame:
    """Drop plays whose artist is `Unknown`, a placeholder shared by many unrelated artists."""
    return plays.filter(col("artist_name") != UNKNOWN)
