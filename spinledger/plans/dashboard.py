"""Batch queries over the event archive for the dashboard and the per-minute report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinledger.functions import durations, times
from spinledger.operators import dashboard, documents, plays, timeline
from spinledger.operators.totals import to_partial_totals
from spinledger.sources.tables import play_events
from spinledger.toolkit.scratch import materialize


def artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's play count, listening time and first sequence number."""
    return dashboard.artist_totals(_load_events(spark, data_dir))


def artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's play count and first sequence number, without reading durations."""
    return artist_totals(spark, data_dir).select("artist_name", "plays", "first_seq")


def artist_duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's listening time in milliseconds."""
    return artist_totals(spark, data_dir).select("artist_name", "total_ms")


def duration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's listening time in milliseconds, minutes and hours."""
    total_ms = col("total_ms")
    return artist_totals(spark, data_dir).select(
        "artist_name",
        total_ms,
        durations.to_minutes(total_ms).alias("total_minutes"),
        durations.to_hours(total_ms).alias("total_hours"),
    )


def top_artists(
    spark: SparkSession, data_dir: str, limit: int = dashboard.TOP_ARTISTS
) -> DataFrame:
    """Return the most played artists and minutes played. A limit of -k excludes the last k."""
    return dashboard.top_artists(artist_totals(spark, data_dir), limit)


def listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total listening time in hours and minutes, and the event count."""
    return dashboard.listening_totals(to_partial_totals(_load_events(spark, data_dir)))


def leaderboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists and the total play count across all artists."""
    return dashboard.leaderboard(artist_totals(spark, data_dir))


def timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and hour key of each event with a parseable event time."""
    hour = times.hour_key(times.epoch_hour(col("event_ts"))).alias("hour_key")
    return plays.parse_event_times(_load_events(spark, data_dir)).select(
        "seq", "event_ts", hour
    )


def hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's play and send hour keys, or null where the time cannot be parsed."""
    hour_cols = [
        times.hour_key(times.epoch_hour(times.parse_moment(col(time_col)))).alias(name)
        for name, time_col in (
            ("played_hour", "play_time"),
            ("sent_hour", "event_time"),
        )
    ]
    return _load_events(spark, data_dir).select("seq", *hour_cols)


def hourly_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per calendar hour, omitting hours with no plays."""
    return dashboard.hourly_counts(_load_events(spark, data_dir))


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts for the latest 24 non-empty hours, oldest first."""
    return dashboard.latest_activity(hourly_play_counts(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 50 events to arrive, newest first."""
    return dashboard.recent_events(_load_events(spark, data_dir))


def result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the five dashboard results as nested JSON documents."""
    totals = materialize(artist_totals(spark, data_dir))
    rendered = {
        "top_artists": documents.top_artists(dashboard.top_artists(totals)),
        "listening_totals": documents.listening_totals(
            dashboard.listening_totals(totals)
        ),
        "latest_activity": documents.latest_activity(latest_activity(spark, data_dir)),
        "recent_events": documents.recent_events(recent_events(spark, data_dir)),
        "leaderboard_snapshot": documents.leaderboard(dashboard.leaderboard(totals)),
    }
    document_dfs = [
        df.select(lit(name).alias("document"), "*") for name, df in rendered.items()
    ]
    return reduce(DataFrame.unionByName, document_dfs)


def tumbling_artist_duration(
    spark: SparkSession, data_dir: str, window_seconds: int = timeline.WINDOW_SECONDS
) -> DataFrame:
    """Sum listening time per artist over tumbling event-time windows (one minute by default)."""
    events = plays.parse_event_times(_load_events(spark, data_dir))
    return timeline.window_totals(events, "event_ts", window_seconds)


def report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a report line for each artist and one-minute window in the archive."""
    line = durations.report_line(col("artist_name"), col("total_ms")).alias(
        "report_line"
    )
    return tumbling_artist_duration(spark, data_dir).select(
        "window_start", "artist_name", line
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays.normalize_archive(play_events(spark, data_dir))
