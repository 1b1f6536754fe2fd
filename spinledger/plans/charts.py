"""Analytical queries over the event archive: charts, trends, timing and play durations."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators import charts, timeline
from spinledger.operators.plays import normalize_archive
from spinledger.sources.tables import play_events


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top five artists as of the end of each day."""
    return charts.leaderboard_history(play_events(spark, data_dir))


def top_tracks_and_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks and the ten most played albums."""
    return charts.top_tracks_and_albums(normalize_archive(play_events(spark, data_dir)))


def artist_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's three most played tracks and their share of the artist's plays."""
    return charts.artist_top_tracks(normalize_archive(play_events(spark, data_dir)))


def platform_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by day and platform, with subtotals and a grand total."""
    return charts.platform_rollup(normalize_archive(play_events(spark, data_dir)))


def artist_play_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an artist's plays reach three times the previous week's daily average."""
    return charts.artist_play_spikes(play_events(spark, data_dir))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's skip rate and median play duration, with its artist's skip rate."""
    return charts.track_skip_rates(play_events(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration quantiles per platform in a single pass."""
    return charts.duration_quantiles(normalize_archive(play_events(spark, data_dir)))


def play_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per hour by both play time and send time."""
    return timeline.hourly_played_and_sent_counts(
        normalize_archive(play_events(spark, data_dir))
    )


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event lateness, to help choose a watermark delay."""
    return timeline.lateness_profile(play_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day."""
    return timeline.peak_concurrency(play_events(spark, data_dir))
