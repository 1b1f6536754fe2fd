"""Listener behaviour queries over the bulk export of listening histories."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators import audience, charts, listeners, sessions
from spinledger.operators.plays import parse_listener_plays
from spinledger.sources.tables import history_rows
from spinledger.toolkit.scratch import materialize


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten artists, with the previous week's rank and weeks on the chart."""
    return charts.weekly_artist_chart(_load_plays(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening activity into a grid of weekday by hour of day."""
    return listeners.weekday_hour_profile(_load_plays(spark, data_dir))


def listener_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists for each listener."""
    return listeners.top_artists_per_listener(_load_plays(spark, data_dir))


def listener_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's year: listening time, variety, top artist and busiest day."""
    return listeners.year_summary(_load_plays(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's history, splitting where plays start over 30 minutes apart."""
    return sessions.sessionize(_load_plays(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listener's longest streak of consecutive listening days."""
    return listeners.streaks(_load_plays(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listener retention, with cohorts defined by month of first play."""
    return listeners.retention(_load_plays(spark, data_dir))


def artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's new listeners per month and how many return within 30 days."""
    return listeners.artist_discovery(_load_plays(spark, data_dir))


def artist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist-to-artist transition counts and probabilities from consecutive plays."""
    return sessions.artist_transitions(_load_plays(spark, data_dir))


def approx_artist_audience(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Estimate each artist's monthly and overall distinct listeners from stored monthly sketches."""
    sketches = materialize(
        audience.build_monthly_sketches(_load_plays(spark, data_dir)), destination
    )
    return audience.audience_by_period(sketches)


def _load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listener_plays(history_rows(spark, data_dir))
