"""Listener behaviour metrics, computed from the output of `parse_listener_plays`.

A single shared account can heavily skew the data. Every job therefore aggregates before applying a
window partitioned by listener, and only over rows bounded by the number of dates or for a top-k.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    hour,
    lag,
    lead,
    month,
    trunc,
    unix_date,
    weekday,
    year,
)

from spinledger.functions.aggregates import first_by
from spinledger.functions.durations import to_minutes
from spinledger.operators.dashboard import TOP_ARTISTS
from spinledger.operators.plays import filter_known_artists
from spinledger.toolkit.ranking import top_rows_per_group
from spinledger.toolkit.scratch import materialize

RETURN_DAYS = 30


def weekday_hour_profile(plays: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and duration for all 168 hours of the week (Monday=1, Sunday=7)."""
    counts = plays.groupBy(
        (weekday(_play_date()) + 1).alias("day_of_week"),
        hour("played_at").alias("hour_of_day"),
    ).agg(
        count("*").alias("plays"),
        count_distinct("listener_id").alias("listeners"),
        F.sum("duration_ms").alias("total_ms"),
    )
    week_hours = plays.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1) AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    return week_hours.join(counts, week_hours.columns, "left").fillna(0)


def top_artists_per_listener(plays: DataFrame, limit: int = TOP_ARTISTS) -> DataFrame:
    """Return each listener's most played artists, breaking ties by earliest play, then name."""
    totals = plays.groupBy("listener_id", col("artist_name").alias("artist")).agg(
        count("*").alias("plays"),
        F.sum("duration_ms").alias("total_ms"),
        F.min("played_at").alias("first_played_at"),
    )
    order = [desc("plays"), "first_played_at", "artist"]
    minutes = to_minutes(col("total_ms")).alias("total_minutes")
    return top_rows_per_group(totals, ["listener_id"], order, limit).select(
        "listener_id", "pos", "artist", "plays", minutes
    )


def year_summary(plays: DataFrame) -> DataFrame:
    """Return listening time, distinct counts, top artist and busiest date per listener and year."""
    keys = ["listener_id", "play_year"]
    track_keys = ["artist_name", "track_name"]
    # Grouping sets compute the per-date and per-track totals in a single scan.
    totals = materialize(
        plays.withColumns({"date": _play_date(), "play_year": year(_play_date())})
        .groupingSets(
            [[*keys, "date"], [*keys, *track_keys]], *keys, "date", *track_keys
        )
        .agg(
            count("*").alias("plays"),
            F.sum("duration_ms").alias("day_ms"),
            F.min("played_at").alias("first_played_at"),
        )
    )
    activity_stats = (
        totals.filter(col("date").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("day_ms").alias("total_ms"),
            count("*").alias("active_days"),
            first_by("date", -col("day_ms"), "date").alias("busiest_date"),
        )
    )
    top_artist = first_by(
        "artist_name", -col("plays"), "first_played_at", "artist_name"
    )
    artist_stats = (
        totals.filter(col("date").isNull())
        .groupBy(*keys, "artist_name")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("tracks"),
            F.min("first_played_at").alias("first_played_at"),
        )
        .groupBy(*keys)
        .agg(
            top_artist.alias("top_artist"),
            F.sum("plays").alias("plays"),
            count("*").alias("artists"),
            F.sum("tracks").alias("tracks"),
        )
    )
    return activity_stats.join(artist_stats, keys).select(
        *keys,
        "plays",
        "total_ms",
        "active_days",
        "artists",
        "tracks",
        "top_artist",
        "busiest_date"
    )


def streaks(plays: DataFrame) -> DataFrame:
    """Count each listener's streaks of active days and find the longest (earliest on ties)."""
    active_dates = plays.select("listener_id", _play_date().alias("date")).distinct()
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("listener_id").orderBy("date"))
    listener_streaks = (
        active_dates.withColumn("run", unix_date("date") - row_number)
        .groupBy("listener_id", "run")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
        )
    )
    return listener_streaks.groupBy("listener_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        first_by("start", -col("days"), "start").alias("longest_start"),
        first_by("end", -col("days"), "start").alias("longest_end"),
    )


def retention(plays: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by each listener's first active month."""
    active_months = plays.select(
        "listener_id", trunc(_play_date(), "month").alias("month")
    ).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("listener_id"))
    months_since = 12 * (year("month") - year("cohort_month")) + (
        month("month") - month("cohort_month")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("listeners").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("listeners"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("listeners") / col("cohort_size"))
    )


def artist_discovery(plays: DataFrame, return_days: int = RETURN_DAYS) -> DataFrame:
    """Count new listeners per artist and month, and how many returned within `return_days`."""
    play_dates = filter_known_artists(plays).select(
        "listener_id", "artist_name", _play_date().alias("date")
    )
    window = Window.partitionBy("listener_id", "artist_name").orderBy("date")
    first_plays = (
        play_dates.distinct()
        .withColumns(
            {
                "day_before": lag("date").over(window),
                "day_after": lead("date").over(window),
            }
        )
        .filter(col("day_before").isNull())
    )
    return (
        first_plays.groupBy(
            "artist_name", trunc("date", "month").alias("discovery_month")
        )
        .agg(
            count("*").alias("new_listeners"),
            count_if(date_diff("day_after", "date") <= return_days).alias("returned"),
        )
        .withColumn("return_rate", col("returned") / col("new_listeners"))
    )


def _play_date() -> Column:
    return col("played_at").cast("date")
