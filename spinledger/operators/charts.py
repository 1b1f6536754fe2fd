"""Charts not shown on the dashboard: by day, week, track, album and platform."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    date_diff,
    date_sub,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from spinledger.functions.aggregates import sum_where
from spinledger.functions.durations import SKIP_THRESHOLD_MS
from spinledger.functions.times import utc_date
from spinledger.operators.dashboard import LEADERBOARD_ARTISTS
from spinledger.operators.totals import (
    top_members_with_total,
    merge_totals,
    most_played_order,
    to_partial_totals,
    totals_by,
    with_group_totals,
)
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.ordered import (
    BLOCK,
    exact_percentile,
    magnitude_block,
    with_running_aggregate,
)
from spinledger.toolkit.ranking import top_rows_per_group
from spinledger.toolkit.scratch import materialize

DURATION_PERCENTILES = (10, 50, 90, 99)


def leaderboard_history(
    events: DataFrame, limit: int = LEADERBOARD_ARTISTS
) -> DataFrame:
    """Return the all-time leaderboard as of the end of each date that has plays.

    Cumulative plays never decrease, so any artist on a leaderboard also ranked in the top `limit`
    among the artists active on the day of its latest play. Only those candidates are
    forward-filled across their inactive dates, instead of every artist.
    """
    dated = events.withColumn("as_of_date", utc_date(col("arrived_at")))
    daily = materialize(totals_by(dated, "as_of_date", "artist_name").drop("total_ms"))
    date_window = Window.orderBy("as_of_date")
    calendar = materialize(
        daily.groupBy("as_of_date").agg(
            row_number().over(date_window).alias("day"),
            F.sum(F.sum("plays")).over(date_window).alias("total"),
            count("*").over(Window.partitionBy()).alias("last_day"),
        )
    )
    artist_window = Window.partitionBy("artist_name").orderBy("day")
    running_totals = daily.join(calendar, "as_of_date").select(
        "day",
        "artist_name",
        F.sum("plays").over(artist_window).alias("plays"),
        F.min("first_seq").over(artist_window).alias("first_seq"),
        coalesce(lead("day").over(artist_window) - 1, "last_day").alias(
            "holds_through"
        ),
    )
    candidates = top_rows_per_group(running_totals, ["day"], most_played_order(), limit)
    forward_filled = candidates.withColumn(
        "day", explode(sequence("day", "holds_through"))
    )
    return (
        top_rows_per_group(forward_filled, ["day"], most_played_order(), limit)
        .join(calendar, "day")
        .select(
            "as_of_date", "pos", col("artist_name").alias("artist"), "plays", "total"
        )
    )


def weekly_artist_chart(plays: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top artists with their previous week's rank and weeks on the chart."""
    date = col("played_at").cast("date")
    weekly = plays.groupBy(
        date_sub(date, weekday(date)).alias("week_start"),
        col("artist_name").alias("artist"),
    ).agg(
        count("*").alias("plays"),
        count_distinct("listener_id").alias("listeners"),
        F.min("played_at").alias("first_played_at"),
    )
    chart = top_rows_per_group(
        weekly, ["week_start"], [desc("plays"), "first_played_at", "artist"], limit
    )
    artist_window = Window.partitionBy("artist").orderBy("week_start")
    charted_last_week = lag("week_start").over(artist_window) == date_sub(
        "week_start", 7
    )
    return chart.select(
        "week_start",
        "pos",
        "artist",
        "plays",
        "listeners",
        when(charted_last_week, lag("pos").over(artist_window)).alias("previous_pos"),
        row_number().over(artist_window).cast("bigint").alias("weeks_on_chart"),
    )


def top_tracks_and_albums(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `track` and `album` charts. Each excludes only plays missing its own title."""
    titles = create_map(lit("track"), "track_name", lit("album"), "album_name")
    entries = to_partial_totals(
        events, "artist_name", explode(titles).alias("chart", "title")
    )
    totals = merge_totals(
        entries.filter(col("title") != ""), "chart", "artist_name", "title"
    )
    return top_rows_per_group(totals, ["chart"], most_played_order(), limit).select(
        "chart", "pos", "artist_name", "title", "plays", "total_ms"
    )


def artist_top_tracks(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return each artist's most played tracks and their share of the artist's plays."""
    counts = with_group_totals(
        to_partial_totals(events, "artist_name", "track_name"),
        ["artist_name"],
        "track_name",
    )
    share = (col("plays") / col("total")).alias("share")
    return top_members_with_total(counts, ["artist_name"], limit).select(
        "artist_name", "pos", "track_name", "plays", "total_ms", share
    )


def platform_rollup(events: DataFrame) -> DataFrame:
    """Aggregate by arrival date and platform, with subtotals and a total identified by `grain`."""
    dated = events.withColumn("arrival_date", utc_date(col("arrived_at")))
    # Pre-aggregate the raw events, since the cube copies each row into every grouping set.
    base_totals = totals_by(dated, "arrival_date", "platform", "artist_name")
    grains = lit(["date_platform", "date", "platform", "all"])
    return (
        base_totals.cube("arrival_date", "platform")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("plays").alias("plays"),
            F.sum("total_ms").alias("total_ms"),
            count_distinct(struct("artist_name")).alias("artists"),
        )
        .select("grain", "arrival_date", "platform", "plays", "total_ms", "artists")
    )


def artist_play_spikes(
    events: DataFrame, min_plays: int = 10, min_lift: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find dates on which an artist's plays reach `min_lift` times their trailing daily mean.

    The first `lookback_days` dates have an incomplete lookback window and are excluded.
    """
    dated = events.withColumn("arrival_date", utc_date(col("arrived_at")))
    daily = materialize(
        dated.groupBy("arrival_date", "artist_name").agg(count("*").alias("plays"))
    )
    first_date = daily.select(F.min("arrival_date")).scalar()
    artist_window = Window.partitionBy("artist_name").orderBy(unix_date("arrival_date"))
    lookback_window = artist_window.rangeBetween(-lookback_days, -1)
    plays = col("plays")
    prior_plays = col("prior_plays")
    return (
        daily.withColumn(
            "prior_plays", coalesce(F.sum(plays).over(lookback_window), lit(0))
        )
        .filter(
            (plays >= min_plays) & (lookback_days * plays >= min_lift * prior_plays)
        )
        .filter(date_diff("arrival_date", first_date) >= lookback_days)
        .withColumn("lift", try_divide(lookback_days * plays, prior_plays))
    )


def track_skip_rates(archive: DataFrame, skip_ms: int = SKIP_THRESHOLD_MS) -> DataFrame:
    """Return each track's skip rate and exact median duration, with its artist's skip rate.

    Plays with a missing artist or track name, or a null or negative duration, are excluded.
    """
    track_keys = ["artist_name", "track_name"]
    duration = col("duration_ms")
    has_names = (col("artist_name") != "") & (col("track_name") != "")
    plays = archive.filter(has_names & (duration >= 0))
    counts = materialize(plays.groupBy(*track_keys, duration).count())
    counts_with_block = counts.withColumn(BLOCK, magnitude_block(duration))
    track_stats = (
        with_running_aggregate(
            counts_with_block, F.sum, "count", "duration_ms", track_keys
        )
        .groupBy(*track_keys)
        .agg(
            F.sum("count").alias("plays"),
            sum_where("count", duration < skip_ms).alias("skips"),
            exact_percentile("duration_ms", 50).alias("median_ms"),
        )
    )
    artist_stats = counts.groupBy("artist_name").agg(
        (sum_where("count", duration < skip_ms) / F.sum("count")).alias(
            "artist_skip_rate"
        )
    )
    skip_rate = (col("skips") / col("plays")).alias("skip_rate")
    return lookup_join(track_stats, artist_stats, "artist_name").select(
        *track_keys, "plays", "skips", skip_rate, "artist_skip_rate", "median_ms"
    )


def duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return exact min/max durations and percentiles (rank error 1/`accuracy`) per platform."""
    probabilities = [percent / 100 for percent in DURATION_PERCENTILES]
    estimates = percentile_approx("duration_ms", probabilities, accuracy)
    return events.groupBy("platform").agg(
        count("*").alias("plays"),
        F.min("duration_ms").alias("min_ms"),
        *[
            estimates[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(DURATION_PERCENTILES)
        ],
        F.max("duration_ms").alias("max_ms"),
    )
