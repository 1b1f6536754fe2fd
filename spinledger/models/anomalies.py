"""Detect accounts that behave like bots or venues and would distort the artist charts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from spinledger.functions.aggregates import first_by
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.scratch import materialize


class _BotSignal(NamedTuple):
    """An automation signal and the SQL expression that measures it.

    `least_spread` is a lower bound on the z-score denominator, so that small differences do not
    look extreme in a low-variance population.
    """

    name: str
    measure: str
    least_spread: float


_BOT_SIGNALS = (
    _BotSignal("volume", "ln(plays)", 0.5),
    _BotSignal("pace", "ln(plays_per_day)", 0.4),
    _BotSignal("repetition", "repeat_chance", 0.03),
    _BotSignal("around_the_clock", "hours_per_day", 2.0),
)


def score_listeners(
    plays: DataFrame, threshold: float = 4.0, min_plays: int = 50
) -> DataFrame:
    """Return one row per listener with four features, a score for each, and an `unusual` flag.

    `plays_per_day` and `hours_per_day` (clock hours with a play) are means over active dates, and
    `repeat_chance` is the probability that two of the listener's plays are the same track. `score`
    is the highest signal score and `reason` names that signal. Listeners with fewer than
    `min_plays` plays are never flagged. `top_artist_share` measures chart impact: the listener's
    share of all plays of their top artist.
    """
    features = materialize(
        _compute_activity_features(plays).join(
            _compute_preference_features(plays), "listener_id"
        )
    )
    is_eligible = col("plays") >= min_plays
    eligible_listeners = features.filter(is_eligible)
    scores = _compute_robust_z_scores(
        features if eligible_listeners.isEmpty() else eligible_listeners
    )
    named_scores = [
        struct(scores[name].alias("score"), lit(name).alias("name")) for name in scores
    ]
    top_signal = greatest(*named_scores)
    return features.withColumns(
        {
            **{f"{name}_score": score for name, score in scores.items()},
            "score": top_signal["score"],
            "reason": when(top_signal["score"] > 0, top_signal["name"]),
            "unusual": is_eligible & (top_signal["score"] >= threshold),
        }
    )


def _compute_robust_z_scores(population: DataFrame) -> dict[str, Column]:
    """Return each signal's robust z-score relative to the population median, floored at zero.

    The scale is the distance from the median to the 84th percentile. This equals one standard
    deviation for normally distributed data, but is not inflated by outliers.
    """
    percentiles = [
        percentile_approx(expr(signal.measure), [0.5, 0.84]) for signal in _BOT_SIGNALS
    ]
    scores = {}
    for signal, baseline in zip(
        _BOT_SIGNALS, population.agg(*percentiles).first(), strict=True
    ):
        median, p84 = baseline or (0.0, 0.0)
        z_score = (expr(signal.measure) - median) / max(
            p84 - median, signal.least_spread
        )
        scores[signal.name] = greatest(z_score, lit(0.0))
    return scores


def _compute_activity_features(plays: DataFrame) -> DataFrame:
    active_hours = bit_count(bit_or(expr("shiftleft(1, hour(played_at))")))
    return (
        plays.groupBy("listener_id", col("played_at").cast("date"))
        .agg(F.count("*").alias("plays"), active_hours.alias("hours"))
        .groupBy("listener_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("active_days"),
            avg("plays").alias("plays_per_day"),
            avg("hours").alias("hours_per_day"),
        )
    )


def _compute_preference_features(plays: DataFrame) -> DataFrame:
    def count_ordered_pairs(count: Column) -> Column:
        return count * (count - 1.0)

    play_counts = materialize(
        plays.groupBy("listener_id", "artist_name", "track_name")
        .count()
        .groupBy("listener_id", "artist_name")
        .agg(
            F.sum("count").alias("plays"),
            F.sum(count_ordered_pairs(col("count"))).alias("repeats"),
        )
    )
    repeat_chance = try_divide(F.sum("repeats"), count_ordered_pairs(F.sum("plays")))
    listeners = play_counts.groupBy("listener_id").agg(
        coalesce(repeat_chance, lit(0.0)).alias("repeat_chance"),
        first_by("artist_name", -col("plays"), "artist_name").alias("top_artist"),
        F.max("plays").alias("own_plays"),
    )
    artist_totals = (
        play_counts.groupBy("artist_name").sum("plays").toDF("top_artist", "all_plays")
    )
    return (
        lookup_join(listeners, artist_totals, "top_artist")
        .withColumn("top_artist_share", col("own_plays") / col("all_plays"))
        .drop("own_plays", "all_plays")
    )
