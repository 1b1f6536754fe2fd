"""Predict whether a play will be skipped, using only data available before it started."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lit,
    try_divide,
    when,
    xxhash64,
)

from spinledger.functions.durations import SKIP_THRESHOLD_MS
from spinledger.functions.times import epoch_micros, epoch_hour
from spinledger.operators.sessions import with_previous_play
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.ordered import BLOCK, with_running_aggregate
from spinledger.toolkit.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)

CASE = ("listener_id", "played_at", "artist_name", "track_name")

# Feature name -> (grouping keys, period). Only plays before the current period are counted.
_HISTORY_FEATURES = {
    "listener_odds": (["listener_id"], "hour"),
    "track_odds": (["artist_name", "track_name"], "day"),
    "platform_odds": (["platform"], "day"),
}
# Pseudocounts for additive smoothing, so that short histories stay close to the prior.
_PRIOR_SKIPS = 2.0
_PRIOR_FULL_PLAYS = 6.0


def predict_skips(plays: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit a logistic regression on examples before `cutoff_date` and score the remaining ones.

    An example is a distinct listener, time and track, labelled as skipped if its longest play is
    below the skip threshold. To avoid leakage, features use only strictly earlier examples in both
    training and prediction.
    """
    is_training = col("played_at").cast("date") < lit(cutoff_date)
    examples, metrics = materialize_and_measure(
        _with_features(plays),
        training=count_if(is_training),
        skips=count_if(is_training & col("skipped")),
    )
    if 0 < metrics["skips"] < metrics["training"]:
        probability = _fit_logistic(examples.filter(is_training))
    else:
        log.warning(
            "Nothing to learn from before %s; using each listener's own rate",
            cutoff_date,
        )
        probability = _sigmoid(col("features")[0])
    return examples.filter(~is_training).select(
        *CASE, "skipped", probability.alias("skip_probability")
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the exact ROC AUC, or None if there are no skips or no full plays."""
    counts = predictions.groupBy("skip_probability").agg(
        count_if("skipped").alias("skips"),
        count_if(~col("skipped")).alias("full_plays"),
    )
    bucketed = counts.withColumn(BLOCK, floor(col("skip_probability") * 10_000))
    negative_share_below = try_divide(
        col("running") - col("full_plays") / 2, col("overall")
    )
    auc = try_divide(F.sum(col("skips") * negative_share_below), F.sum("skips"))
    return (
        with_running_aggregate(bucketed, F.sum, "full_plays", "skip_probability")
        .agg(auc)
        .first()[0]
    )


def _with_features(plays: DataFrame) -> DataFrame:
    examples = materialize(
        plays.groupBy(*CASE).agg(
            (F.max("duration_ms") < SKIP_THRESHOLD_MS).alias("skipped"),
            F.min(xxhash64("platform")).alias("platform"),
        )
    )
    examples = examples.withColumns(
        {"hour": epoch_hour(col("played_at")), "day": col("played_at").cast("date")}
    )
    enriched = with_previous_play(examples, ["artist_name", "track_name", "skipped"])
    for name, (keys, period) in _HISTORY_FEATURES.items():
        enriched = lookup_join(
            enriched,
            _compute_historical_log_odds(examples, keys, period, name),
            [*keys, period],
        )
    has_earlier_play = col("previous.at_us") < epoch_micros(col("played_at"))
    previous_skipped = col("previous.skipped")
    indicators = [
        when(has_earlier_play & outcome, 1.0).otherwise(0.0)
        for outcome in (previous_skipped, ~previous_skipped)
    ]
    return enriched.select(
        *CASE, "skipped", array(*_HISTORY_FEATURES, *indicators).alias("features")
    )


def _compute_historical_log_odds(
    examples: DataFrame, keys: Sequence[str], period: str, output_col: str
) -> DataFrame:
    """Compute the smoothed log odds of a skip over each key's earlier periods.

    Window partition size is bounded by the number of calendar periods.
    """
    history_window = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    skips, full_plays = (
        coalesce(F.sum(count_if(outcome)).over(history_window), lit(0))
        for outcome in (col("skipped"), ~col("skipped"))
    )
    log_odds = F.log((skips + _PRIOR_SKIPS) / (full_plays + _PRIOR_FULL_PLAYS))
    return examples.groupBy(*keys, period).agg(log_odds.alias(output_col))


def _fit_logistic(training: DataFrame) -> Column:
    examples = training.select(
        array_to_vector(col("features")).alias("features"),
        col("skipped").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(examples)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return _sigmoid(sum(terms, lit(model.intercept)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
