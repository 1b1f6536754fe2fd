"""Cluster listeners by their hour-of-day listening profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    lit,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from spinledger.session import run_concurrently
from spinledger.toolkit.scratch import materialize_and_measure

_HOURS = range(24)


def segment_listeners(
    plays: DataFrame, n_segments: int = 4, min_plays: int = 20, n_init: int = 4
) -> DataFrame:
    """Return each listener's k-means segment and their profile's distance from its centroid.

    A profile is the share of the listener's plays in each of the 24 hours. The best of `n_init`
    runs is kept, since a single run can converge to a poor local optimum.
    """
    hourly_counts = [count_if(col("hour") == hour) for hour in _HOURS]
    profiles, metrics = materialize_and_measure(
        plays.select("listener_id", F.hour("played_at").alias("hour"))
        .groupBy("listener_id")
        .agg(F.count("*").alias("plays"), array(*hourly_counts).alias("counts"))
        .filter(col("plays") >= min_plays)
        .select(
            "listener_id",
            "plays",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("plays")).alias("profile"),
        ),
        differ=F.min(xxhash64("profile")) != F.max(xxhash64("profile")),
    )
    if metrics["differ"]:
        assignments = _cluster_profiles(profiles, n_segments, n_init)
    else:
        assignments = profiles.withColumn("segment", lit(0))
    centroid = array(*[avg(col("profile")[hour]) for hour in _HOURS])
    centroids = assignments.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = zip_with("profile", "mean", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per segment.
    return assignments.join(broadcast(centroids), "segment").select(
        "listener_id", "plays", "peak_hour", "segment", distance.alias("distance")
    )


def _cluster_profiles(profiles: DataFrame, n_segments: int, n_init: int) -> DataFrame:
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    fit_jobs = [
        partial(
            KMeans(k=n_segments, seed=seed, maxIter=50, predictionCol="segment").fit,
            vectors,
        )
        for seed in range(n_init)
    ]
    models = run_concurrently(profiles.sparkSession, fit_jobs)
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
