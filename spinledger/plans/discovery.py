"""Machine learning and graph queries: similarity, clustering, prediction and anomaly detection."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinledger.models import (
    anomalies,
    embeddings,
    forecast,
    recommendations,
    segments,
    skips,
)
from spinledger.operators import artist_graph, artist_similarity, listener_similarity
from spinledger.operators.plays import normalize_archive, parse_listener_plays
from spinledger.sources.tables import history_rows, play_events

log = logging.getLogger(__name__)

# Models are trained on plays before this date; later plays are held out for testing.
TRAINING_CUTOFF = date(2024, 1, 1)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by audience overlap."""
    return artist_similarity.similar_artists(_load_plays(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with largely the same tracks, such as from an export loaded twice."""
    return listener_similarity.similar_listeners(_load_plays(spark, data_dir))


def artist_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings, typos and guest credits that split an artist's plays in the charts."""
    return artist_graph.group_artist_aliases(
        normalize_archive(play_events(spark, data_dir))
    )


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank on the artist transition graph."""
    return artist_graph.compute_artist_pagerank(_load_plays(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that are played together, as a proxy for genres."""
    return artist_graph.detect_artist_communities(_load_plays(spark, data_dir))


def artist_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed artists to each listener, using only plays before the cutoff."""
    train_df = _load_plays(spark, data_dir).filter(
        col("played_at").cast("date") < lit(cutoff_date)
    )
    return recommendations.recommend_artists(train_df)


def skip_prediction(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the skip probability of each play on or after the cutoff and log the ROC AUC."""
    predictions = skips.predict_skips(_load_plays(spark, data_dir), cutoff_date)
    auc = skips.area_under_roc(predictions)
    log.info("Area under the ROC curve from %s on: %s", cutoff_date, auc)
    return predictions


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their hour-of-day listening profile."""
    return segments.segment_listeners(_load_plays(spark, data_dir))


def hourly_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly event volume from earlier weeks, alongside the actuals."""
    return forecast.forecast_last_week(play_events(spark, data_dir))


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each track from neighbouring plays, for similarity search."""
    return embeddings.compute_track_embeddings(_load_plays(spark, data_dir))


def unusual_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot-like activity based on volume, repetition and active hours."""
    return anomalies.score_listeners(_load_plays(spark, data_dir))


def _load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listener_plays(history_rows(spark, data_dir))
