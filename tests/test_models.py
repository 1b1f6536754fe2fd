"""Evaluate the ML models on held-out plays and check them for data leakage."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expr, when

from spinledger.models import anomalies, embeddings, forecast, segments, skips
from spinledger.operators.plays import parse_listener_plays
from spinledger.plans import discovery
from spinledger.plans.shared_sql import PLAYS
from spinledger.sources.tables import history_rows
from tests import samples
from tests.support import records, collect_sorted_rows, run_sql

NEW_YEAR = datetime(2024, 1, 1)


def query_reference_plays(data_dir):
    return records(run_sql(f"WITH {PLAYS} SELECT * FROM plays ORDER BY ALL", data_dir))


def build_listener_plays(spark, rows):
    return parse_listener_plays(samples.make_dataframe(spark, "history_rows", rows))


def compute_auc(positives, negatives):
    negatives = np.sort(negatives)
    rank_sums = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return rank_sums.mean() / 2 / len(negatives)


def get_validated_recommendations(spark, data_dir):
    """Validate and return recommendations, plus each listener's train and test artists."""
    train_artists = defaultdict(set)
    test_artists = defaultdict(set)
    recs = defaultdict(list)
    for play in query_reference_plays(data_dir):
        if play["artist_name"] != "Unknown":
            split = train_artists if play["played_at"] < NEW_YEAR else test_artists
            split[play["listener_id"]].add(play["artist_name"])
    for listener, *entry in collect_sorted_rows(
        discovery.artist_recommendations(spark, str(data_dir))
    ):
        recs[listener].append(entry)

    catalog = set().union(*train_artists.values())
    assert recs.keys() <= train_artists.keys()
    for listener, played in train_artists.items():
        names = {name for _, name, _ in recs[listener]}
        scores = [score for *_, score in recs[listener]]
        expected_count = min(10, len(catalog - played)) if len(played) >= 5 else 0
        assert [pos for pos, *_ in recs[listener]] == list(range(1, expected_count + 1))
        assert len(names) == expected_count and names <= catalog - played
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        recs[listener] = names
    return recs, train_artists, test_artists


def test_recommendations_beat_popularity_baseline(spark, test_data):
    recs, train_artists, test_artists = get_validated_recommendations(
        spark, test_data / "sf0.1"
    )
    listener_counts = Counter(
        artist for played in train_artists.values() for artist in sorted(played)
    )
    popular_artists = [artist for artist, _ in listener_counts.most_common()]
    hits = baseline_hits = 0
    for listener in (listener for listener, names in recs.items() if names):
        unplayed = [
            artist
            for artist in popular_artists
            if artist not in train_artists[listener]
        ]
        hits += bool(test_artists[listener] & recs[listener])
        baseline_hits += bool(test_artists[listener].intersection(unplayed[:10]))
    assert hits > 1.3 * baseline_hits


def test_recommendations_are_robust_to_high_volume_account(spark, tmp_path):
    rng = random.Random(23)
    num_clusters = 40
    cluster_size = 16
    timestamps = [
        datetime(2023, 1, 1) + timedelta(minutes=3 * step) for step in range(20_000)
    ]
    rows = [
        samples.make_history_row(
            listener, ts, f"Scene {listener % num_clusters} act {artist}"
        )
        for listener in range(400)
        for ts, artist in zip(
            timestamps, rng.sample(range(cluster_size), 6) * 2, strict=False
        )
    ]
    # Add an outlier account, such as a venue, that cycles through one artist from each cluster.
    rows += [
        samples.make_history_row(
            -1,
            ts,
            f"Scene {step % num_clusters} act {step // num_clusters % cluster_size}",
        )
        for step, ts in enumerate(timestamps)
    ]
    recs, *_ = get_validated_recommendations(
        spark, samples.write_tables(tmp_path, history_rows=rows)
    )
    in_cluster = [
        name.startswith(f"Scene {n % num_clusters} ")
        for n in range(400)
        for name in recs[n]
    ]
    assert np.mean(in_cluster) > 0.8


def test_recommendations_handle_few_candidate_artists(spark, awkward_dir):
    recs, *_ = get_validated_recommendations(spark, awkward_dir)
    assert min(map(len, filter(None, recs.values()))) < 10


def test_skip_prediction_meets_auc_threshold(spark, test_data):
    durations = defaultdict(list)
    for play in query_reference_plays(test_data / "sf0.01"):
        if play["played_at"] >= NEW_YEAR:
            durations[tuple(play[name] for name in skips.CASE)].append(
                play["duration_ms"]
            )
    predictions_df = discovery.skip_prediction(spark, str(test_data / "sf0.01"))
    actual = collect_sorted_rows(predictions_df)

    assert [row[:5] for row in actual] == sorted(
        (*key, max(ms) < 30_000) for key, ms in durations.items()
    )
    assert all(0 < row[5] < 1 for row in actual)
    auc = compute_auc(
        *[[row[5] for row in actual if row[4] == label] for label in (True, False)]
    )
    assert auc > 0.7
    assert skips.area_under_roc(predictions_df) == pytest.approx(auc)


def test_skip_prediction_does_not_leak_current_or_future_labels(spark, awkward_dir):
    plays_df = parse_listener_plays(history_rows(spark, str(awkward_dir)))
    cutoff = expr("TIMESTAMP_NTZ '2024-01-02 01:20:00'")
    flipped_duration = when(col("played_at") >= cutoff, 59_999 - col("duration_ms"))
    flipped_df = plays_df.withColumn(
        "duration_ms", coalesce(flipped_duration, "duration_ms")
    )

    def predict_until_cutoff(df):
        predictions_df = skips.predict_skips(df, NEW_YEAR.date()).filter(
            col("played_at") <= cutoff
        )
        return [row[-1] for row in collect_sorted_rows(predictions_df.drop("skipped"))]

    assert predict_until_cutoff(flipped_df) == pytest.approx(
        predict_until_cutoff(plays_df), rel=1e-9
    )


def test_segmentation_cost_is_close_to_best_reference_kmeans_run(spark, test_data):
    counts = defaultdict(lambda: np.zeros(24))
    for play in query_reference_plays(test_data / "sf0.1"):
        counts[play["listener_id"]][play["played_at"].hour] += 1
    counts = {
        listener: hours
        for listener, hours in sorted(counts.items())
        if hours.sum() >= 20
    }
    profiles = np.array([hours / hours.sum() for hours in counts.values()])

    def compute_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(profiles))
        for _ in range(50):
            labels = compute_distances(labels).argmin(axis=1)
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    actual = collect_sorted_rows(
        discovery.listener_segments(spark, str(test_data / "sf0.1"))
    )
    assert [row[:3] for row in actual] == [
        (n, h.sum(), h.argmax()) for n, h in counts.items()
    ]
    labels = np.array([row[3] for row in actual])
    distances = np.array([row[4] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    assert distances == pytest.approx(
        compute_distances(labels)[np.arange(len(actual)), labels]
    )
    assert (compute_distances(labels).argmin(axis=1) == labels).mean() > 0.98
    assert (distances**2).sum() <= 1.1 * min(map(compute_kmeans_cost, range(10)))


@pytest.mark.parametrize("listeners", [1, 3])
def test_identical_listeners_share_one_segment(spark, listeners):
    rows = [
        samples.make_history_row(n, samples.NOON, "Band") for n in range(listeners)
    ] * 20
    actual = collect_sorted_rows(
        segments.segment_listeners(build_listener_plays(spark, rows))
    )
    assert actual == [(n, 20, 12, 0, 0.0) for n in range(listeners)]


def test_forecast_beats_seasonal_naive_baseline(spark, test_data):
    statement = """
        SELECT date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS hour, count(*) AS plays
        FROM play_events GROUP BY hour"""
    hourly_rows = records(run_sql(statement, test_data / "sf0.1"))
    counts = Counter({row["hour"]: row["plays"] for row in hourly_rows})
    holdout_hours = [
        max(counts).replace(hour=23) - timedelta(hours=lag)
        for lag in range(167, -1, -1)
    ]

    rows = collect_sorted_rows(
        discovery.hourly_activity_forecast(spark, str(test_data / "sf0.1"))
    )
    assert [row[:3] for row in rows] == [
        (h, counts[h], counts[h - timedelta(7)]) for h in holdout_hours
    ]
    _, actual, naive, predicted = zip(*rows, strict=True)
    assert min(predicted) >= 0
    assert math.dist(actual, predicted) < 0.85 * math.dist(actual, naive)


@pytest.mark.parametrize(("earlier_days", "expected"), [(0, 0.0), (3, 1.0), (21, 1.0)])
def test_forecast_does_not_leak_holdout_week(spark, earlier_days, expected):
    days = [*range(-earlier_days, 0), *list(range(7)) * 9]
    timestamps = [samples.NOON + timedelta(day) for day in days]
    rows = [
        samples.event(seq, "Band", arrived_at=ts) for seq, ts in enumerate(timestamps)
    ]
    forecast_df = forecast.forecast_last_week(
        samples.make_dataframe(spark, "play_events", rows)
    )
    actual = collect_sorted_rows(forecast_df, "hour_start", "forecast_plays")
    expected_plays = [expected * (hour % 24 == 12) for hour in range(168)]
    assert [plays for _, plays in actual] == pytest.approx(expected_plays)


def test_embeddings_rank_holdout_transitions_above_random_pairs(spark, test_data):
    plays_df = parse_listener_plays(history_rows(spark, str(test_data / "sf0.1")))
    embeddings_df = embeddings.compute_track_embeddings(
        plays_df.filter("played_at < TIMESTAMP_NTZ '2024-01-01'")
    )
    vectors = {
        tuple(row[:2]): np.array(row.embedding) for row in embeddings_df.collect()
    }
    assert np.allclose(np.linalg.norm(list(vectors.values()), axis=1), 1)

    holdout_plays = [
        (play["listener_id"], play["played_at"], track)
        for play in query_reference_plays(test_data / "sf0.1")
        if play["played_at"] >= NEW_YEAR
        and (track := (play["artist_name"], play["track_name"])) in vectors
    ]
    pairs = [
        (vectors[track], vectors[next_track])
        for (listener, ts, track), (
            next_listener,
            next_ts,
            next_track,
        ) in itertools.pairwise(holdout_plays)
        if listener == next_listener
        and next_ts - ts <= timedelta(minutes=30)
        and track != next_track
    ]
    sources, targets = np.array(pairs).transpose(1, 0, 2)
    shuffled = np.random.default_rng(0).permutation(targets)
    auc = compute_auc((sources * targets).sum(axis=1), (sources * shuffled).sum(axis=1))
    assert auc > 0.72


def test_next_track_recommendations_stay_within_cluster(spark, tmp_path):
    rng = random.Random(19)
    timestamps = [NEW_YEAR + timedelta(minutes=3 * step) for step in range(30)]
    rows = samples.generate_edge_case_tables()["history_rows"] + [
        samples.make_history_row(100 + n, ts, f"Circle {n % 3} act {rng.randrange(6)}")
        for n in range(12)
        for ts in timestamps
    ]
    samples.write_tables(tmp_path, history_rows=rows)
    embeddings_df = discovery.track_embeddings(spark, str(tmp_path))
    cluster_tracks = [(f"Circle 1 act {n}", "Song") for n in range(6)]
    next_tracks_df = embeddings.recommend_next_tracks(
        embeddings_df, cluster_tracks[:2], limit=4
    )
    assert (
        collect_sorted_rows(next_tracks_df, *embeddings.TRACK_KEYS)
        == cluster_tracks[2:]
    )
    assert embeddings.recommend_next_tracks(
        embeddings_df, [("Nobody", "Nothing")]
    ).isEmpty()


def test_synthetic_bots_are_flagged_with_expected_reasons(spark, test_data):
    def make_bot_rows(listener, minutes, num_tracks):
        timestamps = (
            datetime(2024, 2, 1, tzinfo=UTC) + timedelta(minutes=minute)
            for minute in minutes
        )
        return [
            samples.make_history_row(listener, ts, "Band", f"Tune {i % num_tracks}")
            for i, ts in enumerate(timestamps)
        ]

    bot_rows = [
        *make_bot_rows(-1, [n / 5 for n in range(600)], num_tracks=600),
        *make_bot_rows(-2, [1440 * n for n in range(60)], num_tracks=2),
        *make_bot_rows(-3, [60 * n for n in range(96)], num_tracks=96),
        *make_bot_rows(
            -4, [1440 * (n // 8) + n % 8 for n in range(8000)], num_tracks=8000
        ),
        *make_bot_rows(-5, range(5), num_tracks=1),
    ]
    human_plays_df = parse_listener_plays(
        history_rows(spark, str(test_data / "sf0.01"))
    )
    scores_df = anomalies.score_listeners(
        human_plays_df.unionByName(build_listener_plays(spark, bot_rows))
    )
    assert collect_sorted_rows(
        scores_df.filter("unusual"), "listener_id", "reason"
    ) == [
        (-4, "volume"),
        (-3, "around_the_clock"),
        (-2, "repetition"),
        (-1, "pace"),
    ]
    artist_shares = collect_sorted_rows(
        scores_df.filter("listener_id = -4"), "top_artist", "top_artist_share"
    )
    assert artist_shares == [("Band", 8000 / len(bot_rows))]


def test_every_edge_case_listener_has_finite_anomaly_score(spark, awkward_dir):
    scores_df = discovery.unusual_listeners(spark, str(awkward_dir))
    actual = collect_sorted_rows(scores_df, "listener_id", "plays", "score")
    play_counts = Counter(
        play["listener_id"] for play in query_reference_plays(awkward_dir)
    )
    assert [row[:2] for row in actual] == sorted(play_counts.items())
    assert all(0 <= row[2] < math.inf for row in actual)
