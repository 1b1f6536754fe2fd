"""Test that sketch estimates stay within their documented error bounds."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from spinledger.operators import audience
from spinledger.operators.plays import parse_listener_plays
from spinledger.plans import charts, listeners, streams
from spinledger.plans.shared_sql import PLAYS
from spinledger.streaming.plays import ArtistHeavyHitters
from spinledger.streaming.replay import replay_in_order
from tests import samples
from tests.support import records, collect_sorted_rows, run_sql


def test_approx_audience_is_within_error_bound(spark, tmp_path):
    high_cardinality_rows = [
        samples.make_history_row(n % 30_000, datetime(2024, 1 + n % 7, 1), "Band 1")
        for n in range(50_000)
    ]
    samples.write_tables(
        tmp_path,
        history_rows=samples.generate_edge_case_tables()["history_rows"]
        + high_cardinality_rows,
    )
    query = f"""
        WITH {PLAYS}
        SELECT artist_name, period_key, count(*) AS plays, count(DISTINCT listener_id) AS listeners
        FROM (SELECT *, unnest([left(played_at::VARCHAR, 7), 'all']) AS period_key FROM plays)
        GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted_rows(listeners.approx_artist_audience(spark, str(tmp_path)))
    for row, exact in zip(actual, records(run_sql(query, tmp_path)), strict=True):
        assert row[:3] == (exact["artist_name"], exact["period_key"], exact["plays"])
        assert row[3] == pytest.approx(exact["listeners"], rel=0.03)


def test_estimates_audience_for_month_range_from_sketches(spark):
    listener_months = [(1, 1), (2, 2), (2, 3), (3, 3), (4, 4)]
    rows = [
        samples.make_history_row(listener_id, datetime(2024, month, 1), "Band")
        for listener_id, month in listener_months
    ]
    sketches_df = audience.build_monthly_sketches(
        parse_listener_plays(samples.make_dataframe(spark, "history_rows", rows))
    )
    assert collect_sorted_rows(
        audience.estimate_audience_between(sketches_df, "2024-02", "2024-03")
    ) == [("Band", 3, 2)]


def test_duration_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(17)
    rows = samples.generate_edge_case_tables()["play_events"] + [
        samples.event(
            seq, "Band", platform="tv", duration_ms=int(rng.lognormvariate(11, 2))
        )
        for seq in range(80_000)
    ]
    durations_by_platform = defaultdict(list)
    for row in rows:
        durations_by_platform[row["platform"]].append(row["duration_ms"] or 0)
    samples.write_tables(tmp_path, play_events=rows)

    for row in charts.approx_duration_quantiles(spark, str(tmp_path)).collect():
        durations = sorted(durations_by_platform.pop(row.platform))
        assert (row.plays, row.min_ms, row.max_ms) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}_ms"]
            tolerance = 0.001 * row.plays + 1
            min_rank = durations.index(estimate) + 1
            max_rank = bisect.bisect(durations, estimate)
            assert (
                min_rank - tolerance
                <= row.plays * percentile / 100
                <= max_rank + tolerance
            )
    assert not durations_by_platform


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark, tmp_path):
    # The null artist appears only at the start and must survive all later evictions.
    artists = [None] * 150 + [
        f"Band {n % 9000}" if n % 3 else "Hit Maker" for n in range(29_850)
    ]
    artists[200::250] = ["Nearly"] * len(artists[200::250])
    rows = [samples.event(seq, artist) for seq, artist in enumerate(artists)]
    samples.write_tables(tmp_path, play_events=rows)

    actual = collect_sorted_rows(streams.approx_heavy_artists(spark, str(tmp_path)))
    assert {artist: total for artist, _, total in actual} == {
        None: 30_000,
        "Hit Maker": 30_000,
    }
    assert all(
        0 <= artists.count(artist) - estimate <= 15 for artist, estimate, _ in actual
    )


def test_heavy_hitter_summary_respects_size_and_error_bound(spark, folder):
    rows = samples.generate_edge_case_tables()["play_events"]
    job = ArtistHeavyHitters(folder, counters=5)
    replay_in_order(samples.make_dataframe(spark, "play_events", rows), job)

    estimates = dict(
        collect_sorted_rows(job.summary.read()["counters"], "artist_name", "plays")
    )
    assert len(estimates) == 5
    for artist, play_count in Counter(row["artist_name"] for row in rows).items():
        assert 0 <= play_count - estimates.get(artist, 0) <= len(rows) / 5
