"""Check similarity searches against brute-force pairwise comparison."""

import itertools
import random

import pytest

from spinledger.operators import artist_similarity
from spinledger.operators.artist_similarity import similar_artists
from spinledger.operators.plays import parse_listener_plays
from spinledger.plans import discovery
from spinledger.plans.discovery_sql import SIMILAR_ARTISTS
from spinledger.plans.shared_sql import PLAYS
from spinledger.sources.tables import history_rows
from tests.samples import (
    NOON,
    generate_edge_case_tables,
    make_history_row,
    write_tables,
)
from tests.support import assert_tables_equal, records, collect_sorted_rows, run_sql


@pytest.mark.parametrize("broad_from", [30, 0])
def test_artist_similarity_is_exact_regardless_of_bitmask_threshold(
    spark, tmp_path, broad_from
):
    rng = random.Random(11)
    artist_counts = [120, 120, 120, 90, 70, 50] + [
        rng.randrange(1, 7) for _ in range(90)
    ]
    rows = [
        make_history_row(listener, NOON, f"Band {artist}")
        for listener, num_artists in enumerate(artist_counts)
        for artist in rng.sample(range(120), num_artists)
    ]
    write_tables(tmp_path, history_rows=rows)
    plays_df = parse_listener_plays(history_rows(spark, str(tmp_path)))
    actual_df = similar_artists(plays_df, broad_from=broad_from)
    assert_tables_equal(actual_df.toArrow(), run_sql(SIMILAR_ARTISTS, tmp_path))


def test_artist_similarity_is_exact_without_pairing_high_degree_listeners(
    spark, tmp_path, monkeypatch
):
    def matches_within_spy(df, *args, original=artist_similarity.matches_within):
        assert df.filter("listener_id < 200").isEmpty()
        return original(df, *args)

    rng = random.Random(12)
    artist_counts = [230] * 200 + [rng.randrange(1, 7) for _ in range(90)]
    rows = [
        make_history_row(listener, NOON, f"Band {artist}")
        for listener, num_artists in enumerate(artist_counts)
        for artist in rng.sample(range(300), num_artists)
    ]
    write_tables(tmp_path, history_rows=rows)
    monkeypatch.setattr(artist_similarity, "matches_within", matches_within_spy)
    actual_df = similar_artists(
        parse_listener_plays(history_rows(spark, str(tmp_path))), broad_from=100
    )
    assert_tables_equal(actual_df.toArrow(), run_sql(SIMILAR_ARTISTS, tmp_path))


def test_listener_similarity_has_exact_scores_high_recall_and_all_identical_pairs(
    spark, tmp_path
):
    rng = random.Random(13)
    libraries = [range(12)] * 6 + [range(1, 12), range(9), range(9)]
    for _ in range(60):
        tracks = rng.sample(range(5000), 40)
        # Add pairs with Jaccard similarity exactly at the 0.5 threshold and just below it.
        libraries += [tracks[:30], tracks[10:], tracks[:14]]
    rows = generate_edge_case_tables()["history_rows"] + [
        make_history_row(1000 + listener, NOON, f"Band {track % 50}", f"Tune {track}")
        for listener, tracks in enumerate(libraries)
        for track in tracks
    ]
    write_tables(tmp_path, history_rows=rows)

    statement = f"""
        WITH {PLAYS}
        SELECT listener_id, list(DISTINCT to_json([artist_name, track_name])::VARCHAR) AS tracks
        FROM plays WHERE artist_name <> 'Unknown' GROUP BY 1 HAVING len(tracks) >= 10 ORDER BY 1"""
    listener_rows = records(run_sql(statement, tmp_path))
    track_sets = {row["listener_id"]: set(row["tracks"]) for row in listener_rows}
    scored_pairs = [
        (
            a,
            b,
            len(track_sets[a] & track_sets[b]),
            len(track_sets[a] & track_sets[b]) / len(track_sets[a] | track_sets[b]),
        )
        for a, b in itertools.combinations(track_sets, 2)
    ]
    expected = {pair for pair in scored_pairs if pair[3] >= 0.5}

    actual = collect_sorted_rows(
        discovery.approx_similar_listeners(spark, str(tmp_path))
    )
    missed = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(missed) <= 0.03 * len(expected) and all(pair[3] < 1 for pair in missed)


def test_listener_similarity_handles_identical_libraries_across_tiles(spark, tmp_path):
    num_listeners = 520
    rows = [
        make_history_row(n, NOON, "Band", title)
        for n in range(num_listeners)
        for title in "ABCDEFGHIJ"
    ]
    write_tables(tmp_path, history_rows=rows)
    actual_df = discovery.approx_similar_listeners(spark, str(tmp_path))
    assert collect_sorted_rows(actual_df) == [
        (*pair, 10, 1.0) for pair in itertools.combinations(range(num_listeners), 2)
    ]
