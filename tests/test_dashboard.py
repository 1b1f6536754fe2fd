"""Test dashboard results on inputs small enough to verify by hand."""

import json

import pytest

from spinledger.operators import dashboard, plays, timeline
from spinledger.plans import dashboard as queries
from spinledger.plans import dashboard_sql
from tests import samples
from tests.support import records, collect_sorted_rows, run_sql


def events(spark, rows):
    return plays.normalize_archive(samples.make_dataframe(spark, "play_events", rows))


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(10, "BAC"), (1, "B"), (0, ""), (-1, "BA"), (-4, ""), (10**12, "BAC")],
)
def test_top_artists_breaks_ties_by_first_seen_and_slices_by_limit(
    spark, limit, expected
):
    rows = [samples.event(seq, artist) for seq, artist in enumerate("BAABC")]
    top_df = dashboard.top_artists(dashboard.artist_totals(events(spark, rows)), limit)
    assert collect_sorted_rows(top_df, "pos", "artist") == list(
        enumerate(expected, start=1)
    )


def test_latest_activity_returns_last_non_empty_hours_across_gaps(spark):
    rows = [
        samples.event(day, "A", event_time=f"2024-01-{day:02}T10:59")
        for day in range(1, 31)
    ]
    latest_df = dashboard.latest_activity(dashboard.hourly_counts(events(spark, rows)))
    assert collect_sorted_rows(latest_df) == [
        (day - 6, f"2024-01-{day:02} 10:00", 1) for day in range(7, 31)
    ]


def test_recent_events_are_ordered_by_arrival_not_event_time(spark):
    rows = [
        samples.event(seq, "A", event_time=f"{2300 - seq}-01-01")
        for seq in range(1, 206)
    ]
    recent_df = dashboard.recent_events(events(spark, rows))
    assert collect_sorted_rows(recent_df, "pos", "seq") == [
        (pos, 206 - pos) for pos in range(1, 51)
    ]


def test_window_end_is_exclusive(spark):
    times = [
        "2024-01-01T10:00:00",
        "2024-01-01T10:00:59.999999",
        "2024-01-01T10:01:00",
        "bad",
    ]
    rows = [samples.event(seq, "A", event_time=time) for seq, time in enumerate(times)]
    windows_df = timeline.window_totals(
        plays.parse_event_times(events(spark, rows)), "event_ts"
    )
    assert [
        total
        for _, total in collect_sorted_rows(windows_df, "window_start", "total_ms")
    ] == [2000, 1000]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_result_documents_match_reference_sql_and_preserve_order(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)

    def fetch_ordered(query, *excluded_columns):
        projection = f"* EXCLUDE ({', '.join(['pos', *excluded_columns])})"
        return records(
            run_sql(f"SELECT {projection} FROM ({query}) ORDER BY pos", data_dir)
        )

    (totals,) = records(run_sql(dashboard_sql.LISTENING_TOTALS, data_dir))
    top = fetch_ordered(dashboard_sql.TOP_ARTISTS)
    recent = fetch_ordered(dashboard_sql.RECENT_EVENTS, "seq")
    leaderboard = fetch_ordered(dashboard_sql.LEADERBOARD_SNAPSHOT, "total")
    hourly_counts = {
        row["hour_key"]: row["plays"]
        for row in fetch_ordered(dashboard_sql.LATEST_ACTIVITY)
    }

    rows = queries.result_documents(spark, str(data_dir)).collect()
    documents = {row.document: (row.entries, json.loads(row.body)) for row in rows}
    assert documents == {
        "top_artists": (len(top), {"top_artists": top}),
        "listening_totals": (1, totals),
        "latest_activity": (len(hourly_counts), {"hourly_activity": hourly_counts}),
        "recent_events": (len(recent), {"events": recent}),
        "leaderboard_snapshot": (
            len(leaderboard),
            {"top5": leaderboard, "total": totals["total_events"]},
        ),
    }
    assert list(documents["latest_activity"][1]["hourly_activity"]) == sorted(
        hourly_counts
    )
