"""Test streaming jobs with restarts, failures, idle periods and late data on synthetic input."""

import itertools
import json
import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spinledger.operators.plays import normalize_archive
from spinledger.operators.topic_health import latest_committed_offsets
from spinledger.plans import ingest, streams, streams_sql
from spinledger.plans.messages_sql import ARTIST_DURATION_PAIRS
from spinledger.sources import tables
from spinledger.sources.topics import FolderTopic, with_bigint_seq
from spinledger.streaming import views
from spinledger.streaming.archive import RawArchive
from spinledger.streaming.history_store import HistoryStore
from spinledger.streaming.ingest import HistoryIngest, republish_archive
from spinledger.streaming.leaderboard import LeaderboardFeed
from spinledger.streaming.plays import (
    DailyArtistPlays,
    ArtistMilestones,
    DeduplicatedStats,
    SlidingTopArtists,
)
from spinledger.streaming.statistics import EventConsumer, GroupConsumer, ListeningStats
from spinledger.streaming.windows import WallClockWindows, WindowReport
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.scratch import shared_folder
from tests import samples
from tests.samples import NOON, make_message
from tests.support import (
    assert_tables_equal,
    failing_after,
    records,
    collect_sorted_rows,
    run_sql,
    wait_until,
)


class StreamInputDirectory:
    """A streaming source directory to which tests add one Parquet file at a time."""

    def __init__(self, folder, table="topic_messages"):
        self.path = Path(folder.path, "inbox")
        self.table = table
        self.spark = folder.spark
        self.path.mkdir()
        self.topic = FolderTopic(str(self.path), name=None)

    def add(self, *rows):
        staging_file = self.path / "_pending"
        pq.write_table(samples.table(self.table, list(rows)), staging_file)
        staging_file.rename(self.path / f"{len(os.listdir(self.path))}.parquet")

    def stream(self):
        return self.spark.readStream.schema(samples.SCHEMAS[self.table]).parquet(
            str(self.path)
        )


@pytest.fixture
def inbox(folder):
    return StreamInputDirectory(folder)


def make_play_message(seq, artist, duration_ms=1000, **columns):
    return make_message(
        seq, {"artist_name": artist, "duration_ms": duration_ms}, **columns
    )


@contextmanager
def running(query):
    try:
        yield query
        assert query.exception() is None
    finally:
        query.stop()


def closed_report(job):
    job.close_all()
    return job.report()


@pytest.mark.parametrize(
    ("job_type", "table", "result", "statement"),
    [
        (
            ListeningStats,
            "topic_messages",
            ListeningStats.overview,
            "LISTENING_STATS_JOB",
        ),
        (LeaderboardFeed, "topic_messages", LeaderboardFeed.newest, "LEADERBOARD_FEED"),
        (WindowReport, "topic_messages", closed_report, "ARTIST_WINDOW_REPORT_JOB"),
        (DailyArtistPlays, "play_events", DailyArtistPlays.read, "ARTIST_DAILY_UPSERT"),
        (
            SlidingTopArtists,
            "play_events",
            SlidingTopArtists.read,
            "SLIDING_TOP_ARTISTS",
        ),
        (
            DeduplicatedStats,
            "play_events",
            DeduplicatedStats.read,
            "RESEND_FREE_ARTIST_STATS",
        ),
        (ArtistMilestones, "play_events", ArtistMilestones.read, "ARTIST_MILESTONES"),
    ],
)
def test_batch_replay_is_idempotent(
    folder, awkward_dir, job_type, table, result, statement
):
    rows = samples.generate_edge_case_tables()[table]
    # Only ArtistMilestones requires ordered batches. All other jobs get out-of-order input.
    if job_type is ArtistMilestones:
        rows.sort(key=lambda row: row["seq"])
    inbox = StreamInputDirectory(folder, table)
    inbox.add(*rows[:200])
    job_type(folder).catch_up(inbox.stream())
    inbox.add(*rows[200:500])
    with failing_after(job_type, "process"):
        job_type(folder).catch_up(inbox.stream())
    inbox.add(*rows[500:])
    job_type(folder).catch_up(inbox.stream())

    expected = run_sql(getattr(streams_sql, statement), awkward_dir)
    assert_tables_equal(with_bigint_seq(result(job_type(folder))).toArrow(), expected)


@pytest.mark.parametrize("live", [False, True])
def test_unordered_backlog_uses_bounded_batches_and_emits_each_line_once(
    folder, inbox, awkward_dir, live
):
    for rows in itertools.batched(
        samples.generate_edge_case_tables()["topic_messages"], 250
    ):
        inbox.add(*rows)
    job = WindowReport(folder)
    topic = replace(inbox.topic, batch_bytes_per_core=1)
    with running(job.consume(topic, live, from_start=True)) as query:
        wait_until(lambda: job.settled_since or not query.isActive)
    if live:
        # The third batch already detected that the backlog was drained.
        assert [name.partition("_")[2] for name in job.lines.folder.names()] == ["2"]
    job.close_all()

    assert sum(batch.numInputRows > 1 for batch in query.recentProgress) == 3
    lines = job.lines.read().select("report_line").toArrow()
    assert_tables_equal(lines, run_sql(streams_sql.REPORT_SINK, awkward_dir))
    assert job.late_lines.read().isEmpty()
    text = b"".join(
        file.read_bytes() for file in Path(job.lines.folder.path).rglob("part*.txt")
    )
    expected = "".join(f"{line}\n" for line in lines["report_line"].to_pylist())
    assert sorted(text.decode().split("\n")) == sorted(expected.split("\n"))


def test_artist_name_with_newline_produces_one_record(spark, tmp_path):
    samples.write_tables(tmp_path, topic_messages=[make_play_message(1, "two\nlines")])
    ((line,),) = collect_sorted_rows(streams.report_sink(spark, str(tmp_path)))
    assert "two\nlines" in line and line.endswith("0.0")


def test_small_batch_does_not_shuffle_full_artist_state(spark, folder):
    def make_events(start_seq, count, artist):
        return spark.range(start_seq, start_seq + count).selectExpr(
            "id AS seq",
            f"string({artist}) AS artist_name",
            "'Tune' AS track_name",
            "60000L AS duration_ms",
            "string(NULL) AS event_time",
            "'web' AS platform",
        )

    def get_shuffle_write_bytes():
        status_store = spark.sparkContext._jsc.sc().statusStore()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executorList(True).head().totalShuffleWrite()

    job = ListeningStats(folder, top_limit=3)
    for batch_id, events_df in enumerate(
        [make_events(0, 10**6, "id"), make_events(10**6, 10, "777 + id % 2")]
    ):
        bytes_before = get_shuffle_write_bytes()
        for view in job.views:
            view.update(events_df, batch_id)
        job.conclude(events_df, batch_id)
    assert get_shuffle_write_bytes() - bytes_before < 20_000
    expected = [(1, "777", 6, 6.0), (2, "778", 6, 6.0), (3, "0", 1, 1.0)]
    assert collect_sorted_rows(job.results()["top_artists"]) == expected
    assert collect_sorted_rows(
        job.results()["totals"], "total_minutes", "total_events"
    ) == [(1_000_010,) * 2]


def test_negative_limit_does_not_leak_scratch_tables(spark, folder, inbox):
    initial_names = shared_folder(spark).names()
    job = ListeningStats(folder, top_limit=-1)
    for seq, artist in enumerate("AB"):
        inbox.add(make_play_message(seq, artist))
        job.consume(inbox.topic).awaitTermination()
    assert collect_sorted_rows(job.results()["top_artists"], "artist") == [("A",)]
    assert shared_folder(spark).names() == initial_names


def test_partial_batch_statistics_are_not_visible_to_readers(folder, inbox):
    inbox.add(make_play_message(1, "A"))
    ListeningStats(folder).consume(inbox.topic).awaitTermination()
    published = collect_sorted_rows(ListeningStats(folder).overview())

    inbox.add(
        make_play_message(2, "B"),
        make_play_message(3, "B"),
        make_message(4, b"\xff", msg_key=b"k"),
    )
    with failing_after(views.ArtistTotals, "update"):
        ListeningStats(folder).consume(inbox.topic).awaitTermination()
    assert collect_sorted_rows(ListeningStats(folder).overview()) == published

    job = ListeningStats(folder, top_limit=1)
    job.consume(inbox.topic).awaitTermination()
    assert collect_sorted_rows(job.results()["top_artists"]) == [(1, "B", 2, 0.03)]
    assert collect_sorted_rows(job.results()["recent"])[0] == (
        1,
        3,
        "B",
        "Unknown",
        1000,
        None,
        "web",
    )
    quarantined = collect_sorted_rows(
        job.quarantine.read(), "seq", "msg_key", "msg_value", "reject_reason"
    )
    assert quarantined == [(4, b"k", b"\xff", "malformed_json")]


def test_live_feed_starts_at_latest_offset_and_emits_only_on_change(folder, inbox):
    inbox.add(make_play_message(1, "Before the start"))
    job = LeaderboardFeed(folder)
    with running(job.consume(inbox.topic, live=True)) as query:
        for rows in (
            [make_play_message(2, "A"), make_play_message(3, "B", topic_partition=7)],
            [make_message(4, b"{")],
        ):
            inbox.add(*rows)
            query.processAllAvailable()
    inbox.add(make_play_message(5, "B"))
    LeaderboardFeed(folder).consume(inbox.topic).awaitTermination()

    entries = [(2, 1, "A", 1), (2, 2, "B", 1), (3, 1, "B", 2), (3, 2, "A", 1)]
    assert collect_sorted_rows(job.feed.read()) == entries
    assert collect_sorted_rows(LeaderboardFeed(folder).newest()) == entries[2:]


def test_feed_compacts_entries(spark, folder):
    feed = LeaderboardFeed(folder).feed
    entries = [(total, 1, "A", total) for total in range(1, 10)]
    for total, *_ in entries:
        exprs = [
            f"{total}L AS total",
            "1L AS pos",
            "'A' AS artist",
            f"{total}L AS plays",
        ]
        feed.upsert(
            spark.range(1, numPartitions=1).selectExpr(*exprs), batch_id=3 * total
        )
    assert collect_sorted_rows(feed.read()) == entries
    assert len({Path(file).parent for file in feed.read().inputFiles()}) == 2


def test_report_writes_each_line_once_and_retains_late_messages(folder, inbox):
    def make_arrival(seconds):
        return {"arrived_at": NOON + timedelta(seconds=seconds)}

    def read_totals(log):
        lines = collect_sorted_rows(log.read(), "report_line")
        return sorted(int(line.split("|")[1].split()[-1]) for (line,) in lines)

    job = WindowReport(folder, grace_seconds=10)
    for rows in (
        [
            make_play_message(1, "A", 1, **make_arrival(0)),
            make_play_message(2, "A", 20, **make_arrival(75)),
        ],
        [make_play_message(3, "A", 2, **make_arrival(59))],
    ):
        inbox.add(*rows)
        job.consume(inbox.topic).awaitTermination()
        assert read_totals(job.lines) == []
    with running(job.consume(inbox.topic, live=True)):
        wait_until(lambda: read_totals(job.lines))
        inbox.add(make_play_message(4, "A", 4, **make_arrival(30)))
        wait_until(lambda: read_totals(job.late_lines))
    job.close_all()

    assert (read_totals(job.lines), read_totals(job.late_lines)) == ([3, 20], [4])
    assert collect_sorted_rows(job.report(), "total_ms") == [(7,), (20,)]


def test_replayed_report_batch_does_not_duplicate_lines(folder, inbox):
    inbox.add(
        make_play_message(1, "A"),
        make_play_message(2, "A", arrived_at=NOON + timedelta(minutes=2)),
    )
    with failing_after(WindowReport, "process"):
        WindowReport(folder).consume(
            inbox.topic, live=True, from_start=True
        ).awaitTermination()
    job = WindowReport(folder)
    with running(job.consume(inbox.topic, live=True)):
        wait_until(lambda: job.settled_since)
    assert (job.lines.read().count(), job.late_lines.read().count()) == (2, 0)


def test_live_report_closes_windows_on_idle_topic(folder, inbox):
    inbox.add(make_play_message(1, "A"))
    job = WindowReport(folder)
    with running(job.consume(inbox.topic, live=True, from_start=True)):
        wait_until(lambda: job.lines.read().count())
    inbox.add(make_play_message(2, "A"))
    job.consume(inbox.topic).awaitTermination()
    assert collect_sorted_rows(job.report(), "artist_name", "total_ms") == [("A", 2000)]
    assert job.lines.read().count() == 1


def test_wall_clock_windows_close_on_idle_topic_without_emitting_early(folder, inbox):
    inbox.add(
        make_play_message(1, "A", 60_000),
        make_play_message(2, "A", 90_000),
        make_play_message(3, None, 0),
        make_message(4, b"{"),
    )
    job = WallClockWindows(folder, window_seconds=3)
    with running(job.consume(inbox.topic, live=True, from_start=True)):
        wait_until(lambda: job.emitted().count() == 2)
    inbox.add(make_play_message(5, "B"))
    job.drain(inbox.topic)

    emitted_df = job.emitted()
    assert collect_sorted_rows(emitted_df, "artist_name", "total_ms") == [
        (None, 0),
        ("A", 150_000),
        ("B", 1000),
    ]
    for window in records(emitted_df):
        assert window["window_start"] + timedelta(seconds=3) == window["window_end"]
        assert window["window_end"] <= window["emitted_at"]


def test_wall_clock_windows_sum_to_total_duration_per_artist(spark, awkward_dir):
    statement = f"""
        SELECT artist_name, sum(duration_ms)::BIGINT AS total_ms, 0::BIGINT AS repeated_windows
        FROM ({ARTIST_DURATION_PAIRS}) GROUP BY artist_name"""
    actual_df = streams.window_close_emission(spark, str(awkward_dir), 1).filter(
        "window_count >= 1"
    )
    assert_tables_equal(
        actual_df.drop("window_count").toArrow(), run_sql(statement, awkward_dir)
    )


def test_consumer_group_resumes_from_rewound_offset_and_commits_new_offsets(
    spark, folder, inbox
):
    def make_commit(group, offset, minute):
        commit_key = {"consumer_group": group, "topic": "plays", "topic_partition": 0}
        return commit_key | {
            "next_offset": offset,
            "committed_at": NOON + timedelta(minutes=minute),
        }

    commits = [
        make_commit("ours", 9, 0),
        make_commit("ours", 2, 1),
        make_commit("theirs", 0, 2),
    ]
    totals = views.ArtistTotals(folder)
    job = GroupConsumer(
        folder,
        [totals],
        "ours",
        samples.make_dataframe(spark, "offset_commits", commits),
    )
    inbox.add(
        make_play_message(1, "Read"),
        make_play_message(2, "Unread"),
        make_message(3, b""),
    )
    inbox.add(make_play_message(4, "Old", topic_partition=1))
    job.consume(inbox.topic).awaitTermination()
    assert collect_sorted_rows(
        job.new_commits.read(), "topic_partition", "next_offset"
    ) == [(0, 4), (1, 5)]

    inbox.add(make_play_message(5, "New", topic_partition=1))
    job.consume(inbox.topic).awaitTermination()
    job.consume(inbox.topic).awaitTermination()
    assert collect_sorted_rows(totals.read(), "artist_name", "plays") == [
        ("New", 1),
        ("Unread", 1),
    ]
    offsets_df = latest_committed_offsets(job.new_commits.read())
    assert collect_sorted_rows(offsets_df) == [
        ("ours", "plays", 0, 4),
        ("ours", "plays", 1, 6),
    ]


def test_archive_seeds_statistics_only_once(spark, folder, inbox):
    archive_df = normalize_archive(
        samples.make_dataframe(spark, "play_events", [samples.event(1, "A")])
    )
    for seq in (1, 2):
        inbox.add(make_play_message(seq, "A"))
        totals = views.RebuiltArtistTotals(folder)
        totals.seed(archive_df)
        EventConsumer(folder, [totals]).consume(inbox.topic).awaitTermination()
    assert collect_sorted_rows(totals.read()) == [("A", 1, 2, 3, 3000)]


def test_raw_archive_is_lossless_and_partitioned_by_date(
    spark, folder, inbox, awkward_dir
):
    inbox.add(*samples.generate_edge_case_tables()["topic_messages"])
    job = RawArchive(folder)
    job.consume(inbox.topic).awaitTermination()
    source_df = tables.topic_messages(spark, str(awkward_dir))
    assert collect_sorted_rows(job.read(), *source_df.columns) == collect_sorted_rows(
        source_df
    )
    assert job.output.names() == [f"arrival_date=2024-04-0{day}" for day in (1, 2, 3)]


def test_raw_source_decodes_values_as_text(spark, awkward_dir):
    values = {
        row["seq"]: row["msg_value"]
        for row in samples.generate_edge_case_tables()["topic_messages"]
    }
    expected = {
        seq: v if v is None else v.decode(errors="replace") for seq, v in values.items()
    }
    assert collect_sorted_rows(
        streams.raw_message_source(spark, str(awkward_dir))
    ) == sorted(expected.items())


def test_landing_files_are_published_exactly_once_despite_failure(
    spark, folder, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = HistoryIngest(folder / "job", FolderTopic((folder / "topic").path))
    (landing_dir / "first [1].csv").write_text(
        "artist_name,ms_played\nA,1\nA,oops\nA,2\n"
    )
    with failing_after(FolderTopic, "publish"):
        job.watch_folder(str(landing_dir), live=False).awaitTermination()
    (landing_dir / "old.csv").write_text("duration_ms,artist_name\n3,A\n")
    os.utime(landing_dir / "old.csv", (10**9, 10**9))
    for _ in range(2):
        job.watch_folder(str(landing_dir), live=False).awaitTermination()

    published = collect_sorted_rows(job.topic.read(spark), "topic_offset", "msg_value")
    assert [json.loads(value)["duration_ms"] for _, value in published] == [1, 2, 3]
    assert collect_sorted_rows(job.counts.read()) == [(1, 1, 0), (3, 2, 1)]
    rejected_row = (
        f"file:{landing_dir}/first [1].csv",
        2,
        "ms_played",
        "oops",
        "bad_duration",
    )
    assert collect_sorted_rows(job.rejected.read()) == [rejected_row]


def test_republished_archive_round_trips(spark, awkward_dir):
    events_by_seq = {
        row["seq"]: row for row in samples.generate_edge_case_tables()["play_events"]
    }
    json_by_seq = dict(
        collect_sorted_rows(ingest.event_json_encode(spark, str(awkward_dir)))
    )
    partition_by_key = {}
    for row in records(ingest.keyed_message_sink(spark, str(awkward_dir))):
        event = events_by_seq.pop(row["seq"])
        del event["arrived_at"], event["seq"]
        assert event.items() <= row.items()
        event["timestamp"] = event.pop("play_time")
        assert (
            json.loads(row["message_json"])
            == json.loads(json_by_seq[row["seq"]])
            == event
        )
        assert row["message_key"] == (event["artist_name"] or None)
        if key := row["message_key"]:
            assert (
                partition_by_key.setdefault(key, row["topic_partition"])
                == row["topic_partition"]
            )
    assert not events_by_seq


def test_archive_is_republished_in_arrival_order(spark, folder, awkward_dir):
    topic = FolderTopic((folder / "topic").path)
    republish_archive(tables.play_events(spark, str(awkward_dir)).repartition(3), topic)
    published = topic.read(spark).orderBy("topic_offset").collect()
    expected_seqs = sorted(
        row["seq"] for row in samples.generate_edge_case_tables()["play_events"]
    )
    assert [int(row.headers["seq"]) for row in published] == expected_seqs


def test_latest_upload_wins_with_out_of_order_and_retried_loads(spark, tmp_path):
    def make_upload(file_id, listener, day, *csv_lines):
        csv_text = "\n".join(["ts,artist_name,ms_played", *csv_lines])
        row = {"file_id": file_id, "listener_id": listener, "csv_text": csv_text}
        return samples.make_dataframe(
            spark, "history_files", [row | {"received_at": NOON + timedelta(day)}]
        )

    correction_df = make_upload(1, 7, 2, "t1,A,11", "t2,A,oops").union(
        make_upload(3, None, 3, "t1,A,99")
    )
    original_df = make_upload(2, 7, 1, "t1,A,10", "t2,A,19", "t2,A,20", ",A,30")
    store = HistoryStore(Folder(spark, tmp_path))
    store.load(correction_df)
    with failing_after(store.set_aside, "upsert"):
        store.load(original_df)
    store.load(original_df)

    assert collect_sorted_rows(store.plays.read(), "play_time", "duration_ms") == [
        ("t1", 11),
        ("t2", 20),
    ]
    rejected_rows = [(1, 2, "bad_duration"), (2, 4, "no_time"), (3, 1, "no_listener")]
    assert collect_sorted_rows(store.set_aside.read()) == rejected_rows
