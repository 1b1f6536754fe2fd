"""Tests for the end-to-end streaming system, ingest progress and warehouse, on synthetic data."""

from datetime import timedelta

import pytest

from spinledger.plans import ingest, messages, messages_sql
from spinledger.plans.shared_sql import parse_timestamp
from spinledger.sources.topics import FolderTopic
from spinledger.streaming import warehouse
from spinledger.streaming.ingest import HistoryIngest
from spinledger.streaming.system import LiveSystem
from spinledger.streaming.warehouse import PlayWarehouse
from tests import samples
from tests.samples import NOON, event, make_message
from tests.support import (
    assert_tables_equal,
    failing_after,
    collect_sorted_rows,
    run_sql,
)


def test_late_arriving_files_reach_every_sink_exactly_once(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_landing_file(name, records):
        (landing_dir / "_pending").write_text(f"artist_name,ms_played\n{records}")
        (landing_dir / "_pending").rename(landing_dir / name)

    def make_system():
        return LiveSystem(
            folder / "jobs", FolderTopic((folder / "topic").path), str(landing_dir), 1
        )

    with make_system() as system:
        write_landing_file("first.csv", "A,10\nA,oops\nB,5\n")
        system.settle()
        assert collect_sorted_rows(system.artists()) == [
            ("A", 1, 10, 10, 2),
            ("B", 1, 5, 5, 2),
        ]
        write_landing_file("while stopping.csv", "B,1\n")
    assert not spark.streams.active
    write_landing_file("while stopped.csv", "B,2\n")
    with make_system() as system:
        system.settle()

    assert collect_sorted_rows(system.artists()) == [
        ("A", 1, 10, 10, 4),
        ("B", 3, 8, 8, 4),
    ]
    assert collect_sorted_rows(
        system.stats.results()["top_artists"], "pos", "artist"
    ) == [(1, "B"), (2, "A")]
    assert collect_sorted_rows(system.ingest.rejected.read(), "bad_value") == [
        ("oops",)
    ]


def test_idle_file_stream_runs_no_jobs_for_published_files(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    for listener_id in range(40):
        (landing_dir / f"listener-{listener_id}").mkdir(parents=True)
        (landing_dir / f"listener-{listener_id}" / "plays.csv").write_text(
            "artist_name,ms_played\nA,10\n"
        )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    topic = FolderTopic((folder / "topic").path)

    with LiveSystem(folder / "jobs", topic, str(landing_dir), 1) as system:
        system.settle()
        (ingest_run_id,) = (
            str(query.runId)
            for query in spark.streams.active
            if str(landing_dir) in query.lastProgress.sources[0].description
        )
        publish_job_ids = set(get_job_ids(ingest_run_id))
        system.settle()
        assert publish_job_ids
        assert not set(get_job_ids(ingest_run_id)) - publish_job_ids

    assert collect_sorted_rows(system.artists()) == [("A", 40, 400, 400, 40)]
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold", None)
        is None
    )


def test_progress_is_reported_incrementally_and_only_for_sent_rows(
    spark, folder, tmp_path, monkeypatch
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name in "abc":
        (input_dir / f"{name}.csv").write_text("ms_played\noops\n" + "1\n" * 700)
    job = HistoryIngest(folder / "job", FolderTopic((folder / "topic").path))
    snapshots = []

    def publish_spy(topic, *args, original_publish=FolderTopic.publish):
        snapshots.append(
            (
                topic.read(spark).count(),
                collect_sorted_rows(job.progress.read(), "sent"),
            )
        )
        original_publish(topic, *args)

    monkeypatch.setattr(FolderTopic, "publish", publish_spy)
    assert tuple(job.publish_folder(str(input_dir), files_per_group=1)) == (2100, 3)
    assert snapshots == [(0, []), (700, []), (1400, [(1000,)])]
    assert collect_sorted_rows(job.progress.read().drop("run")) == [
        ("done", 2100, 3, None, None),
        ("progress", 1000, 2, f"file:{input_dir}/b.csv", 301),
        ("progress", 2000, 3, f"file:{input_dir}/c.csv", 601),
    ]


def test_warehouse_matches_archive_with_unique_surrogate_keys(spark, awkward_dir):
    expected_sql = f"""
        SELECT seq, ({parse_timestamp("play_time")})::DATE AS play_date, artist_name, track_name,
            min(seq) OVER (PARTITION BY artist_name, track_name) AS track_first_seq,
            coalesce(duration_ms, 0) AS duration_ms
        FROM play_events"""
    actual = ingest.play_warehouse_job(spark, str(awkward_dir)).toArrow()
    assert_tables_equal(
        actual.drop(["artist_id", "track_id"]), run_sql(expected_sql, awkward_dir)
    )
    for columns in (
        ["artist_id", "artist_name"],
        ["track_id", "artist_name", "track_name"],
    ):
        dimension_rows = set(zip(*actual.select(columns).to_pydict().values()))
        ids = {row[0] for row in dimension_rows} - {None}
        assert (
            len(ids) == len({row[1:] for row in dimension_rows}) == len(dimension_rows)
        )


def test_surrogate_keys_are_stable_across_incremental_failed_and_repeated_loads(
    spark, folder
):
    play_warehouse = PlayWarehouse(folder / "warehouse")
    play_warehouse.load(
        samples.make_dataframe(spark, "play_events", [event(5, "M"), event(6, None)])
    )
    initial_keys = collect_sorted_rows(
        play_warehouse.named_plays(), "seq", "artist_id", "track_id"
    )
    incremental_df = samples.make_dataframe(
        spark, "play_events", [event(1, "M"), event(2, "A"), event(6, None)]
    )
    with failing_after(warehouse, "_with_ids"):
        play_warehouse.load(incremental_df)
    assert [table.count() for table in play_warehouse.tables().values()] == [2, 2, 2]
    play_warehouse.load(incremental_df)
    play_warehouse.load(incremental_df)

    assert [table.count() for table in play_warehouse.tables().values()] == [3, 3, 4]
    assert (
        collect_sorted_rows(
            play_warehouse.named_plays(), "seq", "artist_id", "track_id"
        )[2:]
        == initial_keys
    )
    assert collect_sorted_rows(
        play_warehouse.named_plays(), "seq", "track_first_seq"
    ) == [(1, 1), (2, 2), (5, 1), (6, 6)]


@pytest.mark.parametrize("extra_us", [0, 1])
def test_detects_outage_when_arrival_gap_exceeds_five_minutes(
    spark, tmp_path, extra_us
):
    arrivals = [("a", 0, 0), ("a", 0, 1), ("a", 5, 0), ("b", 9, 0)]
    arrivals += [("a", 10, extra_us), ("a", 15, 0), ("a", 15, extra_us)]
    rows = [
        make_message(
            seq,
            b"",
            topic=topic,
            arrived_at=NOON + timedelta(minutes=minutes, microseconds=us),
        )
        for seq, (topic, minutes, us) in enumerate(arrivals)
    ]
    outages_df = messages.topic_outages(
        spark, str(samples.write_tables(tmp_path, topic_messages=rows))
    )
    assert_tables_equal(
        outages_df.toArrow(), run_sql(messages_sql.TOPIC_OUTAGES, tmp_path)
    )
    expected = [("a", 2, 2)] * extra_us + [("b", 1, 0)]
    assert (
        collect_sorted_rows(outages_df, "topic", "messages_before", "messages_after")
        == expected
    )
