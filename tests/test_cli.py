"""End-to-end CLI tests, from CSV input to published results."""

import json

import pytest

from spinledger import cli
from spinledger.plans.ingest_sql import HISTORY_MERGE_UPSERT
from spinledger.streaming.archive import RawArchive
from spinledger.streaming.history_store import HistoryStore
from spinledger.streaming.plays import ArtistMilestones
from spinledger.streaming.windows import WindowReport
from spinledger.toolkit.folders import Folder
from tests.support import collect_sorted_rows, run_sql

# Synthetic test data.
HISTORY_CSV = """ts,artist_name,ms_played
2024-01-01T10:00:00,Second Band,60000
2024-01-01T10:03:00,First Band,90000
2024-01-01T11:06:00,First Band,30000
2024-01-01T11:09:00,Second Band,n/a
2024-01-01T11:12:00,Second Band,30000
"""


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        cli.main([str(arg) for arg in args], spark)

    (tmp_path / "history.csv").write_text(HISTORY_CSV)
    return run_command


def test_independent_jobs_share_data_through_topic(spark, tmp_path, run, capsys):
    def run_job(name, *options):
        run(name, "--broker", tmp_path / "topic", "--output", tmp_path / name, *options)
        return Folder(spark, tmp_path / name)

    def get_show_output(name, *options):
        run("show", *options, "--output", tmp_path / name)
        return json.loads(capsys.readouterr().out)

    run_job("ingest", "--input", tmp_path / "history.csv")
    run_job("stats", "--by-play-time")
    run_job("leaderboard")
    hourly_counts = {"2024-01-01 10:00": 2, "2024-01-01 11:00": 2}
    assert get_show_output("stats", "activity") == {"hourly_activity": hourly_counts}
    top_artist = {"artist": "Second Band", "plays": 2}
    assert get_show_output("stats", "top_artists", "--limit", -1) == {
        "top_artists": [top_artist | {"total_minutes": 1.5}]
    }
    assert get_show_output("leaderboard", "leaderboard") == {
        "top5": [top_artist, {"artist": "First Band", "plays": 2}],
        "total": 4,
    }
    assert WindowReport(run_job("report", "--final")).lines.read().count() == 2
    assert RawArchive(run_job("archive")).read().count() == 4


def test_console_sink_writes_only_checkpoint(tmp_path, run):
    broker_args = ("--broker", tmp_path / "topic")
    run(
        "ingest",
        *broker_args,
        "--output",
        tmp_path / "ingest",
        "--input",
        tmp_path / "history.csv"
    )
    run(
        "wall-clock",
        *broker_args,
        "--output",
        tmp_path / "job",
        "--window-seconds",
        1,
        "--console"
    )
    assert [path.name for path in (tmp_path / "job").iterdir()] == ["checkpoint"]


def test_milestone_and_merge_jobs_read_parquet_tables(
    spark, tmp_path, run, awkward_dir
):
    archive = awkward_dir / "play_events.parquet"
    uploads = awkward_dir / "history_files.parquet"
    run("plays", "milestones", "--input", archive, "--output", tmp_path / "job")
    run("merge", "--input", uploads, "--output", tmp_path / "job")
    folder = Folder(spark, tmp_path / "job")
    milestones_df = ArtistMilestones(folder).read()
    merged_df = HistoryStore(folder).plays.read()
    assert ("Hit Maker", 100) in collect_sorted_rows(
        milestones_df, "artist_name", "milestone"
    )
    assert merged_df.count() == len(run_sql(HISTORY_MERGE_UPSERT, awkward_dir))


def test_named_query_writes_result(spark, tmp_path, run, awkward_dir):
    run("query", "top_artists", "--data", awkward_dir, "--output", tmp_path / "result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(result_df, "pos", "artist")[0] == (1, "Hit Maker")
