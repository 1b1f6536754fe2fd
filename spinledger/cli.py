"""Command-line interface with one subcommand per deployable job, plus one for named queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spinledger.operators import dashboard, decode, documents
from spinledger.operators.timeline import WINDOW_SECONDS
from spinledger.plans.catalog import named_queries
from spinledger.session import build_session, fallback_settings
from spinledger.sources.history_csv import watch_settings
from spinledger.sources.tables import HISTORY_FILES, OFFSET_COMMITS, PLAY_EVENTS
from spinledger.sources.topics import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    Topic,
    open_topic,
)
from spinledger.streaming import plays
from spinledger.streaming.archive import RawArchive
from spinledger.streaming.history_store import HistoryStore
from spinledger.streaming.ingest import HistoryIngest
from spinledger.streaming.job import StreamJob
from spinledger.streaming.leaderboard import LeaderboardFeed
from spinledger.streaming.statistics import GroupConsumer, ListeningStats
from spinledger.streaming.system import ListeningSystem, LiveSystem
from spinledger.streaming.views import ArtistTotals
from spinledger.streaming.warehouse import PlayWarehouse
from spinledger.streaming.windows import GRACE_SECONDS, WallClockWindows, WindowReport
from spinledger.toolkit.folders import UNLIMITED_FILE_AGE, Folder

PLAY_JOBS = {
    "days": plays.DailyArtistPlays,
    "sliding": plays.SlidingTopArtists,
    "resend-free": plays.DeduplicatedStats,
    "milestones": plays.ArtistMilestones,
    "heavy": plays.ArtistHeavyHitters,
}
DOCUMENTS = {
    "top_artists": documents.top_artists,
    "totals": documents.listening_totals,
    "activity": documents.latest_activity,
    "recent": documents.recent_events,
    "leaderboard": documents.leaderboard,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spinledger").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every valid row of a folder of history CSV files to the topic."""
    job = HistoryIngest(Folder(spark, args.output), _open_topic_from_args(args))
    if args.live or args.new_only:
        with fallback_settings(spark, watch_settings(spark, args.input)):
            job.watch_folder(args.input, args.live).awaitTermination()
    else:
        job.publish_folder(args.input)


def _run_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update and publish top artists, totals, hourly activity and recent events."""
    time_fields = (
        decode.PLAY_TIME_FIRST if args.by_play_time else decode.SEND_TIME_FIRST
    )
    _consume(ListeningStats(Folder(spark, args.output), args.limit, time_fields), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report listening time with one line per artist and arrival-time window."""
    job = WindowReport(
        Folder(spark, args.output), args.window_seconds, args.grace_seconds
    )
    _consume(job, args)
    if args.final:
        job.close_all()


def _run_wall_clock(spark: SparkSession, args: argparse.Namespace) -> None:
    """Emit listening time per artist and processing-time window."""
    job = WallClockWindows(
        Folder(spark, args.output), args.window_seconds, args.console
    )
    if args.live:
        _consume(job, args)
    else:
        job.drain(_open_topic_from_args(args))


def _run_leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the top five artists and the total event count whenever the count changes."""
    _consume(LeaderboardFeed(Folder(spark, args.output)), args)


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive raw topic messages to a table partitioned by arrival date."""
    _consume(RawArchive(Folder(spark, args.output)), args)


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute artist totals, resuming from a consumer group's committed offsets."""
    folder = Folder(spark, args.output)
    commits_df = spark.read.schema(OFFSET_COMMITS).parquet(args.commits)
    _consume(
        GroupConsumer(folder, [ArtistTotals(folder)], args.group, commits_df), args
    )


def _run_system(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a folder of history files, and run the statistics and report jobs on the topic."""
    folder = Folder(spark, args.output)
    if args.live:
        with LiveSystem(folder, _open_topic_from_args(args), args.input) as system:
            system.await_termination()
    else:
        ListeningSystem(folder, _open_topic_from_args(args)).run(args.input)


def _run_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load archived plays into the warehouse's play, artist and track tables."""
    PlayWarehouse(Folder(spark, args.output)).load(
        spark.read.schema(PLAY_EVENTS).parquet(args.input)
    )


def _run_play_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a folder of archived play events through the selected job."""
    reader = spark.readStream.schema(PLAY_EVENTS).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    job = PLAY_JOBS[args.job](Folder(spark, args.output))
    job.start(
        reader.parquet(args.input, recursiveFileLookup=True), args.live
    ).awaitTermination()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge uploads into the history table, deduplicating each listener's plays."""
    uploads_df = spark.read.schema(HISTORY_FILES).parquet(args.input)
    HistoryStore(Folder(spark, args.output)).load(uploads_df)


def _show_document(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a stats or leaderboard result as dashboard JSON."""
    folder = Folder(spark, args.output)
    if args.result == "leaderboard":
        result_df = LeaderboardFeed(folder).newest()
    elif args.result == "top_artists" and args.limit is not None:
        result_df = ListeningStats(folder).top_artists(args.limit)
    else:
        result_df = ListeningStats(folder).results()[args.result]
    print(DOCUMENTS[args.result](result_df).first().body)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of input tables."""
    result_df = named_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_topic_from_args(args: argparse.Namespace) -> Topic:
    return open_topic(args.broker, args.topic, args.partitions)


def _consume(job: StreamJob, args: argparse.Namespace) -> None:
    job.consume(
        _open_topic_from_args(args), args.live, args.from_start
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", required=True, help="the job's folder: tables and checkpoint"
    )

    topic = argparse.ArgumentParser(add_help=False, parents=[output])
    topic.add_argument(
        "--broker", required=True, help="kafka://host:port, or a folder instead"
    )
    topic.add_argument("--topic", default=DEFAULT_TOPIC, help="the topic's name")
    topic.add_argument(
        "--partitions", type=int, default=DEFAULT_PARTITIONS, help="of the topic"
    )

    files = argparse.ArgumentParser(add_help=False, parents=[topic])
    files.add_argument(
        "--input", required=True, help="a history CSV file, or a folder of them"
    )

    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--live", action="store_true", help="keep running, instead of catching up"
    )

    consumer = argparse.ArgumentParser(add_help=False, parents=[topic, live])
    consumer.add_argument(
        "--from-start",
        action=argparse.BooleanOptionalAction,
        help="begin a new job at the oldest message (default: unless it is live)",
    )

    windows = argparse.ArgumentParser(add_help=False, parents=[consumer])
    windows.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)

    parser = argparse.ArgumentParser(
        prog="spinledger", description="Listening analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, func, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = func.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=func)
        return subparser

    ingest = add_command("ingest", _run_ingest, files, live)
    ingest.add_argument(
        "--new-only", action="store_true", help="skip files published this way"
    )
    stats = add_command("stats", _run_stats, consumer)
    stats.add_argument(
        "--limit", type=int, default=dashboard.TOP_ARTISTS, help="top artists"
    )
    stats.add_argument(
        "--by-play-time", action="store_true", help="hours as played, not as sent"
    )
    report = add_command("report", _run_report, windows)
    report.add_argument("--grace-seconds", type=int, default=GRACE_SECONDS)
    report.add_argument(
        "--final", action="store_true", help="write all lines after catching up"
    )
    wall_clock = add_command("wall-clock", _run_wall_clock, windows)
    wall_clock.add_argument(
        "--console", action="store_true", help="print lines, store nothing"
    )
    add_command("leaderboard", _run_leaderboard, consumer)
    add_command("archive", _run_archive, consumer)
    resume = add_command("resume", _run_resume, consumer)
    resume.add_argument(
        "--group", required=True, help="the consumer group to take over from"
    )
    resume.add_argument(
        "--commits", required=True, help="the Parquet log of saved positions"
    )
    add_command("system", _run_system, files, live)
    warehouse = add_command("warehouse", _run_warehouse, output)
    warehouse.add_argument("--input", required=True, help="a play_events Parquet table")
    play_job = add_command("plays", _run_play_job, output, live)
    play_job.add_argument("job", choices=PLAY_JOBS)
    play_job.add_argument(
        "--input", required=True, help="a folder of play_events Parquet files"
    )
    merge = add_command("merge", _merge, output)
    merge.add_argument("--input", required=True, help="a history_files Parquet table")
    show = add_command("show", _show_document, output)
    show.add_argument("result", choices=DOCUMENTS)
    show.add_argument(
        "--limit", type=int, help="of top_artists; -k gives all but the last k"
    )
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder of the input tables")
    query.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    return parser
