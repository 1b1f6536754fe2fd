"""Run the streaming jobs as backfills over stored tables. Each returns the job's final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, make_valid_utf8

from spinledger.functions.messages import WIRE_FIELDS
from spinledger.operators import decode, topic_health
from spinledger.operators.dashboard import TOP_ARTISTS
from spinledger.operators.plays import normalize_archive
from spinledger.operators.timeline import WINDOW_SECONDS
from spinledger.sources.tables import (
    offset_commits,
    play_events,
    table_path,
    topic_messages,
)
from spinledger.sources.topics import FolderTopic, with_bigint_seq
from spinledger.streaming import plays, views
from spinledger.streaming.archive import RawArchive, TopicFileSink
from spinledger.streaming.job import StreamJob
from spinledger.streaming.leaderboard import LeaderboardFeed
from spinledger.streaming.replay import replay, replay_in_order
from spinledger.streaming.statistics import EventConsumer, GroupConsumer, ListeningStats
from spinledger.streaming.windows import WallClockWindows, WindowReport
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.parallelism import is_underpartitioned
from spinledger.toolkit.scratch import scratch_folder

STATS_GROUP = "live-stats"


def raw_message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and decode each value as UTF-8, replacing invalid bytes with U+FFFD."""
    text = make_valid_utf8(col("msg_value").cast("string")).alias("message_text")
    job = TopicFileSink(
        scratch_folder(spark, "texts"), lambda messages: messages.select("seq", text)
    )
    job.consume(_open_stored_topic(spark, data_dir)).awaitTermination()
    return with_bigint_seq(job.read())


def json_event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and extract each JSON object's wire fields without applying defaults."""

    def extract_wire_fields(messages: DataFrame) -> DataFrame:
        json_objects = decode.filter_json_objects(
            decode.with_fields(messages, WIRE_FIELDS)
        )
        return json_objects.select("seq", "object.*").withColumnRenamed(
            "timestamp", "play_time"
        )

    job = TopicFileSink(scratch_folder(spark, "objects"), extract_wire_fields)
    job.consume(_open_stored_topic(spark, data_dir)).awaitTermination()
    return with_bigint_seq(job.read())


def raw_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic by arrival date and return a summary of the archive."""
    job = RawArchive(scratch_folder(spark, "raw-archive"))
    _replay_topic(data_dir, job)
    return topic_health.archive_summary(job.read())


def artist_window_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's listening time and report line per one-minute arrival window.

    The stored table is unordered, so windows stay open until the whole table has been read.
    """
    return _run_window_report(spark, data_dir).report()


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of the per-minute report, even if a name contains line breaks."""
    return _run_window_report(spark, data_dir).lines.read().select("report_line")


def window_close_emission(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Emit processing-time windows as they close and aggregate the output per artist."""
    job = WallClockWindows(scratch_folder(spark, "wall-clock"), window_seconds)
    job.drain(_open_stored_topic(spark, data_dir))
    return (
        job.emitted()
        .groupBy("artist_name", "window_start")
        .agg(F.sum("total_ms").alias("total_ms"), count("*").alias("emissions"))
        .groupBy("artist_name")
        .agg(
            F.sum("total_ms").alias("total_ms"),
            F.sum("emissions").alias("window_count"),
            count_if(col("emissions") > 1).alias("repeated_windows"),
        )
    )


def window_close_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `window_close_emission` with one-second windows to avoid a final one-minute wait."""
    return window_close_emission(spark, data_dir, window_seconds=1)


def listening_stats_job(
    spark: SparkSession, data_dir: str, top_limit: int = TOP_ARTISTS
) -> DataFrame:
    """Return the statistics job's top artists, totals, hourly activity and recent events."""
    job = ListeningStats(scratch_folder(spark, "listening-stats"), top_limit)
    job.consume(_open_stored_topic(spark, data_dir)).awaitTermination()
    return with_bigint_seq(job.overview())


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job for several batches and load its snapshot with a separate reader."""
    folder = scratch_folder(spark, "listening-stats")
    _replay_topic(data_dir, ListeningStats(folder))
    return with_bigint_seq(ListeningStats(folder).overview())


def leaderboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest leaderboard feed entry: the top five artists and the total event count."""
    job = LeaderboardFeed(scratch_folder(spark, "leaderboard"))
    _replay_topic(data_dir, job, "seq", "msg_value")
    return job.newest()


def running_artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized all-time play count and listening time per artist."""
    folder = scratch_folder(spark, "artist-stats")
    return _consume_into_view(data_dir, folder, views.ArtistTotals(folder))


def running_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized hourly play counts, including arbitrarily late events."""
    folder = scratch_folder(spark, "hourly-activity")
    return _consume_into_view(data_dir, folder, views.HourlyCounts(folder))


def recent_event_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buffer of the last 200 events, newest first."""
    folder = scratch_folder(spark, "recent-events")
    return _consume_into_view(data_dir, folder, views.RecentEvents(folder))


def archive_then_live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap artist statistics from the archive, then update them from the topic."""
    folder = scratch_folder(spark, "rebuilt-stats")
    totals = views.RebuiltArtistTotals(folder)
    totals.seed(normalize_archive(play_events(spark, data_dir)))
    return _consume_into_view(data_dir, folder, totals)


def resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = STATS_GROUP
) -> DataFrame:
    """Return artist totals for unread messages, resuming from the group's committed offsets."""
    folder = scratch_folder(spark, "resumed")
    totals = views.ArtistTotals(folder)
    job = GroupConsumer(folder, [totals], group, offset_commits(spark, data_dir))
    job.consume(_open_stored_topic(spark, data_dir)).awaitTermination()
    return with_bigint_seq(totals.read())


def artist_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per artist and play date, upserted as late plays arrive."""
    job = plays.DailyArtistPlays(scratch_folder(spark, "artist-days"))
    _replay_archive(data_dir, job, "seq", "play_time", "artist_name", "duration_ms")
    return job.read()


def sliding_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per one-hour window, sliding every 15 minutes."""
    job = plays.SlidingTopArtists(scratch_folder(spark, "sliding-top"))
    _replay_archive(data_dir, job, "seq", "arrived_at", "artist_name", "duration_ms")
    return job.read()


def resend_free_artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's play count before and after deduplicating producer retries."""
    job = plays.DeduplicatedStats(scratch_folder(spark, "resend-free"))
    _replay_archive(data_dir, job)
    return job.read()


def artist_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events at which an artist's play count reached 10, 100, 1,000 and so on."""
    job = plays.ArtistMilestones(scratch_folder(spark, "milestones"))
    replay_in_order(
        play_events(spark, data_dir).select("seq", "arrived_at", "artist_name"), job
    )
    return job.read()


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters (artists with at least 0.5% of plays), using fixed-size state."""
    job = plays.ArtistHeavyHitters(scratch_folder(spark, "heavy-artists"))
    _replay_archive(data_dir, job, "seq", "artist_name")
    return job.heavy()


def _open_stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Expose the messages table as a topic that streams its files in place."""
    needs_rebalance = is_underpartitioned(topic_messages(spark, data_dir))
    return FolderTopic(
        table_path(data_dir, "topic_messages"), name=None, rebalance=needs_rebalance
    )


def _consume_into_view(
    data_dir: str, folder: Folder, view: views.IncrementalView
) -> DataFrame:
    _replay_topic(data_dir, EventConsumer(folder, [view]))
    return with_bigint_seq(view.read())


def _run_window_report(spark: SparkSession, data_dir: str) -> WindowReport:
    job = WindowReport(scratch_folder(spark, "window-report"))
    job.consume(_open_stored_topic(spark, data_dir)).awaitTermination()
    job.close_all()
    return job


def _replay_topic(data_dir: str, job: StreamJob, *columns: str) -> None:
    messages = topic_messages(job.spark, data_dir).select(*columns or "*")
    replay(table_path(data_dir, "topic_messages"), messages, job)


def _replay_archive(data_dir: str, job: StreamJob, *columns: str) -> None:
    events = play_events(job.spark, data_dir).select(*columns or "*")
    replay(table_path(data_dir, "play_events"), events, job)
