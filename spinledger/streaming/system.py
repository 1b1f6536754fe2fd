"""Run the ingest job and the consumers in a single Spark application."""

import time
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.durations import to_minutes
from spinledger.operators.timeline import WINDOW_SECONDS
from spinledger.session import fallback_settings, run_concurrently
from spinledger.sources.history_csv import watch_settings
from spinledger.sources.topics import FolderTopic, Topic
from spinledger.streaming.ingest import HistoryIngest
from spinledger.streaming.job import StreamJob
from spinledger.streaming.leaderboard import LeaderboardFeed
from spinledger.streaming.statistics import ListeningStats
from spinledger.streaming.windows import WallClockReport, WindowReport
from spinledger.toolkit.folders import Folder

_POLL_SECONDS = 0.05
_STOP_TIMEOUT_SECONDS = 5


class ListeningSystem:
    """Three jobs that share only the topic. Each has its own directory and checkpoint."""

    def __init__(self, folder: Folder, topic: Topic):
        self.topic = topic
        self.ingest = HistoryIngest(folder / "ingest", topic)
        self.stats = ListeningStats(folder / "stats")
        self.minutes = WindowReport(folder / "report")

    def run(self, history_path: str) -> None:
        """Publish the files under `history_path`, then run both consumers until caught up."""
        self.ingest.publish_folder(history_path)
        self.consume_all()

    def consume_all(self) -> None:
        """Run both consumers concurrently to the end of the topic, then close all windows."""
        with ExitStack() as stack:
            queries = []
            for consumer in (self.stats, self.minutes):
                queries.append(consumer.consume(self.topic))
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()
        self.minutes.close_all()

    def artists(self) -> DataFrame:
        """Return per-artist plays and minutes from the statistics, with the window report total."""
        windows = self.minutes.report().withColumnRenamed("total_ms", "window_ms")
        return (
            self.stats.artists.read()
            .unionByName(windows, allowMissingColumns=True)
            .groupBy("artist_name")
            .agg(
                F.sum("plays").alias("plays"),
                to_minutes(F.sum("total_ms")).alias("total_minutes"),
                F.sum("window_ms").alias("window_ms"),
            )
        )


class LiveSystem:
    """Context manager that runs the ingest job and all consumers concurrently.

    Consumers start first so that no file is missed, from their checkpoints or else the latest
    offset. All queries stop together, and a restart neither loses nor duplicates data.
    """

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        history_path: str,
        window_seconds: int = WINDOW_SECONDS,
    ):
        self.topic = topic
        self.history_path = history_path
        self.ingest = HistoryIngest(folder / "ingest", topic)
        self.stats = ListeningStats(folder / "stats")
        self.leaderboard = LeaderboardFeed(folder / "leaderboard")
        self.minutes = WallClockReport(folder / "report", window_seconds)
        self._queries, self._running = {}, ExitStack()

    def __enter__(self) -> Self:
        spark = self.ingest.spark
        topic_paths = [self.topic.path] if isinstance(self.topic, FolderTopic) else []
        settings = watch_settings(spark, self.history_path, *topic_paths)
        with ExitStack() as stack:
            stack.enter_context(fallback_settings(spark, settings))
            for job in (self.stats, self.leaderboard, self.minutes):
                self._queries[job] = job.consume(self.topic, live=True)
                stack.callback(_stop_between_batches, self._queries[job])
            self._queries[self.ingest] = self.ingest.watch_folder(self.history_path)
            stack.callback(_stop_between_batches, self._queries[self.ingest])
            self._running = stack.pop_all()
        return self

    def __exit__(self, *exc_info) -> None:
        self._running.close()

    def await_termination(self) -> None:
        """Block until any query terminates, raising its exception if it failed."""
        self._wait_for(lambda: False)

    def settle(self) -> None:
        """Block until all landed files are reflected in every output and their windows are closed."""
        self._drain(self.ingest)
        published_at = time.time()
        drain_tasks = [
            partial(self._drain, job) for job in (self.stats, self.leaderboard)
        ]
        run_concurrently(self.ingest.spark, drain_tasks)
        self._wait_for(lambda: self.minutes.settled_since > published_at)

    def artists(self) -> DataFrame:
        """Return per-artist totals from the statistics and report lines, with the feed's total."""
        lines = self.minutes.lines.read().withColumnRenamed("total_ms", "window_ms")
        feed_total = self.leaderboard.newest().select(F.max("total")).scalar()
        return (
            self.stats.artists.read()
            .unionByName(lines, allowMissingColumns=True)
            .groupBy("artist_name")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("plays", "total_ms", "window_ms")
                ]
            )
            .withColumn("feed_total", feed_total)
        )

    def _drain(self, job: StreamJob) -> None:
        # The first call may return early if a trigger had already polled for input before it began.
        for _ in range(2):
            self._queries[job].processAllAvailable()

    def _wait_for(self, condition: Callable[[], bool]) -> None:
        while not condition():
            if any(
                query.awaitTermination(_POLL_SECONDS)
                for query in self._queries.values()
            ):
                return


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query after its active batch or a timeout. An interrupted batch reruns on restart."""
    deadline = time.monotonic() + _STOP_TIMEOUT_SECONDS
    while query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(_POLL_SECONDS)
    query.stop()
