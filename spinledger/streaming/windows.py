"""Listening time per artist and tumbling window, emitted once when the window closes.

`WindowReport` uses broker timestamps, so a backfill produces the same windows as a live run.
`WallClockReport` and `WallClockWindows` use processing time and need no message timestamps.
"""

import time
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from spinledger.functions.durations import report_line
from spinledger.operators import decode
from spinledger.operators.timeline import WINDOW_SECONDS, window_totals
from spinledger.session import run_concurrently
from spinledger.sources.stored import UpsertTable
from spinledger.sources.tables import empty_table
from spinledger.sources.topics import ConsumerProgress, Topic
from spinledger.streaming.job import MicroBatchJob, StreamJob, cached, with_heartbeat
from spinledger.toolkit.folders import Folder

GRACE_SECONDS = 5

_MIN_EPOCH_SECONDS = -(2**62)


class _WindowClose(NamedTuple):
    """Records that a batch closed all windows ending at or before `through` (epoch seconds).

    Both fields are encoded in the name of the output directory for those windows.
    """

    through: int
    batch_id: int


class ReportLines:
    """A text sink. Names may contain newlines, so a Parquet copy preserves record boundaries."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(self, totals: DataFrame, name: str) -> None:
        """Write report lines for `totals` to `<name>/text`. No-op if `name` already exists."""
        if (self.folder / name).exists():
            return
        df = totals.select("ends_at", "artist_name", "total_ms")
        with (self.folder / name).appearing_whole() as staging_dir:
            writes = [
                lambda: df.select(_report_line_column()).write.text(
                    (staging_dir / "text").path
                ),
                lambda: df.write.parquet((staging_dir / "table").path),
            ]
            run_concurrently(self.folder.spark, writes)

    def read(self) -> DataFrame:
        """Return one row per written line, with its window end, artist, total and text."""
        spark = self.folder.spark
        schema = "ends_at BIGINT, artist_name STRING, total_ms BIGINT"
        if not self.folder.exists():
            return empty_table(spark, schema).select("*", _report_line_column())
        reader = spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
        return reader.parquet(self.folder.path, recursiveFileLookup=True).select(
            "*", _report_line_column()
        )


class WindowReport(MicroBatchJob):
    """Writes one text line to `lines` per artist and `arrived_at` window.

    A backlog may be read out of order, so windows stay open until it is consumed. Catch-up runs
    rely on `close_all`. Once caught up, a live run closes each window `grace_seconds` after it
    ends, even if the topic is idle. Late messages, which a watermark would drop, are written to
    `late_lines` and included in their window's total by `report`.
    """

    def __init__(
        self,
        folder: Folder,
        window_seconds: int = WINDOW_SECONDS,
        grace_seconds: int = GRACE_SECONDS,
    ):
        super().__init__(folder)
        self.window_seconds = window_seconds
        self.grace_seconds = grace_seconds
        self.lines = ReportLines(folder / "lines")
        self.late_lines = ReportLines(folder / "late_lines")
        # Time (epoch seconds) up to which a live run has consumed and emitted all messages.
        self.settled_since = self._last_batch_at = 0.0
        # Window ends are stored as epoch seconds so Parquet statistics can skip older windows.
        # Malformed messages have no total, but are counted for backlog detection.
        self._totals = UpsertTable(
            folder / "window_totals",
            "ends_at BIGINT, artist_name STRING, total_ms BIGINT, messages BIGINT",
            _sum_by_window_and_artist,
        )
        self._looked_through = _MIN_EPOCH_SECONDS
        self._has_open_windows = True

    def report(self) -> DataFrame:
        """Return all closed windows with their bounds, totals and report lines."""
        ends_at = col("ends_at")
        closed = _windows_ending_between(
            self._totals.read(),
            _MIN_EPOCH_SECONDS,
            _latest_close_time(self._list_closings()),
        )
        return closed.select(
            timestamp_seconds(ends_at - self.window_seconds).alias("window_start"),
            timestamp_seconds(ends_at).alias("window_end"),
            "artist_name",
            "total_ms",
            _report_line_column(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_ts = unix_seconds(self._arrival())
        windowed = decode.with_artist_duration(stream).select(
            (
                arrival_ts - pmod(arrival_ts, self.window_seconds) + self.window_seconds
            ).alias("ends_at"),
            "artist_name",
            col("duration_ms").alias("total_ms"),
            lit(1).alias("messages"),
        )
        # A retried batch keeps its original timestamp, so it cannot close newer windows.
        return with_heartbeat(windowed).withColumn(
            "now", current_timestamp().cast("double")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            message_count, min_window_end, batch_time = batch.agg(
                count("messages"), F.min("ends_at"), F.max("now")
            ).first()
            if message_count:
                self._add(
                    _sum_by_window_and_artist(batch.dropna(subset="messages")),
                    batch_id,
                    min_window_end,
                )
        if self.is_live and batch_time:
            self._close_due(
                int(batch_time) - self.grace_seconds, message_count, batch_id
            )
            if not (message_count or self._has_open_windows):
                self.settled_since = self._last_batch_at
            self._last_batch_at = time.time()

    def close_all(self) -> None:
        """Close all open windows. Call this after a bounded input has been fully consumed."""
        max_window_end = self._totals.read().agg(F.max("ends_at")).first()[0]
        if max_window_end is not None and max_window_end > _latest_close_time(
            self._closings
        ):
            self._close(max_window_end, self._totals.next_batch() - 1)

    def _arrival(self) -> Column:
        return col("arrived_at")

    def _has_backlog(self, progress: ConsumerProgress) -> bool:
        """Check the topic for a backlog. Other sources are only caught up after an empty batch."""
        if not progress.last_batch:
            return False
        return self.source is None or self.source.has_backlog(self.spark, progress)

    def _add(self, batch_totals: DataFrame, batch_id: int, min_window_end: int) -> None:
        self._totals.upsert(batch_totals, batch_id)
        self._has_open_windows = True
        self._looked_through = min(self._looked_through, min_window_end - 1)
        # A retried batch must not count as late for windows that it closed itself.
        closed_through = _latest_close_time(
            closing for closing in self._closings if closing.batch_id < batch_id
        )
        if min_window_end <= closed_through:
            self.late_lines.append(
                _windows_ending_between(
                    batch_totals, _MIN_EPOCH_SECONDS, closed_through
                ),
                str(batch_id),
            )

    def _close_due(self, cutoff: int, last_batch_size: int, batch_id: int) -> None:
        """Close windows ending at or before `cutoff`, skipping the table scan if none can be due."""
        cutoff -= cutoff % self.window_seconds
        if not self._has_open_windows or cutoff <= self._looked_through:
            return
        ends_at = col("ends_at")
        closed_through = _latest_close_time(self._closings)
        open_windows = self._totals.read().filter(ends_at > closed_through)
        due_message_count, not_due_count = open_windows.agg(
            F.sum(when(ends_at <= cutoff, col("messages"))), count_if(ends_at > cutoff)
        ).first()
        if due_message_count:
            if self._has_backlog(
                ConsumerProgress(
                    self.began_at(),
                    last_batch_size,
                    closed_through,
                    cutoff,
                    due_message_count,
                )
            ):
                return
            self._close(cutoff, batch_id)
        self._looked_through, self._has_open_windows = cutoff, not_due_count > 0

    def _close(self, cutoff: int, batch_id: int) -> None:
        due_windows = _windows_ending_between(
            self._totals.read(), _latest_close_time(self._closings), cutoff
        )
        self.lines.append(due_windows, f"{cutoff}_{batch_id}")
        self._closings.append(_WindowClose(cutoff, batch_id))

    @cached_property
    def _closings(self) -> list[_WindowClose]:
        return self._list_closings()

    def _list_closings(self) -> list[_WindowClose]:
        return [
            _WindowClose(*map(int, name.split("_")))
            for name in self.lines.folder.names()
        ]


class WallClockReport(WindowReport):
    """A `WindowReport` over processing-time windows, so messages are never late."""

    def __init__(self, folder: Folder, window_seconds: int = WINDOW_SECONDS):
        super().__init__(folder, window_seconds, grace_seconds=0)

    def _arrival(self) -> Column:
        return current_timestamp()

    def _has_backlog(self, progress: ConsumerProgress) -> bool:
        return False


class WallClockWindows(StreamJob):
    """Emits listening time per artist at the end of each processing-time window.

    The watermark only advances when rows arrive, so a heartbeat advances it while the topic is
    idle. If `console` is set, report lines are printed instead of writing the windows to Parquet.
    """

    def __init__(
        self,
        folder: Folder,
        window_seconds: int = WINDOW_SECONDS,
        console: bool = False,
    ):
        super().__init__(folder)
        self.window_seconds = window_seconds
        self.console = console
        self._output = folder / "windows"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        durations = with_heartbeat(decode.artist_duration_pairs(stream))
        watermarked = durations.withColumn("now", current_timestamp()).withWatermark(
            "now", "0 seconds"
        )
        # Heartbeats have no duration, so heartbeat-only windows have a null total.
        closed = window_totals(watermarked, "now", self.window_seconds).filter(
            "total_ms IS NOT NULL"
        )
        if self.console:
            return closed.select(_report_line_column()).writeStream.foreachBatch(
                _print_lines
            )
        output = closed.withColumn("emitted_at", current_timestamp())
        return output.writeStream.format("parquet").option("path", self._output.path)

    def drain(self, topic: Topic) -> None:
        """Consume all available messages, wait for the last window to end, and emit it."""
        self.consume(topic).awaitTermination()
        time.sleep(self.window_seconds - time.time() % self.window_seconds)
        self.consume(topic).awaitTermination()

    def emitted(self) -> DataFrame:
        """Return the closed windows with their emission timestamps."""
        schema = (
            "window_start TIMESTAMP, window_end TIMESTAMP, artist_name STRING, total_ms BIGINT, "
            "emitted_at TIMESTAMP"
        )
        return self.spark.read.schema(schema).parquet(self._output.path)


def _print_lines(lines: DataFrame, batch_id: int) -> None:
    """Print report lines, fetching one partition at a time to limit driver memory use."""
    for (line,) in lines.toLocalIterator():
        print(line)


def _report_line_column() -> Column:
    return report_line(col("artist_name"), col("total_ms")).alias("report_line")


def _sum_by_window_and_artist(windows: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in ("total_ms", "messages")]
    return windows.groupBy("ends_at", "artist_name").agg(*agg_exprs)


def _windows_ending_between(windows: DataFrame, after: int, through: int) -> DataFrame:
    return windows.filter(col("ends_at").between(after + 1, through)).dropna(
        subset="total_ms"
    )


def _latest_close_time(closings: Iterable[_WindowClose]) -> int:
    return max((closing.through for closing in closings), default=_MIN_EPOCH_SECONDS)
