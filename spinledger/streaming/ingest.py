"""Publish history files (in batch or streaming mode) and archived events to the topic."""

import itertools
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spinledger.operators import ingest
from spinledger.session import fallback_settings, run_concurrently
from spinledger.sources.history_csv import (
    FILES_PER_BATCH,
    read_in_groups,
    read_file_batch,
    watch_history,
)
from spinledger.sources.stored import AppendLog
from spinledger.sources.topics import Topic
from spinledger.streaming.job import MicroBatchJob, cached
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.scratch import scratch_scope

log = logging.getLogger(__name__)

PROGRESS_EVERY = 1000

# Pack tasks by size. By default a task reads at most 32 files, however small, giving tiny outputs.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


class HistoryIngest(MicroBatchJob):
    """Publishes every valid row of history CSV files as a JSON event keyed by artist.

    Invalid rows go to `rejected`, and each batch appends a row to `counts`. `send_time` defaults
    to the batch timestamp. Rows and files are not deduplicated.
    """

    def __init__(self, folder: Folder, topic: Topic, send_time: datetime | None = None):
        super().__init__(folder)
        self.topic = topic
        self.clock = send_time
        self.rejected = AppendLog(
            folder / "rejected_rows",
            "file_path STRING, row_no BIGINT, source_column STRING, bad_value STRING, "
            "reject_reason STRING",
        )
        self.counts = AppendLog(
            folder / "counts", "rows_read BIGINT, sent BIGINT, errors BIGINT"
        )
        self.progress = AppendLog(
            folder / "progress",
            "run STRING, kind STRING, sent BIGINT, errors BIGINT, file_path STRING, row_no BIGINT",
        )

    def publish_folder(self, path: str, files_per_group: int = FILES_PER_BATCH) -> Row:
        """Publish the files under `path` in groups of bounded size. See `publish_all`."""
        return self.publish_all(read_in_groups(self.spark, path, files_per_group))

    def publish_all(
        self, groups: Iterator[DataFrame], progress_every: int | None = PROGRESS_EVERY
    ) -> Row:
        """Publish groups of raw records sequentially, then return the `sent` and `errors` totals.

        Unless `progress_every` is None, a row is appended to `progress` for each multiple of it,
        after the group that reaches that multiple is sent. A final row has the kind `done`.
        """
        run_id, sent, errors = uuid.uuid4().hex, 0, 0

        def record_progress(kind: str, df: DataFrame, name: str) -> None:
            self.progress.append(
                df.withColumns({"run": lit(run_id), "kind": lit(kind)}), name
            )

        for group_index in itertools.count():
            with scratch_scope():
                if (raw_records := next(groups, None)) is None:
                    break
                token = f"{run_id}-{group_index:06d}"
                with self._parsed(raw_records) as df:
                    counts = self._publish(df, token)
                    if progress_every:
                        updates = ingest.find_progress_milestones(
                            df, progress_every, sent, errors
                        )
                        record_progress("progress", updates, token)
                sent, errors = sent + counts.sent, errors + counts.errors
                log.info("So far: %d sent, %d errors", sent, errors)
        if progress_every:
            totals = self.spark.range(1, numPartitions=1).selectExpr(
                f"{sent}L AS sent", f"{errors}L AS errors"
            )
            record_progress("done", totals, f"{run_id}-done")
        return Row(sent=sent, errors=errors)

    def watch_folder(self, path: str, live: bool = True) -> StreamingQuery:
        """Publish each file under `path` as it arrives, only once even across restarts.

        For large numbers of files, keep `watch_settings` applied while the query runs.
        """
        return self.start(watch_history(self.spark, path), live)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a replayed batch gets the same token.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with self._parsed(read_file_batch(batch)) as df:
            self._publish(df, token=f"{query_id}-{batch_id:012d}")

    @contextmanager
    def _parsed(self, raw_records: DataFrame) -> Iterator[DataFrame]:
        with (
            fallback_settings(raw_records.sparkSession, _SMALL_FILE_SETTINGS),
            cached(ingest.parse_rows(raw_records, self.clock)) as df,
        ):
            yield df

    def _publish(self, df: DataFrame, token: str) -> Row:
        totals = df.agg(*ingest.outcome_counts())
        counts = totals.first()
        messages = ingest.to_keyed_messages(
            ingest.select_valid_events(df), col("serial"), ["file_path", "row_no"]
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.topic.publish(messages, token),
                lambda: self.rejected.append(ingest.rejected(df).drop("serial"), token),
                lambda: self.counts.append(totals, token),
            ],
        )
        log.info(
            "Published to %s: %d sent, %d errors",
            self.topic.name,
            counts.sent,
            counts.errors,
        )
        return counts


def republish_archive(archive: DataFrame, topic: Topic) -> None:
    """Replay archived events unchanged and in order. The `seq` header identifies each event."""
    send_order = col("seq") - lit(archive.agg(F.min("seq")).first()[0])
    topic.publish(
        ingest.to_keyed_messages(archive, send_order, ["seq"]), token=uuid.uuid4().hex
    )
