"""Replay a stored table through a streaming job in multiple micro-batches.

When order does not matter, the table's files are streamed in place. Otherwise the table is split
into ordered slices that are moved one at a time into the job's input directory. The job stops
after each slice and resumes from its checkpoint for the next one.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from spinledger.session import fallback_settings
from spinledger.sources.history_csv import watch_history, watch_settings
from spinledger.sources.uploads import unpack_uploads
from spinledger.streaming.job import StreamJob
from spinledger.toolkit.folders import UNLIMITED_FILE_AGE
from spinledger.toolkit.scratch import scratch_folder
from spinledger.toolkit.slices import SliceWriter, iter_ordered_slices, write_parquet

_MIN_BATCHES = 3
_SPLITS_PER_CORE_AND_BATCH = 8


def choose_batch_count(rows: DataFrame) -> int:
    """Return a batch count that scales with partitions per core, and is at least `_MIN_BATCHES`."""
    splits_per_batch = (
        _SPLITS_PER_CORE_AND_BATCH * rows.sparkSession.sparkContext.defaultParallelism
    )
    return max(_MIN_BATCHES, math.ceil(rows.rdd.getNumPartitions() / splits_per_batch))


def replay(path: str, projected_df: DataFrame, job: StreamJob) -> None:
    """Stream `projected_df`, a projection of the table at `path`, through a job in any order."""
    with _ensure_min_files(path, projected_df) as (source_path, num_files):
        files_per_batch = max(1, num_files // choose_batch_count(projected_df))
        reader = projected_df.sparkSession.readStream.schema(projected_df.schema)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        job.catch_up(reader.parquet(source_path, recursiveFileLookup=True))


def replay_in_order(plays: DataFrame, job: StreamJob) -> None:
    """Stream archived plays in arrival order through a job that reads their columns directly."""
    reader = plays.sparkSession.readStream.schema(plays.schema)
    for input_path in _deliver_batches(plays, "seq", write_parquet):
        job.catch_up(reader.parquet(input_path, recursiveFileLookup=True))


def replay_uploads(uploads: DataFrame, job: StreamJob) -> None:
    """Replay stored uploads as CSV files in an ingest job's input directory."""
    spark = uploads.sparkSession
    for input_path in _deliver_batches(uploads, "file_id", unpack_uploads):
        with fallback_settings(spark, watch_settings(spark, input_path)):
            job.catch_up(watch_history(spark, input_path))


@contextmanager
def _ensure_min_files(path: str, rows: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield the path to stream from and its file count.

    A micro-batch reads whole files, so a table with too few is repartitioned into a temporary copy.
    """
    spark = rows.sparkSession
    if (num_files := len(rows.inputFiles())) >= _MIN_BATCHES:
        yield path, num_files
        return
    scratch_dir = scratch_folder(spark, "replay")
    try:
        num_files = choose_batch_count(rows) * spark.sparkContext.defaultParallelism
        rows.repartition(num_files).write.parquet((scratch_dir / "rows").path)
        yield (scratch_dir / "rows").path, num_files
    finally:
        scratch_dir.discard()


def _deliver_batches(
    rows: DataFrame, order_col: str, writer: SliceWriter
) -> Iterator[str]:
    input_dir = scratch_folder(rows.sparkSession, "inbox")
    try:
        for index, slice_dir in enumerate(
            iter_ordered_slices(rows, order_col, choose_batch_count(rows), writer)
        ):
            slice_dir.move_to(input_dir / f"delivery-{index}")
            yield input_dir.path
    finally:
        input_dir.discard()
