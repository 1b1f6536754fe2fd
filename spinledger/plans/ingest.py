"""Ingest plays from history files and bulk exports into events, the topic and a merged table."""

import logging
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    unix_seconds,
)

from spinledger.functions import messages
from spinledger.functions.durations import parse_duration
from spinledger.operators import ingest
from spinledger.sources import history_csv, tables
from spinledger.sources.topics import FolderTopic
from spinledger.sources.uploads import read_uploads, unpack_uploads, upload_id
from spinledger.streaming.history_store import DETAILS, PLAY_KEY, HistoryStore
from spinledger.streaming.ingest import HistoryIngest, republish_archive
from spinledger.streaming.replay import choose_batch_count, replay_uploads
from spinledger.streaming.system import ListeningSystem, LiveSystem
from spinledger.streaming.warehouse import PlayWarehouse
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import (
    materialize,
    materialize_and_measure,
    scratch_folder,
)
from spinledger.toolkit.slices import iter_ordered_slices

log = logging.getLogger(__name__)

# Fixed send time for the queries below, so their results are reproducible and comparable.
BACKFILL_CLOCK = datetime(2024, 4, 15, 8, 30, 0, 250_000)
# Start times of the second and third upload waves.
WAVE_STARTS = (datetime(2024, 4, 4, tzinfo=UTC), datetime(2024, 4, 6, tzinfo=UTC))


def history_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw cells of every upload from a CSV folder, using each file's own header."""
    folder = scratch_folder(spark, "uploads") / "files"
    unpack_uploads(tables.history_files(spark, data_dir), folder)
    cells = history_csv.read_history(spark, folder.path)
    file_id = upload_id(col("file_path")).alias("file_id")
    return cells.select(file_id, "row_no", *history_csv.HEADERS.values())


def history_ingest_job(
    spark: SparkSession, data_dir: str, clock: datetime | None = BACKFILL_CLOCK
) -> DataFrame:
    """Publish the uploaded files to a topic and return the decoded messages.

    This job reads from the uploads table. Use `HistoryIngest.publish_folder` to read a folder.
    """
    folder = scratch_folder(spark, "history-ingest")
    topic = FolderTopic((folder / "topic").path)
    HistoryIngest(folder, topic, clock).publish_all(
        _iter_upload_groups(spark, data_dir), None
    )
    return _read_decoded_messages(spark, topic).select(
        upload_id(col("headers")["file_path"]).alias("file_id"),
        col("headers")["row_no"].cast("bigint").alias("row_no"),
        "message_key",
        "event.*",
    )


def history_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploads as they arrive, restarting in between, and aggregate the topic by key."""
    folder = scratch_folder(spark, "history-stream")
    topic = FolderTopic((folder / "topic").path)
    replay_uploads(tables.history_files(spark, data_dir), HistoryIngest(folder, topic))
    return (
        _read_decoded_messages(spark, topic)
        .groupBy("message_key")
        .agg(
            count("*").alias("messages"),
            F.sum("event.duration_ms").alias("total_ms"),
            count_distinct(col("headers")["file_path"]).alias("files"),
        )
    )


def history_to_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and both consumers on the uploads; return each consumer's per-artist totals."""
    folder = scratch_folder(spark, "system")
    system = ListeningSystem(folder, FolderTopic((folder / "topic").path))
    system.ingest.publish_all(_iter_upload_groups(spark, data_dir), None)
    system.consume_all()
    return system.artists()


def live_system_job(
    spark: SparkSession, data_dir: str, window_seconds: int = 1
) -> DataFrame:
    """Feed uploads to the running system in three waves and snapshot its output after each.

    Each wave waits for its windows to close, so they are shorter than the system's usual 60 seconds.
    """
    folder = scratch_folder(spark, "live-system")
    staging_dir = folder / "waves"
    landing_dir = folder / "landing"
    wave_flags = [(col("received_at") >= start).cast("int") for start in WAVE_STARTS]
    uploads = tables.history_files(spark, data_dir).withColumn(
        "wave", sum(wave_flags, lit(1))
    )
    unpack_uploads(uploads, staging_dir, ["wave"])
    landing_dir.create()
    topic = FolderTopic((folder / "topic").path)
    snapshots = []
    with LiveSystem(folder, topic, landing_dir.path, window_seconds) as system:
        for wave in range(1, len(WAVE_STARTS) + 2):
            if (wave_dir := staging_dir / f"wave={wave}").exists():
                wave_dir.move_to(landing_dir / f"wave-{wave}")
            system.settle()
            snapshots.append(
                materialize(system.artists().select(lit(wave).alias("wave"), "*"))
            )
    return reduce(DataFrame.union, snapshots)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploads in the order received, reporting progress every 1,000 messages sent."""
    folder = scratch_folder(spark, "ingest-progress")
    job = HistoryIngest(folder, FolderTopic((folder / "topic").path))
    batches = _iter_load_batches(
        tables.history_files(spark, data_dir), unix_seconds("received_at")
    )
    job.publish_all(
        read_uploads(batch.orderBy("received_at", "file_id")) for batch in batches
    )
    file_id = upload_id(col("file_path")).alias("file_id")
    return job.progress.read().select("kind", "sent", "errors", file_id, "row_no")


def play_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the archive into a plays table with stable artist and track IDs."""
    warehouse = PlayWarehouse(scratch_folder(spark, "warehouse"))
    for batch in _iter_load_batches(tables.play_events(spark, data_dir), "seq"):
        warehouse.load(batch)
    return warehouse.named_plays()


def history_to_events(
    spark: SparkSession, data_dir: str, clock: datetime | None = BACKFILL_CLOCK
) -> DataFrame:
    """Convert bulk export rows to typed wire events and log the accepted and rejected counts.

    The counts are observed during the write, so no extra scan is needed.
    """
    parsed = ingest.parse_export_rows(tables.history_rows(spark, data_dir), clock)
    counts = Observation()
    events = materialize(
        ingest.select_valid_events(parsed.observe(counts, *ingest.outcome_counts()))
    )
    log.info("Export rows: %(sent)d accepted, %(errors)d rejected", counts.get)
    return events


def rejected_rows(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the rows that ingest rejects, each with its file, row number and invalid value."""
    return materialize(
        ingest.rejected(ingest.parse_rows(_read_upload_cells(spark, data_dir))),
        destination,
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, sent and rejected per uploaded file, and log the totals."""
    counts, totals = materialize_and_measure(
        ingest.counts_per_upload(spread(tables.history_files(spark, data_dir))),
        **{
            name: coalesce(F.sum(name), lit(0))
            for name in ("rows_read", "sent", "errors")
        },
    )
    log.info(
        "All uploads: %(rows_read)d rows read, %(sent)d sent, %(errors)d errors", totals
    )
    return counts


def field_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event field's source header or default, to expose missing or misspelt headers."""
    return ingest.field_sources(_read_upload_cells(spark, data_dir))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads and the number of plays each double-counts in the statistics."""
    return ingest.find_duplicate_uploads(tables.history_files(spark, data_dir))


def history_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads in batches into a table holding the latest version of each play."""
    store = HistoryStore(scratch_folder(spark, "history-store"))
    for batch in _iter_load_batches(tables.history_files(spark, data_dir), "file_id"):
        store.load(spread(batch))
    return store.plays.read().select(*PLAY_KEY, *DETAILS, "file_id")


def keyed_message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as messages keyed by artist, then read them back from the topic."""
    topic = FolderTopic((scratch_folder(spark, "republished") / "topic").path)
    republish_archive(tables.play_events(spark, data_dir), topic)
    return _read_decoded_messages(spark, topic).select(
        col("headers")["seq"].cast("bigint").alias("seq"),
        "message_key",
        "topic_partition",
        col("msg_value").cast("string").alias("message_json"),
        "event.*",
    )


def field_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event field's value for every uploaded row; null where a default applies."""
    field_cols = [
        ingest.field_value(field).alias(field) for field in ingest.FIELD_HEADERS
    ]
    return _read_upload_cells(spark, data_dir).select("file_id", "row_no", *field_cols)


def duration_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and parse each distinct duration string in the bulk export; invalid ones yield null."""
    by_duration = tables.history_rows(spark, data_dir).groupBy("ms_played")
    return by_duration.agg(
        count("*").alias("row_count"),
        parse_duration(col("ms_played")).alias("duration_ms"),
    )


def ingest_timestamp(
    spark: SparkSession, data_dir: str, clock: datetime | None = BACKFILL_CLOCK
) -> DataFrame:
    """Return each accepted upload row's play and send time. Missing times default to `clock`."""
    events = ingest.select_valid_events(
        ingest.parse_rows(_read_upload_cells(spark, data_dir), clock)
    )
    return events.select("file_id", "row_no", "play_time", "event_time")


def event_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived event to its JSON message payload."""
    message_json = messages.encode_event().cast("string").alias("message_json")
    return tables.play_events(spark, data_dir).select("seq", message_json)


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded message key of each archived event."""
    key_hex = F.hex(messages.message_key(col("artist_name"))).alias("key_hex")
    return tables.play_events(spark, data_dir).select("seq", key_hex)


def _read_decoded_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    key = col("msg_key").cast("string")
    event = messages.decode_event(col("msg_value"))
    return topic.read(spark).withColumns({"message_key": key, "event": event})


def _read_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = spread(tables.history_files(spark, data_dir))
    return history_csv.split_files(uploads.select("file_id", "csv_text"))


def _iter_upload_groups(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield the cells of all uploads, read in place in groups of one Parquet file per core."""
    files = sorted(map(unquote, tables.history_files(spark, data_dir).inputFiles()))
    for group in batched(files, spark.sparkContext.defaultParallelism):
        yield read_uploads(
            spread(spark.read.schema(tables.HISTORY_FILES).parquet(*group))
        )


def _iter_load_batches(df: DataFrame, order_by: str | Column) -> Iterator[DataFrame]:
    for batch_dir in iter_ordered_slices(df, order_by, choose_batch_count(df)):
        yield df.sparkSession.read.schema(df.schema).parquet(batch_dir.path)
