"""Parse listening history CSV cells into wire events and compute upload statistics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    sha2,
    shiftright,
    struct,
    when,
)

from spinledger.functions.messages import encode_event, message_key
from spinledger.functions.text import UNKNOWN, non_empty, parse_integer
from spinledger.functions.times import send_time_literal
from spinledger.sources.history_csv import HEADERS, split_files
from spinledger.toolkit.columns import with_computed
from spinledger.toolkit.ordered import BLOCK, with_running_aggregate
from spinledger.toolkit.scratch import materialize

_SERIAL_BITS_PER_BLOCK = 20

# Source headers for each event field, in order of precedence.
FIELD_HEADERS = {
    "play_time": ("ts", "timestamp"),
    "track_name": ("master_metadata_track_name", "track_name"),
    "artist_name": ("master_metadata_album_artist_name", "artist_name"),
    "album_name": ("master_metadata_album_album_name", "album_name"),
    "duration_ms": ("ms_played", "duration_ms"),
    "platform": ("platform",),
}
# Empty cells are valid for these headers. Others fall back to the next header or the default.
_EMPTY_ALLOWED_HEADERS = ("track_name", "artist_name", "album_name", "platform")

DEFAULT_PLATFORM = "unknown"
WIRE_COLUMNS = (*FIELD_HEADERS, "event_time")
REJECTION_COLUMNS = ("source_column", "bad_value", "reject_reason")


def field_value(field: str) -> Column:
    """Return the source value for an event field, or null if the default applies."""
    return coalesce(*map(_candidate_value, FIELD_HEADERS[field]))


def field_source(field: str) -> Column:
    """Return the source header for an event field, or `default` if there is none."""
    headers = [
        when(_candidate_value(header).isNotNull(), header)
        for header in FIELD_HEADERS[field]
    ]
    return coalesce(*headers, lit("default"))


def parse_rows(
    cells: DataFrame,
    send_time: datetime | None = None,
    platform: str | None = DEFAULT_PLATFORM,
) -> DataFrame:
    """Replace the raw cells with WIRE_COLUMNS and REJECTION_COLUMNS (null for valid rows).

    A row is rejected only if its duration is not an integer. `send_time` defaults to now and is
    also the fallback for a missing play time. `platform` is the fallback for a null platform.
    """
    passthrough_cols = [name for name in cells.columns if name not in HEADERS.values()]
    duration_text = coalesce(field_value("duration_ms"), lit("0"))
    is_invalid = col("parsed_ms").isNull()
    sent_at = send_time_literal(send_time)
    return with_computed(cells, "parsed_ms", parse_integer(duration_text)).select(
        *passthrough_cols,
        coalesce(field_value("play_time"), sent_at).alias("play_time"),
        *[
            coalesce(field_value(name), lit(UNKNOWN)).alias(name)
            for name in ("track_name", "artist_name", "album_name")
        ],
        col("parsed_ms").alias("duration_ms"),
        coalesce(field_value("platform"), lit(platform)).alias("platform"),
        sent_at.alias("event_time"),
        when(is_invalid, field_source("duration_ms")).alias("source_column"),
        when(is_invalid, duration_text).alias("bad_value"),
        when(is_invalid, "bad_duration").alias("reject_reason"),
    )


def parse_export_rows(
    history_rows: DataFrame, send_time: datetime | None = None
) -> DataFrame:
    """Apply `parse_rows` to a table with only the export columns, preserving null platforms."""
    missing_cols = [
        column for column in HEADERS.values() if column not in history_rows.columns
    ]
    cells = history_rows.withColumns(
        {column: lit(None).cast("string") for column in missing_cols}
    )
    return parse_rows(cells, send_time, platform=None)


def select_valid_events(rows: DataFrame) -> DataFrame:
    """Return the valid wire events from the output of `parse_rows`."""
    return rows.filter(col("duration_ms").isNotNull()).drop(*REJECTION_COLUMNS)


def rejected(rows: DataFrame) -> DataFrame:
    """Return the rows rejected by `parse_rows`, each with the invalid value and its header."""
    return rows.filter(col("duration_ms").isNull()).drop(*WIRE_COLUMNS)


def outcome_counts() -> list[Column]:
    """Return the `rows_read`, `sent` and `errors` aggregates for the output of `parse_rows`."""
    return [
        count("*").alias("rows_read"),
        count("duration_ms").alias("sent"),
        (count("*") - count("duration_ms")).alias("errors"),
    ]


def find_progress_milestones(
    rows: DataFrame, interval: int, sent: int = 0, errors: int = 0
) -> DataFrame:
    """Find rows where the running `sent` count, ordered by `serial`, hits a multiple of `interval`.

    The `errors` column counts preceding rejected rows. Both counts start from the given values.
    """
    is_sent = col("duration_ms").isNotNull()
    progress = rows.select(
        "file_path",
        "row_no",
        "serial",
        shiftright("serial", _SERIAL_BITS_PER_BLOCK).alias(BLOCK),
        is_sent.cast("int").alias("is_sent"),
        (~is_sent).cast("int").alias("is_error"),
    )
    for name, flag, offset in (
        ("sent", "is_sent", sent),
        ("errors", "is_error", errors),
    ):
        progress = with_running_aggregate(progress, F.sum, flag, "serial")
        progress = progress.withColumn(name, col("running") + offset).drop(
            "running", "overall"
        )
    milestones = progress.filter((col("is_sent") == 1) & (col("sent") % interval == 0))
    return milestones.select("sent", "errors", "file_path", "row_no")


def to_keyed_messages(
    events: DataFrame, send_order: Column, headers: Sequence[str]
) -> DataFrame:
    """Encode events as JSON messages keyed by artist. The `headers` columns record their source."""
    values = [col(name).cast("string") for name in headers]
    return events.select(
        message_key(col("artist_name")).alias("msg_key"),
        encode_event().alias("msg_value"),
        map_from_arrays(lit(list(headers)), array(*values)).alias("headers"),
        send_order.alias("send_order"),
    )


def counts_per_upload(uploads: DataFrame) -> DataFrame:
    """Count rows read, sent and rejected per upload, with zeros for uploads without data rows."""
    rows = parse_rows(split_files(uploads.select("file_id", "csv_text")))
    counts = rows.groupBy("file_id").agg(*outcome_counts())
    return uploads.select("file_id").join(counts, "file_id", "left").fillna(0)


def field_sources(cells: DataFrame) -> DataFrame:
    """Count valid rows and distinct files per event field and source header (or default)."""
    sources = {f"{field}_source": field_source(field) for field in FIELD_HEADERS}
    # Files have few source combinations, so pre-aggregating leaves little to unpivot and shuffle.
    combinations = (
        select_valid_events(parse_rows(cells.withColumns(sources)))
        .groupBy(
            "file_id", *[col(f"{field}_source").alias(field) for field in FIELD_HEADERS]
        )
        .agg(count("*").alias("row_count"))
    )
    return (
        combinations.unpivot(
            ["file_id", "row_count"], list(FIELD_HEADERS), "field_name", "source"
        )
        .groupBy("field_name", "source")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("file_id").alias("files"),
        )
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads that duplicate an earlier upload, with the extra plays that each adds.

    Files are matched by SHA-256, and only the original in each group of duplicates is parsed.
    """
    digests = materialize(
        uploads.filter(col("csv_text") != "").select(
            "file_id",
            "listener_id",
            "received_at",
            sha2("csv_text", 256).alias("digest"),
        )
    )
    earliest = F.min(struct("received_at", "file_id", "listener_id"))
    originals = materialize(
        digests.groupBy("digest")
        .agg(earliest.alias("original"), count("*").alias("uploads"))
        .filter(col("uploads") > 1)
        .select(
            "digest",
            col("original.file_id").alias("original_file_id"),
            col("original.listener_id").alias("original_listener_id"),
        )
    )
    file_contents = uploads.select(col("file_id").alias("original_file_id"), "csv_text")
    original_totals = (
        parse_rows(
            split_files(file_contents.join(originals, "original_file_id", "left_semi"))
        )
        .groupBy("original_file_id")
        .agg(
            count("duration_ms").alias("extra_plays"),
            F.sum("duration_ms").alias("extra_ms"),
        )
    )
    return (
        digests.join(
            originals.join(original_totals, "original_file_id", "left"), "digest"
        )
        .filter(col("file_id") != col("original_file_id"))
        .select(
            "file_id",
            "original_file_id",
            (col("listener_id") == col("original_listener_id")).alias("same_listener"),
            "extra_plays",
            "extra_ms",
        )
        .fillna({"same_listener": False, "extra_plays": 0, "extra_ms": 0})
    )


def _candidate_value(header: str) -> Column:
    cell = col(HEADERS[header])
    return cell if header in _EMPTY_ALLOWED_HEADERS else non_empty(cell)
