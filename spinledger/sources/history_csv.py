"""Read listening-history CSV files, resolving columns from each file's own header.

Ingestion needs per-file schemas, row numbers and a way to distinguish empty cells from missing
columns. Spark's CSV source provides none of these, so the text is parsed with built-in regex
functions. A small file is parsed in the task that reads it, with no shuffle; a very large file is
split across many tasks and parsed with the same grammar.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    url_decode,
    when,
)

from spinledger.session import fallback_settings, listing_settings
from spinledger.sources.large_csv import CELL, RECORD, records_from_lines
from spinledger.toolkit.columns import with_computed
from spinledger.toolkit.folders import UNLIMITED_FILE_AGE, Folder
from spinledger.toolkit.scratch import materialize

# Maps each supported CSV header, in export or short form, to its output column.
HEADERS = {
    "ts": "ts",
    "master_metadata_track_name": "master_metadata_track_name",
    "master_metadata_album_artist_name": "master_metadata_album_artist_name",
    "master_metadata_album_album_name": "master_metadata_album_album_name",
    "ms_played": "ms_played",
    "timestamp": "short_timestamp",
    "track_name": "track_name",
    "artist_name": "artist_name",
    "album_name": "album_name",
    "duration_ms": "duration_ms",
    "platform": "platform",
}

LARGE_FILE_BYTES = 64 * 2**20
FILES_PER_BATCH = 10_000

_UNLIMITED = 2**31 - 1
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_files(files: DataFrame) -> DataFrame:
    """Parse `csv_text` into one row per data record: passthrough columns, `row_no` and cells.

    Columns absent from the file are null. Empty cells and cells missing from a short record are "".
    Supports LF, CRLF and CR line endings, and strips a leading byte order mark.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    text = col("csv_text")
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    records = with_computed(files, "records", regexp_extract_all(text, lit(RECORD), 0))
    records = with_computed(records, "places", _header_indices(get("records", 0)))
    records = records.select(
        *passthrough_cols, "places", posexplode("records").alias("row_no", "record")
    )
    return _map_cells_to_columns(records, passthrough_cols)


def read_history(
    spark: SparkSession,
    paths: str | list[str],
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read all files under `paths` into the `split_files` schema, with `file_path` and `serial`.

    `serial` is unique and increases within each file. Small and large files are numbered
    separately, using even and odd values respectively.
    """
    is_large = col("_metadata.file_size") > large_file_bytes
    with fallback_settings(spark, listing_settings(spark)):
        files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        text = col("content").cast("string").alias("csv_text")
        small_file_rows = split_files(
            files.filter(~is_large).select(_file_path(), text)
        )
        small_file_rows = small_file_rows.withColumn(
            "serial", 2 * monotonically_increasing_id()
        )
        # File sizes come from the listing, so this check does not open any files.
        if files.filter(is_large).rdd.getNumPartitions() == 0:
            return small_file_rows
        lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
            is_large
        )
    large_file_rows = _split_large_files(lines).withColumn(
        "serial", 2 * col("serial") + 1
    )
    return small_file_rows.unionByName(large_file_rows)


def watch_history(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the `path` of each file added to a folder, regardless of its modification time.

    A backlog is listed once, even if it spans many batches. Run with `watch_settings` applied.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .option("maxCachedFiles", _UNLIMITED)
        .load(path, recursiveFileLookup=True)
        .select("path")
    )


def watch_settings(spark: SparkSession, *paths: str) -> dict[str, str]:
    """Return settings that must stay applied while watching `paths`, as each trigger reads them.

    Above 32 subfolders Spark launches a listing job, which collects the status of every file, old
    or new, on every trigger. Mounted folders are much faster to list on the driver.
    """
    settings = listing_settings(spark)
    if all(Folder(spark, path).mounted_path() for path in paths):
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = str(
            _UNLIMITED
        )
    return settings


def read_file_batch(
    file_batch: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Run `read_history` on one `watch_history` micro-batch, which has a bounded file count."""
    return read_history(
        file_batch.sparkSession,
        _escape_glob_paths(file_batch.collect()),
        large_file_bytes,
    )


def read_in_groups(
    spark: SparkSession, path: str, files_per_group: int = FILES_PER_BATCH
) -> Iterator[DataFrame]:
    """Yield a `read_history` DataFrame for each group of files under `path`, in path order."""
    with fallback_settings(spark, listing_settings(spark)):
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
            "path"
        )
    for group in batched(files.orderBy("path").toLocalIterator(), files_per_group):
        yield read_history(spark, _escape_glob_paths(group))


def _escape_glob_paths(files: Iterable[Row]) -> list[str]:
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", file.path) for file in files]


def _split_large_files(lines: DataFrame) -> DataFrame:
    block = col("_metadata.file_block_start").alias("block")
    records = records_from_lines(
        lines.select(_file_path(), block, col("value").alias("line"))
    )
    headers = records.filter(col("row_no") == 0).select(
        "file_path", _header_indices(col("record")).alias("places")
    )
    return _map_cells_to_columns(
        records.join(materialize(headers), "file_path"), ["file_path", "serial"]
    )


def _map_cells_to_columns(
    records: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    def get_cell(index: int) -> Column:
        position = col("places")[index]
        return when(position.isNotNull(), coalesce(get("cells", position), lit("")))

    data_rows = records.filter(col("row_no") > 0).withColumn(
        "cells", _split_record(col("record"))
    )
    return data_rows.select(
        *passthrough_cols,
        col("row_no").cast("bigint"),
        *[
            get_cell(index).alias(column)
            for index, column in enumerate(HEADERS.values())
        ],
    )


def _header_indices(header: Column) -> Column:
    """Return the zero-based index of each HEADERS key in `header`, using the last if duplicated."""
    reversed_names = reverse(_split_record(header))

    def find_last_index(name: Column) -> Column:
        position_from_end = nullif(array_position(reversed_names, name), lit(0))
        return size(reversed_names) - position_from_end.cast("int")

    return transform(lit(list(HEADERS)), find_last_index)


def _split_record(record: Column) -> Column:
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({CELL}),"), 1)
    plain_cells = split(record, ",")
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        plain_cells
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def _file_path() -> Column:
    # The metadata path is a URI, so escape "+" to stop url_decode from turning it into a space.
    uri = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return url_decode(uri).alias("file_path")
