"""Readers for the five input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

TOPIC_MESSAGES = (
    "seq BIGINT, topic STRING, topic_partition BIGINT, topic_offset BIGINT, "
    "arrived_at TIMESTAMP, msg_key BINARY, msg_value BINARY"
)
PLAY_EVENTS = (
    "seq BIGINT, arrived_at TIMESTAMP, play_time STRING, track_name STRING, artist_name STRING, "
    "album_name STRING, duration_ms BIGINT, platform STRING, event_time STRING"
)
HISTORY_FILES = "file_id BIGINT, listener_id BIGINT, file_name STRING, received_at TIMESTAMP, csv_text STRING"
HISTORY_ROWS = (
    "listener_id BIGINT, ts STRING, master_metadata_track_name STRING, "
    "master_metadata_album_artist_name STRING, master_metadata_album_album_name STRING, "
    "ms_played STRING, platform STRING"
)
OFFSET_COMMITS = (
    "consumer_group STRING, topic STRING, topic_partition BIGINT, next_offset BIGINT, "
    "committed_at TIMESTAMP"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as those above."""
    return [field.split()[0] for field in schema.split(",")]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as empty, so it launches no tasks."""
    return spark.createDataFrame([], schema).filter("false")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages as a consumer receives them. `seq` is unique and follows arrival order."""
    return spark.read.schema(TOPIC_MESSAGES).parquet(
        table_path(data_dir, "topic_messages")
    )


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived wire events, which are stored as columns but not cleaned."""
    return spark.read.schema(PLAY_EVENTS).parquet(table_path(data_dir, "play_events"))


def history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded listening histories, one complete CSV file per row."""
    return spark.read.schema(HISTORY_FILES).parquet(
        table_path(data_dir, "history_files")
    )


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bulk-loaded listener exports, split into unparsed string columns."""
    return spark.read.schema(HISTORY_ROWS).parquet(table_path(data_dir, "history_rows"))


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of offsets committed by consumer groups."""
    return spark.read.schema(OFFSET_COMMITS).parquet(
        table_path(data_dir, "offset_commits")
    )
