"""Event wire format: a JSON object with seven fields, keyed by artist."""

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, struct, to_json

from spinledger.functions.text import non_empty

# Event payload schema. `timestamp` is the play time and `event_time` is the send time.
WIRE_SCHEMA = (
    "timestamp STRING, track_name STRING, artist_name STRING, album_name STRING, "
    "duration_ms BIGINT, platform STRING, event_time STRING"
)
WIRE_FIELDS = tuple(field.split()[0] for field in WIRE_SCHEMA.split(","))


def message_key(artist: Column) -> Column:
    """Encode the artist as a UTF-8 message key, or return null if the artist is null or empty."""
    return non_empty(artist).cast("binary")


def encode_event() -> Column:
    """Serialize the seven event columns as a UTF-8 JSON object, including null fields."""
    event = struct(col("play_time").alias("timestamp"), *WIRE_FIELDS[1:])
    return to_json_with_nulls(event).cast("binary")


def decode_event(payload: Column) -> Column:
    """Deserialize a message written by `encode_event` into a struct of the seven event columns."""
    event_schema = WIRE_SCHEMA.replace("timestamp STRING", "play_time STRING")
    return from_json(payload.cast("string"), WIRE_SCHEMA).cast(
        f"STRUCT<{event_schema}>"
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a value to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
