"""Decode raw topic messages into events.

The topic has two consumers with intentionally different parsing rules. The *statistics* consumer
accepts both export and short field names and tolerates a blank duration. The *window report*
accepts only the short names and drops messages whose duration is present but invalid.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from spinledger.functions.json_fields import (
    JsonField,
    is_valid_json,
    unwrap_json,
    parse_wrapped_json,
    string_fields_schema,
)
from spinledger.functions.text import UNKNOWN
from spinledger.toolkit.columns import with_computed, with_computed_non_null

EXPORT_ARTIST = "master_metadata_album_artist_name"
EXPORT_TRACK = "master_metadata_track_name"
DEFAULT_PLATFORM = "web"

# Event time fields in order of precedence. By default, replayed history is bucketed by send time;
# pass PLAY_TIME_FIRST to bucket it by play time.
SEND_TIME_FIRST = ("ts", "event_time", "timestamp")
PLAY_TIME_FIRST = ("ts", "timestamp", "event_time")

EVENT_COLUMNS = (
    "seq",
    "artist_name",
    "track_name",
    "duration_ms",
    "event_time",
    "platform",
)

_DURATION_FIELDS = ("ms_played", "duration_ms")


def with_object(messages: DataFrame, data_type: str) -> DataFrame:
    """Add `object`: the message parsed as a struct or map, or null if it is not a JSON object."""
    wrapped = messages.withColumn("object", parse_wrapped_json("msg_value", data_type))
    return wrapped.withColumn("object", unwrap_json(col("object"), "msg_value"))


def filter_json_objects(parsed: DataFrame) -> DataFrame:
    """Keep the rows from `with_object` or `with_fields` whose message is a JSON object."""
    return with_computed_non_null(parsed, "object", col("object"))


def with_fields(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse each message once, so that `field` and `unreadable_reason` can be used on it."""
    return with_object(messages, string_fields_schema(names))


def field(name: str) -> JsonField:
    """Return an accessor for a field parsed by `with_fields`."""
    return JsonField("msg_value", "object", name)


def unreadable_reason() -> Column:
    """Return `empty`, `malformed_json` or `not_object`, or null for a valid JSON object."""
    return (
        when(col("object").isNotNull(), lit(None))
        .when(value_bytes() == 0, "empty")
        .when(
            is_valid_json(parse_wrapped_json("msg_value", "STRING"), "msg_value"),
            "not_object",
        )
        .otherwise("malformed_json")
    )


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("bigint")


def with_events(
    messages: DataFrame,
    time_fields: Sequence[str] = SEND_TIME_FIRST,
    columns: Collection[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Add the event fields and `reject_reason`, using the statistics consumer's parsing rules.

    The duration determines whether a message is valid, so it is parsed even if `columns` omits it.
    """
    parsers = {
        "artist_name": ([EXPORT_ARTIST, "artist_name"], _stats_name),
        "track_name": ([EXPORT_TRACK, "track_name"], _stats_name),
        "event_time": (time_fields, _stats_time),
        "platform": (
            ["platform"],
            lambda name: field(name).or_if_absent(DEFAULT_PLATFORM),
        ),
    }
    selected_parsers = {
        column: parser for column, parser in parsers.items() if column in columns
    }
    source_fields = [name for names, _ in selected_parsers.values() for name in names]
    parsed = with_fields(messages, [*_DURATION_FIELDS, *source_fields])
    return with_computed(parsed, "duration_ms", _stats_duration()).select(
        *messages.columns,
        "duration_ms",
        *[
            parse(*names).alias(column)
            for column, (names, parse) in selected_parsers.items()
        ],
        _reject_reason("duration_ms").alias("reject_reason"),
    )


def drop_rejected(decoded: DataFrame) -> DataFrame:
    """Drop the rows rejected by `with_events` or `with_artist_duration`.

    A row is rejected if and only if its duration is null.
    """
    return decoded.filter(col("duration_ms").isNotNull()).drop("reject_reason")


def normalize_events(
    messages: DataFrame, time_fields: Sequence[str] = SEND_TIME_FIRST
) -> DataFrame:
    """Return `seq` and the five event fields for each message the statistics consumer accepts."""
    return drop_rejected(with_events(messages, time_fields)).select(*EVENT_COLUMNS)


def with_artist_duration(messages: DataFrame) -> DataFrame:
    """Add artist, duration and `reject_reason`, using the window report's parsing rules."""
    parsed = with_fields(messages, ["artist_name", "duration_ms"])
    return with_computed(parsed, "duration_ms", _window_duration()).select(
        *messages.columns,
        _window_artist().alias("artist_name"),
        "duration_ms",
        _reject_reason("duration_ms").alias("reject_reason"),
    )


def artist_duration_pairs(messages: DataFrame) -> DataFrame:
    """Return `seq`, artist and duration for each message the window report accepts."""
    return drop_rejected(with_artist_duration(messages)).select(
        "seq", "artist_name", "duration_ms"
    )


def with_stats_and_window_fields(messages: DataFrame) -> DataFrame:
    """Add each consumer's artist, duration and reject reason, parsing each message only once."""
    parsed = with_fields(messages, [EXPORT_ARTIST, "artist_name", *_DURATION_FIELDS])
    parsed = with_computed(parsed, "stats_ms", _stats_duration())
    parsed = with_computed(parsed, "window_ms", _window_duration())
    return parsed.withColumns(
        {
            "stats_artist": _stats_name(EXPORT_ARTIST, "artist_name"),
            "stats_reason": _reject_reason("stats_ms"),
            "window_artist": _window_artist(),
            "window_reason": _reject_reason("window_ms"),
        }
    ).drop("object")


def _reject_reason(duration_col: str) -> Column:
    return when(
        col(duration_col).isNull(), coalesce(unreadable_reason(), lit("bad_duration"))
    )


def _stats_name(export_name: str, short_name: str) -> Column:
    return coalesce(
        field(export_name).unless_blank(), field(short_name).or_if_absent(UNKNOWN)
    )


def _stats_time(*names: str) -> Column:
    *preferred, fallback = map(field, names)
    return coalesce(
        *[time_field.unless_blank() for time_field in preferred], fallback.text()
    )


def _stats_duration() -> Column:
    # The field is selected before casting, so an invalid `ms_played` has no fallback.
    ms_played, duration_ms = map(field, _DURATION_FIELDS)
    return (
        when(~ms_played.is_blank(), ms_played.as_integer())
        .when(~duration_ms.is_blank(), duration_ms.as_integer())
        .when(col("object").isNotNull(), 0)
    )


def _window_artist() -> Column:
    return field("artist_name").or_if_absent(UNKNOWN)


def _window_duration() -> Column:
    duration = field("duration_ms")
    return when(col("object").isNotNull() & duration.is_absent(), 0).otherwise(
        duration.as_integer()
    )
