"""Shared DuckDB SQL fragments used to build the reference queries.

The queries favour simplicity over scalability, so that they validate the Spark plans independently
instead of mirroring them. They expect each input table to be registered as a view of the same name,
and return instants as timezone-naive UTC timestamps.
"""

_ISO_TIME = (
    r"^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$"
)


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO timestamp, ignoring its offset. Invalid input yields null."""
    date, hours, minutes, seconds, fraction = (
        f"regexp_extract({expr}, '{_ISO_TIME}', {group})" for group in range(1, 6)
    )
    return f"""(
        CASE WHEN {expr} NOT LIKE '0000%' THEN TRY_CAST({date} AS DATE) END
        + to_hours(('0' || {hours})::INT) + to_minutes(('0' || {minutes})::INT)
        + to_seconds(('0' || {seconds})::INT) + to_microseconds(rpad({fraction}, 6, '0')::INT))"""


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as an integer. Invalid input yields null."""
    return rf"TRY_CAST(regexp_extract({expr}, '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1) AS BIGINT)"


def hour_key(timestamp: str) -> str:
    """Return SQL that formats a timestamp as `YYYY-MM-DD HH:00`."""
    return f"(left({timestamp}::VARCHAR, 13) || ':00')"


def ms_to_units(total_ms: str, unit_ms: int) -> str:
    """Return SQL that converts ms to a larger unit, rounding the exact double to two decimals."""
    return f"printf('%.2f', {total_ms} / {unit_ms})::DOUBLE"


REPORT_LINE = """
    '🎵 Artist: ' || coalesce(artist_name, 'Unknown')
    || repeat(' ', 40 - length(coalesce(artist_name, 'Unknown')))
    || printf(' | Total ms: %10s | Minutes: %6.1f', format('{:,}', total_ms), total_ms / 60000)"""

# Archived play events, normalized for the statistics queries.
ARCHIVED = f"""
archived AS (
    SELECT *, {parse_timestamp("event_time")} AS event_ts
    FROM (
        SELECT * REPLACE (
            make_timestamp(epoch_us(arrived_at)) AS arrived_at,
            coalesce(duration_ms, 0) AS duration_ms,
            coalesce(nullif(event_time, ''), play_time) AS event_time)
        FROM play_events))"""

# Valid plays parsed from the history export rows.
PLAYS = f"""
plays AS (
    SELECT * FROM (
        SELECT listener_id, {parse_timestamp("ts")} AS played_at,
            coalesce(nullif(master_metadata_album_artist_name, ''), 'Unknown') AS artist_name,
            coalesce(nullif(master_metadata_track_name, ''), 'Unknown') AS track_name,
            {parse_integer("coalesce(nullif(ms_played, ''), '0')")} AS duration_ms
        FROM history_rows)
    WHERE listener_id IS NOT NULL AND played_at IS NOT NULL AND duration_ms IS NOT NULL)"""

# Each listener's transitions between different known artists, at most 30 minutes apart.
TRANSITIONS = f"""{PLAYS},
steps AS (
    SELECT listener_id, lag(artist_name) OVER history AS from_artist, artist_name AS to_artist
    FROM plays WHERE artist_name <> 'Unknown'
    WINDOW history AS (PARTITION BY listener_id ORDER BY played_at, artist_name)
    QUALIFY from_artist <> to_artist
        AND played_at <= lag(played_at) OVER history + INTERVAL 30 MINUTE)"""

# Parsed messages: `doc` is set for JSON objects; otherwise `unreadable` holds the failure reason.
MESSAGES = """
messages AS MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
        coalesce(octet_length(msg_value), 0) AS value_bytes,
        CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc,
        CASE WHEN value_bytes = 0 THEN 'empty'
            WHEN parsed IS NULL THEN 'malformed_json'
            WHEN doc IS NULL THEN 'not_object' END AS unreadable
    FROM (SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS parsed FROM topic_messages))"""


def _is_truthy(field: str) -> str:
    return f"""coalesce(CASE json_type(doc, '{field}')
        WHEN 'VARCHAR' THEN (doc ->> '{field}') <> ''
        ELSE (doc ->> '{field}') NOT IN ('0', '0.0', '-0.0', 'false', '[]', '{{}}') END, false)"""


def _null_if_falsy(field: str) -> str:
    return f"CASE WHEN {_is_truthy(field)} THEN doc ->> '{field}' END"


def _default_if_missing(field: str, default: str) -> str:
    return f"CASE WHEN json_exists(doc, '{field}') THEN doc ->> '{field}' ELSE '{default}' END"


def _as_integer(field: str) -> str:
    expr = f"(doc ->> '{field}')"
    return f"""CASE json_type(doc, '{field}')
        WHEN 'BOOLEAN' THEN ({expr} = 'true')::BIGINT
        WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS BIGINT)
        ELSE {parse_integer(expr)} END"""


# Messages as decoded by each consumer: `normalized` for the statistics, `pairs` for the report.
CONSUMED = f"""{MESSAGES},
readings AS (
    SELECT *,
        CASE WHEN {_is_truthy("ms_played")} THEN {_as_integer("ms_played")}
            WHEN {_is_truthy("duration_ms")} THEN {_as_integer("duration_ms")}
            WHEN doc IS NOT NULL THEN 0 END AS stats_ms,
        CASE WHEN NOT json_exists(doc, 'duration_ms') THEN 0
            ELSE {_as_integer("duration_ms")} END AS window_ms
    FROM messages),
normalized AS (
    SELECT seq,
        coalesce({_null_if_falsy("master_metadata_album_artist_name")},
            {_default_if_missing("artist_name", "Unknown")}) AS artist_name,
        coalesce({_null_if_falsy("master_metadata_track_name")},
            {_default_if_missing("track_name", "Unknown")}) AS track_name,
        stats_ms AS duration_ms,
        coalesce({_null_if_falsy("ts")}, {_null_if_falsy("event_time")}, doc ->> 'timestamp')
            AS event_time,
        {_default_if_missing("platform", "web")} AS platform
    FROM readings WHERE stats_ms IS NOT NULL),
pairs AS (
    SELECT seq, arrived_at, {_default_if_missing("artist_name", "Unknown")} AS artist_name,
        window_ms AS duration_ms
    FROM readings WHERE window_ms IS NOT NULL)"""


def artist_totals(relation: str) -> str:
    """Return SQL for the play count, total milliseconds and first `seq` per artist."""
    return f"""
        SELECT artist_name, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms,
            min(seq) AS first_seq
        FROM {relation} GROUP BY artist_name"""


def top_artists(relation: str, limit: int) -> str:
    """Return SQL for the most played artists, with their minutes and the overall play count."""
    return f"""
        SELECT row_number() OVER (ORDER BY plays DESC, first_seq) AS pos, artist_name AS artist,
            plays, {ms_to_units("total_ms", 60_000)} AS total_minutes,
            (sum(plays) OVER ())::BIGINT AS total
        FROM ({artist_totals(relation)}) QUALIFY pos <= {limit}"""


def listening_totals(relation: str) -> str:
    """Return SQL for the total hours, total minutes and event count of `relation`."""
    total_ms = "coalesce(sum(duration_ms), 0)"
    return f"""
        SELECT {ms_to_units(total_ms, 3_600_000)} AS total_hours,
            {ms_to_units(total_ms, 60_000)} AS total_minutes, count(*) AS total_events
        FROM {relation}"""


def hourly_counts(relation: str) -> str:
    """Return SQL for the play count per `event_time` hour in `relation`."""
    return f"""
        SELECT hour_key, count(*) AS plays
        FROM (SELECT {hour_key(parse_timestamp("event_time"))} AS hour_key FROM {relation})
        WHERE hour_key IS NOT NULL GROUP BY hour_key"""


def latest_activity(relation: str) -> str:
    """Return SQL for the latest 24 non-empty hourly buckets in `relation`."""
    return f"""
        SELECT row_number() OVER (ORDER BY hour_key) AS pos, *
        FROM ({hourly_counts(relation)} ORDER BY hour_key DESC LIMIT 24)"""


def recent_events(relation: str, limit: int) -> str:
    """Return SQL for the most recent events in `relation`, by arrival order."""
    return f"""
        SELECT row_number() OVER (ORDER BY seq DESC) AS pos,
            seq, artist_name, track_name, duration_ms, event_time, platform
        FROM {relation} QUALIFY pos <= {limit}"""
