"""DuckDB reference queries for the exact results of `spinledger.plans.ingest`."""

from spinledger.plans.shared_sql import parse_integer, ms_to_units

_CLOCK = "'2024-04-15T08:30:00.250000'"


def _cell(header: str) -> str:
    index = f"len(header) + 1 - list_position(list_reverse(header), '{header}')"
    return f"CASE WHEN list_contains(header, '{header}') THEN coalesce(fields[{index}], '') END"


def _name(export_column: str, fallback_column: str = "NULL") -> str:
    return f"coalesce(nullif({export_column}, ''), {fallback_column}, 'Unknown')"


# Upload CTEs: `cells` holds raw values, `parsed` adds the duration, and `sent` keeps valid rows.
_UPLOADED = rf"""
records AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM history_files)),
split AS (
    SELECT file_id, row_no,
        [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM records),
cells AS (
    SELECT file_id, row_no, {_cell("ts")} AS ts,
        {_cell("master_metadata_track_name")} AS master_metadata_track_name,
        {_cell("master_metadata_album_artist_name")} AS master_metadata_album_artist_name,
        {_cell("master_metadata_album_album_name")} AS master_metadata_album_album_name,
        {_cell("ms_played")} AS ms_played, {_cell("timestamp")} AS short_timestamp,
        {_cell("track_name")} AS track_name, {_cell("artist_name")} AS artist_name,
        {_cell("album_name")} AS album_name, {_cell("duration_ms")} AS duration_ms,
        {_cell("platform")} AS platform
    FROM split JOIN (SELECT file_id, fields AS header FROM split WHERE row_no = 0) USING (file_id)
    WHERE row_no > 0),
parsed AS (
    SELECT *, coalesce(nullif(ts, ''), nullif(short_timestamp, '')) AS own_time,
        coalesce(nullif(ms_played, ''), nullif(duration_ms, '')) AS duration_text,
        {parse_integer("coalesce(duration_text, '0')")} AS ms
    FROM cells),
sent AS (
    SELECT file_id, row_no, coalesce(own_time, {_CLOCK}) AS play_time,
        {_name("master_metadata_track_name", "track_name")} AS track_name,
        {_name("master_metadata_album_artist_name", "artist_name")} AS artist_name,
        {_name("master_metadata_album_album_name", "album_name")} AS album_name,
        ms AS duration_ms, coalesce(platform, 'unknown') AS platform, {_CLOCK} AS event_time
    FROM parsed WHERE ms IS NOT NULL)"""

HISTORY_CSV_SCAN = f"WITH {_UPLOADED} SELECT * FROM cells"

HISTORY_INGEST_JOB = f"""
WITH {_UPLOADED}
SELECT file_id, row_no, nullif(artist_name, '') AS message_key, * EXCLUDE (file_id, row_no)
FROM sent"""

HISTORY_INGEST_STREAM = f"""
SELECT message_key, count(*) AS messages, sum(duration_ms)::BIGINT AS total_ms,
    count(DISTINCT file_id) AS files
FROM ({HISTORY_INGEST_JOB}) GROUP BY message_key"""

HISTORY_TO_STATS_JOB = f"""
WITH {_UPLOADED}
SELECT artist_name, count(*) AS plays, {ms_to_units("sum(duration_ms)", 60_000)} AS total_minutes,
    sum(duration_ms)::BIGINT AS window_ms
FROM sent GROUP BY artist_name"""

HISTORY_TO_EVENTS = f"""
SELECT listener_id, coalesce(nullif(ts, ''), {_CLOCK}) AS play_time,
    {_name("master_metadata_track_name")} AS track_name,
    {_name("master_metadata_album_artist_name")} AS artist_name,
    {_name("master_metadata_album_album_name")} AS album_name,
    {parse_integer("coalesce(nullif(ms_played, ''), '0')")} AS duration_ms,
    platform, {_CLOCK} AS event_time
FROM history_rows WHERE duration_ms IS NOT NULL"""

REJECTED_ROWS = f"""
WITH {_UPLOADED}
SELECT file_id, row_no, if(ms_played <> '', 'ms_played', 'duration_ms') AS source_column,
    duration_text AS bad_value, 'bad_duration' AS reject_reason
FROM parsed WHERE ms IS NULL"""

INGEST_COUNTS = f"""
WITH {_UPLOADED}
SELECT file_id, count(row_no) AS rows_read, count(ms) AS sent, count(row_no) - count(ms) AS errors
FROM history_files LEFT JOIN parsed USING (file_id) GROUP BY file_id"""

FIELD_FALLBACK_AUDIT = f"""
WITH {_UPLOADED},
sources AS (
    SELECT file_id,
        CASE WHEN ts <> '' THEN 'ts'
            WHEN short_timestamp <> '' THEN 'timestamp' ELSE 'default' END AS play_time,
        CASE WHEN ms_played <> '' THEN 'ms_played'
            WHEN duration_ms <> '' THEN 'duration_ms' ELSE 'default' END AS duration_ms,
        CASE WHEN master_metadata_track_name <> '' THEN 'master_metadata_track_name'
            WHEN track_name IS NOT NULL THEN 'track_name' ELSE 'default' END AS track_name,
        CASE WHEN master_metadata_album_artist_name <> '' THEN 'master_metadata_album_artist_name'
            WHEN artist_name IS NOT NULL THEN 'artist_name' ELSE 'default' END AS artist_name,
        CASE WHEN master_metadata_album_album_name <> '' THEN 'master_metadata_album_album_name'
            WHEN album_name IS NOT NULL THEN 'album_name' ELSE 'default' END AS album_name,
        CASE WHEN platform IS NOT NULL THEN 'platform' ELSE 'default' END AS platform
    FROM parsed WHERE ms IS NOT NULL)
SELECT field_name, source, count(*) AS row_count, count(DISTINCT file_id) AS files
FROM (UNPIVOT sources ON COLUMNS(* EXCLUDE (file_id)) INTO NAME field_name VALUE source)
GROUP BY ALL"""

REPEATED_UPLOADS = f"""
WITH {_UPLOADED},
copies AS (
    SELECT file_id, first_value(file_id) OVER same_text AS original_file_id,
        coalesce(listener_id = first_value(listener_id) OVER same_text, false) AS same_listener
    FROM history_files WHERE csv_text <> ''
    WINDOW same_text AS (PARTITION BY csv_text ORDER BY received_at, file_id)
    QUALIFY file_id <> original_file_id)
SELECT copies.*, count(row_no) AS extra_plays, coalesce(sum(duration_ms), 0)::BIGINT AS extra_ms
FROM copies LEFT JOIN sent USING (file_id) GROUP BY ALL"""

HISTORY_MERGE_UPSERT = f"""
WITH {_UPLOADED}
SELECT listener_id, play_time, artist_name, track_name, album_name, duration_ms, platform, file_id
FROM sent JOIN history_files USING (file_id)
    SEMI JOIN (SELECT * FROM parsed WHERE own_time IS NOT NULL) USING (file_id, row_no)
WHERE listener_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY listener_id, play_time, artist_name, track_name
    ORDER BY received_at DESC, file_id DESC, row_no DESC)"""

FIELD_FALLBACK = f"""
WITH {_UPLOADED}
SELECT file_id, row_no, own_time AS play_time,
    coalesce(nullif(master_metadata_track_name, ''), track_name) AS track_name,
    coalesce(nullif(master_metadata_album_artist_name, ''), artist_name) AS artist_name,
    coalesce(nullif(master_metadata_album_album_name, ''), album_name) AS album_name,
    duration_text AS duration_ms, platform
FROM parsed"""

DURATION_COERCION = f"""
SELECT ms_played, count(*) AS row_count,
    {parse_integer("coalesce(nullif(ms_played, ''), '0')")} AS duration_ms
FROM history_rows GROUP BY ms_played"""

INGEST_TIMESTAMP = (
    f"WITH {_UPLOADED} SELECT file_id, row_no, play_time, event_time FROM sent"
)

MESSAGE_KEY = (
    "SELECT seq, hex(encode(nullif(artist_name, ''))) AS key_hex FROM play_events"
)

INGEST_PROGRESS = f"""
WITH {_UPLOADED},
counted AS (
    SELECT file_id, row_no, ms, count(ms) OVER so_far AS sent,
        count(*) OVER so_far - count(ms) OVER so_far AS errors
    FROM parsed JOIN history_files USING (file_id)
    WINDOW so_far AS (ORDER BY received_at, file_id, row_no))
SELECT 'progress' AS kind, sent, errors, file_id, row_no
FROM counted WHERE ms IS NOT NULL AND sent % 1000 = 0
UNION ALL SELECT 'done', count(ms), count(*) - count(ms), NULL, NULL FROM parsed"""

LIVE_SYSTEM_JOB = f"""
WITH {_UPLOADED},
landed AS (
    SELECT file_id, 1 + (received_at >= TIMESTAMPTZ '2024-04-04 00:00:00Z')::INT
        + (received_at >= TIMESTAMPTZ '2024-04-06 00:00:00Z')::INT AS first_wave
    FROM history_files)
SELECT wave, artist_name, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms,
    total_ms AS window_ms, (sum(count(*)) OVER (PARTITION BY wave))::BIGINT AS feed_total
FROM sent JOIN landed USING (file_id) JOIN (VALUES (1), (2), (3)) waves(wave) ON wave >= first_wave
GROUP BY wave, artist_name"""
