"""Non-streaming DuckDB reference queries for the exact results of `spinledger.plans.streams`."""

from spinledger.plans import shared_sql as sql
from spinledger.plans.messages_sql import COMMITTED_OFFSETS
from spinledger.plans.shared_sql import ARCHIVED, CONSUMED, MESSAGES

JSON_EVENT_SOURCE = f"""
WITH {MESSAGES}
SELECT seq, doc ->> 'timestamp' AS play_time, doc ->> 'track_name' AS track_name,
    doc ->> 'artist_name' AS artist_name, doc ->> 'album_name' AS album_name,
    doc ->> 'duration_ms' AS duration_ms, doc ->> 'platform' AS platform,
    doc ->> 'event_time' AS event_time
FROM messages WHERE doc IS NOT NULL"""

RAW_MESSAGE_ARCHIVE = f"""
WITH {MESSAGES}
SELECT arrived_at::DATE AS arrival_date, topic, topic_partition, count(*) AS messages,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    sum(value_bytes)::BIGINT AS value_bytes, count(*) - count(msg_value) AS null_values
FROM messages GROUP BY ALL"""

ARTIST_WINDOW_REPORT_JOB = f"""
WITH {CONSUMED},
windows AS (
    SELECT date_trunc('minute', arrived_at) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        artist_name, sum(duration_ms)::BIGINT AS total_ms
    FROM pairs GROUP BY window_start, artist_name)
SELECT *, {sql.REPORT_LINE} AS report_line FROM windows"""

REPORT_SINK = f"SELECT report_line FROM ({ARTIST_WINDOW_REPORT_JOB})"

LISTENING_STATS_JOB = f"""
WITH {CONSUMED}
SELECT 'top_artists' AS section, pos, artist AS label, plays, total_minutes
FROM ({sql.top_artists("normalized", 10)})
UNION ALL BY NAME
SELECT 'totals' AS section, 1 AS pos, total_events AS plays, total_minutes, total_hours
FROM ({sql.listening_totals("normalized")})
UNION ALL BY NAME
SELECT 'activity' AS section, pos, hour_key AS label, plays
FROM ({sql.latest_activity("normalized")})
UNION ALL BY NAME
SELECT 'recent' AS section, pos, artist_name AS label, seq
FROM ({sql.recent_events("normalized", 50)})"""

SNAPSHOT_SINK = LISTENING_STATS_JOB

LEADERBOARD_FEED = f"""
WITH {CONSUMED} SELECT total, pos, artist, plays FROM ({sql.top_artists("normalized", 5)})"""

RUNNING_ARTIST_STATS = f"WITH {CONSUMED} {sql.artist_totals('normalized')}"

RUNNING_HOURLY_ACTIVITY = f"WITH {CONSUMED} {sql.hourly_counts('normalized')}"

RECENT_EVENT_BUFFER = f"WITH {CONSUMED} {sql.recent_events('normalized', 200)}"

ARCHIVE_THEN_LIVE_STATS = f"""
WITH {ARCHIVED}, {CONSUMED}
SELECT artist_name, count(*) FILTER (NOT live) AS archive_plays,
    count(*) FILTER (live) AS live_plays, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms
FROM (SELECT artist_name, duration_ms, false AS live FROM archived
    UNION ALL SELECT artist_name, duration_ms, true FROM normalized)
GROUP BY artist_name"""

RESUME_FROM_COMMITS = f"""
WITH {CONSUMED}, {COMMITTED_OFFSETS},
unread AS (
    SELECT normalized.*
    FROM normalized JOIN topic_messages USING (seq) JOIN positions USING (topic, topic_partition)
    WHERE consumer_group = 'live-stats' AND topic_offset >= next_offset)
{sql.artist_totals("unread")}"""

ARTIST_DAILY_UPSERT = f"""
WITH {ARCHIVED}
SELECT {sql.parse_timestamp("play_time")}::DATE AS play_date, artist_name, count(*) AS plays,
    sum(duration_ms)::BIGINT AS total_ms, max(seq) AS last_seq
FROM archived GROUP BY ALL"""

SLIDING_TOP_ARTISTS = f"""
WITH {ARCHIVED},
placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM archived)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, min(seq)) AS pos,
    artist_name AS artist, count(*) AS plays,
    (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT AS total
FROM placed GROUP BY window_start, artist_name QUALIFY pos <= 5"""

RESEND_FREE_ARTIST_STATS = """
WITH marked AS (
    SELECT *, coalesce(event_time, '') = '' OR 1 = row_number() OVER (
        PARTITION BY play_time, track_name, artist_name, album_name, duration_ms, platform,
            event_time) AS counted
    FROM play_events)
SELECT artist_name, count(*) AS plays, count(*) FILTER (counted) AS unique_plays,
    count(*) FILTER (NOT counted) AS resent_plays,
    coalesce(sum(duration_ms) FILTER (counted), 0)::BIGINT AS unique_ms
FROM marked GROUP BY artist_name"""

ARTIST_MILESTONES = f"""
WITH {ARCHIVED}
SELECT artist_name, row_number() OVER (PARTITION BY artist_name ORDER BY seq) AS milestone,
    seq, arrived_at
FROM archived QUALIFY regexp_full_match(milestone::VARCHAR, '10+')"""
