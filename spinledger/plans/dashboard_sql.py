"""Reference DuckDB SQL for the queries in `spinledger.plans.dashboard`."""

from spinledger.plans import shared_sql as sql
from spinledger.plans.shared_sql import ARCHIVED

ARTIST_TOTALS = f"WITH {ARCHIVED} {sql.artist_totals('archived')}"

ARTIST_PLAY_COUNTS = f"SELECT artist_name, plays, first_seq FROM ({ARTIST_TOTALS})"

ARTIST_DURATION_TOTALS = f"SELECT artist_name, total_ms FROM ({ARTIST_TOTALS})"

DURATION_UNITS = f"""
SELECT *, {sql.ms_to_units("total_ms", 60_000)} AS total_minutes,
    {sql.ms_to_units("total_ms", 3_600_000)} AS total_hours
FROM ({ARTIST_DURATION_TOTALS})"""

TOP_ARTISTS = (
    f"WITH {ARCHIVED} SELECT * EXCLUDE (total) FROM ({sql.top_artists('archived', 10)})"
)

LISTENING_TOTALS = f"WITH {ARCHIVED} {sql.listening_totals('archived')}"

LEADERBOARD_SNAPSHOT = f"""
WITH {ARCHIVED} SELECT total, pos, artist, plays FROM ({sql.top_artists("archived", 5)})"""

TIMED_EVENTS = f"""
WITH {ARCHIVED}
SELECT seq, event_ts, {sql.hour_key("event_ts")} AS hour_key
FROM archived WHERE event_ts IS NOT NULL"""

HOUR_KEY = f"""
WITH {ARCHIVED}
SELECT seq, {sql.hour_key(sql.parse_timestamp("play_time"))} AS played_hour,
    {sql.hour_key("event_ts")} AS sent_hour
FROM archived"""

HOURLY_PLAY_COUNTS = f"WITH {ARCHIVED} {sql.hourly_counts('archived')}"

LATEST_ACTIVITY = f"WITH {ARCHIVED} {sql.latest_activity('archived')}"

RECENT_EVENTS = f"WITH {ARCHIVED} {sql.recent_events('archived', 50)}"

TUMBLING_ARTIST_DURATION = f"""
WITH {ARCHIVED}
SELECT date_trunc('minute', event_ts) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    artist_name, sum(duration_ms)::BIGINT AS total_ms
FROM archived WHERE event_ts IS NOT NULL GROUP BY window_start, artist_name"""

REPORT_LINE = f"""
SELECT window_start, artist_name, {sql.REPORT_LINE} AS report_line
FROM ({TUMBLING_ARTIST_DURATION})"""
