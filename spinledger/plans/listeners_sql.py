"""DuckDB reference queries for the exact results of `spinledger.plans.listeners`."""

from spinledger.plans.shared_sql import PLAYS, TRANSITIONS, ms_to_units

WEEKLY_ARTIST_CHART = f"""
WITH {PLAYS},
chart AS (
    SELECT week_start, artist_name AS artist, count(*) AS plays,
        count(DISTINCT listener_id) AS listeners,
        row_number() OVER (
            PARTITION BY week_start ORDER BY count(*) DESC, min(played_at), artist_name) AS pos
    FROM (SELECT *, date_trunc('week', played_at)::DATE AS week_start FROM plays)
    GROUP BY week_start, artist_name QUALIFY pos <= 10)
SELECT week_start, pos, artist, plays, listeners,
    (SELECT pos FROM chart AS past
        WHERE past.artist = now.artist AND past.week_start = now.week_start - 7) AS previous_pos,
    (SELECT count(*) FROM chart AS past
        WHERE past.artist = now.artist AND past.week_start <= now.week_start) AS weeks_on_chart
FROM chart AS now"""

WEEKDAY_HOUR_PROFILE = f"""
WITH {PLAYS},
grid AS (
    SELECT (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day
    FROM range(168) AS slots(slot))
SELECT day_of_week, hour_of_day, count(listener_id) AS plays,
    count(DISTINCT listener_id) AS listeners, coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM grid LEFT JOIN plays ON isodow(played_at) = day_of_week AND hour(played_at) = hour_of_day
GROUP BY ALL"""

LISTENER_TOP_ARTISTS = f"""
WITH {PLAYS}
SELECT listener_id,
    row_number() OVER (
        PARTITION BY listener_id ORDER BY count(*) DESC, min(played_at), artist_name) AS pos,
    artist_name AS artist, count(*) AS plays, {ms_to_units("sum(duration_ms)", 60_000)} AS total_minutes
FROM plays GROUP BY listener_id, artist_name QUALIFY pos <= 10"""

LISTENER_YEAR_SUMMARY = f"""
WITH {PLAYS},
marked AS (
    SELECT *, year(played_at)::INT AS play_year, played_at::DATE AS day,
        count(*) OVER artist AS artist_plays,
        sum(duration_ms) OVER (PARTITION BY listener_id, played_at::DATE) AS day_ms
    FROM plays WINDOW artist AS (PARTITION BY listener_id, year(played_at), artist_name))
SELECT listener_id, play_year, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms,
    count(DISTINCT day) AS active_days, count(DISTINCT artist_name) AS artists,
    count(DISTINCT (artist_name, track_name)) AS tracks,
    first(artist_name ORDER BY artist_plays DESC, played_at, artist_name) AS top_artist,
    first(day ORDER BY day_ms DESC, day) AS busiest_date
FROM marked GROUP BY listener_id, play_year"""

LISTENING_SESSIONS = f"""
WITH {PLAYS},
marked AS (
    SELECT *, coalesce(played_at > lag(played_at) OVER history + INTERVAL 30 MINUTE, true) AS opens
    FROM plays WINDOW history AS (PARTITION BY listener_id ORDER BY played_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY listener_id ORDER BY played_at)
        AS session_no
    FROM marked)
SELECT listener_id, session_no, min(played_at) AS first_play_at, max(played_at) AS last_play_at,
    count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms, count(DISTINCT artist_name) AS artists
FROM numbered GROUP BY listener_id, session_no"""

LISTENING_STREAKS = f"""
WITH {PLAYS},
days AS (SELECT DISTINCT listener_id, played_at::DATE AS day FROM plays),
firsts AS (SELECT * FROM days EXCEPT SELECT listener_id, day + 1 FROM days),
lasts AS (SELECT * FROM days EXCEPT SELECT listener_id, day - 1 FROM days),
runs AS (
    SELECT listener_id, firsts.day AS began, min(lasts.day) AS ended, ended - began + 1 AS span
    FROM firsts JOIN lasts USING (listener_id) WHERE lasts.day >= firsts.day
    GROUP BY listener_id, began)
SELECT listener_id, sum(span)::BIGINT AS active_days, count(*) AS streaks,
    max(span) AS longest_days, first(began ORDER BY span DESC, began) AS longest_start,
    first(ended ORDER BY span DESC, began) AS longest_end
FROM runs GROUP BY listener_id"""

LISTENER_RETENTION = f"""
WITH {PLAYS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT listener_id, date_trunc('month', min(played_at))::DATE AS cohort_month
        FROM plays GROUP BY listener_id))
SELECT cohort_month, date_diff('month', cohort_month, played_at::DATE)::INT AS months_since,
    count(DISTINCT listener_id) AS listeners, cohort_size, listeners / cohort_size AS retention
FROM plays JOIN members USING (listener_id) GROUP BY cohort_month, months_since, cohort_size"""

ARTIST_DISCOVERY = f"""
WITH {PLAYS},
marked AS (
    SELECT *, min(played_at::DATE) OVER (PARTITION BY listener_id, artist_name) AS found
    FROM plays WHERE artist_name <> 'Unknown')
SELECT artist_name, date_trunc('month', found)::DATE AS discovery_month,
    count(DISTINCT listener_id) AS new_listeners,
    count(DISTINCT listener_id) FILTER (played_at::DATE - found BETWEEN 1 AND 30) AS returned,
    returned / new_listeners AS return_rate
FROM marked GROUP BY artist_name, discovery_month"""

ARTIST_TRANSITIONS = f"""
WITH {TRANSITIONS}
SELECT from_artist, to_artist, count(*) AS transitions, count(DISTINCT listener_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY from_artist) AS probability
FROM steps GROUP BY from_artist, to_artist"""
