"""Reference DuckDB SQL for the exact (non-approximate) queries in `spinledger.plans.charts`."""

from spinledger.plans.shared_sql import ARCHIVED, hour_key, parse_timestamp

LEADERBOARD_HISTORY = f"""
WITH {ARCHIVED},
dates AS (SELECT DISTINCT arrived_at::DATE AS as_of_date FROM archived)
SELECT as_of_date,
    row_number() OVER (PARTITION BY as_of_date ORDER BY count(*) DESC, min(seq)) AS pos,
    artist_name AS artist, count(*) AS plays,
    (sum(count(*)) OVER (PARTITION BY as_of_date))::BIGINT AS total
FROM dates JOIN archived ON arrived_at::DATE <= as_of_date
GROUP BY as_of_date, artist_name QUALIFY pos <= 5"""

TOP_TRACKS_AND_ALBUMS = f"""
WITH {ARCHIVED},
entries AS (
    SELECT 'track' AS chart, track_name AS title, * FROM archived
    UNION ALL SELECT 'album', album_name, * FROM archived)
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY count(*) DESC, min(seq)) AS pos,
    artist_name, title, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms
FROM entries WHERE title <> '' GROUP BY chart, artist_name, title QUALIFY pos <= 10"""

ARTIST_TOP_TRACKS = f"""
WITH {ARCHIVED}
SELECT artist_name,
    row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, min(seq)) AS pos,
    track_name, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY artist_name) AS share
FROM archived GROUP BY artist_name, track_name QUALIFY pos <= 3"""

PLATFORM_ROLLUP = f"""
WITH {ARCHIVED},
levels AS (
    SELECT 'date_platform' AS grain, arrived_at::DATE AS arrival_date, platform,
        artist_name, duration_ms FROM archived
    UNION ALL SELECT 'date', arrived_at::DATE, NULL, artist_name, duration_ms FROM archived
    UNION ALL SELECT 'platform', NULL, platform, artist_name, duration_ms FROM archived
    UNION ALL SELECT 'all', NULL, NULL, artist_name, duration_ms FROM archived)
SELECT grain, arrival_date, platform, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms,
    count(DISTINCT artist_name) + max((artist_name IS NULL)::BIGINT) AS artists
FROM levels GROUP BY grain, arrival_date, platform"""

ARTIST_PLAY_SPIKES = f"""
WITH {ARCHIVED},
daily AS (
    SELECT arrived_at::DATE AS arrival_date, artist_name, count(*) AS plays
    FROM archived GROUP BY ALL),
compared AS (
    SELECT day.*, coalesce(sum(earlier.plays), 0)::BIGINT AS prior_plays
    FROM daily AS day LEFT JOIN daily AS earlier
        ON earlier.artist_name IS NOT DISTINCT FROM day.artist_name
        AND earlier.arrival_date BETWEEN day.arrival_date - 7 AND day.arrival_date - 1
    GROUP BY ALL)
SELECT *, 7 * plays / nullif(prior_plays, 0) AS lift FROM compared
WHERE plays >= 10 AND 7 * plays >= 3 * prior_plays
    AND arrival_date >= (SELECT min(arrival_date) + 7 FROM daily)"""

TRACK_SKIP_RATES = """
WITH tracks AS (
    SELECT artist_name, track_name, count(*) AS plays,
        count(*) FILTER (duration_ms < 30000) AS skips,
        list(duration_ms ORDER BY duration_ms) AS lengths
    FROM play_events WHERE artist_name <> '' AND track_name <> '' AND duration_ms >= 0
    GROUP BY ALL)
SELECT artist_name, track_name, plays, skips, skips / plays AS skip_rate,
    sum(skips) OVER artist / sum(plays) OVER artist AS artist_skip_rate,
    lengths[(plays + 1) // 2] AS median_ms
FROM tracks WINDOW artist AS (PARTITION BY artist_name)"""

PLAY_TIME_ACTIVITY = f"""
WITH {ARCHIVED},
hours AS (
    SELECT {hour_key(parse_timestamp("play_time"))} AS played_in, {hour_key("event_ts")} AS sent_in
    FROM archived),
marks AS (
    SELECT played_in AS hour_key, 'played' AS kind FROM hours
    UNION ALL SELECT sent_in, 'sent' FROM hours
    UNION ALL SELECT sent_in, 'both' FROM hours WHERE played_in = sent_in)
SELECT hour_key, count(*) FILTER (kind = 'played') AS played,
    count(*) FILTER (kind = 'sent') AS sent, count(*) FILTER (kind = 'both') AS same_hour
FROM marks WHERE hour_key IS NOT NULL GROUP BY hour_key"""

EVENT_LATENESS_PROFILE = f"""
WITH sent AS (
    SELECT seq, epoch_us(arrived_at) AS arrived_us, epoch_us({parse_timestamp("event_time")}) AS sent_us
    FROM play_events),
measured AS (
    SELECT *, max(sent_us) FILTER (sent_us <= arrived_us)
        OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - sent_us AS late_us
    FROM sent)
SELECT CASE WHEN sent_us IS NULL THEN 'untimed'
        WHEN sent_us > arrived_us THEN 'future'
        WHEN late_us IS NULL OR late_us <= 0 THEN 'in_order'
        WHEN late_us <= 2e6 THEN 'within_2s'
        WHEN late_us <= 60e6 THEN 'within_1m'
        WHEN late_us <= 3600e6 THEN 'within_1h'
        WHEN late_us <= 86400e6 THEN 'within_1d' ELSE 'later' END AS band,
    count(*) AS event_count, count(*) / (SELECT count(*) FROM play_events) AS share
FROM measured GROUP BY band"""

PEAK_CONCURRENT_PLAYS = f"""
WITH spans AS (
    SELECT {parse_timestamp("play_time")} AS began, epoch_us(began) AS start_us,
        start_us + duration_ms::HUGEINT * 1000 AS end_us
    FROM play_events WHERE duration_ms > 0 AND began IS NOT NULL),
starts AS (SELECT began, start_us, count(*) AS started FROM spans GROUP BY ALL),
loads AS (
    SELECT starts.began, started, count(*) AS running
    FROM starts JOIN spans ON spans.start_us <= starts.start_us AND starts.start_us < spans.end_us
    GROUP BY ALL)
SELECT began::DATE AS play_date, sum(started)::BIGINT AS plays_started,
    max(running) AS peak_plays, first(began ORDER BY running DESC, began) AS peak_at
FROM loads GROUP BY play_date"""
