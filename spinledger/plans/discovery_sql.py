"""DuckDB reference queries for the exact results of `spinledger.plans.discovery`."""

from spinledger.plans.shared_sql import PLAYS, artist_totals

SIMILAR_ARTISTS = f"""
WITH {PLAYS},
audience AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS listeners
    FROM (SELECT DISTINCT listener_id, artist_name FROM plays WHERE artist_name <> 'Unknown')),
overlap AS (
    SELECT a.artist_name, b.artist_name AS similar_artist, count(*) AS shared_listeners,
        count(*) / (a.listeners + b.listeners - count(*)) AS similarity
    FROM audience AS a JOIN audience AS b USING (listener_id)
    WHERE a.artist_name <> b.artist_name
    GROUP BY a.artist_name, b.artist_name, a.listeners, b.listeners HAVING count(*) >= 3)
SELECT artist_name, row_number() OVER closest AS pos, * EXCLUDE (artist_name)
FROM overlap
WINDOW closest AS (
    PARTITION BY artist_name ORDER BY similarity DESC, shared_listeners DESC, similar_artist)
QUALIFY pos <= 10"""

ARTIST_ALIAS_GROUPS = f"""
WITH RECURSIVE
named AS (SELECT * FROM play_events WHERE artist_name NOT IN ('', 'Unknown')),
totals AS ({artist_totals("named")}),
credits AS (
    SELECT DISTINCT artist_name, album_name, track_name FROM named
    WHERE album_name NOT IN ('', 'Unknown') AND track_name NOT IN ('', 'Unknown')),
links AS (
    SELECT a.artist_name AS near, b.artist_name AS far FROM totals AS a JOIN totals AS b
        ON lower(trim(a.artist_name, ' ')) = lower(trim(b.artist_name, ' '))
    UNION SELECT a.artist_name, b.artist_name
    FROM credits AS a JOIN credits AS b USING (album_name, track_name)),
reach AS (
    SELECT artist_name AS origin, artist_name AS near FROM totals
    UNION SELECT origin, far FROM reach JOIN links USING (near))
SELECT origin AS artist_name, max(plays) FILTER (near = origin) AS plays,
    first(near ORDER BY totals.plays DESC, first_seq) AS main_name, count(*) AS group_names,
    sum(totals.plays)::BIGINT AS group_plays
FROM reach JOIN totals ON totals.artist_name = near GROUP BY origin"""
