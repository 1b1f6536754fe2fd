"""DuckDB reference queries for the results of `spinledger.plans.messages`."""

from spinledger.plans.shared_sql import CONSUMED, MESSAGES, parse_timestamp

COMMITTED_OFFSETS = """
positions AS (
    SELECT consumer_group, topic, topic_partition,
        first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM offset_commits GROUP BY ALL)"""

NORMALIZE_EVENTS = f"WITH {CONSUMED} SELECT * FROM normalized"

ARTIST_DURATION_PAIRS = (
    f"WITH {CONSUMED} SELECT seq, artist_name, duration_ms FROM pairs"
)

DROP_MALFORMED = f"""
WITH {CONSUMED}
SELECT topic, coalesce(unreadable, if(window_ms IS NULL, 'bad_duration', 'kept')) AS outcome,
    count(*) AS messages
FROM readings GROUP BY ALL"""

EVENT_JSON_DECODE = f"""
WITH {MESSAGES}
SELECT seq, array_to_string(list_sort(list_distinct(json_keys(doc))), ',') AS field_names,
    unreadable AS reject_reason
FROM messages"""

MESSAGE_QUARANTINE = f"""
WITH {CONSUMED}
SELECT seq, topic, topic_partition, topic_offset, value_bytes,
    CASE WHEN stats_ms IS NULL THEN coalesce(unreadable, 'bad_duration') END AS stats_reason,
    CASE WHEN window_ms IS NULL THEN coalesce(unreadable, 'bad_duration') END AS window_reason
FROM readings WHERE stats_ms IS NULL OR window_ms IS NULL"""

MESSAGE_FIELD_CENSUS = f"""
WITH {MESSAGES},
fields AS (
    SELECT seq, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM messages)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
    count(*) / (SELECT count(doc) FROM messages) AS share
FROM fields GROUP BY 1, 2"""

PATH_RECONCILIATION = f"""
WITH {CONSUMED},
sides AS (
    SELECT artist_name, duration_ms AS by_stats, NULL AS by_window FROM normalized
    UNION ALL SELECT artist_name, NULL, duration_ms FROM pairs)
SELECT artist_name,
    count(by_stats) AS stats_plays, coalesce(sum(by_stats), 0)::BIGINT AS stats_ms,
    count(by_window) AS window_plays, coalesce(sum(by_window), 0)::BIGINT AS window_ms,
    stats_ms - window_ms AS diff_ms
FROM sides GROUP BY artist_name HAVING stats_plays <> window_plays OR stats_ms <> window_ms"""

PARTITION_SKEW = """
WITH marked AS (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, topic_partition, msg_key) AS key_messages
    FROM topic_messages)
SELECT topic, topic_partition, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
    first(TRY(decode(msg_key)) ORDER BY key_messages DESC, seq) AS top_key,
    max(key_messages) AS top_key_messages
FROM marked GROUP BY topic, topic_partition"""

TOPIC_THROUGHPUT = f"""
WITH {MESSAGES},
minutes AS (
    SELECT topic, date_trunc('minute', arrived_at) AS minute_start, count(*) AS messages,
        sum(value_bytes)::BIGINT AS value_bytes, max(in_second) AS peak_per_second
    FROM (
        SELECT *, count(*) OVER (PARTITION BY topic, date_trunc('second', arrived_at)) AS in_second
        FROM messages)
    GROUP BY ALL)
SELECT now.*, sum(past.messages) / 300 AS rate_5m
FROM minutes AS now JOIN minutes AS past ON past.topic = now.topic
    AND past.minute_start BETWEEN now.minute_start - INTERVAL 4 MINUTE AND now.minute_start
GROUP BY ALL"""

DELIVERY_LATENCY = f"""
WITH {MESSAGES},
delays AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
        epoch_us(arrived_at) - epoch_us({parse_timestamp("(doc ->> 'event_time')")}) AS delay
    FROM messages),
hours AS (
    SELECT hour_start, count(*) AS measured, count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (delay >= 0 AND delay < 2e6) AS under_2s,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS ascending
    FROM delays WHERE delay IS NOT NULL GROUP BY hour_start)
SELECT * EXCLUDE (ascending), ascending[(len(ascending) * 50 + 99) // 100] AS p50_us,
    ascending[(len(ascending) * 99 + 99) // 100] AS p99_us, ascending[-1] AS max_us
FROM hours"""

CONSUMER_LAG = f"""
WITH {MESSAGES}, {COMMITTED_OFFSETS},
seen AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM positions)) AS consumer_group,
        arrived_at < (SELECT max(arrived_at) FROM messages) - INTERVAL 24 HOUR AS expired
    FROM messages)
SELECT consumer_group, topic, topic_partition, next_offset,
    count(*) FILTER (topic_offset >= next_offset) AS pending,
    min(arrived_at) FILTER (topic_offset >= next_offset) AS oldest_pending_at,
    count(*) FILTER (topic_offset >= next_offset AND expired) AS overdue
FROM seen LEFT JOIN positions USING (consumer_group, topic, topic_partition) GROUP BY ALL"""

TOPIC_OUTAGES = f"""
WITH {MESSAGES},
gaps AS (
    SELECT topic, arrived_at AS silent_from,
        lead(arrived_at) OVER (PARTITION BY topic ORDER BY arrived_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(arrived_at) OVER ())) - epoch_us(arrived_at) AS silent_us
    FROM (SELECT DISTINCT topic, arrived_at FROM messages))
SELECT topic, silent_from, resumed_at, silent_us,
    count(*) FILTER (arrived_at <= silent_from AND arrived_at > silent_from - INTERVAL 5 MINUTE)
        AS messages_before,
    count(*) FILTER (arrived_at >= resumed_at AND arrived_at < resumed_at + INTERVAL 5 MINUTE)
        AS messages_after
FROM gaps JOIN messages USING (topic) WHERE silent_us > 300_000_000 GROUP BY ALL"""
