"""Test message decoding for each consumer. The malformed messages are synthetic."""

import json
import random

import pytest

from spinledger.operators import decode, topic_health
from tests import samples
from tests.support import records, collect_sorted_rows

BAD_DURATION = "bad_duration"

# (payload, stats outcome, window report outcome); an outcome is a duration or a reject reason.
DURATION_CASES = [
    (b"{}", 0, 0),
    (b'{"duration_ms": null}', 0, BAD_DURATION),
    (b'{"duration_ms": ""}', 0, BAD_DURATION),
    (b'{"duration_ms": []}', 0, BAD_DURATION),
    (b'{"duration_ms": "[]"}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": {"ms": 1.5}}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": 7.9}', 7, 7),
    (b'{"duration_ms": -7.9}', -7, -7),
    (b'{"duration_ms": 2e5}', 200_000, 200_000),
    (b'{"duration_ms": "7.9"}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": " +7 "}', 7, 7),
    (b'{"duration_ms": true}', 1, 1),
    (b'{"duration_ms": false}', 0, 0),
    (b'{"duration_ms": "true"}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": "false"}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": 9223372036854775807}', 2**63 - 1, 2**63 - 1),
    (b'{"duration_ms": 9223372036854775808}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": -9223372036854775809}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": 9.223372036854775808e18}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": 1e999}', BAD_DURATION, BAD_DURATION),
    (b'{"duration_ms": 1, "duration_ms": 2}', 2, 2),
    (b'{"duration\\u005fms": 3}', 3, 3),
    (b'{"DURATION_MS": 3, "nested": {"duration_ms": null}}', 0, 0),
    (b'{"ms_played": 7}', 7, 0),
    (b'{"ms_played": 0, "duration_ms": 5}', 5, 5),
    (b'{"ms_played": -0.00, "duration_ms": 5}', 5, 5),
    (b'{"ms_played": "0", "duration_ms": 5}', 0, 5),
    (b'{"ms_played": "n/a", "duration_ms": 5}', BAD_DURATION, 5),
    (b' {"corrupt": "x", "seal": 1, "duration_ms": 4}\n', 4, 4),
]
INVALID_PAYLOADS_BY_REASON = {
    "empty": [None, b""],
    "not_object": [b"[]", b"[{}]", b"5", b"null", b"true", b'""', b'"{}"'],
    "malformed_json": [
        b" ",
        b"{",
        b"{'a': 1}",
        b'{"a": 1,}',
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": "\xff"}',
        b'{"a": "\n"}',
        b'{"artist_name": "\\q, "b": "c"}',
        b"\xef\xbb\xbf{}",
        b"{} x",
        b"{},{}",
        b"{}]}",
        b'{}],"seal":0}',
    ],
}


def messages(spark, payloads):
    rows = [samples.make_message(seq, payload) for seq, payload in enumerate(payloads)]
    return samples.make_dataframe(spark, "topic_messages", rows)


def collect_decode_outcomes(decoded_df):
    return [
        row.reject_reason or row.duration_ms
        for row in decoded_df.orderBy("seq").collect()
    ]


def test_decodes_durations_per_consumer(spark):
    payloads, expected_stats, expected_window = map(
        list, zip(*DURATION_CASES, strict=True)
    )
    assert (
        collect_decode_outcomes(decode.with_events(messages(spark, payloads)))
        == expected_stats
    )
    assert (
        collect_decode_outcomes(decode.with_artist_duration(messages(spark, payloads)))
        == expected_window
    )


@pytest.mark.parametrize("reason", INVALID_PAYLOADS_BY_REASON)
def test_rejects_invalid_payloads_with_reason(spark, reason):
    df = messages(spark, INVALID_PAYLOADS_BY_REASON[reason])
    assert set(
        collect_decode_outcomes(decode.with_events(df))
        + collect_decode_outcomes(decode.with_artist_duration(df))
    ) == {reason}


def test_default_artist_applies_only_when_field_is_missing(spark):
    export_field = decode.EXPORT_ARTIST
    cases = [
        ({}, "Unknown", "Unknown"),
        ({"other": None}, "Unknown", "Unknown"),
        ({"artist_name": None}, None, None),
        ({"artist_name": ""}, "", ""),
        ({"artist_name": 0}, "0", "0"),
        ({"artist_name": [1, "b"]}, '[1,"b"]', '[1,"b"]'),
        ({export_field: "A"}, "A", "Unknown"),
        ({export_field: ""}, "Unknown", "Unknown"),
        ({export_field: " ", "artist_name": "B"}, " ", "B"),
        ({export_field: False, "artist_name": "B"}, "B", "B"),
        ({export_field: "false", "artist_name": "B"}, "false", "B"),
    ]
    decoded_df = decode.with_stats_and_window_fields(
        messages(spark, [payload for payload, *_ in cases])
    )
    actual = collect_sorted_rows(decoded_df, "seq", "stats_artist", "window_artist")
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_empty_object_decodes_to_default_event(spark):
    events_df = decode.normalize_events(messages(spark, [{}]))
    assert collect_sorted_rows(events_df) == [(0, "Unknown", "Unknown", 0, None, "web")]


def test_send_time_takes_precedence_over_play_time_unless_overridden(spark):
    payload = {"timestamp": "played", "event_time": "sent"}
    df = messages(
        spark,
        [payload, payload | {"ts": "exported"}, {"event_time": 0, "timestamp": ""}],
    )
    assert collect_sorted_rows(decode.normalize_events(df), "seq", "event_time") == [
        (0, "sent"),
        (1, "exported"),
        (2, ""),
    ]
    play_time_df = decode.normalize_events(df, decode.PLAY_TIME_FIRST)
    assert collect_sorted_rows(play_time_df, "seq", "event_time")[:2] == [
        (0, "played"),
        (1, "exported"),
    ]


def test_fuzzed_payload_rejections_match_strict_json_parser(spark):
    rng = random.Random(7)
    valid_payload = '{"artist_name": "Zoë \\"Z\\"", "tags": [1.5, {"a": null}], "duration_ms": 10}'.encode()
    fuzzed = []
    for _ in range(4000):
        start = rng.randrange(len(valid_payload) + 1)
        noise = bytes(rng.choices(b'{}[]",:\\ 0e.-\xc3\t', k=rng.randrange(3)))
        fuzzed.append(
            valid_payload[:start]
            + noise
            + valid_payload[start + rng.choice([0, 0, 1, 2, 30]) :]
        )

    def get_expected_reason(payload):
        try:
            return (
                None if isinstance(json.loads(payload.decode()), dict) else "not_object"
            )
        except ValueError:
            return "malformed_json"

    parsed_df = decode.with_fields(
        messages(spark, fuzzed), ["artist_name", "duration_ms"]
    )
    actual = records(
        parsed_df.select("msg_value", decode.unreadable_reason().alias("reason"))
    )
    assert [
        row for row in actual if row["reason"] != get_expected_reason(row["msg_value"])
    ] == []


def test_field_profile_counts_duplicate_key_once(spark):
    payload = b'{"a": 1, "b": [{"c": 1, "c": 2}], "a": "x"}'
    profile_df = topic_health.profile_json_fields(messages(spark, [payload, b"{}"]))
    assert collect_sorted_rows(
        profile_df, "field_name", "json_type", "messages", "share"
    ) == [
        ("a", "string", 1, 0.5),
        ("b", "array", 1, 0.5),
    ]


def test_invalid_utf8_keys_stay_distinct_and_render_with_replacement_character(spark):
    keys = [b"a\xff", b"a\xfe", b"a\xfe"]
    rows = [samples.make_message(seq, {}, msg_key=key) for seq, key in enumerate(keys)]
    skew_df = topic_health.partition_skew(
        samples.make_dataframe(spark, "topic_messages", rows)
    )
    assert collect_sorted_rows(
        skew_df, "distinct_keys", "top_key", "top_key_messages"
    ) == [(2, "a�", 2)]


def test_decimals_are_not_converted_to_scientific_notation(spark):
    values = ["1711929600.5", "-0.0001", "1.5", '"1.0E-4"']
    rows = [
        samples.make_message(seq, f'{{"ts": {value}}}'.encode())
        for seq, value in enumerate(values)
    ]
    events_df = decode.normalize_events(
        samples.make_dataframe(spark, "topic_messages", rows)
    )
    assert collect_sorted_rows(events_df, "seq", "event_time") == list(
        enumerate(v.strip('"') for v in values)
    )
