"""Test column expressions on edge cases where the obvious built-in gives the wrong result."""

import json
from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql.functions import col

from spinledger.functions import durations, messages, text, times
from tests import samples
from tests.support import records


def apply_column_function(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    results = records(df.select(function(col("value")).alias("result")))
    return {value: row["result"] for value, row in zip(values, results, strict=True)}


def test_parse_integer_accepts_only_valid_bigint_strings(spark):
    valid_cases = {
        "12": 12,
        " 12 ": 12,
        "\t12\n": 12,
        " 12 ": 12,
        "+5": 5,
        "-5": -5,
        "007": 7,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "12.0",
        "2e5",
        "1,200",
        "1_000",
        "3:25",
        "+-1",
        "- 1",
        "١٢",
        "1\x00",
        str(2**63),
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, text.parse_integer, expected) == expected


def test_parse_duration_defaults_missing_to_zero_and_rejects_whitespace(spark):
    expected = {None: 0, "": 0, " ": None, "0": 0, "-3": -3, "n/a": None}
    assert apply_column_function(spark, durations.parse_duration, expected) == expected


def test_timestamps_parse_without_timezone_conversion(spark):
    valid_cases = {
        "2024-06-15": datetime(2024, 6, 15),
        "2024-06-15T14": datetime(2024, 6, 15, 14),
        "2024-06-15T14-08:00": datetime(2024, 6, 15, 14),
        "2024-06-15 14:30": datetime(2024, 6, 15, 14, 30),
        "2024-06-15T14:30:00+05:30": datetime(2024, 6, 15, 14, 30),
        "2024-06-15T14:30:01.5Z": datetime(2024, 6, 15, 14, 30, 1, 500_000),
        "2024-12-31T23:59:59.99999999999": datetime(2024, 12, 31, 23, 59, 59, 999_999),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid_inputs = [
        None,
        "",
        "2024",
        "2024-06",
        "2024-6-5",
        "20240615",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        " 2024-06-15",
        "2024-06-15\n",
        "2024-06-15T",
        "2024-06-15Z",
        "2024-06-15T24:00",
        "2024-06-15T14:60",
        "2024-06-15T14:30:60",
        "2024-06-15T14:30.5",
        "2024-06-15T14:30+0530",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, times.parse_moment, expected) == expected


def test_hour_keys_ignore_offsets_and_daylight_saving(spark):
    expected = {
        "2024-06-15T14:30:00+05:30": "2024-06-15 14:00",
        "2024-03-10T02:30:00": "2024-03-10 02:00",
        "1969-12-31T23:59:59.5": "1969-12-31 23:00",
        "0999-01-01": "0999-01-01 00:00",
        "bad": None,
    }

    def to_hour_key(raw_timestamp):
        return times.hour_key(times.epoch_hour(times.parse_moment(raw_timestamp)))

    assert apply_column_function(spark, to_hour_key, expected) == expected


def test_timestamps_are_truncated_in_utc(spark):
    after_midnight = datetime(2024, 4, 1, 0, 10, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    dates = apply_column_function(
        spark, times.utc_date, [after_midnight, pre_epoch], "TIMESTAMP"
    )
    hours = apply_column_function(
        spark,
        lambda t: times.utc_floor(t, times.HOUR_US),
        [after_midnight, pre_epoch],
        "TIMESTAMP",
    )
    assert dates == {after_midnight: date(2024, 4, 1), pre_epoch: date(1969, 12, 31)}
    assert hours == {
        after_midnight: datetime(2024, 4, 1),
        pre_epoch: datetime(1969, 12, 31, 23),
    }


def test_send_time_is_utc_and_defaults_to_now(spark):
    aware_time = datetime(
        2024, 1, 1, 5, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    before = datetime.now(UTC)
    fixed, now = (
        spark.range(1)
        .select(times.send_time_literal(aware_time), times.send_time_literal())
        .first()
    )
    assert fixed == "2024-01-01T00:00:00.000000"
    assert (
        before <= datetime.fromisoformat(now).replace(tzinfo=UTC) <= datetime.now(UTC)
    )


def test_duration_conversions_match_python_float_rounding(spark):
    durations_df = spark.range(-600_000, 6_000_000, 100)
    ms = col("id")
    converted_df = durations_df.select(
        ms, durations.to_minutes(ms), durations.to_hours(ms)
    )
    for total_ms, minutes, hours in converted_df.collect():
        assert (minutes, hours) == (
            round(total_ms / 60_000, 2),
            round(total_ms / 3_600_000, 2),
        )


def test_report_lines_pad_by_code_points_without_truncating(spark):
    cases = {
        ("🌙 moon", 15_000): ("🌙 moon" + " " * 34, "    15,000", "   0.2"),
        (None, -1): ("Unknown" + " " * 33, "        -1", "  -0.0"),
        ("", 9000): (" " * 40, "     9,000", "   0.1"),
        ("%s" * 25, 2**33): ("%s" * 25, "8,589,934,592", "143165.6"),
    }
    df = spark.createDataFrame(list(cases), "artist STRING, ms BIGINT")
    lines = df.select(durations.report_line(df.artist, df.ms)).collect()
    for (line,), (artist, total, minutes) in zip(lines, cases.values(), strict=True):
        assert line == f"🎵 Artist: {artist} | Total ms: {total} | Minutes: {minutes}"


def test_message_key_encodes_utf8_and_maps_empty_to_null(spark):
    expected = {"Zoë": "Zoë".encode(), " ": b" ", "": None, None: None}
    assert apply_column_function(spark, messages.message_key, expected) == expected


def test_event_encoding_round_trips_and_preserves_nulls(spark):
    rows = [
        samples.event(0, name, duration_ms=2**62) for name in samples.EDGE_CASE_NAMES
    ]
    encoded_df = samples.make_dataframe(spark, "play_events", rows).withColumn(
        "value", messages.encode_event()
    )
    for row in records(
        encoded_df.withColumn("event", messages.decode_event(col("value")))
    ):
        assert list(json.loads(row["value"])) == list(messages.WIRE_FIELDS)
        assert len(row["event"]) == 7
        assert row["event"].items() <= row.items()
