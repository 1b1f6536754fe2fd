"""Builders for small test input tables. All names and malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spinledger.sources import tables

SCHEMAS = {
    "topic_messages": tables.TOPIC_MESSAGES,
    "play_events": tables.PLAY_EVENTS,
    "history_files": tables.HISTORY_FILES,
    "history_rows": tables.HISTORY_ROWS,
    "offset_commits": tables.OFFSET_COMMITS,
}
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
EXPORT_HEADERS = [
    "ts",
    "master_metadata_track_name",
    "master_metadata_album_artist_name",
    "master_metadata_album_album_name",
    "ms_played",
    "platform",
]
SHORT_HEADERS = [
    "timestamp",
    "track_name",
    "artist_name",
    "album_name",
    "duration_ms",
    "platform",
]

NOON = datetime(2024, 4, 1, 12, tzinfo=UTC)

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Unknown",
    "null",
    "0",
    "false",
    "a, b",
    'the "b" side',
    "back\\slash",
    "two\nlines",
    "two\r\nlines",
    "Zoë",
    "Zoë",
    " ZOË",
    "🌙 moon",
    "～way",
    "x" * 45,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-06",
    "2024-6-5",
    "2023-02-29",
    "2024-03-01T24:00:00",
    " 2024-03-01",
    "2024-03-10",
    "2024-03-10T02",
    "2024-03-10 02:30",
    "2024-03-10T02:30:00+05:30",
    "2023-11-05T01:30:59.9999999Z",
    "1969-12-31T23:59:59.5",
    "0999-01-01T00:00",
    "2037-01-01T00:10",
]
EDGE_CASE_DURATION_STRINGS = [
    None,
    "",
    " ",
    " 12 ",
    "+5",
    "-7",
    "007",
    "0",
    "12.0",
    "2e5",
    "1,200",
    "9" * 21,
]
EDGE_CASE_JSON_DURATIONS = [
    None,
    "",
    "0",
    0,
    0.0,
    True,
    False,
    "true",
    7.9,
    -7.9,
    "7.9",
    " 8 ",
    [],
    [1],
    {},
    2**63,
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"{",
    b"{}",
    b"[]",
    b"5",
    b"null",
    b'"text"',
    b"\xff\xfe{}",
    b"{'a': 1}",
    b'{"artist_name": "\xff"}',
    b'{"artist_name": "cut',
    b"{} trailing",
    b"{}{}",
    b"[{}]",
]


def table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(table(table_name, rows), SCHEMAS[table_name])


def write_tables(output_dir: Path, **rows: list[dict]) -> Path:
    """Write all five input tables as Parquet. Tables with no rows supplied are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), output_dir / f"{name}.parquet")
    return output_dir


def format_naive_iso(timestamp: datetime) -> str:
    """Format a timestamp as ISO 8601 without a UTC offset, as producers do."""
    return timestamp.replace(tzinfo=None).isoformat()


def make_message(seq: int, value: dict | bytes | None, **columns) -> dict:
    """Build a topic_messages row."""
    return {
        "seq": seq,
        "topic": "plays",
        "topic_partition": 0,
        "topic_offset": seq,
        "arrived_at": NOON,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    } | columns


def event(seq: int, artist: str | None, **columns) -> dict:
    """Build a play_events row."""
    return {
        "seq": seq,
        "arrived_at": NOON,
        "artist_name": artist,
        "duration_ms": 1000,
    } | columns


def make_history_row(
    listener_id: int,
    played_at: datetime,
    artist: str,
    track: str = "Song",
    duration_ms: int = 200_000,
) -> dict:
    """Build a history_rows row."""
    values = [
        format_naive_iso(played_at),
        track,
        artist,
        "Album",
        str(duration_ms),
        "phone",
    ]
    return {"listener_id": listener_id} | dict(zip(EXPORT_HEADERS, values, strict=True))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with ties, duplicates and edge-case values.

    The data is skewed: one artist and one listener each account for about a third of the rows.
    """
    generator = _RandomRowGenerator(seed)
    messages = generator.messages(700)
    return {
        "topic_messages": messages,
        "offset_commits": generator.commits(messages),
        "play_events": generator.events(900),
        "history_rows": generator.export_rows(1200),
        "history_files": generator.uploads(24),
    }


class _RandomRowGenerator(random.Random):
    """Generates random rows from low-cardinality values so that collisions are frequent."""

    def mostly(self, default, alternatives: list, alternative_rate: float = 0.2):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def cells(self, played_at: datetime) -> list:
        artist = self.mostly(f"Band {self.randrange(14)}", ["Hit Maker"], 0.4)
        return [
            self.mostly(format_naive_iso(played_at), EDGE_CASE_TIMESTAMPS),
            self.mostly(f"Song {self.randrange(4)}", EDGE_CASE_NAMES, 0.1),
            self.mostly(artist, EDGE_CASE_NAMES),
            self.mostly(f"{artist} {self.randrange(40)}", [None, "", "Unknown"]),
            self.choice([-1, 0, 300, 900, 15_000, 29_999, 30_000, 600_000, 2**33]),
            self.choice([None, "", "phone", "Phone", "car"]),
        ]

    def text_cells(self, played_at: datetime) -> list:
        values = self.cells(played_at)
        values[4] = self.mostly(str(values[4]), EDGE_CASE_DURATION_STRINGS)
        return values

    def seqs(self, count: int) -> list[int]:
        """Return sparse sequence numbers, the last 20 of which collide when cast to double."""
        return [
            *sorted(self.sample(range(-(2**40), 2**50), count - 20)),
            *range(2**60, 2**60 + 20),
        ]

    def message_value(self, arrived_at: datetime) -> dict:
        event_time = arrived_at - timedelta(
            seconds=self.choice([-1, 0, 0.5, 2, 90, 1e7 * self.random()])
        )
        value = {
            "event_time": self.mostly(
                format_naive_iso(event_time), [*EDGE_CASE_TIMESTAMPS, 0, 17]
            )
        }
        header_variants = [[SHORT_HEADERS]] * 3 + [
            [EXPORT_HEADERS],
            [SHORT_HEADERS, EXPORT_HEADERS],
        ]
        for headers in self.choice(header_variants):
            field_values = self.cells(arrived_at)
            field_values[2] = self.mostly(field_values[2], [0, 42, False, True], 0.05)
            field_values[4] = self.mostly(field_values[4], EDGE_CASE_JSON_DURATIONS)
            value.update(
                field
                for field in zip(headers, field_values, strict=True)
                if self.random() < 0.9
            )
        return value

    def messages(self, count: int) -> list[dict]:
        rows = []
        for index, seq in enumerate(self.seqs(count)):
            arrived_at = NOON + timedelta(
                hours=index // 100 * 6, seconds=self.randrange(0, 400, 20)
            )
            rows.append(
                make_message(
                    seq,
                    self.mostly(
                        self.message_value(arrived_at), MALFORMED_MESSAGES, 0.1
                    ),
                    topic=self.choice(["plays", "replays"]),
                    topic_partition=self.randrange(3),
                    topic_offset=1000 + index,
                    arrived_at=self.mostly(
                        arrived_at,
                        [arrived_at - timedelta(hours=6, microseconds=1)],
                        0.05,
                    ),
                    msg_key=self.choice([None, b"", b"a", b"b", "é".encode()]),
                )
            )
        self.shuffle(rows)
        return rows

    def commits(self, messages: list[dict]) -> list[dict]:
        return self.with_repeats(
            [
                {
                    "consumer_group": self.choice(["live-stats", "minute-report"]),
                    "topic": self.mostly(message["topic"], ["retired"], 0.1),
                    "topic_partition": message["topic_partition"],
                    "next_offset": message["topic_offset"],
                    "committed_at": NOON + timedelta(minutes=self.randrange(3)),
                }
                for message in self.sample(messages, 60)
                if message["topic_partition"] < 2
            ]
        )

    def events(self, count: int) -> list[dict]:
        rows = []
        start_time = datetime(2024, 3, 2, 23, tzinfo=UTC)
        for index, seq in enumerate(self.seqs(count)):
            day_offset = [0, 1, 2, 7, 8, 9, 20, 20, 21][index * 9 // count]
            arrived_at = start_time + timedelta(
                day_offset, minutes=self.randrange(0, 240, 5)
            )
            event_time = arrived_at - timedelta(
                seconds=self.choice([-1, 0, 2, 60, 3600, 86_400, 200_000])
            )
            fields = dict(
                zip(
                    ["play_time", *SHORT_HEADERS[1:]],
                    self.cells(arrived_at),
                    strict=True,
                )
            )
            fields["duration_ms"] = self.mostly(fields["duration_ms"], [None], 0.1)
            fields["event_time"] = self.mostly(
                format_naive_iso(event_time), EDGE_CASE_TIMESTAMPS
            )
            new_or_duplicate = self.mostly(fields, rows or [fields], 0.15)
            rows.append(new_or_duplicate | {"seq": seq, "arrived_at": arrived_at})
        self.shuffle(rows)
        return rows

    def listening_time(self) -> datetime:
        day_offset = self.choice([0, 1, 2, 4, 5, 31, 35, 57, 58, 59, 64, 126, 127])
        return datetime(2023, 11, 5) + timedelta(
            day_offset, minutes=self.randrange(-60, 240, 10)
        )

    def export_rows(self, count: int) -> list[dict]:
        return self.with_repeats(
            [
                dict(
                    zip(
                        EXPORT_HEADERS,
                        self.text_cells(self.listening_time()),
                        strict=True,
                    )
                )
                | {
                    "listener_id": self.mostly(
                        self.choice([None, *range(-2, 25)]), [2**40], 0.35
                    )
                }
                for _ in range(count)
            ]
        )

    def csv_text(self) -> str:
        headers = self.choice(
            [
                EXPORT_HEADERS,
                SHORT_HEADERS,
                EXPORT_HEADERS + SHORT_HEADERS,
                self.sample(
                    [*EXPORT_HEADERS, *SHORT_HEADERS, "TS", " artist_name", ""], 7
                ),
            ]
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n"]),
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(headers)
        for _ in range(self.choice([0, 1, 30, 60])):
            played_at = NOON - timedelta(days=self.randrange(3))
            values = self.text_cells(played_at) + self.text_cells(played_at)
            values_by_header = dict(
                zip(EXPORT_HEADERS + SHORT_HEADERS, values, strict=True)
            )
            record = [values_by_header.get(header, "ignored") for header in headers]
            malformed_records = [[], record[:2], [*record, "surplus"], [" "], [""]]
            writer.writerow(self.mostly(record, malformed_records))
        return self.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    def uploads(self, count: int) -> list[dict]:
        texts = [self.csv_text() for _ in range(count)]
        return [
            {
                "file_id": 7 * index - 20,
                "listener_id": self.choice([None, 1, 1, 2]),
                "file_name": "history.csv",
                "received_at": NOON + timedelta(days=self.randrange(3)),
                "csv_text": text,
            }
            for index, text in enumerate(
                self.with_repeats(["", "", *texts, *texts[:4]])
            )
        ]
