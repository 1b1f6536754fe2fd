"""Test CSV parsing against Python's csv module. The input files are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from spinledger.sources import history_csv
from spinledger.sources.uploads import read_uploads, unpack_uploads, upload_id
from spinledger.toolkit.folders import Folder
from tests import samples, support
from tests.support import collect_sorted_rows


def parse_expected_rows(file_key, text):
    reader = csv.DictReader(io.StringIO(text, newline=""), restval="")
    return [
        (file_key, row_number, *[record.get(header) for header in history_csv.HEADERS])
        for row_number, record in enumerate(reader, start=1)
    ]


def split(spark, *texts):
    files_df = spark.createDataFrame(
        list(enumerate(texts)), "file_id BIGINT, csv_text STRING"
    )
    return history_csv.split_files(files_df)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.text('a,"\r\n\\ é🌙 ', max_size=5), max_size=4),
        min_size=25,
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["platform", "other", "ts"], *records])
    assert collect_sorted_rows(split(spark, buffer.getvalue())) == parse_expected_rows(
        0, buffer.getvalue()
    )


def test_headers_match_exactly_and_last_duplicate_wins(spark):
    parsed_df = split(spark, 'ts,TS, platform,"ts"\n1,2,3,4\n')
    assert collect_sorted_rows(parsed_df, "ts", "platform") == [("4", None)]


def test_long_fields_and_records_are_not_truncated(spark):
    title = 'a "b",\n' * 100_000
    escaped_title = title.replace('"', '""')
    parsed_df = split(spark, f'track_name,ts\n"{escaped_title}",1' + ",x" * 100_000)
    assert collect_sorted_rows(parsed_df, "track_name", "ts") == [(title, "1")]


def test_unclosed_quote_does_not_affect_other_files(spark):
    parsed_df = split(spark, 'ts\n"never closed\n1\n', 'ts\n12" mix\n2\n')
    assert collect_sorted_rows(parsed_df.filter("file_id = 1"), "row_no", "ts") == [
        (1, '12" mix'),
        (2, "2"),
    ]


@pytest.mark.parametrize("large_file_bytes", [history_csv.LARGE_FILE_BYTES, 1500])
def test_whole_and_chunked_directory_reads_match_csv_module(
    spark, tmp_path, large_file_bytes
):
    texts = [
        upload["csv_text"]
        for upload in samples.generate_edge_case_tables()["history_files"]
    ]
    texts.append(
        'ts,track_name\n1,12" mix\n2,"' + "long\r\n\n" * 900 + '"\n' + "3,x\n" * 50
    )
    expected = []
    for index, text in enumerate(texts):
        path = tmp_path / f"part {index % 3}" / f"my [plays]+100% ({index:02}).csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        expected += parse_expected_rows(f"file:{path}", text)

    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        parsed_df = history_csv.read_history(spark, str(tmp_path), large_file_bytes)
        actual = [
            tuple(row) for row in parsed_df.orderBy("serial").drop("serial").collect()
        ]
        assert parsed_df.select("serial").distinct().count() == len(expected)
    # The sort is stable, so this also checks that `serial` increases within each file.
    assert sorted(actual, key=lambda row: row[0]) == sorted(expected)


def read_and_compare_whole_and_chunked(spark, input_dir, texts, block_bytes):
    """Write the CSV files, assert that whole and chunked reads match, and return rows per file."""
    for index, text in enumerate(texts):
        (input_dir / f"{index}.csv").write_bytes(text.encode())
    with support.settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ):
        whole_rows, chunked_rows = (
            collect_sorted_rows(
                history_csv.read_history(spark, str(input_dir), large_file_bytes).drop(
                    "serial"
                )
            )
            for large_file_bytes in (history_csv.LARGE_FILE_BYTES, 0)
        )
    assert whole_rows == chunked_rows
    return [
        [row for row in whole_rows if row[0].endswith(f"/{n}.csv")]
        for n in range(len(texts))
    ]


def test_unbalanced_quotes_cr_line_endings_and_bom_do_not_drop_rows(spark, tmp_path):
    body = "".join(f"{index},Tune\n" for index in range(1000))
    texts = [
        f'ts,track_name\n-1,Remix 12"\n{body}',
        f'ts,track_name\n-1,"never closed\n{body}',
        f"ts,track_name\n{body}".replace("\n", "\r"),
        f"\N{ZERO WIDTH NO-BREAK SPACE}ts,track_name\n{body}",
    ]
    rows_by_file = read_and_compare_whole_and_chunked(
        spark, tmp_path, texts, block_bytes=2000
    )
    assert [len(rows) for rows in rows_by_file] == [1001, 1001, 1000, 1000]
    assert all(rows[-1][2] == "999" for rows in rows_by_file)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(strategies.randoms(use_true_random=True))
def test_whole_and_chunked_reads_match_on_random_text(spark, tmp_path_factory, rng):
    bodies = [
        "".join(
            rng.choices('a,"\r\né', [6, 4, rng.choice([0.2, 1, 5]), 1, 4, 1], k=150)
        )
        for _ in range(20)
    ]
    texts = [f"ts,platform,ms_played\n{body}" for body in bodies]
    read_and_compare_whole_and_chunked(
        spark, tmp_path_factory.mktemp("any"), texts, block_bytes=60
    )


def test_uploads_parse_identically_from_table_and_files(spark, folder):
    uploads_df = samples.make_dataframe(
        spark, "history_files", samples.generate_edge_case_tables()["history_files"]
    )
    unpack_uploads(uploads_df, folder / "files")

    expected = collect_sorted_rows(
        history_csv.split_files(uploads_df["file_id", "csv_text"])
    )
    for parsed_df in (
        history_csv.read_history(spark, folder.path),
        read_uploads(uploads_df),
    ):
        actual = parsed_df.drop("serial").withColumn(
            "file_path", upload_id(col("file_path"))
        )
        assert collect_sorted_rows(actual) == expected


def test_unpack_writes_exactly_one_file_per_upload(spark, tmp_path):
    rows = [
        (1, -1, "ts\r\né"),
        (1, 2, "ts\na"),
        (1, 2, "ts\nb"),
        (2, None, "ts\nc"),
        (2, 3, None),
    ]
    uploads_df = spark.createDataFrame(
        rows * 20, "wave INT, file_id BIGINT, csv_text STRING"
    )
    target = tmp_path / "my 100% files"
    unpack_uploads(uploads_df, Folder(spark, f"file://{target}"), ["wave"])

    assert {path.name for path in target.rglob("*") if path.is_dir()} == {
        "wave=1",
        "wave=2",
    }
    actual = [
        (path.parent.name, path.read_bytes())
        for path in target.rglob("*")
        if path.is_file()
    ]
    expected = [
        (f"wave={wave}", f"{text or ''}\n".encode()) for wave, _, text in rows * 20
    ]
    assert sorted(actual) == sorted(expected)


def test_unpack_supports_non_local_hadoop_filesystem(spark, tmp_path):
    mount_conf_key = "fs.viewfs.mounttable.uploads.link./store"
    spark._jsc.hadoopConfiguration().set(mount_conf_key, tmp_path.as_uri())
    target = Folder(spark, "viewfs://uploads/store/files")
    uploads_df = spark.createDataFrame(
        [(-1, "ts\na"), (2, "ts\nb")], "file_id INT, csv_text STRING"
    )
    unpack_uploads(uploads_df, target)

    parsed_df = history_csv.read_history(spark, target.path)
    assert collect_sorted_rows(parsed_df.select(upload_id(col("file_path")), "ts")) == [
        (-1, "a"),
        (2, "b"),
    ]
