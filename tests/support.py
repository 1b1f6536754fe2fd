"""Helpers for building small inputs and comparing results."""

import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "topic_messages",
    "play_events",
    "history_files",
    "history_rows",
    "offset_commits",
)


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual = _plain(actual)
    expected = _plain(expected)
    assert actual.schema.types == expected.schema.types
    actual_rows = _count_row_occurrences(actual)
    expected_rows = _count_row_occurrences(expected)
    missing = list(expected_rows - actual_rows)
    unexpected = list(actual_rows - expected_rows)
    assert not (
        missing or unexpected
    ), f"missing {missing[:3]}, surplus {unexpected[:3]}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    df = df.select(*columns) if columns else df
    rows = _count_row_occurrences(_plain(df.toArrow())).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps as naive UTC datetimes."""
    return _plain(
        table.toArrow() if isinstance(table, DataFrame) else table
    ).to_pylist()


def wait_until(condition: Callable[[], object], timeout_seconds: float = 90) -> None:
    """Poll until the condition is true, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.3)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final AQE plan if the DataFrame was collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_after(owner, method):
    """Simulate an application crash after the method completes, and expect the block to raise."""
    original_method = getattr(owner, method)

    def call_then_fail(*args):
        original_method(*args)
        raise ConnectionError("made-up failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_fail)
        with pytest.raises(
            (StreamingQueryException, ConnectionError), match="made-up failure"
        ):
            yield


def _plain(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _count_row_occurrences(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))
