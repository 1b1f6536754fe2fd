"""Tests for streaming exact deduplication."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from spinledger.llm import queries, queries_sql
from spinledger.llm.exact_dedup import DuplicateIndex
from spinledger.toolkit import joins
from tests.llm.corpus import documents, run_sql, table, write_documents
from tests.support import assert_tables_equal, collect_sorted_rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    actual = queries.exact_duplicates(spark, str(corpus_dir)).toArrow()
    assert_tables_equal(actual, run_sql(queries_sql.EXACT_DUPLICATES, corpus_dir))


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert (
        queries.exact_duplicates(spark, str(write_documents(tmp_path, []))).collect()
        == []
    )


def test_state_persists_across_batches_restarts_and_failures(
    folder, tmp_path, monkeypatch
):
    source_dir = tmp_path / "source"
    source_dir.mkdir()

    def open_index():
        return DuplicateIndex(str(source_dir), folder / "index", batch_bytes_per_core=1)

    def store_then_fail(
        self, updates_df, batch_id, original_store=DuplicateIndex._store
    ):
        original_store(self, updates_df, batch_id)
        raise ConnectionError("made-up failure")

    pq.write_table(table([(5, "Same"), (2, "other")]), source_dir / "a.parquet")
    open_index().catch_up()
    pq.write_table(table([(9, "sAME"), (1, "same")]), source_dir / "b.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(DuplicateIndex, "_store", store_then_fail)
        open_index().catch_up()
    open_index().catch_up()

    expected = [(1, 9, 3, False), (2, 2, 1, True), (5, 9, 3, False), (9, 9, 3, True)]
    assert collect_sorted_rows(open_index().decisions(), *DEDUP_COLUMNS) == expected
    assert any((tmp_path / "index").rglob("*.changelog"))


def test_resolves_hash_collisions_by_comparing_bytes(spark, folder, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rows = [
        (1, "ab"),
        (2, "AB"),
        (3, "cd"),
        (4, "xyz"),
        (4, "xyz"),
        (None, ""),
        (6, None),
    ]
    docs = documents(spark, rows)
    docs.write.parquet((folder / "source").path)
    index = DuplicateIndex(
        (folder / "source").path,
        folder / "index",
        digest=lambda text: length(text).cast("string").cast("binary"),
    )
    index.catch_up()

    assert collect_sorted_rows(index.decisions(), *DEDUP_COLUMNS) == [
        (None, 6, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
        (6, 6, 2, True),
    ]
    assert collect_sorted_rows(index.kept_documents()) == collect_sorted_rows(
        docs.filter("doc_id > 1").distinct()
    )
