"""Check that folder, scratch and table writes are atomic, idempotent and never overwrite files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from spinledger.sources.stored import AppendLog, UpsertTable, Snapshots
from spinledger.toolkit import joins, scratch
from spinledger.toolkit.communities import communities
from spinledger.toolkit.graphs import connected_components, page_rank
from tests.support import collect_sorted_rows

SCHEMA = "key BIGINT, count BIGINT"


def counts(spark, *keys):
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(keys)).cast("array<bigint>")).alias("key"), expr("1L AS count")
    )


def summed(rows):
    return rows.groupBy("key").agg(F.sum("count").alias("count"))


def test_folder_write_is_atomic_and_cleans_up_on_failure(spark, folder):
    with pytest.raises(InterruptedError), (
        folder / "table"
    ).appearing_whole() as staging_dir:
        counts(spark, 1).write.parquet(staging_dir.path)
        assert folder.names() == []
        raise InterruptedError
    assert list(Path(folder.path).iterdir()) == []


def test_existing_folder_is_not_overwritten_or_deleted(spark, folder):
    existing_file = Path(folder.path, "table", "kept.txt")
    existing_file.parent.mkdir()
    existing_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        (folder / "table").write_table(counts(spark, 1))
    with pytest.raises(PermissionError):
        (folder / "table").discard()
    assert list(existing_file.parent.iterdir()) == [existing_file]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(counts(spark, 1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_scratch_tables_are_released(spark, folder):
    initial_names = scratch.shared_folder(spark).names()
    with scratch.scratch_scope():
        scratch.materialize(counts(spark, 1))
        permanent_df = scratch.materialize(counts(spark, 2), (folder / "kept").path)
    scratch.release(permanent_df)
    assert scratch.shared_folder(
        spark
    ).names() == initial_names and collect_sorted_rows(permanent_df) == [(2, 1)]


@pytest.mark.parametrize("algorithm", [connected_components, page_rank, communities])
def test_iterative_jobs_clean_up_intermediate_tables(spark, algorithm, monkeypatch):
    monkeypatch.setattr(joins, "HUB_ROWS", 2)
    initial_names = scratch.shared_folder(spark).names()
    edges_df = spark.range(12).selectExpr(
        "id AS source", "id + 1 AS target", "1L AS weight"
    )
    assert algorithm(edges_df).count() >= 12
    assert len(scratch.shared_folder(spark).names()) == len(initial_names) + 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_append_log_is_idempotent_per_batch(spark, folder):
    log = AppendLog(folder, SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    for batch_id in (0, 0, 1):
        log.append(counts(spark, batch_id), batch_id)
    assert collect_sorted_rows(log.read(), "key") == [(0,), (1,)]


def test_only_snapshots_from_current_run_expire(spark, folder):
    Snapshots(folder, {"rows": SCHEMA}).publish({"rows": counts(spark, 0)}, 0)
    snapshots = Snapshots(folder, {"rows": SCHEMA}, grace_batches=1)
    for batch_id in (1, 2, 3, 4):
        snapshots.publish({"rows": counts(spark, batch_id)}, batch_id)
    snapshots.publish({"rows": counts(spark, 99)}, 4)
    assert collect_sorted_rows(snapshots.read()["rows"], "key") == [(4,)]
    assert collect_sorted_rows(snapshots.read(before=4)["rows"], "key") == [(3,)]
    assert list(map(int, folder.names())) == [0, 3, 4]


def test_upsert_table_stays_correct_and_compacted_across_batches(spark, folder):
    table = UpsertTable(folder, SCHEMA, summed, fan_in=3, grace_batches=1)
    batch_ids = range(0, 22, 2)
    for num_prior_batches, batch_id in enumerate(batch_ids):
        table.upsert(counts(spark, -1, batch_id), batch_id)
        table.upsert(counts(spark, -1, batch_id), batch_id)
        assert (
            dict(collect_sorted_rows(table.read(before=batch_id))).get(-1, 0)
            == num_prior_batches
        )

    reader = UpsertTable(folder, SCHEMA, summed)
    assert dict(collect_sorted_rows(reader.read())) == {
        -1: len(batch_ids)
    } | dict.fromkeys(batch_ids, 1)
    assert len(folder.names()) == 3
