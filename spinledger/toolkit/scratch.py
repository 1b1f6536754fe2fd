"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spinledger.session import is_local
from spinledger.toolkit.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folder_by_df: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spinledger-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    return shared_folder(spark).temporary_child(prefix)


def materialize(rows: DataFrame, output_path: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new `output_path` or to scratch space, and read them back.

    This truncates the lineage and, unlike `checkpoint`, gives the optimizer the actual size, so a
    join broadcasts the table only if it is under the session's broadcast threshold.
    """
    if output_path:
        rows.write.parquet(output_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(output_path)
    folder = scratch_folder(rows.sparkSession, "table")
    materialized_df = materialize(rows, (folder / "rows").path)
    _folder_by_df[materialized_df] = folder
    _scope.get([]).append(materialized_df)
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the named aggregate metrics, observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df), observation.get


def release(*tables: DataFrame) -> None:
    """Delete the scratch files of tables returned by `materialize`. They must not be read again.

    Any other DataFrame is ignored.
    """
    for table in tables:
        if folder := _folder_by_df.pop(table, None):
            folder.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every scratch table that this thread created within the block."""
    tables = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*tables)
