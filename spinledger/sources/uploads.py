"""Convert the uploads table to ingest input: raw CSV records, or files in a watched folder."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    url_encode,
)

from spinledger.sources.history_csv import split_files
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.parallelism import spread

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_uploads(uploads: DataFrame) -> DataFrame:
    """Split uploads into records in the `read_history` format, numbered in input order."""
    file_path = concat(lit("uploads/file_id="), "file_id", lit("/history.csv"))
    raw_records = split_files(uploads.select(file_path.alias("file_path"), "csv_text"))
    return raw_records.withColumn("serial", monotonically_increasing_id())


def unpack_uploads(
    uploads: DataFrame, folder: Folder, subfolders: Sequence[str] = ()
) -> None:
    """Write each upload's `csv_text` to a file under a new folder, with its `file_id` in the path.

    Spark's writer only controls directory names, so it creates one directory per upload. On a
    mounted file system it also spawns several `chmod` processes for each, so in that case the
    tasks write the files directly.
    """
    files = spread(uploads.select(*subfolders, "file_id", "csv_text"))
    if not folder.mounted_path():
        files.write.partitionBy(*subfolders, "file_id").text(folder.path)
        return
    if folder.exists():
        raise FileExistsError(folder.path)
    stem = concat_ws("/", *map(_path_part, [*subfolders, "file_id"]))
    content = concat_ws("", "csv_text", lit("\n")).cast("binary")
    with folder.appearing_whole() as staging:
        staging.create()
        _write_files(files.select(stem, content), Path(staging.mounted_path()))


def upload_id(file_path: Column) -> Column:
    """Extract the `file_id` from a path produced by `read_uploads` or `unpack_uploads`."""
    return regexp_extract(file_path, r"/file_id=(-?\d+)[/.][^/]+\z", 1).try_cast(
        "bigint"
    )


def _path_part(column: str) -> Column:
    value = coalesce(url_encode(col(column).cast("string")), lit(_NULL_PARTITION))
    return concat(lit(f"{column}="), value)


def _write_files(files: DataFrame, root: Path) -> None:
    """Write each (path stem, bytes) row to a file. A retried task overwrites its own files."""

    def write_partition(rows: Iterable[Row]) -> None:
        task, stem_counts = TaskContext.get(), Counter()
        temp_path = root / f"_attempt-{task.taskAttemptId()}"
        for stem, content in rows:
            path = root / f"{stem}.{task.partitionId()}-{stem_counts[stem]}.csv"
            stem_counts[stem] += 1
            temp_path.write_bytes(content)
            path.parent.mkdir(parents=True, exist_ok=True)
            temp_path.replace(path)

    files.foreachPartition(write_partition)
