"""Directory operations on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream ignores files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


class Folder:
    """A path wrapper with the file operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for remote storage such as HDFS or S3."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        """Create this folder, which must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        child._file_system.deleteOnExit(child._hadoop_path)
        child._made_here = True
        return child

    def move_to(self, target: Folder) -> None:
        """Rename this folder to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def appearing_whole(self) -> Iterator[Folder]:
        """Yield a hidden staging folder and rename it to this path if the block succeeds.

        The commit is atomic on file systems that support atomic directory renames.
        """
        parent = Folder(self.spark, self._hadoop_path.getParent().toString())
        staging = parent / f"_pending-{uuid.uuid4().hex}"
        staging._made_here = True
        try:
            yield staging
            staging.move_to(self)
        except BaseException:
            staging.discard()
            raise
        self._made_here = True

    def write_table(self, df: DataFrame, file_format: str = "parquet") -> None:
        """Write `df` as a new table at this path. An existing folder is never overwritten."""
        with self.appearing_whole() as staging:
            df.write.format(file_format).save(staging.path)

    def discard(self) -> None:
        """Recursively delete the folder, which must have been created by this instance."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._file_system.delete(self._hadoop_path, True)
