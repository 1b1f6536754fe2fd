"""Parquet tables that a job updates incrementally, one batch at a time.

Each batch atomically commits one folder. A batch is skipped if its folder already exists, so
writes are idempotent when Spark retries a batch after a failure. Each table supports a single
writer and any number of readers.
"""

from collections import deque
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from spinledger.session import run_concurrently
from spinledger.sources.tables import empty_table
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.joins import lookup_join

# Number of batches to retain a superseded folder, so that in-flight readers can finish.
CLEANUP_DELAY_BATCHES = 60


def read_folders(folder: Folder, names: list[str], schema: str) -> DataFrame:
    """Read the named Parquet subfolders of `folder` into one DataFrame."""
    if not names:
        return empty_table(folder.spark, schema)
    return folder.spark.read.schema(schema).parquet(
        *[(folder / name).path for name in names]
    )


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


class AppendLog:
    """An append-only table with one folder per batch."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Append `df` under the given batch ID or name, unless that batch is already committed."""
        target = self.folder / (batch if isinstance(batch, str) else _batch_name(batch))
        if not target.exists():
            target.write_table(df)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        if not self.folder.exists():
            return empty_table(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


class _DeferredCleanup:
    """Deletes superseded folders after a grace period, but only those written by this run."""

    def __init__(self, grace_batches: int):
        # Retain superseded folders for at least one batch, in case the replacing batch is retried.
        self._grace_batches = max(grace_batches, 1)
        self._current: dict[str, Folder] = {}
        self._superseded: deque[list[Folder]] = deque()

    def record(self, name: str, folder: Folder, replaces: Iterable[str]) -> None:
        self._superseded.append(
            [self._current.pop(old) for old in self._current.keys() & replaces]
        )
        self._current[name] = folder
        if len(self._superseded) > self._grace_batches:
            for expired in self._superseded.popleft():
                expired.discard()


class Snapshots:
    """A set of small tables that each batch replaces atomically. `schemas` is keyed by table."""

    def __init__(
        self,
        folder: Folder,
        schemas: dict[str, str],
        grace_batches: int = CLEANUP_DELAY_BATCHES,
    ):
        self.folder = folder
        self.schemas = schemas
        self._housekeeping = _DeferredCleanup(grace_batches)

    def publish(self, tables: dict[str, DataFrame], batch_id: int) -> None:
        """Publish `tables` as the latest snapshot, unless this batch has already published one."""
        name = _batch_name(batch_id)
        existing_names = self.folder.names()
        if name in existing_names:
            return
        target = self.folder / name
        with target.appearing_whole() as staging:
            writes = [
                partial(df.write.parquet, (staging / table).path)
                for table, df in tables.items()
            ]
            run_concurrently(self.folder.spark, writes)
        self._housekeeping.record(name, target, replaces=existing_names)

    def newest_batch(self, before: int | None = None) -> int | None:
        """Return the latest published batch ID (below `before`, if given), or None."""
        batch_ids = map(int, self.folder.names())
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )

    def read(self, before: int | None = None) -> dict[str, DataFrame]:
        """Read all tables in the `newest_batch` snapshot, or empty tables if there is none."""
        batch_id = self.newest_batch(before)
        snapshots = [] if batch_id is None else [_batch_name(batch_id)]
        return {
            table: read_folders(
                self.folder, [f"{name}/{table}" for name in snapshots], schema
            )
            for table, schema in self.schemas.items()
        }


class _Part(NamedTuple):
    """A folder with the merged rows of batches `first` to `last`, compacted `level` times."""

    first: int
    last: int
    level: int

    @classmethod
    def named(cls, name: str) -> Self:
        return cls(*map(int, name.split("-")))

    @property
    def name(self) -> str:
        return f"{_batch_name(self.first)}-{_batch_name(self.last)}-{self.level}"


class UpsertTable:
    """A keyed merge-on-read table in which each batch inserts new keys and updates existing ones.

    `merge` reduces rows to one per key and must be commutative and associative. A batch writes only
    its own rows and readers merge them, so upsert cost scales with batch size rather than table
    size. Whenever `fan_in` folders accumulate at the same level, they are compacted into one, which
    keeps the folder count logarithmic in the number of batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        grace_batches: int = CLEANUP_DELAY_BATCHES,
    ):
        self.folder = folder
        self.schema = schema
        self._merge = merge
        self._fan_in = fan_in
        self._housekeeping = _DeferredCleanup(grace_batches)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df` (one row per key), unless this batch or a later one is already committed."""
        parts = self._parts()
        if parts and parts[-1].last >= batch_id:
            return
        new_part, compacted_names = _Part(batch_id, batch_id, 0), []
        while (
            len(level_parts := [part for part in parts if part.level == new_part.level])
            >= self._fan_in - 1
        ):
            compacted_names += [part.name for part in level_parts]
            new_part = _Part(level_parts[0].first, batch_id, new_part.level + 1)
        if compacted_names:
            df = self._merge(
                read_folders(self.folder, compacted_names, self.schema).unionByName(df)
            )
        target = self.folder / new_part.name
        target.write_table(df)
        self._housekeeping.record(new_part.name, target, replaces=compacted_names)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        parts = self._parts()
        return parts[-1].last + 1 if parts else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Return one row per key, from the current state or the state prior to batch `before`."""
        parts = self._parts(before)
        df = read_folders(self.folder, [part.name for part in parts], self.schema)
        return self._merge(df) if len(parts) > 1 else df

    def read_touched(
        self,
        batch_id: int,
        key: str,
        also: DataFrame | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Like `read`, but only guaranteed to include keys written by the batch or in `also`.

        Shuffle size stays proportional to the batch. A much larger table is semi-joined with the
        batch's folder, which Spark broadcasts as long as its estimated size is small enough.
        """
        part_names = [part.name for part in self._parts(before)]
        batch_part_name = self._parts(before=batch_id + 1)[-1].name
        sizes = {
            name: (self.folder / name).size() for name in {*part_names, batch_part_name}
        }
        if sum(sizes.values()) <= 2 * self._fan_in * sizes[batch_part_name]:
            return self.read(before)
        keys = read_folders(self.folder, [batch_part_name], self.schema).select(key)
        df = read_folders(self.folder, part_names, self.schema)
        return self._merge(
            lookup_join(df, keys if also is None else keys.union(also), key, "semi")
        )

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the parts that cover every batch exactly once, oldest first."""
        parts = []
        for part in sorted(
            map(_Part.named, self.folder.names()), key=lambda part: -part.last
        ):
            if before is None or part.last < before:
                parts.append(part)
                before = part.first
        return parts[::-1]
