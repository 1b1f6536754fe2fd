"""Incremental materialized views of an event stream. A consumer updates many from a single read.

The views have no watermark, so late events are always counted. Aggregates are stored in tables
rather than streaming state, so memory use does not grow with the number of artists or hours.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spinledger.operators import dashboard
from spinledger.operators.decode import EVENT_COLUMNS
from spinledger.operators.totals import merge_totals
from spinledger.sources.stored import UpsertTable, Snapshots
from spinledger.sources.topics import WIDE_SEQ_TYPE
from spinledger.toolkit.folders import Folder

BUFFERED_EVENTS = 200

RECENT_SCHEMA = (
    f"pos BIGINT, seq {WIDE_SEQ_TYPE}, artist_name STRING, track_name STRING, duration_ms BIGINT, "
    "event_time STRING, platform STRING"
)


class IncrementalView(Protocol):
    """A view that applies batches of events idempotently."""

    # Event columns required by the view. The consumer only decodes required columns.
    columns: tuple[str, ...]

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Apply one batch of events."""

    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""


class ArtistTotals(UpsertTable):
    """All-time play count, listening time in milliseconds and first `seq` per artist."""

    columns = ("seq", "artist_name", "duration_ms")

    def __init__(self, folder: Folder):
        super().__init__(
            folder / "artist_totals",
            f"artist_name STRING, plays BIGINT, total_ms BIGINT, first_seq {WIDE_SEQ_TYPE}",
            lambda totals: merge_totals(totals, "artist_name"),
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        self.upsert(dashboard.artist_totals(events), batch_id)


class HourlyCounts(UpsertTable):
    """Play counts per wall-clock hour of event time."""

    columns = ("event_time",)

    def __init__(self, folder: Folder):
        super().__init__(
            folder / "hourly_counts",
            "hour_key STRING, plays BIGINT",
            lambda counts: _sum_by_key(counts, "hour_key"),
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        self.upsert(dashboard.hourly_counts(events), batch_id)


class RecentEvents:
    """The latest `size` events, ordered by `seq` descending."""

    columns = EVENT_COLUMNS

    def __init__(self, folder: Folder, size: int = BUFFERED_EVENTS):
        self.size = size
        self._snapshots = Snapshots(folder / "recent_events", {"events": RECENT_SCHEMA})

    def update(self, events: DataFrame, batch_id: int) -> None:
        previous = self._snapshots.read(before=batch_id)["events"].drop("pos")
        latest = dashboard.recent_events(
            events.select(*self.columns).unionByName(previous), self.size
        )
        self._snapshots.publish({"events": latest}, batch_id)

    def read(self) -> DataFrame:
        return self._snapshots.read()["events"]


class RebuiltArtistTotals(UpsertTable):
    """Artist totals backfilled from the archive and updated from the topic, with plays per source."""

    columns = ArtistTotals.columns

    def __init__(self, folder: Folder):
        super().__init__(
            folder / "rebuilt_artist_totals",
            "artist_name STRING, archive_plays BIGINT, live_plays BIGINT, plays BIGINT, "
            "total_ms BIGINT",
            lambda totals: _sum_by_key(totals, "artist_name"),
        )

    def seed(self, archived_events: DataFrame) -> None:
        """Backfill a new table from the archive. No-op if the table is already populated."""
        self.upsert(self._credited(archived_events, archived=True), 0)

    def update(self, events: DataFrame, batch_id: int) -> None:
        # Batch 0 is reserved for the archive backfill.
        self.upsert(self._credited(events, archived=False), batch_id + 1)

    @staticmethod
    def _credited(events: DataFrame, archived: bool) -> DataFrame:
        return dashboard.artist_totals(events).select(
            "artist_name",
            (col("plays") * int(archived)).alias("archive_plays"),
            (col("plays") * int(not archived)).alias("live_plays"),
            "plays",
            "total_ms",
        )


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name != key]
    )
