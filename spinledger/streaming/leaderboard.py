"""Live leaderboard that emits the top artists and total event count whenever the total changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spinledger.operators import dashboard, decode
from spinledger.operators.totals import (
    top_members_with_total,
    to_partial_totals,
    with_group_totals,
)
from spinledger.sources.stored import UpsertTable, Snapshots
from spinledger.sources.topics import WIDE_SEQ_TYPE
from spinledger.streaming.job import MicroBatchJob, cached
from spinledger.toolkit.folders import Folder

ENTRY_SCHEMA = "total BIGINT, pos BIGINT, artist STRING, plays BIGINT"
_LEADERS_SCHEMA = f"total BIGINT, pos BIGINT, artist_name STRING, plays BIGINT, first_seq {WIDE_SEQ_TYPE}"


class LeaderboardFeed(MicroBatchJob):
    """Appends an entry to `feed` for every batch that has events. `newest` returns the latest.

    Counts are kept in streaming state, which emits only updated rows. Counts never decrease, so
    only updated artists and previous leaders need ranking, and no batch requires a full scan.
    Entries are written every second, so older ones are compacted into progressively larger folders.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, limit: int = dashboard.LEADERBOARD_ARTISTS):
        super().__init__(folder)
        self.limit = limit
        self.feed = UpsertTable(
            folder / "feed", ENTRY_SCHEMA, merge=lambda entries: entries
        )
        self._leaders = Snapshots(folder / "leaders", {"leaders": _LEADERS_SCHEMA})

    def newest(self) -> DataFrame:
        """Return the current entry for a new subscriber. Empty until the first event arrives."""
        return dashboard.format_leaderboard(self._leaders.read()["leaders"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = decode.with_events(
            stream, columns={"seq", "artist_name", "duration_ms"}
        )
        plays = to_partial_totals(decode.drop_rejected(events), "artist_name")
        return with_group_totals(plays, [], "artist_name").drop("total_ms")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updated_counts:
            if updated_counts.count() == 0:
                return
            previous_leaders = self._leaders.read(before=batch_id)["leaders"].drop(
                "total", "pos"
            )
            candidates = (
                updated_counts.unionByName(
                    previous_leaders.withColumn("is_total", lit(False))
                )
                .groupBy("is_total", "artist_name")
                .agg(
                    F.max("plays").alias("plays"), F.min("first_seq").alias("first_seq")
                )
            )
            leaders = top_members_with_total(candidates, [], self.limit)
            self._leaders.publish({"leaders": leaders}, batch_id)
        self.feed.upsert(self.newest(), batch_id)
