"""Statistics consumers that decode the topic once and maintain incremental views of it."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from spinledger.operators import dashboard, decode
from spinledger.operators.topic_health import latest_committed_offsets
from spinledger.session import run_concurrently
from spinledger.sources.stored import AppendLog, Snapshots
from spinledger.sources.tables import (
    OFFSET_COMMITS,
    TOPIC_MESSAGES,
    column_names,
    empty_table,
)
from spinledger.sources.topics import (
    PARTITION_KEYS,
    OFFSET_SCHEMA,
    STORED_MESSAGE_SCHEMA,
    Topic,
)
from spinledger.streaming.job import MicroBatchJob, cached
from spinledger.streaming.views import (
    RECENT_SCHEMA,
    ArtistTotals,
    HourlyCounts,
    RecentEvents,
    IncrementalView,
)
from spinledger.toolkit.folders import Folder

log = logging.getLogger(__name__)

RESULT_SCHEMAS = {
    "top_artists": "pos BIGINT, artist STRING, plays BIGINT, total_minutes DOUBLE",
    "totals": "total_hours DOUBLE, total_minutes DOUBLE, total_events BIGINT",
    "activity": "pos BIGINT, hour_key STRING, plays BIGINT",
    "recent": RECENT_SCHEMA,
}

# Columns read back from the previous results to update them incrementally.
_CARRIED_SCHEMAS = {
    "top_artists": "artist STRING",
    "totals": "total_events BIGINT, total_ms BIGINT, top_limit BIGINT",
}

QUARANTINE_SCHEMA = f"{STORED_MESSAGE_SCHEMA}, reject_reason STRING"


class EventConsumer(MicroBatchJob):
    """Applies each batch to `views`. Invalid messages go to `quarantine` without failing the job."""

    def __init__(
        self,
        folder: Folder,
        views: Sequence[IncrementalView],
        time_fields: Sequence[str] = decode.SEND_TIME_FIRST,
    ):
        super().__init__(folder)
        self.views = views
        self.time_fields = time_fields
        self.quarantine = AppendLog(folder / "quarantine", QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Only the quarantine needs the raw bytes. Null them for valid messages to shrink the cache.
        is_invalid = col("duration_ms").isNull()
        raw_columns = {
            name: when(is_invalid, col(name)) for name in ("msg_key", "msg_value")
        }
        columns = {column for view in self.views for column in view.columns}
        messages = stream.select(column_names(TOPIC_MESSAGES))
        return decode.with_events(messages, self.time_fields, columns).withColumns(
            raw_columns
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            updates = [
                partial(view.update, decode.drop_rejected(batch), batch_id)
                for view in self.views
            ]
            rejected = batch.filter("reject_reason IS NOT NULL").select(
                column_names(QUARANTINE_SCHEMA)
            )
            if rejected_count := rejected.count():
                log.info("Batch %d: %d messages set aside", batch_id, rejected_count)
                updates.append(partial(self.quarantine.append, rejected, batch_id))
            run_concurrently(self.spark, updates)
            self.conclude(batch, batch_id)

    def conclude(self, batch: DataFrame, batch_id: int) -> None:
        """Hook that runs after the batch has been applied to all views."""


class ListeningStats(EventConsumer):
    """Publishes top artists, totals, hourly activity and recent events.

    The four tables are replaced atomically, so they always reflect the same set of events.
    Play counts never decrease, so only the previous top artists and those in the batch need ranking,
    and totals are updated incrementally. Only a negative or changed limit forces a full ranking.
    """

    def __init__(
        self,
        folder: Folder,
        top_limit: int = dashboard.TOP_ARTISTS,
        time_fields: Sequence[str] = decode.SEND_TIME_FIRST,
    ):
        self.artists = ArtistTotals(folder)
        self.hours = HourlyCounts(folder)
        self.buffer = RecentEvents(folder)
        super().__init__(folder, [self.artists, self.hours, self.buffer], time_fields)
        self.top_limit = top_limit
        self._published = Snapshots(folder / "results", RESULT_SCHEMAS)
        self._carried = Snapshots(folder / "results", _CARRIED_SCHEMAS)
        self._published_limit = None

    def conclude(self, batch: DataFrame, batch_id: int) -> None:
        if self._published.newest_batch() == batch_id:
            return
        candidates, partial_totals = self._carried_on(
            decode.drop_rejected(batch), batch_id
        )
        limit_col = lit(self.top_limit).cast("bigint").alias("top_limit")
        results = {
            "top_artists": dashboard.top_artists(candidates, self.top_limit),
            "totals": dashboard.listening_totals(
                partial_totals, F.sum("total_ms").alias("total_ms"), limit_col
            ),
            "activity": dashboard.latest_activity(self.hours.read()),
            "recent": self.buffer.read().filter(col("pos") <= dashboard.RECENT_EVENTS),
        }
        self._published.publish(results, batch_id)
        self._published_limit = self.top_limit

    def results(self) -> dict[str, DataFrame]:
        """Return the latest published tables by name (empty or zeroed before the first batch)."""
        if self._published.newest_batch() is not None:
            return self._published.read()
        empty_results = {
            name: empty_table(self.spark, schema)
            for name, schema in RESULT_SCHEMAS.items()
        }
        empty_artists = empty_table(self.spark, self.artists.schema)
        return empty_results | {"totals": dashboard.listening_totals(empty_artists)}

    def top_artists(self, limit: int) -> DataFrame:
        """Return the top `limit` artists as last published. A limit of -k omits the last k."""
        published_batch_id = self._published.newest_batch()
        artists = self.artists.read(
            before=0 if published_batch_id is None else published_batch_id + 1
        )
        return dashboard.top_artists(artists, limit)

    def overview(self) -> DataFrame:
        """Union the four result tables, labelling each with a `section` column."""
        results = self.results()
        sections = {
            "top_artists": ("pos", "artist AS label", "plays", "total_minutes"),
            "totals": (
                "1L AS pos",
                "total_events AS plays",
                "total_minutes",
                "total_hours",
            ),
            "activity": ("pos", "hour_key AS label", "plays"),
            "recent": ("pos", "artist_name AS label", "seq"),
        }
        section_dfs = [
            results[name].selectExpr(f"'{name}' AS section", *columns)
            for name, columns in sections.items()
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
        )

    def _carried_on(
        self, events: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the totals of top-artist candidates, and partial totals covering all events."""
        previous_top, previous_totals = self._carried.read().values()
        if self._published_limit is None and (totals_row := previous_totals.first()):
            self._published_limit = totals_row.top_limit
        if self.top_limit < 0 or self._published_limit != self.top_limit:
            return (self.artists.read(),) * 2
        candidates = self.artists.read_touched(
            batch_id, "artist_name", also=previous_top
        )
        deltas = events.select(
            lit(1).alias("plays"), col("duration_ms").alias("total_ms")
        )
        return candidates, deltas.union(previous_totals.drop("top_limit"))


class GroupConsumer(EventConsumer):
    """Resumes from a consumer group's committed offsets in `commits`.

    Partitions with no committed offset start at the latest offset. New offsets are appended to
    `new_commits` using the commit log schema.
    """

    def __init__(
        self,
        folder: Folder,
        views: Sequence[IncrementalView],
        group: str,
        commits: DataFrame,
    ):
        super().__init__(folder, views)
        self.group = group
        self._commits = commits
        self._reached = Snapshots(folder / "reached", {"positions": OFFSET_SCHEMA})
        self.new_commits = AppendLog(folder / "offset_commits", OFFSET_COMMITS)

    def consume(
        self, topic: Topic, live: bool = False, from_start: bool | None = None
    ) -> StreamingQuery:
        return super().consume(topic, live, from_start=bool(from_start))

    def start_positions(self, topic: Topic) -> DataFrame:
        group_commits = self._commits.filter(col("consumer_group") == self.group)
        committed_offsets = latest_committed_offsets(group_commits).drop(
            "consumer_group"
        )
        fallback_offsets = topic.end_positions(self.spark).join(
            committed_offsets, PARTITION_KEYS, "left_anti"
        )
        return committed_offsets.unionByName(fallback_offsets)

    def conclude(self, batch: DataFrame, batch_id: int) -> None:
        previous_offsets = self._reached.read(before=batch_id)["positions"]
        if batch_id == 0 and (starting_offsets := self.began_at()) is not None:
            previous_offsets = starting_offsets
        next_offsets = (
            batch.select(
                *PARTITION_KEYS, (col("topic_offset") + 1).alias("next_offset")
            )
            .unionByName(previous_offsets)
            .groupBy(*PARTITION_KEYS)
            .agg(F.max("next_offset").alias("next_offset"))
        )
        self._reached.publish({"positions": next_offsets}, batch_id)
        commit_metadata = {
            "consumer_group": lit(self.group),
            "committed_at": current_timestamp(),
        }
        self.new_commits.append(
            self._reached.read()["positions"].withColumns(commit_metadata), batch_id
        )
