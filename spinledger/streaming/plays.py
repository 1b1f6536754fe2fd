"""Streaming jobs over decoded plays that follow the event archive schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    unhex,
    unix_micros,
    when,
)

from spinledger.functions.text import non_empty
from spinledger.functions.times import MINUTE_US, parse_moment, epoch_period
from spinledger.operators import dashboard
from spinledger.operators.ingest import WIRE_COLUMNS
from spinledger.operators.totals import (
    top_members_with_total,
    merge_totals,
    to_partial_totals,
    with_group_totals,
)
from spinledger.sources.stored import AppendLog, UpsertTable, Snapshots
from spinledger.streaming.job import MicroBatchJob, cached
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.ordered import (
    BLOCK,
    with_quantile_blocks,
    with_running_aggregate,
)
from spinledger.toolkit.ranking import top_rows

MILESTONES = [10**power for power in range(1, 19)]


class DailyArtistPlays(MicroBatchJob):
    """Maintains play counts per artist and play date. Late plays update their original date.

    Plays without a valid `play_time` are counted under a null date.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._table = UpsertTable(
            folder / "artist_days",
            "play_date DATE, artist_name STRING, plays BIGINT, total_ms BIGINT, last_seq BIGINT",
            self._merge,
        )

    def read(self) -> DataFrame:
        """Return one row per play date and artist."""
        return self._table.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            parse_moment(col("play_time")).cast("date").alias("play_date"),
            "artist_name",
            lit(1).alias("plays"),
            coalesce("duration_ms", lit(0)).alias("total_ms"),
            col("seq").alias("last_seq"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(self._merge(batch), batch_id)

    @staticmethod
    def _merge(daily_totals: DataFrame) -> DataFrame:
        return daily_totals.groupBy("play_date", "artist_name").agg(
            F.sum("plays").alias("plays"),
            F.sum("total_ms").alias("total_ms"),
            F.max("last_seq").alias("last_seq"),
        )


class SlidingTopArtists(MicroBatchJob):
    """Maintains rankings of the most played artists over sliding windows of `arrived_at`.

    Each play is counted once, in a *pane* of `step_minutes`. A batch re-ranks only the windows
    containing its panes, so arbitrarily late data is handled without keeping windows in memory.
    """

    def __init__(
        self,
        folder: Folder,
        window_minutes: int = 60,
        step_minutes: int = 15,
        limit: int = dashboard.LEADERBOARD_ARTISTS,
    ):
        super().__init__(folder)
        self._panes_per_window, remainder = divmod(window_minutes, step_minutes)
        if remainder:
            raise ValueError("window_minutes must be a multiple of step_minutes")
        self._pane_us = step_minutes * MINUTE_US
        self.limit = limit
        self._panes = UpsertTable(
            folder / "panes",
            "pane BIGINT, artist_name STRING, plays BIGINT, total_ms BIGINT, first_seq BIGINT",
            self._merge_panes,
        )
        self._rankings = UpsertTable(
            folder / "rankings",
            "window_start TIMESTAMP, window_end TIMESTAMP, pos BIGINT, artist STRING, "
            "plays BIGINT, total BIGINT",
            self._newest_rankings,
        )

    def read(self) -> DataFrame:
        """Return the top artists for every non-empty window."""
        return self._rankings.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        pane = epoch_period(unix_micros("arrived_at"), self._pane_us).alias("pane")
        return to_partial_totals(stream, pane, "artist_name")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._merge_panes(batch)) as counts:
            self._panes.upsert(counts, batch_id)
            self._rankings.upsert(self._rank_windows_of(counts), batch_id)

    def _rank_windows_of(self, counts: DataFrame) -> DataFrame:
        pane = col("pane")
        max_offset = self._panes_per_window - 1
        min_pane, max_pane = counts.agg(
            F.min(pane) - max_offset, F.max(pane) + max_offset
        ).first()
        first_pane = explode(sequence(pane - max_offset, pane)).alias("first_pane")
        affected_windows = counts.select(pane).distinct().select(first_pane)
        plays = (
            self._panes.read()
            .filter(pane.between(min_pane, max_pane))
            .select("*", first_pane)
            .join(affected_windows, "first_pane", "left_semi")
        )
        totals = with_group_totals(plays, ["first_pane"], "artist_name")
        start_us = col("first_pane") * self._pane_us
        end_us = start_us + self._panes_per_window * self._pane_us
        return top_members_with_total(totals, ["first_pane"], self.limit).select(
            timestamp_micros(start_us).alias("window_start"),
            timestamp_micros(end_us).alias("window_end"),
            "pos",
            col("artist_name").alias("artist"),
            "plays",
            "total",
        )

    @staticmethod
    def _merge_panes(counts: DataFrame) -> DataFrame:
        return merge_totals(counts, "pane", "artist_name")

    @staticmethod
    def _newest_rankings(rankings: DataFrame) -> DataFrame:
        # A window is only re-ranked when it gains plays, so the highest total is the latest.
        return rankings.groupBy("window_start", "window_end", "pos").agg(
            *[
                max_by(name, "total").alias(name)
                for name in ("artist", "plays", "total")
            ]
        )


class DeduplicatedStats(MicroBatchJob):
    """Counts each artist's plays with and without the duplicates caused by producer retries.

    Duplicates match on all seven event fields, regardless of arrival time. A play without a send
    time is indistinguishable from a genuine repeat, so it is never deduplicated. State holds one
    hash per event. An aggregation is used instead of `dropDuplicates` because it combines
    duplicates before the shuffle, which prevents a retry storm from skewing a single task.
    """

    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._table = UpsertTable(
            folder / "artist_stats",
            "artist_name STRING, plays BIGINT, unique_plays BIGINT, unique_ms BIGINT",
            self._merge,
        )

    def read(self) -> DataFrame:
        """Return total, unique and duplicate play counts and deduplicated duration per artist."""
        resent_plays = (col("plays") - col("unique_plays")).alias("resent_plays")
        stats = self._table.read()
        return stats.select(
            "artist_name", "plays", "unique_plays", resent_plays, "unique_ms"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        fallback_id = when(non_empty(col("event_time")).isNull(), col("seq"))
        fields = struct(*WIRE_COLUMNS, fallback_id.alias("seq"))
        plays = stream.withColumns(
            {
                "event": unhex(sha2(to_json(fields), 256)),
                "batch_time": current_timestamp(),
            }
        )
        # Emit one row per event in the batch, plus a subtotal row per artist with a null event.
        keys = ["artist_name", "event"]
        return plays.groupingSets([keys, ["artist_name"]], *keys).agg(
            count("*").alias("plays"),
            F.max("duration_ms").alias("duration_ms"),
            (F.min("batch_time") == F.max("batch_time")).alias("first_seen"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_new = (col("event").isNotNull() & col("first_seen")).cast("bigint")
        changes = batch.withColumns(
            {
                "unique_plays": is_new,
                "unique_ms": is_new * coalesce("duration_ms", lit(0)),
            }
        )
        with cached(self._merge(changes)) as artist_stats:
            # Force evaluation so that state is committed, even if the table already has this batch.
            artist_stats.count()
            self._table.upsert(artist_stats, batch_id)

    @staticmethod
    def _merge(stats: DataFrame) -> DataFrame:
        # `plays` is cumulative, and its maximum is the artist subtotal. Other metrics are deltas.
        return stats.groupBy("artist_name").agg(
            F.max("plays").alias("plays"),
            F.sum("unique_plays").alias("unique_plays"),
            F.sum("unique_ms").alias("unique_ms"),
        )


class ArtistMilestones(MicroBatchJob):
    """Appends to a feed each play that brings an artist's count to a power of ten, starting at 10.

    Batches must arrive in `seq` order. Within a batch, running counts use parallel blocks.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._feed = AppendLog(
            folder / "milestones",
            "artist_name STRING, milestone BIGINT, seq BIGINT, arrived_at TIMESTAMP",
        )
        self._counts = UpsertTable(
            folder / "counts", "artist_name STRING, plays BIGINT", _sum_plays_by_artist
        )

    def read(self) -> DataFrame:
        """Return all milestones reached so far."""
        return self._feed.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("artist_name", "seq", "arrived_at", lit(1).alias("plays"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._counts.upsert(_sum_plays_by_artist(batch), batch_id)
            previous_counts = self._counts.read_touched(
                batch_id, "artist_name", before=batch_id
            )
            plays = with_quantile_blocks(batch, "seq").unionByName(
                previous_counts.withColumn(BLOCK, lit(-1)), allowMissingColumns=True
            )
            milestones = (
                with_running_aggregate(plays, F.sum, "plays", "seq", ["artist_name"])
                .filter(col("running").isin(MILESTONES))
                .select(
                    "artist_name",
                    col("running").alias("milestone"),
                    "seq",
                    "arrived_at",
                )
            )
            self._feed.append(milestones, batch_id)


class ArtistHeavyHitters(MicroBatchJob):
    """Tracks the most played artists with a fixed number of counters, regardless of cardinality.

    The counters are a Misra-Gries summary, merged with each batch as in Agarwal et al., "Mergeable
    Summaries" (2012). Estimates never overcount, and undercount by at most total / counters.
    """

    def __init__(self, folder: Folder, counters: int = 2000):
        super().__init__(folder)
        self.counters = counters
        self.summary = Snapshots(
            folder / "summary",
            {"counters": "artist_name STRING, plays BIGINT, total BIGINT"},
        )

    def heavy(self, min_share: float = 0.005) -> DataFrame:
        """Return all artists with at least `min_share` of the plays.

        May include false positives whose share is at most 1 / counters below the threshold.
        """
        is_candidate = col("plays") >= col("total") * (min_share - 1 / self.counters)
        counters = self.summary.read()["counters"].filter(is_candidate)
        return counters.withColumnRenamed("plays", "estimated_plays")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("artist_name", lit(1).alias("plays"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prior = self.summary.read(before=batch_id)["counters"]
        total = lit(batch.count()) + coalesce(
            prior.select(F.max("total")).scalar(), lit(0)
        )
        counts = _sum_plays_by_artist(batch.unionByName(prior.drop("total")))
        top_counts = top_rows(counts, [desc("plays"), "artist_name"], self.counters + 1)
        evicted = col("pos") > self.counters
        decrement = F.max(when(evicted, col("plays")).otherwise(0)).over(
            Window.partitionBy()
        )
        counters = (
            top_counts.withColumn("plays", col("plays") - decrement)
            .filter(~evicted)
            .select("artist_name", "plays", total.alias("total"))
        )
        self.summary.publish({"counters": counters}, batch_id)


def _sum_plays_by_artist(plays: DataFrame) -> DataFrame:
    return plays.groupBy("artist_name").agg(F.sum("plays").alias("plays"))
