"""Store the latest version of each listener's plays, deduplicated across uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from spinledger.operators import ingest
from spinledger.session import run_concurrently
from spinledger.sources.history_csv import split_files
from spinledger.sources.stored import UpsertTable
from spinledger.streaming.job import cached
from spinledger.toolkit.folders import Folder

# Natural key of a play. Values are compared without normalisation.
PLAY_KEY = ("listener_id", "play_time", "artist_name", "track_name")
# Among rows with the same key, the one that sorts highest on these columns is the latest version.
PRECEDENCE = ("received_at", "file_id", "row_no")
DETAILS = ("album_name", "duration_ms", "platform")


class HistoryStore:
    """Upserts uploads into `plays`. Rejected rows are written to `set_aside` with a reason.

    Loads are idempotent, and the result does not depend on their order or batching. A load that
    fails partway leaves both tables intact and can safely be retried.
    """

    def __init__(self, folder: Folder):
        self.plays = UpsertTable(
            folder / "plays",
            "listener_id BIGINT, play_time STRING, artist_name STRING, track_name STRING, "
            "received_at TIMESTAMP, file_id BIGINT, row_no BIGINT, "
            "album_name STRING, duration_ms BIGINT, platform STRING",
            _keep_latest_versions,
        )
        self.set_aside = UpsertTable(
            folder / "set_aside",
            "file_id BIGINT, row_no BIGINT, reason STRING",
            lambda rows: rows.distinct(),
        )

    def load(self, uploads: DataFrame) -> None:
        """Insert new plays from the uploads and update existing ones."""
        records = split_files(
            uploads.select("file_id", "listener_id", "received_at", "csv_text")
        )
        missing_play_time = ingest.field_value("play_time").isNull()
        rows = ingest.parse_rows(records.withColumn("untimed", missing_play_time))
        reason = coalesce(
            "reject_reason",
            when(col("listener_id").isNull(), "no_listener").when(
                col("untimed"), "no_time"
            ),
        )
        with cached(
            rows.select(*PLAY_KEY, *PRECEDENCE, *DETAILS, reason.alias("reason"))
        ) as rows:
            valid_plays = _keep_latest_versions(rows.filter(col("reason").isNull()))
            rejected = rows.filter(col("reason").isNotNull()).select(
                "file_id", "row_no", "reason"
            )
            run_concurrently(
                uploads.sparkSession,
                [
                    lambda: self.plays.upsert(valid_plays, self.plays.next_batch()),
                    lambda: self.set_aside.upsert(
                        rejected.distinct(), self.set_aside.next_batch()
                    ),
                ],
            )


def _keep_latest_versions(rows: DataFrame) -> DataFrame:
    latest = F.max(struct(*PRECEDENCE, *DETAILS))
    return (
        rows.groupBy(*PLAY_KEY)
        .agg(latest.alias("latest"))
        .select(*PLAY_KEY, "latest.*")
    )
