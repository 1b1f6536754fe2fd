"""A fact table of plays, with artist and track dimensions that have stable surrogate keys.

Each load atomically commits one directory with its new artists, tracks and plays. Readers never
see a play without its artist and track, and an interrupted load can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spinledger.functions.times import parse_moment
from spinledger.sources.stored import read_folders
from spinledger.toolkit.folders import Folder
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.ranking import with_row_numbers
from spinledger.toolkit.scratch import materialize, scratch_scope

SCHEMAS = {
    "artists": "artist_id BIGINT, artist_name STRING",
    "tracks": "track_id BIGINT, artist_id BIGINT, track_name STRING",
    "plays": "seq BIGINT, play_date DATE, artist_id BIGINT, track_id BIGINT, duration_ms BIGINT",
}
_ARTIST = ["artist_name"]
_TRACK = ["artist_id", "track_name"]


class PlayWarehouse:
    """A single-writer warehouse stored in `folder`. Null and empty names are valid natural keys."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def tables(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of `artists`, `tracks` and `plays` from committed loads."""
        loads = self.folder.names()
        return {
            table: read_folders(
                self.folder, [f"{load}/{table}" for load in loads], schema
            )
            for table, schema in SCHEMAS.items()
        }

    def load(self, events: DataFrame) -> None:
        """Insert archived events whose `seq` is not yet stored. `seq` must be unique in `events`."""
        existing = self.tables()
        # The range filter uses Parquet statistics to skip stored plays outside this load.
        in_range = col("seq").between(*events.agg(F.min("seq"), F.max("seq")).first())
        new_events = events.join(existing["plays"].filter(in_range), "seq", "anti")
        load_dir = self.folder / f"load-{len(self.folder.names()):09d}"
        with scratch_scope(), load_dir.appearing_whole() as staging_dir:
            new_events = _with_ids(
                new_events,
                existing["artists"],
                _ARTIST,
                "artist_id",
                staging_dir / "artists",
            )
            new_events = _with_ids(
                new_events,
                existing["tracks"],
                _TRACK,
                "track_id",
                staging_dir / "tracks",
            )
            plays = new_events.select(
                "seq",
                parse_moment(col("play_time")).cast("date").alias("play_date"),
                "artist_id",
                "track_id",
                coalesce("duration_ms", lit(0)).alias("duration_ms"),
            )
            plays.write.parquet((staging_dir / "plays").path)

    def named_plays(self) -> DataFrame:
        """Return plays joined to both dimensions, with the minimum `seq` of each track."""
        artists, tracks, plays = self.tables().values()
        first_seqs = plays.groupBy("track_id").agg(
            F.min("seq").alias("track_first_seq")
        )
        track_details = lookup_join(
            tracks.join(first_seqs, "track_id"), artists, "artist_id"
        )
        return lookup_join(plays, track_details.drop("artist_id"), "track_id").select(
            "seq",
            "play_date",
            "artist_id",
            "artist_name",
            "track_id",
            "track_name",
            "track_first_seq",
            "duration_ms",
        )


def _with_ids(
    events: DataFrame,
    dimension: DataFrame,
    key: list[str],
    id_col: str,
    output_dir: Folder,
) -> DataFrame:
    """Add the dimension's surrogate key to each event.

    New natural keys get sequential ids above the current maximum and are written to `output_dir`.
    """
    new_keys = lookup_join(events.select(key).distinct(), dimension, key, "anti")
    max_id = dimension.select(coalesce(F.max(id_col), lit(0))).scalar()
    new_rows = with_row_numbers(new_keys, key).select(
        (col("pos") + max_id).alias(id_col), *key
    )
    return lookup_join(
        events, dimension.unionByName(materialize(new_rows, output_dir.path)), key
    )
