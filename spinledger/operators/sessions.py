"""Sessionization and transitions between consecutive plays.

To avoid sorting a listener's entire history in one task, plays are bucketed into short time slots.
Only one row per slot is needed to handle slot boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, struct, when

from spinledger.functions.times import (
    HOUR_US,
    MINUTE_US,
    epoch_micros,
    micros_to_timestamp,
    epoch_period,
)
from spinledger.operators.plays import filter_known_artists
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.scratch import materialize

# Maximum gap between the start times of consecutive plays in a session.
SESSION_GAP_US = 30 * MINUTE_US


def sessionize(plays: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Return one row per session: a listener's consecutive plays starting at most `gap_us` apart.

    Each slot is `gap_us` long, so all of its plays belong to one session and session boundaries
    can only fall between slots.
    """
    slot_keys = ["listener_id", "slot"]
    slot_totals = materialize(
        plays.withColumn("at_us", epoch_micros(col("played_at")))
        .groupBy(
            "listener_id",
            epoch_period(col("at_us"), gap_us).alias("slot"),
            "artist_name",
        )
        .agg(
            F.min("at_us").alias("first_us"),
            F.max("at_us").alias("last_us"),
            count("*").alias("plays"),
            F.sum("duration_ms").alias("total_ms"),
        )
    )
    window = Window.partitionBy("listener_id").orderBy("slot")
    is_same_session = col("first_us") - lag("last_us").over(window) <= gap_us
    slot_sessions = (
        slot_totals.groupBy(*slot_keys)
        .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
        .withColumn("opens", when(is_same_session, 0).otherwise(1))
        .select(*slot_keys, F.sum("opens").over(window).alias("session_no"))
    )
    return (
        lookup_join(slot_totals, slot_sessions, slot_keys)
        .groupBy("listener_id", "session_no")
        .agg(
            micros_to_timestamp(F.min("first_us")).alias("first_play_at"),
            micros_to_timestamp(F.max("last_us")).alias("last_play_at"),
            F.sum("plays").alias("plays"),
            F.sum("total_ms").alias("total_ms"),
            count_distinct("artist_name").alias("artists"),
        )
    )


def with_previous_play(
    plays: DataFrame, columns: Sequence[str], gap_us: int = SESSION_GAP_US
) -> DataFrame:
    """Add a `previous` struct with the `columns` of the preceding play in the session, if any.

    Plays are ordered by `played_at`, then `columns`, and must be unique on those per listener.
    """
    slot_us = max(gap_us, HOUR_US)
    current_play = struct(epoch_micros(col("played_at")).alias("at_us"), *columns)
    slotted_plays = plays.withColumn("this", current_play).withColumn(
        "slot", epoch_period(col("this.at_us"), slot_us)
    )
    # Copy each slot's last play into the next slot, where it sorts first and is visible to lag().
    boundary_rows = slotted_plays.groupBy(
        "listener_id", (col("slot") + 1).alias("slot")
    ).agg(F.max("this").alias("this"))
    previous_play = lag("this").over(
        Window.partitionBy("listener_id", "slot").orderBy("this")
    )
    is_same_session = col("this.at_us") - col("before.at_us") <= gap_us
    return (
        slotted_plays.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("before", previous_play)
        .filter(col("played_at").isNotNull())
        .select(*plays.columns, when(is_same_session, col("before")).alias("previous"))
    )


def extract_artist_transitions(plays: DataFrame) -> DataFrame:
    """Return one row per transition between two different known artists within a session."""
    distinct_plays = (
        filter_known_artists(plays)
        .select("listener_id", "played_at", "artist_name")
        .distinct()
    )
    return (
        with_previous_play(distinct_plays, ["artist_name"])
        .select(
            "listener_id",
            col("previous.artist_name").alias("from_artist"),
            col("artist_name").alias("to_artist"),
        )
        .filter(col("from_artist") != col("to_artist"))
    )


def artist_transitions(plays: DataFrame) -> DataFrame:
    """Compute the count, distinct listeners and probability of each artist-to-artist transition."""
    counts = materialize(
        extract_artist_transitions(plays)
        .groupBy("from_artist", "to_artist")
        .agg(
            count("*").alias("transitions"),
            count_distinct("listener_id").alias("listeners"),
        )
    )
    outgoing_totals = counts.groupBy("from_artist").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup_join(counts, outgoing_totals, "from_artist").select(
        *counts.columns, (col("transitions") / col("leaving")).alias("probability")
    )
