"""Recommend artists based on each listener's affinity for artist communities (scenes).

An artist's score is the greater of two values: the listener's affinity for the artist's scene times
the artist's share of that scene's audience, and the artist's share of the global audience. The
ranking within a scene is the same for every listener, so a listener's best unplayed artists are in
its first `played + limit` positions. This gives the exact top-k over all artists, at a cost
proportional to the number of plays rather than to listeners times artists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    sqrt,
)

from spinledger.operators.artist_graph import build_transition_graph
from spinledger.operators.plays import filter_known_artists
from spinledger.operators.sessions import extract_artist_transitions
from spinledger.toolkit.communities import communities
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.ranking import top_rows_per_group, with_row_numbers
from spinledger.toolkit.scratch import materialize

# Cap each listener's total weight at this many transitions, so no account dominates the scenes.
_FULL_WEIGHT_STEPS = 200
# A loose tolerance is enough: tighter convergence does not improve the recommendations.
_COMMUNITY_TOLERANCE = 0.2
# Smoothing term added to each scene's audience to discount large shares of tiny scenes.
_PRIOR_AUDIENCE = 20
_PAGE_SIZE = 10_000


def recommend_artists(
    plays: DataFrame, limit: int = 10, min_artists: int = 5
) -> DataFrame:
    """Recommend `limit` unplayed artists to each listener who has played at least `min_artists`."""
    play_counts = materialize(
        filter_known_artists(plays).groupBy("listener_id", "artist_name").count()
    )
    # Every artist also belongs to the null scene, which represents the global audience.
    artists = materialize(
        play_counts.groupBy("artist_name")
        .agg(count("*").alias("listeners"))
        .join(_detect_first_level_communities(plays), "artist_name", "left")
        .withColumn("scene", explode(array_distinct(array("scene", lit(None)))))
    )
    affinity_aggs = [count("*").alias("played"), F.sum(sqrt("count")).alias("taste")]
    eligible_listeners = (
        play_counts.groupBy("listener_id")
        .agg(*affinity_aggs)
        .filter(col("played") >= min_artists)
        .select("listener_id", col("taste").alias("all_tastes"))
    )
    counts_with_scenes = lookup_join(play_counts, artists, "artist_name")
    affinities = counts_with_scenes.groupBy("listener_id", "scene").agg(*affinity_aggs)
    listener_scenes = lookup_join(
        affinities, eligible_listeners, "listener_id", "inner"
    )
    candidates = (
        _select_candidate_artists(listener_scenes, artists, limit)
        .groupBy("listener_id", "artist_name")
        .agg(F.max(col("taste") / col("all_tastes") * col("share")).alias("score"))
        .join(play_counts, ["listener_id", "artist_name"], "left_anti")
    )
    recommendations = top_rows_per_group(
        candidates, ["listener_id"], [desc("score"), "artist_name"], limit
    )
    return recommendations.select("listener_id", "pos", "artist_name", "score")


def _detect_first_level_communities(plays: DataFrame) -> DataFrame:
    """Detect first-level communities only, since higher levels merge more scenes as data grows."""
    transitions = materialize(extract_artist_transitions(plays))
    transition_counts = transitions.groupBy("listener_id").agg(
        count("*").alias("steps")
    )
    # Use integer thousandths so that sums do not depend on aggregation order.
    weight = ceil(1000 * least(lit(1), _FULL_WEIGHT_STEPS / col("steps")))
    artists, edges = build_transition_graph(
        lookup_join(transitions, transition_counts, "listener_id"), weight
    )
    scenes = communities(edges, _COMMUNITY_TOLERANCE, levels=1)
    return artists.join(scenes, "node").select(
        "artist_name", col("community").alias("scene")
    )


def _select_candidate_artists(
    listener_scenes: DataFrame, artists: DataFrame, limit: int
) -> DataFrame:
    """Select enough top artists per listener and scene to include `limit` unplayed ones."""
    ranked_artists = with_row_numbers(
        artists, ["scene", desc("listeners"), "artist_name"]
    )
    scene_stats = ranked_artists.groupBy("scene").agg(
        F.min("pos").alias("top"),
        F.max("pos").alias("bottom"),
        F.sum("listeners").alias("audience"),
    )
    last_pos = least("bottom", col("top") + col("played") + limit - 1)
    # Split the range into pages to avoid skew from accounts that have played most of the artists.
    candidate_positions = (
        lookup_join(listener_scenes, scene_stats, "scene")
        .withColumn("page", explode(sequence("top", last_pos, lit(_PAGE_SIZE))))
        .repartition("listener_id", "page")
        .withColumn(
            "pos",
            explode(sequence("page", least(last_pos, col("page") + _PAGE_SIZE - 1))),
        )
    )
    share = col("listeners") / (col("audience") + _PRIOR_AUDIENCE)
    return lookup_join(
        candidate_positions, ranked_artists.drop("scene"), "pos"
    ).withColumn("share", share)
