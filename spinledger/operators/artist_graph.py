"""Artist graph analysis: alias resolution, PageRank and community detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    trim,
)

from spinledger.functions.aggregates import first_by
from spinledger.functions.text import is_known
from spinledger.operators.sessions import extract_artist_transitions
from spinledger.operators.totals import merge_totals, totals_by
from spinledger.toolkit import graphs
from spinledger.toolkit.communities import TOLERANCE, communities
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.ranking import with_row_numbers
from spinledger.toolkit.scratch import materialize

_RECORDING_KEYS = ("album_name", "track_name")


def group_artist_aliases(events: DataFrame) -> DataFrame:
    """Return each artist name with its alias group's most played name, size and total plays.

    Names are linked if they differ only in case and surrounding spaces, or share a track on the
    same album. Each connected component of the resulting graph is an alias group.
    """
    named_events = events.filter(is_known(col("artist_name")))
    recording_totals = materialize(
        totals_by(named_events, "artist_name", *_RECORDING_KEYS)
    )
    # A name's first `seq` is unique, so it serves as the node ID.
    names = materialize(
        merge_totals(recording_totals, "artist_name").withColumnRenamed(
            "first_seq", "node"
        )
    )
    components = graphs.connected_components(
        _build_alias_edges(names, recording_totals)
    )
    members = names.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        first_by("artist_name", -col("plays"), "node").alias("main_name"),
        count("*").alias("group_names"),
        F.sum("plays").alias("group_plays"),
    )
    return lookup_join(members, groups, "component").select(
        "artist_name", "plays", "main_name", "group_names", "group_plays"
    )


def compute_artist_pagerank(plays: DataFrame) -> DataFrame:
    """Return each artist's incoming and outgoing transition counts and PageRank."""
    artists, edges = build_transition_graph(extract_artist_transitions(plays), lit(1))
    return artists.join(graphs.page_rank(edges), "node").drop("node")


def detect_artist_communities(
    plays: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect communities in the transition graph, labeling each by its minimum artist name."""
    artists, edges = build_transition_graph(extract_artist_transitions(plays), lit(1))
    members = materialize(artists.join(communities(edges, tolerance), "node"))
    labels = members.groupBy("community").agg(F.min("artist_name").alias("title"))
    return lookup_join(members, labels, "community").select(
        "artist_name",
        (col("incoming") + col("outgoing")).alias("strength"),
        col("title").alias("community"),
    )


def build_transition_graph(
    transitions: DataFrame, weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Return artists with `node` IDs, and transitions aggregated into weighted edges."""
    pair_weights = materialize(
        transitions.groupBy("from_artist", "to_artist").agg(
            F.sum(weight).alias("weight")
        )
    )
    endpoints = posexplode(array("from_artist", "to_artist")).alias(
        "arrives", "artist_name"
    )
    degrees = (
        pair_weights.select(endpoints, "weight")
        .groupBy("artist_name")
        .agg(
            F.sum(col("weight") * col("arrives")).alias("incoming"),
            F.sum(col("weight") * (1 - col("arrives"))).alias("outgoing"),
        )
    )
    artists = materialize(
        with_row_numbers(degrees, ["artist_name"]).withColumnRenamed("pos", "node")
    )
    node_ids = artists.select("artist_name", "node")
    edges = lookup_join(
        pair_weights, node_ids.toDF("from_artist", "source"), "from_artist"
    )
    edges = lookup_join(edges, node_ids.toDF("to_artist", "target"), "to_artist")
    return artists, materialize(edges.select("source", "target", "weight"))


def _build_alias_edges(names: DataFrame, recording_totals: DataFrame) -> DataFrame:
    """Link each name to the first name with the same recording or normalized spelling.

    This yields the same connected components as linking every matching pair.
    """
    known_recordings = recording_totals.filter(
        is_known(col("album_name")) & is_known(col("track_name"))
    )
    recordings = lookup_join(
        known_recordings.select("artist_name", *_RECORDING_KEYS), names, "artist_name"
    )
    spellings = names.withColumn("spelling", lower(trim("artist_name")))
    keyed_names = recordings.unionByName(spellings, allowMissingColumns=True)
    join_keys = [*_RECORDING_KEYS, "spelling"]
    targets = (
        keyed_names.groupBy(*join_keys)
        .agg(F.min("node").alias("target"), count("*").alias("names"))
        .filter(col("names") > 1)
    )
    return lookup_join(keyed_names, targets, join_keys, "inner").select(
        col("node").alias("source"), "target"
    )
