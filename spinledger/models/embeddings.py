"""Track embeddings learned from adjacent plays within sessions.

Each track starts with a random vector that is iteratively replaced by an aggregate of its
neighbours' vectors, so tracks in similar contexts get similar embeddings (Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection", 2019). Each iteration uses only
joins and sums. Unlike Word2Vec, the vocabulary never has to fit on one machine.
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from spinledger.functions.text import UNKNOWN
from spinledger.operators.plays import filter_known_artists
from spinledger.operators.sessions import with_previous_play
from spinledger.toolkit.columns import with_computed
from spinledger.toolkit.graphs import to_undirected
from spinledger.toolkit.joins import lookup_join, repeated_lookup
from spinledger.toolkit.ranking import top_rows
from spinledger.toolkit.scratch import materialize, materialize_and_measure, release

TRACK_KEYS = ("artist_name", "track_name")

# Most tracks have few plays, so smooth toward the artist's mean neighbour with this pseudocount.
_ARTIST_CONTEXTS = 10


def compute_track_embeddings(
    plays: DataFrame, vector_size: int = 32, n_iterations: int = 4
) -> DataFrame:
    """Compute a unit-length `embedding` for each track played next to another in a session.

    `contexts` counts those co-occurrences. Tracks with fewer of them are smoothed more strongly
    toward their artist's vector.
    """
    known_plays = filter_known_artists(plays).filter(col("track_name") != UNKNOWN)
    distinct_plays = known_plays.select(
        "listener_id", "played_at", _track_id().alias("target")
    ).distinct()
    transitions = (
        with_previous_play(distinct_plays, ["target"])
        .select(col("previous.target").alias("source"), "target")
        .filter(col("source") != col("target"))
    )
    edges = materialize(to_undirected(transitions).groupBy("source", "target").count())

    random_signs = "i -> sign(xxhash64(target.artist, i)) + sign(xxhash64(target, i))"
    initial_vector = expr(f"transform(sequence(0, {vector_size - 1}), {random_signs})")
    vectors = edges.select("target").distinct().withColumn("embedding", initial_vector)
    with repeated_lookup(edges, "target") as join_to_edges:
        neighbour_sums = vectors
        for _ in range(n_iterations):
            previous_sums = neighbour_sums
            vectors, neighbour_sums = _aggregate_neighbour_vectors(
                join_to_edges(vectors.select("target", "embedding")), vector_size
            )
            release(previous_sums)
    release(edges)

    track_names = (
        known_plays.select(*TRACK_KEYS).distinct().withColumn("target", _track_id())
    )
    return track_names.join(vectors, "target").select(
        *TRACK_KEYS, "contexts", "embedding"
    )


def recommend_next_tracks(
    embeddings: DataFrame, queue: Sequence[tuple[str, str]], limit: int = 10
) -> DataFrame:
    """Return the tracks most similar to a queue of `(artist_name, track_name)`, scored in one scan.

    A single-track queue returns that track's nearest neighbours. A queue with no known tracks
    returns no rows.
    """
    is_queued = lit(False)
    for artist, track in queue:
        is_queued |= (col("artist_name") == artist) & (col("track_name") == track)
    queue_vectors = [row.embedding for row in embeddings.filter(is_queued).collect()]
    centroid = lit([fmean(values) for values in zip(*queue_vectors, strict=True)]).cast(
        "array<double>"
    )
    candidates = embeddings.filter(~is_queued if queue_vectors else lit(False))
    scored = candidates.select(
        *TRACK_KEYS, dot(col("embedding"), centroid).alias("similarity")
    )
    return top_rows(scored, [desc("similarity"), *TRACK_KEYS], limit)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, which equals cosine similarity for unit vectors."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _aggregate_neighbour_vectors(
    neighbour_vectors: DataFrame, vector_size: int
) -> tuple[DataFrame, DataFrame]:
    """Run one propagation step, returning the new vectors and the materialized table they read."""
    mean_neighbour = _build_array(vector_size, "sum(total[{i}]) / sum(contexts)")
    neighbour_sums, metrics = materialize_and_measure(
        neighbour_vectors.groupBy(
            col("source").alias("target"), col("source.artist")
        ).agg(
            F.sum("count").alias("contexts"),
            _build_array(vector_size, "sum(embedding[{i}] * count)").alias("total"),
        ),
        common=mean_neighbour,
    )
    artist_means = neighbour_sums.groupBy("artist").agg(mean_neighbour.alias("usual"))
    sums_with_means = lookup_join(neighbour_sums, artist_means, "artist").withColumns(
        {
            "common": lit(metrics["common"]).cast("array<double>"),
            "lent": lit(_ARTIST_CONTEXTS),
        }
    )
    # Subtract the global mean so that the vectors do not all converge toward popular tracks.
    centring_sql = "(own, i) -> own + lent * usual[i] - (contexts + lent) * common[i]"
    vector = expr(f"transform(total, {centring_sql})")
    return (
        _with_unit_vector(sums_with_means, vector).select(
            "target", "contexts", "embedding"
        ),
        neighbour_sums,
    )


def _with_unit_vector(df: DataFrame, vector: Column) -> DataFrame:
    norm = greatest(sqrt(dot(col("vector"), col("vector"))), lit(1e-12))
    unit_vector = transform(
        "vector", lambda value: (value / col("length")).cast("float")
    )
    with_norm = with_computed(df.withColumn("vector", vector), "length", norm)
    return with_norm.withColumn("embedding", unit_vector)


def _build_array(size: int, element_sql: str) -> Column:
    """Build an array column from a SQL template, substituting each index for `{i}`."""
    return expr(f"array({', '.join(element_sql.format(i=i) for i in range(size))})")


def _track_id() -> Column:
    artist, track = map(xxhash64, TRACK_KEYS)
    return struct(artist.alias("artist"), track.alias("track"))
