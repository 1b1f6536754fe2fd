"""Listener similarity, measured as the Jaccard similarity of track sets."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from spinledger.operators.plays import filter_known_artists
from spinledger.toolkit.joins import explode_tiles, lookup_join, matches_within, tile_id
from spinledger.toolkit.scratch import materialize, materialize_and_measure

# Assumed similarity of unrelated libraries, and target recall for pairs exactly at the threshold.
_CHANCE_SIMILARITY = 0.04
_RECALL = 0.995

# Using more bins than signature values reduces bin collisions between tracks.
_BINS_PER_VALUE = 4


def similar_listeners(
    plays: DataFrame, threshold: float = 0.5, min_tracks: int = 10
) -> DataFrame:
    """Find listener pairs whose libraries (distinct tracks) have similarity >= `threshold`.

    MinHash LSH generates candidates that are then verified exactly, so there are no false
    positives, and about 1 in 200 pairs exactly at the threshold is missed. Identical libraries are
    never missed: they are matched by fingerprint and deduplicated before the search.
    """
    track_hash = xxhash64("artist_name", length("artist_name"), "track_name").alias(
        "track"
    )
    tracks = materialize(
        filter_known_artists(plays).select("listener_id", track_hash).distinct()
    )
    fingerprint = struct(bit_xor("track"), bit_xor(xxhash64("track"))).alias(
        "fingerprint"
    )
    owners = materialize(
        tracks.groupBy("listener_id")
        .agg(count("*").alias("size"), fingerprint)
        .filter(col("size") >= min_tracks)
    )
    # Identify each library by the minimum listener ID among its owners.
    libraries, metrics = materialize_and_measure(
        owners.groupBy("size", "fingerprint").agg(
            F.min("listener_id").alias("library"), count("*").alias("owners")
        ),
        libraries=count("*"),
    )
    library_tracks = lookup_join(
        tracks.toDF("library", "track"), libraries, "library", "inner"
    )
    candidates = _find_candidate_pairs(library_tracks, threshold, metrics["libraries"])
    library_struct = struct("library", "size", "owners")
    identical_pairs = libraries.filter(col("owners") > 1).select(
        library_struct.alias("a"),
        library_struct.alias("b"),
        col("size").alias("shared_tracks"),
    )
    union_size = col("a.size") + col("b.size") - col("shared_tracks")
    similar_pairs = (
        _with_shared_tracks(candidates, tracks)
        .unionByName(identical_pairs)
        .withColumn("similarity", col("shared_tracks") / union_size)
        .filter(col("similarity") >= threshold)
    )
    return _expand_to_listener_pairs(
        similar_pairs, lookup_join(owners, libraries, ["size", "fingerprint"])
    )


def _find_candidate_pairs(
    library_tracks: DataFrame, threshold: float, num_libraries: int
) -> DataFrame:
    """Find pairs of similarly sized libraries that match in at least one MinHash band.

    Band width grows with the number of libraries, keeping chance matches proportional to it.
    One-permutation hashing assigns tracks to bins and keeps the minimum hash in each. Each
    signature value comes from the first non-empty bin in its own probe order (Shrivastava, "Optimal
    Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    rows_per_band = max(
        3, math.ceil(math.log(max(num_libraries, 1), 1 / _CHANCE_SIMILARITY))
    )
    band_miss_prob = 1 - threshold**rows_per_band
    num_bands = (
        math.ceil(math.log(1 - _RECALL, band_miss_prob)) if band_miss_prob else 1
    )
    num_bins = _BINS_PER_VALUE * num_bands * rows_per_band

    def compute_minhash(index: Column) -> Column:
        ranks = transform(
            "minima", lambda track: xxhash64(pmod(track, num_bins), index)
        )
        return array_min(arrays_zip(ranks, "minima"))

    buckets = materialize(
        library_tracks.groupBy("library", "size", "owners", pmod("track", num_bins))
        .agg(F.min("track").alias("least"))
        .groupBy("library", "size", "owners")
        .agg(collect_list("least").alias("minima"))
        .withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
        .select(
            "library",
            "size",
            "owners",
            xxhash64(
                *[
                    compute_minhash(col("band") * rows_per_band + row)
                    for row in range(rows_per_band)
                ]
            ).alias("bucket"),
        )
    )
    # Nearly all buckets hold a single library, so drop those before the self-join.
    collision_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    collisions = materialize(
        lookup_join(buckets, collision_buckets, "bucket", "left_semi")
    )
    sizes = col("a.size"), col("b.size")
    has_similar_size = least(*sizes) / greatest(*sizes) >= threshold
    return (
        matches_within(collisions, "bucket", "library")
        .filter(has_similar_size)
        .distinct()
    )


def _with_shared_tracks(pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    return (
        lookup_join(
            tracks,
            pairs.withColumn("listener_id", col("a.library")),
            "listener_id",
            "inner",
        )
        .withColumn("listener_id", col("b.library"))
        .join(tracks, ["listener_id", "track"], "left_semi")
        .groupBy("a", "b")
        .agg(count("*").alias("shared_tracks"))
    )


def _expand_to_listener_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand library pairs to listener pairs, tiling the joins to handle skewed owner counts."""
    tile = tile_id(col("listener_id"), col("owners")).alias("tile")
    for side in ("a", "b"):
        tiled_pairs = pairs.withColumn("library", col(f"{side}.library")).withColumn(
            "tile", explode_tiles(col(f"{side}.owners"))
        )
        tiled_owners = owners.select(
            "library", tile, col("listener_id").alias(f"owner_{side}")
        )
        pairs = tiled_pairs.join(tiled_owners, ["library", "tile"]).drop(
            "library", "tile"
        )
    is_unique_pair = (col("a.library") != col("b.library")) | (
        col("owner_a") < col("owner_b")
    )
    return pairs.filter(is_unique_pair).select(
        least("owner_a", "owner_b").alias("listener_a"),
        greatest("owner_a", "owner_b").alias("listener_b"),
        "shared_tracks",
        "similarity",
    )
