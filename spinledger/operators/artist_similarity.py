"""Artist similarity, measured as the Jaccard similarity of listener sets."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    when,
)

from spinledger.operators.plays import filter_known_artists
from spinledger.toolkit.joins import lookup_join, matches_within, tiled_join
from spinledger.toolkit.ranking import top_rows_per_group, with_row_numbers
from spinledger.toolkit.scratch import materialize, materialize_and_measure

_WORD_BITS = 63


def similar_artists(
    plays: DataFrame, limit: int = 10, min_shared: int = 3, broad_from: int = 500
) -> DataFrame:
    """Return the top `limit` similar artists for each artist, by exact Jaccard similarity.

    Regular listeners are counted with a self-join. Heavy listeners, with more than `broad_from`
    artists each, would make that join quadratic in the catalogue size. Instead, each gets one bit
    in a per-artist bitmask, and intersecting two masks counts the heavy listeners a pair shares.
    Masks hold one word of the heaviest listeners, and grow to fit every heavy listener whose pairs
    alone would outnumber the input rows. For n input rows, there are at most sqrt(n) of those.
    """
    listener_artists = materialize(
        filter_known_artists(plays).select("listener_id", "artist_name").distinct()
    )
    listener_counts = listener_artists.groupBy("artist_name").agg(
        count("*").alias("listeners")
    )
    # Assign IDs in name order so that they also serve as tie-breakers.
    artists = materialize(
        with_row_numbers(
            listener_counts.filter(col("listeners") >= min_shared), ["artist_name"]
        )
    ).withColumnRenamed("pos", "artist")
    audience, metrics = materialize_and_measure(
        lookup_join(listener_artists, artists, "artist_name", "inner").drop(
            "artist_name"
        ),
        size=count("*"),
    )

    listener_bits, words = _assign_heavy_listener_bits(
        audience, broad_from, always_from=math.isqrt(metrics["size"])
    )
    regular_audience, masks = _split_heavy_listeners(audience, listener_bits, words)
    shared = col("shared_listeners")
    overlaps = (
        _compute_regular_listener_overlaps(regular_audience, words, min_shared)
        .unionByName(_compute_top_mask_overlaps(masks, words, limit, min_shared))
        .groupBy("artist", "other", "both_audiences")
        .agg(F.max("shared").alias("shared_listeners"))
        .withColumn("similarity", shared / (col("both_audiences") - shared))
    )
    order = [desc("similarity"), shared.desc(), "other"]
    names = artists.select("artist", "artist_name")
    top_matches = top_rows_per_group(overlaps, ["artist"], order, limit).join(
        names, "artist"
    )
    return lookup_join(
        top_matches, names.toDF("other", "similar_artist"), "other"
    ).select("artist_name", "pos", "similar_artist", "shared_listeners", "similarity")


def _assign_heavy_listener_bits(
    audience: DataFrame, broad_from: int, always_from: int
) -> tuple[DataFrame, int]:
    """Return each heavy listener's `bit` index (0 for the heaviest) and the mask size in words."""
    heavy_listeners = (
        audience.groupBy("listener_id").count().filter(col("count") > broad_from)
    )
    listener_bits, metrics = materialize_and_measure(
        with_row_numbers(heavy_listeners, [desc("count"), "listener_id"])
        .filter((col("pos") <= _WORD_BITS) | (col("count") > always_from))
        .selectExpr("listener_id", "int(pos - 1) AS bit"),
        count=count("*"),
    )
    return listener_bits, max(1, math.ceil(metrics["count"] / _WORD_BITS))


def _split_heavy_listeners(
    audience: DataFrame, listener_bits: DataFrame, words: int
) -> tuple[DataFrame, DataFrame]:
    """Return regular listener rows with their artist's `mask`, and the non-empty artist masks."""
    mask_words = [
        expr(
            f"bit_or(if(bit div {_WORD_BITS} = {word}, shiftleft(1L, bit % {_WORD_BITS}), 0))"
        )
        for word in range(words)
    ]
    masks = materialize(
        lookup_join(audience, listener_bits, "listener_id", "inner")
        .groupBy("artist", "listeners")
        .agg(array(*mask_words).alias("mask"))
    )
    regular_audience = lookup_join(
        lookup_join(audience, listener_bits, "listener_id", "anti"),
        masks.drop("listeners"),
        "artist",
    )
    empty_mask = array_repeat(lit(0).cast("bigint"), words)
    return regular_audience.withColumn("mask", coalesce("mask", empty_mask)), masks


def _intersect_masks(words: int) -> list[Column]:
    return [
        col("a.mask")[word].bitwiseAND(col("b.mask")[word]) for word in range(words)
    ]


def _compute_regular_listener_overlaps(
    audience: DataFrame, words: int, min_shared: int
) -> DataFrame:
    """Return the total overlap, in both directions, of artists that share a regular listener."""
    mask_overlap = sum(map(bit_count, _intersect_masks(words)))
    pairs = (
        matches_within(audience, "listener_id", "artist")
        .groupBy(col("a.artist").alias("low"), col("b.artist").alias("high"))
        .agg(
            (count("*") + F.max(mask_overlap)).alias("shared"),
            F.max(col("a.listeners") + col("b.listeners")).alias("both_audiences"),
        )
        .filter(col("shared") >= min_shared)
    )
    directions = explode(create_map("low", "high", "high", "low")).alias(
        "artist", "other"
    )
    return pairs.select(directions, "both_audiences", "shared")


def _compute_top_mask_overlaps(
    masks: DataFrame, words: int, limit: int, min_shared: int
) -> DataFrame:
    """Return candidate pairs that could rank in the top `limit` on heavy listeners alone.

    For a given overlap, a smaller audience means a higher similarity. Each mask and overlap thus
    needs only the `limit` artists with the fewest listeners, plus one to allow for a self-match.
    """
    num_bits = words * _WORD_BITS
    is_set = f"getbit(mask[int(i div {_WORD_BITS})], i % {_WORD_BITS}) = 1"
    set_bits = expr(f"filter(sequence(0, {num_bits - 1}), i -> {is_set})")
    # Prefix filtering: masks sharing n bits still match after skipping their n - 1 lowest set bits.
    join_bit = explode(F.slice(set_bits, min_shared, num_bits)).alias("bit")
    distinct_masks = masks.select("mask").distinct()
    smallest_artists = top_rows_per_group(
        masks, ["mask"], ["listeners", "artist"], limit + 1
    )
    # Two masks match once per shared join bit. Deduplicate by keeping only the highest one.
    intersection = _intersect_masks(words)
    is_last_match = when(lit(False), False)
    for word in reversed(range(words)):
        offset = col("bit") - word * _WORD_BITS
        is_highest = call_function("shiftright", intersection[word], offset) == 1
        is_last_match = is_last_match.when(
            intersection[word] != 0, offset.between(0, _WORD_BITS - 1) & is_highest
        )
    candidates = (
        tiled_join(
            distinct_masks.select("*", join_bit),
            smallest_artists.select("*", join_bit),
            "bit",
        )
        .filter(is_last_match)
        .select(
            "a.mask",
            col("b.artist").alias("other"),
            col("b.listeners").alias("other_listeners"),
            sum(map(bit_count, intersection)).alias("shared"),
        )
        .filter(col("shared") >= min_shared)
    )
    top_candidates = top_rows_per_group(
        candidates, ["mask", "shared"], ["other_listeners", "other"], limit + 1
    )
    both_audiences = (col("listeners") + col("other_listeners")).alias("both_audiences")
    return (
        lookup_join(masks, top_candidates, "mask", "inner")
        .filter(col("artist") != col("other"))
        .select("artist", "other", both_audiences, "shared")
    )
